"""Campaign follow-up jobs over the retention event stream and the score feed.

The event stream is landed once, de-duplicated by ``event_id`` (earliest
ingest time kept, type trimmed and lower-cased), by a checkpointed streaming
job; the campaign reports aggregate that clean table.  Each job takes
``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import risk_tier, utc_date
from churnwise.operators.assemble import current_scores
from churnwise.operators.stats import exact_quantiles
from churnwise.plans import inputs
from churnwise.sources.storage import cut_lineage, group_dir
from churnwise.sources.tables import read_stream, read_table
from churnwise.streaming import events as ev


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = group_dir(spark, data_dir, f"streams/{name}")
    return f"{root}/table", f"{root}/checkpoint"


def offer_events_clean_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event stream as a clean table, exactly once per event id."""
    table, ckpt = _stream_dirs(spark, data_dir, "offer_events_clean")
    ev.clean_events_sink(spark, read_stream(spark, data_dir, "offer_events"), table, ckpt)
    return ev.read_clean_events(spark, table)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_events_clean_sink(spark, data_dir)


def campaign_daily_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-event counts per campaign, UTC day and event type."""
    table, ckpt = _stream_dirs(spark, data_dir, "campaign_daily_funnel")
    ev.daily_funnel_stream(spark, read_stream(spark, data_dir, "offer_events"), table, ckpt)
    return ev.read_daily_funnel(spark, table)


def _customer_flags(events: DataFrame) -> DataFrame:
    """Per (campaign, customer): offered, accepted and contract-ended flags."""
    return events.groupBy("campaign_id", "id").agg(
        F.max((F.col("event_type") == "offer_sent").cast("int")).alias("sent"),
        F.max((F.col("event_type") == "offer_accepted").cast("int")).alias("accepted"),
        F.max((F.col("event_type") == "contract_ended").cast("int")).alias("ended"),
    )


def campaign_outcomes(spark: SparkSession, data_dir: str, go_rate: float = 0.4) -> DataFrame:
    """Per campaign: customers offered, accepted and churned, acceptance rate,
    contact cost and cost per saved customer, with a go / retest decision."""
    flags = _customer_flags(clean_events(spark, data_dir)).filter(F.col("sent") == 1)
    per = flags.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(F.col("accepted") == 1).alias("accepted"),
        F.count_if(F.col("ended") == 1).alias("churned"),
        F.count_if((F.col("accepted") == 1) & (F.col("ended") == 0)).alias("saved"),
    )
    campaigns = read_table(spark, data_dir, "campaigns").select("campaign_id", "contact_cost")
    j = campaigns.join(per, "campaign_id", "left").fillna(0, ["offered", "accepted", "churned", "saved"])
    rate = F.when(F.col("offered") > 0, F.col("accepted") / F.col("offered"))
    cost = F.col("offered") * F.col("contact_cost")
    return j.select(
        "campaign_id",
        F.col("offered").cast("long"),
        F.col("accepted").cast("long"),
        F.col("churned").cast("long"),
        rate.alias("acceptance_rate"),
        cost.alias("cost"),
        F.when(F.col("saved") > 0, cost / F.col("saved")).alias("cost_per_saved"),
        F.when(rate >= go_rate, "go").otherwise("retest").alias("decision"),
    )


def acceptance_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk tier and month of the offer: customers offered and accepting,
    actual churn and mean predicted churn."""
    evs = clean_events(spark, data_dir)
    sent = evs.filter(F.col("event_type") == "offer_sent").select(
        "id", F.trunc(utc_date("event_time"), "month").alias("month")
    ).distinct()
    accepted_ids = evs.filter(F.col("event_type") == "offer_accepted").select("id").distinct().withColumn("acc", F.lit(1))
    scores = current_scores(read_table(spark, data_dir, "churn_scores").filter(F.col("model_name") == inputs.DEFAULT_MODEL))
    tiered = sent.join(scores.select("id", "churn_prob"), "id", "left").withColumn(
        "risk_segment", F.coalesce(risk_tier("churn_prob"), F.lit("Unscored"))
    )
    j = tiered.join(accepted_ids, "id", "left").join(inputs.outcomes(spark, data_dir), "id", "left")
    return j.groupBy("risk_segment", "month").agg(
        F.count(F.lit(1)).alias("offered"),
        F.count_if(F.col("acc") == 1).alias("accepted"),
        F.avg(F.col("churn").cast("double")).alias("actual_churn"),
        F.avg(F.when(F.col("churn").isNotNull(), F.col("churn_prob"))).alias("predicted_churn"),
    )


def offer_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: offer-to-acceptance pairs, median and maximum hours."""
    evs = clean_events(spark, data_dir)
    sent = evs.filter(F.col("event_type") == "offer_sent").groupBy("campaign_id", "id").agg(F.min("event_time").alias("sent"))
    acc = evs.filter(F.col("event_type") == "offer_accepted").select("campaign_id", "id", F.col("event_time").alias("acc"))
    pairs = (
        sent.join(acc, ["campaign_id", "id"])
        .filter(F.col("acc") >= F.col("sent"))
        .groupBy("campaign_id", "id")
        .agg(((F.unix_micros(F.min("acc")) - F.unix_micros(F.first("sent"))) / 3.6e9).alias("value"))
    )
    stats = pairs.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("pairs"), F.max("value").alias("max_hours"))
    med = exact_quantiles(pairs.select("campaign_id", "value"), [0.5], ("campaign_id",)).select(
        "campaign_id", F.col("quantile").alias("median_hours")
    )
    return stats.join(med, "campaign_id").select("campaign_id", "pairs", "median_hours", "max_hours")


def late_event_report(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per campaign and event day: events, events ingested more than a day
    late, and the longest delay in hours (each event at its first delivery)."""
    raw = read_table(spark, data_dir, "offer_events")
    first = raw.groupBy("event_id").agg(
        F.min_by(F.struct("campaign_id", "event_time"), F.col("ingest_time")).alias("e"),
        F.min("ingest_time").alias("ingest_time"),
    ).select("event_id", "e.*", "ingest_time")
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 3.6e9
    return first.groupBy("campaign_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > late_hours).alias("late_events"),
        F.max(delay).alias("max_delay_hours"),
    )


def live_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned-model scores that first reach 0.5 for a customer, from the score feed."""
    table, ckpt = _stream_dirs(spark, data_dir, "score_alerts")
    ev.live_risk_alerts_stream(spark, read_stream(spark, data_dir, "churn_scores"), table, ckpt)
    return ev.read_alerts(spark, table)


def streaming_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score feed as a stream, upserted into the current score per model
    and customer; equals the batch merge of the same delivered rows, and a
    restart resumes from the checkpoint without landing anything twice."""
    table, ckpt = _stream_dirs(spark, data_dir, "current_scores")
    ev.current_scores_stream(spark, read_stream(spark, data_dir, "churn_scores"), table, ckpt)
    return ev.read_current_scores(spark, table)


def score_and_target_stream(spark: SparkSession, data_dir: str, threshold: float = 0.35) -> DataFrame:
    """Score accounts as they arrive with the model in use and push new
    customers at or above ``threshold`` into the next contact wave (one wave
    per micro-batch; a customer already in a wave is not added again)."""
    from churnwise.operators.assemble import rollup_history
    from churnwise.operators.models import score
    from churnwise.plans.modeling import deployed
    from churnwise.sources.ingest import clean_accounts_rows

    model, _ = deployed(spark, data_dir)
    # Stored once: every micro-batch joins it.
    prices = cut_lineage(rollup_history(inputs.price_history(spark, data_dir)))
    table, ckpt = _stream_dirs(spark, data_dir, "score_and_target")

    def push(batch: DataFrame, batch_id: int) -> None:
        accounts = clean_accounts_rows(batch).dropDuplicates(["id"])
        scored = score(model, accounts.join(prices, "id", "left")).filter(F.col("p") >= threshold)
        scored = scored.join(ev.landed_before(batch.sparkSession, table, "id string", batch_id), "id", "left_anti")
        scored.select("id", F.col("p").alias("churn_prob"), F.lit(batch_id + 1).alias("wave")).write.mode(
            "overwrite"
        ).parquet(f"{table}/batch={batch_id}")

    ev.run_available(read_stream(spark, data_dir, "accounts").writeStream.foreachBatch(push), ckpt)
    return spark.read.parquet(table).drop("batch")


# --- Reference SQL of what the jobs return (DuckDB dialect) -----------------

_CLEAN_EVENTS = """
WITH clean_events AS (
  SELECT event_id, arg_min(id, ingest_time) AS id, arg_min(campaign_id, ingest_time) AS campaign_id,
    lower(trim(arg_min(event_type, ingest_time))) AS event_type, arg_min(event_time, ingest_time) AS event_time,
    arg_min(channel, ingest_time) AS channel, arg_min_null(detail, ingest_time) AS detail,
    min(ingest_time) AS first_ingest_time
  FROM offer_events GROUP BY event_id
)"""

OFFER_EVENTS_CLEAN_SINK_SQL = _CLEAN_EVENTS + "\nSELECT * FROM clean_events"

CAMPAIGN_DAILY_FUNNEL_STREAM_SQL = (
    _CLEAN_EVENTS
    + """
SELECT campaign_id, CAST(timezone('UTC', event_time) AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS events
FROM clean_events GROUP BY 1, 2, 3"""
)

CAMPAIGN_OUTCOMES_SQL = (
    _CLEAN_EVENTS
    + """,
flags AS (
  SELECT campaign_id, id, max(CASE WHEN event_type = 'offer_sent' THEN 1 ELSE 0 END) AS sent,
    max(CASE WHEN event_type = 'offer_accepted' THEN 1 ELSE 0 END) AS accepted,
    max(CASE WHEN event_type = 'contract_ended' THEN 1 ELSE 0 END) AS ended
  FROM clean_events GROUP BY campaign_id, id
),
per AS (
  SELECT campaign_id, count(*) AS offered, count(*) FILTER (WHERE accepted = 1) AS accepted,
    count(*) FILTER (WHERE ended = 1) AS churned, count(*) FILTER (WHERE accepted = 1 AND ended = 0) AS saved
  FROM flags WHERE sent = 1 GROUP BY campaign_id
)
SELECT c.campaign_id, CAST(coalesce(p.offered, 0) AS BIGINT) AS offered,
  CAST(coalesce(p.accepted, 0) AS BIGINT) AS accepted, CAST(coalesce(p.churned, 0) AS BIGINT) AS churned,
  CASE WHEN coalesce(p.offered, 0) > 0 THEN p.accepted / p.offered END AS acceptance_rate,
  coalesce(p.offered, 0) * c.contact_cost AS cost,
  CASE WHEN coalesce(p.saved, 0) > 0 THEN p.offered * c.contact_cost / p.saved END AS cost_per_saved,
  CASE WHEN coalesce(p.offered, 0) > 0 AND p.accepted / p.offered >= 0.4 THEN 'go' ELSE 'retest' END AS decision
FROM campaigns c LEFT JOIN per p ON c.campaign_id = p.campaign_id"""
)

LATE_EVENT_REPORT_SQL = """
WITH first AS (
  SELECT event_id, arg_min(campaign_id, ingest_time) AS campaign_id, arg_min(event_time, ingest_time) AS event_time,
    min(ingest_time) AS ingest_time
  FROM offer_events GROUP BY event_id
)
SELECT campaign_id, CAST(timezone('UTC', event_time) AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE (epoch_us(ingest_time) - epoch_us(event_time)) / 3.6e9 > 24) AS BIGINT) AS late_events,
  max((epoch_us(ingest_time) - epoch_us(event_time)) / 3.6e9) AS max_delay_hours
FROM first GROUP BY 1, 2"""

OFFER_RESPONSE_LATENCY_SQL = (
    _CLEAN_EVENTS
    + """,
sent AS (SELECT campaign_id, id, min(event_time) AS sent FROM clean_events WHERE event_type = 'offer_sent'
         GROUP BY campaign_id, id),
pairs AS (
  SELECT s.campaign_id, s.id, (epoch_us(min(e.event_time)) - epoch_us(min(s.sent))) / 3.6e9 AS hours
  FROM sent s JOIN clean_events e ON e.campaign_id = s.campaign_id AND e.id = s.id
    AND e.event_type = 'offer_accepted' AND e.event_time >= s.sent
  GROUP BY s.campaign_id, s.id
)
SELECT campaign_id, CAST(count(*) AS BIGINT) AS pairs, quantile_cont(hours, 0.5) AS median_hours,
  max(hours) AS max_hours
FROM pairs GROUP BY campaign_id"""
)

ACCEPTANCE_BY_TIER_SQL = (
    _CLEAN_EVENTS
    + """,
cur AS (
  SELECT id, churn_prob FROM (
    SELECT id, churn_prob, row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM churn_scores WHERE model_name = 'gbt_tuned') WHERE rn = 1
),
sent AS (
  SELECT DISTINCT id, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS month
  FROM clean_events WHERE event_type = 'offer_sent'
),
acc AS (SELECT DISTINCT id FROM clean_events WHERE event_type = 'offer_accepted')
SELECT CASE WHEN c.churn_prob IS NULL THEN 'Unscored' WHEN c.churn_prob < 0.15 THEN 'Low Risk'
    WHEN c.churn_prob < 0.30 THEN 'Medium Risk' WHEN c.churn_prob < 0.50 THEN 'High Risk'
    ELSE 'Very High Risk' END AS risk_segment,
  s.month, CAST(count(*) AS BIGINT) AS offered, CAST(count(a.id) AS BIGINT) AS accepted,
  avg(o.churn) AS actual_churn, avg(CASE WHEN o.churn IS NOT NULL THEN c.churn_prob END) AS predicted_churn
FROM sent s LEFT JOIN cur c ON s.id = c.id LEFT JOIN acc a ON s.id = a.id LEFT JOIN churn_outcomes o ON s.id = o.id
GROUP BY 1, 2"""
)

LIVE_RISK_ALERTS_SQL = """
SELECT score_id, id, scored_at, churn_prob FROM (
  SELECT *, lag(churn_prob) OVER (PARTITION BY id ORDER BY scored_at, score_id) AS prev,
    row_number() OVER (PARTITION BY id ORDER BY scored_at, score_id) AS rn
  FROM churn_scores WHERE model_name = 'gbt_tuned')
WHERE churn_prob >= 0.5 AND (rn = 1 OR prev IS NULL OR prev < 0.5)"""
