"""Structured Streaming jobs over the campaign event stream and the score feed.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks written from ``foreachBatch`` are made
idempotent by writing each micro-batch to its own ``batch=<id>`` folder with
overwrite: a batch replayed after a failure replaces its own output instead
of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators.assemble import current_scores
from churnwise.sources.storage import path_exists


def event_type(c: str | Column = "event_type") -> Column:
    """Event type trimmed and lower-cased."""
    cc = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(cc))


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def landed_before(spark: SparkSession, table_dir: str, key: str, batch_id: int) -> DataFrame:
    """Values of ``key`` that earlier batches landed.  The declared schema also
    reads a folder that holds nothing but the leftovers of a killed batch."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], key)
    return spark.read.schema(f"{key}, batch int").parquet(table_dir).filter(F.col("batch") < batch_id).drop("batch")


def run_available(query_builder, checkpoint: str):
    """Start a streaming write that processes all data available now, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- Clean event sink ---------------------------------------------------------------

def clean_events_sink(spark: SparkSession, events: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Land the raw event stream as one row per ``event_id`` with the
    normalised type and the earliest ingest time.

    Each micro-batch keeps the earliest delivery of every event id, drops ids
    already landed by earlier batches, and writes to its own batch folder."""

    def land(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("event_id").agg(
            F.min_by(
                F.struct(
                    "id", "campaign_id", event_type().alias("event_type"), "event_time", "channel", "detail"
                ),
                F.col("ingest_time"),
            ).alias("e"),
            F.min("ingest_time").alias("first_ingest_time"),
        ).select("event_id", "e.*", "first_ingest_time")
        first = first.join(landed_before(batch.sparkSession, table_dir, "event_id long", batch_id), "event_id", "left_anti")
        first.write.mode("overwrite").parquet(_batch_dir(table_dir, batch_id))

    run_available(events.writeStream.foreachBatch(land), checkpoint)


def read_clean_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("batch")


# --- Daily funnel ------------------------------------------------------------------

def daily_funnel_stream(spark: SparkSession, events: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Running count of distinct events per campaign, UTC day and type.

    Each micro-batch keeps the first delivery of every event id not landed
    before, records those ids, and logs the count increments per key; a late
    event revises its own (past) day.  The daily table is the sum of the
    increments, so a replayed batch, which overwrites its own folder, never
    counts twice."""
    from churnwise.functions.columns import utc_date

    seen_dir = f"{table_dir.rstrip('/')}/seen"
    delta_dir = f"{table_dir.rstrip('/')}/deltas"

    def land(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("event_id").agg(
            F.min_by(F.struct("campaign_id", "event_time", event_type().alias("event_type")), F.col("ingest_time")).alias("e")
        ).select("event_id", "e.*")
        first = first.join(landed_before(batch.sparkSession, seen_dir, "event_id long", batch_id), "event_id", "left_anti")
        first = first.persist()
        first.select("event_id").write.mode("overwrite").parquet(_batch_dir(seen_dir, batch_id))
        deltas = first.groupBy("campaign_id", utc_date("event_time").alias("day"), "event_type").agg(
            F.count(F.lit(1)).alias("events")
        )
        deltas.write.mode("overwrite").parquet(_batch_dir(delta_dir, batch_id))
        first.unpersist()

    run_available(events.writeStream.foreachBatch(land), checkpoint)


def read_daily_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily table: the sum of the logged increments per key."""
    log = spark.read.parquet(f"{table_dir.rstrip('/')}/deltas")
    return log.groupBy("campaign_id", "day", "event_type").agg(F.sum("events").cast("long").alias("events"))


# --- Live risk alerts ----------------------------------------------------------------

ALERT_SCHEMA = "score_id long, id string, scored_at timestamp, churn_prob double, alerting boolean"
SCORE_SCHEMA = "score_id long, id string, scored_at timestamp, churn_prob double"
ALERT_CUT = 0.5


def _reaches_first(*group: str) -> Column:
    """Whether a score reaches the cut when the one before in its group, by time, did not."""
    reached = F.coalesce((F.col("churn_prob") >= ALERT_CUT) & ~F.isnan("churn_prob"), F.lit(False))
    return reached & ~F.lag(reached, 1, False).over(Window.partitionBy(*group).orderBy("scored_at", "score_id"))


def changed_alerts(scores: DataFrame, batch_id: int) -> DataFrame:
    """Alerts that the scores of a batch add, and earlier ones that they take back by coming late.

    ``scores`` holds those of the batch and of the ones before it, told apart by ``batch``."""
    touched = scores.where(F.col("batch") == batch_id).select("id").distinct()
    first = F.row_number().over(Window.partitionBy("id", "score_id").orderBy("batch"))
    rows = scores.join(touched, "id", "left_semi").withColumn("delivery", first).where("delivery = 1")
    rows = rows.withColumn("known", F.col("batch") < batch_id)
    judged = rows.withColumns({"alerting": _reaches_first("id"), "before": F.col("known") & _reaches_first("id", "known")})
    return judged.where(F.col("alerting") != F.col("before")).select("score_id", "id", "scored_at", "churn_prob", "alerting")


def live_risk_alerts_stream(spark: SparkSession, scores: DataFrame, table_dir: str, checkpoint: str, model: str = "gbt_tuned") -> None:
    """Emit each alert once.  A customer's scores are kept as the state of the stream, so one
    that arrives late takes its place in time and revises the alerts around it."""
    scores_dir, alerts_dir = f"{table_dir.rstrip('/')}/scores", f"{table_dir.rstrip('/')}/alerts"
    feed = scores.filter(F.col("model_name") == model).select("score_id", "id", "scored_at", "churn_prob")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(scores_dir, batch_id))
        landed = batch.sparkSession.read.schema(SCORE_SCHEMA + ", batch int").parquet(scores_dir)
        changed = changed_alerts(landed.where(F.col("batch") <= batch_id), batch_id)
        changed.write.mode("overwrite").parquet(_batch_dir(alerts_dir, batch_id))

    run_available(feed.writeStream.foreachBatch(land), checkpoint)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts that stand, by the last batch that decided on each score."""
    log = spark.read.schema(ALERT_SCHEMA + ", batch int").parquet(f"{table_dir.rstrip('/')}/alerts")
    last = log.groupBy("score_id").agg(F.max_by(F.struct("id", "scored_at", "churn_prob", "alerting"), "batch").alias("last"))
    return last.select("score_id", "last.*").where("alerting").drop("alerting")


# --- Current scores from the score feed ------------------------------------------

def current_scores_stream(spark: SparkSession, scores: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Upsert the score feed into the current-score table, keyed by model and id.

    Each micro-batch keeps only its latest row per (model, id) and writes it to
    its own batch folder; the table is merged on read (``read_current_scores``).
    "Latest" is a maximum over (``scored_at``, ``score_id``), so the merged
    table depends only on the set of delivered rows, not on how they were cut
    into batches, and a replayed batch overwrites its own folder."""

    def land(batch: DataFrame, batch_id: int) -> None:
        current_scores(batch).write.mode("overwrite").parquet(_batch_dir(table_dir, batch_id))

    run_available(scores.writeStream.foreachBatch(land), checkpoint)


def read_current_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current score per (model, id) across every landed batch."""
    return current_scores(spark.read.parquet(table_dir).drop("batch"))
