"""Jobs that evaluate and segment the delivered model scores.

The scored set of a model is each customer's current score (latest
``scored_at``, ties to the larger ``score_id``) inner-joined to the churn
outcome.  Jobs take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import evaluation as ev
from churnwise.operators import segments as seg
from churnwise.operators.assemble import current_scores as _current_scores
from churnwise.plans import inputs
from churnwise.plans.campaign_economics import sensitivity_grid
from churnwise.plans.sql_common import scored_set_sql, target_counts_sql, thresholds_sql, with_ctes
from churnwise.sources.storage import current_version, group_dir, publish_tables, read_published
from churnwise.sources.tables import read_table


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered rows into the stored current score per model and
    customer.  A row delivered again changes nothing, and a stopped run leaves
    the table as it was."""
    root = group_dir(spark, data_dir, "current_scores")
    rows = read_table(spark, data_dir, "churn_scores").select("model_name", "id", "score_id", "scored_at", "churn_prob")
    if current_version(spark, root):
        rows = rows.unionByName(read_published(spark, root, "scores"))
    publish_tables(spark, root, {"scores": _current_scores(rows)})
    return read_published(spark, root, "scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-by-actual counts of the tuned model's current scores at 0.5."""
    return ev.confusion_matrix(inputs.scored(spark, data_dir), 0.5)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at 0.5 with churn as the event, per model."""
    metrics = ev.classification_metrics(inputs.scored(spark, data_dir, None), 0.5, 1, by=["model_name"])
    # A model none of whose customers has an outcome yet has zeros.
    models = read_table(spark, data_dir, "churn_scores").select("model_name").distinct()
    return models.join(metrics, "model_name", "left").fillna(0.0)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties half) of every model's current scores."""
    return ev.roc_auc(inputs.scored(spark, data_dir, None), by=["model_name"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model from 10,000-bin score histograms."""
    return ev.approx_roc_auc(inputs.scored(spark, data_dir, None), by=["model_name"])


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five standard metrics of the tuned model as rows."""
    return ev.metrics_report(inputs.scored(spark, data_dir), inputs.DEFAULT_MODEL)


def score_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution among churners and non-churners."""
    return ev.score_summary_by_class(inputs.scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score counts per twenty bins and class."""
    return ev.score_histogram(inputs.scored(spark, data_dir), 20)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting counts and metrics at thresholds 0.05 to 0.95."""
    return ev.threshold_sweep(inputs.scored(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted and churners caught or missed at 0.30, 0.35 and 0.40."""
    return ev.operating_points(inputs.scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates at every distinct score, per model."""
    return ev.roc_curve(inputs.scored(spark, data_dir, None), by=["model_name"])


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed churn in ten score bins."""
    return ev.calibration_table(inputs.scored(spark, data_dir), 10)


def score_drift_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: customers scored at two or more distinct times, and the mean
    absolute change between their first and latest score."""
    scores = read_table(spark, data_dir, "churn_scores")
    per_id = scores.groupBy("model_name", "id").agg(
        F.count_distinct("scored_at").alias("times"),
        F.min(F.struct(F.col("scored_at"), (-F.col("score_id")).alias("neg_id"), F.col("churn_prob"))).alias("first"),
        F.max(F.struct("scored_at", "score_id", "churn_prob")).alias("latest"),
    )
    rescored = F.col("times") >= 2
    change = F.abs(F.col("latest.churn_prob") - F.col("first.churn_prob"))
    return per_id.groupBy("model_name").agg(
        F.count_if(rescored).alias("rescored_ids"),
        F.avg(F.when(rescored, change)).alias("mean_abs_change"),
    )


def assign_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier of every scored customer."""
    return seg.assign_risk_tier(inputs.scored(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio share, churn percent and mean score per tier."""
    return seg.risk_summary(inputs.scored(spark, data_dir))


def segment_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per playbook tier: size, churn fraction, mean score, offer and focus."""
    return seg.segment_strategy(inputs.scored(spark, data_dir), read_table(spark, data_dir, "retention_playbook"))


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four coarse risk bands (cuts 0.2, 0.4, 0.7) with count, churn fraction and mean score."""
    return seg.risk_band_summary(inputs.scored(spark, data_dir))


def filter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned High Risk customers scored 0.2 to 0.9, as the dashboard filter does."""
    return seg.filter_customers(inputs.scored(spark, data_dir))


def customer_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 2 (15 rows) of customers whose id contains 'ab', by score."""
    return seg.customer_page(inputs.scored(spark, data_dir))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, churn percent and mean score of the default dashboard selection."""
    return seg.selection_kpis(filter_customers(spark, data_dir))


def campaign_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets at 0.35 or above cut into waves of 200, 300 and the rest."""
    return seg.campaign_waves(inputs.scored(spark, data_dir))


def dashboard_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's tables (customer drill-down, tier summary,
    sensitivity grid and, when a trained model exists, importance shares) and
    publish them together; returns the drill-down table."""
    scored = inputs.scored(spark, data_dir)
    tables = {
        "customers": seg.dashboard_customers(scored),
        "risk_summary": seg.risk_summary(scored),
        "sensitivity_grid": sensitivity_grid(spark, data_dir),
    }
    try:
        from churnwise.plans.modeling import importance_share

        tables["feature_importance"] = importance_share(spark, data_dir)
    except FileNotFoundError:
        pass
    root = group_dir(spark, data_dir, "dashboard")
    publish_tables(spark, root, tables)
    return read_published(spark, root, "customers")



# --- Reference SQL of what the jobs return (DuckDB dialect) -----------------

_SCORED = with_ctes(scored_set_sql())
_SCORED_ALL = with_ctes(scored_set_sql(None))

_TIER_SQL = """CASE WHEN p IS NULL THEN NULL WHEN p < 0.15 THEN 'Low Risk' WHEN p < 0.30 THEN 'Medium Risk'
  WHEN p < 0.50 THEN 'High Risk' ELSE 'Very High Risk' END"""
_STATUS_SQL = "CASE WHEN y = 1 THEN 'Churned' WHEN y = 0 THEN 'Not Churned' END"
_ROUND3_SQL = "CAST(round(CAST(p AS DECIMAL(18, 9)), 3) AS DOUBLE)"

CONFUSION_MATRIX_SQL = (
    _SCORED
    + """
SELECT c.predicted, c.actual, CAST(count(s.id) AS BIGINT) AS n
FROM (SELECT * FROM (VALUES (0), (1)) a(predicted), (VALUES (0), (1)) b(actual)) c
LEFT JOIN (SELECT id, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS pred, y FROM scored WHERE p IS NOT NULL) s
  ON s.pred = c.predicted AND s.y = c.actual
GROUP BY c.predicted, c.actual"""
)

CLASSIFICATION_METRICS_SQL = (
    _SCORED_ALL
    + """,
cells AS (
  SELECT model_name, count(*) AS n,
    count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn
  FROM scored WHERE p IS NOT NULL GROUP BY model_name
),
pr AS (
  SELECT model_name, n, tp, tn,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM cells
)
SELECT model_name, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""
)

_AUC_BODY = """
ranked AS (
  SELECT model_name, y,
    rank() OVER (PARTITION BY model_name ORDER BY p)
      + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2.0 AS r
  FROM scored WHERE p IS NOT NULL
),
auc AS (
  SELECT model_name, CAST(count(*) AS BIGINT) AS n,
    CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
      (sum(r) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS roc_auc
  FROM ranked GROUP BY model_name
)"""

ROC_AUC_SQL = _SCORED_ALL + "," + _AUC_BODY + "\nSELECT * FROM auc"

METRICS_REPORT_SQL = (
    _SCORED
    + ","
    + _AUC_BODY
    + """,
cells AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND y = 0) AS tn
  FROM scored WHERE p IS NOT NULL
),
pr AS (
  SELECT n, tp, tn, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cells
)
SELECT 'roc_auc' AS metric, roc_auc AS value, 'gbt_tuned' AS method FROM auc
UNION ALL SELECT 'accuracy', CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, 'gbt_tuned' FROM pr
UNION ALL SELECT 'precision', precision, 'gbt_tuned' FROM pr
UNION ALL SELECT 'recall', recall, 'gbt_tuned' FROM pr
UNION ALL SELECT 'f1', CASE WHEN precision + recall = 0 THEN 0.0
  ELSE 2 * precision * recall / (precision + recall) END, 'gbt_tuned' FROM pr"""
)

SCORE_SUMMARY_BY_CLASS_SQL = (
    _SCORED
    + """
SELECT y AS actual, CAST(count(*) AS BIGINT) AS n, avg(p) AS mean, quantile_cont(p, 0.5) AS median,
  stddev_samp(p) AS sd, min(p) AS min, max(p) AS max
FROM scored WHERE p IS NOT NULL GROUP BY y"""
)

SCORE_HISTOGRAM_SQL = (
    _SCORED
    + """
SELECT CAST(b.bin AS INTEGER) AS bin, (b.bin - 1) / 20.0 AS bin_low, CAST(a.actual AS INTEGER) AS actual,
  CAST(count(s.id) AS BIGINT) AS n
FROM range(1, 21) b(bin) CROSS JOIN (VALUES (0), (1)) a(actual)
LEFT JOIN (SELECT id, y, least(floor(p * 20) + 1, 20) AS bin FROM scored WHERE p IS NOT NULL) s
  ON s.bin = b.bin AND s.y = a.actual
GROUP BY b.bin, a.actual"""
)

THRESHOLD_SWEEP_SQL = (
    with_ctes(
        scored_set_sql(),
        thresholds_sql([f"{k / 100:.2f}" for k in range(5, 100, 5)]),
        """cells AS (
  SELECT t.threshold,
    count(*) FILTER (WHERE s.p >= t.threshold) AS targeted,
    count(*) FILTER (WHERE s.p >= t.threshold AND s.y = 1) AS tp,
    count(*) FILTER (WHERE s.p >= t.threshold AND s.y = 0) AS fp,
    count(*) FILTER (WHERE (s.p < t.threshold OR s.p IS NULL) AND s.y = 1) AS fn,
    count(*) FILTER (WHERE (s.p < t.threshold OR s.p IS NULL) AND s.y = 0) AS tn
  FROM thresholds t CROSS JOIN scored s GROUP BY t.threshold
),
pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cells
)""",
    )
    + """
SELECT threshold, CAST(targeted AS BIGINT) AS targeted, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""
)

OPERATING_POINTS_SQL = (
    with_ctes(scored_set_sql(), thresholds_sql(["0.30", "0.35", "0.40"]), target_counts_sql())
    + """
SELECT c.threshold, c.targeted, c.churners AS churners_caught,
  CAST((SELECT count(*) FROM scored WHERE y = 1) - c.churners AS BIGINT) AS churners_missed
FROM counts c"""
)

ROC_CURVE_SQL = (
    _SCORED_ALL
    + """,
vals AS (SELECT DISTINCT model_name, p FROM scored WHERE p IS NOT NULL),
tot AS (SELECT model_name, sum(y) AS n1, sum(1 - y) AS n0 FROM scored WHERE p IS NOT NULL GROUP BY model_name)
SELECT v.model_name, v.p AS score,
  CASE WHEN t.n1 > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_name = v.model_name AND s.p >= v.p
    AND s.y = 1) / t.n1 END AS tpr,
  CASE WHEN t.n0 > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_name = v.model_name AND s.p >= v.p
    AND s.y = 0) / t.n0 END AS fpr
FROM vals v JOIN tot t ON v.model_name = t.model_name"""
)

CALIBRATION_TABLE_SQL = (
    _SCORED
    + """
SELECT CAST(least(floor(p * 10) + 1, 10) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
  avg(p) AS mean_score, avg(y) AS churn_rate
FROM scored WHERE p IS NOT NULL GROUP BY 1"""
)

SCORE_DRIFT_BETWEEN_RUNS_SQL = """
WITH per_id AS (
  SELECT model_name, id, count(DISTINCT scored_at) AS times,
    arg_min_null(churn_prob, (epoch_us(scored_at), -score_id)) AS first_p,
    arg_max_null(churn_prob, (epoch_us(scored_at), score_id)) AS latest_p
  FROM churn_scores GROUP BY model_name, id
)
SELECT model_name, CAST(count(*) FILTER (WHERE times >= 2) AS BIGINT) AS rescored_ids,
  avg(abs(latest_p - first_p)) FILTER (WHERE times >= 2) AS mean_abs_change
FROM per_id GROUP BY model_name"""

ASSIGN_RISK_TIER_SQL = (
    _SCORED + f"\nSELECT id, p AS churn_prob, CAST(y AS INTEGER) AS actual_churn, {_TIER_SQL} AS risk_segment FROM scored"
)

RISK_SUMMARY_SQL = (
    _SCORED
    + f"""
SELECT risk_segment, CAST(count(*) AS BIGINT) AS count,
  count(*) / (SELECT count(*) FROM scored) * 100 AS pct_of_portfolio,
  avg(y) * 100 AS actual_churn_rate, avg(p) AS avg_predicted_prob
FROM (SELECT *, {_TIER_SQL} AS risk_segment FROM scored)
WHERE risk_segment IS NOT NULL GROUP BY risk_segment"""
)

SEGMENT_STRATEGY_SQL = (
    _SCORED
    + """
SELECT r.risk_segment, CAST(count(*) AS BIGINT) AS count, avg(x.y) AS actual_churn_rate,
  avg(x.p) AS avg_churn_prob, r.discount_strategy, r.campaign_focus
FROM (SELECT s.*, (SELECT max(lower_cut) FROM retention_playbook WHERE lower_cut <= s.p) AS cut
      FROM scored s WHERE s.p IS NOT NULL) x
JOIN retention_playbook r ON r.lower_cut = x.cut
GROUP BY r.risk_segment, r.discount_strategy, r.campaign_focus"""
)

RISK_BAND_SUMMARY_SQL = (
    _SCORED
    + """
SELECT CASE WHEN p < 0.2 THEN 'VERY LOW' WHEN p < 0.4 THEN 'LOW RISK' WHEN p < 0.7 THEN 'MEDIUM RISK'
  ELSE 'HIGH RISK' END AS band, CAST(count(*) AS BIGINT) AS customers, avg(y) AS churn_rate, avg(p) AS avg_prob
FROM scored WHERE p IS NOT NULL GROUP BY 1"""
)

_FILTERED = f"""
filtered AS (
  SELECT id, p AS churn_prob, risk_segment, status FROM (
    SELECT id, p, {_TIER_SQL} AS risk_segment, {_STATUS_SQL} AS status FROM scored)
  WHERE p BETWEEN 0.2 AND 0.9 AND risk_segment = 'High Risk' AND status = 'Churned'
)"""

FILTER_CUSTOMERS_SQL = _SCORED + "," + _FILTERED + "\nSELECT * FROM filtered"

SELECTION_KPIS_SQL = (
    _SCORED
    + ","
    + _FILTERED
    + """
SELECT CAST(count(*) AS BIGINT) AS customers,
  CAST(round(CAST(avg(CASE WHEN status = 'Churned' THEN 1.0 ELSE 0.0 END) * 100 AS DECIMAL(18, 9)), 1) AS DOUBLE)
    AS churn_pct,
  CAST(round(CAST(avg(churn_prob) AS DECIMAL(18, 9)), 3) AS DOUBLE) AS avg_score
FROM filtered"""
)

CUSTOMER_PAGE_SQL = (
    _SCORED
    + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p DESC NULLS LAST, id ASC) AS BIGINT) AS position, id,
    {_ROUND3_SQL} AS churn_prob, {_TIER_SQL} AS risk_segment, {_STATUS_SQL} AS status
  FROM scored WHERE contains(lower(id), 'ab'))
WHERE position BETWEEN 16 AND 30"""
)

CAMPAIGN_WAVES_SQL = (
    _SCORED
    + """
SELECT id, churn_prob, rank,
  CAST(CASE WHEN rank <= 200 THEN 1 WHEN rank <= 500 THEN 2 ELSE 3 END AS INTEGER) AS wave
FROM (SELECT id, p AS churn_prob, CAST(row_number() OVER (ORDER BY p DESC, id ASC) AS BIGINT) AS rank
      FROM scored WHERE p >= 0.35)"""
)

DASHBOARD_TABLES_REFRESH_SQL = (
    _SCORED
    + f"""
SELECT id AS customer_id, {_ROUND3_SQL} AS predicted_churn_prob,
  CASE WHEN y = 1 THEN 'Churned' ELSE 'Not Churned' END AS actual_status, {_TIER_SQL} AS risk_segment
FROM scored"""
)
