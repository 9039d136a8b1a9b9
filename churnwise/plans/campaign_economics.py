"""Campaign-economics jobs over the current model scores and the raw
revenue baseline: ROI per threshold, the what-if grid and their views.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame.
Report jobs also publish their tables as one versioned group (see
:mod:`churnwise.sources.storage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import economics as econ
from churnwise.operators.evaluation import target_counts as _target_counts
from churnwise.operators.segments import segment_strategy as _segment_strategy
from churnwise.plans import inputs
from churnwise.plans.sql_common import (
    BASELINE_SQL,
    CLEAN_ACCOUNTS_SQL,
    DISTINCT_PRICES_SQL,
    GRID_INPUT_SQL,
    scored_set_sql,
    target_counts_sql,
    thresholds_sql,
    with_ctes,
)
from churnwise.sources.storage import cut_lineage, group_dir, publish_tables, read_published
from churnwise.sources.tables import read_table


def baseline_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer and loss per churner from the raw, uncapped means."""
    return econ.baseline_revenue(inputs.accounts(spark, data_dir), inputs.price_history(spark, data_dir))


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a score at or above each threshold (0.05 to 0.95) and the churners among them."""
    return _target_counts(inputs.scored(spark, data_dir)).select("threshold", "targeted", "churners")


def roi_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign return per threshold 0.15 to 0.40 at 15% discount, 50% success, 50 per contact."""
    return econ.roi_by_threshold(inputs.scored(spark, data_dir), baseline_revenue(spark, data_dir))


def best_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROI-report row with the largest net benefit (lowest threshold on a tie)."""
    return econ.best_scenario(roi_scenarios(spark, data_dir))


def flat_value_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and ROI per threshold with a fixed 15,000 value per saved customer."""
    return econ.flat_value_roi(inputs.scored(spark, data_dir))


def project_to_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best scenario scaled from the scored customers to all distinct accounts."""
    return econ.project_to_population(
        best_scenario(spark, data_dir), inputs.scored(spark, data_dir), inputs.population(spark, data_dir)
    )


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight headline figures of the campaign decision."""
    return econ.business_summary(
        baseline_revenue(spark, data_dir), best_scenario(spark, data_dir), project_to_population(spark, data_dir)
    )


def retention_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROI per targeting threshold, published together with the eight-row
    business summary and the tier strategy table; returns the scenario table."""
    scenarios = roi_scenarios(spark, data_dir)
    strategy = _segment_strategy(inputs.scored(spark, data_dir), read_table(spark, data_dir, "retention_playbook"))
    root = group_dir(spark, data_dir, "retention_roi_report")
    publish_tables(
        spark,
        root,
        {
            "scenarios": scenarios,
            "business_summary": business_summary(spark, data_dir),
            "tier_strategy": strategy,
        },
    )
    return read_published(spark, root, "scenarios").orderBy("threshold")


def sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 120-scenario grid: thresholds 0.25-0.40 x discounts 5-30% x success 30-70%."""
    return econ.sensitivity_grid(inputs.scored(spark, data_dir), baseline_revenue(spark, data_dir))


def discount_sensitivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if grid with its top-10 lists, one-factor slices, pivot and
    recommended scenario, published as one group; returns the grid."""
    stored = cut_lineage(sensitivity_grid(spark, data_dir))
    root = group_dir(spark, data_dir, "discount_sensitivity_report")
    publish_tables(
        spark,
        root,
        {
            "grid": stored,
            "top_scenarios": econ.top_scenarios(stored),
            "slices": econ.scenario_slice(stored),
            "pivot": econ.sensitivity_pivot(stored),
            "recommended": econ.recommend_scenario(stored),
        },
    )
    return read_published(spark, root, "grid").orderBy(*econ.GRID_ORDER)


def top_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best scenarios by ROI and ten by net benefit."""
    return econ.top_scenarios(sensitivity_grid(spark, data_dir))


def scenario_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts at 50% success and success rates at 15% discount, threshold 0.35."""
    return econ.scenario_slice(sensitivity_grid(spark, data_dir))


def recommend_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best net benefit at threshold 0.35, 50% success, discount 10, 15 or 20%."""
    return econ.recommend_scenario(sensitivity_grid(spark, data_dir))


def sensitivity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net benefit by discount and success rate at threshold 0.35."""
    return econ.sensitivity_pivot(sensitivity_grid(spark, data_dir))


def scenario_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scenario at threshold 0.30, 10% discount, 60% success, net in millions."""
    return econ.scenario_lookup(sensitivity_grid(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and the best flat-value threshold."""
    scored = inputs.scored(spark, data_dir)
    return econ.executive_summary(scored, econ.flat_value_roi(scored))


def campaign_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the best threshold's row of the ROI report with the projected
    full-base benefit beside it."""
    best = best_scenario(spark, data_dir)
    proj = project_to_population(spark, data_dir).select(F.col("net_benefit").alias("full_base_net_benefit"))
    return best.crossJoin(proj)


# --- Reference SQL of what the jobs return (DuckDB dialect) -----------------

BASELINE_REVENUE_SQL = with_ctes(CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, BASELINE_SQL) + "\nSELECT * FROM baseline"

TARGET_COUNTS_SQL = (
    with_ctes(
        scored_set_sql(),
        thresholds_sql([f"{k / 100:.2f}" for k in range(5, 100, 5)]),
        target_counts_sql(),
    )
    + "\nSELECT threshold, targeted, churners FROM counts"
)

_ROI_CTES = with_ctes(
    CLEAN_ACCOUNTS_SQL,
    DISTINCT_PRICES_SQL,
    scored_set_sql(),
    BASELINE_SQL,
    thresholds_sql(["0.15", "0.20", "0.25", "0.30", "0.35", "0.40"]),
    target_counts_sql(),
    """roi AS (
  SELECT c.threshold, c.targeted AS customers_targeted, c.churners AS churners_in_target,
    CASE WHEN c.targeted = 0 THEN 0.0 ELSE c.churners / c.targeted END AS precision,
    50.0 * c.targeted AS campaign_cost,
    c.churners * 0.5 * b.loss_per_churner AS revenue_saved,
    c.targeted * 0.5 * b.revenue_per_customer * 0.15 AS discount_cost,
    c.churners * 0.5 * b.loss_per_churner - c.targeted * 0.5 * b.revenue_per_customer * 0.15
      - 50.0 * c.targeted AS net_benefit
  FROM counts c CROSS JOIN baseline b
),
roi_full AS (
  SELECT *, CASE WHEN campaign_cost = 0 THEN 0.0 ELSE net_benefit / campaign_cost * 100 END AS roi_percent
  FROM roi
),
best AS (SELECT * FROM roi_full ORDER BY net_benefit DESC, threshold ASC LIMIT 1),
projection AS (
  SELECT p.population / s.scored_rows AS factor,
    b.customers_targeted * p.population / s.scored_rows AS customers_targeted,
    b.churners_in_target * p.population / s.scored_rows AS churners_in_target,
    b.campaign_cost * p.population / s.scored_rows AS campaign_cost,
    b.net_benefit * p.population / s.scored_rows AS net_benefit,
    s.churn_rate * p.population AS expected_churners,
    b.roi_percent
  FROM best b,
    (SELECT CAST(count(*) AS DOUBLE) AS scored_rows, avg(y) AS churn_rate FROM scored) s,
    (SELECT CAST(count(DISTINCT id) AS DOUBLE) AS population FROM accounts) p
)""",
)

RETENTION_ROI_REPORT_SQL = _ROI_CTES + "\nSELECT * FROM roi_full"
BEST_SCENARIO_SQL = _ROI_CTES + "\nSELECT * FROM best"
PROJECT_TO_POPULATION_SQL = _ROI_CTES + "\nSELECT * FROM projection"
BUSINESS_SUMMARY_SQL = (
    _ROI_CTES
    + """
SELECT 'revenue_per_customer' AS metric, revenue_per_customer AS value, 'EUR' AS unit FROM baseline
UNION ALL SELECT 'loss_per_churner', loss_per_churner, 'EUR' FROM baseline
UNION ALL SELECT 'best_threshold', threshold, 'probability' FROM best
UNION ALL SELECT 'customers_targeted', CAST(customers_targeted AS DOUBLE), 'customers' FROM best
UNION ALL SELECT 'campaign_cost', campaign_cost, 'EUR' FROM best
UNION ALL SELECT 'net_benefit', net_benefit, 'EUR' FROM best
UNION ALL SELECT 'roi_percent', roi_percent, 'percent' FROM best
UNION ALL SELECT 'full_base_net_benefit', net_benefit, 'EUR' FROM projection"""
)

_FLAT_CTES = with_ctes(
    scored_set_sql(),
    thresholds_sql([f"{k / 100:.2f}" for k in range(10, 95, 5)]),
    target_counts_sql(),
    """flat AS (
  SELECT threshold, targeted, churners,
    churners * 0.7 * 15000 - targeted * 1040.0 AS net,
    CASE WHEN targeted > 0 THEN (churners * 0.7 * 15000 - targeted * 1040.0) / (targeted * 1040.0) * 100 END AS roi
  FROM counts
)""",
)
FLAT_VALUE_ROI_SQL = _FLAT_CTES + "\nSELECT * FROM flat"
EXECUTIVE_SUMMARY_SQL = (
    _FLAT_CTES
    + """
SELECT s.customers, s.churners, b.threshold AS best_threshold, b.net AS best_net, b.roi AS best_roi
FROM (SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS churners
      FROM scored) s,
     (SELECT * FROM flat ORDER BY net DESC, threshold ASC LIMIT 1) b"""
)

DISCOUNT_SENSITIVITY_REPORT_SQL = GRID_INPUT_SQL + "\nSELECT * FROM grid_full"
TOP_SCENARIOS_SQL = (
    GRID_INPUT_SQL
    + """
SELECT * FROM (
  SELECT 'roi' AS ranking, CAST(row_number() OVER (ORDER BY roi_pct DESC, threshold, discount_pct,
    success_rate_pct) AS INTEGER) AS position, * FROM grid_full)
WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'net_benefit' AS ranking, CAST(row_number() OVER (ORDER BY net_benefit DESC, threshold, discount_pct,
    success_rate_pct) AS INTEGER) AS position, * FROM grid_full)
WHERE position <= 10"""
)
SCENARIO_SLICE_SQL = (
    GRID_INPUT_SQL
    + """
SELECT 'discount' AS slice, * FROM grid_full WHERE threshold = 0.35 AND success_rate_pct = 50
UNION ALL
SELECT 'success' AS slice, * FROM grid_full WHERE threshold = 0.35 AND discount_pct = 15"""
)
RECOMMEND_SCENARIO_SQL = (
    GRID_INPUT_SQL
    + """
SELECT * FROM grid_full
WHERE threshold = 0.35 AND success_rate_pct = 50 AND discount_pct IN (10, 15, 20)
ORDER BY net_benefit DESC, discount_pct ASC LIMIT 1"""
)
SENSITIVITY_PIVOT_SQL = (
    GRID_INPUT_SQL
    + """
SELECT discount_pct,
  max(net_benefit) FILTER (WHERE success_rate_pct = 30) AS retention_30,
  max(net_benefit) FILTER (WHERE success_rate_pct = 40) AS retention_40,
  max(net_benefit) FILTER (WHERE success_rate_pct = 50) AS retention_50,
  max(net_benefit) FILTER (WHERE success_rate_pct = 60) AS retention_60,
  max(net_benefit) FILTER (WHERE success_rate_pct = 70) AS retention_70
FROM grid_full WHERE threshold = 0.35 GROUP BY discount_pct"""
)
SCENARIO_LOOKUP_SQL = (
    GRID_INPUT_SQL
    + """
SELECT *, net_benefit / 1e6 AS net_benefit_millions FROM grid_full
WHERE threshold = 0.30 AND discount_pct = 10 AND success_rate_pct = 60"""
)
