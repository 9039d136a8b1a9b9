"""Score evaluation, segmentation and campaign economics against their
reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnwise.plans import campaign_economics as ce
from churnwise.plans import score_reports as sr
from tests.conftest import assert_rows_match, duck_connection, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("baseline_revenue", ce.baseline_revenue, ce.BASELINE_REVENUE_SQL, None),
    ("target_counts", ce.target_counts, ce.TARGET_COUNTS_SQL, ["threshold"]),
    ("retention_roi_report", ce.retention_roi_report, ce.RETENTION_ROI_REPORT_SQL, ["threshold"]),
    ("best_scenario", ce.best_scenario, ce.BEST_SCENARIO_SQL, None),
    ("project_to_population", ce.project_to_population, ce.PROJECT_TO_POPULATION_SQL, None),
    ("business_summary", ce.business_summary, ce.BUSINESS_SUMMARY_SQL, ["metric"]),
    ("flat_value_roi", ce.flat_value_roi, ce.FLAT_VALUE_ROI_SQL, ["threshold"]),
    ("executive_summary", ce.executive_summary, ce.EXECUTIVE_SUMMARY_SQL, None),
    (
        "discount_sensitivity_report",
        ce.discount_sensitivity_report,
        ce.DISCOUNT_SENSITIVITY_REPORT_SQL,
        ["threshold", "discount_pct", "success_rate_pct"],
    ),
    ("top_scenarios", ce.top_scenarios, ce.TOP_SCENARIOS_SQL, ["ranking", "position"]),
    ("scenario_slice", ce.scenario_slice, ce.SCENARIO_SLICE_SQL, ["slice", "discount_pct", "success_rate_pct"]),
    ("recommend_scenario", ce.recommend_scenario, ce.RECOMMEND_SCENARIO_SQL, None),
    ("sensitivity_pivot", ce.sensitivity_pivot, ce.SENSITIVITY_PIVOT_SQL, ["discount_pct"]),
    ("scenario_lookup", ce.scenario_lookup, ce.SCENARIO_LOOKUP_SQL, None),
    ("confusion_matrix", sr.confusion_matrix, sr.CONFUSION_MATRIX_SQL, ["predicted", "actual"]),
    ("classification_metrics", sr.classification_metrics, sr.CLASSIFICATION_METRICS_SQL, ["model_name"]),
    ("roc_auc", sr.roc_auc, sr.ROC_AUC_SQL, ["model_name"]),
    ("metrics_report", sr.metrics_report, sr.METRICS_REPORT_SQL, ["metric"]),
    ("score_summary_by_class", sr.score_summary_by_class, sr.SCORE_SUMMARY_BY_CLASS_SQL, ["actual"]),
    ("score_histogram", sr.score_histogram, sr.SCORE_HISTOGRAM_SQL, ["bin", "actual"]),
    ("threshold_sweep", sr.threshold_sweep, sr.THRESHOLD_SWEEP_SQL, ["threshold"]),
    ("operating_points", sr.operating_points, sr.OPERATING_POINTS_SQL, ["threshold"]),
    ("roc_curve", sr.roc_curve, sr.ROC_CURVE_SQL, ["model_name", "score"]),
    ("calibration_table", sr.calibration_table, sr.CALIBRATION_TABLE_SQL, ["bin"]),
    ("score_drift_between_runs", sr.score_drift_between_runs, sr.SCORE_DRIFT_BETWEEN_RUNS_SQL, ["model_name"]),
    ("assign_risk_tier", sr.assign_risk_tier, sr.ASSIGN_RISK_TIER_SQL, ["id"]),
    ("risk_summary", sr.risk_summary, sr.RISK_SUMMARY_SQL, ["risk_segment"]),
    ("segment_strategy", sr.segment_strategy, sr.SEGMENT_STRATEGY_SQL, ["risk_segment"]),
    ("risk_band_summary", sr.risk_band_summary, sr.RISK_BAND_SUMMARY_SQL, ["band"]),
    ("filter_customers", sr.filter_customers, sr.FILTER_CUSTOMERS_SQL, ["id"]),
    ("selection_kpis", sr.selection_kpis, sr.SELECTION_KPIS_SQL, None),
    ("customer_page", sr.customer_page, sr.CUSTOMER_PAGE_SQL, ["position"]),
    ("campaign_waves", sr.campaign_waves, sr.CAMPAIGN_WAVES_SQL, ["id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    d = sf_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck_connection(d), sql)
    assert_rows_match(got, want, keys, rel=1e-9, abs_tol=1e-9)


def test_current_scores_upsert_is_order_free(spark):
    """The merged current score depends only on the set of delivered rows."""
    from pyspark.sql import functions as F

    d = sf_dir("sf0.01")
    a = rows_of_spark(sr.current_scores(spark, d))
    shuffled = spark.read.parquet(f"{d}/churn_scores.parquet").repartition(7, F.rand(3))
    from churnwise.operators.assemble import current_scores

    b = rows_of_spark(current_scores(shuffled))
    assert_rows_match(b, a, ["model_name", "id"])
    con = duck_connection(d)
    want = rows_of_duck(
        con,
        """SELECT model_name, id, score_id, churn_prob FROM (
             SELECT *, row_number() OVER (PARTITION BY model_name, id ORDER BY scored_at DESC, score_id DESC) rn
             FROM churn_scores) WHERE rn = 1""",
    )
    got = [{k: r[k] for k in ("model_name", "id", "score_id", "churn_prob")} for r in a]
    assert_rows_match(got, want, ["model_name", "id"])
