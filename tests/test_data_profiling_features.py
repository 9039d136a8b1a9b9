"""Ingest, assembly, profiling and feature jobs against their reference SQL."""

from __future__ import annotations

import pytest

from churnwise.plans import customer_data as cd
from churnwise.plans import feature_jobs as fj
from churnwise.plans import profiling as pf
from tests.conftest import assert_rows_match, duck_connection, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("ingest_accounts", cd.ingest_accounts, cd.INGEST_ACCOUNTS_SQL, ["id"], 1e-12),
    ("attach_labels", cd.attach_labels, cd.ATTACH_LABELS_SQL, ["id"], 1e-12),
    ("rollup_history", cd.rollup_history, cd.ROLLUP_HISTORY_SQL, ["id"], 1e-9),
    ("customer_base", cd.customer_base, cd.CUSTOMER_BASE_SQL, ["id"], 1e-9),
    ("last_known_prices", cd.last_known_prices, cd.LAST_KNOWN_PRICES_SQL, ["id"], 1e-12),
    ("price_history_validation", cd.price_history_validation, cd.PRICE_HISTORY_VALIDATION_SQL, ["check_name"], 0),
    ("reference_integrity_check", cd.reference_integrity_check, cd.REFERENCE_INTEGRITY_CHECK_SQL, ["check_name"], 0),
    ("class_balance", pf.class_balance, pf.CLASS_BALANCE_SQL, ["churn"], 1e-12),
    ("class_means", pf.class_means, pf.CLASS_MEANS_SQL, ["column_name"], 1e-9),
    ("churn_rate_by", pf.churn_rate_by, pf.CHURN_RATE_BY_SQL, ["dimension", "level"], 1e-12),
    ("numeric_profile", pf.numeric_profile, pf.NUMERIC_PROFILE_SQL, ["column_name"], 1e-9),
    ("text_profile", pf.text_profile, pf.TEXT_PROFILE_SQL, ["column_name"], 0),
    ("missing_patterns", pf.missing_patterns, pf.MISSING_PATTERNS_SQL, ["pattern"], 0),
    ("welch_ttest", pf.welch_ttest, pf.WELCH_TTEST_STATS_SQL, ["column_name"], 1e-9),
    ("outlier_report", pf.outlier_report, pf.OUTLIER_REPORT_SQL, ["column_name"], 1e-9),
    ("drop_sparse_columns", pf.drop_sparse_columns, pf.DROP_SPARSE_COLUMNS_SQL, ["column_name"], 1e-12),
    ("temporal_features", fj.temporal_features, fj.TEMPORAL_FEATURES_SQL, ["id"], 0),
    ("consumption_features", fj.consumption_features, fj.CONSUMPTION_FEATURES_SQL, ["id"], 1e-9),
    ("economic_features", fj.economic_features, fj.ECONOMIC_FEATURES_SQL, ["id"], 1e-9),
    ("flag_features", fj.flag_features, fj.FLAG_FEATURES_SQL, ["id"], 0),
    ("lump_categories", fj.lump_categories, fj.LUMP_CATEGORIES_SQL, ["id"], 0),
    ("category_levels", fj.category_levels, fj.CATEGORY_LEVELS_SQL, ["column_name", "level"], 0),
    ("impute_median", fj.impute_median, fj.IMPUTE_MEDIAN_SQL, ["id"], 1e-9),
    ("rank_by_correlation", fj.rank_by_correlation, fj.RANK_BY_CORRELATION_SQL, ["column_name"], 1e-9),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys, tol):
    d = sf_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck_connection(d), sql)
    assert_rows_match(got, want, keys, rel=max(tol, 1e-12), abs_tol=max(tol, 1e-12))
