"""NaN, infinities, constant columns and near-equal columns; new customers in training."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.functions.columns import clamp
from churnwise.operators.profiling import correlation_matrix, welch_ttest
from churnwise.plans import feature_jobs


def test_clamp_leaves_nan_for_imputation(spark):
    df = spark.createDataFrame([(-9.0,), (9.0,), (math.nan,), (None,), (0.5,)], "v double")
    got = [r[0] for r in df.select(clamp("v", F.lit(0.0), F.lit(1.0))).collect()]
    assert got[:2] == [0.0, 1.0] and math.isnan(got[2]) and got[3:] == [None, 0.5]


def test_correlation_with_an_infinity_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.1, math.inf), (3.0, 6.0, 2.0)], "a double, b double, c double")
    corr = {(r.x, r.y): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr["a", "b"] == pytest.approx(0.9994, abs=1e-3)
    assert corr["a", "c"] is corr["c", "b"] is corr["c", "c"] is None


def test_welch_test_survives_constant_and_missing_columns(spark):
    rows = [(i % 2, 5.0, None, float(i * i % 7 + (i % 2))) for i in range(40)]
    df = spark.createDataFrame(rows, "churn int, constant double, missing double, varied double")
    got = {r.column_name: r for r in welch_ttest(df, ["constant", "missing", "varied"]).collect()}
    assert got["constant"].p_value is None and got["missing"].t is None
    assert 0 <= got["varied"].p_value <= 1


def test_of_near_equal_columns_the_less_telling_one_goes(spark, monkeypatch):
    # c repeats b exactly, so they tie; d is a noisy copy of a.
    rows = [(str(i), i % 2, float(i % 2 + i % 5), float(i), float(i), float(i % 2 + i % 5) + (i % 3) * 0.2) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, churn int, a double, b double, c double, d double")
    monkeypatch.setattr(feature_jobs, "NUMERIC_COLUMNS", ["a", "b", "c", "d"])
    monkeypatch.setattr(feature_jobs, "_labelled_filled", lambda *_: df)
    kept = {r.column_name: r.kept for r in feature_jobs.prune_correlated(spark, "unused").collect()}
    assert kept == {"a": True, "b": True, "c": False, "d": False}
