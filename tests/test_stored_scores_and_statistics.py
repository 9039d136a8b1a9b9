"""Quantiles, the current-score table, scoring with absent columns and smoothed attributions."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F
from churnwise.operators.recipe import apply_recipe, fit_recipe
from churnwise.operators.stats import exact_quantiles
from churnwise.plans.feature_jobs import labelled_base
from churnwise.plans.score_reports import current_scores
from churnwise.sources.schemas import CHURN_SCORES
from tests.conftest import sf_dir


def test_quantiles_equal_interpolated_order_statistics(spark):
    rng = np.random.default_rng(3)
    groups = {"spread": rng.normal(size=501), "tied": np.repeat([1.0, 2.0, 2.0, 9.0], 50), "single": np.array([4.0]), "pair": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    probs = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "column_name string, value double").repartition(7), probs).collect()
    assert len(got) == len(groups) * len(probs)
    for row in got:
        assert row.n == len(groups[row.column_name])
        assert np.isclose(row.quantile, np.quantile(groups[row.column_name], row.prob), rtol=1e-12, atol=1e-12)


def test_deliveries_merge_into_the_current_score_table(spark, tmp_path):
    at = lambda day: datetime.datetime(2016, 1, day)
    first = [(1, "a", "m", at(5), 0.5), (2, "b", "m", at(5), 0.1)]
    second = [(3, "a", "m", at(3), 0.9), (4, "b", "m", at(6), None), (5, "c", "m", at(1), 0.2)]
    stored = []
    for rows in (first, second, second):
        spark.createDataFrame(rows, CHURN_SCORES).write.mode("overwrite").parquet(f"{tmp_path}/churn_scores.parquet")
        stored.append({r.id: (r.score_id, r.churn_prob) for r in current_scores(spark, str(tmp_path)).collect()})
    assert stored[0] == {"a": (1, 0.5), "b": (2, 0.1)}
    assert stored[1] == stored[2] == {"a": (1, 0.5), "b": (4, None), "c": (5, 0.2)}


def test_absent_columns_are_scored_as_missing(spark):
    base = labelled_base(spark, sf_dir("sf0.001"))
    state = fit_recipe(base)
    absent = ["date_activ", "origin_up", "price_p1_fix_mean", "has_gas", "cons_12m"]
    nulls = base.withColumns({c: F.lit(None).cast(base.schema[c].dataType) for c in absent})
    without = apply_recipe(base.drop(*absent).withColumn("unknown", F.lit(1)), state)
    assert without.columns == ["id", "churn", *state.selected]
    assert without.exceptAll(apply_recipe(nulls, state)).isEmpty() and without.count() == base.count()
