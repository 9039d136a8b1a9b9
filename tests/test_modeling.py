"""Invariants of the split, folds, SMOTE, training and explanations.

These steps depend on seeded draws or a fitted model, so they are checked by
laws rather than exact values: brute force for the nearest neighbours, exact
counts for the split and folds, additivity for Shapley values, and identical
scores for a reloaded model.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import sampling as sp
from churnwise.operators.evaluation import roc_auc
from churnwise.plans import modeling as mdl
from tests.conftest import sf_dir


def test_split_is_exact_per_class_and_partition_free(spark):
    d = sf_dir("sf0.01")
    labelled = spark.read.parquet(f"{d}/churn_outcomes.parquet").select("id", "churn")
    a = sp.stratified_split(labelled).collect()
    b = sp.stratified_split(labelled.repartition(13, F.rand(7))).collect()
    assert {r["id"]: r["split"] for r in a} == {r["id"]: r["split"] for r in b}
    for cls in (0, 1):
        rows = [r for r in a if r["churn"] == cls]
        assert sum(r["split"] == "train" for r in rows) == math.floor(len(rows) * 0.8)


def test_folds_are_balanced_within_class(spark):
    rows = [(f"id{i:04d}", int(i % 7 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "id string, churn int")
    folds = sp.stratified_folds(df).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in folds if r["churn"] == cls and r["fold"] == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(300, 3)) * np.array([10.0, 1.0, 0.1])
    # Repeated points and a tight cluster make ties and dense blocks.
    pts[10] = pts[11]
    pts[200:260, 0] = 3.0
    rows = [(f"p{i:03d}", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    got = sp.exact_knn(df, ["a", "b", "c"], "id", k=5, cell_points=16).collect()
    by_id: dict[str, list[tuple[int, float]]] = {}
    for r in got:
        by_id.setdefault(r["id"], []).append((r["nbr_rank"], r["dist"]))
    for i, p in enumerate(pts):
        dist = np.sqrt(((pts - p) ** 2).sum(axis=1))
        dist[i] = np.inf
        want = np.sort(dist)[:5]
        have = [dd for _, dd in sorted(by_id[f"p{i:03d}"])]
        assert np.allclose(have, want, rtol=1e-12, atol=1e-12)


def test_smote_rows_lie_between_churners(spark):
    rows = [(f"c{i}", 1, float(i), float(2 * i)) for i in range(8)] + [(f"n{i}", 0, float(i), 0.0) for i in range(40)]
    df = spark.createDataFrame(rows, "id string, churn int, x double, y double")
    out = sp.smote(df, ["x", "y"], k=3).collect()
    syn = [r for r in out if r["synthetic"]]
    assert len(syn) == math.floor(0.5 * 40) - 8
    for r in syn:
        # Churners lie on y = 2x with x in [0, 7]; interpolation stays on that segment.
        assert abs(r["y"] - 2 * r["x"]) < 1e-9 and 0 <= r["x"] <= 7
        assert r["churn"] == 1
    assert sum(not r["synthetic"] for r in out) == len(rows)


@pytest.fixture(scope="module")
def trained_sf001(spark):
    d = sf_dir("sf0.01")
    metrics = {r["metric"]: r["value"] for r in mdl.churn_model_training(spark, d).collect()}
    return d, metrics


def test_training_metrics_and_signal(trained_sf001):
    _, metrics = trained_sf001
    assert set(metrics) == {"roc_auc", "accuracy", "precision", "recall", "f1"}
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
    assert metrics["roc_auc"] >= 0.60


def test_reloaded_model_scores_holdout_identically(spark, trained_sf001):
    d, metrics = trained_sf001
    model, version = mdl.trained(spark, d, "gbt_tuned")
    split = mdl.stratified_split(spark, d).filter(F.col("split") == "test").select("id")
    from churnwise.operators.models import score
    from churnwise.plans.feature_jobs import labelled_base

    fresh = score(model, labelled_base(spark, d).join(split, "id", "left_semi")).select("id", "p")
    stored = spark.read.parquet(f"{version}/holdout_scores").select("id", F.col("probability").alias("q"))
    diffs = fresh.join(stored, "id").select(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert diffs == 0.0
    auc = roc_auc(fresh.join(labelled_base(spark, d).select("id", F.col("churn").alias("y")), "id")).first()["roc_auc"]
    assert abs(auc - metrics["roc_auc"]) < 1e-12


def test_holdout_size_per_class(spark, trained_sf001):
    d, _ = trained_sf001
    split = mdl.stratified_split(spark, d).collect()
    for cls in (0, 1):
        n = sum(1 for r in split if r["churn"] == cls)
        assert sum(1 for r in split if r["churn"] == cls and r["split"] == "test") == n - math.floor(0.8 * n)


def test_explanations_start_from_the_holdout_stored_with_the_model(spark, trained_sf001, monkeypatch):
    d, _ = trained_sf001
    monkeypatch.delattr(mdl, "labelled_base")
    model, version, features = mdl.holdout_features(spark, d)
    assert {r.id for r in features.collect()} == {r.id for r in mdl.holdout_ids(spark, version).collect()}
    assert set(model.stages[0].state().selected) <= set(features.columns)


def test_shap_values_add_up(spark, trained_sf001):
    d, _ = trained_sf001
    values = mdl.shap_values(spark, d)
    sums = values.groupBy("id").agg(F.sum("shap_value").alias("s"))
    model, version = mdl.trained(spark, d, "gbt_tuned")
    scores = spark.read.parquet(f"{version}/holdout_scores").select("id", F.col("probability").alias("p"))
    mean_p = scores.agg(F.avg("p")).first()[0]
    worst = sums.join(scores, "id").select(F.max(F.abs(F.col("s") - (F.col("p") - mean_p)))).first()[0]
    assert worst < 1e-9


def test_unused_feature_has_zero_permutation_drop(spark, trained_sf001):
    d, _ = trained_sf001
    perm = {r["feature"]: r for r in mdl.permutation_importance(spark, d).collect()}
    used = {r["feature"] for r in mdl.tree_importance_detail(spark, d).collect()}
    for f, r in perm.items():
        if f not in used:
            assert r["drop"] == 0.0


def test_study_prepares_the_customers_once_for_all_models(spark, tmp_path, monkeypatch):
    given, made = [], object()

    def fit(spark, data_dir, name, estimator, standardize=False, prepared=None):
        given.append((name, prepared))
        if len(given) == 2:
            raise InterruptedError
        return None, ""

    monkeypatch.setattr(mdl, "train_and_holdout", lambda *_: (None, None))
    monkeypatch.setattr(mdl, "prepare", lambda *_: made)
    monkeypatch.setattr(mdl, "train_and_save", fit)
    with pytest.raises(InterruptedError):
        mdl.model_comparison_notebook(spark, str(tmp_path))
    assert given == [("gbt_tuned", made), ("compared_logit", made)]
