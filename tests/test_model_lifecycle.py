"""Search over settings, retraining with new churn, and the features behind single customers' risk."""

from __future__ import annotations

import datetime
import random

import pytest

from churnwise.operators.models import classifier_stage
from churnwise.plans import modeling
from churnwise.plans.feature_jobs import full_base
from tests.conftest import sf_dir


def test_models_that_are_fitted_side_by_side_share_the_cores(spark):
    cores, rows = spark.sparkContext.defaultParallelism, spark.range(1000).repartition(97)
    parts = [modeling.md.in_few_parts(rows, at_once).rdd.getNumPartitions() for at_once in (1, 2, 1000)]
    assert parts == [min(97, cores), min(97, -(-cores // 2)), 1] and modeling.md.in_few_parts(rows).count() == 1000


def test_risk_drivers_add_up_to_the_distance_from_the_mean(spark):
    d = sf_dir("sf0.01")
    rows = modeling.customer_risk_drivers(spark, d, nsim=10).collect()
    assert rows and all(r.churn_prob >= 0.35 and r.contribution > 0 for r in rows)
    model, _ = modeling.trained(spark, d)
    scores = {r.id: r.p for r in modeling.md.score(model, full_base(spark, d)).collect()}
    mean = sum(scores.values()) / len(scores)
    assert all(abs(r.churn_prob - r.total_contribution - mean) < 1e-9 and r.churn_prob == scores[r.id] for r in rows)
    used = {r.feature for r in modeling.tree_importance_detail(spark, d).collect()}
    assert {r.feature for r in rows} <= used
    for key in {r.id for r in rows}:
        own = sorted((r.position, -r.contribution) for r in rows if r.id == key)
        assert [p for p, _ in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda x: x[1])
    assert {r.id for r in rows} == {i for i, p in scores.items() if p >= 0.35}
