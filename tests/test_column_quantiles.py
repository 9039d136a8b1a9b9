"""Quantiles of whole columns on tables that are large enough to be narrowed down first."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import stats

PROBS = [0.25, 0.5, 0.75]


def _table(spark, rows=30_000):
    place = F.col("id")
    return spark.range(rows).select(
        (F.xxhash64(place) / 1e15).alias("spread"),
        F.when(place % 10 == 0, 1.0).otherwise(0.0).alias("flag"),
        F.when(place % 7 == 0, F.lit(float("nan"))).when(place % 7 == 1, None).otherwise(F.sqrt(place)).alias("gaps"),
        F.when(place % 2 == 0, 5.0).otherwise(-5.0).alias("halves"),
        F.when(place % 3 == 0, F.lit(float("inf"))).otherwise(place.cast("double")).alias("endless"),
        F.when(place < 2, place).alias("rare"),
        F.lit(None).cast("double").alias("absent"),
    )


def test_narrowed_quantiles_are_exact(spark):
    table = _table(spark).cache()
    got = stats.column_quantiles(table, table.columns, PROBS)
    values = table.toPandas().astype(float)
    for name in table.columns[:-1]:
        column = values[name].dropna().to_numpy()
        for p in PROBS:
            low, high = (np.quantile(column, p, method=side) for side in ("lower", "higher"))
            assert got[name, p] == pytest.approx(low if low == high else np.quantile(column, p), rel=1e-12), (name, p)
    assert not [name for name, _ in got if name == "absent"]


def test_few_values_are_left_to_sort(spark, monkeypatch):
    ranked, sorted_values = stats._ranked_values, []

    def counted(long, *rest):
        sorted_values.append(long.distinct().count())
        return ranked(long, *rest)

    monkeypatch.setattr(stats, "_ranked_values", counted)
    stats.medians(_table(spark), ["spread"])
    assert len(sorted_values) == 1 and sorted_values[0] < 300
