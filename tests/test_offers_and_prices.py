"""Effect of offers per risk tier and churn by price change."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from churnwise.functions.columns import normal_two_sided
from churnwise.plans import offer_effects, price_sensitivity
from tests.conftest import assert_rows_match, duck_connection, rows_of_duck, rows_of_spark, sf_dir


def test_normal_tail_matches_the_error_function(spark):
    zs = [0.0, 1e-9, 0.5, -1.0, 1.959963984540054, 2.999, 3.0, 3.001, -5.0, 12.0, 37.0]
    rows = spark.createDataFrame([(z,) for z in [*zs, None]], "z double").select("z", normal_two_sided("z").alias("p")).collect()
    for row in rows:
        assert row.p is None if row.z is None else row.p == pytest.approx(math.erfc(abs(row.z) / math.sqrt(2)), rel=1e-11, abs=0)


def test_shares_of_a_worked_example(spark):
    # 30 of 100 against 45 of 100: z = -0.15 / sqrt(0.375 * 0.625 * 0.02), two-sided p = 0.0285.
    rows = [("a", i < 100, int(i % 100 < (30 if i < 100 else 45))) for i in range(200)]
    rows += [("only treated", True, 1), ("only treated", True, 0), ("all stay", True, 0), ("all stay", False, 0), ("a", True, None)]
    got = {r.tier: r for r in offer_effects.compare_shares(spark.createDataFrame(rows, "tier string, t boolean, y int"), "y", "t", "tier").collect()}
    assert tuple(got["a"])[1:5] == (100, 100, 0.30, 0.45)
    assert got["a"].p_value == pytest.approx(math.erfc(0.15 / math.sqrt(0.375 * 0.625 * 0.02) / math.sqrt(2)), rel=1e-10)
    assert round(got["a"].p_value, 4) == 0.0285
    assert tuple(got["only treated"])[1:] == (2, 0, 0.5, None, None, None)
    assert tuple(got["all stay"])[1:] == (1, 1, 0.0, 0.0, 0.0, None)


def test_offer_effect_matches_sql(spark):
    d = sf_dir("sf0.01")
    got = rows_of_spark(offer_effects.offer_effect_by_tier(spark, d))
    assert_rows_match(got, rows_of_duck(duck_connection(d), offer_effects.OFFER_EFFECT_SQL), ["risk_segment"])
    for r in got:
        pooled = (r["churn_offered"] * r["offered"] + r["churn_not_offered"] * r["not_offered"]) / (r["offered"] + r["not_offered"])
        z = r["difference"] / math.sqrt(pooled * (1 - pooled) * (1 / r["offered"] + 1 / r["not_offered"]))
        assert r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_price_report_matches_sql(spark):
    d = sf_dir("sf0.01")
    got = rows_of_spark(price_sensitivity.price_sensitivity_report(spark, d))
    assert_rows_match(got, rows_of_duck(duck_connection(d), price_sensitivity.PRICE_SENSITIVITY_SQL), ["price_column", "change_pct"])


def test_price_changes_of_a_worked_example(spark):
    day = lambda n: datetime.date(2015, n, 1)
    rows = [
        ("a", day(1), None), ("a", day(2), 1.0), ("a", day(2), 3.0), ("a", day(5), 2.5), ("a", day(6), math.nan), ("a", day(7), math.inf),
        ("b", day(1), 4.0), ("b", day(1), 5.0), ("c", day(3), 0.0), ("c", day(1), 7.0),
    ]
    random.Random(1).shuffle(rows)
    names = [c for c in price_sensitivity.PRICE_COLUMNS if c != "price_p1_fix"]
    history = spark.createDataFrame(rows, "id string, price_date date, price_p1_fix double").select("*", *[F.lit(None).cast("double").alias(c) for c in names])
    got = {tuple(r) for r in price_sensitivity.price_changes(history).collect()}
    assert got == {("a", "price_p1_fix", 2.0, 2.5), ("c", "price_p1_fix", 7.0, 0.0)}
