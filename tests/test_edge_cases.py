"""Small hand-made inputs with nulls, ties, zero denominators and
degenerate classes, checked against values worked out by hand."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from churnwise.functions.columns import risk_tier
from churnwise.operators import assemble, economics, evaluation, features, profiling
from churnwise.operators.recipe import RESERVED_LEVEL
from churnwise.sources import csv_io, ingest, schemas, storage


def test_csv_missing_markers_bad_dates_and_empty_column(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "accounts.csv")
    with open(path, "w") as fh:
        fh.write("id,cons_12m,date_activ,campaign_disc_ele\n")
        fh.write("a,10.5,2015-02-30,\n")
        fh.write("b,NA,2014-12-31,\n")
        fh.write("c,,31/12/2014,\n")
        fh.write("d,oops,NA,\n")
    schema = schemas.ACCOUNTS_RAW
    typed = csv_io.read_csv_table(spark, path, schema)
    rows = {r["id"]: r for r in typed.select("id", "cons_12m", "campaign_disc_ele").collect()}
    assert rows["a"]["cons_12m"] == 10.5
    assert rows["b"]["cons_12m"] is None and rows["c"]["cons_12m"] is None and rows["d"]["cons_12m"] is None
    assert all(r["campaign_disc_ele"] is None for r in rows.values())
    dates = csv_io.parse_dates(csv_io.read_csv_table(spark, path), ["date_activ"]).collect()
    got = {r["id"]: r["date_activ"] for r in dates}
    assert got["a"] is None and got["c"] is None and got["d"] is None and str(got["b"]) == "2014-12-31"


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame(
        [("x", 1.25, None), ("y", None, "2015-01-01")], "id string, cons_12m double, date_activ string"
    )
    csv_io.write_csv_table(df, os.path.join(folder, "t"))
    back = csv_io.read_csv_table(spark, os.path.join(folder, "t"))
    back = back.withColumn("cons_12m", F.col("cons_12m").cast("double"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_rollup_without_history_and_with_null_prices(spark):
    customers = spark.createDataFrame([("a",), ("b",)], "id string")
    labels = spark.createDataFrame([("a", 1)], "id string, churn int")
    hist = spark.createDataFrame(
        [("b", None, None, None, None, None, None), ("b", None, None, None, None, None, None)],
        "id string, price_p1_var double, price_p2_var double, price_p3_var double, "
        "price_p1_fix double, price_p2_fix double, price_p3_fix double",
    )
    rows = {r["id"]: r for r in assemble.customer_base(customers, labels, hist).collect()}
    assert rows["a"]["price_months"] is None and rows["a"]["price_p1_fix_mean"] is None
    assert rows["b"]["price_months"] == 2 and rows["b"]["price_p1_fix_mean"] is None
    assert rows["b"]["churn"] is None


def test_fences_cap_and_outliers(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in [1, 2, 3, 4, 100, None]], "x double")
    rep = features.count_outliers(df, features.outlier_fences(df, ["x"]), ["x"]).first()
    assert (rep["q1"], rep["q3"]) == (2.0, 4.0) and (rep["lower"], rep["upper"]) == (-1.0, 7.0)
    assert rep["outliers"] == 1
    capped = [r["x"] for r in features.cap_outliers(df, features.fit_fences(df, ["x"])).collect()]
    assert capped == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_mostly_zero_column_is_flattened_and_dropped(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 1), (0.0, 0), (0.0, 1), (9.0, 0)], "x double, churn int")
    capped = features.cap_outliers(df, features.fit_fences(df, ["x"]))
    assert {r["x"] for r in capped.collect()} == {0.0}
    assert features.rank_by_correlation(capped, ["x"]).count() == 0


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    med = features.fit_medians(df, ["x"])
    assert med == {"x": 2.5}
    assert [r["x"] for r in features.impute_median(df, med).collect()] == [1.0, 2.0, 3.0, 4.0, 2.5, 2.5]


def test_infinity_becomes_zero_after_imputation(spark):
    df = spark.createDataFrame([(float("inf"),), (1.0,), (None,)], "x double")
    out = [r["x"] for r in features.impute_median(df, {"x": 1.0}).collect()]
    assert out == [0.0, 1.0, 1.0]


def test_revenue_efficiency_division_by_zero_is_null(spark):
    df = spark.createDataFrame([(-100.0, 5.0), (50.0, 0.0)], "net_margin double, est_rev double")
    out = df.select(features.safe_div("est_rev", F.col("net_margin") + 100).alias("r")).collect()
    assert out[0]["r"] is None and out[1]["r"] == 0.0


def test_lump_ties_and_levels_with_null_and_unseen(spark):
    rows = [(f"L{i:02d}",) for i in range(9) for _ in range(5)]  # nine levels of 5 rows
    rows += [("T1",)] * 2 + [("T2",)] * 2 + [("rare",)] + [(None,)]
    df = spark.createDataFrame(rows, "activity_new string")
    kept = features.fit_lump(df, ["activity_new"])
    assert "T1" in kept["activity_new"] and "T2" in kept["activity_new"] and "rare" not in kept["activity_new"]
    lumped = features.lump_categories(df, kept)
    assert lumped.filter(F.col("activity_new") == "Other").count() == 1
    assert lumped.filter(F.col("activity_new").isNull()).count() == 1
    levels = features.fit_levels(lumped.filter(F.col("activity_new") != "T2"), ["activity_new"])
    enc = features.dummy_encode(
        spark.createDataFrame([("T2",), (None,), ("L01",)], "activity_new string"), levels, reserved=RESERVED_LEVEL
    ).collect()
    assert enc[0][f"activity_new_{RESERVED_LEVEL}"] == 1.0 and enc[1]["activity_new_NA"] == 1.0
    assert enc[2]["activity_new_L01"] == 1.0 and "activity_new_L00" not in enc[0].asDict()


def test_tier_cuts_go_up_and_null_has_no_tier(spark):
    df = spark.createDataFrame([(0.15,), (0.30,), (0.50,), (None,)], "p double")
    assert [r["t"] for r in df.select(risk_tier("p").alias("t")).collect()] == [
        "Medium Risk",
        "High Risk",
        "Very High Risk",
        None,
    ]


def test_threshold_above_every_score(spark):
    scored = spark.createDataFrame([("a", 0.1, 1), ("b", 0.2, 0)], "id string, p double, y int")
    base = spark.createDataFrame([(1000.0, 919.0)], "revenue_per_customer double, loss_per_churner double")
    roi = economics.roi_by_threshold(scored, base, [0.5]).first()
    assert roi["customers_targeted"] == 0 and roi["precision"] == 0.0 and roi["roi_percent"] == 0.0
    grid = economics.sensitivity_grid(scored, base, [0.5], [10], [50]).first()
    assert grid["payback_months"] is None and grid["roi_pct"] == 0.0
    sweep = evaluation.threshold_sweep(scored, [0.5]).first()
    assert (sweep["tp"], sweep["fp"], sweep["fn"], sweep["tn"]) == (0, 0, 1, 1) and sweep["f1"] == 0.0


def test_auc_ties_and_single_class(spark):
    ties = spark.createDataFrame([("a", 0.3, 1), ("b", 0.3, 0), ("c", 0.3, 1)], "id string, p double, y int")
    assert evaluation.roc_auc(ties).first()["roc_auc"] == 0.5
    one = spark.createDataFrame([("a", 0.3, 1), ("b", 0.4, 1)], "id string, p double, y int")
    assert evaluation.roc_auc(one).first()["roc_auc"] is None


def test_auc_matches_pairwise_count(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"r{i}", round(rnd.random(), 2), int(rnd.random() < 0.3)) for i in range(400)]
    df = spark.createDataFrame(rows, "id string, p double, y int")
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(evaluation.roc_auc(df).first()["roc_auc"], want, rel_tol=1e-12)
    approx = evaluation.approx_roc_auc(df).first()["roc_auc"]
    assert abs(approx - want) <= 0.005


def test_welch_skips_class_with_ten_rows(spark):
    rows = [(float(i), 0) for i in range(30)] + [(float(i), 1) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, churn int")
    assert profiling.welch_ttest(df, ["x"]).count() == 0
    rows.append((3.0, 1))
    res = profiling.welch_ttest(spark.createDataFrame(rows, "x double, churn int"), ["x"]).first()
    assert res is not None and 0.0 <= res["p_value"] <= 1.0


def test_welch_p_value_against_known_t_distribution():
    from churnwise.operators.stats import t_two_sided_p

    # Two-sided p of t = 2.0 with 10 degrees of freedom, and of t = 1.96 with 1e6 (close to normal).
    assert math.isclose(t_two_sided_p(2.0, 10.0), 0.07338803477074331, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(1.959963984540054, 1e7), 0.05, rel_tol=1e-5)


def test_white_space_of_any_kind_and_impossible_dates(spark):
    spaces = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2003\u2028\u2029\u202f\u205f\u3000"
    texts = [f"{spaces}a{spaces}b{spaces}", spaces, "", None, "\u200ba"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").orderBy("n").select(ingest.clean_text("t")).collect()
    assert [r[0] for r in rows] == [f"a{spaces}b", None, None, None, "\u200ba"]
    dates = ["2016-02-29", "2015-02-29", "2015-01-01\n", " 2015-01-01", "2015-1-1", "2015-01-01T10", None]
    rows = spark.createDataFrame(list(enumerate(dates)), "n int, t string").orderBy("n").select(ingest.parse_iso_date("t").cast("string")).collect()
    assert [r[0] for r in rows] == ["2016-02-29"] + [None] * 6


def test_stored_tables_are_not_computed_by_interpreted_methods(spark):
    storage.cut_lineage(spark.range(1))
    # The JVM does not compile methods of more than 8,000 bytes.
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
