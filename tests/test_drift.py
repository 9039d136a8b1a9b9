"""Population stability of monthly prices, checked against a brute-force
pandas computation on small hand-built rows (ties, nulls, NaN, empty bins,
a row without a month and a column with no values in the first month)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnwise.operators import profiling


def _brute_psi(pdf: pd.DataFrame, cols, period: str, bins: int = 10, floor: float = 1e-4) -> dict:
    pdf = pdf[pdf[period].notna()]
    first = pdf[period].min()
    out = {}
    for c in cols:
        vals = pdf[[period, c]].dropna()
        vals = vals[~np.isnan(vals[c].astype(float))]
        ref = vals[vals[period] == first][c].astype(float).to_numpy()
        if len(ref) == 0:
            continue
        edges = np.unique(np.quantile(ref, [k / bins for k in range(1, bins)]))

        def bin_of(v):
            return int(np.sum(v > edges))

        ref_bins = pd.Series([bin_of(v) for v in ref]).value_counts()
        all_bins = set(vals[c].astype(float).map(bin_of))
        for m, grp in vals.groupby(period):
            b = grp[c].astype(float).map(bin_of).value_counts()
            psi = 0.0
            for k in all_bins:
                p = max(b.get(k, 0) / len(grp), floor)
                r = max(ref_bins.get(k, 0) / len(ref), floor)
                psi += (p - r) * math.log(p / r)
            out[(c, m)] = (len(grp), len(ref), psi)
    return out


def test_population_stability_matches_brute_force(spark):
    jan, feb, mar = dt.date(2015, 1, 1), dt.date(2015, 2, 1), dt.date(2015, 3, 1)
    rows = []
    # January: ties and a spread of values; February: shifted up; March: mostly one value.
    for i in range(40):
        rows.append((jan, float(i % 7), None if i % 5 == 0 else float(i)))
    for i in range(30):
        rows.append((feb, float(i % 7) + 3.0, float(i) * 2.0))
    for i in range(25):
        rows.append((mar, 1.0 if i < 20 else float("nan"), None))
    rows.append((None, 99.0, 99.0))  # no month: left out
    pdf = pd.DataFrame(rows, columns=["month", "a", "b"])
    df = spark.createDataFrame(rows, "month date, a double, b double")
    # Column c has values only after the first month, so it has no bins and no rows.
    df = df.withColumn("c", F.when(F.col("month") != F.lit(jan), F.lit(1.0)))
    pdf["c"] = np.where(pdf["month"] != jan, 1.0, np.nan)
    got = {
        (r["column_name"], r["month"]): r
        for r in profiling.population_stability(df, ["a", "b", "c"], "month").collect()
    }
    want = _brute_psi(pdf, ["a", "b", "c"], "month")
    assert set(got) == set(want)
    for key, (n, n_ref, psi) in want.items():
        r = got[key]
        assert r["month_rows"] == n and r["reference_rows"] == n_ref
        assert math.isclose(r["psi"], psi, rel_tol=1e-9, abs_tol=1e-12)
        band = "stable" if psi < 0.1 else ("moderate" if psi <= 0.25 else "major")
        assert r["drift"] == band
    # The first month compared with itself is perfectly stable.
    assert got[("a", jan)]["psi"] == 0.0
    assert got[("a", feb)]["drift"] == "major"
