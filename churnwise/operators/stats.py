"""Distributed statistics used by profiling, fences and imputation.

``exact_quantiles`` computes linear-interpolated quantiles (the R default
and DuckDB's ``quantile_cont``) without holding a column's values in one
task: values are collapsed to distinct ``(column, value, count)`` rows,
range-partitioned by value (and materialised once, so every later step sees
the same partitioning), and every row learns its position from running
counts inside its partition plus a small table of partition offsets.  A hot
value or a hot column is split across partitions like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Wanted ranks up to which their table is broadcast (under 10 MB).
BROADCAST_ROWS = 100_000
#: Rows from which quantiles of whole columns are narrowed down first, and the share of rows looked at on either side.
NARROWED_ROWS = 20_000
NARROWED_SHARE = 0.002


def long_values(df: DataFrame, cols: Sequence[str], finite_only: bool = False, ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(ids..., column_name, value)`` without nulls
    and NaNs (and infinities when ``finite_only``)."""
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(ids), list(cols), "column_name", "value"
    )
    keep = F.col("value").isNotNull() & ~F.isnan("value")
    if finite_only:
        keep = keep & (F.abs(F.col("value")) != F.lit(float("inf")))
    return long.filter(keep)


def exact_quantiles(long: DataFrame, probs: Sequence[float], group: Sequence[str] = ("column_name",)) -> DataFrame:
    """``(group..., prob, quantile, n)``: linear-interpolated quantiles of
    ``value`` per group, exact and distributed.  Groups without values give no row."""
    return _ranked_values(long, probs, group).select(*group, "prob", "quantile", "n")


def _ranked_values(long: DataFrame, probs: Sequence[float], group: Sequence[str]) -> DataFrame:
    """Each quantile with ``low`` and ``high``, the one or two values that it lies between."""
    from churnwise.sources.storage import cut_lineage

    g = list(group)
    counts = long.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("_rows"))
    # Partition ids are materialised once, so the offsets and the running
    # counts below are computed from the same partitioning.
    parted = cut_lineage(counts.repartitionByRange(*g, "value").withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group.
    offsets = parted.groupBy("_part", *g).agg(F.sum("_rows").alias("_held")).select(
        "_part", *g, "_held", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_first"),
        F.sum("_held").over(Window.partitionBy(*g)).alias("n"),
    )
    # The one or two ranks that each quantile lies between, with the partitions that hold them.
    wanted = cut_lineage(
        offsets.withColumn("prob", F.explode(F.array(*(F.lit(float(p)) for p in probs))))
        .withColumn("_place", (F.col("n") - 1) * F.col("prob"))
        .withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor("_place"), F.ceil("_place")))))
        .where("_rank >= _first and _rank < _first + _held").drop("_held")
    )
    small = F.broadcast if wanted.count() <= BROADCAST_ROWS else (lambda table: table)
    # Only partitions that hold a wanted rank are sorted.
    running = Window.partitionBy("_part", *g).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sorted_parts = parted.join(small(wanted.select("_part", *g).distinct()), ["_part", *g], "left_semi").withColumn(
        "_after", F.sum("_rows").over(running)
    )
    ends = (
        sorted_parts.join(small(wanted), ["_part", *g])
        .where("_rank >= _first + _after - _rows and _rank < _first + _after")
        .groupBy(*g, "prob", "_place", "n").agg(F.min("value").alias("_low"), F.max("value").alias("_high"))
    )
    # Interpolate without forming 0 * inf when both order statistics are the same infinity.
    between = F.col("_low") + (F.col("_place") - F.floor("_place")) * (F.col("_high") - F.col("_low"))
    quantile = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between)
    return ends.select(*g, "prob", quantile.alias("quantile"), "n", F.col("_low").alias("low"), F.col("_high").alias("high"))


def _spans(edges: Sequence[float]) -> list[tuple[float, float]]:
    """Ascending spans from pairs of edges, one for each pair; those that touch become one, and endless ones fill up."""
    spans: list[tuple[float, float]] = []
    for low, high in sorted(zip(edges[::2], edges[1::2])):
        if spans and low <= spans[-1][1]:
            low, high = spans[-1][0], max(high, spans.pop()[1])
        spans.append((low, high))
    return spans + [(math.inf, math.inf)] * (len(edges) // 2 - len(spans))


def _gathered(spans: Sequence[Sequence[tuple[float, float]]]) -> Column:
    """``value`` if it is in a span of the column at ``place``; else the number right beside a span, so that order is kept."""
    each = lambda numbers: F.array(*map(F.lit, numbers))[F.col("place")]
    value = F.col("value")
    lows, highs = ([each([column[k][side] for column in spans]) for k in range(len(spans[0]))] for side in (0, 1))
    out = F.when(value < lows[0], each([math.nextafter(column[0][0], -math.inf) for column in spans]))
    for k, high in enumerate(highs):
        following = lows[k + 1] if k + 1 < len(lows) else F.lit(math.inf)
        out = out.when(value <= high, value).when(value < following, each([math.nextafter(column[k][1], math.inf) for column in spans]))
    return out.otherwise(value)


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[tuple[str, float], float]:
    """Exact quantiles of whole columns, as ``exact_quantiles`` has them, by column and probability; none for columns without values.

    A first pass finds a narrow span of values around each quantile.  Values outside of the spans are then gathered
    next to them, so that few different ones are left to shuffle and sort.  A column whose quantile turns out to lie
    outside of its spans is sorted whole."""
    numbers = df.select(F.posexplode(F.array(*(F.col(c).cast("double") for c in cols))).alias("place", "value"))
    numbers = numbers.where("value is not null and not isnan(value)")
    edges = [min(1.0, max(0.0, p + side)) for p in probs for side in (-NARROWED_SHARE, NARROWED_SHARE)]
    # One row per column.
    near = numbers.groupBy("place").agg(F.count("*").alias("n"), F.percentile_approx("value", edges, 10_000).alias("edges")).collect()
    whole, found = {cols[r["place"]] for r in near}, {}
    if any(r["n"] >= NARROWED_ROWS for r in near):
        known = {r["place"]: _spans(r["edges"]) for r in near}
        spans = [known.get(place, [(0.0, 0.0)] * len(probs)) for place in range(len(cols))]
        ranked = _ranked_values(numbers.withColumn("value", _gathered(spans)), probs, ["place"]).collect()
        found = {(cols[r["place"]], r["prob"]): r["quantile"] for r in ranked}
        whole = {cols[r["place"]] for r in ranked if not any(low <= r["low"] and r["high"] <= high for low, high in spans[r["place"]])}
    if whole:
        for r in exact_quantiles(long_values(df, sorted(whole)), probs).collect():
            found[r["column_name"], r["prob"]] = r["quantile"]
    return found


def quantile_wide(long: DataFrame, probs: Sequence[float], names: Sequence[str], group: str = "column_name") -> DataFrame:
    """Quantiles pivoted to one row per group, one column per name."""
    q = exact_quantiles(long, probs, (group,))
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(n) for p, n in zip(probs, names)]
    return q.groupBy(group).agg(*aggs)


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace null and NaN in each column by the given value."""
    filled = "nanvl(coalesce(cast(`{c}` as double), {v}), {v})"
    return df.withColumns({c: F.expr(filled.format(c=c, v=f"cast({'null' if v is None else repr(str(v))} as double)")) for c, v in values.items()})


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Whole-table medians of non-null, non-NaN values (infinities take part).
    Only one number per column reaches the driver."""
    found = column_quantiles(df, cols, [0.5])
    return {c: found.get((c, 0.5)) for c in cols}


def pearson_from_moments(cov: Column, sd_a: Column, sd_b: Column) -> Column:
    """Pearson correlation from an already aggregated sample covariance and
    the two sample deviations; null when either side is constant or holds an infinity."""
    sd = sd_a * sd_b
    r = F.try_divide(cov, sd)
    return F.when((sd > 0) & (sd < float("inf")), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def guarded_corr(a: str | Column, b: str | Column) -> Column:
    """Aggregate: Pearson correlation, null when either side is constant
    (``corr`` itself raises a division error there under ANSI mode)."""
    ac = F.col(a) if isinstance(a, str) else a
    bc = F.col(b) if isinstance(b, str) else b
    return pearson_from_moments(F.covar_samp(ac, bc), F.stddev_samp(ac), F.stddev_samp(bc))


# --- Student t tail probability ---------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(T.DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised wrapper for the one-row-per-test results of an aggregate."""
    return pd.Series([t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b)) for a, b in zip(t, df)], dtype="float64")
