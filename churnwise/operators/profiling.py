"""Profiling and exploratory statistics of the customer tables.

Wide statistics are computed in one aggregate over all columns and then
unpivoted to long form; only per-column results (never rows) reach the
driver.  Class-conditional statistics use conditional aggregates, not one
pass per class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.stats import (
    exact_quantiles,
    long_values,
    quantile_wide,
    t_two_sided_p_udf,
)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """``(var, missing)`` for each column with at least one null (or NaN)."""
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "var", "missing").filter(F.col("missing") > 0)


def missing_after_join(rows: DataFrame, history: DataFrame, key: str = "id") -> DataFrame:
    """``missing_counts`` of every row paired with each row of its history, or with nulls if it has none.

    The history is counted per key before the join, so the pairs are never built."""
    own, past = rows.columns, [c for c in history.columns if c != key]
    counted = history.groupBy(key).agg(F.count(F.lit(1)).alias("_pairs"), *[F.count_if(_missing(history, c)).alias(f"_{c}") for c in past])
    joined = rows.join(counted, key, "left").withColumn("_pairs", F.coalesce("_pairs", F.lit(1)))
    wide = joined.agg(
        *[F.sum(F.when(_missing(rows, c), F.col("_pairs")).otherwise(0)).alias(c) for c in own],
        *[F.sum(F.coalesce(f"_{c}", F.lit(1))).alias(c) for c in past],
    )
    return wide.unpivot([], [*own, *past], "var", "missing").filter(F.col("missing") > 0)


def missing_patterns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per combination of missing columns (names comma-joined in table order)."""
    cs = list(cols) if cols is not None else df.columns
    flags = [F.when(_missing(df, c), F.lit(c)) for c in cs]
    n = sum((F.when(_missing(df, c), 1).otherwise(0) for c in cs), F.lit(0))
    return (
        df.select(F.concat_ws(",", *flags).alias("pattern"), n.cast("int").alias("n_missing"))
        .groupBy("pattern", "n_missing")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def class_balance(labels: DataFrame, label: str = "churn") -> DataFrame:
    """Rows and share per class, and the base rate of class 1 on every row."""
    totals = labels.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("ones"))
    per = labels.groupBy(F.col(label).alias("churn")).agg(F.count(F.lit(1)).alias("rows"))
    return per.crossJoin(F.broadcast(totals)).select(
        "churn", "rows", (F.col("rows") / F.col("total")).alias("share"), (F.col("ones") / F.col("total")).alias("churn_rate")
    )


def class_means(df: DataFrame, cols: Sequence[str], label: str = "churn") -> DataFrame:
    """Mean of each column per class (non-null, non-NaN) and the relative difference."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.avg(F.when(ok & (F.col(label) == 0), v)).alias(f"{c}__0"),
            F.avg(F.when(ok & (F.col(label) == 1), v)).alias(f"{c}__1"),
        ]
    wide = df.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__0").alias("mean_0"), F.col(f"{c}__1").alias("mean_1")) for c in cols])
        ).alias("r")
    ).select("r.*")
    return long.withColumn(
        "rel_diff",
        F.when(F.col("mean_0").isNull() | (F.col("mean_0") == 0), F.lit(None).cast("double")).otherwise(
            (F.col("mean_1") - F.col("mean_0")) / F.abs(F.col("mean_0"))
        ),
    )


def churn_rate_by(df: DataFrame, dims: Sequence[str], label: str = "churn") -> DataFrame:
    """Customers and churn rate per level of each dimension; null is its own level."""
    text = df.select(F.col(label).alias("_y"), *[F.col(d).cast("string").alias(d) for d in dims])
    long = text.unpivot(["_y"], list(dims), "dimension", "level")
    return long.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("_y").cast("double")).alias("churn_rate")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows complete in all
    columns; null when either column is constant or holds an infinity.  One aggregate computes a
    standard deviation per column and a covariance per unordered pair; the
    n x n cells are then generated from that single row by index arithmetic,
    so the plan stays small however many columns there are.  The diagonal is
    exactly 1 for non-constant columns."""
    cs = list(cols)
    n = len(cs)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cs]).dropna(how="any")
    complete = complete.filter(~reduce(lambda a, b: a | b, [F.isnan(c) for c in cs]))
    # Covariances of the upper triangle in row-major order (i < j).
    covs = [F.covar_samp(cs[i], cs[j]) for i in range(n) for j in range(i + 1, n)]
    wide = complete.agg(
        F.array(*[F.stddev_samp(c) for c in cs]).alias("_sd"),
        (F.array(*covs) if covs else F.array().cast("array<double>")).alias("_cov"),
    )
    cell = wide.select(
        "_sd", "_cov", F.explode(F.sequence(F.lit(0), F.lit(n * n - 1))).alias("_p")
    ).select(
        "_sd", "_cov", (F.col("_p") / F.lit(n)).cast("int").alias("_i"), (F.col("_p") % F.lit(n)).alias("_j")
    )
    names = F.array(*[F.lit(c) for c in cs])
    lo, hi = F.least("_i", "_j"), F.greatest("_i", "_j")
    # 0-based position of (lo, hi) in the row-major upper triangle.
    k = lo * F.lit(n) - (lo * (lo + 1)) / 2 + (hi - lo - 1)
    sd_i = F.element_at("_sd", F.col("_i") + 1)
    sd_j = F.element_at("_sd", F.col("_j") + 1)
    # An infinite value makes the deviation NaN, which sorts above infinity.
    ok = (sd_i > 0) & (sd_j > 0) & (sd_i * sd_j > 0) & (sd_i * sd_j < float("inf"))
    r = F.try_divide(F.try_element_at("_cov", k.cast("int") + 1), sd_i * sd_j)
    corr = F.when(F.col("_i") == F.col("_j"), F.when(ok, F.lit(1.0))).otherwise(
        F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    )
    return cell.select(
        F.element_at(names, F.col("_i") + 1).alias("x"),
        F.element_at(names, F.col("_j") + 1).alias("y"),
        corr.cast("double").alias("corr"),
    )


def welch_ttest(df: DataFrame, cols: Sequence[str], label: str = "churn", min_rows: int = 10) -> DataFrame:
    """Two-sided unequal-variance t-test of class 0 against class 1 per column,
    when both classes have more than ``min_rows`` rows (nulls included).  The
    test is null for a column without variance in both classes."""
    aggs = [F.count_if(F.col(label) == 0).alias("rows0"), F.count_if(F.col(label) == 1).alias("rows1")]
    for c in cols:
        v = F.col(c).cast("double")
        for k in (0, 1):
            sel = F.when(F.col(label) == k, v)
            aggs += [
                F.count(sel).alias(f"{c}__n{k}"),
                F.avg(sel).alias(f"{c}__m{k}"),
                F.var_samp(sel).alias(f"{c}__v{k}"),
            ]
    wide = df.agg(*aggs)
    long = wide.select(
        "rows0",
        "rows1",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        *[F.col(f"{c}__{s}{k}").alias(f"{s}{k}") for s in ("n", "m", "v") for k in (0, 1)],
                    )
                    for c in cols
                ]
            )
        ).alias("r"),
    ).select("rows0", "rows1", "r.*")
    tested = long.filter((F.col("rows0") > min_rows) & (F.col("rows1") > min_rows))
    # Divisions by zero give null: a column may be constant, or missing, in both classes.
    part0, part1 = (F.try_divide(F.col(f"v{k}"), F.col(f"n{k}")) for k in (0, 1))
    se2 = part0 + part1
    t = F.try_divide(F.col("m0") - F.col("m1"), F.sqrt(se2))
    dof = F.try_divide(
        se2 * se2, F.try_divide(F.pow(part0, 2), F.col("n0") - 1) + F.try_divide(F.pow(part1, 2), F.col("n1") - 1)
    )
    res = tested.select(
        "column_name", F.col("m0").alias("mean_0"), F.col("m1").alias("mean_1"), t.alias("t"), dof.alias("df")
    )
    return res.withColumn("p_value", t_two_sided_p_udf("t", "df"))


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missingness, mean, sample sd and the five linear-interpolated quantiles
    per numeric column (quantiles from the distributed exact algorithm)."""
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(f"{c}__miss") for c in cols],
    )
    miss = wide.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__miss").alias("n_missing")) for c in cols])).alias("r"),
    ).select("rows", "r.*")
    long = long_values(df, cols)
    moments = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    q = quantile_wide(long, [0.0, 0.25, 0.5, 0.75, 1.0], ["p0", "p25", "p50", "p75", "p100"])
    return (
        miss.join(moments, "column_name", "left")
        .join(q, "column_name", "left")
        .select(
            "column_name",
            "n_missing",
            (1 - F.col("n_missing") / F.col("rows")).alias("complete_rate"),
            "mean",
            "sd",
            "p0",
            "p25",
            "p50",
            "p75",
            "p100",
        )
    )


def text_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: nulls, empty strings, white-space-only strings,
    length range and exact distinct count."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    # Distinct values per column first: one shuffle, repeats collapsed map-side.
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    ws = F.col("v").rlike(r"^\s+$")
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("cnt")).otherwise(0)).cast("long").alias("n_missing"),
        F.sum(F.when(F.col("v") == "", F.col("cnt")).otherwise(0)).cast("long").alias("n_empty"),
        F.sum(F.when(ws, F.col("cnt")).otherwise(0)).cast("long").alias("n_whitespace"),
        F.min(F.length("v")).alias("min_length"),
        F.max(F.length("v")).alias("max_length"),
        F.count("v").alias("n_unique"),
    )


SPARK_BARS = "▁▂▃▄▅▆▇█"


def column_profile(df: DataFrame, bins: int = 8) -> DataFrame:
    """Per-type profile of every column.  Numeric: missingness, moments,
    quantiles and an inline histogram; text: emptiness, lengths, distinct
    values; date: range, median and distinct days; boolean: mean and counts."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    dates = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]
    bools = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]
    parts = []
    if numeric:
        prof = numeric_profile(df, numeric)
        long = long_values(df, numeric, finite_only=True)
        rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        width = (F.col("hi") - F.col("lo")) / bins
        b = F.when(width == 0, 0).otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)))
        hist = long.join(F.broadcast(rng), "column_name").groupBy("column_name", b.cast("int").alias("b")).agg(
            F.count(F.lit(1)).alias("c")
        )
        # One row per column and bin: bounded by columns x bins.
        hist_rows = hist.groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("b", "c"))).alias("h"))
        bars = ", ".join(f"'{ch}'" for ch in SPARK_BARS)
        counts = f"transform(sequence(0, {bins - 1}), i -> coalesce(h[i], 0L))"
        sparkline = F.expr(
            f"array_join(transform({counts}, c -> element_at(array({bars}), "
            f"cast(round(c / array_max({counts}) * {len(SPARK_BARS) - 1}) as int) + 1)), '')"
        )
        parts.append(
            prof.join(hist_rows, "column_name", "left").select(
                "column_name",
                F.lit("numeric").alias("column_type"),
                "n_missing",
                "complete_rate",
                F.to_json(
                    F.struct("mean", "sd", "p0", "p25", "p50", "p75", "p100", sparkline.alias("hist"))
                ).alias("summary"),
            )
        )
    if text:
        tp = text_profile(df, text)
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            tp.crossJoin(F.broadcast(rows)).select(
                "column_name",
                F.lit("text").alias("column_type"),
                "n_missing",
                (1 - F.col("n_missing") / F.col("rows")).alias("complete_rate"),
                F.to_json(F.struct("n_empty", "n_whitespace", "min_length", "max_length", "n_unique")).alias("summary"),
            )
        )
    if dates:
        long = df.select(*[F.col(c) for c in dates]).unpivot([], dates, "column_name", "d")
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        stats = long.groupBy("column_name").agg(
            F.count_if(F.col("d").isNull()).alias("n_missing"),
            F.min("d").alias("min"),
            F.max("d").alias("max"),
            F.count_distinct("d").alias("n_unique"),
        )
        med = exact_quantiles(
            long.filter(F.col("d").isNotNull()).select("column_name", F.unix_date("d").cast("double").alias("value")),
            [0.5],
        ).select("column_name", F.date_from_unix_date(F.floor("quantile").cast("int")).alias("median"))
        parts.append(
            stats.join(med, "column_name", "left").crossJoin(F.broadcast(rows)).select(
                "column_name",
                F.lit("date").alias("column_type"),
                "n_missing",
                (1 - F.col("n_missing") / F.col("rows")).alias("complete_rate"),
                F.to_json(F.struct("min", "median", "max", "n_unique")).alias("summary"),
            )
        )
    if bools:
        long = df.select(*[F.col(c) for c in bools]).unpivot([], bools, "column_name", "b")
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        stats = long.groupBy("column_name").agg(
            F.count_if(F.col("b").isNull()).alias("n_missing"),
            F.avg(F.col("b").cast("double")).alias("mean"),
            F.count_if(F.col("b")).alias("true_count"),
            F.count_if(~F.col("b")).alias("false_count"),
        )
        parts.append(
            stats.crossJoin(F.broadcast(rows)).select(
                "column_name",
                F.lit("boolean").alias("column_type"),
                "n_missing",
                (1 - F.col("n_missing") / F.col("rows")).alias("complete_rate"),
                F.to_json(F.struct("mean", "true_count", "false_count")).alias("summary"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mutual_information(df: DataFrame, cols: Sequence[str], label: str = "churn", bins: int = 10) -> DataFrame:
    """Mutual information (natural log) between each column, cut into equal-width
    bins between its min and max (null and NaN in an extra bin), and the label."""
    long = df.select(F.col(label).alias("_y"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["_y"], list(cols), "column_name", "value"
    )
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    rng = long.filter(ok).groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = (
        F.when(~ok, F.lit(bins + 1))
        .when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins)))
    )
    # ``rng`` has one row per column: bounded by the column count.
    cells = (
        long.join(F.broadcast(rng), "column_name", "left")
        .groupBy("column_name", b.cast("int").alias("bin"), "_y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w_col = Window.partitionBy("column_name")
    w_bin = Window.partitionBy("column_name", "bin")
    w_cls = Window.partitionBy("column_name", "_y")
    # ``cells`` holds at most columns x (bins + 1) x classes rows.
    terms = cells.select(
        "column_name",
        "n",
        F.sum("n").over(w_col).alias("total"),
        F.sum("n").over(w_bin).alias("nb"),
        F.sum("n").over(w_cls).alias("nc"),
    )
    pbc = F.col("n") / F.col("total")
    term = pbc * F.log(F.col("n") * F.col("total") / (F.col("nb") * F.col("nc")))
    return terms.groupBy("column_name").agg(F.sum(term).alias("mi"))


def class_density(
    df: DataFrame, cols: Sequence[str], label: str = "churn", points: int = 512, cut: float = 3.0, sub_bins: int = 50
) -> DataFrame:
    """Gaussian kernel density per column and class at ``points`` equally
    spaced values from ``min - cut*bw`` to ``max + cut*bw``, with bandwidth
    ``0.9 * min(sd, IQR/1.34) * n^-0.2``.

    Values are pre-binned to ``bw / sub_bins`` (a shift of at most bw/100,
    well under 1% of the peak), and each bin contributes only to the grid
    points within 8 bandwidths of it, so the work grows with the number of
    occupied bins, not rows times points."""
    long = df.select(F.col(label).alias("churn"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["churn"], list(cols), "column_name", "value"
    )
    long = long.filter(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    ).withColumn("grp", F.concat_ws("|", "column_name", F.col("churn").cast("string")))
    basic = long.groupBy("column_name", "churn", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    q = exact_quantiles(long.select("grp", "value"), [0.25, 0.75], ("grp",))
    iqr = q.groupBy("grp").agg((F.max("quantile") - F.min("quantile")).alias("iqr"))
    lo_bw = F.least(F.col("sd"), F.col("iqr") / 1.34)
    safe = F.when(lo_bw > 0, lo_bw).when(F.col("sd") > 0, F.col("sd")).when(F.abs("lo") > 0, F.abs("lo")).otherwise(1.0)
    stats = basic.join(iqr, "grp", "left").withColumn("bw", 0.9 * safe * F.pow(F.col("n").cast("double"), -0.2))
    stats = stats.withColumns(
        {
            "from_x": F.col("lo") - cut * F.col("bw"),
            "step": ((F.col("hi") + cut * F.col("bw")) - (F.col("lo") - cut * F.col("bw"))) / (points - 1),
            "width": F.col("bw") / sub_bins,
        }
    )
    # ``stats`` has one row per column and class: bounded, safe to broadcast.
    binned = (
        long.join(F.broadcast(stats.select("grp", "lo", "width")), "grp")
        .groupBy("grp", F.floor((F.col("value") - F.col("lo")) / F.col("width")).alias("b"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("value").alias("center"))
    )
    reach = 8.0
    j = binned.join(F.broadcast(stats.select("grp", "bw", "from_x", "step")), "grp")
    k_lo = F.greatest(F.ceil((F.col("center") - reach * F.col("bw") - F.col("from_x")) / F.col("step")), F.lit(0))
    k_hi = F.least(F.floor((F.col("center") + reach * F.col("bw") - F.col("from_x")) / F.col("step")), F.lit(points - 1))
    contrib = j.select("grp", "cnt", "center", "bw", "from_x", "step", F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("point"))
    z = (F.col("from_x") + F.col("point") * F.col("step") - F.col("center")) / F.col("bw")
    dens = contrib.groupBy("grp", "point").agg(F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("s"))
    grid = stats.select(
        "grp", "column_name", "churn", "n", "bw", "from_x", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    norm = 1.0 / math.sqrt(2 * math.pi)
    return grid.join(dens, ["grp", "point"], "left").select(
        "column_name",
        F.col("churn").cast("int").alias("churn"),
        F.col("point").cast("int").alias("point"),
        (F.col("from_x") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce("s", F.lit(0.0)) * norm / (F.col("n") * F.col("bw"))).alias("density"),
    )


PSI_BANDS = (0.1, 0.25)  # usual stability bands: below 0.1 stable, 0.1 to 0.25 moderate, above major


def population_stability(
    df: DataFrame, cols: Sequence[str], period: str, bins: int = 10, floor: float = 1e-4
) -> DataFrame:
    """``(column_name, period, month_rows, reference_rows, psi, drift)``: population
    stability index of each column in every period against the earliest one.

    Bin edges are the exact ``1/bins .. (bins-1)/bins`` quantiles of the
    earliest period (repeated edges merge their bins); a value ``v`` falls in
    bin ``k`` = the number of edges strictly below ``v``.  Shares per bin are
    floored at ``floor`` so that an empty bin does not give an infinite term;
    ``psi = sum((p - r) * ln(p / r))``.  Nulls and NaNs take no part; a column
    with no value in the earliest period gives no rows, and rows without a
    period are left out.  Only counts per
    (column, period, bin) are shuffled, after map-side partial aggregation."""
    df = df.filter(F.col(period).isNotNull())
    long = long_values(df, cols, ids=[period])
    first = df.agg(F.min(period).alias("_first"))
    is_first = F.col(period) == F.col("_first")
    tagged = long.crossJoin(F.broadcast(first)).withColumn("_ref", is_first).drop("_first")
    probs = [k / bins for k in range(1, bins)]
    edges = (
        exact_quantiles(tagged.filter("_ref"), probs)
        .groupBy("column_name")
        .agg(F.array_distinct(F.array_sort(F.collect_list("quantile"))).alias("_edges"))
    )
    # Bounded by columns x bins, so it is broadcast to every value.
    binned = tagged.join(F.broadcast(edges), "column_name").select(
        "column_name", period, "_ref", F.size(F.filter("_edges", lambda e: F.col("value") > e)).alias("bin")
    )
    counts = binned.groupBy("column_name", period, "_ref", "bin").agg(F.count(F.lit(1)).alias("n"))
    ref = counts.filter("_ref").select("column_name", "bin", F.col("n").alias("n_ref"))
    per = counts.groupBy("column_name", period).agg(F.sum("n").alias("month_rows"))
    ref_tot = ref.groupBy("column_name").agg(F.sum("n_ref").alias("reference_rows"))
    # Every bin seen in any period, for every period of the column: bounded by periods x bins.
    grid = per.join(counts.select("column_name", "bin").distinct(), "column_name")
    cells = (
        grid.join(counts.select("column_name", period, "bin", "n"), ["column_name", period, "bin"], "left")
        .join(ref, ["column_name", "bin"], "left")
        .join(ref_tot, "column_name")
    )
    p = F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("month_rows"), F.lit(floor))
    r = F.greatest(F.coalesce(F.col("n_ref"), F.lit(0)) / F.col("reference_rows"), F.lit(floor))
    psi = cells.groupBy("column_name", period, "month_rows", "reference_rows").agg(F.sum((p - r) * F.ln(p / r)).alias("psi"))
    lo, hi = PSI_BANDS
    drift = F.when(F.col("psi") < lo, "stable").when(F.col("psi") <= hi, "moderate").otherwise("major")
    return psi.select("column_name", period, F.col("month_rows").cast("long"), F.col("reference_rows").cast("long"), "psi", drift.alias("drift"))
