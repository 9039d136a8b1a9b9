"""Feature engineering: outlier fences and capping, the 30 derived features,
category lumping and indicator encoding, median imputation and
correlation-based selection.

Steps that learn state (fences, kept levels, level lists, medians, the
selected feature list) are split into ``fit_*`` functions, which return
small per-column statistics, and pure DataFrame transforms that apply them.
Fitting on training rows and applying to any table keeps hold-out rows out
of every statistic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import clamp, safe_div
from churnwise.operators.stats import column_quantiles, fill_with, long_values, medians, pearson_from_moments
from churnwise.sources.schemas import CAPPED_COLUMNS

REFERENCE_DATE = "2016-01-31"
LUMPED_COLUMNS = ["activity_new", "channel_sales"]
ENCODED_COLUMNS = ["activity_new", "channel_sales", "origin_up"]
OTHER_LEVEL = "Other"

TEMPORAL = ["days_to_renew", "tenure_days", "contract_len", "days_mod"]
CONSUMPTION = ["avg_mon_cons", "cons_trend", "cons_pct", "total_cons", "consumption_decline", "consumption_decline_pct"]
ECONOMIC = ["margin_pc", "est_rev", "disc_rate"]
INTERACTION = [
    "engagement_risk",
    "stability_score",
    "revenue_efficiency",
    "tenure_normalized",
    "tenure_squared",
    "price_volatility",
    "antig_contract_ratio",
    "forecast_vs_actual",
    "power_intensity",
    "discount_exposure",
    "recent_mod_low_cons",
    "activity_premium",
]
FLAGS = ["has_gas_flag", "num_products", "contract_len_short", "low_margin", "high_margin"]
DERIVED = TEMPORAL + CONSUMPTION + ECONOMIC + INTERACTION + FLAGS


# --- Outlier fences -----------------------------------------------------------

def outlier_fences(df: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS, k: float = 1.5) -> DataFrame:
    """``(column_name, q1, q3, lower, upper)`` from exact linear-interpolated
    quartiles of non-null, non-NaN values."""
    found = column_quantiles(df, cols, [0.25, 0.75])
    rows = [(c, found[c, 0.25], found[c, 0.75]) for c in cols if (c, 0.25) in found]
    wide = df.sparkSession.createDataFrame(rows, "column_name string, q1 double, q3 double")
    iqr = F.col("q3") - F.col("q1")
    return wide.select("column_name", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def approx_outlier_fences(df: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Fences from ``percentile_approx`` (rank error about ``n / accuracy``), one
    aggregate with bounded memory per column."""
    long = long_values(df, cols)
    q = long.groupBy("column_name").agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"))
    iqr = F.col("q")[1] - F.col("q")[0]
    return q.select(
        "column_name",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
        (F.col("q")[0] - k * iqr).alias("lower"),
        (F.col("q")[1] + k * iqr).alias("upper"),
    )


def count_outliers(df: DataFrame, fences: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Append ``outliers``: values strictly outside the fences."""
    long = long_values(df, cols)
    # ``fences`` has one row per column: bounded by the column count.
    j = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
    counts = j.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers")
    )
    return fences.join(counts, "column_name", "left").withColumn("outliers", F.coalesce("outliers", F.lit(0).cast("long")))


def fit_fences(df: DataFrame, cols: Sequence[str] = CAPPED_COLUMNS, k: float = 1.5) -> dict[str, tuple[float, float]]:
    """Fences as a small dict (one pair per column) for later application."""
    rows = outlier_fences(df, cols, k).collect()
    return {r["column_name"]: (r["lower"], r["upper"]) for r in rows}


def cap_outliers(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """Clamp each fenced column; nulls stay null and no row is removed."""
    return df.withColumns(
        {c: clamp(F.col(c).cast("double"), F.lit(lo), F.lit(hi)) for c, (lo, hi) in fences.items() if c in df.columns}
    )


# --- Derived features -----------------------------------------------------------

def temporal_features(df: DataFrame, ref: str = REFERENCE_DATE) -> DataFrame:
    r = F.to_date(F.lit(ref))
    return df.withColumns(
        {
            "days_to_renew": F.datediff("date_renewal", r),
            "tenure_days": F.datediff(r, "date_activ"),
            "contract_len": F.datediff("date_end", "date_activ"),
            "days_mod": F.datediff(r, "date_modif_prod"),
        }
    )


def consumption_features(df: DataFrame) -> DataFrame:
    m = F.col("cons_12m") / 12
    last = F.col("cons_last_month")
    return df.withColumns(
        {
            "avg_mon_cons": m,
            "cons_trend": safe_div(last, m + 1),
            "cons_pct": safe_div(last - m, m + 1) * 100,
            "total_cons": F.col("cons_12m") + F.col("cons_gas_12m"),
            "consumption_decline": last - m,
            "consumption_decline_pct": safe_div(last - m, m + 1),
        }
    )


def economic_features(df: DataFrame, price_col: str = "price_p1_fix_mean") -> DataFrame:
    est_rev = F.col("cons_12m") * F.col(price_col)
    return df.withColumns(
        {
            "margin_pc": safe_div("net_margin", F.col("cons_12m") + 1),
            "est_rev": est_rev,
            "disc_rate": safe_div("forecast_discount_energy", est_rev + 1),
        }
    )


def flag_features(df: DataFrame) -> DataFrame:
    gas = F.col("has_gas").cast("double")
    contract_len = F.datediff("date_end", "date_activ")
    return df.withColumns(
        {
            "has_gas_flag": gas,
            "num_products": 1 + gas,
            "contract_len_short": (contract_len < 365).cast("double"),
            "low_margin": (F.col("net_margin") < 100).cast("double"),
            "high_margin": (F.col("net_margin") > 500).cast("double"),
        }
    )


def interaction_features(df: DataFrame) -> DataFrame:
    """Twelve products, ratios and differences; needs the temporal, consumption
    and economic features."""
    tenure_n = F.col("tenure_days") / 365
    return df.withColumns(
        {
            "engagement_risk": F.col("cons_trend") * (F.col("days_mod") / 365),
            "stability_score": (F.col("net_margin") / 300) * (F.col("contract_len") / 1000),
            "revenue_efficiency": safe_div("est_rev", F.col("net_margin") + 100),
            "tenure_normalized": tenure_n,
            "tenure_squared": F.pow(tenure_n, 2),
            "price_volatility": F.abs(F.col("price_p1_var_mean") - F.col("price_p1_fix_mean")),
            "antig_contract_ratio": safe_div("num_years_antig", F.col("contract_len") / 365 + 1),
            "forecast_vs_actual": F.col("forecast_cons_12m") - F.col("avg_mon_cons"),
            "power_intensity": safe_div("pow_max", F.col("cons_12m") + 1),
            "discount_exposure": safe_div("forecast_discount_energy", F.col("forecast_cons_12m") + 1),
            "recent_mod_low_cons": F.col("days_mod") * F.col("consumption_decline_pct"),
            "activity_premium": F.col("num_years_antig") * tenure_n,
        }
    )


def derive_features(df: DataFrame, ref: str = REFERENCE_DATE) -> DataFrame:
    """All 30 derived features, one projection per dependency layer."""
    layer1 = flag_features(economic_features(consumption_features(temporal_features(df, ref))))
    return interaction_features(layer1)


# --- Categories -------------------------------------------------------------------

def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, level, rows)`` of non-null levels."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "level")
    return long.filter(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def kept_levels(df: DataFrame, cols: Sequence[str] = LUMPED_COLUMNS, n: int = 10) -> DataFrame:
    """Levels kept by lumping: fewer than ``n`` other levels have a strictly
    larger count, so ties at rank ``n`` are all kept."""
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc())
    # The window runs over the level-count table (one row per distinct level).
    return level_counts(df, cols).withColumn("rk", F.rank().over(w)).filter(F.col("rk") <= n).select("column_name", "level")


def fit_lump(df: DataFrame, cols: Sequence[str] = LUMPED_COLUMNS, n: int = 10) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in kept_levels(df, cols, n).collect():
        out[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def lump_categories(df: DataFrame, kept: dict[str, list[str]], other: str = OTHER_LEVEL) -> DataFrame:
    """Kept levels stay, the rest become ``other``, null stays null."""
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull(), F.lit(None).cast("string"))
            .when(F.col(c).isin(levels), F.col(c))
            .otherwise(F.lit(other))
            for c, levels in kept.items()
        }
    )


def fit_levels(df: DataFrame, cols: Sequence[str] = ENCODED_COLUMNS) -> dict[str, list[str]]:
    """Distinct non-null levels per column, sorted by code point (the first is the reference)."""
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in level_counts(df, cols).select("column_name", "level").collect():
        out[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def category_levels(df: DataFrame, cols: Sequence[str] = ENCODED_COLUMNS) -> DataFrame:
    """The level list of each column with position, reference flag and row
    counts, plus ``_NA`` (position -1) counting null rows."""
    counts = level_counts(df, cols)
    w = Window.partitionBy("column_name").orderBy("level")
    levels = counts.select(
        "column_name",
        "level",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "rows",
    ).withColumn("is_reference", F.col("position") == 0)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).unpivot([], list(cols), "column_name", "rows")
    na = nulls.select("column_name", F.lit("_NA").alias("level"), F.lit(-1).alias("position"), F.col("rows").cast("long"), F.lit(False).alias("is_reference"))
    return levels.select("column_name", "level", "position", "is_reference", "rows").unionByName(
        na.select("column_name", "level", "position", "is_reference", "rows")
    )


def safe_name(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", text)


def indicator_names(col: str, levels: Sequence[str]) -> list[str]:
    """``<col>_<level>`` with unsafe characters replaced; Spark resolves names
    without regard to case, so a name equal to an earlier one up to case gets
    the level's position appended."""
    seen: set[str] = set()
    out = []
    for i, level in enumerate(levels):
        name = f"{col}_{safe_name(level)}"
        if name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        out.append(name)
    return out


def dummy_encode(
    df: DataFrame,
    levels: dict[str, list[str]],
    drop_first: bool = True,
    reserved: str | None = None,
    keep_source: bool = False,
) -> DataFrame:
    """``<col>_<level>`` 0/1 indicators (first level dropped), ``<col>_NA`` for
    null, and, with ``reserved``, ``<col>_<reserved>`` for levels not seen when
    the list was fitted.  A null category gives 0 in every level indicator."""
    new_cols = {}
    for c, lv in levels.items():
        names = indicator_names(c, lv)
        use = list(zip(lv, names))[1:] if drop_first else list(zip(lv, names))
        for level, name in use:
            new_cols[name] = F.when(F.col(c) == level, 1.0).otherwise(0.0)
        if reserved is not None:
            new_cols[f"{c}_{reserved}"] = F.when(F.col(c).isNotNull() & ~F.col(c).isin(lv), 1.0).otherwise(0.0)
        new_cols[f"{c}_NA"] = F.when(F.col(c).isNull(), 1.0).otherwise(0.0)
    out = df.withColumns(new_cols)
    return out if keep_source else out.drop(*levels.keys())


# --- Imputation and selection ---------------------------------------------------------

def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("id", "churn")) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    return medians(df, cols)


def impute_median(df: DataFrame, med: dict[str, float | None], zero_infinite: bool = True) -> DataFrame:
    """Fill null and NaN with the fitted medians, then turn +/- infinity into 0."""
    filled = fill_with(df, med)
    if not zero_infinite:
        return filled
    return filled.withColumns({c: F.expr(f"if(abs(`{c}`) = double('Infinity'), 0D, `{c}`)") for c in med})


def rank_by_correlation(df: DataFrame, cols: Sequence[str], label: str = "churn") -> DataFrame:
    """``(column_name, corr, abs_corr, rank)``: Pearson correlation with the
    label; constant columns have no row; rank 1 is the largest absolute value,
    ties by name.  One aggregate computes every correlation."""
    long = df.select(F.col(label).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["_y"], list(cols), "column_name", "value"
    )
    # A row per column, summed up before the shuffle: the plan stays small however many columns there are.
    moments = long.groupBy("column_name").agg(
        F.covar_samp("value", "_y").alias("cov"), F.stddev_samp("value").alias("sd"), F.stddev_samp("_y").alias("sd_y")
    )
    long = moments.select("column_name", pearson_from_moments(F.col("cov"), F.col("sd"), F.col("sd_y")).alias("corr"))
    long = long.filter(F.col("corr").isNotNull() & ~F.isnan("corr"))
    w = Window.orderBy(F.abs("corr").desc(), F.col("column_name").asc())
    # One row per candidate column: a small, bounded window.
    return long.select(
        "column_name", "corr", F.abs("corr").alias("abs_corr"), F.row_number().over(w).cast("int").alias("rank")
    )


def fit_selection(df: DataFrame, cols: Sequence[str], label: str = "churn", k: int = 30) -> list[str]:
    rows = rank_by_correlation(df, cols, label).filter(F.col("rank") <= k).orderBy("rank").collect()
    return [r["column_name"] for r in rows]


def select_features(df: DataFrame, selected: Sequence[str], key: str = "id", label: str = "churn") -> DataFrame:
    return df.select(key, F.col(label).cast("int").alias(label), *selected)


def distinct_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, distinct_values)`` of non-null values, exact."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    per = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )
