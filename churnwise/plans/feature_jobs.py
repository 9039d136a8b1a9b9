"""Feature-engineering jobs: fences and capping, derived features, category
encoding, imputation, correlation ranking and the saved training table.

The customer base is the cleaned, distinct snapshot (one row per id); jobs
that need prices add the per-customer price roll-up, and jobs that need the
label inner-join the churn outcomes.  Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as fe
from churnwise.operators.assemble import customer_base as _customer_base
from churnwise.operators.assemble import rollup_history
from churnwise.operators.profiling import correlation_matrix
from churnwise.operators.recipe import apply_recipe, engineer, fit_recipe
from churnwise.operators.stats import medians
from churnwise.plans import inputs
from churnwise.plans.sql_common import CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, with_ctes
from churnwise.sources.schemas import CAPPED_COLUMNS, NUMERIC_COLUMNS
from churnwise.sources.storage import cut_lineage, group_dir, publish_tables, read_published


def full_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accounts with label (null if absent) and price roll-up."""
    return _customer_base(inputs.accounts(spark, data_dir), inputs.outcomes(spark, data_dir), inputs.price_history(spark, data_dir))


def labelled_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_base(spark, data_dir).filter(F.col("churn").isNotNull())


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve heavy-tailed columns clamped to their whole-table fences."""
    acc = inputs.accounts(spark, data_dir)
    fences = fe.fit_fences(acc, CAPPED_COLUMNS)
    return fe.cap_outliers(acc, fences).select("id", *CAPPED_COLUMNS)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day counts between contract dates and 2016-01-31."""
    return fe.temporal_features(inputs.accounts(spark, data_dir)).select("id", *fe.TEMPORAL)


def consumption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage level and trend measures."""
    return fe.consumption_features(inputs.accounts(spark, data_dir)).select("id", *fe.CONSUMPTION)


def _with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.accounts(spark, data_dir).join(rollup_history(inputs.price_history(spark, data_dir)), "id", "left")


def economic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin per unit, estimated revenue and discount rate."""
    return fe.economic_features(_with_prices(spark, data_dir)).select("id", *fe.ECONOMIC)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve interaction features from the uncapped snapshot and price roll-up."""
    return fe.derive_features(_with_prices(spark, data_dir)).select("id", *fe.INTERACTION)


def flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas, short-contract and margin-band flags and the product count."""
    return fe.flag_features(inputs.accounts(spark, data_dir)).select("id", *fe.FLAGS)


def lump_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and channel codes outside the ten most frequent become 'Other'."""
    acc = inputs.accounts(spark, data_dir)
    return fe.lump_categories(acc, fe.fit_lump(acc, fe.LUMPED_COLUMNS)).select("id", *fe.LUMPED_COLUMNS)


def _lumped(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = inputs.accounts(spark, data_dir)
    return fe.lump_categories(acc, fe.fit_lump(acc, fe.LUMPED_COLUMNS))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted level lists of the three encoded category columns."""
    return fe.category_levels(_lumped(spark, data_dir), fe.ENCODED_COLUMNS)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns for the lumped categories and origin (first level dropped) plus missing indicators."""
    lumped = _lumped(spark, data_dir)
    levels = fe.fit_levels(lumped, fe.ENCODED_COLUMNS)
    return fe.dummy_encode(lumped.select("id", *fe.ENCODED_COLUMNS), levels)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 numeric columns with nulls and NaNs filled by whole-table medians and infinities zeroed."""
    acc = inputs.accounts(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
    return fe.impute_median(acc, medians(acc, NUMERIC_COLUMNS)).select("id", *NUMERIC_COLUMNS)


def _labelled_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = inputs.labelled_accounts(spark, data_dir).select(
        "id", "churn", *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS]
    )
    return fe.impute_median(lab, medians(lab, NUMERIC_COLUMNS))


def rank_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns ranked by absolute correlation with churn (median-filled)."""
    return fe.rank_by_correlation(_labelled_filled(spark, data_dir), NUMERIC_COLUMNS)


def prune_correlated(spark: SparkSession, data_dir: str, limit: float = 0.9) -> DataFrame:
    """Of every pair correlated above ``limit``, the column less correlated with churn is dropped."""
    # Stored first: the optimizer takes very long to combine the filling of twenty columns with their correlations.
    filled = cut_lineage(_labelled_filled(spark, data_dir))
    # One matrix over the columns and the label: a few hundred cells that everything else is taken from.
    cells = cut_lineage(correlation_matrix(filled, [*NUMERIC_COLUMNS, "churn"]))
    importance = cells.where("y = 'churn'").select("x", F.coalesce(F.abs("corr"), F.lit(0.0)).alias("importance"))
    pairs = cells.where((F.col("x") < F.col("y")) & (F.abs("corr") > limit) & (F.col("x") != "churn") & (F.col("y") != "churn"))
    judged = pairs.join(importance.withColumnRenamed("importance", "of_x"), "x").join(
        importance.withColumnsRenamed({"x": "y", "importance": "of_y"}), "y"
    )
    # x < y by name, so on a tie the later name (y) is dropped.
    dropped = judged.select(F.when(F.col("of_x") >= F.col("of_y"), F.col("y")).otherwise(F.col("x")).alias("column_name")).distinct()
    names = spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column_name string")
    return names.join(dropped.withColumn("d", F.lit(True)), "column_name", "left").select(
        "column_name", F.col("d").isNull().alias("kept")
    )


def variance_inflation(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """VIF of each non-constant numeric column: the diagonal of the inverse
    correlation matrix (null when singular); keep when at most ``limit``.
    The matrix is one distributed aggregate; only its p x p cells reach the driver."""
    acc = inputs.accounts(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS])
    filled = fe.impute_median(acc, medians(acc, NUMERIC_COLUMNS))
    sds = filled.agg(*[F.stddev_samp(c).alias(c) for c in NUMERIC_COLUMNS]).first()
    cols = [c for c in NUMERIC_COLUMNS if sds[c] is not None and sds[c] > 0]
    cells = correlation_matrix(filled, cols).collect()
    idx = {c: i for i, c in enumerate(cols)}
    m = np.zeros((len(cols), len(cols)))
    for r in cells:
        m[idx[r["x"]], idx[r["y"]]] = r["corr"] if r["corr"] is not None else 0.0
    vif: list[float | None]
    if len(cols) == 0 or np.linalg.cond(m) > 1e12:
        vif = [None] * len(cols)
    else:
        vif = [float(v) for v in np.diag(np.linalg.inv(m))]
    rows = [(c, v, None if v is None else v <= limit) for c, v in zip(cols, vif)]
    return spark.createDataFrame(rows, "column_name string, vif double, keep boolean")


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers, prices and labels to the saved 30-feature training table:
    roll up, cap, derive, encode, impute, rank by correlation and select.
    The labelled base is materialised once, since each fitted step reads it."""
    base = cut_lineage(labelled_base(spark, data_dir))
    state = fit_recipe(base, "churn", 30)
    table = apply_recipe(base, state)
    root = group_dir(spark, data_dir, "feature_table")
    publish_tables(spark, root, {"features": table})
    return read_published(spark, root, "features")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, integer label and the top 30 ranked engineered features."""
    return feature_table_build(spark, data_dir)


def engineered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All engineered candidate columns (before selection), for inspection."""
    base = labelled_base(spark, data_dir)
    state = fit_recipe(base, "churn", None)
    return engineer(base, state)


# --- Reference SQL of what the jobs return (DuckDB dialect) -----------------

_ROLLUP_P1 = """
price_means AS (
  SELECT id, avg(price_p1_fix) AS price_p1_fix_mean, avg(price_p1_var) AS price_p1_var_mean
  FROM distinct_prices GROUP BY id
)"""

TEMPORAL_FEATURES_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL)
    + """
SELECT id, CAST(date_renewal - DATE '2016-01-31' AS INTEGER) AS days_to_renew,
  CAST(DATE '2016-01-31' - date_activ AS INTEGER) AS tenure_days,
  CAST(date_end - date_activ AS INTEGER) AS contract_len,
  CAST(DATE '2016-01-31' - date_modif_prod AS INTEGER) AS days_mod
FROM clean_accounts"""
)

CONSUMPTION_FEATURES_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL)
    + """
SELECT id, cons_12m / 12 AS avg_mon_cons,
  CASE WHEN cons_12m / 12 + 1 <> 0 THEN cons_last_month / (cons_12m / 12 + 1) END AS cons_trend,
  CASE WHEN cons_12m / 12 + 1 <> 0 THEN (cons_last_month - cons_12m / 12) / (cons_12m / 12 + 1) * 100 END AS cons_pct,
  cons_12m + cons_gas_12m AS total_cons,
  cons_last_month - cons_12m / 12 AS consumption_decline,
  CASE WHEN cons_12m / 12 + 1 <> 0 THEN (cons_last_month - cons_12m / 12) / (cons_12m / 12 + 1) END
    AS consumption_decline_pct
FROM clean_accounts"""
)

ECONOMIC_FEATURES_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, _ROLLUP_P1)
    + """
SELECT a.id, CASE WHEN a.cons_12m + 1 <> 0 THEN a.net_margin / (a.cons_12m + 1) END AS margin_pc,
  a.cons_12m * p.price_p1_fix_mean AS est_rev,
  CASE WHEN a.cons_12m * p.price_p1_fix_mean + 1 <> 0
    THEN a.forecast_discount_energy / (a.cons_12m * p.price_p1_fix_mean + 1) END AS disc_rate
FROM clean_accounts a LEFT JOIN price_means p ON a.id = p.id"""
)

FLAG_FEATURES_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL)
    + """
SELECT id, CAST(has_gas AS DOUBLE) AS has_gas_flag, 1 + CAST(has_gas AS DOUBLE) AS num_products,
  CAST(date_end - date_activ < 365 AS DOUBLE) AS contract_len_short,
  CAST(net_margin < 100 AS DOUBLE) AS low_margin, CAST(net_margin > 500 AS DOUBLE) AS high_margin
FROM clean_accounts"""
)

_LUMP_CTES = with_ctes(
    CLEAN_ACCOUNTS_SQL,
    """level_counts AS (
  SELECT 'activity_new' AS column_name, activity_new AS level, count(*) AS n FROM clean_accounts
    WHERE activity_new IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'channel_sales', channel_sales, count(*) FROM clean_accounts WHERE channel_sales IS NOT NULL GROUP BY 2
),
kept AS (
  SELECT column_name, level FROM (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY n DESC) AS rk FROM level_counts) WHERE rk <= 10
),
lumped AS (
  SELECT a.id,
    CASE WHEN a.activity_new IS NULL THEN NULL WHEN ka.level IS NOT NULL THEN a.activity_new ELSE 'Other' END
      AS activity_new,
    CASE WHEN a.channel_sales IS NULL THEN NULL WHEN kc.level IS NOT NULL THEN a.channel_sales ELSE 'Other' END
      AS channel_sales,
    a.origin_up
  FROM clean_accounts a
  LEFT JOIN kept ka ON ka.column_name = 'activity_new' AND ka.level = a.activity_new
  LEFT JOIN kept kc ON kc.column_name = 'channel_sales' AND kc.level = a.channel_sales
)""",
)

LUMP_CATEGORIES_SQL = _LUMP_CTES + "\nSELECT id, activity_new, channel_sales FROM lumped"

CATEGORY_LEVELS_SQL = _LUMP_CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, level,
  CAST(row_number() OVER (ORDER BY level COLLATE "binary") - 1 AS INTEGER) AS position,
  row_number() OVER (ORDER BY level COLLATE "binary") = 1 AS is_reference, CAST(n AS BIGINT) AS rows
FROM (SELECT {c} AS level, count(*) AS n FROM lumped WHERE {c} IS NOT NULL GROUP BY 1)
UNION ALL
SELECT '{c}', '_NA', -1, false, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM lumped"""
    for c in ["activity_new", "channel_sales", "origin_up"]
)

_INT_LIKE = {"nb_prod_act", "num_years_antig"}


def _median_fill(c: str, source: str) -> str:
    miss = f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"
    med = f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM {source} WHERE NOT {miss})"
    return (
        f"CASE WHEN {miss} THEN {med} WHEN isinf(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END"
    )


IMPUTE_MEDIAN_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL)
    + "\nSELECT id, "
    + ", ".join(f"CASE WHEN isinf(v_{c}) THEN 0.0 ELSE v_{c} END AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM (SELECT id, "
    + ", ".join(f"{_median_fill(c, 'clean_accounts')} AS v_{c}" for c in NUMERIC_COLUMNS)
    + " FROM clean_accounts)"
)

RANK_BY_CORRELATION_SQL = (
    with_ctes(
        CLEAN_ACCOUNTS_SQL,
        "labelled AS (SELECT a.*, o.churn FROM clean_accounts a JOIN churn_outcomes o ON a.id = o.id)",
        "filled AS (SELECT churn, " + ", ".join(f"{_median_fill(c, 'labelled')} AS {c}" for c in NUMERIC_COLUMNS)
        + " FROM labelled)",
        "corrs AS ("
        + "\nUNION ALL\n".join(
            f"SELECT '{c}' AS column_name, CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(churn) > 0 "
            f"THEN corr({c}, churn) END AS corr FROM filled"
            for c in NUMERIC_COLUMNS
        )
        + ")",
    )
    + """
SELECT column_name, corr, abs(corr) AS abs_corr,
  CAST(row_number() OVER (ORDER BY abs(corr) DESC, column_name) AS INTEGER) AS rank
FROM corrs WHERE corr IS NOT NULL"""
)
