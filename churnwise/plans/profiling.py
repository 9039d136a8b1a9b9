"""Exploratory profiling jobs over the cleaned snapshot and its labels.

Each job takes ``(spark, data_dir)``; "labelled" means the cleaned, distinct
accounts inner-joined to their churn outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import profiling as pr
from churnwise.operators.features import approx_outlier_fences as _approx_fences
from churnwise.operators.features import count_outliers
from churnwise.plans import inputs
from churnwise.plans.sql_common import CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, with_ctes
from churnwise.sources.schemas import CAPPED_COLUMNS, CATEGORY_COLUMNS, DATE_COLUMNS, NUMERIC_COLUMNS, PRICE_COLUMNS
from churnwise.sources.storage import cut_lineage, group_dir, publish_tables, read_published
from churnwise.sources.tables import read_table

DENSITY_COLUMNS = ["cons_12m", "net_margin", "forecast_cons_12m", "pow_max"]
TTEST_COLUMNS = ["cons_12m", "net_margin", "forecast_cons_12m", "pow_max", "margin_net_pow_ele"]
RATE_DIMENSIONS = ["activity_new", "channel_sales", "origin_up", "has_gas", "nb_prod_act"]


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of accounts joined to price rows and labels."""
    labelled = inputs.accounts(spark, data_dir).join(inputs.outcomes(spark, data_dir), "id", "left")
    return pr.missing_after_join(labelled, inputs.price_history(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per combination of columns missing together."""
    return pr.missing_patterns(inputs.accounts(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of four key columns for churners and non-churners."""
    return pr.class_density(inputs.labelled_accounts(spark, data_dir), DENSITY_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the 20 numeric columns and the label."""
    return pr.correlation_matrix(inputs.labelled_accounts(spark, data_dir), NUMERIC_COLUMNS + ["churn"])


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-tests of five key columns between the classes."""
    return pr.welch_ttest(inputs.labelled_accounts(spark, data_dir), TTEST_COLUMNS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missingness, moments and quantiles of the 20 numeric columns."""
    return pr.numeric_profile(inputs.accounts(spark, data_dir), NUMERIC_COLUMNS)


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emptiness, lengths and distinct values of the text columns as stored."""
    raw = read_table(spark, data_dir, "accounts").dropDuplicates(["id"])
    return pr.text_profile(raw, CATEGORY_COLUMNS + DATE_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-type profile of every column of the cleaned snapshot."""
    return pr.column_profile(inputs.accounts(spark, data_dir).drop("id"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per churn class and the base churn rate."""
    return pr.class_balance(inputs.outcomes(spark, data_dir))


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class means of the numeric columns and their relative difference."""
    return pr.class_means(inputs.labelled_accounts(spark, data_dir), NUMERIC_COLUMNS)


def churn_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per level of each category and flag."""
    return pr.churn_rate_by(inputs.labelled_accounts(spark, data_dir), RATE_DIMENSIONS)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of each binned numeric column with churn."""
    return pr.mutual_information(inputs.labelled_accounts(spark, data_dir), NUMERIC_COLUMNS)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction per column and whether it is kept (at most half
    missing); publishes the snapshot without the dropped columns."""
    acc = inputs.accounts(spark, data_dir)
    cols = [c for c in acc.columns if c != "id"]
    rows = acc.agg(F.count(F.lit(1)).alias("rows"))
    miss = pr.missing_counts(acc.select(cols)).withColumnRenamed("var", "column_name")
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    report = (
        names.join(miss, "column_name", "left")
        .crossJoin(F.broadcast(rows))
        .select(
            "column_name",
            (F.coalesce("missing", F.lit(0)) / F.col("rows")).alias("missing_fraction"),
        )
        .withColumn("kept", F.col("missing_fraction") <= 0.5)
    )
    root = group_dir(spark, data_dir, "drop_sparse_columns")
    stored = cut_lineage(report)
    dropped = [r["column_name"] for r in stored.filter(~F.col("kept")).select("column_name").collect()]
    publish_tables(spark, root, {"report": stored, "accounts": acc.drop(*dropped)})
    return read_published(spark, root, "report")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts of the twelve capped columns."""
    from churnwise.operators.features import outlier_fences

    acc = inputs.accounts(spark, data_dir)
    return count_outliers(acc, outlier_fences(acc, CAPPED_COLUMNS), CAPPED_COLUMNS)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fences from approximate quartiles, for very large snapshots."""
    acc = inputs.accounts(spark, data_dir)
    return count_outliers(acc, _approx_fences(acc, CAPPED_COLUMNS), CAPPED_COLUMNS)


def price_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift of each price against the first month of the history:
    population stability index over decile bins of the first month, with the
    usual stable / moderate / major bands.  Shows when the price inputs of the
    feature recipe have moved enough to refit it."""
    prices = inputs.price_history(spark, data_dir).withColumn("price_month", F.trunc("price_date", "month"))
    return pr.population_stability(prices, PRICE_COLUMNS, "price_month")


# --- Reference SQL of what the jobs return (DuckDB dialect) -----------------

_LABELLED = with_ctes(
    CLEAN_ACCOUNTS_SQL,
    "labelled AS (SELECT a.*, o.churn FROM clean_accounts a JOIN churn_outcomes o ON a.id = o.id)",
)


def _missing_expr(c: str, is_double: bool) -> str:
    return f"({c} IS NULL OR isnan({c}))" if is_double else f"{c} IS NULL"


_INT_LIKE = {"nb_prod_act", "num_years_antig"}

CLASS_BALANCE_SQL = """
SELECT churn, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM churn_outcomes) AS share,
  (SELECT avg(CASE WHEN churn = 1 THEN 1.0 ELSE 0.0 END) FROM churn_outcomes) AS churn_rate
FROM churn_outcomes GROUP BY churn"""

CLASS_MEANS_SQL = _LABELLED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  avg({c}) FILTER (WHERE churn = 0 AND NOT {_missing_expr(c, c not in _INT_LIKE)}) AS mean_0,
  avg({c}) FILTER (WHERE churn = 1 AND NOT {_missing_expr(c, c not in _INT_LIKE)}) AS mean_1,
  CASE WHEN avg({c}) FILTER (WHERE churn = 0 AND NOT {_missing_expr(c, c not in _INT_LIKE)}) = 0 THEN NULL ELSE
  (avg({c}) FILTER (WHERE churn = 1 AND NOT {_missing_expr(c, c not in _INT_LIKE)})
   - avg({c}) FILTER (WHERE churn = 0 AND NOT {_missing_expr(c, c not in _INT_LIKE)}))
  / abs(avg({c}) FILTER (WHERE churn = 0 AND NOT {_missing_expr(c, c not in _INT_LIKE)})) END AS rel_diff
FROM labelled"""
    for c in NUMERIC_COLUMNS
)

CHURN_RATE_BY_SQL = _LABELLED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, {"lower(CAST(" + d + " AS VARCHAR))" if d == "has_gas" else "CAST(" + d + " AS VARCHAR)"}
  AS level, CAST(count(*) AS BIGINT) AS customers, avg(churn) AS churn_rate FROM labelled GROUP BY 2"""
    for d in RATE_DIMENSIONS
)

NUMERIC_PROFILE_SQL = with_ctes(CLEAN_ACCOUNTS_SQL) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  CAST(count(*) FILTER (WHERE {_missing_expr(c, c not in _INT_LIKE)}) AS BIGINT) AS n_missing,
  1 - count(*) FILTER (WHERE {_missing_expr(c, c not in _INT_LIKE)}) / count(*) AS complete_rate,
  avg({c}) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS mean,
  stddev_samp({c}) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS sd,
  CAST(quantile_cont({c}, 0.0) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS DOUBLE) AS p0,
  CAST(quantile_cont({c}, 0.25) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS DOUBLE) AS p25,
  CAST(quantile_cont({c}, 0.5) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS DOUBLE) AS p50,
  CAST(quantile_cont({c}, 0.75) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS DOUBLE) AS p75,
  CAST(quantile_cont({c}, 1.0) FILTER (WHERE NOT {_missing_expr(c, c not in _INT_LIKE)}) AS DOUBLE) AS p100
FROM clean_accounts"""
    for c in NUMERIC_COLUMNS
)

TEXT_PROFILE_SQL = (
    "WITH raw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM accounts) WHERE rn = 1)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_missing,
  CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS n_empty,
  CAST(count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '\\s+')) AS BIGINT) AS n_whitespace,
  CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length,
  CAST(count(DISTINCT {c}) AS BIGINT) AS n_unique
FROM raw"""
        for c in CATEGORY_COLUMNS + DATE_COLUMNS
    )
)

MISSING_PATTERNS_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL)
    + "\nSELECT pattern, CAST(n_missing AS INTEGER) AS n_missing, CAST(count(*) AS BIGINT) AS rows FROM (\n  SELECT concat_ws(',', "
    + ", ".join(
        f"CASE WHEN {_missing_expr(c, c in NUMERIC_COLUMNS and c not in _INT_LIKE)} THEN '{c}' END"
        for c in ["id"] + CATEGORY_COLUMNS + ["cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons"] + DATE_COLUMNS
        + ["has_gas", "nb_prod_act", "num_years_antig"] + NUMERIC_COLUMNS[6:]
    )
    + ") AS pattern,\n  "
    + " + ".join(
        f"CASE WHEN {_missing_expr(c, c in NUMERIC_COLUMNS and c not in _INT_LIKE)} THEN 1 ELSE 0 END"
        for c in ["id"] + CATEGORY_COLUMNS + ["cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons"] + DATE_COLUMNS
        + ["has_gas", "nb_prod_act", "num_years_antig"] + NUMERIC_COLUMNS[6:]
    )
    + " AS n_missing FROM clean_accounts) GROUP BY pattern, n_missing"
)

WELCH_TTEST_STATS_SQL = _LABELLED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg({c}) FILTER (WHERE churn = 0) AS mean_0,
  avg({c}) FILTER (WHERE churn = 1) AS mean_1,
  (avg({c}) FILTER (WHERE churn = 0) - avg({c}) FILTER (WHERE churn = 1)) / sqrt(
    var_samp({c}) FILTER (WHERE churn = 0) / count({c}) FILTER (WHERE churn = 0)
    + var_samp({c}) FILTER (WHERE churn = 1) / count({c}) FILTER (WHERE churn = 1)) AS t
FROM labelled
HAVING count(*) FILTER (WHERE churn = 0) > 10 AND count(*) FILTER (WHERE churn = 1) > 10"""
    for c in TTEST_COLUMNS
)

_FENCE_COLS = CAPPED_COLUMNS

OUTLIER_REPORT_SQL = with_ctes(CLEAN_ACCOUNTS_SQL) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  CAST((SELECT count(*) FROM clean_accounts WHERE NOT isnan({c})
    AND ({c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))) AS BIGINT) AS outliers
FROM (SELECT CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3
      FROM clean_accounts WHERE {c} IS NOT NULL AND NOT isnan({c}))"""
    for c in _FENCE_COLS
)

DROP_SPARSE_COLUMNS_SQL = with_ctes(CLEAN_ACCOUNTS_SQL) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {_missing_expr(c, c in NUMERIC_COLUMNS and c not in _INT_LIKE)}) / count(*) AS missing_fraction,
  count(*) FILTER (WHERE {_missing_expr(c, c in NUMERIC_COLUMNS and c not in _INT_LIKE)}) / count(*) <= 0.5 AS kept
FROM clean_accounts"""
    for c in CATEGORY_COLUMNS + ["cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons"] + DATE_COLUMNS
    + ["has_gas", "nb_prod_act", "num_years_antig"] + NUMERIC_COLUMNS[6:]
)


PRICE_DRIFT_BY_MONTH_SQL = (
    with_ctes(DISTINCT_PRICES_SQL)
    + """,
monthly AS (
  SELECT CAST(date_trunc('month', price_date) AS DATE) AS price_month, * EXCLUDE (price_date)
  FROM distinct_prices WHERE price_date IS NOT NULL
),
first_month AS (SELECT min(price_month) AS m FROM monthly),
long AS (
  SELECT price_month, column_name, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT monthly ON """ + ", ".join(PRICE_COLUMNS) + """ INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(CAST(value AS DOUBLE))
),
edges AS (
  SELECT column_name,
    list_sort(list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e
  FROM long WHERE price_month = (SELECT m FROM first_month) GROUP BY column_name
),
binned AS (
  SELECT l.column_name, l.price_month, l.price_month = f.m AS is_ref,
    len(list_filter(d.e, lambda x: l.value > x)) AS bin
  FROM long l JOIN edges d USING (column_name) CROSS JOIN first_month f
),
counts AS (SELECT column_name, price_month, is_ref, bin, count(*) AS n FROM binned GROUP BY ALL),
ref AS (SELECT column_name, bin, n AS n_ref FROM counts WHERE is_ref),
per AS (SELECT column_name, price_month, sum(n) AS month_rows FROM counts GROUP BY ALL),
ref_tot AS (SELECT column_name, sum(n_ref) AS reference_rows FROM ref GROUP BY ALL),
grid AS (
  SELECT p.column_name, p.price_month, p.month_rows, b.bin
  FROM per p JOIN (SELECT DISTINCT column_name, bin FROM counts) b USING (column_name)
),
cells AS (
  SELECT g.column_name, g.price_month, g.month_rows, t.reference_rows,
    greatest(coalesce(c.n, 0) / g.month_rows, 1e-4) AS p,
    greatest(coalesce(r.n_ref, 0) / t.reference_rows, 1e-4) AS r
  FROM grid g
  LEFT JOIN counts c ON c.column_name = g.column_name AND c.price_month = g.price_month AND c.bin = g.bin
  LEFT JOIN ref r ON r.column_name = g.column_name AND r.bin = g.bin
  JOIN ref_tot t ON t.column_name = g.column_name
),
psi AS (
  SELECT column_name, price_month, month_rows, reference_rows, sum((p - r) * ln(p / r)) AS psi
  FROM cells GROUP BY ALL
)
SELECT column_name, price_month, CAST(month_rows AS BIGINT) AS month_rows,
  CAST(reference_rows AS BIGINT) AS reference_rows, psi,
  CASE WHEN psi < 0.1 THEN 'stable' WHEN psi <= 0.25 THEN 'moderate' ELSE 'major' END AS drift
FROM psi"""
)
