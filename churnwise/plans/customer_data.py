"""Jobs that ingest, validate and assemble the customer tables.

Each job takes ``(spark, data_dir)``.  Ingest jobs read with declared
schemas, apply the cleaning rules and publish a clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import assemble
from churnwise.plans import inputs
from churnwise.plans.sql_common import CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, with_ctes
from churnwise.sources.ingest import unparsable_date_counts
from churnwise.sources.schemas import PRICE_COLUMNS
from churnwise.sources.storage import group_dir, publish_tables, read_published
from churnwise.sources.tables import read_table


def ingest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean snapshot (declared schema, trimmed codes, strict dates, one row
    per id), published with a count of unparsable non-empty dates per column."""
    raw = read_table(spark, data_dir, "accounts")
    root = group_dir(spark, data_dir, "clean_accounts")
    publish_tables(
        spark,
        root,
        {"accounts": inputs.accounts(spark, data_dir), "unparsable_dates": unparsable_date_counts(raw)},
    )
    return read_published(spark, root, "accounts")


def ingest_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct price rows published as a table partitioned by price month."""
    clean = inputs.price_history(spark, data_dir).withColumn("price_month", F.date_format("price_date", "yyyy-MM"))
    root = group_dir(spark, data_dir, "clean_price_history")
    # A month goes to as many tasks as its size needs.
    publish_tables(spark, root, {"price_history": clean.hint("rebalance", "price_month")}, {"price_history": ["price_month"]})
    return read_published(spark, root, "price_history").drop("price_month")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct account with its churn label (null when unlabelled)."""
    return assemble.attach_labels(inputs.accounts(spark, data_dir).select("id"), inputs.outcomes(spark, data_dir))


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account paired with each of its distinct price rows."""
    acc = inputs.accounts(spark, data_dir).select("id", "cons_12m")
    prices = inputs.price_history(spark, data_dir).select("id", "price_date", "price_p1_var", "price_p1_fix")
    return assemble.join_history(acc, prices)


def rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: mean of each price over its distinct rows, and the row count."""
    return assemble.rollup_history(inputs.price_history(spark, data_dir))


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: label and price roll-up."""
    return assemble.customer_base(
        inputs.accounts(spark, data_dir).select("id"), inputs.outcomes(spark, data_dir), inputs.price_history(spark, data_dir)
    )


def last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest non-null value of every price."""
    return assemble.last_known_prices(read_table(spark, data_dir, "price_history"))


def price_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw price history, published as a report."""
    raw = read_table(spark, data_dir, "price_history")
    year = F.year("price_date")
    wide = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((year != 2015)).alias("outside_2015"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PRICE_COLUMNS],
        F.count_if(F.greatest(*[(F.col(c) < 0).cast("int") for c in PRICE_COLUMNS]) == 1).alias("negative_price"),
    )
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    checks = ["rows", "repeated_rows", "outside_2015"] + [f"null_{c}" for c in PRICE_COLUMNS] + ["negative_price"]
    report = (
        wide.crossJoin(distinct_rows)
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .unpivot([], checks, "check_name", "count")
        .select("check_name", F.col("count").cast("long"))
    )
    root = group_dir(spark, data_dir, "price_history_validation")
    publish_tables(spark, root, {"report": report})
    return read_published(spark, root, "report")


def reference_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose customer (or campaign) is unknown, per referencing table, published as a report."""
    acc_ids = read_table(spark, data_dir, "accounts").select("id").distinct()
    camp_ids = read_table(spark, data_dir, "campaigns").select("campaign_id").distinct()

    def orphans(name: str, table: str, key: str, known: DataFrame) -> DataFrame:
        rows = read_table(spark, data_dir, table).select(F.col(key).alias("k"))
        missing = rows.join(known.withColumnRenamed(known.columns[0], "k"), "k", "left_anti")
        return missing.agg(
            F.lit(name).alias("check_name"),
            F.count(F.lit(1)).alias("orphan_rows"),
            F.count_distinct("k").alias("orphan_keys"),
        )

    parts = [
        orphans("price_history.id", "price_history", "id", acc_ids),
        orphans("churn_outcomes.id", "churn_outcomes", "id", acc_ids),
        orphans("churn_scores.id", "churn_scores", "id", acc_ids),
        orphans("offer_events.id", "offer_events", "id", acc_ids),
        orphans("offer_events.campaign_id", "offer_events", "campaign_id", camp_ids),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    root = group_dir(spark, data_dir, "reference_integrity_check")
    publish_tables(spark, root, {"report": report})
    return read_published(spark, root, "report")


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct category codes (as stored) and distinct customers
    per price month, from HyperLogLog sketches (1% relative standard error)."""
    raw = read_table(spark, data_dir, "accounts")
    cats = ["activity_new", "channel_sales", "origin_up"]
    levels = raw.agg(*[F.approx_count_distinct(c, 0.01).alias(c) for c in cats]).unpivot(
        [], cats, "item", "distinct_values"
    )
    prices = read_table(spark, data_dir, "price_history")
    months = prices.groupBy(F.concat(F.lit("price_month:"), F.date_format("price_date", "yyyy-MM")).alias("item")).agg(
        F.approx_count_distinct("id", 0.01).alias("distinct_values")
    )
    return levels.unionByName(months).select("item", F.col("distinct_values").cast("long"))


# --- Reference SQL of what the jobs return (DuckDB dialect) -----------------

INGEST_ACCOUNTS_SQL = with_ctes(CLEAN_ACCOUNTS_SQL) + "\nSELECT * FROM clean_accounts"

INGEST_PRICE_HISTORY_SQL = with_ctes(DISTINCT_PRICES_SQL) + "\nSELECT * FROM distinct_prices"

ATTACH_LABELS_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL)
    + "\nSELECT a.id, o.churn FROM clean_accounts a LEFT JOIN churn_outcomes o ON a.id = o.id"
)

JOIN_HISTORY_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL)
    + """
SELECT a.id, a.cons_12m, p.price_date, p.price_p1_var, p.price_p1_fix
FROM clean_accounts a LEFT JOIN distinct_prices p ON a.id = p.id"""
)

_ROLLUP = """
rollup AS (
  SELECT id, avg(price_p1_var) AS price_p1_var_mean, avg(price_p2_var) AS price_p2_var_mean,
    avg(price_p3_var) AS price_p3_var_mean, avg(price_p1_fix) AS price_p1_fix_mean,
    avg(price_p2_fix) AS price_p2_fix_mean, avg(price_p3_fix) AS price_p3_fix_mean,
    CAST(count(*) AS BIGINT) AS price_months
  FROM distinct_prices GROUP BY id
)"""

ROLLUP_HISTORY_SQL = with_ctes(DISTINCT_PRICES_SQL, _ROLLUP) + "\nSELECT * FROM rollup"

CUSTOMER_BASE_SQL = (
    with_ctes(CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, _ROLLUP)
    + """
SELECT a.id, o.churn, r.price_p1_var_mean, r.price_p2_var_mean, r.price_p3_var_mean, r.price_p1_fix_mean,
  r.price_p2_fix_mean, r.price_p3_fix_mean, r.price_months
FROM clean_accounts a LEFT JOIN churn_outcomes o ON a.id = o.id LEFT JOIN rollup r ON a.id = r.id"""
)

LAST_KNOWN_PRICES_SQL = "SELECT id, " + ", ".join(
    f"arg_max({c}, ({c} IS NOT NULL, price_date, {c})) FILTER (WHERE {c} IS NOT NULL) AS {c}_last" for c in PRICE_COLUMNS
) + " FROM price_history GROUP BY id"

PRICE_HISTORY_VALIDATION_SQL = (
    "SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS count FROM price_history\n"
    "UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM price_history)"
    " - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_history)) AS BIGINT)\n"
    "UNION ALL SELECT 'outside_2015', CAST(count(*) FILTER (WHERE year(price_date) <> 2015) AS BIGINT) FROM price_history\n"
    + "".join(
        f"UNION ALL SELECT 'null_{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM price_history\n"
        for c in PRICE_COLUMNS
    )
    + "UNION ALL SELECT 'negative_price', CAST(count(*) FILTER (WHERE "
    + " OR ".join(f"{c} < 0" for c in PRICE_COLUMNS)
    + ") AS BIGINT) FROM price_history"
)

REFERENCE_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT t.{key}) AS BIGINT) AS orphan_keys
FROM {table} t WHERE t.{key} NOT IN (SELECT {ref_key} FROM {ref} WHERE {ref_key} IS NOT NULL) OR t.{key} IS NULL"""
    for name, table, key, ref, ref_key in [
        ("price_history.id", "price_history", "id", "accounts", "id"),
        ("churn_outcomes.id", "churn_outcomes", "id", "accounts", "id"),
        ("churn_scores.id", "churn_scores", "id", "accounts", "id"),
        ("offer_events.id", "offer_events", "id", "accounts", "id"),
        ("offer_events.campaign_id", "offer_events", "campaign_id", "campaigns", "campaign_id"),
    ]
)
