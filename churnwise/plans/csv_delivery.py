"""The customer base straight from the CSV files in which customers, prices and labels are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.assemble import customer_base
from churnwise.plans.sql_common import CLEAN_ACCOUNTS_SQL, DISTINCT_PRICES_SQL, with_ctes
from churnwise.sources.csv_io import read_csv_table
from churnwise.sources.ingest import clean_accounts, clean_price_history
from churnwise.sources.schemas import SCHEMAS
from churnwise.sources.storage import group_dir, publish_tables

COLUMNS = ["id", "activity_new", "channel_sales", "date_end", "has_gas", "cons_12m", "churn", "price_p1_fix_mean", "price_months"]


def base_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """One row per customer from ``accounts``, ``price_history`` and ``churn_outcomes``, each a CSV file or folder in ``csv_dir``.

    The same cleaning rules hold as for the stored tables.  The result is published and returned."""
    accounts, prices, labels = (
        read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}", SCHEMAS[name]) for name in ("accounts", "price_history", "churn_outcomes")
    )
    base = customer_base(clean_accounts(accounts), labels, clean_price_history(prices)).select(COLUMNS)
    version = publish_tables(spark, group_dir(spark, csv_dir, "csv_customer_base"), {"customers": base})
    return spark.read.parquet(f"{version}/customers")


BASE_FROM_CSV_SQL = with_ctes(
    CLEAN_ACCOUNTS_SQL,
    DISTINCT_PRICES_SQL,
    "means AS (SELECT id, avg(price_p1_fix) AS price_p1_fix_mean, count(*) AS price_months FROM distinct_prices GROUP BY id)",
) + """
SELECT a.id, a.activity_new, a.channel_sales, a.date_end, a.has_gas, a.cons_12m, o.churn, m.price_p1_fix_mean, CAST(m.price_months AS BIGINT) AS price_months
FROM clean_accounts a LEFT JOIN churn_outcomes o ON a.id = o.id LEFT JOIN means m ON a.id = m.id"""
