"""Do customers leave more often the more their prices rise?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.plans import inputs
from churnwise.plans.sql_common import DISTINCT_PRICES_SQL, with_ctes
from churnwise.sources.schemas import PRICE_COLUMNS


def price_changes(history: DataFrame) -> DataFrame:
    """``id, price_column, first, last``: each customer's price at the first and at the last date that has one.

    ``history`` holds distinct rows.  Several prices of one date are averaged; null and non-finite ones do not count.
    A customer with a single date for a price has no row for it.  Rows are combined by date before they are by
    customer, so a customer with very many rows is spread over its dates."""
    finite = lambda c: F.when(F.abs(F.col(c)) < float("inf"), F.col(c))
    daily = history.groupBy("id", "price_date").agg(*[F.avg(finite(c)).alias(c) for c in PRICE_COLUMNS])
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("price_date").alias("on"), F.col(c).alias("price")))
    ends = daily.groupBy("id").agg(*[F.struct(F.min(dated(c)).alias("first"), F.max(dated(c)).alias("last")).alias(c) for c in PRICE_COLUMNS])
    long = ends.unpivot(["id"], PRICE_COLUMNS, "price_column", "ends")
    return long.where(F.col("ends.first.on") < F.col("ends.last.on")).select(
        "id", "price_column", F.col("ends.first.price").alias("first"), F.col("ends.last.price").alias("last")
    )


def price_sensitivity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per price and whole percent by which it changed over the history."""
    changes = price_changes(inputs.price_history(spark, data_dir)).where(F.col("first") > 0)
    # Rounded twice: sums of the same prices in another order must not fall on the other side of a half.
    percent = F.floor(F.round((F.col("last") / F.col("first") - 1) * 100, 6) + 0.5).cast("long")
    judged = changes.withColumn("change_pct", percent).join(inputs.outcomes(spark, data_dir).select("id", "churn"), "id")
    return judged.groupBy("price_column", "change_pct").agg(
        F.count("*").alias("customers"), F.count_if(F.col("churn") == 1).alias("churners")
    ).withColumn("churn_rate", F.col("churners") / F.col("customers"))


PRICE_SENSITIVITY_SQL = with_ctes(
    DISTINCT_PRICES_SQL,
    "prices AS (" + "\nUNION ALL\n".join(f"SELECT id, price_date, '{c}' AS price_column, {c} AS price FROM distinct_prices" for c in PRICE_COLUMNS) + ")",
    """
daily AS (
  SELECT id, price_column, price_date, avg(price) AS price FROM prices
  WHERE price IS NOT NULL AND isfinite(price) GROUP BY ALL
)""",
    """
ends AS (
  SELECT id, price_column, arg_min(price, price_date) AS first, arg_max(price, price_date) AS last
  FROM daily GROUP BY id, price_column HAVING count(*) > 1
)""",
    """
changes AS (
  SELECT e.price_column, CAST(floor(round((last / first - 1) * 100, 6) + 0.5) AS BIGINT) AS change_pct, o.churn
  FROM ends e JOIN churn_outcomes o ON e.id = o.id WHERE first > 0
)""",
) + """
SELECT price_column, change_pct, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE churn = 1) AS BIGINT) AS churners,
  count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM changes GROUP BY price_column, change_pct"""
