"""Joins and roll-ups that assemble one row per customer.

Every join here is on the customer ``id``.  Customer-sized tables are never
broadcast: they grow with the data, so Spark's planner (with adaptive query
execution) chooses the strategy.  Aggregations run before joins, so the
customer-grain joins are one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.schemas import PRICE_COLUMNS


def attach_labels(customers: DataFrame, labels: DataFrame, key: str = "id") -> DataFrame:
    """Left equi-join of the label onto every customer (one row per customer)."""
    return customers.join(labels.select(key, "churn"), key, "left")


def join_history(customers: DataFrame, history: DataFrame, key: str = "id") -> DataFrame:
    """Every customer paired with every one of its price rows; customers without
    price rows keep one row with null price columns.

    Written as an inner join plus the customers that have no price row (an
    anti-join against the distinct price ids).  An inner join lets adaptive
    execution split a hot key on the history side (one multi-site account may
    own a large share of all price rows), which a left outer join with the hot
    key on its right side could not do.
    """
    matched = customers.join(history, key, "inner")
    price_ids = history.select(key).distinct()
    unmatched = customers.join(price_ids, key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def rollup_history(history: DataFrame, key: str = "id", cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Per customer: null-skipping mean of each price (``<c>_mean``) and the row
    count ``price_months`` (rows with null prices included).  Partial
    aggregation runs map-side, so a hot customer is combined before the shuffle."""
    aggs = [F.avg(c).alias(f"{c}_mean") for c in cols] + [F.count(F.lit(1)).alias("price_months")]
    return history.groupBy(key).agg(*aggs)


def customer_base(
    customers: DataFrame,
    labels: DataFrame,
    history: DataFrame,
    key: str = "id",
) -> DataFrame:
    """One row per customer: label (null if absent) and the price roll-up
    (null means and null ``price_months`` when the customer has no price row)."""
    return attach_labels(customers, labels, key).join(rollup_history(history, key), key, "left")


def last_known_prices(history: DataFrame, key: str = "id", cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Per customer and price column, the value at the latest date among rows
    where that column is not null; ties at that date take the largest value.
    Each column is chosen on its own, in one aggregate with map-side combine."""
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("price_date").alias("d"), F.col(c).alias("v"))))["v"].alias(
            f"{c}_last"
        )
        for c in cols
    ]
    return history.groupBy(key).agg(*aggs)


def collapse_last_non_null(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Generic form of :func:`last_known_prices`: last non-null value of each column per key."""
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v"))))["v"].alias(c)
        for c in cols
    ]
    return df.groupBy(key).agg(*aggs)


def align_schema(df: DataFrame, schema) -> DataFrame:
    """Add absent columns of ``schema`` as typed nulls, drop extras, reorder."""
    present = set(df.columns)
    return df.select(
        [F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def current_scores(scores: DataFrame) -> DataFrame:
    """Current score per (model_name, id): the row with the latest ``scored_at``,
    ties to the larger ``score_id``.  A null ``churn_prob`` on that row stays
    null.  Depends only on the set of delivered rows, not their order."""
    latest = scores.groupBy("model_name", "id").agg(
        F.max(F.struct("scored_at", "score_id", "churn_prob")).alias("r")
    )
    return latest.select(
        "model_name",
        "id",
        F.col("r.score_id").alias("score_id"),
        F.col("r.scored_at").alias("scored_at"),
        F.col("r.churn_prob").alias("churn_prob"),
    )


def scored_set(scores: DataFrame, outcomes: DataFrame, model: str | None = "gbt_tuned") -> DataFrame:
    """``(model_name, id, p, y)``: the current score of each customer for one
    model (or every model when ``model`` is None), inner-joined to its outcome.
    The model filter is pushed into the score scan."""
    src = scores if model is None else scores.filter(F.col("model_name") == model)
    cur = current_scores(src)
    return cur.join(outcomes.select("id", F.col("churn").alias("y")), "id", "inner").select(
        "model_name", "id", F.col("churn_prob").alias("p"), "y"
    )
