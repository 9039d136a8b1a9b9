"""Risk tiers, tier summaries and the drill-down queries of the dashboard.

Input is a scored table ``(id, p, y)``.  Tier summaries are grouped
aggregates over at most a handful of tiers; portfolio shares divide by a
one-row global count joined back (no window over customer rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import (
    RISK_TIER_CUTS,
    RISK_TIER_NAMES,
    risk_band,
    status_label,
    tier,
)


def assign_risk_tier(
    scored: DataFrame, cuts: Sequence[float] = RISK_TIER_CUTS, names: Sequence[str] = RISK_TIER_NAMES
) -> DataFrame:
    """``(id, churn_prob, actual_churn, risk_segment)``; a null score has a null tier."""
    return scored.select(
        "id",
        F.col("p").alias("churn_prob"),
        F.col("y").cast("int").alias("actual_churn"),
        tier("p", cuts, names).alias("risk_segment"),
    )


def risk_summary(scored: DataFrame) -> DataFrame:
    """Per non-null tier: count, percent of all scored rows (null scores
    included), actual churn in percent, mean score."""
    total = scored.agg(F.count(F.lit(1)).alias("total"))
    tiers = assign_risk_tier(scored).filter(F.col("risk_segment").isNotNull())
    agg = tiers.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("count"),
        (F.avg(F.col("actual_churn").cast("double")) * 100).alias("actual_churn_rate"),
        F.avg("churn_prob").alias("avg_predicted_prob"),
    )
    # One-row global count: a broadcast of a single row.
    return agg.crossJoin(F.broadcast(total)).select(
        "risk_segment",
        "count",
        (F.col("count") / F.col("total") * 100).alias("pct_of_portfolio"),
        "actual_churn_rate",
        "avg_predicted_prob",
    )


def segment_strategy(scored: DataFrame, playbook: DataFrame) -> DataFrame:
    """Tier by the playbook's lower cuts (the tier with the largest cut at or
    below the score), then size, churn fraction, mean score, offer and focus.

    The playbook is a small fixed table; its cuts are read once to build the
    tier expression, so the customer rows are binned in a projection."""
    rows = sorted(playbook.select("risk_segment", "lower_cut").collect(), key=lambda r: r["lower_cut"])
    cuts = [r["lower_cut"] for r in rows]
    p = F.col("p")
    expr = F.lit(None).cast("string")
    for cut, r in zip(cuts, rows):
        expr = F.when(p >= F.lit(float(cut)), F.lit(r["risk_segment"])).otherwise(expr)
    binned = scored.filter(p.isNotNull()).withColumn("risk_segment", expr).filter(F.col("risk_segment").isNotNull())
    agg = binned.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("y").cast("double")).alias("actual_churn_rate"),
        F.avg("p").alias("avg_churn_prob"),
    )
    return agg.join(
        F.broadcast(playbook.select("risk_segment", "discount_strategy", "campaign_focus")), "risk_segment", "inner"
    )


def risk_band_summary(scored: DataFrame) -> DataFrame:
    """The coarse risk bands (cuts 0.2, 0.4, 0.7) with count, churn fraction and mean score."""
    return (
        scored.filter(F.col("p").isNotNull())
        .groupBy(risk_band("p").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("y").cast("double")).alias("churn_rate"),
            F.avg("p").alias("avg_prob"),
        )
    )


def filter_customers(
    scored: DataFrame,
    tier_name: str | None = "High Risk",
    prob_min: float = 0.2,
    prob_max: float = 0.9,
    status: str | None = "Churned",
) -> DataFrame:
    """Dashboard filter: optional tier and status equality and an inclusive
    score range (a null score fails the range)."""
    t = assign_risk_tier(scored).select(
        "id", "churn_prob", "risk_segment", status_label("actual_churn").alias("status")
    )
    cond = F.col("churn_prob").between(F.lit(float(prob_min)), F.lit(float(prob_max)))
    if tier_name is not None:
        cond = cond & (F.col("risk_segment") == tier_name)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return t.filter(cond)


def customer_page(
    scored: DataFrame,
    search: str | None = "ab",
    page: int = 2,
    size: int = 15,
) -> DataFrame:
    """One page of the drill-down list: case-insensitive id search, sorted by
    score descending then id, nulls last; ``position`` is 1-based in the
    whole order.  The sort is a distributed range-partitioned sort, and only
    the requested page's rows are kept."""
    t = assign_risk_tier(scored)
    if search:
        t = t.filter(F.lower(F.col("id")).contains(search.lower()))
    ordered = t.select(
        "id",
        "churn_prob",
        "risk_segment",
        status_label("actual_churn").alias("status"),
    )
    start = (page - 1) * size
    page_rows = ordered.orderBy(F.col("churn_prob").desc_nulls_last(), F.col("id").asc()).offset(start).limit(size)
    w = Window.orderBy(F.col("churn_prob").desc_nulls_last(), F.col("id").asc())
    # The window runs over at most ``size`` rows.
    return page_rows.select(
        (F.row_number().over(w) + F.lit(start)).cast("long").alias("position"),
        "id",
        F.round("churn_prob", 3).alias("churn_prob"),
        "risk_segment",
        "status",
    )


def selection_kpis(selection: DataFrame) -> DataFrame:
    """Count, churn percent (1 place) and mean score (3 places) of a selection."""
    return selection.agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.avg(F.when(F.col("status") == "Churned", 1.0).otherwise(0.0)) * 100, 1).alias("churn_pct"),
        F.round(F.avg("churn_prob"), 3).alias("avg_score"),
    )


def dashboard_customers(scored: DataFrame) -> DataFrame:
    """Customer drill-down table: score rounded to 3 places, status, and the
    tier from the unrounded score."""
    return scored.select(
        F.col("id").alias("customer_id"),
        F.round("p", 3).alias("predicted_churn_prob"),
        F.when(F.col("y") == 1, "Churned").otherwise("Not Churned").alias("actual_status"),
        tier("p", RISK_TIER_CUTS, RISK_TIER_NAMES).alias("risk_segment"),
    )


def campaign_waves(scored: DataFrame, threshold: float = 0.35, sizes: Sequence[int] = (200, 300)) -> DataFrame:
    """Targets (``p >= threshold``) ranked by score descending then id; wave
    ``i`` takes the next ``sizes[i]`` ranks and a final wave the remainder.

    The rank is computed without a single-partition window: targets are
    range-partitioned by the sort key, each partition numbers its rows, and
    a small table of per-partition counts gives every partition its offset."""
    targets = scored.filter(F.col("p") >= F.lit(float(threshold))).select("id", F.col("p").alias("churn_prob"))
    ranked = global_rank(targets, [F.col("churn_prob").desc(), F.col("id").asc()])
    wave = F.lit(len(sizes) + 1)
    bound = 0
    bounds = []
    for s in sizes:
        bound += s
        bounds.append(bound)
    for i, b in reversed(list(enumerate(bounds))):
        wave = F.when(F.col("rank") <= b, F.lit(i + 1)).otherwise(wave)
    return ranked.select("id", "churn_prob", "rank", wave.cast("int").alias("wave"))


def global_rank(df: DataFrame, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in a total order, distributed.

    ``repartitionByRange`` splits rows by the sort key into ordered partitions;
    rows are numbered inside each partition (a window keyed on the partition
    id), and each partition's offset is the count of rows in the partitions
    before it, from a table with one row per partition."""
    from churnwise.sources.storage import cut_lineage

    # Materialised once so the partition counts and the local row numbers see
    # the same partitioning.
    parted = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_part").orderBy(*order)
    local = parted.withColumn("_local", F.row_number().over(w))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return local.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns], (F.col("_off") + F.col("_local")).cast("long").alias(rank_col)
    )
