"""Retention-campaign economics.

The customer-sized work is two aggregates: the revenue baseline over the raw
snapshot and price history, and the per-threshold target counts over the
scored table.  Everything after that operates on a handful of rows (six
thresholds, a 120-scenario grid) joined to one-row baselines, so the
broadcasts below are bounded by the parameter lists, never by the data.

Formulas (n customers targeted, k churners among them, s success rate,
d discount, c cost per contact, R revenue per customer, L = loss share * R):

* campaign cost = n c
* revenue saved = k s L
* discount cost = n s R d
* net benefit = saved - discount cost - campaign cost
* ROI % = net / campaign cost * 100, or 0 when the cost is 0
* payback months = campaign cost / (net / 12) when net > 0, else null
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import exact_grid, zero_div
from churnwise.operators.evaluation import target_counts

METER_RENT_PER_MONTH = 70.3
LOSS_SHARE = 0.919
COST_PER_CONTACT = 50.0


def baseline_revenue(
    customers: DataFrame,
    history: DataFrame,
    rent: float = METER_RENT_PER_MONTH,
    loss: float = LOSS_SHARE,
    energy_price: str = "price_p1_fix",
    gas_price: str = "price_p2_fix",
) -> DataFrame:
    """One row: mean consumption and prices over the raw (uncapped) tables,
    revenue per customer ``R`` and loss per churner ``L = loss * R``."""
    c = customers.agg(F.avg("cons_12m").alias("avg_cons_12m"), F.avg("cons_gas_12m").alias("avg_cons_gas_12m"))
    h = history.agg(F.avg(energy_price).alias("avg_price_p1_fix"), F.avg(gas_price).alias("avg_price_p2_fix"))
    r = (
        F.col("avg_cons_12m") * F.col("avg_price_p1_fix")
        + F.col("avg_cons_gas_12m") * F.col("avg_price_p2_fix")
        + F.lit(rent * 12)
    )
    return c.crossJoin(h).select(
        "avg_cons_12m",
        "avg_cons_gas_12m",
        "avg_price_p1_fix",
        "avg_price_p2_fix",
        r.alias("revenue_per_customer"),
        (r * F.lit(loss)).alias("loss_per_churner"),
    )


def _money(n, k, s, d, c):
    cost = n * c
    saved = k * s * F.col("loss_per_churner")
    disc = n * s * F.col("revenue_per_customer") * d
    net = saved - disc - cost
    roi = F.when(cost == 0, F.lit(0.0)).otherwise(net / cost * 100)
    return cost, saved, disc, net, roi


def roi_by_threshold(
    scored: DataFrame,
    baseline: DataFrame,
    thresholds: Sequence[float] | None = None,
    discount: float = 0.15,
    success: float = 0.5,
    cost: float = COST_PER_CONTACT,
) -> DataFrame:
    """Campaign return per targeting threshold (default 0.15 to 0.40 by 0.05)."""
    ths = list(thresholds) if thresholds is not None else exact_grid(1500, 4000, 500)
    tc = target_counts(scored, ths)
    j = tc.crossJoin(F.broadcast(baseline.select("revenue_per_customer", "loss_per_churner")))
    n = F.col("targeted").cast("double")
    k = F.col("churners").cast("double")
    c_cost, saved, disc, net, roi = _money(n, k, F.lit(success), F.lit(discount), F.lit(cost))
    return j.select(
        "threshold",
        F.col("targeted").alias("customers_targeted"),
        F.col("churners").alias("churners_in_target"),
        zero_div("churners", "targeted").alias("precision"),
        c_cost.alias("campaign_cost"),
        saved.alias("revenue_saved"),
        disc.alias("discount_cost"),
        net.alias("net_benefit"),
        roi.alias("roi_percent"),
    ).orderBy("threshold")


def best_scenario(scenarios: DataFrame, by: str = "net_benefit", tie: Sequence[str] = ("threshold",)) -> DataFrame:
    """The row with the largest ``by``; ties go to the smallest tie columns."""
    return scenarios.orderBy(F.col(by).desc(), *[F.col(t).asc() for t in tie]).limit(1)


def flat_value_roi(
    scored: DataFrame,
    value: float = 15000.0,
    cost: float = 1040.0,
    success: float = 0.7,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Net and ROI per threshold (0.10 to 0.90 by 0.05) with a fixed value per
    saved customer; ROI is null when nobody is targeted."""
    ths = list(thresholds) if thresholds is not None else exact_grid(1000, 9000, 500)
    tc = target_counts(scored, ths)
    n = F.col("targeted").cast("double")
    k = F.col("churners").cast("double")
    net = k * F.lit(success) * F.lit(value) - n * F.lit(cost)
    return tc.select(
        "threshold",
        "targeted",
        "churners",
        net.alias("net"),
        F.when(F.col("targeted") > 0, net / (n * F.lit(cost)) * 100).alias("roi"),
    ).orderBy("threshold")


def project_to_population(best: DataFrame, scored: DataFrame, population: DataFrame) -> DataFrame:
    """Scale the best scenario by ``P / s`` (population over scored rows);
    expected churners = churn rate of the scored set times ``P``; ROI unchanged.
    ``population`` is a one-row table with column ``population``."""
    stats = scored.agg(F.count(F.lit(1)).alias("scored_rows"), F.avg(F.col("y").cast("double")).alias("churn_rate"))
    j = best.crossJoin(F.broadcast(stats)).crossJoin(F.broadcast(population))
    factor = F.col("population").cast("double") / F.col("scored_rows")
    return j.select(
        factor.alias("factor"),
        (F.col("customers_targeted") * factor).alias("customers_targeted"),
        (F.col("churners_in_target") * factor).alias("churners_in_target"),
        (F.col("campaign_cost") * factor).alias("campaign_cost"),
        (F.col("net_benefit") * factor).alias("net_benefit"),
        (F.col("churn_rate") * F.col("population")).alias("expected_churners"),
        F.col("roi_percent"),
    )


def business_summary(baseline: DataFrame, best: DataFrame, projection: DataFrame) -> DataFrame:
    """Eight headline ``(metric, value, unit)`` rows, unrounded."""
    wide = (
        baseline.select("revenue_per_customer", "loss_per_churner")
        .crossJoin(
            best.select(
                F.col("threshold").alias("best_threshold"),
                F.col("customers_targeted").cast("double").alias("customers_targeted"),
                "campaign_cost",
                "net_benefit",
                "roi_percent",
            )
        )
        .crossJoin(projection.select(F.col("net_benefit").alias("full_base_net_benefit")))
    )
    rows = [
        ("revenue_per_customer", "EUR"),
        ("loss_per_churner", "EUR"),
        ("best_threshold", "probability"),
        ("customers_targeted", "customers"),
        ("campaign_cost", "EUR"),
        ("net_benefit", "EUR"),
        ("roi_percent", "percent"),
        ("full_base_net_benefit", "EUR"),
    ]
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(u).alias("unit"))
                    for m, u in rows
                ]
            )
        ).alias("r")
    ).select("r.metric", "r.value", "r.unit")


def sensitivity_grid(
    scored: DataFrame,
    baseline: DataFrame,
    thresholds: Sequence[float] | None = None,
    discounts: Sequence[float] = (5, 10, 15, 20, 25, 30),
    rates: Sequence[float] = (30, 40, 50, 60, 70),
    cost: float = COST_PER_CONTACT,
) -> DataFrame:
    """What-if grid: every threshold x discount percent x success percent, with
    money columns and payback months.  Target counts are computed once per
    threshold and then crossed with the (small, broadcast) parameter grid."""
    spark = scored.sparkSession
    ths = list(thresholds) if thresholds is not None else exact_grid(2500, 4000, 500)
    tc = target_counts(scored, ths)
    params = spark.createDataFrame(
        [(float(d), float(s)) for d in discounts for s in rates], "discount_pct double, success_rate_pct double"
    )
    j = tc.crossJoin(F.broadcast(params)).crossJoin(
        F.broadcast(baseline.select("revenue_per_customer", "loss_per_churner"))
    )
    n = F.col("targeted").cast("double")
    k = F.col("churners").cast("double")
    c_cost, saved, disc, net, roi = _money(
        n, k, F.col("success_rate_pct") / 100, F.col("discount_pct") / 100, F.lit(cost)
    )
    out = j.select(
        "threshold",
        "discount_pct",
        "success_rate_pct",
        F.col("targeted").alias("customers_targeted"),
        "churners",
        c_cost.alias("campaign_cost"),
        saved.alias("revenue_saved"),
        disc.alias("discount_cost"),
        net.alias("net_benefit"),
        roi.alias("roi_pct"),
    )
    return out.withColumn(
        "payback_months",
        F.when(F.col("net_benefit") > 0, F.col("campaign_cost") / (F.col("net_benefit") / 12)),
    )


GRID_ORDER = ("threshold", "discount_pct", "success_rate_pct")


def top_scenarios(grid: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` by ROI and top ``k`` by net benefit, ties by the grid keys."""
    def ranked(name: str, by: str) -> DataFrame:
        top = grid.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in GRID_ORDER]).limit(k)
        # ``top`` has at most k rows, so this window is tiny.
        w = Window.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in GRID_ORDER])
        return top.select(F.lit(name).alias("ranking"), F.row_number().over(w).cast("int").alias("position"), *grid.columns)

    return ranked("roi", "roi_pct").unionByName(ranked("net_benefit", "net_benefit"))


def scenario_slice(grid: DataFrame, threshold: float = 0.35, success: float = 50, discount: float = 15) -> DataFrame:
    """One-factor views at a threshold: discounts at a fixed success rate, and
    success rates at a fixed discount."""
    at_t = grid.filter(F.col("threshold") == F.lit(float(threshold)))
    by_discount = at_t.filter(F.col("success_rate_pct") == F.lit(float(success))).select(
        F.lit("discount").alias("slice"), *grid.columns
    )
    by_success = at_t.filter(F.col("discount_pct") == F.lit(float(discount))).select(
        F.lit("success").alias("slice"), *grid.columns
    )
    return by_discount.unionByName(by_success).orderBy("slice", "discount_pct", "success_rate_pct")


def recommend_scenario(
    grid: DataFrame,
    threshold: float = 0.35,
    success: float = 50,
    discounts: Sequence[float] = (10, 15, 20),
) -> DataFrame:
    """Best net benefit within the constraints (ties: lower discount); empty if none qualifies."""
    ok = grid.filter(
        (F.col("threshold") == F.lit(float(threshold)))
        & (F.col("success_rate_pct") == F.lit(float(success)))
        & F.col("discount_pct").isin([float(d) for d in discounts])
    )
    return best_scenario(ok, "net_benefit", ("discount_pct",))


def sensitivity_pivot(grid: DataFrame, threshold: float = 0.35, rates: Sequence[float] = (30, 40, 50, 60, 70)) -> DataFrame:
    """Net benefit by discount (rows) and success rate (``retention_<s>`` columns)."""
    at_t = grid.filter(F.col("threshold") == F.lit(float(threshold)))
    aggs = [
        F.max(F.when(F.col("success_rate_pct") == F.lit(float(s)), F.col("net_benefit"))).alias(f"retention_{int(s)}")
        for s in rates
    ]
    return at_t.groupBy("discount_pct").agg(*aggs).orderBy("discount_pct")


def scenario_lookup(grid: DataFrame, threshold: float = 0.30, discount: float = 10, success: float = 60) -> DataFrame:
    """The matching scenario (or none) with net benefit in millions."""
    hit = grid.filter(
        (F.col("threshold") == F.lit(float(threshold)))
        & (F.col("discount_pct") == F.lit(float(discount)))
        & (F.col("success_rate_pct") == F.lit(float(success)))
    )
    return hit.limit(1).withColumn("net_benefit_millions", F.col("net_benefit") / 1e6)


def executive_summary(scored: DataFrame, flat_roi: DataFrame) -> DataFrame:
    """Customers, churners and the best flat-value threshold with its net and ROI."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("y") == 1).alias("churners")
    )
    best = best_scenario(flat_roi, "net", ("threshold",)).select(
        F.col("threshold").alias("best_threshold"), F.col("net").alias("best_net"), F.col("roi").alias("best_roi")
    )
    return counts.crossJoin(best)
