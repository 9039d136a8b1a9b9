"""Did the campaign work?  Offered customers against customers of the same risk tier who got no offer."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import normal_two_sided, risk_tier
from churnwise.plans import inputs
from churnwise.plans.sql_common import scored_set_sql, with_ctes
from churnwise.sources.tables import read_table

#: When the outcome period ends; later offers cannot have changed an outcome.
OUTCOMES_UNTIL = datetime.datetime(2016, 4, 1, tzinfo=datetime.timezone.utc)


def compare_shares(groups: DataFrame, label: str, treated: str, by: str) -> DataFrame:
    """Share of ``label = 1`` among treated and other rows of each ``by`` level, and whether the two differ.

    Returns ``by, n_treated, n_other, share_treated, share_other, difference, p_value``.  The p-value is that of the
    two-sided z-test of equal proportions with pooled variance.  An empty group has a null share; then, and where all
    rows have the same label, the p-value is null."""
    own = F.col(treated)
    counts = groups.where(F.col(label).isNotNull()).groupBy(by).agg(
        F.count_if(own).alias("n_treated"), F.count_if(~own).alias("n_other"),
        F.count_if(own & (F.col(label) == 1)).alias("k_treated"), F.count_if(~own & (F.col(label) == 1)).alias("k_other"),
    )
    n1, n2, k1, k2 = (F.col(c).cast("double") for c in ("n_treated", "n_other", "k_treated", "k_other"))
    shares = counts.select(
        by, "n_treated", "n_other", F.try_divide(k1, n1).alias("share_treated"), F.try_divide(k2, n2).alias("share_other"),
        F.try_divide(k1 + k2, n1 + n2).alias("pooled"), F.try_divide(F.lit(1.0), n1).alias("w1"), F.try_divide(F.lit(1.0), n2).alias("w2"),
    )
    difference = F.col("share_treated") - F.col("share_other")
    z = F.try_divide(difference, F.sqrt(F.col("pooled") * (1 - F.col("pooled")) * (F.col("w1") + F.col("w2"))))
    return shares.select(by, "n_treated", "n_other", "share_treated", "share_other", difference.alias("difference"), normal_two_sided(z).alias("p_value"))


def offer_effect_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of customers who got an offer and of those who got none, per risk tier, with the p-value of the difference.

    Only offers sent before the outcome period ended count; repeated events change nothing."""
    events = read_table(spark, data_dir, "offer_events")
    sent = events.where(
        (F.lower(F.trim("event_type")) == "offer_sent") & (F.col("event_time") < F.lit(OUTCOMES_UNTIL))
    ).select("id", F.lit(True).alias("offered")).distinct()
    scored = inputs.scored(spark, data_dir).where(F.col("p").isNotNull())
    customers = scored.join(sent, "id", "left").select(
        risk_tier("p").alias("risk_segment"), "y", F.coalesce("offered", F.lit(False)).alias("offered")
    )
    return compare_shares(customers, "y", "offered", "risk_segment").select(
        "risk_segment", F.col("n_treated").alias("offered"), F.col("n_other").alias("not_offered"),
        F.col("share_treated").alias("churn_offered"), F.col("share_other").alias("churn_not_offered"), "difference", "p_value",
    )


#: All columns but the p-value, which SQL has no function for.
OFFER_EFFECT_SQL = with_ctes(
    scored_set_sql(),
    """
sent AS (
  SELECT DISTINCT id FROM offer_events
  WHERE lower(trim(event_type)) = 'offer_sent' AND event_time < TIMESTAMP '2016-04-01 00:00:00'
)""",
    """
customers AS (
  SELECT s.y, t.id IS NOT NULL AS offered,
    CASE WHEN s.p < 0.15 THEN 'Low Risk' WHEN s.p < 0.30 THEN 'Medium Risk' WHEN s.p < 0.50 THEN 'High Risk' ELSE 'Very High Risk' END AS risk_segment
  FROM scored s LEFT JOIN sent t ON s.id = t.id WHERE s.p IS NOT NULL
)""",
) + """
SELECT risk_segment, CAST(count(*) FILTER (WHERE offered) AS BIGINT) AS offered, CAST(count(*) FILTER (WHERE NOT offered) AS BIGINT) AS not_offered,
  avg(y) FILTER (WHERE offered) AS churn_offered, avg(y) FILTER (WHERE NOT offered) AS churn_not_offered,
  avg(y) FILTER (WHERE offered) - avg(y) FILTER (WHERE NOT offered) AS difference
FROM customers GROUP BY risk_segment"""
