"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.storage import cut_lineage


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has a single link, to a node that has none itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("other").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )).alias("end")).select("end.*")
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest id it can reach.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter.  Returns ``node, component`` for every node with a link to another.

    Alternates two steps until every node points at its component: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest
    of them.  The number of links never grows, and a node with very many
    neighbours is only ever a join key that adaptive execution can split.
    Each round is written to the checkpoint folder, so a lost executor costs
    one round at most.
    """
    a, b = links.columns[:2]
    links = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where("node <> other").distinct()
    )
    links = cut_lineage(links)
    while not _is_settled(links):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
        larger = (
            both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        )
        smallest = larger.groupBy("node").agg(F.min("other").alias("smallest"))
        smaller = larger.join(smallest, "node").select(
            F.explode(F.array(
                F.struct("node", F.col("smallest").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("smallest").alias("other")),
            )).alias("link")
        )
        links = cut_lineage(smaller.select("link.*").where("node <> other").distinct())
    return links.select("node", F.col("other").alias("component"))
