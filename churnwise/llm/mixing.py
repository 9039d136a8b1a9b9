"""Mixing document sources to target token counts by entropy balancing.

Every document gets a rate, the number of copies it should have on average.
Among all rates that meet the token targets, entropy balancing picks those
closest to one copy each.  They are exponentials of a sum of multipliers, one
for each target value a document belongs to (its source; with more target
columns also, say, its language), cut off at the most copies allowed.  The
multipliers solve a convex dual problem: each Newton step compares the expected
tokens of every value with its target, one aggregation for each target column.

Rates become whole copies by a hash of the document id, so reruns agree.
Longer documents are rounded first and shorter ones make up for what they
leave over, so each source ends up close to its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.segments import global_rank
from churnwise.sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Hash slots that documents of one source and length class are rounded by.
SLOTS = 1024
NEWTON_STEPS = 100
TOLERANCE = 1e-9
#: Rows up to which a table of cut-offs is broadcast (under 10 MB).
BROADCAST_ROWS = 100_000


def count_words(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _key(value: Column) -> Column:
    """A value as a join key under which null equals null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast the table if its row count shows that it is small, else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def token_targets(
    docs: DataFrame, source_col: str = "source", size_col: str = "size",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """Return ``key, source_size, target`` for every source.

    Sources, in code-point order with null last, take the weights in turn and
    share ``share`` times all tokens by them.  A target stops at ``most`` times
    its source's size; what is cut off is shared out again by weight.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(size_col).alias("source_size"))
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "position")
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = cut_lineage(ranked.select(
        _key(F.col("source")).alias("key"), F.col("source_size").cast("long"),
        F.element_at(turn, (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
    ))
    limit = most * F.col("source_size")
    level = 0.0
    while True:
        # Sources that the level fills stop there; the level rises for the others.
        filled = F.col("weight") * level >= limit
        total, stopped, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(filled, limit).otherwise(0.0)), F.sum(F.when(filled, 0.0).otherwise(F.col("weight")))
        ).first()
        higher = (share * total - stopped) / weight if weight else level
        if higher <= level:
            return sources.select("key", "source_size", F.least(F.col("weight") * level, limit).cast("double").alias("target"))
        level = higher


def balance(cells: DataFrame, targets: dict[str, DataFrame], most: float = 2.0) -> DataFrame:
    """Add ``rate`` to ``cells`` (one row per combination of the target columns, with its ``size``).

    ``targets`` has, for each of these columns, a table ``key, target``.  Values
    without a target are left as they are.
    """
    cells = cells.withColumn("tilt", F.lit(0.0))
    for _ in range(NEWTON_STEPS):
        worst = 0.0
        for column, wanted in targets.items():
            # The expected tokens are also the curvature of the dual along this value's multiplier.
            steps = (
                cells.groupBy(column).agg(F.sum(F.col("size") * F.exp("tilt")).alias("expected"))
                .join(wanted.select(F.col("key").alias(column), "target"), column)
                .select(column, F.when(F.col("expected") > 0, F.greatest(
                    F.lit(-30.0), F.least(F.lit(1.0), (F.col("target") - F.col("expected")) / F.col("expected"))
                )).otherwise(0.0).alias("step"))
            )
            tilt = F.least(F.col("tilt") + F.coalesce("step", F.lit(0.0)), F.lit(float(np.log(most))))
            cells = cut_lineage(
                cells.join(steps, column, "left").withColumn("moved", F.abs(tilt - F.col("tilt"))).withColumn("tilt", tilt)
            )
            worst = max(worst, cells.agg(F.max("moved")).first()[0] or 0.0)
            cells = cells.drop("step", "moved")
        if worst <= TOLERANCE:
            break
    return cells.withColumn("rate", F.exp("tilt"))


def _cut_offs(group: pd.DataFrame) -> pd.DataFrame:
    """For one cell: the slot below which a document of each length class gets its extra copy.

    A group has a row per length class and slot, 64 times SLOTS at most."""
    rate, most = group["rate"].iloc[0], group["most"].iloc[0]
    whole = min(np.floor(rate + 1e-9), most)
    rows, left = [], 0.0
    for length, own in sorted(group.groupby("length"), reverse=True):
        own = own.sort_values("slot")
        taken = np.concatenate([[0], own["size"].cumsum()])
        wanted = left + (rate - whole) * taken[-1]
        best = int(np.abs(taken - wanted).argmin()) if rate - whole > 1e-9 else 0
        left = wanted - taken[best]
        rows.append((group["cell"].iloc[0], length, int(whole), int(own["slot"].iloc[best - 1]) + 1 if best else 0))
    return pd.DataFrame(rows, columns=["cell", "length", "whole", "cut"])


def mix_documents(
    docs: DataFrame, targets: dict[str, DataFrame], id_col: str = "doc_id", size_col: str = "size", most: int = 2
) -> DataFrame:
    """Add ``copies`` to every document, so that the tokens of each value come near its target.

    ``targets`` maps a column of ``docs`` to a table ``key, target`` whose keys
    are those of :func:`token_targets`.  No document gets more than ``most``
    copies.  Documents without tokens get the whole copies of their rate.  Rows
    that repeat an id are treated alike.  All columns stay, whatever their names;
    one that is already called ``copies`` is replaced.
    """
    cell = F.concat_ws("\x1f", *(_key(F.col(c)) for c in targets))
    length = F.when(F.col(size_col) > 0, F.floor(F.log2(F.col(size_col).cast("double")))).otherwise(-1).cast("int")
    slot = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(SLOTS)).cast("int")
    place = [cell.alias("cell"), length.alias("length"), slot.alias("slot")]
    keys = [_key(F.col(c)).alias(c) for c in targets]
    sizes = cut_lineage(docs.groupBy(*place, *keys).agg(F.sum(size_col).alias("size")))
    rates = balance(sizes.groupBy("cell", *targets).agg(F.sum("size").cast("double").alias("size")), targets, most).select("cell", "rate")
    cuts = cut_lineage(
        sizes.select("cell", "length", "slot", "size").join(rates, "cell").withColumn("most", F.lit(most))
        .groupBy("cell").applyInPandas(_cut_offs, "cell string, length int, whole int, cut int")
    )
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c != "copies"]
    return docs.select(F.struct("*").alias("document"), *place).join(_small(cuts), ["cell", "length"]).select(
        *kept, (F.col("whole") + (F.col("slot") < F.col("cut")).cast("int")).alias("copies")
    )
