"""Stratified splits, folds and SMOTE oversampling.

Splits and folds rank customers by a seeded hash of their key inside each
class.  A window partitioned by the binary label alone would put half the
customers in one task, so the rank is built from hash buckets instead:
bucket counts (a table of classes x 4,096 rows) give each bucket its offset
and a window inside each bucket finishes the rank.  The result depends only
on the keys and the seed, never on partitioning.

SMOTE draws new minority rows between a row and one of its nearest minority
neighbours, which ``operators/neighbours.py`` finds exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import seeded_hash, seeded_unit
from churnwise.operators.neighbours import exact_knn
from churnwise.sources.storage import cut_lineage

HASH_BITS = 52
BUCKET_BITS = 12


def hashed_rank(df: DataFrame, by: Sequence[str], key: str, seed: int, salt: str = "") -> DataFrame:
    """Add ``pos`` (1-based rank by seeded hash, then key, within ``by``) and
    ``group_n`` (rows in the group)."""
    h = df.withColumn("_h", seeded_hash(seed, F.col(key), salt)).withColumn(
        "_b", F.shiftright("_h", HASH_BITS - BUCKET_BITS)
    )
    counts = h.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*by)).alias("group_n"),
    )
    w = Window.partitionBy(*by, "_b").orderBy("_h", key)
    local = h.withColumn("_local", F.row_number().over(w))
    # ``offsets`` has at most groups x 4,096 rows: a bounded broadcast.
    return local.join(F.broadcast(offsets), [*by, "_b"]).select(
        *df.columns, (F.col("_off") + F.col("_local")).cast("long").alias("pos"), F.col("group_n").cast("long")
    )


def stratified_split(
    labelled: DataFrame, key: str = "id", label: str = "churn", prop: float = 0.8, seed: int = 42
) -> DataFrame:
    """``(key, label, split)``: exactly ``floor(n * prop)`` rows of each class
    are ``train``, the rest ``test``."""
    ranked = hashed_rank(labelled.select(key, label), [label], key, seed, "split")
    train = F.col("pos") <= F.floor(F.col("group_n") * F.lit(prop))
    return ranked.select(key, label, F.when(train, "train").otherwise("test").alias("split"))


def stratified_folds(train: DataFrame, key: str = "id", label: str = "churn", v: int = 5, seed: int = 42) -> DataFrame:
    """``(key, label, fold)`` with folds 1..v whose sizes differ by at most one within each class."""
    ranked = hashed_rank(train.select(key, label), [label], key, seed, "fold")
    return ranked.select(key, label, (((F.col("pos") - 1) % v) + 1).cast("int").alias("fold"))


def smote(
    train: DataFrame,
    feature_cols: Sequence[str],
    key: str = "id",
    label: str = "churn",
    over_ratio: float = 0.5,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Training rows plus synthetic minority rows up to ``over_ratio`` times
    the majority count.  Each synthetic row is ``x + u (z - x)`` for a
    minority row ``x``, one of its ``k`` nearest minority neighbours ``z``
    and one ``u`` in [0, 1] shared by all features; draws are seeded hashes
    of the row and draw number.  Adds ``synthetic`` (boolean)."""
    cols = list(feature_cols)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    a, b = counts.get(1, 0), counts.get(0, 0)
    need = max(0, math.floor(over_ratio * b) - a)
    base = train.select(key, F.col(label).cast("int").alias(label), *cols).withColumn("synthetic", F.lit(False))
    if need == 0 or a < 2:
        return base
    minority = train.filter(F.col(label) == 1).select(key, *cols)
    nbrs = cut_lineage(exact_knn(minority, cols, key, k))
    ranked = hashed_rank(minority.withColumn("_one", F.lit(1)), ["_one"], key, seed, "smote")
    per, extra = divmod(need, a)
    reps = F.lit(per) + F.when(F.col("pos") <= extra, 1).otherwise(0)
    draws = ranked.filter(reps > 0).select(
        key, *cols, F.explode(F.sequence(F.lit(1), reps.cast("int"))).alias("draw")
    )
    avail = nbrs.groupBy(key).agg(F.max("nbr_rank").alias("_avail"))
    tag = F.concat(F.col(key), F.lit(":"), F.col("draw").cast("string"))
    picks = draws.join(avail, key).select(
        "*",
        (F.floor(seeded_unit(seed, tag, "nbr") * F.col("_avail")) + 1).cast("int").alias("nbr_rank"),
        seeded_unit(seed, tag, "gap").alias("_u"),
    )
    with_nbr = picks.join(nbrs.select(key, "nbr", "nbr_rank"), [key, "nbr_rank"])
    z = minority.select(F.col(key).alias("nbr"), *[F.col(c).alias(f"z_{c}") for c in cols])
    syn = with_nbr.join(z, "nbr").select(
        F.concat(F.lit("synthetic:"), tag).alias(key),
        F.lit(1).alias(label),
        *[(F.col(c) + F.col("_u") * (F.col(f"z_{c}") - F.col(c))).alias(c) for c in cols],
        F.lit(True).alias("synthetic"),
    )
    return base.unionByName(syn)
