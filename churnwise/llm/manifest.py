"""A Merkle manifest: one digest that names a whole dataset, and a proof for every record in it.

Each record has a digest.  The digests of a group (say, a source) are the leaves
of a tree in which every 16 neighbours, the last run fewer, are hashed together
until one node is left, the group's root.  The groups' roots are the leaves of a
last tree of the same kind, whose root names the dataset.

Nodes are kept as an append log in postorder, the order in which they are
completed.  A builder takes an aligned run of 4,096 nodes and writes the subtree
over it, which is one unbroken piece of the log; the roots of these pieces are
the nodes that builders take next.  Where a node stands in its piece follows from
the sizes of the subtrees before it, so nothing points to anything, and a
proof is read by working out the positions of the siblings.  No task ever holds more
than one piece, however many records a group has.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from churnwise.operators.segments import global_rank
from churnwise.sources.storage import cut_lineage

#: Nodes hashed together, levels that one builder completes, and nodes that it takes.
FAN_OUT = 16
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
#: Characters of a digest.
DIGEST = 64

#: For each level, what a node is hashed with: the nodes before and after it in its run.
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def record_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and the value, or a dash for null.

    The lengths keep different records from spelling the same bytes."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    )), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another root than the dataset's shows that the record was changed."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings(proof: Column) -> Column:
    """All nodes of a proof as one string, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def _widths(leaves: int, levels: int) -> list[int]:
    """Nodes at each level of a subtree."""
    return [-(-leaves // FAN_OUT**level) for level in range(levels + 1)]


def positions(level: int, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes of ``level`` stand in the log of a subtree of so many leaves and levels.

    Below a node, all up to its own last descendant is complete; above it, only what ended before its first."""
    widths = _widths(leaves, levels)
    index = np.arange(widths[level])
    below = sum(np.minimum((index + 1) * FAN_OUT ** (level - j), widths[j]) for j in range(level))
    above = sum(index // FAN_OUT ** (j - level) for j in range(level + 1, levels + 1))
    return index + below + above


def completed(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the subtree over some leaves, in the order in which they are completed."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int, node: str) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == FAN_OUT:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        complete(level + 1, hashlib.sha256("".join(run).encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return log


def _levels(width: int) -> int:
    """Levels that a builder completes above ``width`` nodes of a tree: up to its root at most."""
    return next((level for level in range(LEVELS) if FAN_OUT**level >= width), LEVELS)


def _piece(nodes: pa.Table) -> pa.Table:
    """The log over one aligned run of nodes."""
    width = nodes.column("width")[0].as_py()
    log = completed(nodes.sort_by("index").column("node").to_pylist(), _levels(width))
    return nodes.select(["tree", "block", "width"]).slice(0, 1).append_column("log", [["".join(log)]]).append_column("root", [[log[-1]]])


def _proofs(nodes: pa.Table, pieces: pa.Table) -> pa.Table:
    """The nodes of one piece, each with its proof: its runs in the piece, then those above the piece."""
    log, width, above = pieces.column("log")[0].as_py(), pieces.column("width")[0].as_py(), pieces.column("above")[0].as_py()
    levels = _levels(width)
    place = nodes.column("index").to_numpy() % BLOCK
    before, after, chosen = [], [], []
    for level in range(levels):
        chosen.append(len(before) + place // FAN_OUT**level)
        at = positions(level, len(place), levels) * DIGEST
        for first in range(0, len(at), FAN_OUT):
            run = [log[p : p + DIGEST] for p in at[first : first + FAN_OUT].tolist()]
            before += ["".join(run[:k]) for k in range(len(run))]
            after += ["".join(run[k + 1 :]) for k in range(len(run))]
    chosen += [np.full(len(place), len(before) + k) for k in range(len(above))]
    before += [run["before"] for run in above]
    after += [run["after"] for run in above]
    runs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    taken = runs.take(pa.array(np.column_stack(chosen).ravel() if chosen else np.empty(0, np.int64), pa.int64()))
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1) * len(chosen), pa.int32()), taken)
    subroot = pa.array([pieces.column("subroot")[0].as_py()] * len(place), pa.string())
    return nodes.drop_columns(["block", "width"]).append_column("proof", proof).append_column("subroot", subroot)


def _log(nodes: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Nodes that builders take (``tree, index, width, node``, any others), and the pieces that they write, from the leaves up."""
    tiers = []
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while True:
        nodes = nodes.withColumn("block", F.expr(f"index div {BLOCK}"))
        taken = nodes.select("tree", "block", "index", "width", "node")
        pieces = cut_lineage(taken.groupBy("tree", "block").applyInArrow(_piece, "tree long, block long, width long, log string, root string"))
        tiers.append((nodes, pieces))
        if widest <= BLOCK:
            return tiers
        widest = -(-widest // BLOCK)
        nodes = pieces.where(F.col("width") > BLOCK).select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("width") / BLOCK).cast("long").alias("width"), F.col("root").alias("node")
        )


def _roots(tiers: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``tree, node``: the root of every tree."""
    return reduce(DataFrame.unionByName, (pieces.where(F.col("width") <= BLOCK).select("tree", F.col("root").alias("node")) for _, pieces in tiers))


def _proved(tiers: list[tuple[DataFrame, DataFrame]], above_trees: DataFrame) -> DataFrame:
    """The leaves with ``proof`` and ``subroot``; ``above_trees``: ``tree, above, subroot`` for every tree."""
    proved = None
    for nodes, pieces in reversed(tiers):
        above = above_trees.join(pieces.where(F.col("width") <= BLOCK).select("tree"), "tree").select("tree", F.lit(0).cast("long").alias("block"), "above", "subroot")
        if proved is not None:
            above = above.unionByName(proved.select("tree", F.col("index").alias("block"), F.col("proof").alias("above"), "subroot"))
        schema = StructType([f for f in nodes.schema if f.name not in ("block", "width")]).add("proof", PROOF).add("subroot", "string")
        proved = nodes.groupBy("tree", "block").cogroup(pieces.join(above, ["tree", "block"]).groupBy("tree", "block")).applyInArrow(_proofs, schema)
    return proved


def prove_records(records: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the group's root), ``root`` (the dataset's) and ``proof`` to every record.

    ``leaf_col`` holds each record's digest.  Groups stand in ascending order, null first, and so do the records of a group by
    id; records that repeat an id follow each other by digest.  A proof has an entry per level, from the leaf to
    the dataset's root: see ``folded`` and ``siblings``.  All columns stay, whatever their names, but those that are
    already called ``subroot``, ``root`` or ``proof`` are replaced.  Without any record the result is empty.
    """
    numbered = cut_lineage(records.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), F.struct("*").alias("record"),
        F.monotonically_increasing_id().alias("row"),
    ))
    # The row number settles all ties, so equal records can be dealt to different tasks.
    ranked = cut_lineage(global_rank(numbered, ["group", "id", "node", "row"]))
    groups = cut_lineage(ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count("*").alias("width")))
    placed = ranked.join(groups.withColumnRenamed("group", "own"), F.col("group").eqNullSafe(F.col("own")))
    tiers = _log(placed.select("tree", (F.col("rank") - F.col("tree")).alias("index"), "width", "node", "record"))
    top = cut_lineage(global_rank(_roots(tiers), ["tree"]).select(
        F.lit(0).cast("long").alias("tree"), (F.col("rank") - 1).alias("index"), F.lit(groups.count()).cast("long").alias("width"), "node", F.col("tree").alias("of")
    ))
    top_tiers = _log(top)
    last = _roots(top_tiers).first()
    none = top.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(PROOF).alias("above"), F.lit("").alias("subroot"))
    above = _proved(top_tiers, none).select(F.col("of").alias("tree"), F.col("proof").alias("above"), F.col("node").alias("subroot"))
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("subroot", "root", "proof")]
    return _proved(tiers, cut_lineage(above)).select(*kept, "subroot", F.lit(last and last["node"]).cast("string").alias("root"), "proof")
