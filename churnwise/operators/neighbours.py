"""Exact nearest neighbours by a partition tree over all features.

1. Rows with equal features become one point that remembers its first ``k + 1``
   keys, so repeated rows cost nothing and ties are decided by key.
2. A tree of median cuts, fitted on a bounded sample, deals the points to cells.
   The box around a cell comes from all of its points, so the sample decides
   how even the cells are, never which neighbours are found.
3. Every point is compared with its own cell.  Its k-th distance there is a
   bound: only cells whose box lies within it can hold anything nearer, and the
   point visits just those.

Crowded cells are cut into pieces that are compared in tasks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from churnwise.sources.storage import cut_lineage

#: Points aimed at per cell, and the most cells; boxes of all cells are sent to every task.
CELL_POINTS = 2_000
MAX_CELLS = 4_096
#: Sampled points per cell that the cuts are fitted on.
SAMPLED = 16
#: Points of a cell that one task compares with as many visitors.
PIECE = 20_000


def fit_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature and cut of each inner node, level by level; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""
    features, cuts = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, np.inf)
    members = {0: sample}
    for node in range(2**depth - 1):
        points = members.pop(node)
        if len(points) and (np.ptp(points, axis=0) > 0).any():
            widest = int(points.std(axis=0).argmax())
            column = points[:, widest]
            # The upper side must not be empty, however often the largest value occurs.
            features[node], cuts[node] = widest, min(np.median(column), column[column < column.max()].max())
        above = points[:, features[node]] > cuts[node]
        members[2 * node + 1], members[2 * node + 2] = points[~above], points[above]
    return features, cuts


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, width))


def _with_cells(points: DataFrame, width: int, cell_points: int) -> DataFrame:
    count = points.count()
    depth = math.ceil(math.log2(min(MAX_CELLS, max(1, count / cell_points))))
    share = min(1.0, SAMPLED * 2**depth / max(1, count))
    sample = np.array([row.vec for row in points.select("vec").sample(share, seed=1).collect()]).reshape(-1, width)
    features, cuts = fit_cuts(sample, depth)

    @pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        rows = _matrix(vectors, width)
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
        return pd.Series(node - (2**depth - 1))

    return cut_lineage(points.withColumn("cell", cell("vec")))


def _within_reach(points: DataFrame, width: int):
    """Function of a vector, its cell and its bound that lists the other cells it must visit."""
    sides = [side(F.col("vec")[i]).alias(f"{side.__name__}{i}") for side in (F.min, F.max) for i in range(width)]
    # At most MAX_CELLS rows.
    boxes = np.array([list(row) for row in points.groupBy("cell").agg(*sides).collect()], dtype=float).reshape(-1, 2 * width + 1)
    cells, low, high = boxes[:, 0].astype(np.int64), boxes[:, 1 : width + 1], boxes[:, width + 1 :]

    @pandas_udf("array<int>")
    def reach(vectors: pd.Series, own: pd.Series, bound: pd.Series) -> pd.Series:
        rows = _matrix(vectors, width)
        limit = bound.fillna(np.inf).to_numpy(dtype=float)
        squares = np.zeros((len(rows), len(cells)))
        for i in range(width):
            x = rows[:, i, None]
            squares += np.maximum(np.maximum(low[:, i] - x, x - high[:, i]), 0) ** 2
        near = (np.sqrt(squares) <= limit[:, None]) & (cells != own.to_numpy()[:, None])
        return pd.Series([cells[row] for row in near], dtype=object)

    return reach


def _nearest(visitors: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The ``k`` members nearest to each visitor, the visitor itself left out."""
    members = members.take(pa.array(np.argsort(members.column("first").to_numpy(zero_copy_only=False), kind="stable")))
    vectors = [
        np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 0))
        for column in (visitors.column("at"), members.column("vec"))
    ]
    ids, others = visitors.column("visitor").to_numpy(), members.column("point").to_numpy()
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
    step = max(1, 4_000_000 // max(1, len(others)))
    for low in range(0, len(ids) if len(others) else 0, step):
        part = vectors[0][low : low + step]
        squares = np.zeros((len(part), len(others)))
        for i in range(part.shape[1]):
            squares += (part[:, i, None] - vectors[1][:, i]) ** 2
        distance = np.sqrt(squares)
        distance[ids[low : low + step, None] == others] = np.inf
        last = np.partition(distance, min(k, len(others)) - 1, axis=1)[:, min(k, len(others)) - 1]
        row, column = np.nonzero((distance <= last[:, None]) & np.isfinite(distance))
        order = np.lexsort((column, distance[row, column], row))
        row, column = row[order], column[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[best], column[best]
        found.append((ids[low + row], column, distance[row, column]))
    point, column, distance = (np.concatenate(part) for part in zip(*found))
    return pa.table({"point": point, "keys": members.column("keys").take(pa.array(column)), "dist": distance})


def _compare(visitors: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Each visitor (``point, vec, cell``) against all points of the cell it visits."""
    pieces = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / PIECE).cast("int").alias(name))
    # One row per cell: bounded.
    sizes = F.broadcast(pieces(visitors, "visiting").join(pieces(points, "living"), "cell"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    place = lambda count: F.pmod(F.xxhash64("point"), F.col(count)).cast("int")
    # Names of their own, as visitors and points can come from one table.
    left = visitors.join(sizes, "cell").select(
        F.col("point").alias("visitor"), F.col("vec").alias("at"), F.col("cell").alias("to"), place("visiting").alias("c"), every("living").alias("d")
    )
    right = points.join(sizes, "cell").select(
        "point", "vec", "keys", F.col("keys")[0].alias("first"), "cell", every("visiting").alias("a"), place("living").alias("b")
    )
    found = StructType([StructField("point", LongType()), StructField("keys", points.schema["keys"].dataType), StructField("dist", DoubleType())])
    return left.groupBy("to", "c", "d").cogroup(right.groupBy("cell", "a", "b")).applyInArrow(
        lambda visiting, living: _nearest(visiting, living, k), found
    )


def exact_knn(
    rows: DataFrame, feature_cols: Sequence[str], key: str = "id", k: int = 5, cell_points: int = CELL_POINTS
) -> DataFrame:
    """``(key, nbr, nbr_rank, dist)``: each row's ``k`` nearest other rows by
    unscaled Euclidean distance (ties by key), exact.

    Keys must be unique and features not null.  With fewer than ``k`` other
    rows, all of them are returned."""
    width = len(feature_cols)
    own = rows.select(F.col(key).alias("key"), F.array(*(F.col(c).cast("double") for c in feature_cols)).alias("vec"))
    first = Window.partitionBy("vec").orderBy("key")
    points = cut_lineage(
        own.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .groupBy("vec").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    )
    points = _with_cells(points.withColumn("point", F.monotonically_increasing_id()), width, cell_points)
    near = cut_lineage(_compare(points, points, k))
    bounds = near.groupBy("point").agg(F.when(F.count("*") >= k, F.max("dist")).alias("bound"))
    reach = _within_reach(points, width)
    visits = cut_lineage(
        points.join(bounds, "point", "left")
        .select("point", "vec", F.explode(reach("vec", "cell", "bound")).alias("cell"))
    )
    found = near.unionByName(_compare(visits, points, k))
    best = Window.partitionBy("point").orderBy("dist", F.col("keys")[0])
    entries = lambda keys, dist: F.transform(keys, lambda one: F.struct(dist.alias("dist"), one.alias("nbr")))
    others = (
        found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k)
        .groupBy("point").agg(F.flatten(F.collect_list(entries(F.col("keys"), F.col("dist")))).alias("others"))
    )
    # At most (k + 1) * (k + 1) entries each.
    same = entries(F.col("keys"), F.lit(0.0))
    listed = points.join(others, "point", "left").select(
        "vec", F.sort_array(F.concat(same, F.coalesce("others", F.slice(same, 1, 0)))).alias("listed")
    )
    chosen = F.slice(F.filter("listed", lambda entry: entry["nbr"] != F.col("key")), 1, k)
    return own.join(listed, "vec").select("key", F.posexplode(chosen).alias("place", "entry")).select(
        F.col("key").alias(key), "entry.nbr", (F.col("place") + 1).alias("nbr_rank"), "entry.dist"
    )
