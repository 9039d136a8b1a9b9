"""Near-duplicate embedding vectors by an exact metric range join.

The angle between vectors is a metric, so a cosine threshold is a range.  A
few vectors serve as pivots; each vector lives in the cell of its nearest one.
If a cell reaches out to an angle ``r`` from its pivot, only vectors within
``r`` plus the range can have a partner there (triangle inequality), and only
those are replicated to it.  Large cells are cut into blocks, and each pair of
blocks is compared by itself with one matrix product, so a dense cluster never
meets in one task.  What comes back are link counts and links that span what is
connected, never all pairs.

The join is exact whatever the data.  How much the cells save depends on them:
vectors that spread evenly over many dimensions are all about equally far from
every pivot and go to nearly every cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.sources.storage import cut_lineage

#: Vectors of one block, at most about so many.
BLOCK_VECTORS = 8192
#: Blocks that even a small table is cut into, to use all executors.
LEAST_BLOCKS = 12
MOST_PIVOTS = 1024
#: Rows of a block, and doubtful pairs, that are worked on together.
ROWS_TOGETHER = 512
PAIRS_TOGETHER = 65_536


def _units(column: pa.Array) -> np.ndarray:
    """Matrix of unit vectors from a list column of equally long vectors."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _placed(
    batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], reach: dict[int, float], blocks: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Each vector's cell, its angle to the pivot, and the cells it may have partners in.

    Vectors of a length that has no pivot share a cell of their own, numbered by
    the negative length."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes):
            own = batch.take(pa.array(np.flatnonzero(sizes == size)))
            if size in pivots:
                first, near = pivots[size]
                angles = np.arccos(np.clip(_units(own.column("vector")) @ near.T, -1, 1))
                cell = angles.argmin(axis=1)
                angle = angles[np.arange(len(cell)), cell]
                limits = np.array([reach.get(first + j, -1.0) for j in range(len(near))])
                open_cells = angles <= limits
                open_cells[np.arange(len(cell)), cell] = bool(blocks)
                cell = cell + first
                visits = [(first + np.flatnonzero(row)).tolist() for row in open_cells]
            else:
                cell, angle = np.full(len(own), -size), np.zeros(len(own))
                visits = [[-int(size)]] * len(own)
            keys = [[c * 2**20 + b for c in row for b in range(blocks.get(c, 1))] for row in visits]
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("id"), own.column("vector"), pa.array(cell.astype(np.int64)), pa.array(angle),
                    pa.array(keys, type=pa.list_(pa.int64())),
                ],
                names=["id", "vector", "cell", "angle", "visits"],
            )


def _linked(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors have at least this cosine, in double precision.

    A product in single precision settles all pairs that are further from the
    threshold than its rounding error can be; the others are worked out again."""
    doubtful = 2 * (left.shape[1] + 4) * 2.0**-24
    single = right.T.astype(np.float32)
    linked = np.empty((len(left), len(right)), dtype=bool)
    for first in range(0, len(left), ROWS_TOGETHER):
        rows = left[first : first + ROWS_TOGETHER]
        over = rows.astype(np.float32) @ single - np.float32(cosine)
        own = linked[first : first + ROWS_TOGETHER]
        own[:] = over >= 0
        i, j = np.nonzero(np.abs(over) < doubtful)
        for low in range(0, len(i), PAIRS_TOGETHER):
            a, b = i[low : low + PAIRS_TOGETHER], j[low : low + PAIRS_TOGETHER]
            own[a, b] = np.einsum("ij,ij->i", rows[a], right[b]) >= cosine
    return linked


def _compared(group: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks (or within one): per vector their number and the smallest id reached."""
    group = group.combine_chunks()
    ids, own = group.column("id").to_numpy(), group.column("own").to_numpy()
    units = _units(group.column("vector").chunk(0))
    left = own == own.min()
    right = left if group.column("same")[0].as_py() else ~left
    linked = _linked(units[left], units[right], cosine)
    if right is left:
        np.fill_diagonal(linked, False)
    counts = linked.sum(axis=1), linked.sum(axis=0)
    rows, columns = counts[0] > 0, counts[1] > 0
    linked = linked[rows][:, columns]
    of_rows, of_columns = ids[left][rows], ids[right][columns]
    lowest = of_rows.copy(), of_columns.copy()
    top = np.iinfo(np.int64).max
    parts = np.array_split(np.arange(len(of_rows)), len(of_rows) // 256 + 1)
    while len(of_rows):
        new = lowest[0].copy(), lowest[1].copy()
        for part in parts:
            new[0][part] = np.minimum(new[0][part], np.where(linked[part], new[1], top).min(axis=1))
            new[1][:] = np.minimum(new[1], np.where(linked[part].T, new[0][part], top).min(axis=1, initial=top))
        if all((a == b).all() for a, b in zip(new, lowest)):
            break
        lowest = new
    sides = 1 if right is left else 2
    return pa.table({
        "id": np.concatenate([of_rows, of_columns][:sides]),
        "links": np.concatenate([counts[0][rows], counts[1][columns]][:sides]),
        "lowest": np.concatenate(lowest[:sides]),
    })


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Return ``<id_col>, n_links, component_id, kept`` for every vector.

    Vectors are linked if their cosine, in double precision, is at least
    ``cosine`` (above 0).  ``component_id`` is the smallest id reachable by
    links, and null if none of these vectors has an id; one vector with that id
    is ``kept``.  Vectors that are null, empty, all zero, or hold a null or a
    non-finite number are linked with nothing, and so are vectors of different
    length.  Ids must be integers; they may be null or repeated, and every row
    is a vector of its own.  Other columns are ignored.
    """
    # Rows are compared under a stored number of their own.
    numbered = cut_lineage(vectors.select(
        F.monotonically_increasing_id().alias("id"), F.col(id_col).cast("long").alias("given"), F.col(vector_col).alias("vector")
    ))
    source = numbered.select("id", F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = source.where(finite & F.exists("vector", lambda x: x != 0))
    count = usable.count()
    block = min(BLOCK_VECTORS, count // LEAST_BLOCKS + 1)
    # A bounded number of pivots, picked by a hash of the row number.
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, count // block + 1)).toArrow().column("vector").to_pylist()
    pivots: dict[int, tuple[int, np.ndarray]] = {}
    for size in sorted({len(v) for v in chosen}):
        own = pa.array([v for v in chosen if len(v) == size], type=pa.list_(pa.float64()))
        pivots[size] = (sum(len(p) for _, p in pivots.values()), _units(own))
    schema = "id long, vector array<double>, cell long, angle double, visits array<long>"
    cells = usable.mapInArrow(lambda b: _placed(b, pivots, {}, {}), schema).groupBy("cell").agg(F.max("angle"), F.count("*")).collect()
    range_ = float(np.arccos(cosine)) + 1e-6
    reach = {cell: angle + range_ for cell, angle, _ in cells}
    blocks = {cell: -(-n // block) for cell, _, n in cells}
    placed = usable.mapInArrow(lambda b: _placed(b, pivots, reach, blocks), schema)
    numbers = F.create_map(*(F.lit(x) for item in blocks.items() for x in item)) if blocks else F.create_map(F.lit(0), F.lit(1))
    own = F.col("cell") * 2**20 + F.pmod(F.xxhash64("id"), numbers[F.col("cell")])
    compared = cut_lineage(
        placed.withColumn("own", own).withColumn("other", F.explode("visits"))
        .select("id", F.col("vector").cast("array<float>").alias("vector") if dict(vectors.dtypes)[vector_col] == "array<float>" else "vector",
                "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .withColumn("same", F.expr("low = high"))
        .groupBy("low", "high").applyInArrow(lambda group: _compared(group, cosine), "id long, links long, lowest long")
    )
    groups = connected_components(compared.select("id", "lowest")).withColumnRenamed("node", "id")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    rows = cut_lineage(numbered.select("id", "given").join(links, "id", "left").join(groups, "id", "left").select(
        "id", "given", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    ))
    order = F.struct(F.col("given").isNull(), "given", "id")
    firsts = cut_lineage(
        rows.groupBy("component").agg(F.min_by(F.struct("given", "id"), order).alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    # Groups with over a thousandth of the vectors, fewer than a thousand, are broadcast, so their rows meet in no task.
    large = F.col("n") * 1000 > count
    of_large = F.broadcast(firsts.where(large).select("component", F.col("first").alias("of_large")))
    of_other = firsts.where(~large).select(F.col("component").alias("key"), F.col("first").alias("of_other"))
    key = F.when(F.col("of_large").isNull(), F.col("component")).otherwise(-1 - F.col("id"))
    first = F.coalesce("of_large", "of_other", F.struct("given", "id"))
    return rows.join(of_large, "component", "left").withColumn("key", key).join(of_other, "key", "left").select(
        F.col("given").alias(id_col), "n_links", first["given"].alias("component_id"), (first["id"] == F.col("id")).alias("kept")
    )
