"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct word shingles.  Its sketch has a fixed
number of coordinates; two sketches agree in about as many of them as the
Jaccard similarity of the sets.  Bands of coordinates bring candidates
together, and full shingle sets decide.

1. One pass over the texts keeps a small row per document: set size, a 128-bit
   checksum of the set, band hashes.
2. Documents with equal sets are joined at once; only one of each goes on.
3. Documents that share a band are tied to that band's smallest document, and
   the connected groups of these ties (families) hold every possible link.
4. A family is cut into small chunks, so that no group of copies, however
   large, meets in one task.  First each chunk is compared within itself and
   with one chunk of the family, by full sets.  That connects most copies of a
   text, with work in proportion to the family.
5. What is connected needs no further comparison.  Where a family of several
   chunks is still in parts, only documents of different parts are compared.
   A task returns the links that span what it found connected, never all pairs.
6. Connected components over those confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from churnwise.llm.components import connected_components
from churnwise.llm.words import ShingleSets, find_words, mix, per_row, shingle_sets, text_blocks
from churnwise.sources.storage import cut_lineage

#: 48 bands of 7 coordinates: sets of similarity 0.8 share a band with a
#: probability of 0.99999, sets of similarity 0.3 with one of 0.01.
BANDS = 48
BAND_ROWS = 7
#: Documents, and shingles, of one chunk of a family (a longer document comes alone).
CHUNK_DOCUMENTS = 64
CHUNK_SHINGLES = 1_000_000

#: Where a document stands in its family: its chunk, the first and last chunk of its pile, and the number of chunks.
PLACE = ["own", "pile_start", "pile_end", "chunks"]

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def similarity_sketch(sets: ShingleSets, size: int) -> np.ndarray:
    """``rows x size`` sketch; rows of empty sets stay at the largest value.

    In each of the first ``size`` rounds every element is hashed to one
    coordinate and a value, and a coordinate keeps its smallest value; values
    of later rounds are larger.  A row stops once all its coordinates are
    filled, which takes a large set a single round.  In the last ``size``
    rounds all elements go to the coordinate of that round, so every
    coordinate of every non-empty set is filled in the end.
    """
    rows = len(sets.offsets) - 1
    sketch = np.full(rows * size, _EMPTY)
    counts = np.diff(sets.offsets)
    owner = np.repeat(np.arange(rows) * size, counts)
    values = sets.values
    open_rows = counts > 0
    for i in range(2 * size):
        if not open_rows.any():
            break
        h = mix(values + np.uint64((i + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1))
        bins = ((h >> _HALF) * np.uint64(size) >> _HALF).astype(np.int64) if i < size else i - size
        np.minimum.at(sketch, owner + bins, np.uint64(i << 32) | (h & _LOW))
        filled = ~(sketch.reshape(rows, size) == _EMPTY).any(axis=1)
        if (filled & open_rows).any():
            open_rows &= ~filled
            left = open_rows[owner // size]
            owner, values = owner[left], values[left]
    return sketch.reshape(rows, size)


def band_hashes(sketch: np.ndarray, bands: int) -> np.ndarray:
    """``rows x bands`` hashes; bands of different position never meet."""
    parts = sketch.reshape(len(sketch), bands, -1)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for j in range(parts.shape[2]):
        out = mix(out + parts[:, :, j])
    return out.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            sets = shingle_sets(find_words(block), block.rows, shingle)
            bands = band_hashes(similarity_sketch(sets, BANDS * BAND_ROWS), BANDS)
            with np.errstate(over="ignore"):
                sums = [per_row(np.add, mix(sets.values + np.uint64(k)), sets.offsets).view(np.int64) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, block.rows), pa.array(np.diff(sets.offsets)), *map(pa.array, sums),
                    pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
                ],
                names=["doc", "n_shingles", "set_a", "set_b", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sets = shingle_sets(find_words(block), block.rows, shingle)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(block.first, block.rows) for c in ("doc", "family", *PLACE)),
                    pa.ListArray.from_arrays(pa.array(sets.offsets.astype(np.int32)), pa.array(sets.values.view(np.int64))),
                ],
                names=["doc", "family", *PLACE, "shingles"],
            )


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index each row can reach."""
    lowest = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, lowest, len(linked)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == lowest).all():
            return lowest
        lowest = new


def common_shingles(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of a group, and for each pair the sizes of the common part and of the union of their sets."""
    shingles = group.column("shingles").combine_chunks()
    docs = group.column("doc").to_numpy()
    values, sizes = shingles.flatten().to_numpy(), np.diff(shingles.offsets.to_numpy())
    owner = np.repeat(np.arange(len(docs)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(docs), len(docs)), dtype=np.int64)
    for low in range(0, int(column.max(initial=-1)) + 1, 1 << 14):
        own = slice(*np.searchsorted(column, [low, low + (1 << 14)]))
        present = np.zeros((len(docs), 1 << 14), dtype=np.float32)
        present[owner[own], column[own] - low] = 1
        common += (present @ present.T).astype(np.int64)
    return docs, common, sizes[:, None] + sizes[None, :] - common


def _confirmed(group: pa.Table, percent: int) -> pa.Table:
    """Links that span the documents of two chunks whose sets are similar enough."""
    docs, common, union = common_shingles(group)
    lowest = spanning_links(100 * common >= percent * union)
    tied = np.flatnonzero(lowest != np.arange(len(docs)))
    return pa.table({"a": docs[tied], "b": docs[lowest[tied]]})


def band_families(banded: DataFrame) -> DataFrame:
    """Return ``doc, family`` for every document of ``doc, band`` that shares a
    band with another one.  Whatever shares bands, directly or through others,
    is one family."""
    shared = banded.groupBy("band").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = banded.join(shared, "band").where("doc > leader").select("doc", "leader").distinct()
    families = connected_components(ties)
    return families.unionByName(
        families.select(F.col("component").alias("node"), "component").distinct()
    ).withColumnsRenamed({"node": "doc", "component": "family"})


def _every_chunk() -> Column:
    return F.sequence(F.lit(0), F.col("chunks") - 1)


def _first_chunk() -> Column:
    """Chunk 0 meets every other one; any other meets chunk 0 and, in that group, itself."""
    others = F.when(F.col("chunks") > 1, F.sequence(F.lit(1), F.greatest("chunks", F.lit(2)) - 1)).otherwise(F.array(F.lit(0)))
    return F.when(F.col("own") == 0, others).otherwise(F.array(F.lit(0)))


def _other_piles() -> Column:
    """Chunks outside the document's own pile; ``pile_end`` is -1 for documents whose pile is no connected part."""
    return F.filter(_every_chunk(), lambda chunk: (chunk < F.col("pile_start")) | (chunk > F.col("pile_end")))


def chunk_pairs(
    source: DataFrame, members: DataFrame, shingle: int, partners: Callable[[], Column] = _every_chunk
) -> GroupedData:
    """Full shingle sets of ``source`` (``doc, text``), grouped by ``family`` and pairs of its chunks.

    ``members`` has ``doc, family, n_shingles`` and may have ``pile``, a number: documents of different piles never
    share a chunk, and all piles but number null are connected already.  ``partners`` lists the chunks that a
    document's own one is paired with; by default every two documents of a family meet in some group."""
    if "pile" not in members.columns:
        members = members.withColumn("pile", F.lit(None).cast("long"))
    family = Window.partitionBy("family")
    count = F.ceil(F.greatest(F.count("*") / CHUNK_DOCUMENTS, F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int")
    piles = members.groupBy("family", "pile").agg(count.alias("size")).select(
        "family", F.col("pile").alias("of"), "size",
        (F.sum("size").over(family.orderBy("pile")) - F.col("size")).cast("int").alias("start"),
        F.sum("size").over(family).cast("int").alias("chunks"),
    )
    placed = members.withColumnRenamed("family", "member_of").join(
        piles, (F.col("member_of") == F.col("family")) & F.col("pile").eqNullSafe(F.col("of"))
    ).select(
        "doc", "family", (F.col("start") + F.pmod(F.xxhash64("doc"), F.col("size"))).cast("int").alias("own"),
        F.when(F.col("pile").isNull(), 0).otherwise(F.col("start")).alias("pile_start"),
        F.when(F.col("pile").isNull(), -1).otherwise(F.col("start") + F.col("size") - 1).alias("pile_end"), "chunks",
    )
    sets = source.join(placed, "doc").select("doc", "family", *PLACE, "text").mapInArrow(
        lambda batches: _full_sets(batches, shingle),
        f"doc long, family long, {', '.join(f'{name} int' for name in PLACE)}, shingles array<long>",
    )
    return sets.withColumn("other", F.explode(partners())).groupBy(
        "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def _unconnected(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of families that had several chunks and are still in parts, with the larger parts as piles."""
    parts = members.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("part", F.coalesce("component", "doc"))
    sizes = parts.groupBy("family", "part").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
    still = sizes.groupBy("family").agg(
        F.count("*").alias("parts"), F.sum("documents").alias("n"), F.sum("shingles").alias("of_shingles")
    ).where((F.col("parts") > 1) & ((F.col("n") > CHUNK_DOCUMENTS) | (F.col("of_shingles") > CHUNK_SHINGLES)))
    piles = sizes.join(still, "family").select("family", "part", F.when(F.col("documents") >= CHUNK_DOCUMENTS, F.col("part")).alias("pile"))
    return parts.join(piles, ["family", "part"]).select("doc", "family", "n_shingles", "pile")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``<id_col>, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their shingle sets share at least ``percent``
    of their union.  ``component_id`` is the smallest id reachable by links;
    the document with that id is ``kept``.  A null or wordless text has no
    shingles and stays alone; rows that repeat an id share that id's result.
    Ids must be integers and not null.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sketches = cut_lineage(source.mapInArrow(
        lambda batches: _sketched(batches, shingle),
        "doc long, n_shingles long, set_a long, set_b long, bands array<long>",
    ))
    some = sketches.where("n_shingles > 0")
    firsts = some.groupBy("set_a", "set_b").agg(F.min("doc").alias("first"), F.min_by("bands", "doc").alias("bands"))
    families = band_families(firsts.select(F.col("first").alias("doc"), F.explode("bands").alias("band")))
    members = cut_lineage(families.join(some.select("doc", "n_shingles"), "doc").distinct())

    def confirmed(pairs: GroupedData) -> DataFrame:
        return pairs.applyInArrow(lambda group: _confirmed(group.select(["doc", "shingles"]), percent), "a long, b long")

    groups = connected_components(confirmed(chunk_pairs(source, members, shingle, _first_chunk)))
    rest = cut_lineage(_unconnected(members, groups))
    if not rest.isEmpty():
        groups = connected_components(groups.union(confirmed(chunk_pairs(source, rest, shingle, _other_piles))))
    named = (
        firsts.select("set_a", "set_b", "first")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    )
    component = F.coalesce("component", "doc")
    return (
        sketches.drop("bands").join(named, ["set_a", "set_b"], "left")
        .select(F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept"))
    )
