"""MinHash fingerprints of documents, and similar documents by their bands.

Each of a number of universal hash functions permutes all word shingles; the
smallest value a text reaches under each is one coordinate of its fingerprint.
Two fingerprints agree in as large a share of coordinates as their texts have
shingles in common.  A coordinate is kept as 16 bits, four hex digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from churnwise.llm.near_duplicates import band_families, chunk_pairs, common_shingles
from churnwise.llm.words import find_words, shingle_sets, text_blocks
from churnwise.sources.storage import cut_lineage

COORDINATES = 128
SHINGLE = 5
#: 25 bands of 5 coordinates: at a similarity of 0.8, a pair shares one with a probability of 0.9999.
BAND_DIGITS = 5 * 4
DIGITS = 4

_random = np.random.default_rng(20_110_613)
#: ``(a * x + b) mod 2**64``, its upper half taken, with odd ``a``: a universal family.
_FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SUMMANDS = _random.integers(0, 2**64, COORDINATES, dtype=np.uint64)


def _signatures(column: pa.Array) -> np.ndarray:
    """One row of coordinates per text; a text without words has the largest value everywhere."""
    signature = np.full((len(column), COORDINATES), 0xFFFF, dtype=">u2")
    for block in text_blocks(column):
        sets = shingle_sets(find_words(block), block.rows, SHINGLE)
        some = np.flatnonzero(np.diff(sets.offsets))
        for i in range(COORDINATES if len(some) else 0):
            lowest = np.minimum.reduceat(sets.values * _FACTORS[i] + _SUMMANDS[i], sets.offsets[some])
            signature[block.first + some, i] = (lowest >> np.uint64(16)).astype(np.uint16)
    return signature


def _digits(signature: np.ndarray) -> pa.Array:
    digits, width = signature.tobytes().hex(), COORDINATES * DIGITS
    return pa.array([digits[i : i + width] for i in range(0, len(digits), width)], type=pa.string())


@arrow_udf(StringType())
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of each whole text; null and wordless texts have the one of the empty text."""
    for column in texts:
        yield _digits(_signatures(column))


def _signature(column: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), dtype=">u2").reshape(len(column), COORDINATES)


@arrow_udf(DoubleType())
def likeness(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Estimated share of common shingles of two fingerprints, 0 to 1."""
    for left, right in pairs:
        yield pa.array((_signature(left) == _signature(right)).mean(axis=1) if len(left) else np.empty(0))


def compare_versions(rows: DataFrame, text_col: str, version_cols: list[str]) -> DataFrame:
    """Replace a text and other versions of it by their fingerprints, and add
    ``near_<version>``, the likeness of each version to the text.  All other
    columns stay.  Everything happens in one pass through one Python worker."""
    texts = [text_col, *version_cols]
    kept = [c for c in rows.columns if c not in texts]
    fields = [*(f for f in rows.schema if f.name in kept), *(StructField(c, StringType()) for c in texts), *(StructField(f"near_{c}", DoubleType()) for c in version_cols)]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, *others = (_signatures(batch.column(c)) for c in texts)
            near = [pa.array((own == other).mean(axis=1) if len(own) else np.empty(0)) for other in others]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(_digits, (own, *others)), *near], names=[f.name for f in fields])

    return rows.mapInArrow(compared, StructType(fields))


def _bands(column: Column) -> Column:
    bands = COORDINATES * DIGITS // BAND_DIGITS
    return F.array(*(F.xxhash64(F.lit(i), F.substring(column, i * BAND_DIGITS + 1, BAND_DIGITS)) for i in range(bands)))


@arrow_udf(ArrayType(LongType()))
def _shingles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct shingles of each text."""
    for column in texts:
        sets = [shingle_sets(find_words(block), block.rows, SHINGLE) for block in text_blocks(column)]
        yield pa.array([own.view(np.int64) for s in sets for own in np.split(s.values, s.offsets[1:-1])], type=pa.list_(pa.int64()))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``<id_col>, first`` for every document: the smallest id that has the same text.

    A null text counts as empty.  ``first`` is null if no document with the text has an id.
    """
    same = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    texts = docs.select(F.col(id_col).alias("doc"), same.alias("same"))
    firsts = texts.groupBy("same").agg(F.min("doc").alias("first"))
    return texts.join(firsts, "same").select(F.col("doc").alias(id_col), "first")


def _similar(key: tuple[pa.Scalar, ...], group: pa.Table, percent: int) -> pa.Table:
    """Similar pairs between two chunks of a family, or within one."""
    _, low, high = (part.as_py() for part in key)
    docs, common, union = common_shingles(group)
    own = group.column("own").to_numpy()
    wanted = np.triu(np.ones(common.shape, dtype=bool), 1)
    if low != high:
        wanted &= own[:, None] != own[None, :]
    a, b = np.nonzero(wanted & (100 * common >= percent * union))
    return pa.table({"a": docs[a], "b": docs[b], "similarity": common[a, b] / union[a, b]})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """All pairs ``low, high, similarity`` of different texts that resemble each other.

    Equal texts count as one, named by its smallest id; :func:`exact_copies`
    tells which documents that stands for.  Texts that share a band of
    fingerprint digits, directly or through others, form a family.  All texts
    of a family are compared, and a pair is returned if the full shingle sets
    share at least ``percent`` of their union.  Texts without words are paired
    with nothing.  A text whose documents all lack an id is named null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    # Ids may be missing or name several texts, so each text gets a number of its own.
    texts = cut_lineage(
        texts.groupBy(F.sha2("text", 256)).agg(F.min("id").alias("name"), F.first("text").alias("text"))
        .select(F.monotonically_increasing_id().alias("doc"), "name", "text")
    )
    prints = cut_lineage(texts.select("doc", _bands(fingerprint("text")).alias("bands"), F.size(_shingles("text")).alias("n_shingles")))
    families = band_families(prints.select("doc", F.explode("bands").alias("band")))
    members = cut_lineage(families.join(prints.select("doc", "n_shingles"), "doc"))
    pairs = chunk_pairs(texts.select("doc", "text"), members, SHINGLE).applyInArrow(
        lambda key, group: _similar(key, group, percent), "a long, b long, similarity double"
    )
    name = lambda column: texts.select(F.col("doc").alias(column), F.col("name").alias(f"name_{column}"))
    names = F.sort_array(F.array("name_a", "name_b"))
    return pairs.join(name("a"), "a").join(name("b"), "b").select(names[0].alias("low"), names[1].alias("high"), "similarity")
