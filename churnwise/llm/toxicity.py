"""Toxic passages by maximum-scoring segments.

Every word has a score: the log-odds that a document with it is toxic, against
the share of toxic documents overall.  Counts are smoothed by Dirichlet
priors that come from the word's beginnings (its first four, then six bytes),
so an inflected form of a known slur scores like the slur itself.  Near
copies share one vote, or their common words would look like evidence.  A linear
scan finds all maximal-scoring segments of a text.  How high the best segment
of a harmless text of the same length would score follows an extreme-value
distribution; it turns the scores of the best segments together into an expected
number of chance hits, and that into the document's probability.

Counts, not words, are kept: three tables of a fixed number of hashed slots.
Their size bounds what is collected and sent to the tasks, whatever the
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from churnwise.llm.words import NOT_WORD, Words, find_words, per_row, shingle_sets, text_blocks
from churnwise.sources.storage import cut_lineage

SLOT_BITS = 19
#: Bytes of the beginnings that lend a word their counts.
BEGINNINGS = (4, 6)
#: Weight of a prior, in documents.
PRIOR_DOCUMENTS = 10.0
#: Taken off every word's score, so that chance does not build long segments.
DRIFT = 0.75
#: Expected chance hits up to which a passage is significant.
SIGNIFICANT = 0.01
#: Where a passage stands in its text, and how often chance alone would make one like it.
PASSAGES = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("chance", DoubleType())]))


@dataclass(frozen=True)
class ToxicityModel:
    """``toxic`` and ``seen``: documents per slot; ``rate``: share of toxic
    documents; ``decay`` and ``density``: extreme-value parameters;
    ``intercept`` and ``slope``: from a segment's rarity to a probability."""

    toxic: np.ndarray
    seen: np.ndarray
    rate: float
    decay: float = 1.0
    density: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def rarity(self, score: float, words: int) -> float:
        """Minus the log of the segments of at least this score expected in a harmless text."""
        return self.decay * score - np.log(self.density * max(words, 1))

    def joint_rarity(self, scores: list[float], words: int) -> float:
        """The same for all segments that are rarer than one a text, taken together; never negative."""
        return sum(max(0.0, self.rarity(score, words)) for score in scores)

    def probability(self, rarity: np.ndarray) -> np.ndarray:
        """Logistic in the logarithm, as texts full of slurs are rarer by orders of magnitude."""
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(rarity))))


def _slots(words: Words) -> np.ndarray:
    """Slots of each word: its beginnings, then the word itself."""
    shift = np.uint64(64 - SLOT_BITS)
    keys = [*(words.prefix[k] for k in BEGINNINGS), words.hash]
    return np.array([(key >> shift).astype(np.int64) + (i << SLOT_BITS) for i, key in enumerate(keys)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents per slot, summed over the whole partition."""
    counts = np.zeros((2, (len(BEGINNINGS) + 1) << SLOT_BITS))
    for batch in batches:
        labels, votes = batch.column("label").to_numpy(), batch.column("vote").to_numpy()
        for block in text_blocks(batch.column("text")):
            words = find_words(block, NOT_WORD, BEGINNINGS)
            for slots in _slots(words):
                row, slot = np.divmod(np.unique(words.row * counts.shape[1] + slots), counts.shape[1])
                np.add.at(counts[0], slot, votes[block.first + row])
                np.add.at(counts[1], slot, (votes * labels)[block.first + row])
    slot = np.flatnonzero(counts[0])
    for part in np.array_split(slot, len(slot) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0][part]), pa.array(counts[1][part])], names=["slot", "seen", "toxic"])


def word_scores(words: Words, model: ToxicityModel, vote: np.ndarray | float = 0.0, label: np.ndarray | int = 0) -> np.ndarray:
    """Log-odds of each word, less the drift.  ``vote`` and ``label`` of each
    word's own document are taken out of the counts."""
    chance = np.full(len(words.hash), model.rate)
    for slots in _slots(words):
        chance = (model.toxic[slots] - vote * label + PRIOR_DOCUMENTS * chance) / (model.seen[slots] - vote + PRIOR_DOCUMENTS)
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
    scores = np.log(chance / (1 - chance)) - np.log(model.rate / (1 - model.rate)) - DRIFT
    # A word that is merely repeated within its text adds no evidence.
    scores[1:][(words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])] = -DRIFT
    return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, end, score)`` in linear time.

    Each segment scores more than any part of it, and none can be joined with
    a neighbour for a higher score.  ``before`` links a segment to the nearest
    earlier one that starts at a lower running total."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    first, end, low, high, before = [], [], [], [], []
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, total[i], total[i + 1]
        j = len(first) - 1
        while True:
            while j >= 0 and low[j] >= left:
                j = before[j]
            if j < 0 or high[j] >= right:
                break
            start, left = first[j], low[j]
            del first[j:], end[j:], low[j:], high[j:]
            j = before[j]
            del before[len(first) :]
        first.append(start), end.append(i + 1), low.append(left), high.append(right), before.append(j)
    return [(a, b, float(h - l)) for a, b, l, h in zip(first, end, low, high)]


def _segments(batch: pa.RecordBatch, model: ToxicityModel, labelled: bool = False) -> Iterator[tuple]:
    """Block, its words, and each row's word range and maximal segments."""
    for block in text_blocks(batch.column("text")):
        words = find_words(block, NOT_WORD, BEGINNINGS)
        own = [batch.column(c).to_numpy()[block.first + words.row] for c in ("vote", "label")] if labelled else []
        scores = word_scores(words, model, *own)
        ranges = np.searchsorted(words.row, np.arange(block.rows + 1))
        yield block, words, ranges, [maximal_segments(scores[a:b]) for a, b in zip(ranges, ranges[1:])]


def _calibrating(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Rounded length, best score and joint rarity of labelled documents, each scored without its own counts."""
    for batch in batches:
        for block, _, ranges, found in _segments(batch, model, labelled=True):
            lengths = np.diff(ranges)
            scores = [[s for _, _, s in own] for own in found]
            best = np.array([max(own, default=0.0) for own in scores])
            rarity = np.array([model.joint_rarity(own, n) for own, n in zip(scores, lengths)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label").slice(block.first, block.rows),
                    *(pa.array(np.round(x).astype(np.int64)) for x in (4 * np.log2(np.maximum(lengths, 1)), 10 * best, 100 * np.log1p(rarity))),
                ],
                names=["label", "length", "best", "rarity"],
            )


def _extreme_value_fit(score: np.ndarray, words: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood decay and density of ``P(best < s) = exp(-density * words * exp(-decay * s))``."""
    low, high = 0.05, 20.0
    for _ in range(60):
        decay = (low + high) / 2
        weight = count * words * np.exp(-decay * score)
        ahead = 1 / decay - (np.average(score, weights=count) - np.average(score, weights=weight))
        low, high = (decay, high) if ahead > 0 else (low, decay)
    return decay, float(count.sum() / weight.sum())


def _logistic_fit(x: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve over weighted points, slightly shrunk."""
    features = np.stack([np.ones_like(x), x])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-beta @ features))
        gradient = features @ (count * (toxic - p)) - 0.01 * beta
        curvature = (features * (count * p * (1 - p))) @ features.T + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
    return float(beta[0]), float(beta[1])


def _first_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle hash, which near copies mostly share."""
    for batch in batches:
        kin = np.concatenate([
            per_row(np.minimum, sets.values, sets.offsets)
            for block in text_blocks(batch.column("text"))
            for sets in [shingle_sets(find_words(block), block.rows, 5)]
        ] or [np.empty(0, np.uint64)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kin.view(np.int64))], names=["spread", "text", "label", "kin"])


def _with_votes(rows: DataFrame, total: int) -> DataFrame:
    """Add ``vote``: one, shared by all rows of a ``kin``.

    Kin with more than a thousandth of all rows, fewer than a thousand, are
    broadcast; their rows then join on ``spread`` instead and meet in no task."""
    kin = rows.groupBy("kin").agg(F.count("*").alias("n"))
    large = F.broadcast(kin.where(F.col("n") * 1000 > total).select("kin", (1 / F.col("n")).alias("large_vote")))
    key = F.when(F.col("large_vote").isNull(), F.col("kin")).otherwise(F.col("spread"))
    return (
        rows.join(large, "kin", "left").withColumn("key", key)
        .join(kin.select(F.col("kin").alias("key"), (1 / F.col("n")).alias("own_vote")), "key", "left")
        .select("text", "label", F.coalesce("large_vote", "own_vote").alias("vote"))
    )


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from every labelled document (1: toxic, 0: not; other labels and
    nulls are left out).  Without any, every text gets a probability of a half.
    The id only deals out the work."""
    rows = labelled.select(
        F.xxhash64(id_col).alias("spread"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(label_col).cast("long").alias("label")
    ).where("label in (0, 1)")
    slots = (len(BEGINNINGS) + 1) << SLOT_BITS
    total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    model = ToxicityModel(np.zeros(slots, np.float32), np.zeros(slots, np.float32), (positive + 0.5) / (total + 1))
    if not total:
        return model
    rows = cut_lineage(_with_votes(rows.mapInArrow(_first_shingle, "spread long, text string, label long, kin long"), total))
    # At most one row per slot reaches the driver: three times 2**19.
    counts = (
        rows.mapInArrow(_counted, "slot long, seen double, toxic double")
        .groupBy("slot").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toArrow()
    )
    slot = counts.column("slot").to_numpy()
    model.seen[slot], model.toxic[slot] = counts.column("seen").to_numpy(), counts.column("toxic").to_numpy()

    def calibrating(columns: list[str], model: ToxicityModel) -> tuple[np.ndarray, ...]:
        """Rounded values with their counts: a table of bounded size, however many documents are labelled."""
        shared = rows.sparkSession.sparkContext.broadcast(model)
        cells = (
            rows.mapInArrow(lambda batches: _calibrating(batches, shared.value), "label long, length long, best long, rarity long")
            .groupBy("label", *columns).count().toPandas()
        )
        return tuple(cells[c].to_numpy() for c in ("label", *columns, "count"))

    label, length, best, count = calibrating(["length", "best"], model)
    clean = label == 0
    if clean.any():
        decay, density = _extreme_value_fit(best[clean] / 10, 2 ** (length[clean] / 4), count[clean])
        model = replace(model, decay=decay, density=density)
    label, rarity, count = calibrating(["rarity"], model)
    intercept, slope = _logistic_fit(rarity / 100, label, count)
    return replace(model, intercept=intercept, slope=slope)


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words, ranges, found in _segments(batch, model):
            length = np.diff(ranges)
            rarity = np.array([model.joint_rarity([s for _, _, s in own], n) for own, n in zip(found, length)])
            passages = []
            for row, own in enumerate(found):
                passages.append([])
                for a, b, score in own:
                    chance = float(np.exp(-model.rarity(score, length[row])))
                    if chance <= SIGNIFICANT:
                        start, end = words.start[ranges[row] + a], words.end[ranges[row] + b - 1]
                        lead = block.data[block.offsets[row] : end] & 0xC0 != 0x80
                        at = int(lead[: start - block.offsets[row]].sum())
                        passages[-1].append({"start": at, "length": int(lead.sum()) - at, "chance": chance})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(block.first, block.rows), pa.array(model.probability(rarity)),
                    pa.array(passages, type=pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "chance": pa.float64()}))),
                ],
                names=["id", "toxicity", "passages"],
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``<id_col>, toxicity, passages`` for every document.

    ``toxicity`` is the probability of being toxic; ``passages`` lists each
    significant passage by its start and length in characters and the number
    of equally high chance hits to expect in a harmless text of that length.
    A null, empty or wordless text has no passage and the probability of a
    text without one.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("toxicity", DoubleType()), StructField("passages", PASSAGES)])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda batches: _scored(batches, shared.value),
        schema,
    ).withColumnRenamed("id", id_col)
