"""Language-model scores from a log-bilinear model.

A frequent word is a class of its own; all other words share classes by their
last two bytes.  The model predicts the class of a token from the token before
it: the score of a class is the product of two learned vectors plus a bias, and
one batched matrix product normalises it over all classes.  Within a shared
class, a word's probability follows from its count, so every word that was ever
seen has a probability of its own, and one unseen word per class is allowed for.

The whole training text enters through counts: of every word, and of every pair
of neighbouring classes.  The pair counts are all that noise-contrastive
estimation needs to know of the text, so the model is trained on them in numpy
with the exact expectation over the noise, not on a sample.

Words are compared by 64-bit hashes.  Those with more than a millionth of all
tokens, fewer than a million, are sent to the texts; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from churnwise.llm.words import FOLDED, TextBlock, find_words, mix, text_blocks
from churnwise.sources.storage import cut_lineage

#: Words with a class of their own (the end of a text is one), and classes by ending.
OWN_CLASSES = 896
ENDINGS = 128
DIMENSIONS = 48
#: Noise tokens for each real one, and training steps.
NOISE = 20
STEPS = 400
#: Precision of the Gaussian prior on every entry of the vectors, in tokens.
PRIOR = 10.0
#: A word is sent to the texts if it makes up more than one in so many tokens.
SENT_SHARE = 1_000_000

#: Stands for the end of a text among the hashes of words.
_END = np.uint64(1)


@dataclass(frozen=True)
class LanguageModel:
    """``own``: hashes of the words with a class of their own, ascending.  ``log_chance``: base-10 log-probability
    of each class (column) after each class (row).  ``log_total``: base-10 log of the counts that
    words of a shared class are divided by, zero for words of their own.  ``words``: a table
    ``word, n`` of all training counts; ``sent, sent_n``: its frequent part."""

    own: np.ndarray
    log_chance: np.ndarray
    log_total: np.ndarray
    sent: np.ndarray
    sent_n: np.ndarray
    words: DataFrame | None
    tokens: int
    distinct: int


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and ending of every token of a block; each row ends with the end token."""
    words = find_words(block)
    count = np.bincount(words.row, minlength=block.rows)
    row = np.repeat(np.arange(block.rows), count + 1)
    is_end = np.zeros(len(row), dtype=bool)
    is_end[np.cumsum(count + 1) - 1] = True
    token, ending = np.full(len(row), _END), np.zeros(len(row), dtype=np.int64)
    token[~is_end] = words.hash
    last, before = FOLDED[block.data[words.end - 1]], FOLDED[block.data[np.maximum(words.end - 2, words.start)]]
    ending[~is_end] = (mix(last * np.uint64(257) + before) % np.uint64(ENDINGS)).astype(np.int64)
    return row, token, ending


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in an ascending table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _classes(token: np.ndarray, ending: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each token, and of the token before it; a text follows the end of another."""
    at, found = _find(own, token)
    classes = np.where(found, at, len(own) + ending)
    return classes, np.concatenate([np.searchsorted(own, [_END]), classes[:-1]])


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            _, token, ending = _tokens(block)
            word, first, n = np.unique(token, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[first]), pa.array(n)], names=["word", "ending", "n"])


def _counted_pairs(batches: Iterator[pa.RecordBatch], own: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each class follows each class, summed over the whole partition."""
    size = len(own) + ENDINGS
    counts = np.zeros(size * size, dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            classes, before = _classes(*_tokens(block)[1:], own)
            counts += np.bincount(before * size + classes, minlength=size * size)
    pair = np.flatnonzero(counts)
    for part in np.array_split(pair, len(pair) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["pair", "n"])


def contrastive_fit(pairs: np.ndarray) -> np.ndarray:
    """Train on the counts of neighbouring classes; return each class's score after each class.

    With ``m`` the share of a pair, ``q`` the noise (classes by their frequency) and ``k`` noise tokens for each real
    one, the loss is ``-sum m log s(d) + m_row k q log s(-d)``, where ``s`` is the logistic function and ``d`` a
    class's score less ``log k q``; a Gaussian prior keeps vectors of rare classes short.  Steps follow its exact gradient by the Adam rule."""
    size = len(pairs)
    share = (pairs / max(1, pairs.sum())).astype(np.float32)
    noise = pairs.sum(axis=0) + 0.5
    noise = (noise / noise.sum()).astype(np.float32)
    against = NOISE * share.sum(axis=1, keepdims=True) * noise
    random = np.random.default_rng(1)
    parts = [0.1 * random.standard_normal((size, DIMENSIONS)).astype(np.float32) for _ in range(2)] + [np.log(noise)]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    prior = np.float32(PRIOR / max(1, pairs.sum()))
    for step in range(1, STEPS + 1):
        context, target, bias = parts
        chance = 1 / (1 + np.exp(-np.clip(context @ target.T + (bias - np.log(NOISE * noise)), -30, 30)))
        slope = chance * (share + against) - share
        rate = np.float32(0.05 * min(1.0, 2 * (1 - step / (STEPS + 1))))
        for part, mean, square, gradient in zip(
            parts, means, squares, (slope @ target + prior * context, slope.T @ context + prior * target, slope.sum(axis=0))
        ):
            mean += np.float32(0.1) * (gradient - mean)
            square += np.float32(0.01) * (gradient * gradient - square)
            part -= rate * (mean / np.float32(1 - 0.9**step)) / (np.sqrt(square / np.float32(1 - 0.99**step)) + np.float32(1e-10))
    context, target, bias = parts
    return context @ target.T + bias


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from the whole text of every document; a null text counts as empty.  Other columns are ignored.

    Tokens are words between white space with A-Z lower-cased, and an end after each text.  Without any document,
    all classes are equally likely.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    words = cut_lineage(
        texts.mapInArrow(_counted_words, "word long, ending long, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    )
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") * SENT_SHARE > tokens).toArrow()
    sent, sent_n = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(sent)
    sent, sent_n = sent[order], sent_n[order]
    strongest = np.lexsort((sent, -sent_n, sent != _END))[:OWN_CLASSES]
    own = np.union1d(sent[strongest], [_END])
    size = len(own) + ENDINGS
    cells = texts.mapInArrow(lambda batches: _counted_pairs(batches, own), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[cells.column("pair").to_numpy()] = cells.column("n").to_numpy()
    scores = contrastive_fit(pairs.reshape(size, size)).astype(np.float64) if tokens else np.zeros((size, size))
    top = scores.max(axis=1, keepdims=True)
    log_chance = (scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / np.log(10)
    # Shared classes: counts and distinct words, less those with a class of their own.
    totals = np.zeros(ENDINGS)
    for ending, n, kinds in words.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        totals[ending] = n + kinds
    mine = frequent.take(pa.array(order[np.isin(sent, own)]))
    np.subtract.at(totals, mine.column("ending").to_numpy(), mine.column("n").to_numpy() + 1)
    return LanguageModel(
        own, log_chance.astype(np.float32), np.concatenate([np.zeros(len(own)), np.log10(totals + 1)]), sent, sent_n, words.select("word", "n"), tokens, distinct
    )


def _scored(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """A row for each text, with what the frequent words add to its sums, and rows for its other words."""
    shared = np.arange(len(model.log_chance)) >= len(model.own)
    log_n = np.log10(model.sent_n + 1.0)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            row, token, ending = _tokens(block)
            classes, before = _classes(token, ending, model.own)
            at, known = _find(model.sent, token)
            count = np.zeros(len(token))
            count[known] = log_n[at[known]]
            score = model.log_chance[before, classes] - model.log_total[classes] + count * shared[classes]
            sums = [np.bincount(row, weights, minlength=block.rows) for weights in (None, known, count, score)]
            other, times = np.unique(np.rec.fromarrays([row[~known], token[~known]], names="row,token"), return_counts=True)
            rows = batch.column("row").slice(block.first, block.rows)
            here = rows.to_numpy()
            n, m = len(here), len(other)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([here, here[other.row]])),
                    pa.concat_arrays([batch.column("id").slice(block.first, block.rows), pa.nulls(m, batch.column("id").type)]),
                    # A text's own row joins no word, wherever it is dealt.
                    pa.array(np.concatenate([mix(here.astype(np.uint64)), other.token]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                    *(pa.array(np.concatenate([own.astype(np.int64), np.zeros(m, np.int64)])) for own in sums[:2]),
                    *(pa.array(np.concatenate([own, np.zeros(m)])) for own in sums[2:]),
                ],
                names=["row", "id", "word", "times", "n_tokens", "n_known", "base", "score"],
            )


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``<id_col>, n_tokens, n_known, base_score, score`` for every document.

    ``n_known``: tokens that occur in the training text; ``base_score`` and ``score``: base-10 log-probability of the
    whole text by smoothed word counts alone, and by the model.  Ids may be missing or repeated: every row is
    scored by itself.  A null text counts as empty, which leaves the end token.  Other columns are ignored.
    """
    local = LanguageModel(*(None if name == "words" else value for name, value in vars(model).items()))
    shared = docs.sparkSession.sparkContext.broadcast(local)
    fields = [StructField("row", LongType()), StructField("id", docs.schema[id_col].dataType)]
    fields += [StructField(c, LongType()) for c in ("word", "times", "n_tokens", "n_known")] + [StructField(c, DoubleType()) for c in ("base", "score")]
    parts = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(lambda batches: _scored(batches, shared.value), StructType(fields))
    )
    counted = parts.join(model.words, "word", "left").where("times = 0 or n is not null")
    log_n = F.when(F.col("times") > 0, F.col("times") * F.log10(F.col("n") + 1.0)).otherwise(0.0)
    return (
        counted.groupBy("row").agg(
            F.any_value("id", F.lit(True)).alias("id"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.col("times")).alias("n_known"),
            F.sum(F.col("base") + log_n).alias("known"), F.sum(F.col("score") + log_n).alias("score"),
        )
        .select(
            F.col("id").alias(id_col), "n_tokens", "n_known",
            (F.col("known") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))).alias("base_score"), "score",
        )
    )
