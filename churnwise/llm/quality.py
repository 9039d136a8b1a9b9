"""Text quality by positive-unlabelled learning.

Curated examples of good text are easy to come by; examples of everything that
is wrong with web text are not.  So the classifier learns from trusted
positives and from unlabelled documents, an estimated share of which (the class
prior) is good as well.  The risk on negatives is what the unlabelled
documents show beyond the share that positives explain, and is never allowed
below zero, which keeps a flexible model from over-fitting the positives.

A document is described by its form, not its vocabulary: which characters it
uses and how often, how its words look, and how much it repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from churnwise.llm.vectors import array_total, matrix_of
from churnwise.llm.words import TextBlock, find_words, per_row, shingle_sets, text_blocks
from churnwise.sources.storage import cut_lineage

#: Trusted documents that are used for fitting at most, in expectation (about 12 MB).
FITTED_POSITIVES = 20_000
#: Passes over all documents at most, for each of two fits, and the gain in risk that is worth another.
STEPS = 25
ENOUGH = 1e-4
#: Precision of the Gaussian prior on standardised weights, shared out over the positives.
PRECISION = 0.8
#: The same for the models that the class prior is read from, whatever the number of positives.
PRIOR_SHRINKAGE = 3e-2
#: By how many standard errors of a share the positives may explain more than the whole loss, as the prior is only estimated.
TOLERANCE = 3.0
#: Parts of the positives that lie below the cuts at which the class prior is read.
TAILS = np.linspace(0.02, 0.7, 18)

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_UPPER = np.array([0x41 <= b <= 0x5A for b in range(256)])
#: Bytes of non-ASCII characters count as one kind.
_KIND = np.minimum(np.arange(256), 128)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.centre) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights + self.intercept, -30, 30)))


def document_features(block: TextBlock) -> np.ndarray:
    """One row of features per text: length, word shape, repetition and character profile."""
    rows = block.rows
    words = find_words(block)
    count = np.bincount(words.row, minlength=rows)
    at_least = np.maximum(count, 1)
    size = np.maximum(np.diff(block.offsets), 1)
    share = lambda own: np.bincount(words.row[own], minlength=rows) / at_least
    again = np.zeros(len(words.hash), dtype=bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    last, first = block.data[words.end - 1], block.data[words.start]
    before_last = block.data[np.maximum(words.end - 2, words.start)]
    upper = np.concatenate([[0], np.cumsum(_UPPER[block.data])])
    letters = np.concatenate([[0], np.cumsum(_LETTER[block.data])])
    length = words.end - words.start
    kinds = np.bincount(
        np.repeat(np.arange(rows), np.diff(block.offsets)) * 129 + _KIND[block.data], minlength=rows * 129
    ).reshape(rows, 129)
    return np.column_stack([
        np.log1p(count),
        count == 0,
        np.bincount(words.row, length, minlength=rows) / at_least,
        share(again),
        *(np.diff(shingle_sets(words, rows, k).offsets) / at_least for k in (1, 2, 5)),
        share(~_LETTER[last] & ~_LETTER[before_last]),
        share(~_LETTER[first]),
        share(letters[words.end] == letters[words.start]),
        share((upper[words.end] - upper[words.start] > 1) & (length > 1)),
        share(length > 30),
        np.log1p(1000 * kinds / size[:, None]),
    ])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            features = document_features(block).astype(np.float32)
            column = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([column], names=["features"])


def _features(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_described, "features array<float>")


@dataclass(frozen=True)
class _Scale:
    centre: np.ndarray
    spread: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Standardised features and a one for the intercept."""
        return np.column_stack([np.clip((features - self.centre) / self.spread, -8, 8), np.ones(len(features))])


class _Risk:
    """Mean losses and slopes of a linear model with logistic loss, over a few positives here and all unlabelled documents in Spark."""

    def __init__(self, positive: np.ndarray, unlabelled: DataFrame) -> None:
        powers = lambda x: np.concatenate([[len(x)], x.sum(axis=0, dtype=float), (x.astype(float) ** 2).sum(axis=0)])
        (self.n,), sums, squares = np.split(array_total(unlabelled, powers, "double"), [1, 1 + positive.shape[1]])
        centre = sums / self.n
        self.scale = _Scale(centre, np.sqrt(np.maximum(squares / self.n - centre**2, 0)) + 1e-3)
        self.positive, self._unlabelled = self.scale(positive), unlabelled

    def of_unlabelled(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss of calling every document bad, its gradient and its second derivatives."""
        scale, size = self.scale, len(weights)

        def sums(features: np.ndarray) -> np.ndarray:
            x = scale(features)
            good = _logistic(x @ weights)
            return np.concatenate([[np.logaddexp(0, x @ weights).sum()], good @ x, ((x * (good * (1 - good))[:, None]).T @ x).ravel()])

        mean = array_total(self._unlabelled, sums, "double") / self.n
        return mean[0], mean[1 : size + 1], mean[size + 1 :].reshape(size, size)

    def share_above(self, weights: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Share of unlabelled documents that score at least each cut."""
        scale = self.scale
        return array_total(self._unlabelled, lambda features: (scale(features) @ weights >= cuts[:, None]).sum(axis=1).astype(float), "double") / self.n


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _minimised(risk: _Risk, weights: np.ndarray, of_positive: Callable, shrinkage: float, allowed: Callable = lambda bad, weights: True) -> np.ndarray:
    """Newton steps on a convex risk, ``of_positive`` (its part, gradient and second derivatives on positives) plus the mean loss on unlabelled documents.

    A step that raises the risk, or is not ``allowed``, is halved."""
    shrink = shrinkage * np.append(np.ones(len(weights) - 1), 0)
    best, step = None, np.zeros_like(weights)
    for _ in range(STEPS):
        bad, slope, curve = risk.of_unlabelled(weights + step)
        now = weights + step
        part, part_slope, part_curve = of_positive(now)
        value = part + bad + shrink @ now**2 / 2
        if best is not None and (value > best or not allowed(bad, now)):
            step = step / 2
            continue
        done = best is not None and best - value < ENOUGH
        weights, best = now, value
        if done:
            break
        step = -np.linalg.solve(curve + part_curve + np.diag(shrink + 1e-6), slope + part_slope + shrink * now)
    return weights


def class_prior(risk: _Risk) -> float:
    """Share of good documents among the unlabelled ones, by models that tell positives from them.

    The higher a document scores there, the likelier it is good.  Of the documents above a high cut nearly all are, so the share
    of unlabelled documents above it is the prior times the share of positives above it: the prior is the smallest such ratio.
    Each half of the positives is measured with a model that was fitted on the other half, and a ratio counts with
    its standard error on top, so that chance does not make it small."""
    halves = risk.positive[::2], risk.positive[1::2]

    def smallest(fitted: np.ndarray, measured: np.ndarray) -> float:
        def told_apart(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            good = _logistic(fitted @ weights)
            curve = (fitted * (good * (1 - good))[:, None]).T @ fitted / len(good)
            return np.logaddexp(0, -(fitted @ weights)).mean(), (good - 1) @ fitted / len(good), curve

        weights = _minimised(risk, np.zeros(fitted.shape[1]), told_apart, PRIOR_SHRINKAGE)
        scores = np.sort(measured @ weights)
        cuts = np.unique(np.quantile(scores, TAILS))
        above = 1 - np.searchsorted(scores, cuts) / len(scores)
        return float((risk.share_above(weights, cuts) / above * (1 + np.sqrt((1 - above) / (above * len(scores))))).min())

    if not len(halves[1]):
        return 0.5
    return float(np.clip((smallest(*halves) + smallest(*halves[::-1])) / 2, 0.02, 0.98))


def positive_unlabelled_fit(positive: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model with logistic loss.

    With ``p``, ``u``: mean losses over positives and unlabelled documents, the risk is ``prior * p(as good) + u(as bad) -
    prior * p(as bad)``.  The last two terms are the loss on bad documents, so no step may take their sum far below zero.  With this
    loss ``p(as good) - p(as bad)`` is minus the positives' mean score, which keeps the risk convex."""
    risk = _Risk(positive, unlabelled)
    prior = class_prior(risk)
    mean = risk.positive.mean(axis=0)
    flat = np.zeros((len(mean), len(mean)))
    start = np.append(np.zeros(len(mean) - 1), np.log(prior / (1 - prior)))
    weights = _minimised(
        risk, start, lambda weights: (-prior * mean @ weights, -prior * mean, flat), PRECISION / len(positive),
        lambda bad, weights: bad >= (1 - TOLERANCE / np.sqrt(len(positive))) * prior * np.logaddexp(0, risk.positive @ weights).mean(),
    )
    return QualityModel(risk.scale.centre, risk.scale.spread, weights[:-1], float(weights[-1]), prior)


def fit_quality(
    docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "quality", most: int = FITTED_POSITIVES
) -> QualityModel:
    """Learn from the documents labelled 1 and from all of ``docs`` whatever their label; other labels are not needed.

    The share of good documents is estimated.  Beyond ``most`` positives, about so many are drawn at random; the documents
    of ``docs`` all take part.  Without any positive or any document, every text gets a probability of a half.
    """
    positives = cut_lineage(_features(labelled.where(F.col(label_col) == 1), text_col))
    total = positives.count()
    drawn = (positives if total <= most else positives.sample(most / total, seed=1)).toArrow().column("features").combine_chunks()
    unlabelled = cut_lineage(_features(docs, text_col))
    if not len(drawn) or unlabelled.isEmpty():
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(1), 0.0, 0.5)
    return positive_unlabelled_fit(matrix_of(drawn), unlabelled)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``<id_col>, quality``: the probability that the whole text is good.

    A null text counts as empty; an empty text is judged by its features like
    any other.  Other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                features = document_features(block)[:, : len(model.centre)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.rows), pa.array(model.probability(features))], names=["id", "quality"]
                )

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("quality", DoubleType())])
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(scored, schema).withColumnRenamed("id", id_col)
    )
