"""Words and word shingles of Arrow text columns, hashed in numpy.

A text column arrives as one byte buffer with offsets, so words are found and
hashed for a whole block of documents at once, without a Python object per
word.  Blocks hold about a megabyte of text (a longer text comes alone), which
bounds the memory of a task whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _table(predicate) -> np.ndarray:
    return np.array([predicate(b) for b in range(256)])


#: White space of the shingle rules: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Everything but letters, digits and bytes of non-ASCII characters.
NOT_WORD = _table(lambda b: b < 0x80 and not chr(b).isalnum())
#: Byte values for hashing, A-Z folded to a-z; never zero, so length matters.
FOLDED = np.array([(b + 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], dtype=np.uint64)


class TextBlock(NamedTuple):
    """Consecutive rows of a column: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a block in reading order: row, byte range and hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    prefix: dict[int, np.ndarray]


class ShingleSets(NamedTuple):
    """The distinct shingles of each row, ascending: ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray


def text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Cut a text column into blocks; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1)
        yield TextBlock(first, ends[first : last + 1] - ends[first], raw[ends[first] : ends[last]])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``; kept for blocks of the usual size."""
    if n > 2 * BLOCK_BYTES:
        return np.cumprod(np.concatenate([[1], np.full(n - 1, base, dtype=np.uint64)]).astype(np.uint64))
    if base not in _powers:
        factors = np.full(2 * BLOCK_BYTES, base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def find_words(block: TextBlock, separators: np.ndarray = WHITE_SPACE, prefixes: tuple[int, ...] = ()) -> Words:
    """Maximal runs of non-separator bytes, never across rows, A-Z folded.

    ``prefixes`` asks for hashes of each word's first so many bytes as well.
    A range's hash is a difference of running polynomial sums, so equal words
    hash alike wherever they stand.
    """
    n = len(block.data)
    inside = ~separators[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(block.offsets, start, side="right") - 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(FOLDED[block.data] * _powers_of(_BASE, n), out=sums[1:])
    back = _powers_of(_BASE_INVERSE, n)[start]
    return Words(
        row, start, end, mix((sums[end] - sums[start]) * back),
        {k: mix((sums[np.minimum(end, start + k)] - sums[start]) * back) for k in prefixes},
    )


def shingle_sets(words: Words, rows: int, size: int) -> ShingleSets:
    """Distinct runs of ``size`` words per row.  A row with fewer words has its
    whole sequence as its one shingle; a row without words has none."""
    odd = [np.uint64(2 * 0x5851F42D4C957F2D * (j + 1) + 1 & (1 << 64) - 1) for j in range(size)]
    counts = np.bincount(words.row, minlength=rows)
    firsts = np.cumsum(counts) - counts
    full = max(0, len(words.hash) - size + 1)
    values = np.zeros(full, dtype=np.uint64)
    for j in range(size):
        values += words.hash[j : j + full] * odd[j]
    whole = words.row[:full] == words.row[size - 1 :][:full]
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = counts[short].astype(np.uint64)
    for j in range(size - 1):
        own = counts[short] > j
        few[own] += words.hash[firsts[short][own] + j] * odd[j]
    row = np.concatenate([words.row[:full][whole], short])
    values = mix(np.concatenate([values[whole], few]))
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    row, values = row[new], values[new]
    return ShingleSets(np.searchsorted(row, np.arange(rows + 1)), values)


def per_row(reduce: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty=0) -> np.ndarray:
    """``reduce`` over each row's range of ``values``; ``empty`` where the range is."""
    out = np.full(len(offsets) - 1, empty, dtype=values.dtype)
    some = np.flatnonzero(np.diff(offsets) > 0)
    if len(some):
        out[some] = reduce.reduceat(values, offsets[some])
    return out
