"""Byte-level BPE encoding and decoding through a sentencepiece model.

The vocabulary file lists byte strings by merge rank.  A sentencepiece BPE
model is written straight from it: every byte becomes one fixed character,
every byte string a piece scored by its negative rank, so the model's
best-scored merge is the vocabulary's lowest-ranked one; normalisation is the
identity.  Nothing is trained.  Texts are cut by the vocabulary's split
pattern and each cut is encoded by itself; decoding looks ids up in the
inverse table.

Token ids travel as one binary value per text, little-endian unsigned 32-bit
each, which is also a compact form for training shards.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: The pattern that the rank files of this kind of vocabulary are used with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of encoded words that a worker remembers before it starts afresh, and characters of a word worth remembering.
REMEMBERED_BYTES = 48 << 20
REMEMBERED_LENGTH = 100
#: Bytes that an entry takes in a dictionary beside its word and ids.
_ENTRY_BYTES = 100

#: Byte ``b`` is written as character ``0x100 + b``: letters only, never white space.
_CHARACTERS = {b: 0x100 + b for b in range(256)}
#: Texts, in characters, that are encoded together.
_TOGETHER = 1_000_000
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)").split


def default_ranks_path() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Byte strings by rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: text or message, unsigned number, or 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise a BPE model whose piece ids are the tokens' ranks; the
    obligatory unknown piece comes last and is never produced."""
    pieces = [
        _field(1, token.decode("latin-1").translate(_CHARACTERS).encode()) + _field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one task; it remembers the words it has seen."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._split = regex.compile(pattern).findall
        self._tokens = tokens
        #: Ids of a space and the word, for words without white space at either end.
        self._words: dict[str, bytes] = {}
        #: Ids of single matches of the split pattern.
        self._cuts: dict[str, bytes] = {}
        self.remembered_bytes = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.

        A space between two other characters always opens a new match of the
        split pattern, so what such spaces part is encoded by itself and looked
        up when it comes again.  The ends of a text may touch white space and
        are split each time.
        """
        if self.remembered_bytes > REMEMBERED_BYTES:
            self._words.clear()
            self._cuts.clear()
            self.remembered_bytes = 0
        parted = [self._part(text) for text in texts]
        new = list(set().union(*(inner for _, inner, _ in parted)).difference(self._words))
        cuts = [self._split(text) for text in (*(" " + word for word in new), *(edge for first, _, last in parted for edge in (first, last)))]
        new_cuts = list(set().union(*cuts).difference(self._cuts))
        self._learn(new_cuts)
        ids = [b"".join([self._cuts[cut] for cut in own]) for own in cuts]
        self._words.update(zip(new, ids))
        edges = iter(ids[len(new) :])
        encoded = [next(edges) + b"".join([self._words[word] for word in inner]) + next(edges) for _, inner, _ in parted]
        self._settle(self._words, new)
        self._settle(self._cuts, new_cuts)
        return encoded

    def _settle(self, known: dict[str, bytes], new: list[str]) -> None:
        """Forget new words that are too long to come again, and count the bytes of the others."""
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
            else:
                self.remembered_bytes += getsizeof(word) + getsizeof(known[word]) + _ENTRY_BYTES

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """Ids of each text of an Arrow column, a null being empty, about a megabyte at a time."""
        texts, size = [], 0
        for value in column:
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size > _TOGETHER:
                yield from self.encode(texts)
                texts, size = [], 0
        yield from self.encode(texts)

    def _part(self, text: str) -> tuple[str, list[str], str]:
        """First part, parts that follow a lone space, and last part with its space."""
        parts = text.split(" ")
        for word in set(parts[1:-1]).difference(self._words):
            if not word or word[0].isspace() or word[-1].isspace():
                parts = _LONE_SPACE(text)
                break
        else:
            if not parts[0] or parts[0][-1].isspace() or not parts[-1] or parts[-1][0].isspace():
                parts = _LONE_SPACE(text)
        return parts[0], parts[1:-1], " " + parts[-1] if len(parts) > 1 else ""

    def _learn(self, cuts: list[str]) -> None:
        spelled = [cut.encode().decode("latin-1").translate(_CHARACTERS) for cut in cuts]
        for cut, ids in zip(cuts, self._model.encode(spelled, num_threads=1)):
            self._cuts[cut] = struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> ByteBpe:
    return ByteBpe(list(tokens), pattern)


def encode_texts(
    docs: DataFrame, ranks_path: str | None = None, text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``ids_col``, the token ids of the whole text; a null text counts as empty.

    The vocabulary file is read once, where the job is started.  A column that
    is already called ``ids_col`` is replaced.
    """
    tokens = tuple(read_ranks(ranks_path or default_ranks_path()))

    @arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokens, pattern)
        for column in batches:
            yield pa.array(codec.encode_column(column), type=pa.binary())

    return docs.withColumn(ids_col, encoded(F.col(text_col).cast("string")))


def encode_and_decode(
    docs: DataFrame, ranks_path: str | None = None, text_col: str = "text", ids_col: str = "token_ids", bytes_col: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``ids_col`` as ``encode_texts`` does, and ``bytes_col``, what the ids decode to, in one pass over the texts."""
    tokens = tuple(read_ranks(ranks_path or default_ranks_path()))

    @arrow_udf("struct<ids: binary, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(tokens, pattern)
        for column in batches:
            ids = pa.array(codec.encode_column(column), type=pa.binary())
            decoded = pa.array((codec.decode(own.as_py()) for own in ids), type=pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    coded = both(F.col(text_col).cast("string"))  # evaluated once for both columns
    return docs.withColumns({ids_col: coded["ids"], bytes_col: coded["decoded"]})


def decode_ids(
    encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "token_ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Add ``bytes_col``, the UTF-8 bytes that ``ids_col`` stands for; null ids give null."""
    tokens = read_ranks(ranks_path or default_ranks_path())

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(
                [ids.is_valid and b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist())) or (b"" if ids.is_valid else None) for ids in column],
                type=pa.binary(),
            )

    return encoded.withColumn(bytes_col, decoded(F.col(ids_col)))
