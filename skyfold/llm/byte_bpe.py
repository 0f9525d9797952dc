"""Byte-level BPE with sentencepiece, from a file of byte strings and their ranks.

sentencepiece merges characters, not bytes, and reads its own model format.  So
the model is written straight from the vocabulary: each byte stands as one
character of its own, a piece's score is its negative rank, and normalisation is
off.  Texts are split by the pattern that the vocabulary was made with, and each
part is encoded on its own: once for many texts, which then get its ids wherever
they hold it.  Decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from skyfold.llm.columns import per_texts, replace_columns

#: White space as Unicode defines it; Python's own \s also takes the separators U+001C to U+001F.
_SPACE = r"\p{White_Space}"
#: How texts are split before merging: words, numbers, contractions and symbols, most with one space before them; white space.
SPLIT_PATTERN = (
    rf" ?[\p{{L}}]++| ?[\p{{N}}]++|'(?:s|t|re|ve|m|ll|d)| ?[^{_SPACE}\p{{L}}\p{{N}}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Parts remembered by each Python worker.
_REMEMBERED = 200_000


def _letters(raw: bytes) -> str:
    """Byte b as the character U+0100 + b: 256 letters that sentencepiece treats alike."""
    return (np.frombuffer(raw, np.uint8).astype("<u2") + 0x100).tobytes().decode("utf-16-le")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A vocabulary file (a line per token: base64 of its bytes, and its rank), by any path Spark can read."""
    lines = spark.read.text(path if "://" in path or not path.startswith("/") else f"file://{path}").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines if line.value)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model in which the piece of rank r has id r; the unknown piece comes last."""
    ordered = sorted(ranks.items(), key=lambda item: item[1])
    if [rank for _, rank in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _letters(token).encode()) + _field(2, float(-rank)) + _field(3, normal) for token, rank in ordered]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    absent = (1 << 64) - 1  # -1: no begin, end or padding piece
    trainer = (_field(3, bpe) + _field(4, len(pieces)) + _field(40, len(ordered))
               + b"".join(_field(n, absent) for n in (41, 42, 43)))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


def _splitter() -> re.Pattern:
    """``SPLIT_PATTERN`` for texts without characters above U+FFFF, with its classes written out: twice as fast."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    pattern = SPLIT_PATTERN
    for name in (r"\p{L}", r"\p{N}", _SPACE):
        runs = [run.span() for run in regex.finditer(f"[{name}]+", characters)]
        listed = "".join(f"\\u{ord(characters[i]):04x}-\\u{ord(characters[j - 1]):04x}" for i, j in runs)
        pattern = pattern.replace(name, listed)
    return re.compile(pattern)


class ByteBpe:
    """Encoder and decoder of one model; remembers the parts it met lately."""

    def __init__(self, model: bytes) -> None:
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split, self._split_any = _splitter(), regex.compile(SPLIT_PATTERN)
        size = self._pieces.get_piece_size() - 1
        tokens = [bytes(ord(c) - 0x100 for c in self._pieces.id_to_piece(i)) for i in range(size)]
        self._bytes = pa.array(tokens, pa.large_binary())
        self._digits = pa.array(map(str, range(size)), pa.large_string())
        self._whole = {token: i for i, token in enumerate(tokens)}
        self._known: dict[str, tuple[int, ...]] = {}

    def _parts(self, text: str) -> list[str]:
        plain = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._split if plain else self._split_any).findall(text)

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of new parts; one that is a token as a whole is that token, wherever merging would end."""
        raw = [part.encode() for part in parts]
        merged = [i for i, of in enumerate(raw) if of not in self._whole]
        self._known.update((part, (self._whole[of],)) for part, of in zip(parts, raw) if of in self._whole)
        if merged:
            # Byte 0xFF occurs in no UTF-8 text, so the parts can be written as letters together.
            letters = _letters(b"\xff".join(map(raw.__getitem__, merged))).split(_letters(b"\xff"))
            ids = self._pieces.encode(letters, num_threads=1)
            self._known.update(zip(map(parts.__getitem__, merged), map(tuple, ids)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        parts = [self._parts(text) for text in texts]
        coded = pa.array(list(chain.from_iterable(parts)), pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([part for part in distinct if part not in self._known])
        ids = list(map(self._known.__getitem__, distinct))
        if len(self._known) > _REMEMBERED:
            self._known = dict(zip(distinct, ids))
        spread = pa.array(ids, pa.list_(pa.int32())).take(coded.indices)
        ends = pa.array(accumulate(map(len, parts), initial=0), pa.int64())
        return pa.ListArray.from_arrays(spread.offsets.take(ends), spread.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self._bytes.take(ids.values))
        return pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))

    def written(self, ids: pa.ListArray) -> pa.Array:
        """Each list of ids as decimal numbers joined by commas."""
        numbers = pa.ListArray.from_arrays(ids.offsets, self._digits.take(ids.values))
        return pc.binary_join(numbers, pa.scalar(",", pa.large_string()))


@lru_cache(maxsize=1)
def _codec(model: bytes) -> ByteBpe:
    """Built once for each model in a Python worker."""
    return ByteBpe(model)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids``; null and empty texts have none.

    The vocabulary goes to the executors once as a broadcast; it doesn't grow
    with the corpus.  An input column named as ``ids`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(serialise_model(ranks))
    encode = per_texts(lambda texts: _codec(model.value).encode(texts), T.ArrayType(T.IntegerType()))
    return replace_columns(docs, {ids: encode(F.col(text))})


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` (ids joined by commas) and ``decoded_sha256``.

    The ids are decoded again, so equal hashes of text and decoded bytes prove
    that nothing was lost.  Null counts as the empty text.  Only the hashes
    leave the Python workers.  Input columns with these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(serialise_model(ranks))

    def digest(texts: list[str]) -> pa.Array:
        codec = _codec(model.value)
        ids = codec.encode(texts)
        hashes = ([hashlib.sha256(one.as_buffer()).hexdigest() for one in of] for of in (codec.written(ids), codec.decode(ids)))
        return pa.StructArray.from_arrays(
            [pc.list_value_length(ids).cast(pa.int64()), *(pa.array(of, pa.string()) for of in hashes)], names=list(names))

    names = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
    coded = per_texts(digest, T.StructType([T.StructField(*field) for field in names.items()]))
    held = replace_columns(docs, {"_coded": coded(F.col(text))})
    return replace_columns(held, {name: F.col(f"_coded.{name}") for name in names}).drop("_coded")
