"""Count the tokens of texts without encoding the same words over and over.

A text is cut before white space into pre-tokens, which a byte-level tokenizer
encodes independently of each other, so its token count is the sum of theirs.
The counts of frequent pre-tokens are looked up in a small table that every
executor holds.  The rest are encoded where they occur, and each Python worker
remembers those it met lately.  No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from skyfold.llm.columns import per_text, replace_columns

#: White space as Unicode defines it, inside a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with one space before it; white space up to that space; other white space.
_PRE_TOKEN = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Where a long text can be cut: nothing reaches over the end of a word.
_WORD_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_PIECE = 1 << 20
#: Pre-tokens remembered by each Python worker, and the longest of them.
_REMEMBERED = 200_000
_LONGEST = 100
_ENCODED_AT_ONCE = 4096


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's JSON file, by any path that Spark can read."""
    return spark.read.text(path if "://" in path or not path.startswith("/") else f"file://{path}", wholetext=True).first()[0]


class TokenCounter:
    """Counts tokens with one tokenizer; ``frequent`` holds counts that are known already."""

    def __init__(self, model: str, frequent: dict[str, int]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(model)
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._frequent, self._met = frequent, {}

    def encoded_lengths(self, parts: list[str]) -> Iterator[tuple[str, int]]:
        """Each part with its number of tokens, by encoding it."""
        for start in range(0, len(parts), _ENCODED_AT_ONCE):
            some = parts[start:start + _ENCODED_AT_ONCE]
            yield from zip(some, map(len, self._tokenizer.encode_batch(some, add_special_tokens=False)))

    def _count_piece(self, text: str) -> int:
        frequent, met = self._frequent, self._met
        total, rest = 0, []
        for part in _PRE_TOKEN.findall(text):
            n = frequent.get(part) or met.get(part)
            if n:
                total += n
            else:
                rest.append(part)
        if rest:
            times = Counter(rest)
            for part, n in self.encoded_lengths(list(times)):
                total += n * times[part]
                if len(part) <= _LONGEST:
                    met[part] = n
            if len(met) > _REMEMBERED:
                for part in list(islice(met, len(met) - _REMEMBERED // 2)):
                    del met[part]
        return total

    def count(self, text: str) -> int:
        """The tokens of a text; the string of an added token counts as that token."""
        total, parts = 0, [text]
        if self._added and self._added.search(text):
            parts = self._added.split(text)
            total = len(parts) - 1
        for part in parts:
            start = 0
            while start < len(part):
                cut = _WORD_END.search(part, start + _PIECE) if len(part) - start > _PIECE else None
                end = cut.start() if cut else len(part)
                total += self._count_piece(part[start:end])
                start = end
        return total


def frequent_lengths(docs: DataFrame, model: str, text: str = "text", sample_rows: int = 20_000,
                     entries: int = 30_000, seed: int = 7) -> dict[str, int]:
    """Token counts of pre-tokens that are frequent in about ``sample_rows`` documents, ``entries`` at most.

    This decides only what is looked up and what is encoded, never a count, so
    a sample of fixed size will do for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = Counter()
        for batch in batches:
            for own in batch.column(0):
                times.update(part for part in _PRE_TOKEN.findall(own.as_py() or "") if len(part) <= _LONGEST)
        common = [(part, n) for part, n in times.most_common(entries) if n > 1]
        yield pa.record_batch({"part": pa.array([c[0] for c in common], pa.string()), "n": pa.array([c[1] for c in common], pa.int64())})

    share = min(1.0, sample_rows / max(docs.count(), 1))
    sampled = docs.select(text).sample(share, seed).repartition(4)
    times = Counter()
    for row in sampled.mapInArrow(count, "part string, n long").toLocalIterator():
        times[row.part] += row.n
    return dict(TokenCounter(model, {}).encoded_lengths([part for part, _ in times.most_common(entries)]))


@lru_cache(maxsize=1)
def _counter(shared: tuple[str, str, bytes]) -> TokenCounter:
    """Built once for each job in a Python worker."""
    model, parts, lengths = shared
    return TokenCounter(model, dict(zip(parts.split("\0"), lengths)) if lengths else {})


def count_tokens(docs: DataFrame, model: str, text: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the JSON text of a byte-level BPE tokenizer that splits texts
    before white space and leaves the space around added tokens alone.  Begin
    and end tokens aren't counted.  Null and empty texts have no tokens; very
    long ones are counted piece by piece; repeated rows are counted one by one;
    an empty table gives no rows; input columns with these names are replaced.
    """
    # Packed as one text and one byte for each count.
    frequent = {part: n for part, n in frequent_lengths(docs, model, text).items() if n < 256 and "\0" not in part}
    shared = docs.sparkSession.sparkContext.broadcast((model, "\0".join(frequent), bytes(frequent.values())))

    def measure(own: str) -> tuple[int, int]:
        return len(own.encode()), _counter(shared.value).count(own)

    names = {"n_bytes": T.LongType(), "n_tokens": T.LongType()}
    held = replace_columns(docs, {"_counted": per_text(measure, **names)(F.col(text))})
    counted = replace_columns(held, {name: F.col(f"_counted.{name}") for name in names}).drop("_counted")
    return replace_columns(counted, {"over_limit": F.col("n_tokens") > limit})
