"""Remove passages that an earlier document already has, with suffix automata.

Documents that may share a passage meet at its anchor.  There a suffix automaton
holds all contexts of earlier documents.  A later context runs through it word by
word, which gives, at each word, the longest passage ending there that an earlier
document has; spans of at least the least length are removed.  Then the context
joins the automaton itself.

The reference text grows with the corpus, so its automata can't all be broadcast.
They are built where their anchor is gathered, each from a few contexts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyfold.llm.repeated_windows import Context, covered, repeated_windows, text_key
from skyfold.llm.shingles import word_hashes

_ANCHOR_WORDS = 8
_NO_ID = (1 << 63) - 1


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]

    def _split(self, state: int, word: int) -> int:
        """The state for the longest run of ``state`` followed by ``word``, made its own if it isn't yet."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        copy = len(self._next)
        self._next.append(dict(self._next[target]))
        self._link.append(self._link[target])
        self._length.append(self._length[state] + 1)
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def add(self, words: list[int]) -> None:
        """Add a text."""
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._split(last, word)
                continue
            new, state = len(self._next), last
            self._next.append({})
            self._link.append(0)
            self._length.append(self._length[last] + 1)
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._split(state, word)
            last = new

    def longest_matches(self, words: list[int]) -> Iterator[int]:
        """For each word, how long a run ending with it some text has."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state, length = self._next[state][word], length + 1
            yield length


def compare_by_automaton(width: int, group: list[Context]) -> Iterator[tuple[int, int, int]]:
    """Windows of ``width`` words that a context of a smaller document id has too."""
    known, waiting = SuffixAutomaton(), []
    for i, context in enumerate(group):
        words = np.frombuffer(context.units, np.uint32).tolist()
        if i and context.doc_id != group[i - 1].doc_id:
            for text in waiting:
                known.add(text)
            waiting = []
        waiting.append(words)
        first = None
        for end, length in enumerate([*known.longest_matches(words), 0], 1):
            if length >= width and first is None:
                first = end - width
            elif length < width and first is not None:
                yield context.hash, first, end - 1 - width
                first = None


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256`` for every document.

    A word goes if it lies in ``least_words`` consecutive words that also start
    in a document with a smaller id.  All is judged on the input, so chains of
    copies don't save each other.  The words kept are joined by single spaces.
    Null and empty texts have no words; documents without an id count as later
    than all others; rows may repeat; an empty table gives no rows.
    """
    rows = docs.select(text_key(F.col(doc_id), F.col(text)).alias("key"), F.coalesce(F.col(doc_id), F.lit(_NO_ID)).alias("doc_id"),
                       F.col(text).alias("text"))

    def hashes(t: str) -> np.ndarray:
        return word_hashes(t.encode().split())

    found = repeated_windows(
        rows, least_words, min(_ANCHOR_WORDS, least_words), hashes, lambda t: (hashes(t) >> np.uint64(32)).astype(np.uint32),
        lambda group: compare_by_automaton(least_words, group), earlier_only=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, windows in zip(batch.column("text"), batch.column("windows")):
                words = (own.as_py() or "").encode().split()
                n = len(words)
                if windows.is_valid:
                    gone = covered(windows.as_py(), least_words, n)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                kept = b" ".join(words)
                out.append((n, n - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            ids = [None if i == _NO_ID else i for i in batch.column("doc_id").to_pylist()]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                   pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return rows.join(found, "key", "left").select("doc_id", "text", "windows").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
