"""Remove long byte strings that occur more than once, by a distributed merge sort of suffixes.

Suffixes of different texts that start with the same 400 bytes are neighbours in
sorted order.  Texts that may share a string meet at its anchor (see
``repeated_windows``).  Where a text is read, the suffixes of each context are
sorted into a run and front-coded: an entry says how many bytes it shares with the
entry before it, and where in the context the rest stands.  These runs are
exchanged, and a loser tree merges those of one anchor.  It knows how much each
waiting suffix shares with the last one that left the tree, so prefixes that were
compared once aren't compared again, and a suffix that shares 400 bytes with the
one before it is a repeat.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyfold.llm.repeated_windows import Context, covered, repeated_windows, text_key
from skyfold.llm.shingles import mixed

_ANCHOR_BYTES = 100
#: A random number for each byte.
_BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shared_prefix(one: bytes, other: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    n, step = 0, 16
    most = min(len(one), len(other))
    while n < most and one[n:n + step] == other[n:n + step]:
        n += step
    while n < most and one[n] == other[n]:
        n += 1
    return min(n, most)


def front_coded_run(width: int, units: np.ndarray) -> bytes:
    """The sorted suffixes of a context, cut to ``width`` bytes: where each starts, what each shares with the one before, and the text."""
    text = units.tobytes()
    suffixes = sorted((text[i:i + width], i) for i in range(len(text) - width + 1))
    shared = [0, *(shared_prefix(one, other) if one[0] == other[0] else 0 for (one, _), (other, _) in zip(suffixes, suffixes[1:]))]
    return np.array([[i for _, i in suffixes], shared], np.min_scalar_type(2 * width)).tobytes() + text


def read_run(width: int, run: bytes) -> tuple[list[int], list[int], bytes]:
    """Starts, shared lengths and text of a front-coded run."""
    of = np.min_scalar_type(2 * width)
    # A text of m bytes has m - width + 1 suffixes with two numbers each.
    n = (len(run) - width + 1) // (2 * of.itemsize + 1)
    starts, shared = np.frombuffer(run, of, 2 * n).reshape(2, n).tolist()
    return starts, shared, run[2 * n * of.itemsize:]


def merge_runs(width: int, runs: list[tuple[list[int], list[int], bytes]]) -> Iterator[tuple[int, int, int]]:
    """All suffixes in order: their run, their start, and how many bytes they share with the one before.

    Each inner node of the tree keeps the suffix that lost there and what it
    shares with the winner.  Of two suffixes that follow the same one, that which
    shares more with it comes first; only on a tie are bytes compared, from where
    the shared part ends.
    """
    k = len(runs)
    texts = [text for _, _, text in runs]
    # Behind its last suffix, a run shares -1 bytes with anything, and so loses to all others.
    ahead = [iter([*zip(starts, shared), (0, -1)]) for starts, shared, _ in runs]
    heads = [next(a)[0] for a in ahead]
    losers, known = [0] * k, [0] * k

    def differ(one: int, other: int, shared: int) -> tuple[bool, int]:
        """Whether the head of ``other`` comes before that of ``one``, and what they share, at least ``shared``."""
        i, j = heads[one], heads[other]
        x, y = texts[one][i + shared:i + width], texts[other][j + shared:j + width]
        return (False, width) if x == y else (y < x, shared + shared_prefix(x, y))

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        swap, known[node] = differ(one, other, 0)
        winners[node], losers[node] = (other, one) if swap else (one, other)
    run, shared = winners[1], 0
    while shared >= 0:
        yield run, heads[run], shared
        heads[run], shared = next(ahead[run])
        node = (run + k) >> 1
        while node:
            waiting = known[node]
            if shared < waiting:
                losers[node], run, known[node], shared = run, losers[node], shared, waiting
            elif shared == waiting and 0 <= shared < width:
                other = losers[node]
                own, others = texts[run][heads[run] + shared], texts[other][heads[other] + shared]
                if own == others:
                    swap, known[node] = differ(run, other, shared)
                else:  # mostly, the next byte decides
                    swap = others < own
                if swap:
                    losers[node], run = run, other
            node >>= 1


def compare_by_merging(width: int, group: list[Context]) -> Iterator[tuple[int, int, int]]:
    """Windows of ``width`` bytes that start more than once among the contexts of one anchor."""
    found = defaultdict(set)
    before = None
    for at, i, shared in merge_runs(width, [read_run(width, context.units) for context in group]):
        if shared == width:
            found[before[0]].add(before[1])
            found[at].add(i)
        before = at, i
    for at, starts in found.items():
        first = last = None
        for i in sorted(starts):
            if last is not None and i > last + 1:
                yield group[at].hash, first, last
                first = i
            first, last = i if first is None else first, i
        yield group[at].hash, first, last


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_bytes: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256`` for every document.

    A byte of the UTF-8 text goes if it lies in ``least_bytes`` consecutive
    bytes that also start anywhere else, in the same document or another.  All
    is judged on the input.  ``n_spans`` counts the unbroken removed stretches;
    ``kept`` is what remains, as bytes, since a cut can fall inside a character.
    Null and empty texts have no bytes; rows that repeat remove each other's
    text; an empty table gives no rows.
    """
    rows = docs.select(text_key(F.col(doc_id), F.col(text)).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def units(t: str) -> np.ndarray:
        return np.frombuffer(t.encode(), np.uint8)

    found = repeated_windows(rows, least_bytes, min(_ANCHOR_BYTES, least_bytes), lambda t: _BYTE_HASHES[units(t)], units,
                             lambda group: compare_by_merging(least_bytes, group), earlier_only=False,
                             pack=lambda context: front_coded_run(least_bytes, context))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, windows in zip(batch.column("text"), batch.column("windows")):
                kept = units(own.as_py() or "")
                n, spans = len(kept), 0
                if windows.is_valid:
                    gone = covered(windows.as_py(), least_bytes, n)
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = kept[~gone]
                kept = kept.tobytes()
                out.append((n, n - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, of) for c, of in zip(
                columns, [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()])]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return rows.join(found, "key", "left").select("doc_id", "text", "windows").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
