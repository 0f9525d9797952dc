"""Find stretches of words that repeat with a fixed period, with enhanced suffix arrays.

In sorted order, suffixes that begin alike are neighbours, and the common prefixes
of neighbours (LCP) nest into intervals.  If an interval of common prefix d holds
the suffixes at i and i + d on different sides of a boundary, then the d words at i
stand there twice, and the repeat ends there: a square with nothing periodic after
it.  Checking only the suffixes of each boundary's smaller side finds all of these.
A square that can be rotated to the left belongs to a longer run, and squares that
end alike merge into the run with the smallest period.

Many texts are sorted together.  Their words are numbered apart, so no text shares
anything with another, and texts without a repeated passage are left out at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyfold.llm.shingles import mixed, run_hashes, word_hashes

#: Words of texts that are sorted together; a longer text is sorted on its own.
_WORDS_AT_ONCE = 1 << 18
Run = tuple[int, int, int]


class SuffixArray:
    """Sorted suffixes of a row of numbers, their places (ISA), and the common prefixes of neighbours (LCP)."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        rank = np.searchsorted(np.sort(symbols), symbols).astype(np.int32)
        #: ``equal[k]`` numbers alike the places where the same 2^k symbols begin.
        self.equal = [rank]
        sizes = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(sizes[rank] > 1)
        width = 1
        while len(open_):
            # Only suffixes that still begin like another are sorted on, by what follows.
            following = np.where(open_ + width < n, rank[np.minimum(open_ + width, n - 1)], -1)
            order = np.lexsort((following, rank[open_]))
            places, own, following = open_[order], rank[open_][order], following[order]
            new_group = np.concatenate([[True], own[1:] != own[:-1]])
            new_part = new_group | np.concatenate([[True], following[1:] != following[:-1]])
            at = np.arange(len(places))
            part = np.maximum.accumulate(np.where(new_part, at, 0))
            rank = rank.copy()
            rank[places] = own + part - np.maximum.accumulate(np.where(new_group, at, 0))
            self.equal.append(rank)
            single = new_part & np.concatenate([new_part[1:], [True]])
            open_ = places[~single]
            width *= 2
        self.places = rank
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[rank] = np.arange(n)
        self.common = self._common_prefixes()

    def _common_prefixes(self) -> np.ndarray:
        """``common[r]``: what suffix r shares with the one before it; the first shares less than nothing."""
        n = len(self.suffixes)
        one, other = self.suffixes[:-1].copy(), self.suffixes[1:].copy()
        start = other.copy()
        for k in reversed(range(len(self.equal))):
            inside = np.flatnonzero(np.maximum(one, other) < n)
            alike = inside[self.equal[k][one[inside]] == self.equal[k][other[inside]]]
            one[alike] += 1 << k
            other[alike] += 1 << k
        return np.concatenate([[-1], other - start])

    def same(self, one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` symbols at two different places are equal."""
        out = np.zeros(len(one), bool)
        level = np.frexp(length.astype(np.float64))[1] - 1
        for k in np.unique(level[level < len(self.equal)]):
            some, equal = np.flatnonzero(level == k), self.equal[k]
            end = length[some] - (1 << int(k))
            out[some] = (equal[one[some]] == equal[other[some]]) & (equal[one[some] + end] == equal[other[some] + end])
        return out


def nearest_less(values: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each place in ``at``, the nearest place before it with a value under ``limit``; the first value is under all.

    Places climb a tree of minima until a part to the left holds such a value,
    and then descend to its last one.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        below = levels[-1]
        if len(below) % 2:
            below = np.append(below, np.iinfo(below.dtype).max)
        levels.append(np.minimum(below[::2], below[1::2]))
    node, height = at.copy(), np.full(len(at), -1)
    for k, least in enumerate(levels):
        left = np.flatnonzero((height < 0) & (node % 2 == 1))
        left = left[least[node[left] - 1] < limit[left]]
        height[left] = k
        node[left] -= 1
        up = height < 0
        node[up] >>= 1
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(height == k)
        right = 2 * node[down] + 1
        exists = right < len(levels[k - 1])
        hit = exists & (levels[k - 1][np.where(exists, right, 0)] < limit[down])
        node[down] = np.where(hit, right, right - 1)
        height[down] = k - 1
    return node


def branching_squares(array: SuffixArray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square that isn't followed by its own next word.

    ``longest`` is the greatest period wanted at each place of the text.
    """
    common, suffixes, places = array.common, array.suffixes, array.places
    n = len(suffixes)
    bounds = np.flatnonzero((common > 0) & (common <= longest[suffixes]))
    depth = common[bounds]
    low = nearest_less(common, bounds, depth)
    # From the right, equal values count as less: of equal boundaries, each then splits off one child.
    mirrored = np.concatenate([[-1], common[:0:-1]])
    high = n - nearest_less(mirrored, n - bounds, depth + 1)
    left_smaller = bounds - low <= high - bounds
    size = np.where(left_smaller, bounds - low, high - bounds)
    ends = np.cumsum(size)
    of = np.repeat(np.arange(len(bounds)), size)
    start = np.where(left_smaller, low, bounds)
    suffix = suffixes[np.arange(len(of)) + (start - ends + size)[of]]
    other_low, other_high = np.where(left_smaller, bounds, low)[of], np.where(left_smaller, high, bounds)[of]
    period = depth[of]
    found = []
    for partner, first in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = np.flatnonzero((partner >= 0) & (partner < n))
        place = places[partner[inside]]
        hit = inside[(place >= other_low[inside]) & (place < other_high[inside])]
        found.append((first[hit], period[hit]))
    return np.concatenate([found[0][0], found[1][0]]), np.concatenate([found[0][1], found[1][1]])


def _first_of_run(symbols: np.ndarray, start: int, period: int) -> int:
    """Rotate a square to the left as far as it stays one."""
    step = 64
    while start > 0:
        low = max(start - step, 0)
        differs = np.flatnonzero(symbols[low:start] != symbols[low + period:start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, step * 2
    return start


def find_runs(texts: list[np.ndarray], least_length: int, least_times: int) -> dict[int, list[Run]]:
    """Runs (start, length, period) of each text of word hashes that has any, by start, then period.

    A run repeats its period at least ``least_times`` (2 or more) and has at
    least ``least_length`` words.
    """
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    if not len(owner):
        return {}
    symbols = np.concatenate(texts) ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    # The first and the second copy of a run's own start are a passage that occurs twice.
    passage = min(max(least_length, least_times * q) - q for q in range(1, least_length + 1))
    hashes = run_hashes(symbols, passage)
    order = np.argsort(hashes, kind="stable")
    twice = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    chosen = np.unique(owner[twice])
    if not len(chosen):
        return {}
    held = np.isin(owner, chosen)
    symbols, owner = symbols[held], owner[held]
    first = np.searchsorted(owner, np.arange(len(texts)))
    array = SuffixArray(symbols)
    start, period = branching_squares(array, (sizes // least_times)[owner])
    end = start + 2 * period
    needed = np.maximum(least_length, least_times * period)
    fits = end - needed >= first[owner[start]]
    start, period, end, needed = start[fits], period[fits], end[fits], needed[fits]
    long = array.same(end - needed, end - needed + period, needed - period)
    start, period, end = (end - needed)[long], period[long], end[long]
    runs = defaultdict(list)
    last_end, merged = -1, []
    for i in np.lexsort((period, end)):
        s, p, e = int(start[i]), int(period[i]), int(end[i])
        if e != last_end:
            last_end, merged = e, []
        # The same run with a multiple of its period.
        if any(p % q == 0 and e - 2 * p >= begin for begin, q in merged):
            continue
        text = int(owner[s])
        begin = max(_first_of_run(symbols, s, p), int(first[text]))
        merged.append((begin, p))
        runs[text].append((begin - int(first[text]), e - begin, p))
    return {text: sorted(own, key=lambda run: (run[0], run[2])) for text, own in runs.items()}


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without those that only repeat a run's first period."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_length: int = 6,
                  least_times: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every document.

    ``runs`` holds (start, length, period) of every longest stretch of words
    that repeats its smallest period ``least_times`` or more and has at least
    ``least_length`` words, by start, then period; words count from 0.
    ``collapsed`` is the text with each run cut to its first period, words
    joined by single spaces.  Null and empty texts have no words; a very long
    text is sorted whole, in memory that grows with its length; repeated rows
    are searched one by one; an empty table gives no rows; other columns don't
    matter.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            start = held = 0
            words: list[list[bytes]] = []
            for i, own in enumerate(batch.column("text")):
                words.append((own.as_py() or "").encode().split())
                held += len(words[-1])
                if held < _WORDS_AT_ONCE and i + 1 < len(batch):
                    continue
                runs = find_runs([word_hashes(w) for w in words], least_length, least_times)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(start, len(words)),
                    "n_words": pa.array([len(w) for w in words], pa.int64()),
                    "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs.get(j, ())]
                                      for j in range(len(words))], kind),
                    "collapsed": pa.array([collapse(w, runs.get(j, [])).decode() for j, w in enumerate(words)], pa.string())})
                start, held, words = i + 1, 0, []

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
