"""Find windows of fixed length that occur more than once in a corpus, wherever they start.

Comparing every window with every other would mean shuffling the corpus many
times over.  Instead, each window is filed under its anchor: the short run inside
it with the smallest hash.  Equal windows have equal anchors at equal places, and
neighbouring windows mostly share one, so an anchor stands for a stretch of
windows, its context.

Most repeats are settled by hashes of whole contexts: where a context occurs
again as a whole, so do all its windows.  What is left are contexts that share an
anchor but differ somewhere, around the ends of copied passages.  One of each
kind is sent to where its anchor is gathered, and a caller's function compares
them unit by unit.  What it finds holds wherever the first document with that
context has it.

A passage that many documents hold in different surroundings leaves an anchor with
about as many contexts.  No task gathers those: their windows are hashed one by
one, and equal ones meet under their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skyfold.llm.shingles import mixed
from skyfold.sources.tables import materialize

_PLACE_BITS = np.uint64(24)
#: Contexts of one anchor that a task compares at once; of more, each window is looked up by its hash.
_GATHERED = 500
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Context:
    """A stretch of windows with one anchor: its hash, the first document that has it, and the units that its windows span, packed."""

    hash: int
    doc_id: int
    units: bytes


#: Gets the differing contexts of one anchor by document id; yields (hash, first window, last window) of repeated ones, counted from the context's start.
Compare = Callable[[list[Context]], Iterator[tuple[int, int, int]]]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each window of ``width`` units, from running sums."""
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, n), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * _powers(_INVERSE, n - width + 1))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours: within blocks, from their start on and up to their end."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def contexts(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The contexts of a text: anchor hash, context hash, and first and last window of each."""
    if len(hashes) < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    runs, whole = rolling(hashes, anchor), rolling(hashes, window)
    # The hash in the high bits, the place in the low ones: of equal runs, the leftmost is the smallest.
    places = np.arange(len(runs), dtype=np.uint64) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    least = sliding_minimum((runs >> _PLACE_BITS << _PLACE_BITS) | places, window - anchor + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    place = (least[first] - first.astype(np.uint64)) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    # Two windows cover the context, as it is shorter than both together.
    context = mixed(whole[first] * np.uint64(3) + mixed(whole[last] + place) + (last - first).astype(np.uint64))
    return runs[first + place.astype(np.int64)], context, first, last


def repeated_windows(docs: DataFrame, window: int, anchor: int, hashes: Callable[[str], np.ndarray],
                     units: Callable[[str], np.ndarray], compare: Compare, earlier_only: bool,
                     pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """``key`` and ``windows``, an array of (first, last) runs of repeated windows, for texts that have any.

    ``docs`` has ``key``, ``doc_id`` and ``text``.  A window counts as repeated
    if it starts anywhere else too or, with ``earlier_only``, if it starts in a
    document with a smaller id.  ``pack`` turns the units of a context into what
    is sent to ``compare``.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [contexts(hashes(text.as_py() or ""), window, anchor) for text in batch.column("text")]
            each = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate(c) if c else np.zeros(0) for c in zip(*found)] or [np.zeros(0)] * 4
            yield pa.record_batch({
                "key": batch.column("key").take(pa.array(each)), "doc_id": batch.column("doc_id").take(pa.array(each)),
                "anchor": pa.array(columns[0].astype(np.uint64).view(np.int64)), "context": pa.array(columns[1].astype(np.uint64).view(np.int64)),
                "first": pa.array(columns[2].astype(np.int32)), "last": pa.array(columns[3].astype(np.int32))})

    filed = materialize(docs.sparkSession, docs.select("key", "doc_id", "text").mapInArrow(
        file, "key long, doc_id long, anchor long, context long, first int, last int"), "contexts")
    # Written once, since several steps read a few columns or rows of it.
    kinds = materialize(docs.sparkSession, filed.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "first", "last")).alias("one")), "kinds")
    whole = kinds.where("n > 1").select("anchor", "context", F.col("one.doc_id").alias("_earliest"),
                                        F.lit(None).cast("int").alias("_from"), F.lit(None).cast("int").alias("_to"))

    differing = materialize(docs.sparkSession, kinds.join(
        kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchor"), "differing")

    def send(some: DataFrame, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """One of each of these kinds of context, cut from its text."""
        places = some.select("anchor", "context", "one.*").groupBy("key").agg(
            F.collect_list(F.struct("anchor", "context", "first", "last")).alias("places"))
        return docs.select("key", "doc_id", "text").join(places, "key").mapInArrow(cut, f"anchor long, context long, doc_id long, {schema}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, places, text in zip(*(batch.column(c) for c in ("doc_id", "places", "text"))):
                own, at = units(text.as_py() or ""), places.as_py()
                yield pa.record_batch({
                    "anchor": pa.array([p["anchor"] for p in at], pa.int64()),
                    "context": pa.array([p["context"] for p in at], pa.int64()),
                    "doc_id": pa.array([doc_id.as_py()] * len(at), pa.int64()),
                    "units": pa.array([pack(own[p["first"]:p["last"] + window]) for p in at], pa.binary())})

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, places, text in zip(*(batch.column(c) for c in ("doc_id", "places", "text"))):
                own, at = rolling(hashes(text.as_py() or ""), window), places.as_py()
                n = [p["last"] + 1 - p["first"] for p in at]
                yield pa.record_batch({
                    "anchor": pa.array(np.repeat([p["anchor"] for p in at], n)), "context": pa.array(np.repeat([p["context"] for p in at], n)),
                    "doc_id": pa.array([doc_id.as_py()] * sum(n), pa.int64()),
                    "place": pa.array(np.concatenate([np.arange(i, dtype=np.int32) for i in n])),
                    "window": pa.array(np.concatenate([own[p["first"]:p["last"] + 1] for p in at]).view(np.int64))})

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = None, []

        def found() -> Iterator[pa.RecordBatch]:
            rows = list(compare(group)) if len(group) > 1 else []
            if rows:
                earliest = {context.hash: context.doc_id for context in group}
                hashes, first, last = zip(*rows)
                yield pa.record_batch({
                    "anchor": pa.array([held] * len(rows), pa.int64()), "context": pa.array(hashes, pa.int64()),
                    "_earliest": pa.array([earliest[h] for h in hashes], pa.int64()),
                    "_from": pa.array(first, pa.int32()), "_to": pa.array(last, pa.int32())})

        for batch in batches:
            for of, *context in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "doc_id", "units"))):
                if of != held:
                    yield from found()
                    held, group = of, []
                group.append(Context(*context))
        yield from found()

    cuts = send(differing.where(F.col("kinds") <= _GATHERED), cut, "units binary")
    partly = cuts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "context").mapInArrow(
        settle, "anchor long, context long, _earliest long, _from int, _to int")

    single = materialize(docs.sparkSession, send(
        differing.where(F.col("kinds") > _GATHERED), cut_windows, "place int, window long"), "windows")
    # Summed before the shuffle, however often a window occurs; equal windows have equal anchors.
    seen = single.groupBy("anchor", "window").agg(F.count("*").alias("times"), F.min("doc_id").alias("earliest")).where("times > 1")
    crowded = single.join(seen, ["anchor", "window"])
    if earlier_only:
        crowded = crowded.where("earliest < doc_id")
    crowded = crowded.groupBy("anchor", "context", "doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    # Neighbouring windows form one run.
    starts = F.filter("places", lambda place, i: F.coalesce(F.get("places", i - 1) != place - 1, F.lit(True)))
    ends = F.filter("places", lambda place, i: F.coalesce(F.get("places", i + 1) != place + 1, F.lit(True)))
    crowded = crowded.select("anchor", "context", "doc_id", F.inline(F.zip_with(
        starts, ends, lambda start, end: F.struct(start.alias("_from"), end.alias("_to")))))

    # A context that occurs again goes as a whole; its first document loses what others have too, at each of its places.
    again = F.col("doc_id") > F.col("_earliest") if earlier_only else F.lit(True)
    runs = filed.join(whole.union(partly).union(crowded), ["anchor", "context"]).where(
        F.when(F.col("_from").isNull(), again).otherwise(F.col("doc_id").eqNullSafe(F.col("_earliest"))))
    return runs.groupBy("key").agg(F.collect_set(F.struct(
        (F.col("first") + F.coalesce("_from", F.lit(0))).alias("first"),
        F.coalesce(F.col("first") + F.col("_to"), "last").alias("last"))).alias("windows"))


def text_key(doc_id: Column, text: Column) -> Column:
    """The same for rows that repeat both id and text, whose results agree anyway."""
    return F.xxhash64(doc_id, text)


def covered(windows: list[dict] | None, width: int, length: int) -> np.ndarray:
    """Which of a text's units lie in one of the windows."""
    edges = np.zeros(length + 1, np.int64)
    for run in windows or ():
        edges[run["first"]] += 1
        edges[run["last"] + width] -= 1
    return np.cumsum(edges[:-1]) > 0
