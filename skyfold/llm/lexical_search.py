"""Rank documents for search items by the rare terms that they share.

The terms of all documents are counted once.  Then each task takes its documents
in blocks.  In a block, every term has a bitmap of the documents that hold it,
and the bitmaps of an item's terms tell which of them each document matches: its
mask.  Documents with one mask have one greatest possible score.  Masks are
evaluated from the highest of these down, until no other can reach the item's
best documents so far, so most documents are never scored.  The best of all
tasks are ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from skyfold.sources.tables import materialize

#: Letters and digits stay, A-Z in lower case, and so do all bytes of other scripts; the rest separates terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()
#: Characters of item texts that are searched for at once; more items take further passes over the counts.
_ITEM_CHARACTERS = 1 << 20
#: Bits and counts held for one block of documents.
_BLOCK_BITS = 1 << 28
_BLOCK_COUNTS = 1 << 21
_BLOCK_DOCUMENTS = 1 << 14
#: Masks evaluated before the bound is looked at again.
_MASKS_AT_ONCE = 64
_NO_ID = (1 << 63) - 1


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters and digits, or of characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms), and ``terms`` and ``times`` of the numbered ones, for texts that have a term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            ids, n, terms, times = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = terms_of(text.as_py())
                if own:
                    found = np.unique(np.fromiter((i for i in map(number, own) if i is not None), np.int32), return_counts=True)
                    ids.append(doc_id)
                    n.append(len(own))
                    terms.append(found[0])
                    times.append(found[1])
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "n": pa.array(n, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int64()))})

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


def document_frequencies(counts: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each numbered term; every task sends one row for each of them at most."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        used = np.flatnonzero(held)
        yield pa.record_batch({"term": pa.array(used, pa.int64()), "df": pa.array(held[used])})

    out = np.zeros(n_terms, np.int64)
    for term, df in counts.select("terms").mapInArrow(total, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


@dataclass
class Block:
    """Documents with what each of their terms adds to a score, and a bitmap of documents for each term."""

    ids: np.ndarray
    starts: np.ndarray  # of each document's terms
    terms: np.ndarray
    points: np.ndarray
    most: np.ndarray  # points of each term in any document here
    bitmaps: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, points: np.ndarray, n_terms: int) -> Block:
        owner = np.repeat(np.arange(len(ids)), sizes)
        most = np.zeros(n_terms, np.int64)
        np.maximum.at(most, terms, points)
        bitmaps = np.zeros((n_terms, len(ids) // 8 + 1), np.uint8)
        np.bitwise_or.at(bitmaps, (terms, owner >> 3), (1 << (owner & 7)).astype(np.uint8))
        return cls(ids, np.concatenate([[0], np.cumsum(sizes)]), terms, points, most, bitmaps)

    def scores(self, documents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of some documents; ``wanted`` marks the item's terms."""
        sizes = self.starts[documents + 1] - self.starts[documents]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[documents] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[places]], self.points[places], 0))])
        return sums[ends] - sums[ends - sizes]


def better(best: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of the rows (score, id) in ``best`` and new ones; equal scores by id."""
    rows = np.concatenate([best, np.stack([scores, ids], 1)[scores > 0]])
    return rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:k]]


def search_block(block: Block, item: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
    """``best`` after one item's search in a block."""
    item = item[np.argsort(-block.most[item], kind="stable")]
    most = block.most[item]
    item, most = item[most > 0], most[most > 0]
    if not len(item):
        return best
    least = best[-1, 0] if len(best) == k else 1
    # Documents that hold only the last terms can't reach the least score.
    needed = int((np.cumsum(most[::-1])[::-1] >= least).sum())
    if not needed:
        return best
    bitmaps = block.bitmaps[item]
    any_needed = np.bitwise_or.reduce(bitmaps[:needed], 0)
    documents = np.flatnonzero(np.unpackbits(any_needed, bitorder="little", count=len(block.ids)))
    held = bitmaps[:, documents >> 3] >> (documents & 7).astype(np.uint8) & 1
    possible = most @ held
    reach = possible >= least
    documents, held = documents[reach], held[:, reach]
    if not len(documents):
        return best
    packed = np.ascontiguousarray(np.packbits(held, axis=0).T)
    _, first, mask = np.unique(packed.view(f"V{packed.shape[1]}")[:, 0], return_index=True, return_inverse=True)
    bounds = most @ held[:, first]
    order = np.argsort(-bounds, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_mask = np.argsort(place[mask], kind="stable")
    edges = np.searchsorted(place[mask][by_mask], np.arange(0, len(order) + _MASKS_AT_ONCE, _MASKS_AT_ONCE))
    wanted = np.zeros(len(block.most), bool)
    wanted[item] = True
    for at, start, end in zip(range(0, len(order), _MASKS_AT_ONCE), edges, edges[1:]):
        if len(best) == k and bounds[order[at]] < best[-1, 0]:
            break
        some = documents[by_mask[start:end]]
        best = better(best, block.scores(some, wanted), block.ids[some], k)
    return best


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, terms_in_all: int) -> Iterator[Block]:
    """The batches in blocks of bounded size; a score adds points for each term, in whole numbers."""
    most = max(min(_BLOCK_DOCUMENTS, _BLOCK_BITS // max(len(weights), 1)), 1)
    for batch in batches:
        start = 0
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        while start < len(batch):
            before = ends[start - 1] if start else 0
            size = min(most, max(int(np.searchsorted(ends, before + _BLOCK_COUNTS, "right")) - start, 1))
            part = batch.slice(start, size)
            start += size
            sizes = part.column("terms").value_lengths().to_numpy().astype(np.int64)
            terms, times = (part.column(c).flatten().to_numpy() for c in ("terms", "times"))
            length = 10 + 90 * part.column("n").to_numpy() * documents // terms_in_all
            points = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
            yield Block.of(part.column("doc_id").fill_null(_NO_ID).to_numpy(), sizes, terms, points, len(weights))


def _rank(docs: DataFrame, items: list[tuple], id_type: T.DataType, k: int) -> DataFrame:
    """The ranking for a bounded number of items."""
    numbers: dict[bytes, int] = {}
    wanted = [np.array(sorted({numbers.setdefault(t, len(numbers)) for t in terms_of(text)}), np.int64) for _, text in items]
    counts = materialize(docs.sparkSession, count_terms(docs, numbers), "term-counts")
    n_docs, n_all = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = document_frequencies(counts, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted, [item_id for item_id, _ in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted, ids = shared.value
        best = [np.zeros((0, 2), np.int64)] * len(wanted)
        for block in _blocks(batches, weights, n_docs, n_all):
            best = [search_block(block, item, own, k) for item, own in zip(wanted, best)]
        sizes = [len(own) for own in best]
        rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
        item = pa.array(np.repeat(np.arange(len(ids)), sizes))
        yield pa.record_batch({
            "item": item, "item_id": pa.array(ids, to_arrow_type(id_type)).take(item),
            "doc_id": pa.array(rows[:, 1], mask=rows[:, 1] == _NO_ID), "score": pa.array(rows[:, 0])})

    found = counts.mapInArrow(search, T.StructType([
        T.StructField("item", T.LongType()), T.StructField("item_id", id_type),
        T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``k`` best documents.

    A term's weight falls with the number of documents that hold it; repeats in
    a document count less and less, and less in long documents.  Scores are
    whole numbers, so every run and every order of rows gives the same ranking;
    equal scores rank by ``doc_id``, missing ids last.  Only scores above 0
    count.  Null and empty texts match nothing; very long ones are counted
    whole; repeated documents are ranked one by one; an item row that repeats
    another counts once; empty tables give no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = size // _ITEM_CHARACTERS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.union, [
        _rank(rows, [tuple(row) for row in queries.where(part == i).collect()], queries.schema["item_id"].dataType, k)
        for i in range(passes)])
