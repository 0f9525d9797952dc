"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's set holds the hashes of its runs of consecutive words.  The k
smallest hashes are its sketch.  Two alike sets share almost all of the smallest
hashes of their union, so alike documents meet in the inverted list of a retained
hash.  In each list, the sketches' unions estimate how alike two documents are.
Only documents with a likely partner send their full sets, which decide.

Exact copies are merged first and take part once.  A list that is too long is
split by the next retained hashes, which alike documents also share; what is
still too long is dealt out in blocks, and the documents most typical of the list
join every block.  That connects nearly all of a group of copies.  For the rest,
the documents of long lists meet once more, by their rarest hashes: two alike sets
always share one of those, and few other documents do.  No task holds a group
that grows with the corpus, and a list never leaves as pairs: each block returns
a link from a document to the first one of those it is connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from skyfold.llm.columns import free_name
from skyfold.llm.shingles import run_hashes, word_hashes
from skyfold.sources.tables import materialize

RETAINED = 8
_ESTIMATED_FROM = 64
_BLOCK = 256
_TYPICAL = 4
#: Counters that tell rare hashes from common ones; several hashes may share a counter.
_COUNTERS = 1 << 16
#: Elements of a membership matrix held at once.
_CELLS = 1 << 22
#: Sizes of sets in one part of a list differ by a factor of e ** (1 / _BANDS) at most.
_BANDS = 20


def text_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's runs of ``width`` words, A-Z in lower case.

    A text with fewer words has the whole of them as its one run.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    runs = run_hashes(hashes, min(width, len(hashes))) if len(hashes) else hashes
    return np.unique(runs)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper halves, in the same order: enough to find candidates, and half the size."""
    return (hashes >> np.uint64(32)).astype(np.int64)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (equal for equal sets) and ``sketch``, smallest hash first.

    ``smallest`` holds more of the smallest hashes, to estimate from.
    """
    from xxhash import xxh3_128_hexdigest

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [text_set(text.as_py(), width) for text in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_hash": pa.array([xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets], pa.string()),
                "sketch": pa.array([_short(s[:RETAINED + 2]) for s in sets], pa.list_(pa.int64())),
                "smallest": pa.array([_short(s[:_ESTIMATED_FROM]).astype(np.uint32).tobytes() for s in sets], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set_hash string, sketch array<long>, smallest binary")


def inverted_lists(firsts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists and blocks in which documents meet (``list``, ``doc_id``), and the ``doc_id`` of all in long lists."""
    at = F.explode(F.sequence(F.lit(1), F.least(F.size("sketch"), F.lit(RETAINED))))
    postings = firsts.where("n_shingles > 0").select("doc_id", "sketch", at.alias("at")).select(
        "doc_id", F.element_at("sketch", F.col("at")).alias("value"),
        F.xxhash64(F.slice("sketch", F.col("at"), 3)).alias("next_values"))
    frequent = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    counted = postings.join(frequent, "value")
    short = counted.where(F.col("n") <= _BLOCK).select(F.xxhash64("value").alias("list"), "doc_id")

    # How typical a document is: how many others share its retained hashes.
    long = counted.where(F.col("n") > _BLOCK)
    typical = long.groupBy("doc_id").agg(F.sum(F.log("n")).alias("typical"))
    split = long.groupBy("value", "next_values").agg(F.count("*").alias("together")).where("together > 1")
    parts = long.join(split, ["value", "next_values"]).join(typical, "doc_id").withColumn(
        "blocks", F.ceil(F.col("together") / _BLOCK))
    leaders = parts.where("blocks > 1").groupBy("value", "next_values", "blocks", F.pmod(F.xxhash64("doc_id"), F.lit(_TYPICAL))).agg(
        F.max(F.struct("typical", "doc_id"))["doc_id"].alias("doc_id"))
    everywhere = leaders.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = parts.withColumn("block", F.pmod(F.xxhash64("value", "doc_id"), F.col("blocks")))
    blocks = dealt.select("value", "next_values", "block", "doc_id").union(
        everywhere.select("value", "next_values", "block", "doc_id")).distinct()
    return short.union(blocks.select(F.xxhash64("value", "next_values", "block"), "doc_id")), typical.select("doc_id")


def rare_hash_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``list``, ``doc_id``, ``size`` and ``reach``: each document under the rarest hashes of its set.

    Alike sets share at least ``percent`` hundredths of either one, so when both
    are in the same order, the hashes beyond that share and one more can't all
    differ.  Any common order will do; with rare hashes first, lists stay short.
    If a hash is the first one shared, all before it are lost to the overlap;
    ``reach`` is the greatest size that an alike set can then have.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for members in batch.column("set"):
                counts += np.bincount((np.frombuffer(members.as_py(), np.uint64) % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"counter": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    counted = sets.select("set").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    common = np.zeros(_COUNTERS, np.int64)
    for counter, n in counted.collect():  # one row for each counter at most
        common[counter] = n
    common = sets.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, members in zip(batch.column("doc_id"), batch.column("set")):
                own = np.frombuffer(members.as_py(), np.uint64)
                first = own[np.lexsort((own, common.value[own % np.uint64(_COUNTERS)]))][:len(own) + 1 - -(-percent * len(own) // 100)]
                reach = (100 + percent) * (len(own) - np.arange(len(first))) // percent - len(own)
                yield pa.record_batch({"list": pa.array(_short(first)), "doc_id": pa.array([doc_id.as_py()] * len(first), pa.int64()),
                                       "size": pa.array([len(own)] * len(first), pa.int64()), "reach": pa.array(reach, pa.int64())})

    return sets.mapInArrow(rarest, "list long, doc_id long, size long, reach long").distinct()


def within_reach(lists: DataFrame) -> DataFrame:
    """The lists split by size of set, without documents whose reach rules out all others there.

    A part holds the sets of about one size, and smaller ones that reach it.  Of
    two alike sets, each is within the reach of the other, so they meet in the
    part of the larger one.
    """
    def band(size: str) -> Column:
        return F.floor(F.log(size) * _BANDS)

    shared = lists.groupBy("list").agg(F.count("*").alias("n")).where("n > 1").select("list")
    parts = lists.join(shared, "list").withColumn("own", band("size")).withColumn(
        "band", F.explode(F.sequence("own", F.greatest("own", band(F.greatest("size", "reach"))))))
    larger = F.col("own") == F.col("band")
    limits = parts.groupBy("list", "band").agg(
        F.min("size").alias("smallest"), F.min(F.when(larger, F.col("size"))).alias("smallest_larger"),
        F.max(F.when(larger, F.col("reach"))).alias("farthest")).where("smallest_larger is not null")
    as_larger = larger & (F.col("reach") >= F.col("smallest"))
    as_smaller = (F.col("reach") >= F.greatest("size", "smallest_larger")) & (F.col("farthest") >= F.col("size"))
    return parts.join(limits, ["list", "band"]).where(as_larger | as_smaller).select(
        F.xxhash64("list", "band").alias("list"), "doc_id").distinct()


def lists_of_those_apart(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks in which the documents outside a list's largest component meet all others of the list."""
    placed = lists.join(components, "doc_id", "left").select(
        "list", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    sizes = placed.groupBy("list", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("list").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n")).where("n > largest.n")
    half = _BLOCK // 2
    counted = placed.join(mixed.select(
        "list", F.col("largest.component").alias("largest"), F.ceil(F.col("n") / half).alias("columns"),
        F.ceil((F.col("n") - F.col("largest.n")) / half).alias("rows")), "list")

    def dealt(over: str) -> Column:
        return F.pmod(F.xxhash64("list", "doc_id"), F.col(over))

    def every(over: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(over) - 1))

    others = counted.select("list", "doc_id", dealt("columns").alias("column"), every("rows").alias("row"))
    apart = counted.where("component != largest").select(
        "list", "doc_id", every("columns").alias("column"), dealt("rows").alias("row"))
    return others.union(apart).select(F.xxhash64("list", "column", "row").alias("list"), "doc_id").distinct()


def without_contained(lists: DataFrame) -> DataFrame:
    """The lists without those whose documents all meet in another list anyway; no two documents are kept apart.

    Alike documents share most of their retained hashes, so most lists repeat
    or lie within another one, and each would send their full sets again.
    """
    members = lists.groupBy("list").agg(F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.count("*").alias("n"))
    once = members.where("n > 1").groupBy("members", "n").agg(F.min("list").alias("list")).select("list", "n")
    lists = lists.join(once, "list")
    largest = lists.groupBy("doc_id").agg(F.max(F.struct("n", "list"))["list"].alias("largest"))
    # Where all documents of a list have the same largest list, they all are in it.
    common = lists.join(largest, "doc_id").groupBy("list").agg(F.min("largest").alias("one"), F.max("largest").alias("other"))
    needed = common.where("one != other or one = list").select("list")
    return lists.select("list", "doc_id").join(needed, "list", "left_semi")


def _together(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(places) > 1
    kept = shared[places]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[places[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    # Very long texts share many elements, so the matrix is built a few columns at a time.
    width = max(_CELLS // len(sets), 1)
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), width):
        here = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        has[owner[here], column[here] - start] = 1
        common += has @ has.T
    return common


def likely_partners(sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which documents may be alike to another one, estimated from the smallest hashes of both, with room for chance."""
    sizes = np.array([len(s) for s in sketches])
    likely = _together(sketches) >= (percent / 100 - 0.3) * np.minimum.outer(sizes, sizes)
    np.fill_diagonal(likely, False)
    return likely.any(1)


def linked(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the alike documents of one list, each to the first of its group."""
    n = np.array([len(s) for s in sets])
    common = _together(sets)
    alike = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    label = np.array(ids)
    while True:
        lowest = np.where(alike, label[None, :], label[:, None]).min(1)
        if (lowest == label).all():
            return [(own, int(to)) for own, to in zip(ids, label) if to != own]
        label = lowest


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with the bytes of each text's ``set`` in place of its ``text``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [text_set(text.as_py(), width).tobytes() for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("set", pa.array(own, pa.binary()))

    kept = docs.drop("text")
    return docs.select(*kept.columns, "text").mapInArrow(sets, T.StructType([*kept.schema, T.StructField("set", T.BinaryType())]))


def by_list(rows: DataFrame, value: str, schema: str, decide: Callable[[list[int], list[bytes]], Iterator[tuple]]) -> DataFrame:
    """What ``decide`` yields for the documents of each list: ``rows`` has ``list``, ``doc_id`` and ``value``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, values = None, [], []

        def found() -> Iterator[pa.RecordBatch]:
            out = [(held, *row) if "list" in names else row for row in decide(ids, values)] if len(ids) > 1 else []
            if out:
                yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*out)], names=names)

        for batch in batches:
            for key, doc_id, own in zip(*(batch.column(c) for c in ("list", "doc_id", value))):
                if key.as_py() != held:
                    yield from found()
                    held, ids, values = key.as_py(), [], []
                ids.append(doc_id.as_py())
                values.append(own.as_py())
        yield from found()

    return rows.select("list", "doc_id", value).repartition("list").sortWithinPartitions("list").mapInArrow(run, schema)


def likely_lists(lists: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and its ``lists`` in which it may have an alike document; only these take full sets."""
    def decide(ids: list[int], smallest: list[bytes]) -> Iterator[tuple]:
        likely = likely_partners([np.frombuffer(own, np.uint32) for own in smallest], percent)
        return ((ids[i],) for i in np.flatnonzero(likely))

    sketched = without_contained(lists).join(firsts.select("doc_id", "smallest"), "doc_id")
    likely = materialize(lists.sparkSession, by_list(sketched, "smallest", "list long, doc_id long", decide), "likely-lists")
    # Few lists for each document.
    return without_contained(likely).groupBy("doc_id").agg(F.collect_set("list").alias("lists"))


def find_links(sets: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``: links between documents that share one of their ``lists`` and whose full sets are alike."""
    def decide(ids: list[int], members: list[bytes]) -> Iterator[tuple]:
        return iter(linked(ids, [np.frombuffer(own, np.uint64) for own in members], percent))

    return by_list(sets.select(F.explode("lists").alias("list"), "doc_id", "set"), "set", "a long, b long", decide).distinct()


def connect(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id that links lead to, for every linked document.

    Each round gives a document the smallest label among its neighbours' and
    then that label's own label, so long chains shrink fast.
    """
    edges = materialize(spark, links.select("a", "b").union(links.select("b", "a")), "links")
    labels = edges.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id"))
    labels = materialize(spark, labels, "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("component_id").alias("near"))
        lower = labels.join(near, F.col("doc_id") == F.col("a")).select(
            "doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("via"))
        target = labels.select(F.col("doc_id").alias("via"), F.col("component_id").alias("further"))
        new = materialize(spark, lower.join(target, "via").select(
            "doc_id", "old", F.least("via", "further").alias("component_id")), "labels")
        labels = new.select("doc_id", "component_id")
        if new.where("component_id < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of ``width``-word runs share at least
    ``percent`` hundredths of their union; a component is everything that links
    lead to, and its smallest id is kept.  Null and empty texts are linked with
    nothing.  Rows may repeat; a row without an id is in no
    component and is kept; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(spark, sketch_documents(rows, width), "sketches")
    firsts = sketches.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        F.first("smallest").alias("smallest"))
    firsts = materialize(spark, firsts.where("doc_id is not null"), "distinct-sets")
    lists, in_long = inverted_lists(firsts)
    lists = likely_lists(materialize(spark, lists, "lists"), firsts, percent)
    links = materialize(spark, find_links(full_sets(rows.join(lists, "doc_id"), width), percent), "links")
    components = connect(spark, links)

    sets = materialize(spark, full_sets(rows.join(in_long, "doc_id", "left_semi"), width), "sets-of-long-lists")
    apart = materialize(spark, lists_of_those_apart(within_reach(rare_hash_lists(sets, percent)), components), "lists-of-those-apart")
    if not apart.isEmpty():
        more = materialize(spark, find_links(sets.join(likely_lists(apart, firsts, percent), "doc_id"), percent), "links")
        components = connect(spark, links.union(more))
    labelled = firsts.join(components, "doc_id", "left").select(
        "set_hash", F.coalesce("component_id", "doc_id").alias("_component"))
    joined = sketches.drop("sketch", "smallest").join(labelled, "set_hash", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_first_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest id of each component stays."""
    kept_id = free_name(docs, "kept_id")
    kept = near_duplicates(docs, doc_id, text).where("kept").select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, F.col(doc_id).eqNullSafe(F.col(kept_id)), "left_semi")
