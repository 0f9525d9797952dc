"""Mix sources to target weights on a low-discrepancy schedule.

Each source gets a share of the mix by its weight, but never more than a given
multiple of its own size; what it can't take goes to the others by weight.  The
mix is a row of slots.  Slot i falls on the i-th golden-ratio point of the unit
interval, which the sources divide by their shares, so any stretch of slots
holds every source close to its share.  A source's documents are shuffled, laid
end to end and cut into blocks of equal numbers of words, and its slots take
these blocks in turn, again from the start when they run out.

Everything runs on DataFrame functions.  Running totals are computed in chunks,
so a source that holds most of the documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from skyfold.llm.columns import WORD_PATTERN, free_name
from skyfold.sources.tables import materialize

GOLDEN = 0.6180339887498949
_CHUNKS = 4096
_SLOTS_PER_CHUNK = 65_536
#: Up to so many sources, their targets are sent to every executor.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN + "+")), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: str, chunk: str, order: list, amount: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over earlier rows of the group.

    Rows are ordered by ``chunk``, then by ``order``.  Only a chunk is sorted in
    one task; across chunks, totals are enough.
    """
    totals = rows.groupBy(group, chunk).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, chunk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(offsets, [group, chunk]).withColumn("before", F.col("before") + F.col("_offset")).drop("_offset"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source (``key``, ``source_size``): its ``target`` number of words.

    Weights go round the sources in the order of ``key``.  Together the targets
    are ``share`` of all words; none exceeds ``most`` times its source's size,
    and the excess is shared again by weight.  Filling sources in the order of
    how soon they are full finds in one pass where the resharing ends.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy("key")) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    full = ranked.select("key", "source_size", weight.alias("_weight"), (most * F.col("source_size")).alias("_most"))
    by_level = Window.orderBy(F.col("_most") / F.col("_weight"), "key")
    earlier, everywhere = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = full.withColumn("_level", left / weight_left)
    # The first source that isn't full at its level sets the level for all that follow.
    open_ = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    found = levels.withColumn("_level", F.first(open_, ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return found.select("key", "source_size", F.coalesce(
        F.least("_most", F.col("_level") * F.col("_weight")), F.col("_most")).alias("target"))


def schedule(targets: DataFrame, block_words: int = 65_536, slots_per_source: int = 512) -> DataFrame:
    """The slots of the mix: ``slot``, ``key``, and which ``block`` of the source it takes.

    Blocks have ``block_words`` words, or fewer where a source would otherwise
    get under ``slots_per_source`` slots.  A source never takes a block more than
    the whole number of times that its target allows.
    """
    spark = targets.sparkSession
    size = F.least(F.lit(float(block_words)), F.greatest(F.lit(1.0), F.col("target") / slots_per_source))
    blocks = targets.where("target > 0").withColumn("blocks", F.ceil(F.col("source_size") / size))
    wanted = blocks.withColumn("_slots", F.col("target") * F.col("blocks") / F.col("source_size"))
    total = wanted.agg(F.sum("_slots")).first()[0] or 0.0
    n = int(round(total))
    upto = F.sum("_slots").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) / max(total, 1.0)
    parts = wanted.withColumn("_to", upto).withColumn("_from", F.col("_to") - F.col("_slots") / max(total, 1.0))
    # Both sides are cut into cells, so that slots find their source by an equality join.
    cells = 1024
    parts = parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("_from") * cells), F.least(F.floor(F.col("_to") * cells), F.lit(cells - 1)))))
    point = F.pmod((F.col("slot") + 0.5) * GOLDEN, F.lit(1.0))
    slots = (spark.range(n).withColumnRenamed("id", "slot").withColumn("_point", point)
             .withColumn("cell", F.floor(F.col("_point") * cells)))
    placed = slots.join(parts, "cell").where("_point >= _from and _point < _to")
    placed = placed.withColumn("_chunk", F.floor(F.col("slot") / _SLOTS_PER_CHUNK))
    ranked = running_total(placed.select("slot", "key", "blocks", "source_size", "target", "_chunk"),
                           "key", "_chunk", ["slot"], F.lit(1))
    within = F.col("before") < F.ceil(F.col("target") / F.col("source_size")) * F.col("blocks")
    return ranked.where(within).select("slot", "key", "blocks", (F.col("before") % F.col("blocks")).alias("block"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of the document's words in the mix, repeats
    counted.  The same rows and seed give the same mix.  Documents without a
    source form the last one; null and empty texts have no words and nothing is
    taken from them; repeated rows are mixed one by one; an empty table gives
    no rows.
    """
    # A prefix keeps a missing source apart from any name, and behind all of them.
    key = F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1"))
    sizes = materialize(docs.sparkSession, docs.select(
        F.col(doc_id).alias("doc_id"), key.alias("key"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.col(text)).alias("text_hash")), "mix-sizes")
    targets = materialize(docs.sparkSession, source_targets(
        sizes.groupBy("key").agg(F.sum("size").alias("source_size"))), "mix-targets")
    slots = schedule(targets)

    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    order = sizes.withColumn("_order", shuffled).withColumn("_chunk", F.pmod("_order", F.lit(_CHUNKS)))
    blocks = targets.join(slots.groupBy("key").agg(F.first("blocks").alias("blocks")), "key", "left")
    if targets.count() <= BROADCAST_SOURCES:  # else documents are shuffled by source
        blocks = F.broadcast(blocks)
    laid = running_total(order, "key", "_chunk", ["_order", "doc_id"], F.col("size")).join(blocks, "key")

    def start(block: Column) -> Column:
        """First word of a block."""
        return F.floor(block * F.col("source_size") / F.col("blocks"))

    # Which blocks a document lies in; a block's edges are rounded down, so look one further to each side.
    first = F.greatest(F.floor(F.col("before") * F.col("blocks") / F.col("source_size")) - 1, F.lit(0))
    last = F.least(F.ceil((F.col("before") + F.col("size")) * F.col("blocks") / F.col("source_size")), F.col("blocks") - 1)
    pieces = laid.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    overlap = F.least(F.col("before") + F.col("size"), start(F.col("block") + 1)) - F.greatest("before", start(F.col("block")))
    times = slots.groupBy("key", "block").agg(F.count("*").alias("_times"))
    taken = (pieces.withColumn("_words", F.greatest(overlap, F.lit(0))).where("_words > 0 or block is null")
             .join(times, ["key", "block"], "left"))
    return (taken.groupBy("key", "before", "doc_id", "text_hash", "_order", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("_words") * F.col("_times")), F.lit(0)).cast("long").alias("taken"))
            .select("doc_id", "text_hash", "size", "source_size", "target", "taken"))


def repeat_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as documents: each comes as often as the mix takes it, whole.

    A document at the edge of a block may be taken in part; it comes once more
    if over half of it is taken.  Columns are those of ``docs``.
    """
    own_id, own_hash, copies, copy = (free_name(docs, name) for name in ("own_id", "own_hash", "copies", "copy"))
    mixed = mix_sources(docs, doc_id, text, source).groupBy("doc_id", "text_hash").agg(
        F.round(F.avg("taken") / F.greatest(F.avg("size"), F.lit(1.0))).cast("int").alias(copies)).select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash), copies)
    same = F.col(doc_id).eqNullSafe(F.col(own_id)) & (F.xxhash64(F.col(text)) == F.col(own_hash))
    repeated = docs.join(mixed, same).where(F.col(copies) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
