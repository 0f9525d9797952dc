"""Document fingerprints: a Merkle tree over paragraphs and sections.

A section is a line of the text.  Its paragraphs are the passages that end at a
full stop, another closing mark or a cell border.  A paragraph's node is the
hash of its characters, a section's node the hash of its paragraphs' nodes, and
the root the hash of the sections' nodes.  So equal roots mean equal texts, and
where roots differ, only sections and paragraphs with differing nodes need a
look to find the edit.

A fingerprint is written as the root, a colon, and for each section the first
eight digits of its node, a hyphen, and eight digits for each paragraph;
sections are separated by full stops.  All of it runs on SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_PARAGRAPH_END = r"(?<=[.!?|])"
#: Quantiles at which ids are cut into ranges.
_QUANTILES = 64
_DIGITS = 8


def tree(text: Column) -> Column:
    """An array of sections, each an array of its paragraphs' nodes; null counts as the empty text."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                       lambda section: F.transform(F.filter(F.split(section, _PARAGRAPH_END), lambda p: p != ""), F.md5))


def section_nodes(nodes: Column) -> Column:
    """The node of each section of a tree."""
    return F.transform(nodes, lambda section: F.md5(F.array_join(section, "")))


def fingerprint(nodes: Column) -> Column:
    """The written fingerprint of a tree."""
    sections = F.transform(nodes, lambda section: F.concat(
        F.substring(F.md5(F.array_join(section, "")), 1, _DIGITS), F.lit("-"),
        F.array_join(F.transform(section, lambda node: F.substring(node, 1, _DIGITS)), "")))
    return F.concat(F.sha2(F.array_join(section_nodes(nodes), ""), 256), F.lit(":"), F.array_join(sections, "."))


def paragraphs(written: Column) -> Column:
    """The distinct paragraph digits of a written fingerprint."""
    return F.array_distinct(F.regexp_extract_all(
        F.regexp_replace(F.substring_index(written, ":", -1), r"[0-9a-f]{8}-", ""), F.lit(r"([0-9a-f]{8})"), 1))


def likeness(one: Column, other: Column) -> Column:
    """Shared paragraphs of two ``paragraphs`` arrays over all of theirs: 1 for equal texts, 0 if none is shared."""
    shared = F.size(F.array_intersect(one, other))
    together = F.size(one) + F.size(other) - shared
    return F.when(together == 0, 1.0).otherwise(shared / F.greatest(together, F.lit(1)))


def changed_sections(one: Column, other: Column) -> Column:
    """Positions, from 0, of the sections of ``other`` whose node ``one`` doesn't have."""
    known, nodes = section_nodes(one), section_nodes(other)
    return F.filter(F.transform(nodes, lambda node, i: F.when(~F.array_contains(known, node), i)), F.isnotnull)


def id_range(docs: DataFrame, doc_id: str, bucket_rows: int) -> Column:
    """The number of the range that a document's id falls in; ranges follow each other, -1 is for missing ids.

    Ids are cut at quantiles and evenly in between, so that ids far from all
    others don't leave the rest in one range.
    """
    share = F.array(*[F.lit(i / _QUANTILES) for i in range(_QUANTILES + 1)])
    cuts, n = docs.agg(F.percentile_approx(doc_id, share, F.lit(10_000)), F.count(doc_id)).first()
    cuts = sorted(set(cuts or [0]))
    each = -(-n // (bucket_rows * max(len(cuts) - 1, 1)))
    out = F.lit(-1)
    for i, (low, high) in enumerate(zip(cuts, cuts[1:] or cuts)):
        # In doubles: ids may lie further apart than a long can count.
        part = F.floor((F.col(doc_id).cast("double") - float(low)) / (max(float(high) - float(low), 1.0) / max(each, 1)))
        inside = i * each + F.greatest(F.least(part, F.lit(each - 1)), F.lit(0))
        out = F.when(F.col(doc_id) >= low, inside).otherwise(out) if i else F.when(F.col(doc_id).isNotNull(), inside).otherwise(out)
    return out.cast("long")


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_rows: int = 1000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next document by descending id, the first's after the last.

    Ids are cut into ranges of about ``bucket_rows`` documents, and only a range
    is sorted in one task.  The last document of a range takes its next text
    from the first of the next range.  Texts are shuffled once.  Documents
    without an id come last; those that share an id follow each other by text.
    """
    bucket = id_range(docs, doc_id, bucket_rows)
    rows = docs.select(bucket.alias("bucket"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("doc_id"), "text")
    ranked = rows.select("*", F.lead("text").over(order).alias("next_text"), F.row_number().over(order).alias("_rank"))

    below = Window.orderBy(F.desc("bucket"))
    every = below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = docs.select(bucket.alias("bucket")).distinct().select(
        F.col("bucket").alias("_first_of"), F.coalesce(F.lag("bucket").over(below), F.last("bucket").over(every)).alias("bucket"))
    firsts = ranked.where("_rank = 1").select(F.col("bucket").alias("_first_of"), F.col("text").alias("_first_text"))
    following = firsts.join(ranges, "_first_of").select("bucket", "_first_text")
    return ranked.join(following, "bucket", "left").select(
        "doc_id", "text", F.coalesce("next_text", "_first_text").alias("next_text"))


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all documents and of edited copies, with how alike they are.

    In the edited copy, the second half of the text gives way to as many
    characters from the start of the next document.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and
    ``near_next``.  Null counts as the empty text; an empty table gives no rows.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = with_next_text(docs, doc_id, text).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = texts.withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring(F.col("next_text"), F.lit(1), half)))
    printed = edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(tree(F.col("text"))).alias("fingerprint"),
        fingerprint(tree(F.col("edited"))).alias("edited_fingerprint"), fingerprint(tree(F.col("next_text"))).alias("_next"))
    leaves = printed.select("*", *[paragraphs(F.col(c)).alias(f"_{i}") for i, c in enumerate(["fingerprint", "edited_fingerprint", "_next"])])
    return leaves.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(F.col("_0"), F.col("_1")).alias("near_edited"), likeness(F.col("_0"), F.col("_2")).alias("near_next"))
