"""Text operators on inputs that once broke them: clashing names, far-off ids, long white space, odd paths; and whole stages."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyfold.llm import fingerprints, host_rules, mixing, near_duplicates, personal_data, warc

WORDS = [f"w{i}" for i in range(500)]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    texts = [" ".join(r.choices(WORDS, k=60)) for _ in range(20)]
    texts += [t + " more" for t in texts[:5]] + [texts[0], None, ""]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


@pytest.mark.parametrize("stage", [
    lambda d: host_rules.judge_documents(d).where("kept"), near_duplicates.keep_first_of_each, mixing.repeat_documents])
def test_stages_accept_any_column_names(docs, stage):
    named = docs
    for name in ("_rate", "rate", "of_host", "_host", "kept_id", "_kept_id", "_copies", "copies", "copy", "own_id", "own_hash", "_copy"):
        named = named.withColumn(name, F.lit("x"))
    assert ids(stage(named)) == ids(stage(docs)) != []


def test_first_of_each_group_stays(docs):
    assert ids(near_duplicates.keep_first_of_each(docs)) == [*range(20), 26, 27]


def test_contained_lists_lose_no_meeting(spark):
    r = random.Random(2)
    lists = {(n, d) for n in range(60) for d in r.sample(range(12), r.randint(1, 6))}
    left = {tuple(x) for x in near_duplicates.without_contained(spark.createDataFrame(list(lists), "list long, doc_id long")).collect()}

    def meetings(rows):
        return {(a, b) for n, a in rows for m, b in rows if n == m and a < b}

    assert left < lists and meetings(left) == meetings(lists)


def test_repeats_follow_the_mix(docs):
    copies = {r.doc_id: r["count"] for r in mixing.repeat_documents(docs).groupBy("doc_id").count().collect()}
    taken = {r.doc_id: r.taken / r.size for r in mixing.mix_sources(docs).where("size > 0").collect()}
    assert all(abs(copies.get(i, 0) - share) <= 0.5 for i, share in taken.items()) and max(copies.values()) <= 2


def test_masking_leaves_the_rest(spark):
    # Made-up addresses and numbers.
    rows = spark.createDataFrame([("mail a.b@example.org or +1 555 010 9999.",), ("no data",), (None,)], "text string")
    assert [r.text for r in personal_data.mask_personal_data(rows).collect()] == ["mail <email> or <phone>.", "no data", None]


def test_long_white_space_takes_no_time():
    began = time.process_time()
    for space in (" ", "\n", " \t"):
        personal_data.detect("a dot b" + space * 200_000 + "(at) c")
    assert time.process_time() - began < 5


def test_far_off_ids_keep_the_order(spark):
    numbers = [-9 * 10**18, *range(0, 3000, 3), 9 * 10**18]
    rows = spark.createDataFrame([(i, f"t{i}") for i in numbers], "doc_id long, text string")
    ordered = sorted(numbers, reverse=True)
    want = {i: f"t{ordered[(n + 1) % len(ordered)]}" for n, i in enumerate(ordered)}
    assert {r.doc_id: r.next_text for r in fingerprints.with_next_text(rows, bucket_rows=50).collect()} == want
    sizes = rows.groupBy(fingerprints.id_range(rows, "doc_id", 50)).count().collect()
    assert max(r["count"] for r in sizes) < 200


def test_archives_in_odd_folders(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>ä</p>"), (2, "http://b.example/", None)], "page_id long, url string, html string")
    got = warc.archive_pages(pages, f"{tmp_path}/with space+ä%20").collect()
    assert sorted((r.page_id, r.payload_bytes) for r in got) == [(1, 9), (2, 0)]
    assert warc.archive_pages(pages.limit(0), f"{tmp_path}/none").count() == 0
    assert warc.arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"


def test_pipeline_from_documents_to_ids(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "token_ids"]
    assert set(ids(out)) <= set(range(20)) and out.where(F.size("token_ids") == 0).count() == 0
