"""Text operators against brute force, exact round trips and held-out texts, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.llm import (
    byte_bpe, fingerprints, hidden_markov, host_rules, mixing, near_duplicates, passage_dedup, personal_data, suffix_dedup, warc)
from skyfold.llm import repeated_windows as repeats
from skyfold.llm.queries import vocabulary_path
from skyfold.llm.shingles import word_hashes
from skyfold.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_docs(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, None, source(i), len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random words with copied passages, copies with edits, and odd rows."""
    r = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    out = [" ".join(r.choices(words, k=r.randint(1, 300))) for _ in range(40)]
    passage = " ".join(r.choices(words, k=90))
    for i in range(0, 12, 2):
        out[i] += "\n" + passage + " " + out[i + 1][:300]
    for i in range(10):
        own = out[3].split()
        own[r.randrange(len(own))] = "edited"
        out.append(" ".join(own))
    return [*out, out[3], out[3], None, "", " \n ", "one", "one", "a a " * 3000, "a a " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return make_docs(spark, texts)


def words_of(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def test_operators_accept_empty_tables_and_clashing_columns(spark, docs):
    none = docs.limit(0)
    ranks = {bytes([b]): b for b in range(256)}
    for run in (fingerprints.compare_with_edits, mixing.mix_sources, host_rules.judge_documents, near_duplicates.near_duplicates,
                personal_data.find_personal_data, passage_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings,
                hidden_markov.score_documents, lambda d: byte_bpe.round_trip(d, ranks)):
        assert run(none).count() == 0
    clash = docs.withColumn("kept", F.lit("x")).withColumn("N_Words", F.lit("x")).withColumn("spans", F.lit(1))
    judged = host_rules.judge_documents(clash)
    assert judged.where("kept").count() == host_rules.judge_documents(docs).where("kept").count() > 0
    assert dict(personal_data.find_personal_data(clash).dtypes)["spans"] == "string"


def test_fingerprints_follow_the_next_text(spark, docs, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (own == edited)
    prints = {}
    for i, text in enumerate(texts):
        prints.setdefault(text or "", set()).add(got[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values()) and len(set().union(*prints.values())) == len(prints)


def test_next_text_across_many_ranges(spark, docs, texts):
    got = fingerprints.with_next_text(docs, bucket_rows=3).collect()
    assert {r.doc_id: r.next_text for r in got} == {i: texts[i - 1] or "" for i in range(len(texts))}


def test_changed_sections_are_located(spark):
    row = spark.createDataFrame([("a.\nb. c.\nd.", "a.\nb. x.\nd.")], "one string, other string")
    changed = fingerprints.changed_sections(fingerprints.tree(F.col("one")), fingerprints.tree(F.col("other")))
    assert row.select(changed).first()[0] == [1]


@pytest.mark.parametrize("gathered", [1, 500])
def test_repeated_strings_by_brute_force(spark, docs, texts, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "_GATHERED", gathered)
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for b in raw:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    for r in suffix_dedup.remove_repeated_strings(docs).collect():
        b = raw[r.doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(b), sum(gone), len(re.findall(b"\1+", gone)), kept)


def check_passages(spark, texts):
    first = {}
    for i, text in enumerate(texts):
        w = words_of(text)
        for s in range(len(w) - 49):
            first.setdefault(tuple(w[s:s + 50]), i)
    for r in passage_dedup.remove_repeated_passages(make_docs(spark, texts)).collect():
        w = words_of(texts[r.doc_id])
        gone = set()
        for s in range(len(w) - 49):
            if first[tuple(w[s:s + 50])] < r.doc_id:
                gone.update(range(s, s + 50))
        assert (r.n_words, r.kept_text) == (len(w), " ".join(x for i, x in enumerate(w) if i not in gone))


@pytest.mark.parametrize("gathered", [1, 500])
def test_repeated_passages_by_brute_force(spark, texts, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "_GATHERED", gathered)
    check_passages(spark, texts)


@pytest.mark.parametrize("gathered", [1, 500])
def test_passages_repeated_within_their_first_document(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "_GATHERED", gathered)
    block = [f"w{i}" for i in range(200)]
    twice = [*block, *(f"between{i}" for i in range(70)), *block]
    check_passages(spark, [" ".join(words) for words in (block[70:130], twice, ["other", *block])])


def test_no_task_gathers_a_passage_of_many_documents(spark):
    """One passage in ever new surroundings, twice in the first text, must not meet in one comparison."""
    passage = [f"w{i}" for i in range(30)]
    texts = [[*(f"a{i}.{k}" for k in range(12)), *passage, *(f"b{i}.{k}" for k in range(12))] for i in range(600)]
    texts[0] += texts[0]
    rows = make_docs(spark, map(" ".join, texts)).withColumn("key", F.col("doc_id"))

    def compare(group):
        assert len(group) <= 500
        return passage_dedup.compare_by_automaton(10, group)

    def hashes(text):
        return word_hashes(text.encode().split())

    def units(text):
        return (hashes(text) >> np.uint64(32)).astype(np.uint32)

    found = repeats.repeated_windows(rows, 10, 4, hashes, units, compare, earlier_only=True)
    windows = {r.key: r.windows for r in found.collect()}
    for i, text in enumerate(texts):
        gone = [w for w, hit in zip(text, repeats.covered(windows.get(i), 10, len(text))) if hit]
        assert gone == (passage if i else [])


def test_suffix_automaton_matches_by_brute_force():
    r = random.Random(2)
    for _ in range(200):
        known = [[r.randint(0, 2) for _ in range(r.randint(0, 12))] for _ in range(3)]
        query = [r.randint(0, 2) for _ in range(12)]
        automaton = passage_dedup.SuffixAutomaton()
        for text in known:
            automaton.add(text)
        runs = {tuple(t[i:j]) for t in known for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
        longest = [max(n for n in range(e + 1) if tuple(query[e - n:e]) in runs) for e in range(1, len(query) + 1)]
        assert list(automaton.longest_matches(query)) == longest


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_by_brute_force(spark, docs, texts, width, percent):
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=width, percent=percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_runs_of_a_very_long_text_stay_apart():
    assert len(near_duplicates.text_set(" ".join(map(str, range(300_000))), 5)) == 299_996


def test_long_lists_lose_no_link(spark, monkeypatch):
    """Texts that are linked with their neighbours only, in lists far longer than a block."""
    monkeypatch.setattr(near_duplicates, "_BLOCK", 4)
    words = [f"w{i}" for i in range(1000)]
    chains = [words[start + shift:start + shift + 100] for start in (0, 500) for shift in range(0, 240, 6)]
    rest = [["w700", *random.Random(i).choices(words, k=60), *words[100:130]] for i in range(40)]  # share one passage
    docs = make_docs(spark, [" ".join(w) for w in chains + rest])
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, width=3, percent=85).collect()}
    assert [got[i] for i in range(80)] == [0] * 40 + [40] * 40
    assert all(got[i] == i for i in range(80, 120))


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    r = random.Random(3)
    tongues = [[f"{c}{i}" for i in range(30)] for c in "abc"]  # three made-up languages
    docs = make_docs(spark, [" ".join(r.choices(r.choice(tongues), k=40)) for _ in range(300)] + [None, ""])
    rows = hidden_markov.score_documents(docs, states=3, symbols=60, known=80).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 302 and 10 < len(held) < 60
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 10 * len(held)


def test_forward_recursion_sums_over_all_paths():
    import itertools

    import numpy as np

    r = np.random.default_rng(1)
    norm = lambda a, axis: a / a.sum(axis, keepdims=True)
    m = hidden_markov.Model(norm(r.random(2), 0), norm(r.random((2, 2)), 1), np.ones(2) / 2, norm(r.random((3, 2)), 0))
    texts = [np.array([0, 2, 1, 1], np.uint16), np.array([1], np.uint16)]
    for text, got in zip(texts, hidden_markov.log_likelihoods(m, texts)):
        paths = itertools.product(range(2), repeat=len(text))
        total = sum(m.first[p[0]] * np.prod([m.after[a, b] for a, b in zip(p, p[1:])]) * np.prod(m.symbol[text, p]) for p in map(list, paths))
        assert abs(10 ** got - total) < 1e-12


def test_mix_meets_targets(spark):
    r = random.Random(4)
    docs = make_docs(spark, ["w " * r.randint(0, 60) for _ in range(3000)] + [None], lambda i: None if i % 50 == 0 else f"s{min(i % 9, 4)}")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 3001 and all(0 <= r.taken <= 2 * r.size for r in rows)
    sources = {}
    for row in rows:
        sources.setdefault((row.source_size, row.target), []).append(row.taken)
    assert abs(sum(t for _, t in sources) - 1.5 * sum(s for s, _ in sources)) < 1
    assert all(target <= 2 * size and abs(sum(taken) - target) < 0.03 * target + 60 for (size, target), taken in sources.items())
    assert sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_encoding_equals_the_reference_library(spark, docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(spark, vocabulary_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    theirs = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, "it's  \x1c\x85 x\n\n y", "½٣ 中文 😀<unk>"]
    got = {r.doc_id: r.token_ids for r in byte_bpe.encode_texts(make_docs(spark, odd), ranks).collect()}
    assert [got[i] for i in range(len(odd))] == [theirs.encode_ordinary(t or "") for t in odd]
    same = byte_bpe.round_trip(docs, ranks).where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256))
    assert same.count() == len(texts)


def test_encoding_merges_a_repeated_word_once(spark, monkeypatch):
    codec = byte_bpe.ByteBpe(byte_bpe.serialise_model(byte_bpe.read_ranks(spark, vocabulary_path())))
    learned, learn = [], codec._learn
    monkeypatch.setattr(codec, "_learn", lambda parts: (learned.extend(parts), learn(parts)))
    monkeypatch.setattr(byte_bpe, "_REMEMBERED", 8)
    texts = [[f" often{'xyz'[i % 3]}q rare{i}", " oftenxq oftenyq oftenzq 😀"] for i in range(40)]
    ids = [codec.encode(some) for some in texts]
    assert [codec.decode(of).to_pylist() for of in ids] == [[text.encode() for text in some] for some in texts]
    assert [learned.count(f" often{c}q") for c in "xyz"] == [1, 1, 1]


def test_archives_round_trip_in_small_ranges(spark):
    pages = spark.createDataFrame(
        [(1, "http://a/ b\n", "x" * 1500), (2, None, "x" * 1500), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
         (None, "u", "x" * 1500), (6, "u", "".join(map(chr, range(32, 4000))))], "page_id long, url string, html string")
    path = new_run_dir(spark, "test-archives")
    warc.write_archives(pages.coalesce(1), path)
    whole = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    parts = warc.read_archives(spark, path, range_bytes=97).collect()
    assert len(parts) == 7 and {r.page_id: r for r in parts} == whole
    assert {i: r.refers_to for i, r in whole.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2, 6: None}
    assert whole[1].payload_digest == hashlib.sha1(b"x" * 1500).hexdigest() and whole[1].payload_bytes == 1500
    assert bytes(whole[6].payload).decode() == "".join(map(chr, range(32, 4000)))


def test_repeated_words_by_brute_force():
    r = random.Random(6)
    for _ in range(300):
        words = [b"%d" % r.randint(0, 3) for _ in range(r.randint(0, 25))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert host_rules.repeated_words(words) == len(hit)


def test_suspicious_documents_depend_on_their_host(spark):
    clean, noisy = " ".join(f"word{i}" for i in range(20)), " ".join(f"w{i}$$$" for i in range(20))
    rows = [(clean, "good")] * 200 + [(noisy, "good")] + [(noisy, "bad")] * 50 + [(clean, "bad"), (None, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    kept = {(r.source, r.text): r.kept for r in host_rules.judge_documents(docs).collect()}
    assert kept == {("good", clean): True, ("good", noisy): True, ("bad", noisy): False, ("bad", clean): True, (None, None): False}


@pytest.mark.parametrize("text,spans", [
    # Made-up addresses and numbers.
    ("to a.b@c-d.example, 1.2.3.4 and 1.2.3.400", "email:3:18,ip:20:27"),
    ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", "card:5:24"),
    ("card 4111 1111 1111 1111.", "card:5:24"),
    ("call +1 (555) 010-9999 now", "phone:5:22"),
    ("joe (at) mail [dot] example", "email:0:27"),
    ("ring plus one five five five zero one zero nine nine nine nine", "phone:5:62"),
    ("pay 4111 1111 1111 one one one one now", "card:4:34"),
    ("pay four 111 1111 1111 1111 now", "card:4:27"),
    ("call +1 (555) 010-nine nine nine nine now", "phone:5:37"),
    ("host one nine two dot one six eight dot one dot one is up", "ip:5:51"),
    ("host 192.168.one.1 is up", "ip:5:18"),
    ("in 2019, 2020 and 2021 one of 12 dot points", ""),
    ("jоe@mаil.example", "email:0:16"),
    ("we met at noon and look at example.com", ""),
])
def test_spans_lie_in_the_original(text, spans):
    assert personal_data.detect(text)[-1] == spans


def test_long_runs_stay_linear():
    for text in ("1" * 200_000 + ".", "a" * 200_000, "x@" * 50_000, "0." * 50_000):
        personal_data.detect(text)


def test_alike_sets_meet_within_reach(spark):
    """Copies of one set with changes of their own: every alike pair meets, also at exactly the threshold."""
    r = np.random.default_rng(5)
    whole = r.integers(0, 2**63, 60, dtype=np.uint64)
    sets = []
    for n in range(120):
        kept = whole[r.permutation(60)[:60 - r.integers(0, 12)]]
        sets.append(np.unique(np.concatenate([kept, r.integers(0, 2**63, r.integers(0, 12), dtype=np.uint64)])))
    rows = spark.createDataFrame([(n, bytearray(own.tobytes())) for n, own in enumerate(sets)], "doc_id long, set binary")
    lists = near_duplicates.rare_hash_lists(rows, 80)
    parts = near_duplicates.within_reach(lists).groupBy("list").agg(F.collect_set("doc_id").alias("ids")).collect()
    met = {(a, b) for part in parts for a in part.ids for b in part.ids if a < b}
    alike = set()
    for a in range(120):
        for b in range(a + 1, 120):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                alike.add((a, b))
    assert alike and alike <= met
    assert len(met) < 120 * 119 // 2


def test_merged_runs_are_in_order_and_know_their_shared_prefixes():
    random = np.random.default_rng(3)
    for _ in range(300):
        width, letters = int(random.integers(1, 30)), int(random.integers(1, 4))
        passage = random.integers(97, 97 + letters, 2 * width, np.uint8)
        texts = []
        for _ in range(random.integers(1, 9)):  # stretches of one passage, some with a changed byte
            text = passage[random.integers(0, width + 1):].copy()
            text[random.integers(0, len(text))] = 97
            texts.append(text)
        runs = [suffix_dedup.read_run(width, suffix_dedup.front_coded_run(width, text)) for text in texts]
        merged = list(suffix_dedup.merge_runs(width, runs))
        suffixes = [texts[at].tobytes()[i:i + width] for at, i, _ in merged]
        assert suffixes == sorted(t.tobytes()[i:i + width] for t in texts for i in range(len(t) - width + 1))
        assert len({(at, i) for at, i, _ in merged}) == len(merged)
        for one, other, (_, _, shared) in zip(suffixes, suffixes[1:], merged[1:]):
            assert one[:shared] == other[:shared] and one[shared:shared + 1] != other[shared:shared + 1] or shared == width and one == other


def test_a_filter_on_the_verdict_measures_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a b c", "host")], "doc_id long, text string, source string")
    kept = host_rules.judge_documents(docs).where("kept").select(*docs.columns)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
