"""Token counts, lexical search and periodic runs against plain versions of the same, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.llm import lexical_search, periodic_runs, token_counts
from skyfold.llm.queries import TOKENIZER
from skyfold.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, score string, n_tokens string, runs string"
ODD = [None, "", " ", " \n\t ", "a", "one  two   three \n four", "<|endoftext|>", "x  <|endoftext|> y<|endoftext|>", "don't 'S it''s",
       "tab\x1cbetween\x85lines  wide　", "՘࢏ x  ", "!" * 3000, "ab " * 5000, "漢字 и ещё 12½ ٣"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def random_texts(seed, n):
    r = random.Random(seed)
    words = ["the", "of", "Zebra", "naïve", "x1", "foo-bar", "мир", "it's", "end.\n", "\n\n", " ", "  ", " ", "(a)", "…"] + [
        f"w{i}" for i in range(60)]
    return [r.choice((" ", "", " ")).join(r.choices(words, k=r.randint(0, 120))) for _ in range(n)]


def test_token_counts_are_those_of_the_library(spark, model, monkeypatch):
    monkeypatch.setattr(token_counts, "_PIECE", 50)
    texts = [*ODD, *random_texts(1, 60)]
    library = Tokenizer.from_str(model)
    got = token_counts.count_tokens(frame(spark, texts), model, limit=20).collect()
    assert len(got) == len(texts)
    for r in got:
        own = texts[r.doc_id] or ""
        n = len(library.encode(own, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(own.encode()), n, n > 20), own
    # Cut into pieces in this process as well, where the small piece applies.
    counter = token_counts.TokenCounter(model, {})
    for own in filter(None, texts):
        assert counter.count(own) == counter.count(own) == len(library.encode(own, add_special_tokens=False))
    assert token_counts.count_tokens(frame(spark, texts).limit(0), model).count() == 0


def ranking(texts, items, k=10):
    """Scores of all documents for all items."""
    def terms(text):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(own) for i, t in enumerate(texts) if (own := terms(t))}
    df = Counter(t for c in counts.values() for t in c)
    n_docs, n_all = len(counts), sum(sum(c.values()) for c in counts.values())
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // n_all
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(terms(text)) if t in c), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("characters", [200, 1 << 20])
def test_search_ranks_like_scoring_everything(spark, monkeypatch, characters):
    monkeypatch.setattr(lexical_search, "_ITEM_CHARACTERS", characters)
    texts = [*ODD, *random_texts(2, 150)]
    texts += texts[20:40] + [texts[20]] * 15
    items = [(1, texts[20]), (2, "w1 w2 W3 zebra"), (3, None), (4, "..."), (5, "nowhere"), (None, "w7 мир"), (6, "the of the"), (1, texts[20])]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search_documents(frame(spark, texts).repartition(3), asked).collect()
    want = ranking(texts, items)
    assert len(got) == len(want) and {(r.item_id, r["rank"], r.doc_id, r.score) for r in got} == want
    assert lexical_search.search_documents(frame(spark, texts).limit(0), asked).count() == 0
    assert lexical_search.search_documents(frame(spark, texts), asked.limit(0)).count() == 0


def test_search_in_small_blocks_finds_the_same(monkeypatch):
    """Blocks and mask groups of a few documents, so that bounds set in one are used in the next."""
    monkeypatch.setattr(lexical_search, "_MASKS_AT_ONCE", 2)
    r = np.random.default_rng(4)
    n_docs, n_terms = 300, 40
    points = r.integers(0, 50, (n_docs, n_terms)) * (r.random((n_docs, n_terms)) < 0.2)
    for item in (np.arange(12), np.array([3]), np.arange(40)):
        best = np.zeros((0, 2), np.int64)
        for start in range(0, n_docs, 37):
            part = points[start:start + 37]
            owner, terms = np.nonzero(part)
            block = lexical_search.Block.of(np.arange(start, start + len(part)), np.bincount(owner, minlength=len(part)), terms, part[owner, terms], n_terms)
            best = lexical_search.search_block(block, item, best, 10)
        want = sorted((-s, i) for i, s in enumerate(points[:, item].sum(1)) if s)[:10]
        assert [(-s, i) for s, i in best.tolist()] == want


def plain_runs(words, least_length, least_times):
    """Runs by comparing the text with itself at every distance."""
    out = []
    for q in range(1, len(words) // least_times + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                run = words[start:i + q]
                if len(run) >= max(least_length, least_times * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                    out.append((start, len(run), q))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def periodic_texts(seed, n):
    r = random.Random(seed)
    out = []
    for _ in range(n):
        few = [b"w%d" % i for i in range(r.choice((1, 2, 3, 40)))]
        period = r.choices(few, k=r.randint(1, 6))
        out.append(r.choices(few, k=r.randint(0, 40)) + (period * 9)[:r.randint(0, 40)] + r.choices(few, k=r.randint(0, 5)))
    return out


@pytest.mark.parametrize("least_length, least_times", [(6, 4), (2, 2), (5, 3)])
def test_runs_by_brute_force(least_length, least_times):
    texts = periodic_texts(least_length, 200)
    for i in range(0, 200, 8):
        got = periodic_runs.find_runs([word_hashes(t) for t in texts[i:i + 8]], least_length, least_times)
        assert [got.get(j, []) for j in range(8)] == [plain_runs(t, least_length, least_times) for t in texts[i:i + 8]]


def test_runs_of_documents_and_collapsed_texts(spark):
    texts = [*ODD, *[b" ".join(t).decode() for t in periodic_texts(9, 40)], "a b " * 3 + "a b c", "x " + "go on " * 50000]
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        runs = plain_runs(words, 6, 4) if len(words) < 5000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[i].n_words == len(words) and [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(1, 100000, 2)] and got[len(texts) - 1].collapsed == "x go on"
    assert periodic_runs.periodic_runs(frame(spark, texts).where(F.lit(False))).count() == 0
