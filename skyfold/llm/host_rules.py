"""Quality rules whose strictness follows the record of the document's host.

Each document is measured on its own: words, symbols, repeated lines and
repeated five-word passages.  Failures are then counted per host.  A host with
few documents says little about itself, so its failure rate is shrunk towards
the rate of all hosts with a beta prior fitted to the hosts' own rates.  The
host's verdict goes back to its documents: where a host often publishes junk, a
document with suspicious measures is dropped; elsewhere it gets the benefit of
the doubt.  Documents that pass every rule are kept wherever they come from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F, types as T

from skyfold.llm.columns import free_name, per_text, replace_columns
from skyfold.sources.tables import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Up to so many hosts, their verdicts are sent to every executor.
BROADCAST_HOSTS = 100_000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Odd multipliers that combine the hashes of consecutive words into one.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """How many words lie in a window of ``width`` words that the text has twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = (windows ^ (windows >> np.uint64(29))) * _MIX[i % len(_MIX)] + hashes[i:i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice).astype(np.int32)
    edges = np.zeros(len(words) + 1, np.int32)
    edges[:n] += found
    edges[width:width + n] -= found
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


#: Called nondeterministic, so that a filter on the verdict isn't moved below it with a second measuring of each text.
_measures = per_text(measure, **{name: T.LongType() for name in MEASURES}).asNondeterministic()


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeat an earlier or later passage."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def suspicious() -> Column:
    """Symbols make up over a tenth of the text, or there are over three repeated lines per 100 words."""
    return (10 * F.col("n_symbols") > F.col("word_chars")) | (100 * F.col("n_dup_lines") > 3 * F.col("n_words"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by a beta prior.

    The prior is fitted by moments to the hosts' observed rates, each weighted
    by its documents; sampling noise is taken out of their variance first.
    When hosts don't differ beyond noise, the prior outweighs every host.  A
    null host is a host of its own.  One row per host; the counts are summed
    before the shuffle, so a host with most of the documents costs no more.
    """
    counts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_documents"),
        F.sum((base_failed() | suspicious()).cast("long")).alias("host_failures"),
    )
    n, k = F.col("host_documents"), F.col("host_failures")
    totals = counts.agg(
        F.sum(n).alias("documents"), F.sum(k).alias("failures"), F.count("*").alias("hosts"),
        F.sum(k * k / n).alias("squares"))
    mean = F.col("failures") / F.col("documents")
    noise = mean * (1 - mean)
    between = (F.col("squares") / F.col("documents") - mean * mean) - noise * F.col("hosts") / F.col("documents")
    strength = F.when(between > noise / 10_000, noise / between - 1).otherwise(F.lit(10_000.0))
    prior = totals.select(mean.alias("prior_mean"), F.greatest(strength, F.lit(1.0)).alias("prior_strength"))
    # The prior is one row: joining it adds two numbers to each host.
    return counts.join(F.broadcast(prior)).select(
        "host", "host_documents", "host_failures",
        ((k + F.col("prior_mean") * F.col("prior_strength")) / (n + F.col("prior_strength"))).alias("host_rate"))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    strict_above: float = 0.1) -> DataFrame:
    """All documents with their measures, ``base_failed``, ``host_rate`` and ``kept``.

    ``kept`` is false for documents that fail a base rule, and for suspicious
    ones of a host whose shrunk failure rate is over ``strict_above``.  Null
    and empty texts have no words and fail; an empty table gives no rows;
    repeated rows are judged one by one; an input column with the name of a
    result column is replaced.
    """
    measures = _measures(F.col(text))
    held = replace_columns(docs, {"_measures": measures})
    measured = replace_columns(held, {name: F.col(f"_measures.{name}") for name in MEASURES}).drop("_measures")
    of_host, rate = free_name(measured, "of_host"), free_name(measured, "rate")
    rates = materialize(docs.sparkSession, host_rates(measured, host).select(
        F.col("host").alias(of_host), F.col("host_rate").alias(rate)), "host-rates")
    if rates.count() <= BROADCAST_HOSTS:  # else texts are shuffled by host
        rates = F.broadcast(rates)
    joined = measured.join(rates, F.col(host).eqNullSafe(F.col(of_host)), "left")
    return replace_columns(joined, {
        "base_failed": base_failed(),
        "host_rate": F.col(rate),
        "kept": ~base_failed() & ~(suspicious() & (F.col(rate) > strict_above)),
    }).drop(of_host, rate)
