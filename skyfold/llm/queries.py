"""Jobs that apply the text operators to the tables of a folder: ``run_<name>(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.llm import (
    byte_bpe, fingerprints, hidden_markov, host_rules, lexical_search, mixing, near_duplicates, passage_dedup, personal_data,
    suffix_dedup, token_counts, warc)
from skyfold.llm.columns import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual vocabulary in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, base_dir, "documents"))


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).drop("text_hash")


def run_encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and hashes of ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path())
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, ranks).drop("text")


def run_judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures, and whether each document is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return host_rules.judge_documents(docs).drop("text")


def run_find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    return found.withColumn("base_sha256", F.sha2("plain_spans", 256)).drop("text", "plain_spans")


def run_score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of each document under word frequencies and under the hidden Markov model."""
    return hidden_markov.score_documents(read_table(spark, base_dir, "documents"))


def run_archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written as web archives and read back."""
    records = warc.archive_pages(read_table(spark, base_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked by at least 85 % shared runs of three words."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=85)


def run_remove_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur elsewhere."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, base_dir, "documents")).drop("kept")


def run_remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without passages of 50 words that an earlier one has."""
    return passage_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents")).drop("kept_text")


def run_count_tokens(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a context of 512 tokens."""
    model = token_counts.read_tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, model).drop("text")


def run_search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
