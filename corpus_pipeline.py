"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes what the stage before it kept, written as Parquet in between,
so a lost executor or a restarted job repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.llm import byte_bpe, host_rules, mixing, near_duplicates, personal_data
from skyfold.llm.columns import read_table
from skyfold.llm.queries import vocabulary_path
from skyfold.sources.tables import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, as strictly as their host deserves."""
    return host_rules.judge_documents(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_duplicates.keep_first_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mixing.repeat_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of each text, ready for training."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(spark, vocabulary_path()))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
