"""Turn a raw document table into packed training sequences.

Stages run in order over all documents that the one before kept: toxic documents go, then
those that fail the quality rules, then all but one of each group of near-duplicates; the
rest is packed into sequences. Each stage's result is written as Parquet and read again, so
a stopped run loses no more than its current stage and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mendframe.llm import packing, quality, simhash, toxicity
from mendframe.llm.jobs import table, tokenizer_file
from mendframe.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the decision threshold."""
    return docs.where(toxicity.score_toxicity(docs, table(spark, data_dir, "labels")) < toxicity.DECISION)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.where(quality.judge_quality(docs, table(spark, data_dir, "labels")).kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces, placed in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``; results go to the shared checkpoint folder."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
