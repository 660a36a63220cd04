"""Runnable corpus jobs: each reads its table under a data folder and returns its full result.

The folder holds Parquet tables: ``documents`` (``doc_id``, ``text``, ...), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ...) and ``embeddings``
(``vec_id``, ``embedding``). Tokenizer files are found in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless ``tokenizers`` names another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendframe.llm import byte_bpe, licenses, lm_score, packing, quality, rank_bpe, simhash, token_counts, toxicity, url_filter, vector_search

# Host and path rules of the URL filter: what they cover and the verdict.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and template spans of every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the host and path rules allow or block every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of the corpus."""
    return lm_score.score_documents(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document, and whether the quality filter keeps it."""
    docs = table(spark, data_dir, "documents")
    verdict = quality.judge_quality(docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", verdict.alias("quality")).select("doc_id", "quality.*")


def byte_bpe_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return byte_bpe.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def bpe_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, for a JSON vocabulary."""
    return rank_bpe.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    scored = docs.select("doc_id", toxicity.score_toxicity(docs, table(spark, data_dir, "labels")).alias("score"))
    return scored.select(
        "doc_id", toxicity.is_held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = vector_search.whole_vectors(table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))
