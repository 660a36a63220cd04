"""The corpus pipeline on small tables made up here: what each stage drops, keeps and returns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Extra columns whose names the operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, quality string, `dotted.name` int, print long, length int"
WORDS = [f"w{i}" for i in range(300)]
# Made-up insults.
INSULTS = ["zorg", "blat"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random.seed(8)
    plain = [" ".join(random.choices(WORDS, k=90)) for _ in range(600)]
    texts = {i: text + (" " + " ".join(INSULTS) if i % 4 == 0 else "") for i, text in enumerate(plain)}
    texts |= {1000: texts[1], 1001: texts[1], 2000: None, 2001: "", 2002: "x y z " * 60, 2003: "short"}
    rows = [(i, text, None, "own", i % 7, i, 5) for i, text in texts.items()]
    # A repeated row and rows without an id.
    rows += [rows[2], (None, plain[3] + " more", None, None, None, None, None), (None, None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id < 600").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).distinct()
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_drop_what_they_name_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {i for i in range(600) if i % 4}

    after = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert after.schema == docs.schema
    kept = {r.doc_id for r in after.select("doc_id").collect()}
    assert len(kept & clean) > 0.98 * len(clean) and len(kept & set(range(0, 600, 4))) < 8

    after = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert after.schema == docs.schema
    kept = {r.doc_id for r in after.select("doc_id").collect()}
    assert clean <= kept and not kept & {2000, 2001, 2002, 2003}

    after = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert after.columns == docs.columns
    kept = [r.doc_id for r in after.select("doc_id").collect()]
    assert {1, 2} <= set(kept) and not set(kept) & {1000, 1001, 2001}
    assert kept.count(2) == 1 and kept.count(None) == 2


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert len(ids) > 430 and not ids & {1000, 1001, 2000, 2001, 2002, 2003}


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
