"""Readers of raw inputs, on small files the tests write themselves."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from mendframe.operators.clean import keep_first
from mendframe.operators.records import parse_records
from mendframe.sources import tables as TB


def test_dirty_csv_keeps_corrupt_rows_as_text(spark, scratch):
    header = ",".join(TB.CATALOG_COLUMNS)
    good = ["False"] + [""] * 22 + ["3"]
    good[2], good[5] = "100", "7"
    # A made-up line broken at its quoting, so its fields shift: adult holds prose.
    broken = ['" - a broken overview line."'] + ["x"] * 23
    quoted = list(good)
    quoted[9] = '"An overview\nthat spans two lines, with ""quotes""."'
    lines = [header, ",".join(good), ",".join(broken), ",".join(quoted)]
    path = f"{scratch}/catalog.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = TB.read_dirty_csv(spark, path)
    rows = df.collect()
    assert df.columns == list(TB.CATALOG_COLUMNS)
    assert [r["adult"] for r in rows] == ["False", " - a broken overview line.", "False"]
    assert rows[0]["homepage"] is None and rows[0]["budget"] == "100"
    assert rows[2]["overview"] == 'An overview\nthat spans two lines, with "quotes".'


def test_typed_csv_reads_ratings(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("user_id,movie_id,rating,epoch_seconds,src_file\n1,2,4.5,1240293510,ratings/ratings.csv\n,3,,5,x\n")
    rows = TB.read_typed_csv(spark, path).collect()
    assert rows[0]["rating"] == 4.5 and rows[1]["user_id"] is None and rows[1]["rating"] is None


def test_typed_csv_fails_on_bad_number(spark, scratch):
    # A made-up log line with a non-numeric user.
    path = f"{scratch}/ratings.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("user_id,movie_id,rating,epoch_seconds,src_file\nabc,2,4.5,1,x\n")
    with pytest.raises(Exception):
        TB.read_typed_csv(spark, path).collect()


def test_json_lines_keep_file_order_for_dedupe(spark, scratch):
    for name, docs in (("a.jsonl", [{"k": "1", "v": "a1"}, {"k": "2", "v": "a2"}]), ("b.jsonl", [{"k": "1", "v": "b1"}])):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(json.dumps(d) for d in docs) + "\n")
    raw = TB.read_json_lines(spark, f"{scratch}/*.jsonl")
    parsed = parse_records(raw).select(
        F.variant_get(F.col("attrs")["k"], "$", "string").alias("k"),
        F.variant_get(F.col("attrs")["v"], "$", "string").alias("v"),
        F.struct("src_file", "src_pos").alias("order"),
    )
    got = {r["k"]: r["v"] for r in keep_first(parsed, ["k"], "order").collect()}
    assert got == {"1": "a1", "2": "a2"}


def test_missing_column_fails_before_any_job(spark, scratch):
    spark.createDataFrame([(1, "x")], "record_no long, doc string").write.parquet(f"{scratch}/r")
    with pytest.raises(ValueError, match="src_file"):
        TB.read_records(spark, f"{scratch}/r")


def test_json_array_file_reads_in_order_and_fails_when_truncated(spark, scratch):
    path = f"{scratch}/arrays"
    import os

    os.makedirs(path)
    with open(f"{path}/a.json", "w", encoding="utf-8") as fh:
        json.dump([{"k": "x", "n": None}, {"k": "y", "l": ["1", 2]}], fh)
    rows = TB.read_json_array(spark, path).orderBy("src_pos").collect()
    assert [r["src_pos"] for r in rows] == [0, 1]
    assert "n" in rows[0]["attrs"] and "l" in rows[1]["attrs"]
    # A made-up truncated file.
    with open(f"{path}/b.json", "w", encoding="utf-8") as fh:
        fh.write('[{"k": "x"}, {"k": ')
    with pytest.raises(Exception):
        TB.read_json_array(spark, path).collect()


def test_widen_records_and_drop_constant_columns(spark):
    from mendframe.operators.clean import drop_constant_columns
    from mendframe.operators.records import widen_records

    docs = ['{"a": "1", "B": null}', '{"a": "1", "b": [2], "c": "z"}']
    df = parse_records(spark.createDataFrame(list(enumerate(docs)), "i long, doc string")).drop("doc")
    wide = widen_records(df)
    assert wide.columns == ["i", "B", "a", "b#1", "c"]
    rows = wide.orderBy("i").collect()
    assert rows[0]["B"] is None and rows[0]["c"] is None and rows[1]["c"] is not None
    text = wide.select("i", *[F.to_json(F.col(f"`{c}`")).alias(c) for c in wide.columns[1:]])
    assert drop_constant_columns(text).columns == ["i", "b#1", "c"]
    assert drop_constant_columns(text, protect=["a"]).columns == ["i", "a", "b#1", "c"]
    assert drop_constant_columns(text.limit(0)).columns == text.columns


def test_drop_columns_fails_on_an_unknown_name(spark):
    from mendframe.operators.clean import drop_columns

    df = spark.createDataFrame([(1, 2, 3)], "a int, `b.c` int, d int")
    assert drop_columns(df, ["b.c", "d"]).columns == ["a"]
    with pytest.raises(KeyError, match="nope"):
        drop_columns(df, ["a", "nope"])


def test_csv_columns_are_found_by_header_name(spark, scratch):
    def log(name, text):
        path = f"{scratch}/{name}.csv"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        return path

    path = log("reordered", "movie_id,user_id,src_file,epoch_seconds,rating\n2,1,x,5,4.5\n3,NA,x,6,\n")
    rows = TB.read_typed_csv(spark, path).orderBy("movie_id").collect()
    assert [(r["user_id"], r["movie_id"], r["rating"]) for r in rows] == [(1, 2, 4.5), (None, 3, None)]
    path = log("exported", "userId,movieId,rating,timestamp\n1,2,4.5,1240293510\n")
    row = TB.read_typed_csv(spark, path, rename=TB.RATINGS_EXPORT_NAMES).first()
    assert (row["user_id"], row["epoch_seconds"]) == (1, 1240293510) and row["src_file"].endswith("exported.csv")
    with pytest.raises(ValueError, match="movie_id"):
        TB.read_typed_csv(spark, log("short", "user_id,rating,epoch_seconds\n1,4.5,5\n"))
