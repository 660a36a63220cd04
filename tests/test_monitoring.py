"""Input checks, title matching, pruning, forecasts and compaction on small rows made up here."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from mendframe.plans import insights
from mendframe.plans.sparse import pruned_records
from mendframe.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA, read_record_array
from mendframe.streaming import ratings as RT

RECORDS = "record_no long, src_file string, doc string"


def catalog_rows(spark, *rows):
    """Catalog rows that convert, with the given values in place."""
    good = {"adult": "False", "budget": "1", "id": "1", "popularity": "1.5", "release_date": "1994-05-01"}
    return spark.createDataFrame([tuple({**good, **row}.get(c) for c in CATALOG_COLUMNS) for row in rows], CATALOG_SCHEMA)


def record_rows(spark, *docs, day="2026-01-01"):
    return spark.createDataFrame([(i, f"dumps/{day}/a", d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)], RECORDS)


def test_pruned_records_drop_sparse_fields(spark):
    docs = [{"Directed by": ["a", "b"], "imdb_link": f"tt{i:07}", "rare" if i == 0 else "often": 5, "none": None, "Japanese": "t"} for i in range(10)]
    rows = {r.record_no: r for r in pruned_records(record_rows(spark, *docs)).collect()}
    assert rows[0].fields == {"Director": ["a", "b"], "imdb_link": ["tt0000000"]}
    assert rows[1].fields == {"Director": ["a", "b"], "imdb_link": ["tt0000001"], "often": ["5"]}
    assert rows[1].alt_titles == {"Japanese": ["t"]}


MOVIES = "kaggle_id long, imdb_id string, title string, budget double, revenue double, runtime double, release_date date, popularity double, genres string, original_language string, director array<string>"


def test_genre_year_performance(spark):
    genres = """[{'id': 1, 'name': "Children's"}, {'id': 2, 'name': 'War'}, {'name': 'War'}]"""
    row = (1, "a", "t", 2.0, 6.0, 90.0, date(2000, 1, 1), 1.0, genres, "en", ["d"])
    movies = spark.createDataFrame([row, row, (2, "b", "t", 0.0, 6.0, None, None, 1.0, "broken [", None, None)], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0), (2, 1, 1.0), (None, 1, 5.0)], "user_id long, movie_id long, rating double")
    found = {r.genre: tuple(r)[1:] for r in insights.genre_year_performance(movies, ratings).collect()}
    assert found == {"Children's": (2000, 1, 1, 2.0, 6.0, 3.0, 3, 3.0), "War": (2000, 1, 1, 2.0, 6.0, 3.0, 3, 3.0), None: (None, 1, 0, None, None, None, 0, None)}


def test_popularity_is_learnt_from_earlier_movies(spark):
    def row(i, day):
        named = [n for n, k in (("Drama", 3), ("War", 2), ("Crime", 5)) if i % k == 0]
        return (i, f"i{i}", "t", float(i % 7) * 1e6, 1.0, 90.0 + i % 50, day, 10.0 if i % 3 == 0 else 1.0, str([{"name": n} for n in named]), "en", [f"d{i % 90}"])

    movies = spark.createDataFrame([row(i, date(2010, 1, 1)) for i in range(1200)] + [row(i, date(2021, 1, 1)) for i in range(100)], MOVIES)
    found = insights.predict_popularity(movies).collect()
    assert len(found) == 100
    assert sum((r.predicted_popularity - (10.0 if r.kaggle_id % 3 == 0 else 1.0)) ** 2 for r in found) / 100 < 2
    assert insights.predict_popularity(movies.where("release_date > '2020-01-01'")).agg(F.max("predicted_popularity")).first()[0] == 0


def test_record_array_over_several_lines(spark, scratch):
    with open(f"{scratch}/records.json", "w") as file:
        file.write('[\n{"a": 95.0},\n{"b": ["x",\n null]}\n]\n')
    rows = read_record_array(spark, f"{scratch}/records.json").collect()
    assert [(r.record_no, json.loads(r.doc)) for r in rows] == [(0, {"a": 95.0}), (1, {"b": ["x", None]})]


@pytest.mark.parametrize("marks", [("[\n", "", "\n,", "\n]"), ("[", ",", "\n", "]\n")])
def test_record_array_is_read_in_splits_and_over_files(spark, scratch, marks):
    start, after, before, end = marks
    docs = [json.dumps({"n": i, "t": "],[ \"end\"" * (i % 40)}) for i in range(3000)]
    text = start + (after + before).join(docs) + end
    cut = text.index("\n", len(text) // 3) + 1
    for name, part in (("b", text[cut:]), ("a", text[:cut])):
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write(part)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = read_record_array(spark, scratch)
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len({r.task for r in rows}) > 4
    assert sorted((r.record_no, json.loads(r.doc)["n"]) for r in rows) == [(i, i) for i in range(3000)]


# Made-up damaged arrays: a comma missing, no end.
@pytest.mark.parametrize("text", ['[\n{"a": 1}\n{"a": 2}\n]', '[\n{"a": 1},\n{"a": 2}\n'])
def test_damaged_record_array_fails(spark, scratch, text):
    with open(f"{scratch}/records.json", "w") as file:
        file.write(text)
    with pytest.raises(Exception, match="(?i)malformed|not a JSON array"):
        read_record_array(spark, scratch).collect()


def test_compaction_keeps_newest_counts_and_survives_a_stop(spark, scratch):
    folder = f"{scratch}/counts"

    def write(batch, *rows):
        changed = spark.createDataFrame(rows, "movie_id long, rating double, ratings long").withColumn("batch_id", F.lit(batch).cast("bigint"))
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(RT.counts_version(spark, folder))

    def counts():
        return {tuple(r) for r in RT.read_rating_counts(spark, RT.counts_version(spark, folder)).collect()}

    write(0, (1, 5.0, 1), (2, 3.0, 0))
    write(1, (1, 5.0, 4))
    # A version that a stopped compaction left without its completion mark.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/v000001")
    assert counts() == {(1, 5.0, 4), (2, 3.0, 0)}
    assert RT.compact_rating_counts(spark, folder) == f"{folder}/v000002" == RT.counts_version(spark, folder)
    assert spark.read.parquet(f"{folder}/v000002").count() == 2 and counts() == {(1, 5.0, 4), (2, 3.0, 0)}
    write(1, (1, 5.0, 4))
    write(2, (1, 5.0, 6))
    RT.compact_rating_counts(spark, folder)
    assert counts() == {(1, 5.0, 6), (2, 3.0, 0)}


@pytest.mark.parametrize("text", [None, "", "[]", "{'name': 'x'}", "[1]"])
def test_unreadable_genres_have_no_names(text):
    assert insights.literal_names(text) is None
