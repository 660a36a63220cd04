"""Record cleaning, catalog typing and reconciliation on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from mendframe.operators.clean import drop_sparse_columns, keep_first
from mendframe.plans import films as FL
from mendframe.plans.sparse import sparse_fields
from mendframe.sources.tables import CATALOG_COLUMNS


def _records(spark, docs):
    rows = [(i + 1, "dumps/2026-12-01/films-000.jsonl", d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "record_no long, src_file string, doc string")


def _film(**extra):
    doc = {"url": "u", "title": "T", "imdb_link": "https://x/title/tt0000001/", "Directed by": "D"}
    doc.update(extra)
    return doc


def test_key_filter_tests_presence_not_value(spark):
    docs = [
        {"Director": None, "imdb_link": "https://x/title/tt0000001/"},
        {"imdb_link": "https://x/title/tt0000002/"},
        {"Directed by": "D"},
        {"Directed by": "D", "imdb_link": "https://x/title/tt0000003/", "No. of episodes": 10},
    ]
    kept = FL.kept_records(_records(spark, docs)).select("record_no").collect()
    assert [r[0] for r in kept] == [1]


def test_synonyms_first_present_key_wins_even_when_null(spark):
    docs = [
        _film(**{"Story by": "A", "Written by": "B", "Writer(s)": "C"}),
        _film(imdb_link="https://x/title/tt0000002/", **{"Story by": "A", "Written by": None}),
        _film(imdb_link="https://x/title/tt0000003/", **{"Writer(s)": ["C", "E"]}),
    ]
    got = {r["record_no"]: r["writers"] for r in FL.clean_wiki_records(_records(spark, docs)).collect()}
    assert got == {1: ["B"], 2: None, 3: ["C", "E"]}


def test_values_become_arrays(spark):
    docs = [_film(Starring="Solo", Language=["en", "fr"], Budget=12, Country=None)]
    row = FL.clean_wiki_records(_records(spark, docs)).first()
    assert row["starring"] == ["Solo"]
    assert row["language"] == ["en", "fr"]
    assert row["budget_raw"] == ["12"]
    assert row["country"] is None
    assert row["running_time_raw"] is None


def test_length_synonym_is_not_parsed_as_running_time(spark):
    docs = [_film(Length="90 min")]
    row = FL.wiki_films(_records(spark, docs)).first()
    assert row["running_time"] is None


def test_dedupe_keeps_first_id_truncates_and_nulls_group(spark):
    docs = [
        _film(imdb_link="https://x/title/tt1234567/", title="first"),
        _film(imdb_link="https://x/title/tt12345678/", title="second"),
        _film(imdb_link="https://x/none/", title="no id a"),
        _film(imdb_link="https://x/none/", title="no id b"),
    ]
    got = sorted((r["imdb_id"] or "", r["record_no"], r["title"]) for r in FL.clean_wiki_records(_records(spark, docs)).collect())
    assert got == [("", 3, "no id a"), ("tt1234567", 1, "first")]


def test_keep_first_ignores_partitioning(spark):
    rows = [(k % 7, n, f"v{n}") for n, k in enumerate(range(500))]
    df = spark.createDataFrame(rows, "k int, n long, v string")
    one = sorted(keep_first(df.repartition(1), ["k"], "n").collect())
    many = sorted(keep_first(df.repartition(13), ["k"], "n").collect())
    assert one == many == sorted((k, k, f"v{k}") for k in range(7))


def test_alt_titles_exact_keys_only(spark):
    docs = [_film(French="X", **{"McCune–Reischauer": "Y"}), _film(imdb_link="https://x/title/tt0000009/")]
    got = {r["record_no"]: r["alt_titles"] for r in FL.alt_titles(_records(spark, docs)).collect()}
    assert got == {1: {"French": ["X"]}, 2: None}


# Made-up broken documents: a truncated object, an array and a bare string.
@pytest.mark.parametrize("bad", ['{"Directed by": "D", "imdb_link": "x"', "[1, 2]", '"text"'])
def test_non_object_doc_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        FL.clean_wiki_records(_records(spark, [_film(), bad])).collect()


def test_duplicate_key_last_occurrence_wins(spark):
    doc = '{"Directed by": "D", "imdb_link": "https://x/title/tt0000001/", "title": "old", "title": "new"}'
    assert FL.clean_wiki_records(_records(spark, [doc])).first()["title"] == "new"


def test_sparse_rule_is_strict(spark):
    rows = [(i, "x" if i == 0 else None, "y" if i < 2 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "i int, nine_null string, eight_null string")
    assert drop_sparse_columns(df).columns == ["i", "eight_null"]


def test_sparse_field_report_counts_renamed_fields(spark):
    docs = [_film(Length="90 min"), _film(imdb_link="https://x/title/tt0000002/", **{"Running Time": None})]
    got = {r["column_name"]: (r["rows"], r["nulls"], r["kept"]) for r in sparse_fields(_records(spark, docs)).collect()}
    assert got["Running Time"] == (2, 1, True)
    assert got["Director"] == (2, 0, True)
    assert got["imdb_id"] == (2, 0, True)
    assert "Length" not in got and "Directed by" not in got


def _catalog(spark, rows):
    full = [tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CATALOG_COLUMNS))


GOOD = {"adult": "False", "budget": "0", "id": "1", "popularity": "1.5", "imdb_id": "tt0000001", "video": "False",
        "release_date": "1950-01-01", "runtime": "0.0", "revenue": "0", "title": "T"}


def test_catalog_drops_adult_and_junk_rows_without_cast_errors(spark):
    # The junk and shifted rows are made up for the test.
    rows = [GOOD, {**GOOD, "adult": "True", "budget": "junk"}, {**GOOD, "adult": " - junk text", "budget": "/x.jpg"}]
    got = FL.clean_catalog(_catalog(spark, rows)).collect()
    assert len(got) == 1 and "adult" not in got[0].asDict()
    assert got[0]["video"] is False and got[0]["budget"] == 0 and got[0]["release_date"] == dt.date(1950, 1, 1)


# Made-up bad values for each strict column.
@pytest.mark.parametrize("field,value", [("budget", "junk"), ("budget", None), ("id", "x"), ("popularity", "x"), ("release_date", "1/2/1950")])
def test_catalog_strict_value_fails_the_job(spark, field, value):
    with pytest.raises(Exception, match="bad"):
        FL.clean_catalog(_catalog(spark, [GOOD, {**GOOD, field: value}])).collect()


def test_catalog_null_id_and_popularity_stay_null(spark):
    rows = FL.clean_catalog(_catalog(spark, [{**GOOD, "id": None, "popularity": None}])).collect()
    assert [(r.id, r.popularity) for r in rows] == [(None, None)]


def test_video_flag_null_is_false(spark):
    got = FL.clean_catalog(_catalog(spark, [{**GOOD, "video": None}, {**GOOD, "video": "True"}])).collect()
    assert sorted(r["video"] for r in got) == [False, True]


def _reconciled(spark, film_docs, catalog_rows):
    return FL.reconcile_movies(_records(spark, film_docs), _catalog(spark, catalog_rows))


def test_fallbacks_and_date_conflicts(spark):
    docs = [
        _film(imdb_link="https://x/title/tt0000001/", **{"Running time": "90 min", "Budget": "$2 million", "Box office": "$5 million", "Release date": "2006"}),
        _film(imdb_link="https://x/title/tt0000002/", **{"Running time": "80 min", "Release date": "1996"}),
        _film(imdb_link="https://x/title/tt0000003/", **{"Running time": "70 min"}),
        _film(imdb_link="https://x/title/tt0000004/", **{"Running time": "60 min", "Release date": "2010"}),
    ]
    cat = [
        {**GOOD, "imdb_id": "tt0000001", "id": "1", "release_date": "1970-01-01"},
        {**GOOD, "imdb_id": "tt0000002", "id": "2", "runtime": "100.0", "release_date": "1953-01-01"},
        {**GOOD, "imdb_id": "tt0000003", "id": "3", "runtime": None, "release_date": None},
        {**GOOD, "imdb_id": "tt0000004", "id": "4", "release_date": "1953-01-01"},
        {**GOOD, "imdb_id": "tt0000003", "id": "33", "runtime": None},
    ]
    got = {r["kaggle_id"]: r for r in _reconciled(spark, docs, cat).collect()}
    assert sorted(got) == [1, 2, 3, 33]
    assert (got[1]["runtime"], got[1]["budget"], got[1]["revenue"]) == (90.0, 2e6, 5e6)
    assert got[2]["runtime"] == 100.0
    assert got[3]["runtime"] is None
    assert list(_reconciled(spark, docs, cat).columns) == list(FL.MOVIES_COLUMNS)


def test_zero_primary_with_null_fallback_is_null(spark):
    docs = [_film()]
    got = _reconciled(spark, docs, [GOOD]).first()
    assert got["budget"] is None and got["revenue"] is None and got["runtime"] is None


def test_movies_with_ratings_zero_fills_unrated(spark):
    movies = _reconciled(spark, [_film()], [GOOD])
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 0), (2, 1, 4.0, 0), (None, 1, 4.0, 0), (3, 1, None, 0), (4, 99, 0.5, 0)],
        "user_id long, movie_id long, rating double, epoch_seconds long",
    )
    row = FL.movies_with_ratings(movies, ratings).first()
    assert row["rating_4.0"] == 2 and row["rating_0.5"] == 0
    other = FL.movies_with_ratings(movies, ratings.filter(F.col("movie_id") == 99)).first()
    assert other["rating_0.5"] == 0


def test_epoch_timestamps_ignore_the_session_zone(spark):
    from mendframe.functions.casts import epoch_to_timestamp

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(0,), (1240293510,), (None,)], "s long")
        got = [r[0] for r in df.select(epoch_to_timestamp(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(2009, 4, 21, 5, 58, 30), None]


def test_strict_check_survives_column_pruning(spark):
    # A job reading only titles must still fail on a kept row with an unreadable id.
    bad = _catalog(spark, [GOOD, {**GOOD, "id": "x"}])
    with pytest.raises(Exception, match="bad id"):
        FL.clean_catalog(bad).select("title").collect()
    with pytest.raises(Exception, match="bad id"):
        FL.clean_catalog(bad).count()


@pytest.mark.parametrize("job", ["ratings_typed", "normalize_release_date", "clean_catalog", "rating_histogram"])
def test_results_do_not_depend_on_session_zone_or_ansi(spark, sf001, job):
    from mendframe.plans import jobs

    from collections import Counter

    def run():
        return Counter(tuple(r) for r in getattr(jobs, job)(spark, sf001).collect())

    baseline = run()
    keys = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = run()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert other == baseline
