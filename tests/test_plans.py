"""Physical-plan checks: native expressions only, partial aggregation, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mendframe.plans import films as FL
from mendframe.plans import jobs

LAZY_JOBS = [
    "clean_wiki_records", "normalize_box_office", "normalize_budget", "normalize_release_date",
    "normalize_running_time", "clean_catalog", "reconcile_movies", "movies_with_ratings", "ratings_typed",
    "alt_title_fold", "record_attributes_profile", "record_key_profile", "record_stage_counts",
    "duplicate_imdb_records", "non_string_values", "sparse_column_report", "box_office_pattern_coverage",
    "budget_residue", "running_time_residue", "catalog_domain_violations", "catalog_null_counts",
    "catalog_schema_profile", "catalog_flag_counts", "catalog_distinct_counts", "catalog_imdb_fanout",
    "compare_runtime_sources", "release_date_conflicts", "title_mismatches", "fill_source_counts",
    "movies_null_counts", "movies_distinct_counts", "language_value_counts", "rating_group_counts",
    "rating_describe", "approx_rating_describe", "rating_histogram", "ratings_schema_profile",
    "ratings_duplicate_rows", "ratings_orphan_movies", "unrated_movies", "records_head", "records_tail",
    "records_slice", "record_at_position", "records_sample",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, marker


def test_rating_aggregates_are_partial_before_the_shuffle(spark, sf001):
    for name in ("rating_group_counts", "ratings_orphan_movies", "ratings_duplicate_rows"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "partial_count" in text, name


def test_rating_distribution_shuffles_ratings_once(spark, sf001):
    ratings = jobs.ratings(spark, sf001)
    text = plan(FL.rating_distribution(ratings, FL.RATING_VALUES))
    assert len(re.findall(r"\+- Exchange \(\d+\)", text)) == 1, text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.ratings_orphan_movies(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert any(s == "struct<movie_id:bigint>" for s in schemas), schemas
    text = plan(jobs.catalog_flag_counts(spark, sf001))
    assert "ReadSchema: struct<adult:string,video:string>" in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(jobs.clean_catalog(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(adult,False\)", text)


def test_positional_access_is_top_k(spark, sf001):
    for name in ("records_head", "records_tail", "records_slice", "records_sample"):
        assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf001)), name


def test_dedupe_is_an_aggregate_with_map_side_combine(spark, sf001):
    text = plan(jobs.clean_wiki_records(spark, sf001))
    assert "Window" not in text
    assert text.count("SortAggregate") + text.count("HashAggregate") + text.count("ObjectHashAggregate") >= 2


@pytest.mark.parametrize("name", ["rating_histogram", "sparse_column_report"])
def test_constants_are_computed_once_not_as_repeated_subqueries(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "Subquery" not in text
    assert text.count("Scan parquet") <= 2


def test_histogram_of_no_values_lists_empty_bins(spark):
    from mendframe.operators.profile import equal_width_histogram

    df = spark.createDataFrame([(None,), (None,)], "x double")
    rows = equal_width_histogram(df, "x").orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(1, 11)) and all(r["rows"] == 0 for r in rows)


def test_histogram_of_one_value_widens_the_range(spark):
    from mendframe.operators.profile import equal_width_histogram

    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = {r["bin"]: r for r in equal_width_histogram(df, "x").collect()}
    assert rows[1]["lower"] == 1.5 and rows[10]["upper"] == 2.5
    assert sum(r["rows"] for r in rows.values()) == 2 and rows[6]["rows"] == 2


def test_distinct_counts_edge_values(spark):
    from mendframe.operators.profile import distinct_counts

    df = spark.createDataFrame(
        [(0.0, ["a", "b"], None), (-0.0, ["b", "a"], None), (float("nan"), ["a", "b"], None), (float("nan"), None, None)],
        "x double, arr array<string>, n string",
    )
    got = {r["column_name"]: (r["distinct_values"], r["constant"]) for r in distinct_counts(df).collect()}
    assert got == {"x": (2, False), "arr": (3, False), "n": (1, True)}
    empty = {r["column_name"]: r["distinct_values"] for r in distinct_counts(df.limit(0)).collect()}
    assert empty == {"x": 0, "arr": 0, "n": 0}


def test_hot_catalog_key_is_spread_over_salts(spark):
    import json
    from collections import Counter

    from mendframe.sources.tables import CATALOG_COLUMNS

    docs = [(i, "dumps/2026-12-01/films-000.jsonl", json.dumps({"Directed by": "D", "imdb_link": f"https://x/title/tt{i:07d}/"}))
            for i in range(200)]
    records = spark.createDataFrame(docs, "record_no long, src_file string, doc string")
    base = {"adult": "False", "budget": "0", "popularity": "1.0", "video": "False"}
    # One imdb id carries a third of the catalog rows.
    rows = [{**base, "id": str(n), "imdb_id": "tt0000007"} for n in range(1000)]
    rows += [{**base, "id": str(10000 + n), "imdb_id": f"tt{n % 200:07d}"} for n in range(2000)]
    catalog = spark.createDataFrame(
        [tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
    )
    films, cat = FL.wiki_films(records), FL.clean_catalog(catalog)
    salted = FL.matched_films(films, cat, hot_key_rows=500)
    plain = FL.matched_films(films, cat, hot_key_rows=10**9)
    assert salted.columns == plain.columns
    assert "__salt" in plan(salted) and "__salt" not in plan(plain)
    got = Counter(tuple(r) for r in salted.select("imdb_id", "record_no", "kaggle_id").collect())
    assert got == Counter(tuple(r) for r in plain.select("imdb_id", "record_no", "kaggle_id").collect())
    assert sum(n for (key, _no, _id), n in got.items() if key == "tt0000007") == 1010
    assert sum(got.values()) == 3000


def test_salted_left_and_anti_joins_keep_their_results(spark):
    from mendframe.operators.reconcile import salted_join

    many = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)], "k long, v long")
    one = spark.createDataFrame([(1, "hot"), (3, "three"), (999, "none")], "k long, name string")
    for how in ("inner", "left", "left_anti"):
        salted = salted_join(many, one, "k", how, min_rows=50, salts=8)
        plain = many.join(one, "k", how)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str), how


def test_movies_with_ratings_same_with_catalog_hot_ids(spark, sf001):
    from collections import Counter

    cat = FL.clean_catalog(jobs.catalog(spark, sf001))
    movies = FL.reconcile(FL.matched_films(FL.wiki_films(jobs.records(spark, sf001)), cat))
    ratings = jobs.ratings(spark, sf001)
    hot = FL.catalog_hot_ids(cat, min_rows=1)
    assert hot
    salted = FL.movies_with_ratings(movies, ratings, hot_ids=hot)
    plain = FL.movies_with_ratings(movies, ratings, hot_ids=[])
    assert "__salt" in plan(salted) and "__salt" not in plan(plain)

    def bag(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert bag(salted) == bag(plain)


def test_each_document_is_parsed_once(spark, sf001):
    for job in (jobs.clean_wiki_records, jobs.record_key_profile, jobs.reconcile_movies):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1, job.__name__


def test_identical_rows_of_a_hot_key_are_spread(spark):
    from mendframe.operators.reconcile import hot_keys, salted_join

    hot = spark.range(0, 1000, 1, 4).selectExpr("1L as k", "'same' as v")
    assert hot_keys(hot, "k", 100) == [1]
    joined = salted_join(hot, spark.createDataFrame([(1, "x")], "k long, w string"), "k", min_rows=100)
    assert joined.count() == 1000


def test_distribution_has_a_column_per_value_however_many(spark):
    from mendframe.plans import films

    ratings = spark.range(10_050).selectExpr("id as user_id", "1L as movie_id", "id / 2.0D as rating")
    assert len(films.observed_ratings(ratings)) == 10_050
