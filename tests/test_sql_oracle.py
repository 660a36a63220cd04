"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from mendframe.plans import expected_sql as SQL
from mendframe.plans import jobs

CASES = {
    "catalog_domain_violations": (jobs.catalog_domain_violations, SQL.CATALOG_DOMAIN_VIOLATIONS),
    "catalog_null_counts": (jobs.catalog_null_counts, SQL.CATALOG_NULL_COUNTS),
    "catalog_flag_counts": (jobs.catalog_flag_counts, SQL.CATALOG_FLAG_COUNTS),
    "catalog_imdb_fanout": (jobs.catalog_imdb_fanout, SQL.CATALOG_IMDB_FANOUT),
    "clean_catalog": (jobs.clean_catalog, SQL.CLEAN_CATALOG),
    "ratings_typed": (jobs.ratings_typed, SQL.RATINGS_TYPED),
    "ratings_bulk_reload": (jobs.ratings_bulk_reload, SQL.RATINGS_TABLE),
    "ratings_append_load": (jobs.ratings_append_load, SQL.RATINGS_TABLE),
    "load_audit": (jobs.load_audit, SQL.LOAD_AUDIT),
    "rating_group_counts": (jobs.rating_group_counts, SQL.RATING_GROUP_COUNTS),
    "rating_describe": (jobs.rating_describe, SQL.RATING_DESCRIBE),
    "rating_histogram": (jobs.rating_histogram, SQL.RATING_HISTOGRAM),
    "ratings_schema_profile": (jobs.ratings_schema_profile, SQL.RATINGS_SCHEMA_PROFILE),
    "ratings_duplicate_rows": (jobs.ratings_duplicate_rows, SQL.RATINGS_DUPLICATE_ROWS),
    "ratings_orphan_movies": (jobs.ratings_orphan_movies, SQL.RATINGS_ORPHAN_MOVIES),
    "record_key_profile": (jobs.record_key_profile, SQL.RECORD_KEY_PROFILE),
    "catalog_schema_profile": (jobs.catalog_schema_profile, SQL.CATALOG_SCHEMA_PROFILE),
    "catalog_distinct_counts": (jobs.catalog_distinct_counts, SQL.CATALOG_DISTINCT_COUNTS),
    "record_attributes": (jobs.record_attributes_profile, SQL.RECORD_ATTRIBUTES),
    "filter_by_keys": (jobs.kept_records, SQL.KEPT_RECORDS),
    "duplicate_imdb_records": (jobs.duplicate_imdb_records, SQL.DUPLICATE_IMDB_RECORDS),
    "non_string_values": (jobs.non_string_values, SQL.NON_STRING_VALUES),
    "records_head": (jobs.records_head, SQL.RECORDS_HEAD),
    "records_tail": (jobs.records_tail, SQL.RECORDS_TAIL),
    "records_slice": (jobs.records_slice, SQL.RECORDS_SLICE),
    "record_at_position": (jobs.record_at_position, SQL.RECORD_AT_POSITION),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("wiki_records", "film_catalog", "user_ratings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    job, sql = CASES[name]
    try:
        cols, want = _duck(folder, sql)
    except duckdb.InvalidInputException:
        # The reference fails on a bad strict catalog value; the job must fail too.
        with pytest.raises(Exception, match="bad"):
            job(spark, folder).collect()
        return
    df = job(spark, folder)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in want)
    assert got == exp, (list((got - exp).items())[:3], list((exp - got).items())[:3])
