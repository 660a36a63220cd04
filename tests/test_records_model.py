"""Whole-table checks of record cleaning and the free-text parsers against the Python model."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

import film_model as M
from mendframe.plans import jobs


def _rows(folder: str):
    table = pq.read_table(f"{folder}/wiki_records.parquet").to_pylist()
    return [(r["record_no"], r["src_file"], r["doc"]) for r in table]


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_records_match_model(spark, folder):
    expected = M.clean_records(_rows(folder))
    got = {r["record_no"]: r.asDict() for r in jobs.clean_wiki_records(spark, folder).collect()}
    assert set(got) == set(expected)
    for record_no, rec in expected.items():
        for name, value in rec.items():
            assert got[record_no][name] == value, (record_no, name, got[record_no][name], value)


@pytest.mark.parametrize(
    "job,column,model",
    [
        ("normalize_box_office", "box_office", lambda r: M.money(r["box_office_raw"], "", False)),
        ("normalize_budget", "budget", lambda r: M.money(r["budget_raw"], " ", True)),
        ("normalize_release_date", "release_date", lambda r: M.release_date(r["release_date_raw"])),
        ("normalize_running_time", "running_time", lambda r: M.running_time(r["running_time_raw"])),
    ],
)
def test_parsers_match_model(spark, folder, job, column, model):
    expected = {no: model(rec) for no, rec in M.clean_records(_rows(folder)).items()}
    got = {r["record_no"]: r[column] for r in getattr(jobs, job)(spark, folder).collect()}
    assert set(got) == set(expected)
    bad = [(no, got[no], expected[no]) for no in expected if not _same(got[no], expected[no])]
    assert not bad, bad[:10]


def test_kept_and_alt_titles_match_model(spark, folder):
    kept = M.kept(_rows(folder))
    got = {r["record_no"]: r["alt_titles"] for r in jobs.alt_title_fold(spark, folder).collect()}
    assert set(got) == {no for no, _ in kept}
    from mendframe.functions.patterns import ALT_TITLE_KEYS

    for no, obj in kept:
        want = {k: M.as_array(obj[k]) for k in ALT_TITLE_KEYS if k in obj} or None
        assert got[no] == want, no
