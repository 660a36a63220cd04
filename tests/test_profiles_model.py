"""Profiles of records, catalog and matched films against the Python model, over whole tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import film_model as M
from mendframe.plans import films as FL
from mendframe.plans import jobs


def _freeze(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_freeze(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(_freeze(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    recs = [(r["record_no"], r["src_file"], r["doc"]) for r in pq.read_table(f"{folder}/wiki_records.parquet").to_pylist()]
    cat = pq.read_table(f"{folder}/film_catalog.parquet").to_pylist()
    rat = pq.read_table(f"{folder}/user_ratings.parquet").to_pylist()
    return recs, cat, rat


def _got(spark, folder, name):
    return bag(getattr(jobs, name)(spark, folder).collect())


def test_reconcile_movies(spark, folder, tables):
    recs, cat, _ = tables
    want = bag(tuple(m[c] for c in FL.MOVIES_COLUMNS) for m in M.movies(recs, cat))
    assert _got(spark, folder, "reconcile_movies") == want


def test_compare_tables(spark, folder, tables):
    recs, cat, _ = tables
    pairs = M.matched(recs, cat)
    def z(v):
        return 0.0 if v is None else float(v)

    cases = {
        "compare_runtime_sources": lambda f, c: (z(f["running_time"]), z(c["runtime"])),
        "compare_budget_sources": lambda f, c: (z(f["budget"]), z(c["budget"])),
        "compare_revenue_sources": lambda f, c: (z(f["box_office"]), z(c["revenue"])),
        "compare_release_dates": lambda f, c: (f["release_date"], c["release_date"]),
    }
    for name, pick in cases.items():
        counts = Counter(pick(f, c) for f, c in pairs)
        assert _got(spark, folder, name) == bag((a, b, n) for (a, b), n in counts.items()), name


def test_matched_lists(spark, folder, tables):
    recs, cat, _ = tables
    pairs = M.matched(recs, cat)
    assert _got(spark, folder, "release_date_conflicts") == bag(
        (f["imdb_id"], c["id"], f["title"], c["title"], f["release_date"], c["release_date"])
        for f, c in pairs if M.conflict(f, c)
    )
    assert _got(spark, folder, "title_mismatches") == bag(
        (f["imdb_id"], c["id"], f["title"], c["title"])
        for f, c in pairs if f["title"] is None or c["title"] is None or f["title"] != c["title"]
    )
    assert _got(spark, folder, "missing_titles") == bag(
        (f["imdb_id"], c["id"], f["title"]) for f, c in pairs if c["title"] in (None, "")
    )
    assert _got(spark, folder, "missing_record_dates") == bag(
        (f["imdb_id"], c["id"], f["release_date_raw"], c["release_date"])
        for f, c in pairs if f["release_date"] is None
    )
    assert _got(spark, folder, "box_office_under_billion") == bag(
        (f["imdb_id"], f["box_office"], 0.0 if c["revenue"] is None else c["revenue"])
        for f, c in pairs if f["box_office"] is not None and f["box_office"] < 1e9
    )


def test_movie_profiles(spark, folder, tables):
    recs, cat, rat = tables
    movies = M.movies(recs, cat)
    n = len(movies)
    assert _got(spark, folder, "original_language_counts") == bag(
        Counter(m["original_language"] for m in movies).items()
    )
    assert _got(spark, folder, "movies_null_counts") == bag(
        (c, n, sum(m[c] is None for m in movies)) for c in FL.MOVIES_COLUMNS
    )
    distinct = {c: len({_freeze(m[c]) for m in movies}) for c in FL.MOVIES_COLUMNS}
    distinct["video"] = len({m["_video"] for m in movies})
    assert _got(spark, folder, "movies_distinct_counts") == bag((c, d, d == 1) for c, d in distinct.items())
    rated = {r["movie_id"] for r in rat if r["user_id"] is not None and r["rating"] is not None}
    assert _got(spark, folder, "unrated_movies") == bag(
        (m["imdb_id"], m["kaggle_id"], m["title"]) for m in movies if m["kaggle_id"] not in rated
    )


def test_fill_sources(spark, folder, tables):
    recs, cat, _ = tables
    counts = Counter()
    for f, c in M.matched(recs, cat):
        if M.conflict(f, c):
            continue
        for field, value in (("runtime", c["runtime"]), ("budget", c["budget"]), ("revenue", c["revenue"])):
            counts[(field, "null" if value is None else "record" if value == 0 else "catalog")] += 1
    assert _got(spark, folder, "fill_source_counts") == bag((a, b, n) for (a, b), n in counts.items())


def test_language_values(spark, folder, tables):
    recs, cat, _ = tables
    objs = {no: M.parse_doc(doc) for no, _src, doc in recs}
    by_no = {}
    for rec_no, rec in M.clean_records(recs).items():
        by_no[rec["imdb_id"]] = rec_no
    counts = Counter()
    for f, c in M.matched(recs, cat):
        if M.conflict(f, c):
            continue
        value = objs[f["record_no"]].get("Language")
        if value is None:
            counts[(None, None)] += 1
        else:
            counts[(isinstance(value, list), tuple(M.as_array(value)))] += 1
    assert _got(spark, folder, "language_value_counts") == bag((a, b, n) for (a, b), n in counts.items())


def test_record_stage_counts(spark, folder, tables):
    recs, cat, _ = tables
    want = {"raw": len(recs), "kept": len(M.kept(recs)), "deduplicated": len(M.clean_records(recs)),
            "movies": len(M.movies(recs, cat))}
    assert _got(spark, folder, "record_stage_counts") == bag(want.items())


def test_duplicate_and_non_string_records(spark, folder, tables):
    recs, _, _ = tables
    docs = {no: doc for no, _src, doc in recs}
    groups = {}
    for no, obj in M.kept(recs):
        groups.setdefault(M.imdb_id(obj), []).append(no)
    want = [
        (k, len(v), min(v), len({docs[n] for n in v}) == 1) for k, v in groups.items() if len(v) >= 2
    ]
    assert _got(spark, folder, "duplicate_imdb_records") == bag(want)
    kinds = {list: "array", bool: "boolean", dict: "object", int: "number", float: "number"}
    rows = []
    for no in M.clean_records(recs):
        obj = M.parse_doc(docs[no])
        for field in FL.TEXT_VALUE_KEYS:
            if field in obj and obj[field] is not None and not isinstance(obj[field], str):
                rows.append((no, field, kinds[type(obj[field])]))
    assert _got(spark, folder, "non_string_values") == bag(rows)


def test_record_attributes(spark, folder, tables):
    recs, _, _ = tables
    kinds = {list: "array", bool: "boolean", dict: "object", int: "number", float: "number", str: "string", type(None): "null"}
    rows = []
    for no, _src, doc in recs:
        for k, v in json.loads(doc).items():
            rows.append((no, k, kinds[type(v)], v if isinstance(v, str) else None, len(v) if isinstance(v, list) else None))
    assert _got(spark, folder, "record_attributes_profile") == bag(rows)


def test_pattern_coverage_and_residue(spark, folder, tables):
    recs, _, _ = tables
    clean = M.clean_records(recs).values()

    def found(pattern, t):
        return re.search(pattern, t, flags=re.I) is not None

    def texts(column, sep, collapse):
        out = []
        for rec in clean:
            if rec[column] is not None:
                t = sep.join(e for e in rec[column] if e is not None)
                out.append((rec["record_no"], re.sub(M.RANGE, "$", t, flags=re.S) if collapse else t))
        return out

    for prefix, column, sep, collapse in (("box_office", "box_office_raw", "", False), ("budget", "budget_raw", " ", True)):
        ts = texts(column, sep, collapse)
        w = sum(found(M.W, t) for _, t in ts)
        d = sum(found(M.D, t) for _, t in ts)
        either = sum(found(M.W, t) or found(M.D, t) for _, t in ts)
        want = [("word", len(ts), w), ("digits", len(ts), d), ("either", len(ts), either), ("neither", len(ts), len(ts) - either)]
        assert _got(spark, folder, f"{prefix}_pattern_coverage") == bag(want)
        assert _got(spark, folder, f"{prefix}_residue") == bag(
            (no, t) for no, t in ts if not found(M.W, t) and not found(M.D, t)
        )
    ts = texts("running_time_raw", "", False)
    plain = [(no, t) for no, t in ts if re.match(r"[0-9]*\s*m", t, flags=re.I)]
    assert _got(spark, folder, "running_time_pattern_coverage") == bag([(len(ts), len(plain))])
    assert _got(spark, folder, "running_time_residue") == bag(set(ts) - set(plain))


def test_positions_and_sample(spark, folder, tables):
    recs, _, _ = tables
    ordered = sorted(recs)
    assert _got(spark, folder, "records_head") == bag(ordered[:5])
    assert _got(spark, folder, "records_tail") == bag(ordered[-5:])
    assert _got(spark, folder, "records_slice") == bag(ordered[10:15])
    assert _got(spark, folder, "record_at_position") == bag(ordered[20:21])
    sample = jobs.records_sample(spark, folder).collect()
    assert len({r["record_no"] for r in sample}) == min(5, len(recs))
    assert set(tuple(r) for r in sample) <= set(recs)
    again = jobs.O.sample_n(jobs.records(spark, folder).repartition(7), 5, "record_no", 42).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in sample)


def test_approx_describe_bounds(spark, folder, tables):
    _, _, rat = tables
    values = sorted(r["rating"] for r in rat if r["rating"] is not None)
    n = len(values)
    row = jobs.approx_rating_describe(spark, folder).first()
    exact = jobs.rating_describe(spark, folder).first()
    assert (row["count"], row["min"], row["max"]) == (n, values[0], values[-1])
    assert math.isclose(row["mean"], exact["mean"], rel_tol=1e-6)
    assert math.isclose(row["std"], exact["std"], rel_tol=1e-6)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = row[name]
        assert v in set(values)
        lo = values.index(v)
        hi = n - 1 - values[::-1].index(v)
        target = q * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


RENAMES = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Producer(s)": ["Produced by", "Producer(s)"],
    "Country": ["Country of origin", "Country"],
    "Production Company(s)": ["Productioncompany ", "Productioncompanies ", "Production Company(s)"],
    "Release Date": ["Released", "Original release", "Release Date"],
    "Running Time": ["Length", "Running Time"],
}


def test_sparse_column_report(spark, folder, tables):
    from mendframe.functions.patterns import ALT_TITLE_KEYS

    recs, _, _ = tables
    best = {}
    for no, obj in M.kept(recs):
        key = M.imdb_id(obj)
        if key not in best or no < best[key][0]:
            best[key] = (no, obj)
    wide = []
    for key, (no, obj) in best.items():
        row = dict(obj)
        alts = {k: row.pop(k) for k in ALT_TITLE_KEYS if k in row}
        for target, sources in RENAMES.items():
            present = [s for s in sources if s in obj]
            for s in sources:
                row.pop(s, None)
            if present:
                row[target] = obj[present[0]]
        if alts:
            row["alt_titles"] = alts
        row["imdb_id"] = key
        wide.append(row)
    fields = {k for row in wide for k in row}
    n = len(wide)
    want = [(f, n, sum(row.get(f) is None for row in wide), sum(row.get(f) is None for row in wide) < 0.9 * n) for f in fields]
    assert _got(spark, folder, "sparse_column_report") == bag(want)


def test_catalog_distinct_counts(spark, folder, tables):
    _, cat, _ = tables
    clean = M.clean_catalog(cat)
    columns = jobs.clean_catalog(spark, folder).columns
    want = []
    for c in columns:
        d = len({r[c] for r in clean})
        want.append((c, d, d == 1))
    assert _got(spark, folder, "catalog_distinct_counts") == bag(want)


def test_intermediate_tables(spark, folder, tables):
    recs, cat, _ = tables
    kept = {no for no, _ in M.kept(recs)}
    assert {r["record_no"] for r in jobs.kept_records(spark, folder).collect()} == kept
    merged = jobs.merged_record_fields(spark, folder)
    assert merged.count() == len(kept)
    wide = jobs.records_to_table(spark, folder)
    keys = sorted({k for _no, _src, doc in recs for k in json.loads(doc)})
    names, seen = {}, Counter()
    for k in keys:
        names[k] = k if seen[k.lower()] == 0 else f"{k}#{seen[k.lower()]}"
        seen[k.lower()] += 1
    assert wide.columns == ["record_no"] + [names[k] for k in keys]
    by_no = {r["record_no"]: r.asDict() for r in wide.collect()}
    for no, _src, doc in recs:
        obj = json.loads(doc)
        for k in keys:
            assert by_no[no][names[k]] == M.as_text(obj.get(k, M._ABSENT)), (no, k)


def test_pruning_jobs(spark, folder, tables):
    report = {r["column_name"]: r for r in jobs.sparse_column_report(spark, folder).collect()}
    pruned = jobs.sparse_pruned_records(spark, folder)
    clean = jobs.clean_wiki_records(spark, folder)
    assert pruned.count() == clean.count()
    assert set(pruned.columns) <= set(clean.columns)
    assert report["imdb_id"]["kept"]
    distinct = {r["column_name"]: r["constant"] for r in jobs.movies_distinct_counts(spark, folder).collect()}
    dropped = set(FL.MOVIES_COLUMNS) | {"video"}
    kept = set(jobs.movies_without_constant_columns(spark, folder).columns)
    assert dropped - kept == {c for c, const in distinct.items() if const} - {"imdb_id", "kaggle_id"}


def test_rating_pivot_matches_counts(spark, folder, tables):
    _, _, rat = tables
    counts = Counter((r["movie_id"], r["rating"]) for r in rat if r["user_id"] is not None and r["rating"] is not None)
    films = {r["movie_id"] for r in rat if r["rating"] is not None}
    got = jobs.rating_distribution(spark, folder).collect()
    assert {r["movie_id"] for r in got} == films
    for r in got:
        for c, v in r.asDict().items():
            if c.startswith("rating_"):
                assert v == counts.get((r["movie_id"], float(c[7:])), 0)
