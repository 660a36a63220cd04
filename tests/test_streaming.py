"""Streaming loads: every arriving file lands once, and a restart resumes where it stopped."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from mendframe.operators.reconcile import rating_counts
from mendframe.sources.tables import RATINGS_SCHEMA
from mendframe.streaming.ratings import read_rating_counts, stream_into_table, stream_rating_counts


def _rows(day: str, n: int, late: bool = False):
    rows = []
    for i in range(n):
        user = None if i % 11 == 0 else i % 5
        rating = None if i % 13 == 0 else 0.5 * (1 + i % 10)
        seconds = 820454400 if late else 1798761600 + i
        rows.append((user, i % 4, rating, seconds, f"ratings/daily/{day}.csv"))
    return rows


def _land(spark, folder: str, name: str, rows):
    spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_into_table_resumes_exactly_once(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    first = _rows("2026-12-01", 40) + _rows("2026-12-01", 5)
    _land(spark, landing, "a", first)
    _land(spark, landing, "b", _rows("2026-12-02", 30))
    stream_into_table(spark, f"{landing}/*/*.parquet", table, ckpt)
    assert spark.read.parquet(table).count() == 75
    # A later run after more files landed picks up only the new file, including rows dated long ago.
    _land(spark, landing, "c", _rows("2026-12-03", 20, late=True))
    stream_into_table(spark, f"{landing}/*/*.parquet", table, ckpt)
    stream_into_table(spark, f"{landing}/*/*.parquet", table, ckpt)
    got = Counter(tuple(r) for r in spark.read.parquet(table).collect())
    want = Counter(first + _rows("2026-12-02", 30) + _rows("2026-12-03", 20, late=True))
    assert got == want


def test_stream_counts_match_batch_counts_after_restart(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt"
    all_rows = []
    for day, n in (("2026-12-01", 50), ("2026-12-02", 30)):
        rows = _rows(day, n)
        all_rows += rows
        _land(spark, landing, day, rows)
    stream_rating_counts(spark, f"{landing}/*/*.parquet", table, ckpt, state_partitions=4)
    late = _rows("2026-12-03", 25, late=True)
    all_rows += late
    _land(spark, landing, "2026-12-03", late)
    stream_rating_counts(spark, f"{landing}/*/*.parquet", table, ckpt, state_partitions=4)
    got = {(r["movie_id"], r["rating"]): r["ratings"] for r in read_rating_counts(spark, table).collect()}
    batch = rating_counts(spark.createDataFrame(all_rows, RATINGS_SCHEMA))
    want = {(r["movie_id"], r["rating"]): r["ratings"] for r in batch.collect()}
    assert got == want
    assert 0 in got.values() or all(v > 0 for v in want.values())


def test_csv_drops_stream_with_their_file_as_source(spark, scratch):
    import os

    landing, table, ckpt = f"{scratch}/drops", f"{scratch}/table", f"{scratch}/ckpt"
    os.makedirs(landing)
    with open(f"{landing}/2026-12-01.csv", "w", encoding="utf-8") as fh:
        fh.write("user_id,movie_id,rating,epoch_seconds\n1,2,4.5,1798761600\n,3,,1798761601\n")
    stream_into_table(spark, landing, table, ckpt, fmt="csv")
    rows = sorted(spark.read.parquet(table).collect(), key=lambda r: r["movie_id"])
    assert [(r["user_id"], r["movie_id"], r["rating"]) for r in rows] == [(1, 2, 4.5), (None, 3, None)]
    assert all(r["src_file"].endswith("2026-12-01.csv") for r in rows)


def test_state_is_saved_as_changes(spark, scratch):
    _land(spark, f"{scratch}/landing", "a", _rows("2026-12-01", 40))
    stream_rating_counts(spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/counts", f"{scratch}/ckpt", state_partitions=2)
    assert list(Path(scratch, "ckpt/state").rglob("*.changelog"))
    assert not any("rocksdb" in key for key in spark.conf.getAll)
