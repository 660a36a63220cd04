"""Incremental movies refresh: merge newly scraped records by imdb id, newest scrape winning.

Instead of rebuilding ``movies`` from every dump, each scrape date's records
go through the same cleaning and reconciliation, and for every imdb id they
carry, their rows replace the table's rows with that id (even when the new
rows are none, e.g. after the date-conflict rule). A table ``scrapes`` beside ``movies``
keeps the newest scrape date of every id seen, also of ids without rows: an id
is only replaced by a scrape at least as new, so applying a date twice, or an
older date after a newer one, changes nothing. Ids without a stored date, such
as those of a full refresh, count as oldest.

Both tables are kept in buckets by imdb id and published together (see
``mendframe.sources.versions``): a merge rewrites only the buckets it touches, and
a run that stops anywhere leaves the tables as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendframe.operators.clean import keep_first
from mendframe.plans import films as FL
from mendframe.sources.sinks import materialize
from mendframe.sources.versions import StoredTable, VersionedTables, bucket

SCRAPE_DATE = "scrape_date"
# Buckets of a new movies table. More make a small merge cheaper and a full read open more files.
BUCKETS = 32


def scrape_date(src_file: Column) -> Column:
    """The scrape date in a dump path such as ``dumps/2026-12-01/films-000.jsonl``."""
    return F.try_to_date(F.regexp_extract(src_file, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def newest_records(records: DataFrame) -> DataFrame:
    """Clean records, one per imdb id: the latest scrape date, then the smallest ``record_no``."""
    kept = FL.kept_records(records)
    fields = FL.record_fields(kept, [scrape_date(F.col("src_file")).alias(SCRAPE_DATE)])
    order = F.struct(F.datediff(F.lit("9999-12-31").cast("date"), F.col(SCRAPE_DATE)), F.col("record_no"))
    return keep_first(fields, ["imdb_id"], order)


def scrape_dates(records: DataFrame) -> list[str]:
    """The distinct scrape dates, oldest first; one per dump day."""
    days = records.select(scrape_date(F.col("src_file")).cast("string").alias("day")).where("day is not null").distinct()
    return sorted(row["day"] for row in days.collect())


def merge_scrapes(
    tables: VersionedTables, records: DataFrame, catalog: DataFrame, base: str | None = None, buckets: int = BUCKETS
) -> dict[str, StoredTable]:
    """Store ``movies`` and ``scrapes`` with these records merged into version ``base``; publish both to make them readable.

    Both tables are kept in buckets by imdb id. Only the buckets of the records' ids are read and
    written; the others are shared with ``base``. A ``movies`` table without buckets, such as
    that of a full refresh, is dealt into buckets by its first merge.
    """
    # The newest records feed both the new rows and the ids they claim; materialising them once
    # means the documents are parsed and deduplicated a single time.
    newest = materialize(newest_records(records))
    rows = FL.reconcile(FL.matched_films(FL.add_parsed_values(newest), FL.clean_catalog(catalog)))
    movies, scrapes = (tables.table(name, base) if base else None for name in ("movies", "scrapes"))
    movies = movies or StoredTable(rows.schema.json(), {}, buckets)
    scrapes = scrapes or StoredTable(T.StructType.fromDDL(f"imdb_id string, {SCRAPE_DATE} date").json(), {}, movies.buckets or buckets)
    buckets = scrapes.buckets

    claimed = newest.filter(F.col("imdb_id").isNotNull()).select("imdb_id", SCRAPE_DATE)
    # At most as many rows as there are buckets.
    touched = [str(row[0]) for row in claimed.select(bucket("imdb_id", buckets)).distinct().collect()]
    seen = tables.rows(scrapes, touched)
    stored = seen.withColumnRenamed(SCRAPE_DATE, "__stored")
    as_new = F.col("__stored").isNull() | F.coalesce(F.col(SCRAPE_DATE) >= F.col("__stored"), F.lit(False))
    accepted = claimed.join(stored, "imdb_id", "left").filter(as_new).select("imdb_id", SCRAPE_DATE)

    replaced = touched if movies.buckets == buckets else list(movies.parts)
    kept = tables.rows(movies, replaced).join(accepted, "imdb_id", "left_anti")
    new_rows = kept.unionByName(rows.join(accepted, "imdb_id", "left_semi"))
    new_dates = seen.join(accepted, "imdb_id", "left_anti").unionByName(accepted)
    # The two writes share the cluster.
    with ThreadPoolExecutor(2) as pool:
        new_rows, new_dates = pool.map(lambda new: tables.write_buckets(new, "imdb_id", buckets), (new_rows, new_dates))
    return {
        "movies": replace(movies.with_parts(new_rows, instead_of=replaced), buckets=buckets),
        "scrapes": scrapes.with_parts(new_dates, instead_of=touched),
    }


def apply_scrapes(
    spark: SparkSession, records: DataFrame, catalog: DataFrame, tables_dir: str, dates: Iterable[str] | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Merge the records of ``dates`` (all dates if ``None``) into the current ``movies`` table under ``tables_dir``.

    Applying several dates at once equals applying them one by one in rising order. Other tables
    there stay as they are. Returns the movies table's new content.
    """
    tables = VersionedTables(spark, tables_dir)
    if dates is not None:
        records = records.filter(scrape_date(F.col("src_file")).isin(*[F.lit(d).cast("date") for d in dates]))
    tables.publish_next(merge_scrapes(tables, records, catalog, tables.current(), buckets))
    return tables.read("movies")


def publish_scrape_dates(spark: SparkSession, records: DataFrame, catalog: DataFrame, ratings: DataFrame, tables_dir: str) -> None:
    """Publish ``movies`` and ``ratings`` as one version per scrape date; dates published before are left alone.

    A version's movies hold the records of its date and all earlier ones. Its ratings are the rows of
    undated files and of daily files up to its date; only those since the version before are written.
    """
    tables = VersionedTables(spark, tables_dir)
    published = set(dated_versions(tables))
    # Dates are read once per file name, not once per rating and version.
    files = materialize(ratings.select(F.col("src_file").alias("__file")).distinct().withColumn("__date", scrape_date(F.col("__file"))))
    for day in scrape_dates(records):
        if day in published:
            continue
        base = max((name for name in published if name < day), default=None)
        of_day = records.filter(scrape_date(F.col("src_file")) == F.lit(day).cast("date"))
        arrived = F.coalesce(F.col("__date") <= F.lit(day).cast("date"), F.lit(base is None))
        if base:
            arrived = arrived & (F.col("__date") > F.lit(base).cast("date"))
        new = tables.write(ratings.join(F.broadcast(files.filter(arrived)), F.col("src_file").eqNullSafe(F.col("__file")), "left_semi").drop("src_file"))
        old = tables.table("ratings", base) if base else None
        stored = merge_scrapes(tables, of_day, catalog, base) | {"ratings": old.with_parts(new) if old else new}
        tables.publish(day, stored, current=day >= max(published, default=day))
        published.add(day)


def dated_versions(tables: VersionedTables) -> list[str]:
    """The versions that are named by a date."""
    return [name for name in tables.versions() if re.fullmatch(r"\d{4}-\d\d-\d\d", name)]


def version_counts(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("movies", "ratings")) -> DataFrame:
    """Rows of each table in each dated version, and whether the version is the current one."""
    tables = VersionedTables(spark, tables_dir)
    current = tables.current()
    counts = [
        tables.read(name, day).agg(
            F.lit(day).cast("date").alias("version_date"), F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.lit(day == current).alias("current")
        )
        for day in dated_versions(tables)
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
