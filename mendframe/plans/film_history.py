"""Every state that a film's scraped facts have had, and when it held.

Table ``film_facts`` keeps what each scrape date said of each film, ``film_states`` the history that follows
from it. A merge, also of a date older than those stored, rewrites only the buckets of its films in
both tables and publishes them together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendframe.operators.clean import keep_first
from mendframe.plans import films as FL
from mendframe.plans.refresh import BUCKETS, SCRAPE_DATE, scrape_date
from mendframe.sources.sinks import materialize
from mendframe.sources.versions import StoredTable, VersionedTables, bucket

AMOUNTS = ("box_office", "budget")
FACTS = ("title", *AMOUNTS, "release_date", "running_time")


def dated_facts(records: DataFrame) -> DataFrame:
    """One row per film and scrape date with the facts of its first record of that date; undated records and null ids are left out."""
    fields = FL.record_fields(FL.kept_records(records), [scrape_date(F.col("src_file")).alias(SCRAPE_DATE)])
    known = fields.where(F.col("imdb_id").isNotNull() & F.col(SCRAPE_DATE).isNotNull())
    return FL.add_parsed_values(keep_first(known, ["imdb_id", SCRAPE_DATE], "record_no")).select("imdb_id", SCRAPE_DATE, *FACTS)


def film_states(facts: DataFrame) -> DataFrame:
    """The runs of equal facts in each film's dates: ``imdb_id, valid_from, valid_to`` and the facts of the run's first date.

    Each date is compared with the one before it. Amounts less than a dollar apart are equal. ``valid_to`` is
    null for the state that still holds.
    """
    # A film has one row per scrape date, so these windows stay small.
    dates = Window.partitionBy("imdb_id").orderBy(SCRAPE_DATE)

    def same(name: str) -> Column:
        now, before = F.col(name), F.lag(name).over(dates)
        close = F.coalesce(F.abs(now - before) < 1, F.lit(False)) if name in AMOUNTS else F.lit(False)
        return now.eqNullSafe(before) | close

    first = F.lag(SCRAPE_DATE).over(dates).isNull()
    unchanged = F.lit(True)
    for name in FACTS:
        unchanged = unchanged & same(name)
    starts = facts.withColumn("__starts", first | ~unchanged).where("__starts")
    return starts.select("imdb_id", F.col(SCRAPE_DATE).alias("valid_from"), F.lead(SCRAPE_DATE).over(dates).alias("valid_to"), *FACTS)


def merge_facts(tables: VersionedTables, records: DataFrame, dates: Iterable[str] | None = None, buckets: int = BUCKETS) -> None:
    """Merge the records of ``dates`` (all if ``None``) into the stored history; dates may come in any order, and twice.

    What a date says of a film replaces what was stored of that film and date before.
    """
    if dates is not None:
        records = records.where(scrape_date(F.col("src_file")).isin(*[F.lit(day).cast("date") for day in dates]))
    new = materialize(dated_facts(records))
    facts, states = (tables.table(name) if tables.current() else None for name in ("film_facts", "film_states"))
    facts = facts or StoredTable(new.schema.json(), {}, buckets)
    states = states or StoredTable(film_states(new).schema.json(), {}, facts.buckets)
    # At most as many rows as there are buckets.
    touched = [str(row[0]) for row in new.select(bucket("imdb_id", facts.buckets)).distinct().collect()]
    kept = tables.rows(facts, touched).join(new, ["imdb_id", SCRAPE_DATE], "left_anti")
    new_facts = tables.write_buckets(kept.unionByName(new), "imdb_id", facts.buckets)
    new_states = tables.write_buckets(film_states(tables.rows(new_facts)), "imdb_id", facts.buckets)
    tables.publish_next({
        "film_facts": replace(facts.with_parts(new_facts, instead_of=touched), buckets=facts.buckets),
        "film_states": replace(states.with_parts(new_states, instead_of=touched), buckets=facts.buckets),
    })
