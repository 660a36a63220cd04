"""The film-data refresh, built from the generic operators.

Three inputs: scraped film records (one JSON info box per row), a film
catalog exported as text, and a ratings log. The steps are

1. ``kept_records``: parse every doc (the job fails on a doc that is not a
   JSON object) and keep films: a director key and ``imdb_link``, no
   ``No. of episodes``.
2. ``clean_wiki_records``: merge synonymous keys, make list-or-text values
   arrays, extract the imdb id and keep the first record per id.
3. ``wiki_films``: parse box office, budget, release date and running time.
4. ``clean_catalog``: keep non-adult rows and type the columns, strictly where
   the refresh cannot continue without a value.
5. ``matched_films``: join records to catalog rows on imdb id.
6. ``reconcile_movies``: drop date conflicts and pick each competing field's
   winner, giving the ``movies`` table.
7. ``movies_with_ratings``: add each movie's rating distribution.

Everything is one lazy plan per output; the shuffles are the dedupe
aggregate, the join and the rating aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from mendframe.functions import text as T
from mendframe.functions.casts import epoch_to_timestamp, fill_zero_from, flag_is_true, lenient_cast, require_all
from mendframe.functions.json import json_type, variant_text, variant_text_array
from mendframe.functions.patterns import ALT_TITLE_KEYS
from mendframe.operators.clean import keep_first
from mendframe.operators.reconcile import HOT_KEY_ROWS, anti_join_keys, conflict, hot_keys, pivot_counts, salted_join
from mendframe.operators.records import ATTRS, filter_by_keys, fold_keys, merged_key, parse_records

# Which records are films: one of these director keys, this link key, and not this series key.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Merged fields: output column -> source keys, highest priority first. A field
# takes the first key present; a key present with JSON null still wins.
MERGED_FIELDS = {
    "director": ("Directed by", "Director"),
    "writers": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "composers": ("Theme music composer", "Music by", "Composer(s)"),
    "distributor": ("Distributed by", "Distributor"),
    "editors": ("Edited by", "Editor(s)"),
    "producers": ("Produced by", "Producer(s)"),
    "country": ("Country of origin", "Country"),
}
# Fields read from one key each.
TEXT_FIELDS = {"url": "url", "imdb_link": "imdb_link", "title": "title"}
LIST_FIELDS = {
    "starring": "Starring",
    "cinematography": "Cinematography",
    "based_on": "Based on",
    "language": "Language",
    "box_office_raw": "Box office",
    "budget_raw": "Budget",
    "release_date_raw": "Release date",
    "running_time_raw": "Running time",
}
# Free-text fields whose JSON type is profiled.
TEXT_VALUE_KEYS = ("Box office", "Budget", "Release date", "Running time")

CLEAN_RECORD_COLUMNS = (
    ["record_no", "imdb_id"]
    + list(TEXT_FIELDS)
    + list(MERGED_FIELDS)
    + ["starring", "cinematography", "based_on", "language", "box_office_raw", "budget_raw", "release_date_raw", "running_time_raw"]
)

# Date-conflict rule: a record dated after the first date paired with a catalog
# row dated before the second is a mismatched film, not a remake.
RECENT_RECORD_DATE = "1996-01-01"
OLD_CATALOG_DATE = "1965-01-01"

# Columns of the movies table, in order.
MOVIES_COLUMNS = (
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
)

# Rating values of the log, 0.5 to 5.0 in half steps; pass them to skip discovering the observed values.
RATING_VALUES = tuple(i / 2 for i in range(1, 11))


# ---------------------------------------------------------------- records


def kept_records(records: DataFrame, keys: Observation | None = None) -> DataFrame:
    """Raw records parsed into ``attrs`` and filtered to films, before dedupe.

    ``keys`` notes in passing which required keys occur, for ``require_record_keys``.
    """
    parsed = parse_records(records, "doc", ATTRS)
    if keys is not None:
        parsed = parsed.observe(keys, *record_keys_found())
    return filter_by_keys(parsed, any_of=DIRECTOR_KEYS, all_of=[LINK_KEY], none_of=[SERIES_KEY])


def record_fields(kept: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """The typed record columns of ``CLEAN_RECORD_COLUMNS`` from parsed records, before dedupe."""
    attrs = F.col(ATTRS)
    cols: list[Column] = [F.col("record_no")]
    link = variant_text(attrs[LINK_KEY])
    cols.append(T.extract_imdb_id(link).alias("imdb_id"))
    for name, key in TEXT_FIELDS.items():
        cols.append(variant_text(attrs[key]).alias(name))
    for name, keys in MERGED_FIELDS.items():
        cols.append(variant_text_array(merged_key(attrs, keys)).alias(name))
    for name, key in LIST_FIELDS.items():
        cols.append(variant_text_array(attrs[key]).alias(name))
    return kept.select(*cols, *(extra or []))


def clean_wiki_records(records: DataFrame, keys: Observation | None = None) -> DataFrame:
    """One row per imdb id (``NULL`` ids form one group), the smallest ``record_no`` kept."""
    return keep_first(record_fields(kept_records(records, keys)), ["imdb_id"], "record_no")


def _field_type_columns() -> list[Column]:
    return [json_type(F.col(ATTRS)[k]).alias(f"type__{k}") for k in TEXT_VALUE_KEYS]


def clean_wiki_records_with_types(records: DataFrame) -> DataFrame:
    """``clean_wiki_records`` plus the JSON type of each free-text field and of ``Language``."""
    extra = _field_type_columns() + [json_type(F.col(ATTRS)["Language"]).alias("type__Language")]
    return keep_first(record_fields(kept_records(records), extra), ["imdb_id"], "record_no")


def add_parsed_values(clean: DataFrame) -> DataFrame:
    """Add ``box_office``, ``budget``, ``release_date`` and ``running_time`` parsed from the raw text."""
    return clean.select(
        "*",
        T.parse_box_office(F.col("box_office_raw")).alias("box_office"),
        T.parse_budget(F.col("budget_raw")).alias("budget"),
        T.parse_release_date(F.col("release_date_raw")).alias("release_date"),
        T.parse_running_time(F.col("running_time_raw")).alias("running_time"),
    )


def wiki_films(records: DataFrame, keys: Observation | None = None) -> DataFrame:
    """Clean records with their parsed values (parsing runs after dedupe, on fewer rows)."""
    return add_parsed_values(clean_wiki_records(records, keys))


def alt_titles(records: DataFrame) -> DataFrame:
    """Per kept record: ``record_no`` and ``alt_titles``, the alternate-title keys folded into one map."""
    return kept_records(records).select("record_no", fold_keys(F.col(ATTRS), ALT_TITLE_KEYS).alias("alt_titles"))


# ---------------------------------------------------------------- catalog


def catalog_checks() -> list[tuple[Column, str, Column]]:
    """What a non-adult catalog row must satisfy: (failed, column, value) per check."""
    c = F.col

    def unreadable(name: str, value: Column) -> Column:
        return c(name).isNotNull() & value.isNull()

    return [
        (c("budget").try_cast("bigint").isNull(), "budget", c("budget")),
        (unreadable("id", c("id").try_cast("bigint")), "id", c("id")),
        (unreadable("popularity", c("popularity").try_cast("double")), "popularity", c("popularity")),
        (unreadable("release_date", F.try_to_date(c("release_date"), "yyyy-MM-dd")), "release_date", c("release_date")),
    ]


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Non-adult catalog rows with typed columns; ``adult`` is dropped, repeated rows stay.

    ``budget`` must convert, and ``id``, ``popularity`` and ``release_date`` (``yyyy-MM-dd``) must
    convert or be ``NULL``, or the job fails: a text there that cannot be read means a broken export. The check is part of the row filter, so it runs for every kept
    row whichever columns a downstream job reads (column pruning cannot drop it).
    Revenue, runtime and votes become ``NULL`` when unreadable.
    """
    c = F.col
    kept = c("adult") == "False"
    return catalog.filter(kept & require_all(catalog_checks())).select(
        c("belongs_to_collection"),
        c("budget").try_cast("bigint").alias("budget"),
        c("genres"),
        c("homepage"),
        c("id").try_cast("bigint").alias("id"),
        c("imdb_id"),
        c("original_language"),
        c("original_title"),
        c("overview"),
        c("popularity").try_cast("double").alias("popularity"),
        c("poster_path"),
        c("production_companies"),
        c("production_countries"),
        F.try_to_date(c("release_date"), "yyyy-MM-dd").alias("release_date"),
        lenient_cast(c("revenue"), "double").alias("revenue"),
        lenient_cast(c("runtime"), "double").alias("runtime"),
        c("spoken_languages"),
        c("status"),
        c("tagline"),
        c("title"),
        flag_is_true(c("video")).alias("video"),
        lenient_cast(c("vote_average"), "double").alias("vote_average"),
        lenient_cast(c("vote_count"), "bigint").alias("vote_count"),
    )


# ---------------------------------------------------------------- join and reconcile

_RECORD_SIDE = {"title": "title_wiki", "budget": "budget_wiki", "release_date": "release_date_wiki"}
_CATALOG_SIDE = {"title": "title_kaggle", "budget": "budget_kaggle", "release_date": "release_date_kaggle", "id": "kaggle_id"}


def matched_films(films: DataFrame, catalog: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every (record, catalog row) pair with equal non-null imdb id, before any removal or fill.

    Shared names get ``_wiki`` and ``_kaggle`` suffixes; the catalog ``id`` is
    ``kaggle_id``. A catalog id repeated on several rows fans out; an imdb id
    carried by ``hot_key_rows`` or more catalog rows is spread over several
    join tasks (see ``salted_join``).
    """
    left = films.withColumnsRenamed(_RECORD_SIDE)
    right = catalog.withColumnsRenamed(_CATALOG_SIDE).filter(F.col("imdb_id").isNotNull())
    joined = salted_join(right, left, "imdb_id", "inner", min_rows=hot_key_rows)
    order = ["imdb_id"] + [c for c in left.columns if c != "imdb_id"] + [c for c in right.columns if c != "imdb_id"]
    return joined.select(*order)


def date_conflict() -> Column:
    """The matched pairs the movies build drops: a recent record date with an old catalog date."""
    return conflict(F.col("release_date_wiki"), RECENT_RECORD_DATE, F.col("release_date_kaggle"), OLD_CATALOG_DATE)


def reconcile(matched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The movies table from matched pairs: conflicts dropped, each field's winner picked.

    ``extra`` names matched columns to carry after the movies columns.
    """
    c = F.col
    kept = matched.filter(~date_conflict())
    return kept.select(
        c("imdb_id"),
        c("kaggle_id"),
        c("title_kaggle").alias("title"),
        c("original_title"),
        c("tagline"),
        c("belongs_to_collection"),
        c("url").alias("wikipedia_url"),
        c("imdb_link"),
        fill_zero_from(c("runtime"), c("running_time")).cast("double").alias("runtime"),
        fill_zero_from(c("budget_kaggle").cast("double"), c("budget_wiki")).alias("budget"),
        fill_zero_from(c("revenue"), c("box_office")).cast("double").alias("revenue"),
        c("release_date_kaggle").alias("release_date"),
        c("popularity"),
        c("vote_average"),
        c("vote_count"),
        c("genres"),
        c("original_language"),
        c("overview"),
        c("spoken_languages"),
        c("country"),
        c("production_companies"),
        c("production_countries"),
        c("distributor"),
        c("producers"),
        c("director"),
        c("starring"),
        c("cinematography"),
        c("editors"),
        c("writers"),
        c("composers"),
        c("based_on"),
        *[c(x) for x in extra],
    )


# What a record table must carry in some record: each field with the keys it may stand under.
REQUIRED_KEYS = {"director key": DIRECTOR_KEYS, **{k: (k,) for k in (*TEXT_FIELDS.values(), *LIST_FIELDS.values())}, **MERGED_FIELDS}


def record_keys_found() -> list[Column]:
    """One aggregate per required field: whether any record carries it, ``NULL`` without records."""
    keys = F.map_keys(F.col(ATTRS))
    return [F.max(F.arrays_overlap(keys, F.array(*map(F.lit, names)))).alias(field) for field, names in REQUIRED_KEYS.items()]


def require_record_keys(found: Row) -> None:
    """Fail if no record carries a key the movies build reads, under any of its names.

    A renamed key would otherwise turn into an empty table or column. ``found`` holds the values of
    ``record_keys_found``. An empty record table passes.
    """
    missing = [field for field in REQUIRED_KEYS if found[field] is False]
    if missing:
        raise ValueError(f"no record carries these required keys: {missing}")


def reconcile_movies(records: DataFrame, catalog: DataFrame, keys: Observation | None = None) -> DataFrame:
    """The movies table from raw records and the raw catalog; ``keys`` observes the records' keys."""
    return reconcile(matched_films(wiki_films(records, keys), clean_catalog(catalog)))


# ---------------------------------------------------------------- ratings


def ratings_typed(ratings: DataFrame) -> DataFrame:
    """Ratings with ``rated_at``, the Unix seconds as a zone-less UTC timestamp."""
    return ratings.select(
        "user_id", "movie_id", "rating", epoch_to_timestamp(F.col("epoch_seconds")).alias("rated_at")
    )


def observed_ratings(ratings: DataFrame) -> tuple[float, ...]:
    """The distinct non-null rating values, ascending: the columns of the distribution, so as many as its schema holds."""
    values = ratings.select("rating").filter(F.col("rating").isNotNull()).distinct().orderBy("rating")
    return tuple(float(r["rating"]) for r in values.collect())


def rating_distribution(ratings: DataFrame, values: tuple[float, ...] | None = None) -> DataFrame:
    """Per film: one ``rating_<value>`` column with the number of rows with a user at that value.

    One aggregation with a conditional count per value: partial counts per
    task, one shuffle by film. ``values`` defaults to the observed ratings.
    """
    values = observed_ratings(ratings) if values is None else values
    rated = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return pivot_counts(rated, "movie_id", "rating", "user_id", values, "rating_")


def movies_with_ratings(
    movies: DataFrame,
    ratings: DataFrame,
    values: tuple[float, ...] | None = None,
    hot_ids: list | None = None,
) -> DataFrame:
    """Movies with their zero-filled rating distribution; unrated movies get zeros.

    Ratings are aggregated to one row per film before the join, so the join
    moves one row per film however many ratings a film has. ``hot_ids`` lists
    kaggle ids carried by very many movies rows (see ``catalog_hot_ids``);
    without it they are counted from ``movies``.
    """
    dist = rating_distribution(ratings, values)
    names = [c for c in dist.columns if c != "movie_id"]
    # A kaggle id carried by many movies rows is spread over several join tasks.
    joined = salted_join(movies, dist.withColumnRenamed("movie_id", "kaggle_id"), "kaggle_id", "left", hot=hot_ids)
    return joined.select(
        *[F.col(c) for c in movies.columns],
        *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n) for n in names],
    )


def catalog_hot_ids(clean_catalog_df: DataFrame, min_rows: int = HOT_KEY_ROWS) -> list:
    """Catalog ids on at least ``min_rows`` typed catalog rows.

    Every movies row comes from one catalog row, so no kaggle id can be carried
    by more movies rows than catalog rows; counting ids on the catalog (one
    cheap scan) bounds the hot keys of ``movies`` without building it twice.
    """
    return hot_keys(clean_catalog_df.select(F.col("id").alias("kaggle_id")), "kaggle_id", min_rows)


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies whose ``kaggle_id`` no rating with a user and a value refers to."""
    rated = ratings.filter(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    return anti_join_keys(movies, "kaggle_id", rated, "movie_id").select("imdb_id", "kaggle_id", "title")
