"""Runnable jobs over a data folder holding the three inputs as Parquet tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``wiki_records.parquet``, ``film_catalog.parquet`` and ``user_ratings.parquet``,
and returns a DataFrame. Transform and profiling jobs are lazy; load jobs
write their tables (in a new folder under the shared ``spark.checkpoint.dir``
folder) when called and return the stored content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from mendframe.functions import text as T
from mendframe.functions.json import variant_text
from mendframe.operators import order as O
from mendframe.operators import profile as PR
from mendframe.operators.formats import propose_patterns
from mendframe.operators.reconcile import anti_join_keys, rating_counts
from mendframe.operators.clean import drop_constant_columns, drop_sparse_columns
from mendframe.operators.records import ATTRS, key_profile, parse_records, record_attributes, widen_common_keys, widen_records
from mendframe.plans import films as FL
from mendframe.plans import insights as IN
from mendframe.plans import monitoring as M
from mendframe.plans import refresh as RF
from mendframe.plans.film_history import merge_facts
from mendframe.plans.rating_features import rating_history
from mendframe.plans.recommend import recommend
from mendframe.plans.similar import similar_films
from mendframe.plans.sparse import pruned_records, sparse_fields
from mendframe.session import fresh_dir
from mendframe.sources import sinks as S
from mendframe.sources import tables as TB
from mendframe.sources.versions import VersionedTables

RECORDS_TABLE = "wiki_records.parquet"
CATALOG_TABLE = "film_catalog.parquet"
RATINGS_TABLE = "user_ratings.parquet"

RATINGS_TABLE_COLUMNS = ("user_id", "movie_id", "rating", "epoch_seconds")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped film records as stored: ``record_no``, ``src_file``, ``doc``."""
    return TB.read_records(spark, f"{data_dir}/{RECORDS_TABLE}")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalog as stored, every column text."""
    return TB.read_catalog(spark, f"{data_dir}/{CATALOG_TABLE}")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings log as stored."""
    return TB.read_ratings(spark, f"{data_dir}/{RATINGS_TABLE}")


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.wiki_films(records(spark, data_dir))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.matched_films(_films(spark, data_dir), FL.clean_catalog(catalog(spark, data_dir)))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.reconcile(_matched(spark, data_dir))


# ---------------------------------------------------------------- cleaning and reconciliation


def clean_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per imdb id from the scraped records, synonyms merged, values as arrays."""
    return FL.clean_wiki_records(records(spark, data_dir))


def normalize_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean record's box office as a dollar amount."""
    return _films(spark, data_dir).select("record_no", "imdb_id", "box_office")


def normalize_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean record's budget as a dollar amount."""
    return _films(spark, data_dir).select("record_no", "imdb_id", "budget")


def normalize_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean record's release date as a date."""
    return _films(spark, data_dir).select("record_no", "imdb_id", "release_date")


def normalize_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean record's running time in minutes."""
    return _films(spark, data_dir).select("record_no", "imdb_id", "running_time")


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-adult catalog rows with typed columns."""
    return FL.clean_catalog(catalog(spark, data_dir))


def reconcile_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies table: records joined to the catalog, each competing field resolved."""
    return _movies(spark, data_dir)


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with one zero-filled count column per rating value, unrated movies included."""
    cat = FL.clean_catalog(catalog(spark, data_dir))
    movies = FL.reconcile(FL.matched_films(_films(spark, data_dir), cat))
    return FL.movies_with_ratings(movies, ratings(spark, data_dir), hot_ids=FL.catalog_hot_ids(cat))


def ratings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with their timestamp."""
    return FL.ratings_typed(ratings(spark, data_dir))


def alt_title_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept record, its alternate titles as one map."""
    return FL.alt_titles(records(spark, data_dir))


# ---------------------------------------------------------------- loads


def etl_daily_refresh(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """The daily run: build movies, replace the movies and ratings tables, report rows written.

    All three inputs are read with fixed schemas. Both tables are written to new folders, which runs
    every check of keys, JSON and strict casts, and then replace the old pair in one step; a bad input
    or a stop leaves the old pair. Read them with ``VersionedTables(spark, tables_dir)``.
    """
    tables_dir = tables_dir or fresh_dir(spark, "tables")
    replace_tables(records(spark, data_dir), catalog(spark, data_dir), ratings(spark, data_dir), tables_dir)
    tables = VersionedTables(spark, tables_dir)
    counts = [tables.read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_written")) for name in ("movies", "ratings")]
    return counts[0].unionByName(counts[1])


def replace_tables(recs: DataFrame, cat: DataFrame, rats: DataFrame, tables_dir: str) -> None:
    """Replace the movies and ratings tables under ``tables_dir`` together, once both are written and checked."""
    tables, keys = VersionedTables(recs.sparkSession, tables_dir), Observation("record keys")
    movies = tables.write(FL.reconcile_movies(recs, cat, keys))
    # Spark drops what it observed if nothing comes out, so the keys of an empty result are looked up again.
    empty = tables.rows(movies).isEmpty()
    FL.require_record_keys(parse_records(recs).agg(*FL.record_keys_found()).first() if empty else Row(**keys.get))
    tables.publish_next({"movies": movies, "ratings": tables.write(rats.select(*RATINGS_TABLE_COLUMNS))})


def refresh_from_files(spark: SparkSession, records_path: str, catalog_path: str, ratings_path: str, tables_dir: str | None = None) -> DataFrame:
    """The daily run on its raw files: a JSON array of records and two CSV exports; returns the stored movies.

    The ratings export is headed ``userId, movieId, rating, timestamp``. CSV columns are found
    by name, and nothing is replaced if an input lacks a column or key or fails a check.
    """
    tables_dir = tables_dir or fresh_dir(spark, "tables")
    recs, cat = TB.read_record_array(spark, records_path), TB.read_dirty_csv(spark, catalog_path)
    replace_tables(recs, cat, TB.read_typed_csv(spark, ratings_path, rename=TB.RATINGS_EXPORT_NAMES), tables_dir)
    return VersionedTables(spark, tables_dir).read("movies")


def refresh_with_quarantine(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Replace the movies table without the input rows that would stop the run; returns those rows, stored beside it."""
    tables = VersionedTables(spark, tables_dir or fresh_dir(spark, "tables"))
    bad, recs, cat = M.quarantine(records(spark, data_dir), catalog(spark, data_dir))
    tables.replace({"quarantine": bad, "movies": FL.reconcile_movies(recs, cat)})
    return tables.read("quarantine")


def versioned_refresh(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Publish movies and ratings as one version per scrape date; returns each version's row counts."""
    tables_dir = tables_dir or fresh_dir(spark, "versions")
    logged = ratings(spark, data_dir).select(*RATINGS_TABLE_COLUMNS, "src_file")
    RF.publish_scrape_dates(spark, records(spark, data_dir), catalog(spark, data_dir), logged, tables_dir)
    return RF.version_counts(spark, tables_dir)


def ratings_bulk_reload(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Replace the ratings table with the full log; returns the stored table."""
    table_path = table_path or fresh_dir(spark, "ratings")
    S.replace_table(ratings(spark, data_dir).select(*RATINGS_TABLE_COLUMNS), table_path, validate=False)
    return S.read_table(spark, table_path)


def ratings_append_load(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Append the full log to the ratings table (new and empty unless given); returns the stored table."""
    table_path = table_path or fresh_dir(spark, "ratings")
    S.append_table(ratings(spark, data_dir).select(*RATINGS_TABLE_COLUMNS), table_path)
    return S.read_table(spark, table_path)


def movies_table_create(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Create the movies table once; fails, leaving it untouched, if it exists. Returns its content."""
    table_path = table_path or fresh_dir(spark, "movies")
    S.create_table(_movies(spark, data_dir), table_path)
    return S.read_table(spark, table_path)


def load_audit(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Reload the ratings table and compare rows read with rows stored."""
    table_path = table_path or fresh_dir(spark, "ratings")
    return S.audited_reload(ratings(spark, data_dir).select(*RATINGS_TABLE_COLUMNS), table_path, "ratings")


def movies_refresh_upsert(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Merge the newest scrape's records into the movies table by imdb id; returns the stored table.

    A new table first gets all earlier scrapes at once, which equals merging them one by one.
    """
    tables_dir = tables_dir or fresh_dir(spark, "movies")
    recs, cat = records(spark, data_dir), catalog(spark, data_dir)
    days = RF.scrape_dates(recs)
    for part in filter(None, (days[:-1], days[-1:])):
        RF.apply_scrapes(spark, recs, cat, tables_dir, part)
    return VersionedTables(spark, tables_dir).read("movies")


def film_value_history(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Merge the newest scrape into the history of every film's facts, which a new table first gets from all earlier ones."""
    tables = VersionedTables(spark, tables_dir or fresh_dir(spark, "film-history"))
    recs = records(spark, data_dir)
    days = RF.scrape_dates(recs)
    for part in [part for part in (days[:-1], days[-1:]) if part] or [None]:
        merge_facts(tables, recs, part)
    return tables.read("film_states")


# ---------------------------------------------------------------- monitoring and insights


def catalog_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose fields were shifted by a broken quote."""
    return M.shifted_lines(catalog(spark, data_dir))


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each scrape's keys and value types differ from earlier scrapes."""
    return M.schema_drift(records(spark, data_dir))


def match_records_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films for scraped films without an imdb id, found by title and year."""
    return M.match_by_title(records(spark, data_dir), FL.clean_catalog(catalog(spark, data_dir)))


def discover_text_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns for the money, date and running time texts that the parsers miss."""
    return propose_patterns(M.unparsed_texts(records(spark, data_dir)))


def prune_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped field of the deduplicated records, without those that are 90% or more null."""
    return pruned_records(records(spark, data_dir))


def genre_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What movies of each genre and year cost, earned and how users rated them."""
    return IN.genre_year_performance(_movies(spark, data_dir), ratings(spark, data_dir))


def predict_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity that earlier movies let expect of those released since 2020."""
    return IN.predict_popularity(S.materialize(_movies(spark, data_dir)))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every user who rated any, by what the whole log tells of their taste."""
    return recommend(ratings(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films that share most of each film's fans."""
    return similar_films(ratings(spark, data_dir))


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with what earlier ratings tell about its user and film."""
    return rating_history(ratings(spark, data_dir))


# ---------------------------------------------------------------- record profiles


def record_attributes_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of every raw record with its value's JSON type, text and list size."""
    return record_attributes(parse_records(records(spark, data_dir)), "record_no")


def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct key: how many raw records carry it, by JSON type of the value."""
    return key_profile(parse_records(records(spark, data_dir)))


def record_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: raw, kept by the key filter, deduplicated, and movies.

    Kept and deduplicated come from one pass over the kept records' ids: dedupe
    keeps one record per distinct id, ``NULL`` ids counting as one.
    """
    recs = records(spark, data_dir)
    ids = FL.kept_records(recs).select(T.extract_imdb_id(variant_text(F.col(ATTRS)[FL.LINK_KEY])).alias("imdb_id"))
    kept = ids.agg(
        F.count(F.lit(1)).alias("kept"),
        (F.count_distinct("imdb_id") + F.coalesce(F.max(F.col("imdb_id").isNull().cast("int")), F.lit(0))).alias("dedup"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("kept").alias("stage"), F.col("kept").alias("rows")),
                F.struct(F.lit("deduplicated").alias("stage"), F.col("dedup").cast("bigint").alias("rows")),
            )
        )
    )

    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"))

    return stage("raw", recs).unionByName(kept).unionByName(stage("movies", _movies(spark, data_dir)))


def duplicate_imdb_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imdb ids carried by several kept records, the record dedupe keeps and whether the docs are equal."""
    kept = FL.kept_records(records(spark, data_dir))
    # Docs are compared by SHA-256 digest, so the shuffle moves 64 characters per doc, not the doc.
    keyed = kept.select(
        T.extract_imdb_id(variant_text(F.col(ATTRS)[FL.LINK_KEY])).alias("imdb_id"),
        "record_no",
        F.sha2(F.col("doc"), 256).alias("doc_digest"),
    )
    return (
        keyed.groupBy("imdb_id")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.min("record_no").alias("first_record_no"),
            (F.min("doc_digest") == F.max("doc_digest")).alias("identical"),
        )
        .filter(F.col("docs") >= 2)
    )


def non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records whose free-text fields hold a list, number, boolean or object."""
    clean = FL.clean_wiki_records_with_types(records(spark, data_dir))
    pairs = F.array(
        *[F.struct(F.lit(k).alias("field"), F.col(f"`type__{k}`").alias("value_type")) for k in FL.TEXT_VALUE_KEYS]
    )
    return (
        clean.select("record_no", F.inline(pairs))
        .filter(F.col("value_type").isNotNull() & ~F.col("value_type").isin("string", "null"))
    )


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field of the widened record table: rows, nulls and whether the 90% null rule keeps it."""
    return sparse_fields(records(spark, data_dir))


def _joined_text(df: DataFrame, column: str, sep: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).select("record_no", T.join_text(F.col(column), sep).alias("text"))


def _money_forms(text) -> dict:
    return {"word": T.money_word_found(text), "digits": T.money_digits_found(text)}


def box_office_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many box-office texts each money form matches."""
    texts = _joined_text(clean_wiki_records(spark, data_dir), "box_office_raw", "")
    return PR.pattern_coverage(texts, F.col("text"), _money_forms(F.col("text")))


def box_office_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-office texts that neither money form matches."""
    texts = _joined_text(clean_wiki_records(spark, data_dir), "box_office_raw", "")
    t = F.col("text")
    return texts.filter(~T.money_word_found(t) & ~T.money_digits_found(t))


def _budget_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _joined_text(clean_wiki_records(spark, data_dir), "budget_raw", " ")
    return texts.select("record_no", T.collapse_money_range(F.col("text")).alias("text"))


def budget_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many budget texts each money form matches after ranges collapse."""
    texts = _budget_texts(spark, data_dir)
    return PR.pattern_coverage(texts, F.col("text"), _money_forms(F.col("text")))


def budget_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget texts that neither money form matches after ranges collapse."""
    t = F.col("text")
    return _budget_texts(spark, data_dir).filter(~T.money_word_found(t) & ~T.money_digits_found(t))


def running_time_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many running-time texts start with a plain number of minutes."""
    texts = _joined_text(clean_wiki_records(spark, data_dir), "running_time_raw", "")
    return texts.agg(
        F.count(F.lit(1)).alias("values"), F.count_if(T.starts_with_minutes(F.col("text"))).alias("plain_minutes")
    )


def running_time_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts that do not start with a plain number of minutes."""
    texts = _joined_text(clean_wiki_records(spark, data_dir), "running_time_raw", "")
    return texts.filter(~T.starts_with_minutes(F.col("text")))


# ---------------------------------------------------------------- catalog profiles


def catalog_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog rows whose adult flag is neither 'True' nor 'False' (shifted, corrupt lines)."""
    return PR.rows_outside_domain(catalog(spark, data_dir), "adult", ["True", "False"])


def catalog_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present values per raw catalog column."""
    return PR.null_counts(catalog(spark, data_dir)).select("column_name", "rows", "nulls", "non_nulls")


def catalog_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and value counts of the typed catalog."""
    return PR.schema_profile(FL.clean_catalog(catalog(spark, data_dir)))


def catalog_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each stored value of the adult and video flags."""
    return PR.stacked_value_counts(catalog(spark, data_dir), ["adult", "video"])


def catalog_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per typed catalog column, to find constant columns."""
    return PR.distinct_counts(FL.clean_catalog(catalog(spark, data_dir)))


def catalog_imdb_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imdb ids shared by several typed catalog rows, which fan the join out."""
    clean = FL.clean_catalog(catalog(spark, data_dir)).filter(F.col("imdb_id").isNotNull())
    # Rows are compared by a SHA-256 digest of their JSON form, so the shuffle moves a short digest per row.
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in clean.columns]), {"ignoreNullFields": "false"}), 256)
    return (
        clean.select("imdb_id", "id", digest.alias("row_digest"))
        .groupBy("imdb_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            (F.min("row_digest") == F.max("row_digest")).alias("identical"),
        )
        .filter(F.col("rows") >= 2)
    )


# ---------------------------------------------------------------- matched-film profiles


def _zero(column: str):
    return F.coalesce(F.col(column).cast("double"), F.lit(0.0))


def _pairs(spark: SparkSession, data_dir: str, left, right, lname: str, rname: str) -> DataFrame:
    return PR.pair_counts(_matched(spark, data_dir), left, right, lname, rname)


def compare_runtime_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versus catalog running time of matched films, as counted value pairs (nulls as 0)."""
    return _pairs(spark, data_dir, _zero("running_time"), _zero("runtime"), "wiki_runtime", "catalog_runtime")


def compare_budget_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versus catalog budget of matched films, as counted value pairs (nulls as 0)."""
    return _pairs(spark, data_dir, _zero("budget_wiki"), _zero("budget_kaggle"), "wiki_budget", "catalog_budget")


def compare_revenue_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record box office versus catalog revenue of matched films, as counted value pairs (nulls as 0)."""
    return _pairs(spark, data_dir, _zero("box_office"), _zero("revenue"), "wiki_box_office", "catalog_revenue")


def compare_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record versus catalog release date of matched films, as counted date pairs."""
    return _pairs(
        spark, data_dir, F.col("release_date_wiki"), F.col("release_date_kaggle"), "wiki_release_date", "catalog_release_date"
    )


def release_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films with a recent record date but an old catalog date: the pairs the movies build drops."""
    return _matched(spark, data_dir).filter(FL.date_conflict()).select(
        "imdb_id", "kaggle_id", "title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle"
    )


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose record and catalog titles differ exactly (a null differs)."""
    return PR.rows_mismatched(_matched(spark, data_dir), "title_wiki", "title_kaggle").select(
        "imdb_id", "kaggle_id", "title_wiki", "title_kaggle"
    )


def missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films whose catalog title is null or empty."""
    return PR.rows_missing(_matched(spark, data_dir), "title_kaggle").select("imdb_id", "kaggle_id", "title_wiki")


def missing_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched films kept in movies whose record release date did not parse."""
    matched = _matched(spark, data_dir)
    return matched.filter(~FL.date_conflict() & F.col("release_date_wiki").isNull()).select(
        "imdb_id", "kaggle_id", "release_date_raw", "release_date_kaggle"
    )


def box_office_under_billion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record box office with catalog revenue (null as 0) for matched films under a billion dollars."""
    return (
        _matched(spark, data_dir)
        .filter(F.col("box_office") < 1e9)
        .select("imdb_id", "box_office", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))
    )


def fill_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each movies runtime, budget and revenue came from: catalog, record fallback, or null."""
    kept = _matched(spark, data_dir).filter(~FL.date_conflict())

    def source(c: str):
        v = F.col(c)
        return F.when(v.isNull(), F.lit("null")).when(v == 0, F.lit("record")).otherwise(F.lit("catalog"))

    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), source(c).alias("source")) for f, c in
          (("runtime", "runtime"), ("budget", "budget_kaggle"), ("revenue", "revenue"))]
    )
    return kept.select(F.inline(pairs)).groupBy("field", "source").agg(F.count(F.lit(1)).alias("rows"))


def movies_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per movies column."""
    return PR.null_counts(_movies(spark, data_dir)).select("column_name", "rows", "nulls")


def movies_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per movies column and the catalog video flag, to confirm only video is constant."""
    return PR.distinct_counts(FL.reconcile(_matched(spark, data_dir), extra=("video",)))


def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per original language, missing ones included."""
    return PR.value_counts(_movies(spark, data_dir), ["original_language"])


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per distinct record Language value, keeping single values and lists apart."""
    films = FL.add_parsed_values(FL.clean_wiki_records_with_types(records(spark, data_dir)))
    matched = FL.matched_films(films, FL.clean_catalog(catalog(spark, data_dir)))
    kept = matched.filter(~FL.date_conflict())
    kind = F.col("type__Language")
    is_list = F.when(kind.isNull() | (kind == "null"), F.lit(None)).otherwise(kind == "array")
    values = F.when(kind.isNull() | (kind == "null"), F.lit(None)).otherwise(F.col("language"))
    return kept.select(is_list.alias("is_list"), values.alias("values")).groupBy("is_list", "values").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- ratings profiles


def rating_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with a user per (film, rating value)."""
    return rating_counts(ratings(spark, data_dir))


def rating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the rating values."""
    return PR.describe_numeric(ratings(spark, data_dir), "rating")


def approx_rating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating summary with sketch-based quartiles, bounded memory at any scale."""
    return PR.describe_numeric(ratings(spark, data_dir), "rating", approximate=True)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values in ten equal-width bins."""
    return PR.equal_width_histogram(ratings(spark, data_dir), "rating", 10)


def ratings_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and value counts of the ratings log."""
    return PR.schema_profile(ratings(spark, data_dir))


def ratings_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows held more than once, with their copy count."""
    return PR.duplicate_rows(ratings(spark, data_dir))


def ratings_orphan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated film ids that no typed catalog row carries, with their rating counts."""
    per_film = (
        ratings(spark, data_dir)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    return anti_join_keys(per_film, "movie_id", FL.clean_catalog(catalog(spark, data_dir)), "id")


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that no rating refers to."""
    return FL.unrated_movies(_movies(spark, data_dir), ratings(spark, data_dir))


# ---------------------------------------------------------------- positional access


def records_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw records in file order."""
    return O.head(records(spark, data_dir), 5, "record_no")


def records_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five raw records in file order."""
    return O.tail(records(spark, data_dir), 5, "record_no")


def records_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records at positions 10 to 14 in file order."""
    return O.slice_rows(records(spark, data_dir), 10, 15, "record_no")


def record_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw record at position 20 in file order."""
    return O.row_at(records(spark, data_dir), 20, "record_no")


def records_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five raw records drawn at random, repeatably for a seed."""
    return O.sample_n(records(spark, data_dir), 5, "record_no", seed)




# ---------------------------------------------------------------- intermediate tables of the refresh


def kept_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that are films (a director key, ``imdb_link``, no ``No. of episodes``), as stored."""
    return FL.kept_records(records(spark, data_dir)).select("record_no", "src_file", "doc")


def merged_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records with synonymous keys merged and values as arrays, before dedupe."""
    return FL.record_fields(FL.kept_records(records(spark, data_dir)))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record widened to one text column per distinct key; absent keys and JSON nulls are ``NULL``.

    Strings stay as they are; lists, numbers and objects become JSON text.
    """
    wide = widen_records(parse_records(records(spark, data_dir)).drop("doc", "src_file"))
    return wide.select("record_no", *[variant_text(F.col(f"`{c}`")).alias(c) for c in wide.columns if c != "record_no"])


def records_to_common_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with one text column per key that a hundredth of all records carry, and its other keys in one map."""
    return widen_common_keys(parse_records(records(spark, data_dir)).drop("doc", "src_file"), 0.01)


def sparse_pruned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records without the columns that are 90% or more null; the parsed fields are always kept."""
    protect = ["record_no", "imdb_id", "box_office_raw", "budget_raw", "release_date_raw", "running_time_raw", "url", "imdb_link", "title"]
    return drop_sparse_columns(FL.clean_wiki_records(records(spark, data_dir)), 0.9, protect)


def movies_without_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with the catalog video flag, after dropping every column that holds a single value."""
    return drop_constant_columns(FL.reconcile(_matched(spark, data_dir), extra=("video",)), protect=["imdb_id", "kaggle_id"])


def matched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (record, catalog row) pair with equal imdb id; shared names carry ``_wiki`` / ``_kaggle`` suffixes."""
    return _matched(spark, data_dir)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film, one count column per observed rating value (rows with a user)."""
    return FL.rating_distribution(ratings(spark, data_dir))


def movies_table_replace(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Replace the movies table once its new content is complete and checked; returns the stored table."""
    tables = VersionedTables(spark, tables_dir or fresh_dir(spark, "movies"))
    tables.replace({"movies": _movies(spark, data_dir)})
    return tables.read("movies")
