"""Readers for the film-data inputs, with fixed schemas.

Each reader checks that the required columns exist before any job runs, then
selects them with fixed types, so a renamed or missing column fails fast
instead of turning into a column of ``NULL``. Parquet scans push filters and
prune columns; the Parquet readers add no shuffle.

Raw-file readers cover the same inputs in their original formats: a CSV
export read as all-text, a typed CSV log, and JSON documents one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendframe.sources.spans import csv_effect, json_effect, read_spanning, with_starts

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_no", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)

# The catalog export's 24 columns, in file order; every one is read as text.
CATALOG_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title",
    "video", "vote_average", "vote_count",
)
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS])

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("epoch_seconds", T.LongType()),
        T.StructField("src_file", T.StringType()),
    ]
)


def read_fixed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and return exactly ``schema``'s columns and types; fail if one is missing."""
    df = spark.read.format(fmt).load(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scraped film records: ``record_no``, ``src_file``, ``doc`` (one JSON object as text)."""
    return read_fixed(spark, path, RECORDS_SCHEMA)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The film catalog, every column as text."""
    return read_fixed(spark, path, CATALOG_SCHEMA)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The ratings log: ``user_id``, ``movie_id``, ``rating``, ``epoch_seconds``, ``src_file``."""
    return read_fixed(spark, path, RATINGS_SCHEMA)


# Texts that a CSV export writes for a missing value.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def csv_header(spark: SparkSession, path: str, **options: object) -> T.StructType:
    """The columns that a CSV export's header names, as text; reads the first line only."""
    names = spark.read.options(header=True, **options).csv(path).columns
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def columns_by_name(
    df: DataFrame, schema: T.StructType, rename: dict[str, str] | None = None, fill: dict[str, Column] | None = None
) -> DataFrame:
    """``schema``'s columns taken from text columns by name, missing-value tokens as ``NULL``, cast strictly.

    ``rename`` maps header names to the schema's; ``fill`` gives a value for columns the file
    may lack. Any other missing column fails before a job runs.
    """
    df = df.withColumnsRenamed(rename or {})
    fill = fill or {}
    missing = [f.name for f in schema.fields if f.name not in df.columns and f.name not in fill]
    if missing:
        raise ValueError(f"the CSV header lacks required columns: {missing}")

    def value(field: T.StructField) -> Column:
        if field.name not in df.columns:
            return fill[field.name].alias(field.name)
        text = F.col(f"`{field.name}`")
        found = F.when(~text.isin(*NA_TOKENS), text).cast(field.dataType)
        return (F.coalesce(found, fill[field.name]) if field.name in fill else found).alias(field.name)

    return df.select(*map(value, schema.fields))


def read_dirty_csv(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] = CATALOG_COLUMNS,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """A CSV export with a header, every field as text; quoted fields may span lines.

    Columns are found by their header names, in any order; all files must share one header.
    Corrupt lines stay as rows (for later domain filters) rather than being
    dropped. Many tasks read one file, also where fields hold line breaks (see
    ``mendframe.sources.spans``).
    """
    options = {"escape": '"', "mode": "PERMISSIVE"}
    header = csv_header(spark, path, multiLine=True, **options)
    found = read_spanning(spark, path, "\n", csv_effect, level=0).withColumn("text", F.regexp_replace("text", "\r$", ""))
    # The first record of a file is its header. A file's records begin in its first share.
    first = found.groupBy("src_file").agg(F.min(F.struct("share", "place")).alias("header"))
    rows = found.join(first, "src_file").where((F.struct("share", "place") != F.col("header")) & (F.col("text") != ""))
    fields = F.from_csv("text", header.toDDL(), {**options, "multiLine": "true", "maxCharsPerColumn": "-1"})
    return columns_by_name(rows.select(fields.alias("row")).select("row.*"), T.StructType([T.StructField(c, T.StringType()) for c in columns]), rename)


def read_typed_csv(
    spark: SparkSession, path: str, schema: T.StructType = RATINGS_SCHEMA, rename: dict[str, str] | None = None
) -> DataFrame:
    """A line-oriented CSV log with a header, typed by ``schema`` (splittable, no inference pass).

    Columns are found by their header names, see ``columns_by_name``; without a ``src_file``
    column each row gets its file's path. For a log headed ``userId, movieId, rating,
    timestamp`` pass ``rename=RATINGS_EXPORT_NAMES``.
    """
    raw = spark.read.schema(csv_header(spark, path)).options(header=True, enforceSchema=False, mode="FAILFAST").csv(path)
    return columns_by_name(raw, schema, rename, {"src_file": F.col("_metadata.file_path")})


# The ratings log's header as exported, and this library's names.
RATINGS_EXPORT_NAMES = {"userId": "user_id", "movieId": "movie_id", "timestamp": "epoch_seconds"}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON documents one per line as ``src_file``, ``src_pos``, ``doc``.

    ``src_pos`` is a struct ``(block, row)`` taken at the scan, before any
    shuffle: the byte offset of the file split and an id that rises with the
    line within that split. Ordering by ``(src_file, src_pos)`` is file order,
    however the files were split, so it can drive keep-first dedupe. Documents
    stay text; parse them with ``mendframe.operators.records.parse_records``.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("src_pos"),
        F.col("value").alias("doc"),
    )


def read_record_array(spark: SparkSession, path: str) -> DataFrame:
    """JSON arrays of scraped records as ``record_no`` (position), ``src_file``, ``doc``.

    Many tasks read one file, however the array is laid out: on a single line, pretty-printed or one
    object a line. One array may go on over several files, which then end between two objects, or each
    file may hold its own; positions count on in the order of the paths. Fails if an array is damaged
    or holds anything but objects.
    """
    found = read_spanning(spark, path, "}", json_effect, level=1)
    lead = F.regexp_extract("text", r"^[\s,\[]*", 0)
    doc = F.substring("text", F.length(lead) + 1, F.length("text"))
    records = found.select("src_file", "share", "place", "rest", F.when(F.col("rest"), F.col("text")).otherwise(lead).alias("marks"), F.concat(doc, F.lit("}")).alias("doc"))
    marks = F.regexp_replace("marks", r"\s", "")
    # Before each object stands one mark: the opening bracket or a comma.
    sound = records.agg(
        F.count_if(~F.col("rest")).alias("objects"),
        F.coalesce(F.sum(F.regexp_count(marks, F.lit(","))), F.lit(0)).alias("commas"),
        F.coalesce(F.sum(F.when(~F.col("rest"), F.regexp_count(marks, F.lit(r"\[")))), F.lit(0)).alias("openings"),
        F.count_if(F.when(F.col("rest"), ~marks.rlike(r"^,?[\[\]]*$")).otherwise(~F.col("doc").startswith("{"))).alias("others"),
        F.count_if(F.col("rest") & marks.contains("]")).alias("closings"),
        (F.max("share") + 1).alias("shares"),
    ).first()
    if sound.others or sound.commas + sound.openings != sound.objects or not sound.closings:
        raise ValueError(f"not a JSON array of objects: {path}")
    kept = records.where(~F.col("rest"))
    # One row per share of a file, so this window stays small.
    counts = kept.groupBy("share").agg(F.count("*").alias("objects"))
    starts = counts.select("share", (F.sum("objects").over(Window.orderBy("share")) - F.col("objects")).alias("start"))
    return with_starts(kept, starts, sound.shares).select((F.col("start") + F.col("place")).alias("record_no"), "src_file", "doc")


def read_json_array(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Files that each hold one JSON array of objects, as ``src_file``, ``src_pos``, ``attrs``.

    ``attrs`` is the object as ``map<string, variant>``; ``src_pos`` is its
    position in the array. A file that is not a JSON array of objects fails
    the job (a truncated file would otherwise read as zero rows). One array
    cannot be split, so each file is read by one task and must fit in its
    memory: prefer many files, or JSON lines, for large inputs. ``partitions``
    spreads the objects over that many tasks after the read (one shuffle).
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value")
    )
    arrays = files.select(
        "src_file",
        F.from_json(F.col("value"), "array<map<string,variant>>", {"mode": "FAILFAST"}).alias("objects"),
    )
    checked = arrays.select(
        "src_file",
        F.when(F.col("objects").isNull(), F.raise_error(F.concat(F.lit("not a JSON array: "), F.col("src_file"))))
        .otherwise(F.col("objects"))
        .alias("objects"),
    )
    objects = checked.select("src_file", F.posexplode("objects").alias("src_pos", "attrs"))
    return objects.repartition(partitions) if partitions else objects
