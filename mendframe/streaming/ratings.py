"""Structured Streaming jobs over arriving rating files.

Both jobs read a folder where rating files land and run with an
``availableNow`` trigger: each start processes every file not yet processed
and stops, so a daily scheduler can call them, and a stopped run resumes
from its checkpoint. No watermark is set, so late ratings are never dropped.

* ``stream_into_table`` appends each new file's rows to a table through the
  file sink, whose commit log makes every file land exactly once.
* ``stream_rating_counts`` keeps running counts per (film, rating) in the
  streaming state store and writes each batch's changed counts to a table
  partitioned by batch id; rewriting a replayed batch replaces its partition,
  and ``read_rating_counts`` takes the newest count per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendframe.operators.reconcile import rating_counts
from mendframe.sources.tables import RATINGS_SCHEMA, columns_by_name, csv_header

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each batch saves only its changes instead of whole files, and no key is looked up once more just to count the keys.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arrivals(
    spark: SparkSession,
    source: str,
    schema: T.StructType = RATINGS_SCHEMA,
    fmt: str = "parquet",
    files_per_batch: int = 1,
) -> DataFrame:
    """A stream of the rows of files landing under ``source`` (a folder or glob).

    CSV columns are found by their header names, so ``source`` must hold a file when the stream
    starts, and later files must have the same header. A ``src_file`` value missing from a
    file is filled with the path of the file the row arrived in.
    """
    if fmt == "csv":
        arriving = spark.readStream.schema(csv_header(spark, source)).options(header=True, enforceSchema=False, maxFilesPerTrigger=files_per_batch)
        return columns_by_name(arriving.csv(source), schema, fill={"src_file": F.col("_metadata.file_path")})
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source)
    cols = []
    for f in schema.fields:
        col = F.col(f.name)
        if f.name == "src_file":
            col = F.coalesce(col, F.col("_metadata.file_path")).alias("src_file")
        cols.append(col)
    return stream.select(*cols)


def stream_into_table(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
) -> None:
    """Append every not-yet-processed landed file to the table at ``table_path``, exactly once."""
    stream = read_arrivals(spark, source, fmt=fmt, files_per_batch=files_per_batch)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


def stream_rating_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    state_partitions: int | None = None,
    state_store: str | None = ROCKSDB_STATE_STORE,
) -> None:
    """Keep counts per (movie_id, rating) of rows with a user, updating them as files land.

    ``state_partitions`` fixes the number of state-store partitions when the
    query is first started; by default the session's shuffle partition count
    is used. ``state_store`` names the state-store provider (RocksDB by
    default, which keeps large state off the JVM heap; ``None`` keeps the
    session's). Both are recorded in the checkpoint, so restarts keep them.
    With RocksDB the stream's progress reports give no total number of keys.
    """
    counts = rating_counts(read_arrivals(spark, source, fmt=fmt, files_per_batch=files_per_batch))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_store is not None:
        settings["spark.sql.streaming.stateStore.providerClass"] = state_store
    if state_store == ROCKSDB_STATE_STORE:
        settings |= ROCKSDB_SETTINGS
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    query.awaitTermination()


def read_rating_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current counts: the newest value of each (movie_id, rating) across batches."""
    changes = spark.read.parquet(table_path)
    return changes.groupBy("movie_id", "rating").agg(F.max_by("ratings", "batch_id").alias("ratings"))


COMPACTED = -1


def counts_version(spark: SparkSession, folder: str) -> str:
    """The newest complete version of the changes table kept under ``folder``, or the first if none is complete."""
    complete = [path for path, done in _versions(spark, folder) if done]
    return max(complete, default=f"{folder}/v000000")


def compact_rating_counts(spark: SparkSession, folder: str) -> str:
    """Write a new version of the changes table with one row per (movie_id, rating), its newest count.

    Pass ``counts_version(spark, folder)`` as ``table_path`` when streaming and reading. The old
    version stays whole until its owner deletes it, and a version counts only once complete, so a
    stop loses nothing. Run it between two runs of the stream. Compacted rows rank before every
    batch: a batch that the stream repeats after a stop brings the same counts again.
    """
    newest = read_rating_counts(spark, counts_version(spark, folder)).withColumn("batch_id", F.lit(COMPACTED).cast("bigint"))
    number = 1 + max(int(path[-6:]) for path, _ in _versions(spark, folder))
    newest.write.partitionBy("batch_id").parquet(f"{folder}/v{number:06d}")
    return f"{folder}/v{number:06d}"


def _versions(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Every version's path and whether Spark marked it as complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.globStatus(path(f"{folder}/v*")) or []]
    return [(f"{folder}/{name}", fs.exists(path(f"{folder}/{name}/_SUCCESS"))) for name in names]
