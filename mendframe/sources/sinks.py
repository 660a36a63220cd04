"""Table writers: replace, create-once, append, reload and audited reload.

A table is a Parquet directory (or any file format Spark writes). Writes go
through Spark's commit protocol: a task that is retried, or an executor that
is lost, never leaves its rows twice, and a failed job commits nothing new.

``replace_table`` can validate first: it materialises the result with a
reliable ``checkpoint`` in the shared checkpoint folder, so every check in the
plan (strict casts, JSON-object checks) runs before the old table is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mendframe.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` fully into the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_table(df: DataFrame, path: str, validate: bool = True, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df``; rerunning gives the same table.

    With ``validate``, ``df`` is evaluated before anything is written, so a
    failing check leaves the previous table as it was. Returns the data written.
    """
    data = materialize(df) if validate else df
    data.write.mode("overwrite").format(fmt).save(path)
    return data


def create_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create the table at ``path``; fail, leaving it untouched, if it already exists."""
    df.write.mode("errorifexists").format(fmt).save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path`` (created if absent); existing rows stay."""
    df.write.mode("append").format(fmt).save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table directory exists at ``path``, on whichever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current content of the table at ``path``."""
    return spark.read.format(fmt).load(path)


def audited_reload(df: DataFrame, path: str, table_name: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and report rows read versus rows stored.

    The rows read are counted by an observation on the write itself (no second
    pass over the source); the rows stored are counted from the table after
    the commit. Returns ``table_name, source_rows, rows_written, matches``.
    """
    seen = Observation(f"reload_{table_name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    source_rows = seen.get["rows"]
    stored = read_table(df.sparkSession, path, fmt).agg(F.count(F.lit(1)).alias("rows_written"))
    return stored.select(
        F.lit(table_name).alias("table_name"),
        F.lit(source_rows).cast("bigint").alias("source_rows"),
        F.col("rows_written"),
        (F.col("rows_written") == F.lit(source_rows)).alias("matches"),
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to a database table over JDBC, each task on its own connection.

    ``mode`` is ``overwrite`` (replace), ``errorifexists`` (create once) or
    ``append``. ``partitions`` caps concurrent connections; credentials come
    from ``properties`` (``user``, ``password``, ``driver``). JDBC writes are
    not atomic: pair a replace with ``audited_reload``-style counting of the
    stored rows.
    """
    data = df.coalesce(partitions) if partitions else df
    writer = data.write.mode(mode).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties or {})


def table_row_count(spark: SparkSession, path: str, table_name: str, fmt: str = "parquet") -> DataFrame:
    """One row ``table_name, rows_written`` counted from the stored table."""
    return read_table(spark, path, fmt).agg(
        F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")
    )
