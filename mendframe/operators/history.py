"""What earlier rows of the same key add up to, for keys that may hold any share of all rows.

A window over a key runs in one task, however many rows the key has. So the rows of busy keys are
cut into slices of time first. Each slice adds up its own rows, and one small sum per slice carries over
what stands before it. Keys with few rows need neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendframe.sources.sinks import materialize

# A key with more rows is cut into slices.
BUSY_ROWS = 1_000_000
SLICES = 64


def busy_keys(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Keys with more than ``BUSY_ROWS`` rows, and the values of ``order`` that cut each one's rows into about equal slices."""
    busy = rows.groupBy(key).count().where(F.col("count") > BUSY_ROWS).select(key)
    shares = [part / SLICES for part in range(1, SLICES)]
    # Stored, since the cuts are approximate and must stay the same for all who use them.
    return materialize(rows.join(F.broadcast(busy), key).groupBy(key).agg(F.percentile_approx(order, shares).alias("__cuts")))


def in_slices(rows: DataFrame, busy: DataFrame, key: str, order: str, how: str) -> DataFrame:
    number = F.size(F.filter("__cuts", lambda cut: cut < F.col(order)))
    return rows.join(F.broadcast(busy), key, how).withColumn("__slice", F.when(F.col("__cuts").isNull(), 0).otherwise(number)).drop("__cuts")


def earlier_than_row(order: str, *keys: str | Column) -> Window:
    """The rows of the same ``keys`` with a smaller ``order``."""
    return Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)


def add_earlier(df: DataFrame, key: str, order: str, value: str, name: str, rows: DataFrame, busy: DataFrame) -> DataFrame:
    """Add ``{name}_count`` and ``{name}_sum``: number and sum of ``value`` over the key's rows with a smaller ``order``.

    The sum is null where there are none. ``rows`` has the same keys, orders and values as ``df``, and
    costs less to read again; ``busy`` comes from ``busy_keys``.
    """
    count, total = f"{name}_count", f"{name}_sum"
    slices = in_slices(rows, busy, key, order, "inner").groupBy(key, "__slice").agg(F.count("*").alias("__count"), F.sum(value).alias("__sum"))
    # At most SLICES rows for each busy key.
    before = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "__slice", F.sum("__count").over(before).alias("__count"), F.sum("__sum").over(before).alias("__sum"))
    here = earlier_than_row(order, key, "__slice")
    own = in_slices(df, busy, key, order, "left").withColumns({count: F.count("*").over(here), total: F.sum(value).over(here)})
    both = own.join(F.broadcast(carried), [key, "__slice"], "left")
    return both.withColumns({
        count: F.col(count) + F.coalesce("__count", F.lit(0)),
        total: F.coalesce(F.col(total) + F.col("__sum"), total, "__sum"),
    }).drop("__slice", "__count", "__sum")
