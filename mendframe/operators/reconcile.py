"""Operators that combine sources: keyed joins, conflict filters and rating-count reshapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conflict(later: Column, later_than: str, earlier: Column, earlier_than: str) -> Column:
    """True where ``later`` is after ``later_than`` and ``earlier`` before ``earlier_than``; ``NULL`` is false."""
    cond = (later > F.lit(later_than).cast("date")) & (earlier < F.lit(earlier_than).cast("date"))
    return F.coalesce(cond, F.lit(False))


def rating_counts(ratings: DataFrame, keys: Sequence[str] = ("movie_id", "rating"), counted: str = "user_id") -> DataFrame:
    """Rows per ``keys`` that have a non-null ``counted`` column; rows with a ``NULL`` key are dropped.

    Partial aggregation runs before the shuffle, so a film holding a large
    share of all ratings is reduced to a few rows per task before it moves.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return ratings.filter(cond).groupBy(*keys).agg(F.count(F.col(counted)).alias("ratings"))


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    counted: str,
    values: Sequence[float],
    prefix: str,
) -> DataFrame:
    """One row per ``index`` with a column ``{prefix}{v}`` counting rows where ``column`` is ``v``.

    Only rows with a non-null ``counted`` column count. This is one
    aggregation with a conditional count per value: partial counts per task,
    then one shuffle by ``index``. ``groupBy().pivot()`` would instead need a
    job to discover the values and a second aggregation over the counts.
    """
    cols = [F.count(F.when(F.col(column) == F.lit(v), F.col(counted))).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(index).agg(*cols)


def anti_join_keys(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no ``other_key`` value.

    ``other`` is first reduced to its distinct keys (a partial aggregate), so a
    hot key on the large side does not skew the join.
    """
    keys = other.select(F.col(other_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    return df.join(keys, df[key] == keys["__k"], "left_anti")


# Rows a key must hold on the large side of a join before its rows are spread over salts.
HOT_KEY_ROWS = 100_000
SALTS = 32
MOST_HOT_KEYS = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Values of ``key`` held by at least ``min_rows`` rows and a ``1 / MOST_HOT_KEYS`` share of ``df``.

    One aggregate, combined on the map side. At most ``MOST_HOT_KEYS`` keys can have such a
    share, so the list that reaches the Spark driver is bounded however large ``df`` is.
    """
    rows = df.count()
    if rows < min_rows:
        return []
    least = max(min_rows, rows / MOST_HOT_KEYS)
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return [r[0] for r in counts.filter(F.col("__rows") >= least).select(key).collect()]


def salted_join(
    spread: DataFrame,
    copied: DataFrame,
    key: str,
    how: str = "inner",
    min_rows: int = HOT_KEY_ROWS,
    salts: int = SALTS,
    hot: list | None = None,
) -> DataFrame:
    """Equi-join ``spread`` (the side that may hold hot keys) with ``copied`` on ``key``.

    Keys with at least ``min_rows`` rows in ``spread`` are hot: their rows get
    a salt from their position in the table, so that identical rows part too, and ``copied``'s rows for those keys are
    repeated once per salt, so a key holding a third of all rows is split over
    ``salts`` tasks instead of one. Every pair still matches exactly once, so
    inner, left-outer (``spread`` on the left) and left-anti results are
    unchanged. Without hot keys this is the plain join. ``hot`` may be given
    when a cheaper input bounds the key counts (e.g. a table ``spread`` was
    derived from one row at a time); otherwise it is computed from ``spread``.
    """
    hot = hot_keys(spread, key, min_rows) if hot is None else hot
    if not hot:
        return spread.join(copied, key, how)
    is_hot = F.coalesce(F.col(key).isin(*hot), F.lit(False))
    salt_of_row = F.pmod(F.monotonically_increasing_id(), F.lit(salts))
    left = spread.withColumn("__salt", F.when(is_hot, salt_of_row).otherwise(F.lit(0)).cast("int"))
    all_salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    right = copied.withColumn("__salt", F.explode(all_salts))
    return left.join(right, [key, "__salt"], how).drop("__salt")
