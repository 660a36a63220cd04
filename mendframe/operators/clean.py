"""Generic cleaning operators: keep-first dedupe, sparse-column pruning and strict drops."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Keep, per value of ``keys``, the row with the smallest ``order`` (a column name or expression).

    ``NULL`` keys form one group. ``order`` should be unique within a key for a
    deterministic result. This is an aggregation rather than a window: the
    partial (map-side) aggregate collapses repeated keys before the shuffle,
    so a key that holds a large share of the rows never lands whole on one
    task. Column order is preserved.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), order_col).alias("_first"))
    return picked.select(*[F.col(k) for k in keys], "_first.*").select(*df.columns)


def null_fraction_keep(df: DataFrame, max_null_share: float = 0.9, protect: Iterable[str] = ()) -> list[str]:
    """Columns whose null count is strictly below ``max_null_share`` of the rows, plus ``protect``.

    One aggregate job computes every column's null count.
    """
    protect = set(protect)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]
    row = df.agg(*aggs).first()
    rows = row["__rows"]
    return [c for c in df.columns if c in protect or row[c] < max_null_share * rows]


def drop_sparse_columns(df: DataFrame, max_null_share: float = 0.9, protect: Iterable[str] = ()) -> DataFrame:
    """Drop columns that are ``max_null_share`` or more null; ``protect`` lists columns always kept."""
    keep = null_fraction_keep(df, max_null_share, protect)
    return drop_columns(df, set(df.columns) - set(keep))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns, failing on an unknown name (Spark's ``drop`` silently ignores it)."""
    names = set(names)
    if missing := names - set(df.columns):
        raise KeyError(f"columns not found: {sorted(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])


def drop_constant_columns(df: DataFrame, protect: Iterable[str] = ()) -> DataFrame:
    """Drop columns holding a single value (all ``NULL`` counts as one value); an empty table keeps all.

    One aggregate compares each column's least and greatest value, so no values are shuffled.
    Columns must have an ordered type, as arrays do and maps do not.
    """
    columns = [c for c in df.columns if c not in set(protect)]
    rows = F.count(F.lit(1))

    def constant(name: str) -> Column:
        value = F.col(f"`{name}`")
        return (rows > 0) & ((F.count(value) == 0) | ((F.count(value) == rows) & F.min(value).eqNullSafe(F.max(value))))

    found = df.agg(F.array(*[F.when(constant(c), F.lit(c)) for c in columns])).first()[0]
    return drop_columns(df, [c for c in found if c is not None])
