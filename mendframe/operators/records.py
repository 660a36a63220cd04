"""Operators over ragged JSON records.

A ragged record table has one JSON object per row. ``parse_records`` turns the
text into an ``attrs`` column of type ``map<string, variant>``; the other
operators filter on key presence, merge synonymous keys, fold groups of keys
into one map and profile which keys occur with which JSON types. All of them
are row-local (no shuffle) except the profiles, which aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.functions.json import json_type, parse_object, variant_text, variant_text_array

ATTRS = "attrs"


def parse_records(df: DataFrame, doc_col: str = "doc", attrs_col: str = ATTRS) -> DataFrame:
    """Add ``attrs``, the parsed ``doc``; the job fails if a doc is not a JSON object."""
    return df.withColumn(attrs_col, F.explode_outer(parse_object(F.col(doc_col))))


def has_key(attrs: Column, key: str) -> Column:
    """True where the record carries ``key``, whatever its value (JSON null included)."""
    return F.map_contains_key(attrs, F.lit(key))


def filter_by_keys(
    df: DataFrame,
    any_of: Iterable[str] = (),
    all_of: Iterable[str] = (),
    none_of: Iterable[str] = (),
    attrs_col: str = ATTRS,
) -> DataFrame:
    """Keep records that carry at least one of ``any_of``, all of ``all_of`` and none of ``none_of``.

    Presence is tested, not value: a key holding JSON null is present.
    """
    attrs = F.col(attrs_col)
    cond = F.lit(True)
    any_of = list(any_of)
    if any_of:
        any_cond = has_key(attrs, any_of[0])
        for k in any_of[1:]:
            any_cond = any_cond | has_key(attrs, k)
        cond = cond & any_cond
    for k in all_of:
        cond = cond & has_key(attrs, k)
    for k in none_of:
        cond = cond & ~has_key(attrs, k)
    return df.filter(cond)


def fold_keys(attrs: Column, keys: Sequence[str]) -> Column:
    """Map of the present ``keys`` to their values as ``array<string>``; ``NULL`` when none is present.

    A string becomes one element, a list keeps its elements, another value
    becomes its JSON text, and JSON null gives a ``NULL`` entry.
    """
    picked = F.map_filter(attrs, lambda k, v: k.isin(*keys))
    as_text = F.transform_values(picked, lambda k, v: variant_text_array(v))
    return F.when(F.size(picked) > 0, as_text)


def merged_key(attrs: Column, keys: Sequence[str]) -> Column:
    """Variant of the first present key among ``keys`` (highest priority first); a JSON null wins."""
    return F.coalesce(*[attrs[k] for k in keys])


def record_attributes(df: DataFrame, id_col: str, attrs_col: str = ATTRS) -> DataFrame:
    """One row per (record, key): ``key``, ``value_type``, ``value_text`` and ``array_size``."""
    exploded = df.select(F.col(id_col), F.explode(F.col(attrs_col)).alias("key", "value"))
    schema = F.schema_of_variant(F.col("value"))
    return exploded.select(
        F.col(id_col),
        F.col("key"),
        json_type(F.col("value")).alias("value_type"),
        F.when(schema == "STRING", F.variant_get(F.col("value"), "$", "string")).alias("value_text"),
        F.when(schema.startswith("ARRAY"), F.size(F.try_variant_get(F.col("value"), "$", "array<variant>"))).alias(
            "array_size"
        ),
    )


def key_profile(df: DataFrame, attrs_col: str = ATTRS) -> DataFrame:
    """Per distinct key: how many records carry it, split by the JSON type of the value."""
    exploded = df.select(F.explode(F.col(attrs_col)).alias("key", "value"))
    kind = json_type(F.col("value"))
    return exploded.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kind == "string").alias("string_values"),
        F.count_if(kind == "array").alias("array_values"),
        F.count_if(kind == "null").alias("null_values"),
        F.count_if(~kind.isin("string", "array", "null")).alias("other_values"),
    )


def record_keys(df: DataFrame, attrs_col: str = ATTRS) -> list[str]:
    """The distinct keys over all records, sorted; one aggregate job, only key names reach the Spark driver."""
    keys = df.select(F.explode(F.map_keys(F.col(attrs_col))).alias("key")).distinct().orderBy("key")
    return [r["key"] for r in keys.collect()]


def widen_records(df: DataFrame, keys: Sequence[str] | None = None, attrs_col: str = ATTRS) -> DataFrame:
    """One column per record key (the union of keys when ``keys`` is ``None``); absent keys and JSON nulls are ``NULL``.

    Values stay ``variant``. Column names are the keys; keys that differ only
    by case get a ``#n`` suffix so that the columns stay distinct in a
    case-insensitive session.
    """
    keys = list(record_keys(df, attrs_col) if keys is None else keys)
    seen: dict[str, int] = {}
    cols = []
    for k in keys:
        n = seen.get(k.lower(), 0)
        seen[k.lower()] = n + 1
        name = k if n == 0 else f"{k}#{n}"
        v = F.col(attrs_col)[k]
        cols.append(F.when(~F.is_variant_null(v), v).alias(name))
    others = [F.col(c) for c in df.columns if c != attrs_col]
    return df.select(*others, *cols)


# Keys that the sketch of key counts follows and reports. Its counts are off by less than a ten-thousandth of all keys.
TRACKED_KEYS, REPORTED_KEYS = 100_000, 10_000


def common_keys(df: DataFrame, share: float, attrs_col: str = ATTRS) -> list[str]:
    """The keys that at least a ``share`` of the records carry, sorted.

    A sketch of fixed size finds the candidates, a second pass counts those exactly. However many
    keys occur, only common ones reach the Spark driver.
    """
    keys = df.select(F.explode(F.map_keys(F.col(attrs_col))).alias("key"))
    total = df.count()
    top = keys.agg(F.expr(f"approx_top_k(key, {REPORTED_KEYS}, {TRACKED_KEYS})").alias("top")).first()["top"] if total else []
    # The sketch may count a key too high or too low by a small part of all keys.
    likely = [found["item"] for found in top or [] if found["count"] >= share * total / 2]
    if not likely:
        return []
    counted = keys.where(F.col("key").isin(*likely)).groupBy("key").count().where(F.col("count") >= share * total)
    return sorted(row["key"] for row in counted.collect())


def widen_common_keys(df: DataFrame, share: float, rest: str = "other_keys", attrs_col: str = ATTRS) -> DataFrame:
    """One text column per key that at least a ``share`` of the records carry; all other keys stay in the map ``rest``.

    Lists, numbers and objects become JSON text. An absent key and a JSON null are null in a column; in the map
    a JSON null has an entry without a value. Keys that differ from an existing or earlier column only by case stay in the map too.
    """
    taken = {name.lower() for name in df.columns} | {rest.lower()}
    columns = []
    for key in common_keys(df, share, attrs_col):
        if key.lower() not in taken:
            taken.add(key.lower())
            columns.append(key)
    attrs = F.col(attrs_col)
    others = F.map_filter(attrs, lambda key, _: ~key.isin(*columns)) if columns else attrs
    return df.select(
        *[name for name in df.columns if name != attrs_col],
        *[variant_text(attrs[key]).alias(key) for key in columns],
        F.transform_values(others, lambda _, value: variant_text(value)).alias(rest),
    )


__all__ = [
    "common_keys",
    "widen_common_keys",
    "record_keys",
    "widen_records",
    "ATTRS",
    "parse_records",
    "has_key",
    "filter_by_keys",
    "fold_keys",
    "merged_key",
    "record_attributes",
    "key_profile",
    "variant_text",
    "variant_text_array",
]
