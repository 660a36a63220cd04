"""Column functions over JSON documents held as text.

A document is parsed once into ``map<string, variant>``. Keeping values as
variants preserves what a plain string map loses: whether a value was a JSON
string, a list, a number or an explicit ``null`` (a JSON null is a variant null,
not SQL ``NULL``, so key presence and "present but null" stay distinguishable).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOC_MAP_TYPE = "map<string,variant>"


def parse_object(doc: Column, what: str = "document") -> Column:
    """Parse JSON text into an array of one ``map<string, variant>``, failing the job on bad input.

    The lambda binds the parsed value, so the checks do not parse again; unfold the array
    with ``explode_outer``, which keeps the optimizer from copying the parse into filters.

    Malformed JSON fails through ``FAILFAST``; valid JSON that is not an object
    (an array, a string, a number) fails through ``raise_error``. If a key
    occurs twice in one object, its last occurrence wins.
    """

    def last_wins(parsed: Column) -> Column:
        entries = F.map_entries(parsed)
        distinct_keys = F.array_distinct(F.map_keys(parsed))
        return F.map_from_arrays(
            distinct_keys,
            F.transform(distinct_keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"]),
        )

    def checked(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        return (
            F.when(doc.isNull(), F.lit(None))
            .when(parsed.isNull(), F.raise_error(F.lit(f"{what} is not a JSON object")))
            # Duplicate keys are rare; only those rows pay for the last-wins rebuild.
            .when(F.size(keys) != F.size(F.array_distinct(keys)), last_wins(parsed))
            .otherwise(parsed)
        )

    return F.transform(F.array(F.from_json(doc, DOC_MAP_TYPE, {"mode": "FAILFAST"})), checked)


def json_type(value: Column) -> Column:
    """JSON type of a variant: string, array, number, boolean, object or null.

    SQL ``NULL`` (an absent key) stays ``NULL``.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def variant_text(value: Column) -> Column:
    """A string value as itself, any other non-null value as its JSON text."""
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None))
        .when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def variant_text_array(value: Column) -> Column:
    """Make a string-or-list value an ``array<string>``.

    A list keeps its elements (non-string elements become JSON text, null
    elements stay null); a string becomes a one-element array; any other value
    becomes its JSON text as one element; an absent key or JSON null is ``NULL``.
    """
    as_list = F.try_variant_get(value, "$", "array<string>")
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None))
        .when(as_list.isNotNull(), as_list)
        .otherwise(F.array(variant_text(value)))
    )
