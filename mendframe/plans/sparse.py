"""Sparse-field report of the widened record table.

The record table's columns are the union of all record keys after synonym
renames and the alternate-title fold. This report counts, per resulting
field, the deduplicated records where the field is absent or JSON null, and
applies the rule that keeps a field only while fewer than 90% of records lack
it. Each record contributes a small array of (field, is_null) flags computed
row-locally from its key map; one aggregate then counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.functions import text as T
from mendframe.functions.json import variant_text, variant_text_array
from mendframe.functions.patterns import ALT_TITLE_KEYS
from mendframe.operators.clean import keep_first
from mendframe.operators.records import ATTRS, fold_keys, merged_key
from mendframe.plans import films as FL
from mendframe.sources.sinks import materialize

# Renamed fields of the widened table: target key -> source keys, highest
# priority first; the target's own key, if present, ranks last.
RENAMED_FIELDS = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Producer(s)": ("Produced by", "Producer(s)"),
    "Country": ("Country of origin", "Country"),
    "Production Company(s)": ("Productioncompany ", "Productioncompanies ", "Production Company(s)"),
    "Release Date": ("Released", "Original release", "Release Date"),
    "Running Time": ("Length", "Running Time"),
}
MAX_NULL_SHARE = 0.9


def field_flags(attrs: Column, imdb_id: Column) -> Column:
    """Array of ``struct(field, is_null)`` for every field of one widened record."""
    renamed_sources = {k for keys in RENAMED_FIELDS.values() for k in keys}
    hidden = [*renamed_sources, *ALT_TITLE_KEYS, "imdb_id"]
    plain = F.map_filter(attrs, lambda k, v: ~k.isin(*hidden))
    plain_flags = F.transform(
        F.map_entries(plain),
        lambda e: F.struct(e["key"].alias("field"), F.is_variant_null(e["value"]).alias("is_null")),
    )

    def flag(name: str, is_null: Column) -> Column:
        return F.struct(F.lit(name).alias("field"), is_null.alias("is_null"))

    extra = []
    for target, keys in RENAMED_FIELDS.items():
        winner = merged_key(attrs, keys)
        extra.append(F.when(winner.isNotNull(), flag(target, F.is_variant_null(winner))))
    any_alt = F.size(F.map_filter(attrs, lambda k, v: k.isin(*ALT_TITLE_KEYS))) > 0
    extra.append(F.when(any_alt, flag("alt_titles", F.lit(False))))
    extra.append(flag("imdb_id", imdb_id.isNull()))
    return F.concat(plain_flags, F.filter(F.array(*extra), lambda x: x.isNotNull()))


def field_values(attrs: Column) -> Column:
    """Map from each field of one widened record to its value as ``array<string>``; null values have no entry."""
    hidden = [*{k for keys in RENAMED_FIELDS.values() for k in keys}, *ALT_TITLE_KEYS, "imdb_id", "alt_titles"]
    plain = F.map_filter(attrs, lambda k, v: ~k.isin(*hidden) & ~F.is_variant_null(v))
    renamed = [F.struct(F.lit(target).alias("key"), variant_text_array(merged_key(attrs, keys)).alias("value")) for target, keys in RENAMED_FIELDS.items()]
    merged = F.map_from_entries(F.filter(F.array(*renamed), lambda e: e["value"].isNotNull()))
    return F.map_concat(F.transform_values(plain, lambda k, v: variant_text_array(v)), merged)


def pruned_records(records: DataFrame) -> DataFrame:
    """The widened record table, one map of ``fields`` per deduplicated record, without sparse fields.

    The names of kept fields reach the Spark driver; each is held by over a tenth of the
    records, so there are at most ten times as many as an average record has.
    """
    kept = [row["column_name"] for row in sparse_fields(records).where("kept").select("column_name").collect()]
    attrs = F.col(ATTRS)
    alt_titles = fold_keys(attrs, ALT_TITLE_KEYS)
    if "alt_titles" not in kept:
        alt_titles = F.when(F.lit(False), alt_titles)
    fields = F.map_filter(field_values(attrs), lambda k, v: k.isin(*kept))
    imdb_id = T.extract_imdb_id(variant_text(attrs[FL.LINK_KEY]))
    wide = FL.kept_records(records).select("record_no", imdb_id.alias("imdb_id"), fields.alias("fields"), alt_titles.alias("alt_titles"))
    return keep_first(wide, ["imdb_id"], "record_no")


def sparse_fields(records: DataFrame) -> DataFrame:
    """Per field: ``rows`` (deduplicated records), ``nulls`` (absent or null) and ``kept``."""
    kept = FL.kept_records(records)
    imdb_id = T.extract_imdb_id(variant_text(F.col(ATTRS)[FL.LINK_KEY]))
    per_record = kept.select("record_no", imdb_id.alias("imdb_id"), F.col(ATTRS))
    per_record = per_record.select("record_no", "imdb_id", field_flags(F.col(ATTRS), F.col("imdb_id")).alias("flags"))
    deduped = keep_first(per_record, ["imdb_id"], "record_no")
    flags = deduped.select(F.inline("flags")).groupBy("field")
    # One small row per field, kept so that the records are parsed once for the row count and the report.
    counted = materialize(flags.agg(F.count(F.lit(1)).alias("flagged"), F.count_if(~F.col("is_null")).alias("values")))
    # Every record has exactly one imdb_id flag.
    ids = counted.where("field = 'imdb_id'").first()
    rows = F.lit(ids.flagged if ids else 0).cast("bigint")
    return counted.select(
        F.col("field").alias("column_name"),
        rows.alias("rows"),
        (rows - F.col("values")).alias("nulls"),
        ((rows - F.col("values")) < F.lit(MAX_NULL_SHARE) * rows).alias("kept"),
    )
