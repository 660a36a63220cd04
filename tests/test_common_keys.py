"""Common keys as columns, on records made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from mendframe.operators.records import common_keys, parse_records, widen_common_keys


def test_rare_keys_stay_in_the_map(spark):
    # Every record brings ten keys of its own; half of them have a year.
    junk = F.concat_ws(", ", F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.format_string('"junk%d_%d": %d', "id", i, i)))
    doc = F.concat(F.lit('{"title": ["a", "b"], "Title": "x", "id": 5, '), F.when(F.col("id") % 2 == 0, '"year": null, ').otherwise('"year": 1999, '), junk, F.lit("}"))
    records = parse_records(spark.range(20_000).select("id", doc.alias("doc"))).drop("doc")
    assert common_keys(records, 0.3) == ["Title", "id", "title", "year"]
    wide = widen_common_keys(records, 0.3)
    assert wide.columns == ["id", "Title", "year", "other_keys"]
    row = wide.where("id = 7").first()
    assert (row.Title, row.year, row.other_keys["title"], row.other_keys["id"]) == ("x", "1999", '["a","b"]', "5")
    assert row.other_keys["junk7_3"] == "3" and len(row.other_keys) == 12
    assert wide.agg(F.sum(F.size("other_keys")), F.count("year")).first()[:] == (240_000, 10_000)


def test_no_records(spark):
    empty = parse_records(spark.createDataFrame([], "id long, doc string")).drop("doc")
    assert widen_common_keys(empty, 0.1).columns == ["id", "other_keys"]
