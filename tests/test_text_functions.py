"""Edge cases of the free-text parsers, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mendframe.functions import text as T

NBSP = "\u00a0"  # a no-break space, as scraped text often holds


def _apply(spark, fn, values, array_input=True):
    rows = [(i, v) for i, v in enumerate(values)]
    schema = "i int, v array<string>" if array_input else "i int, v string"
    df = spark.createDataFrame(rows, schema)
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


BOX_OFFICE = [
    (["$21.5 million"], 21500000.0),
    (["US$1.5 Billion"], 1500000000.0),
    (["$3 millon"], 3000000.0),
    (["$1,234,567"], 1234567.0),
    (["$10–12 million"], 12000000.0),
    (["$10-$12 million"], 12000000.0),
    (["$5 million (1999–2000)"], None),
    (["$7", "million"], 7000000.0),
    (["$1", "5 million"], 15000000.0),
    (["$4[2] million"], None),
    (["$1.234"], 1.234),
    (["$1.234.567"], None),
    (["$1,234 million"], None),
    (["$500"], None),
    (["£3 million"], None),
    ([f"${NBSP}2.5{NBSP}million"], 2500000.0),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", BOX_OFFICE)
def test_box_office(spark, raw, expected):
    assert _apply(spark, T.parse_box_office, [raw]) == [expected]


BUDGET = [
    (["$1", "5 million"], None),
    (["$4[2] million"], 4000000.0),
    (["$12 million [3]"], 12000000.0),
    (["$10–12 million"], 12000000.0),
    (["US$ 60 million"], 60000000.0),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", BUDGET)
def test_budget(spark, raw, expected):
    assert _apply(spark, T.parse_budget, [raw]) == [expected]


DATES = [
    (["July 11, 1990"], dt.date(1990, 7, 11)),
    (["1990-07-04"], dt.date(1990, 7, 4)),
    (["1990/07/04"], dt.date(1990, 7, 4)),
    (["July 1990"], dt.date(1990, 7, 1)),
    (["11 July 1990"], dt.date(1990, 7, 1)),
    (["July 4, 1996"], dt.date(1996, 1, 1)),
    (["july 11, 1990"], dt.date(1990, 1, 1)),
    (["1989 (festival), July 11, 1990"], dt.date(1989, 1, 1)),
    (["February 31, 2001"], None),
    (["1990-13-04"], None),
    ([f"July{NBSP}11,{NBSP}1990"], dt.date(1990, 7, 11)),
    (["TBA"], None),
    (["0000"], None),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", DATES)
def test_release_date(spark, raw, expected):
    assert _apply(spark, T.parse_release_date, [raw]) == [expected]


DURATIONS = [
    (["102 minutes"], 102.0),
    (["1 hour 30 minutes"], 90.0),
    (["1h 30m"], 90.0),
    (["2 hours"], 120.0),
    (["1 hour and 30 minutes"], 60.0),
    (["90–95 minutes"], 95.0),
    (["100 Minutes"], 0.0),
    (["unknown"], 0.0),
    (["1", "20 min"], 120.0),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", DURATIONS)
def test_running_time(spark, raw, expected):
    assert _apply(spark, T.parse_running_time, [raw]) == [expected]


def test_imdb_id(spark):
    links = ["https://x/title/tt1234567/", "https://x/title/tt12345678/", "https://x/none/", None]
    assert _apply(spark, T.extract_imdb_id, links, array_input=False) == ["tt1234567", "tt1234567", None, None]


def test_plain_minutes(spark):
    texts = ["90 min", "M", "  m", "1 h 30 m", "about 90 min", "90 min"]
    assert _apply(spark, T.starts_with_minutes, texts, array_input=False) == [True, True, True, False, False, True]


def test_strict_and_lenient_casts(spark):
    import datetime as dt

    from mendframe.functions.casts import lenient_cast, strict_cast, strict_date

    df = spark.createDataFrame([("12", "2001-02-03"), ("x", None)], "n string, d string")
    assert [r[0] for r in df.select(lenient_cast(F.col("n"), "bigint")).collect()] == [12, None]
    good = df.filter(F.col("n") == "12")
    assert good.select(strict_cast(F.col("n"), "bigint", "n")).first()[0] == 12
    assert good.select(strict_date(F.col("d"), "yyyy-MM-dd", "d")).first()[0] == dt.date(2001, 2, 3)
    assert df.filter(F.col("d").isNull()).select(strict_date(F.col("d"), "yyyy-MM-dd", "d")).first()[0] is None
    with pytest.raises(Exception, match="bad bigint in n"):
        df.select(strict_cast(F.col("n"), "bigint", "n")).collect()
    guarded = df.select(strict_cast(F.col("n"), "bigint", "n", guard=F.col("n") == "12")).collect()
    assert [r[0] for r in guarded] == [12, None]
