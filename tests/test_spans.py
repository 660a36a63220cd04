"""Records that run across lines and splits, read by many tasks, against readers that take a file whole."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from mendframe.sources import spans
from mendframe.sources import tables as TB


@pytest.fixture()
def small_splits(spark):
    """Splits of 400 bytes, so that borders fall into all kinds of places."""
    old = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name, value in zip(old, ("400", "1"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def made_up_docs(n):
    random.seed(n)
    texts = ["a", "}", "{", '"x"', "\\", "],[", "\n", "é", '\\"', "{" * 30]
    return [{"n": i, "t": random.choice(texts) * (i % 7), "o": {"a": [{}, random.choice(texts)]}} for i in range(n)]


@pytest.mark.parametrize("layout", [{}, {"indent": 2}, {"separators": (",", ":")}], ids=["one line", "pretty-printed", "compact"])
@pytest.mark.parametrize("sent", [1_000_000, 0], ids=["starts sent to all", "pieces dealt by share"])
def test_any_json_array_is_read_by_many_tasks(spark, scratch, small_splits, monkeypatch, layout, sent):
    monkeypatch.setattr(spans, "SENT_SHARES", sent)
    docs = made_up_docs(150)
    # One element is longer than several splits.
    docs[70]["t"] = 'long "}{" ' * 300
    write(f"{scratch}/a.json", json.dumps(docs, **layout))
    found = TB.read_record_array(spark, f"{scratch}/a.json")
    assert sorted((r.record_no, json.loads(r.doc)["n"]) for r in found.collect()) == [(i, i) for i in range(150)]
    assert [json.loads(r.doc) for r in found.orderBy("record_no").collect()] == docs
    shares = spans.read_spanning(spark, f"{scratch}/a.json", "}", spans.json_effect, 1)
    assert shares.select("share").distinct().count() > 10


def test_arrays_in_several_files_count_on(spark, scratch, small_splits):
    docs = made_up_docs(40)
    for name, part in (("a", docs[:25]), ("b", []), ("c", docs[25:])):
        write(f"{scratch}/{name}.json", json.dumps(part))
    assert [json.loads(r.doc) for r in TB.read_record_array(spark, scratch).orderBy("record_no").collect()] == docs


# Made-up damaged arrays: cut short in several places, a comma missing, and elements that are no objects.
@pytest.mark.parametrize("text", ['[{"a": 1}, {"b": ', '[{"a": 1}, {"b": "x', '[{"a": 1}', '[{"a": 1} {"a": 2}]', '[{"a": 1}, 5]', '[5, {"a": 1}]', "5", ""])
def test_damaged_arrays_are_refused(spark, scratch, text):
    write(f"{scratch}/a.json", text)
    with pytest.raises(ValueError, match="not a JSON array"):
        TB.read_record_array(spark, f"{scratch}/a.json").collect()


FIELDS = ["", "a", "x,y", 'q"q', "l1\nl2", "\n", '"', 'a\r\nb"', " sp ", "é", ',"', "long\n" * 150]


@pytest.mark.parametrize("ending", ["\n", "\r\n", ""])
def test_csv_with_line_breaks_equals_the_reader_of_whole_files(spark, scratch, small_splits, ending):
    random.seed(8)
    text = io.StringIO()
    writer = csv.writer(text, lineterminator=ending or "\n")
    writer.writerows([["c1", "c2", "c3"], *[[random.choice(FIELDS) for _ in range(3)] for _ in range(250)]])
    for name in "ab":
        write(f"{scratch}/{name}.csv", text.getvalue() if ending else text.getvalue()[:-1])
    schema = "c1 string, c2 string, c3 string"
    whole = spark.read.schema(schema).options(header=True, multiLine=True, escape='"').csv(scratch)
    found = TB.read_dirty_csv(spark, scratch, ("c1", "c2", "c3"))

    def bag(df):
        # The other reader writes all line breaks of a file alike, also those within fields.
        alike = [F.replace(c, F.lit("\r\n"), F.lit("\n")).alias(c) if ending == "\r\n" else c for c in df.columns]
        return sorted(map(repr, df.select(*alike).collect()))

    assert bag(found) == bag(whole) and found.count() == 500


def test_a_quote_inside_a_plain_field_is_text(spark, scratch, small_splits):
    lines = ["c1,c2", *[f'5" disk {i},x' for i in range(60)], 'open "" quote,"a\nb"']
    write(f"{scratch}/a.csv", "\n".join(lines) + "\n")
    found = TB.read_dirty_csv(spark, f"{scratch}/a.csv", ("c1", "c2"))
    assert found.count() == 61 and found.where(F.col("c2") == "a\nb").count() == 1
