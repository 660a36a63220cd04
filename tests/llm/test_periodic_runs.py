"""Periodic runs against definitions tried out in full, on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mendframe.llm import periodic_runs as P


def longest_lyndon(words):
    """By definition: a Lyndon word is smaller than all its proper suffixes."""
    return [
        max(j - i for j in range(i + 1, len(words) + 1) if all(words[i:j] < words[k:j] for k in range(i + 1, j))) for i in range(len(words))
    ]


def all_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(shortest, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_lyndon_lengths_under_both_orders():
    random.seed(1)
    for _ in range(1500):
        words = [random.randint(0, random.choice([1, 2, 4])) for _ in range(random.randint(0, 13))]
        for order in (words, [-w for w in words]):
            assert P.lyndon_lengths(order) == longest_lyndon(order)


def test_runs_of_any_length():
    random.seed(2)
    for _ in range(1500):
        words = []
        while len(words) < random.randint(0, 60):
            words += [str(random.randint(0, 3)).encode() for _ in range(random.randint(1, 11))] * random.choice([1, 1, 2, 3])
        for shortest in (2, 5, 12):
            found = P.find_runs(words, shortest)
            assert sorted((s, n, q) for s, n, q in found) == sorted((s, n, q) for s, n, q in all_runs(words, shortest)), words


def test_long_runs_take_little_time():
    assert P.find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert P.find_runs([b"x", *[b"a", b"b", b"c"] * 30_000]) == [(1, 90_000, 3)]


def test_digests_and_collapsing_of_odd_rows(spark):
    menu = "home news sport " * 6
    texts = [None, "", " \n", "a b", f"start {menu}end", f"start {menu}end", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, start string").repartition(3)
    rows = {r.doc_id: r for r in P.run_digests(docs).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].n_runs for i in range(7)] == [0, 0, 0, 0, 1, 1, 1]
    assert tuple(rows[4])[2:6] == (1, 18, 3, 6000) and tuple(rows[4])[1:] == tuple(rows[5])[1:]
    assert tuple(rows[0])[2:6] == (None,) * 4 and rows[0].collapsed_sha256 == rows[1].collapsed_sha256
    short = {r.doc_id: r for r in docs.select("doc_id", P.collapse(F.col("text")).alias("text"), P.runs(F.col("text")).alias("runs")).collect()}
    assert short[4].text == "start home news sport end" and short[6].text == "x" and short[0].text == ""
    assert [tuple(r) for r in short[4].runs] == [(1, 18, 3)]
    assert P.run_digests(docs.limit(0)).count() == 0
