"""Exact ranks and quartiles against sorting the whole column."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mendframe.operators import selection
from mendframe.operators.profile import describe_numeric


def test_ranks_of_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(selection, "FETCHED", 20)
    # Every value once, of very different sizes and in no order.
    df = spark.range(200_000, numPartitions=8).select(F.exp(F.pmod(F.col("id") * 7919, F.lit(200_000)) / 300).alias("v"))
    ranks = [0, 1, 49_999, 100_000, 199_999, 200_000]
    found = selection.values_at(df, "v", ranks, 200_000)
    assert sorted(found) == ranks[:-1]
    assert all(math.isclose(found[rank], math.exp(rank / 300), rel_tol=1e-12) for rank in ranks[:-1])


@pytest.mark.parametrize("kept", [3, 2_000])
def test_ranks_with_ties_and_nulls(spark, monkeypatch, kept):
    monkeypatch.setattr(selection, "FETCHED", kept)
    random.seed(1)
    values = [random.choice([0, 1, 1, 1, 5, random.randint(-50, 50)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in [*values, None, None]], "v int").repartition(5)
    ordered = sorted(values)
    ranks = [0, 7, 500, 1499, 1500, 2250, 2999]
    assert selection.values_at(df, "v", ranks, 3000) == {rank: ordered[rank] for rank in ranks}


def test_ranks_beside_two_values_that_hold_nearly_all_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "FETCHED", 1)
    df = spark.range(200_001, numPartitions=4).select(F.when(F.col("id") < 100_000, 0.0).when(F.col("id") > 100_000, 1.0).otherwise(0.5).alias("v"))
    assert selection.values_at(df, "v", [99_999, 100_000, 100_001], 200_001) == {99_999: 0.0, 100_000: 0.5, 100_001: 1.0}


@pytest.mark.parametrize("n", [0, 1, 2, 5, 1001])
def test_quartiles_equal_the_built_in_ones(spark, n):
    df = spark.range(n).select((F.col("id") * F.col("id") / 7).alias("a.b"))
    row = describe_numeric(df, "a.b").first()
    wanted = df.agg(*[F.percentile(F.col("`a.b`"), F.lit(q)) for q in (0.25, 0.5, 0.75)]).first()
    assert (row.p25, row.p50, row.p75) == (pytest.approx(tuple(wanted)) if n else (None,) * 3)
