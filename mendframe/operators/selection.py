"""Find the values at given ranks of a column exactly, without sorting it or holding its distinct values.

A sketch of bounded size gives two values between which a rank must lie. Counting the rows below and
between them proves it, and the next sketch covers only the rows between. Each round leaves about a
thousandth of the rows, so a few rounds are enough for any size, and each task keeps no more than a sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
# So many rows of a range are fetched and sorted at the end.
FETCHED = 2_000


@dataclass
class Range:
    """Where the value at a rank lies: strictly between ``low`` and ``high``, if given, stand ``inside`` rows, with ``below`` rows before them."""

    low: Any
    high: Any
    below: int
    inside: int

    def only(self, value: Column) -> Column:
        """The value where it lies in this range, else null."""
        above = F.lit(True) if self.low is None else value > F.lit(self.low)
        return F.when(above if self.high is None else above & (value < F.lit(self.high)), value)


def values_at(df: DataFrame, column: str, ranks: Sequence[int], rows: int) -> dict[int, Any]:
    """The non-null values at ``ranks`` (from 0) in rising order. ``rows`` is the number of non-null values.

    NaN counts as greater than any other value. A rank beyond the last row has no value and is left out.
    """
    value = F.col(column)
    ranges = {rank: Range(None, None, 0, rows) for rank in set(ranks) if 0 <= rank < rows}
    found: dict[int, Any] = {}
    while ranges:
        few = {rank: at for rank, at in ranges.items() if at.inside <= FETCHED}
        if few:
            lists = df.agg(*[F.sort_array(F.collect_list(at.only(value))).alias(str(rank)) for rank, at in few.items()]).first()
            found |= {rank: lists[str(rank)][rank - at.below] for rank, at in few.items()}
        ranges = _narrow(df, value, {rank: at for rank, at in ranges.items() if rank not in few}, found)
    return found


def _narrow(df: DataFrame, value: Column, ranges: dict[int, Range], found: dict[int, Any]) -> dict[int, Range]:
    """A smaller range for each rank; values that turn up on the way go to ``found``."""
    if not ranges:
        return {}
    sketches = []
    for rank, at in ranges.items():
        share = (rank - at.below) / at.inside
        shares = [max(share - 2 / ACCURACY, 0.0), min(share + 2 / ACCURACY, 1.0)]
        sketches.append(F.percentile_approx(at.only(value), F.array(*map(F.lit, shares)), ACCURACY).alias(str(rank)))
    limits = df.agg(*sketches).first()
    # Rows before each of the two values and up to it. One of the five parts they make holds the rank.
    tests = [(value < F.lit(limit), value <= F.lit(limit)) for rank in ranges for limit in limits[str(rank)]]
    counts = list(df.agg(*[F.count_if(test).alias(f"n{i}") for i, test in enumerate(test for pair in tests for test in pair)]).first())
    narrowed = {}
    for i, (rank, at) in enumerate(ranges.items()):
        first, second = limits[str(rank)]
        before_first, to_first, before_second, to_second = counts[4 * i : 4 * i + 4]
        if before_first <= rank < to_first:
            found[rank] = first
        elif before_second <= rank < to_second:
            found[rank] = second
        elif rank < before_first:
            narrowed[rank] = Range(at.low, first, at.below, before_first - at.below)
        elif rank < before_second:
            narrowed[rank] = Range(first, second, to_first, before_second - to_first)
        else:
            narrowed[rank] = Range(second, at.high, to_second, at.below + at.inside - to_second)
    return narrowed


def interpolated(df: DataFrame, column: str, shares: Sequence[float], rows: int) -> list[float | None]:
    """Exact quantiles of the non-null values, linear between ranks at position ``share * (rows - 1)``."""
    if not rows:
        return [None] * len(shares)
    places = [share * (rows - 1) for share in shares]
    values = values_at(df, column, [rank for place in places for rank in (int(place), min(int(place) + 1, rows - 1))], rows)
    result = []
    for place in places:
        low, high, part = float(values[int(place)]), float(values[min(int(place) + 1, rows - 1)]), place - int(place)
        result.append(low if low == high or not part else low * (1 - part) + high * part)
    return result
