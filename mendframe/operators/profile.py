"""Data-quality profiles: null and distinct counts, frequency tables, numeric summaries, bins.

Each profile is one aggregation over the whole input (partial aggregates on the
map side, then a small shuffle) and returns a small DataFrame that can be
stored, compared or asserted on. Wide per-column profiles compute every
column in a single pass and unpivot the one-row result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.operators.selection import interpolated


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _unpivot_row(row_df: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``{col}__{field}`` into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[_q(f"{c}__{f}").alias(f) for f in fields]) for c in columns
    ]
    return row_df.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per column: ``rows``, ``nulls`` and ``non_nulls``, in column order. Empty strings are values."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count(_q(c)).alias(f"{c}__non_nulls"))
    row = df.agg(*aggs)
    row = row.select(
        "*", *[(F.col("__rows") - _q(f"{c}__non_nulls")).alias(f"{c}__nulls") for c in columns]
    ).select("*", *[F.col("__rows").alias(f"{c}__rows") for c in columns])
    return _unpivot_row(row, columns, ["rows", "nulls", "non_nulls"])


def distinct_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per column: ``distinct_values`` (``NULL`` counted as one value) and ``constant``.

    Arrays compare as whole ordered lists. Each row is unfolded into narrow
    ``(column, value)`` pairs, which are deduplicated (map-side first) and
    counted per column: two small shuffles of distinct values, rather than one
    copy of every whole row per counted column. A value travels as its JSON
    text, or as that text's 16-byte digest where it may be long.
    """
    columns = list(columns or df.columns)
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def comparable(c: str) -> Column:
        # Grouping treats -0.0 and 0.0 as one value; so does this count.
        return F.when(_q(c) == 0, F.lit(0.0)).otherwise(_q(c)) if kinds[c] in ("double", "float") else _q(c)

    def short(c: str) -> Column:
        text = F.to_json(F.struct(comparable(c).alias("v")))
        return F.unhex(F.md5(text)) if kinds[c] in ("string", "binary", "array", "map", "struct") else text.cast("binary")

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), short(c).alias("value")) for c in columns])
    counted = (
        df.select(F.inline(pairs))
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        (F.coalesce(F.col("distinct_values"), F.lit(0)) == 1).alias("constant"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Frequency of each distinct combination of ``columns``; ``NULL`` is a value of its own."""
    return df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias(count_name))


def stacked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequencies of the values of several string columns in one shuffle: ``column_name, value, rows``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based ``position``, ``column_name``, ``data_type`` and ``non_nulls``."""
    columns = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    row = df.agg(*[F.count(_q(c)).alias(f"{c}__non_nulls") for c in columns])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            _q(f"{c}__non_nulls").alias("non_nulls"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, column: str, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, std (divisor n - 1), min, p25, p50, p75 and max of the non-null values.

    Exact quantiles interpolate linearly at position ``q * (n - 1)``. They are found by counting
    (see ``operators.selection``), so a column of any size and with any number of distinct values
    will do. ``approximate`` takes one pass: its quantiles are values from the data with rank error at
    most ``n / accuracy``.
    """
    c, shares = _q(column), (0.25, 0.5, 0.75)
    stats = [
        F.count(c).alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("std"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    ]
    if approximate:
        out = df.agg(*stats, F.percentile_approx(c, F.array(*map(F.lit, shares)), accuracy).alias("_q"))
        quartiles = [F.col("_q")[i] for i in range(3)]
    else:
        out = df.agg(*stats)
        quartiles = list(map(F.lit, interpolated(df.select(c.alias("value")), "value", shares, out.first()["count"])))
    named = [value.cast("double").alias(name) for value, name in zip(quartiles, ("p25", "p50", "p75"), strict=True)]
    return out.select("count", "mean", "std", "min", *named, "max")


def equal_width_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the min and max of the non-null values.

    Bin ``b`` covers ``[lo + (b - 1) w, lo + b w)``, the last bin also takes the
    maximum; every bin is listed, empty ones with 0. When all values are equal
    the range widens to ``[lo - 0.5, hi + 0.5]``. One aggregate finds the
    bounds (a single row reaches the Spark driver), then one pass counts the
    bins with the bounds as constants.
    """
    c = _q(column).cast("double")
    values = df.select(c.alias("v")).filter(F.col("v").isNotNull())
    lo0, hi0 = values.agg(F.min("v"), F.max("v")).first()
    axis = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo0 is None:
        return axis.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("bigint").alias("rows"),
        )
    lo, hi = (lo0 - 0.5, hi0 + 0.5) if lo0 == hi0 else (lo0, hi0)
    width = (hi - lo) / bins

    def lower(b: Column) -> Column:
        return F.lit(lo) + (b - 1) * F.lit(width)

    def upper(b: Column) -> Column:
        return F.lit(lo) + b * F.lit(width)

    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Correct the arithmetic guess so membership follows the stated bounds exactly.
    fixed = (
        F.when((F.col("v") < lower(guess)) & (guess > 1), guess - 1)
        .when((F.col("v") >= upper(guess)) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    return axis.join(counts, "bin", "left").select(
        F.col("bin"),
        lower(F.col("bin")).alias("lower"),
        upper(F.col("bin")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def pattern_coverage(df: DataFrame, text: Column, forms: dict[str, Column]) -> DataFrame:
    """For each named boolean form: how many non-null ``text`` rows match it; also 'either' and 'neither'.

    Returns ``form, values, matches``; ``values`` is the number of non-null texts.
    """
    names = list(forms)
    either = F.lit(False)
    for n in names:
        either = either | forms[n]
    rows = df.filter(text.isNotNull())
    aggs = [F.count(F.lit(1)).alias("values")]
    aggs += [F.count_if(forms[n]).alias(n) for n in names]
    aggs += [F.count_if(either).alias("either"), F.count_if(~either).alias("neither")]
    row = rows.agg(*aggs)
    structs = [
        F.struct(F.lit(n).alias("form"), F.col("values").alias("values"), _q(n).alias("matches"))
        for n in names + ["either", "neither"]
    ]
    return row.select(F.inline(F.array(*structs)))


def pair_counts(df: DataFrame, left: Column, right: Column, left_name: str, right_name: str) -> DataFrame:
    """Distinct (left, right) pairs and how many rows carry each; a 2-D frequency table."""
    return (
        df.select(left.alias(left_name), right.alias(right_name))
        .groupBy(left_name, right_name)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct full rows that occur more than once, with their number of copies (``NULL`` equals ``NULL``)."""
    return (
        df.groupBy(*[_q(c) for c in df.columns])
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) >= 2)
    )


def rows_outside_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is ``NULL`` or not one of ``allowed`` (compared exactly)."""
    return df.filter(~F.coalesce(_q(column).isin(*allowed), F.lit(False)))


def rows_missing(df: DataFrame, column: str, empty_counts: bool = True) -> DataFrame:
    """Rows whose ``column`` is ``NULL`` (or the empty string, with ``empty_counts``)."""
    cond = _q(column).isNull()
    if empty_counts:
        cond = cond | (_q(column) == "")
    return df.filter(cond)


def rows_mismatched(df: DataFrame, left: str, right: str) -> DataFrame:
    """Rows where two columns differ; a ``NULL`` on either side counts as differing."""
    return df.filter(F.coalesce(_q(left) != _q(right), F.lit(True)))
