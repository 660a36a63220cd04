"""What the movies table tells a buyer of films: genre results and popularity forecasts."""

from __future__ import annotations

import ast
from functools import lru_cache

import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

FEATURES = 2048
# Rows that a feature needs before half of its observed effect is believed.
SHRINKAGE = 20


@lru_cache(maxsize=10_000)
def literal_names(text: str | None) -> list[str] | None:
    """The distinct ``name`` values of a list of dicts written as a Python literal; ``None`` if there are none."""
    try:
        items = ast.literal_eval(text or "")
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(items, list):
        return None
    return sorted({item["name"] for item in items if isinstance(item, dict) and isinstance(item.get("name"), str)}) or None


@F.pandas_udf(ArrayType(StringType()))
def names(texts: pd.Series) -> pd.Series:
    return texts.map(literal_names)


def genre_year_performance(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and release year: movies, money made and mean user rating.

    Repeated movies rows count once; a movie counts in each of its genres, in genre null if it
    has none. Money counts only movies that have both a budget and a revenue. Ratings are
    reduced to one row per film before the join.
    """
    rated = ratings.where("user_id is not null and rating is not null").groupBy(F.col("movie_id").alias("kaggle_id"))
    rated = rated.agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
    known = (F.col("budget") != 0) & (F.col("revenue") != 0)
    money = {name: F.when(known, F.col(name)).alias(name) for name in ("budget", "revenue")}
    films = movies.distinct().select("kaggle_id", F.year("release_date").alias("release_year"), *money.values(), names("genres").alias("genres"))
    grouped = films.join(rated, "kaggle_id", "left").select("*", F.explode_outer("genres").alias("genre")).groupBy("genre", "release_year")
    totals = grouped.agg(
        F.count("*").alias("movies"), F.count("budget").alias("budgeted"), F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("ratings"), F.lit(0)).cast("bigint").alias("ratings"), F.sum("stars").alias("stars"),
    )
    return totals.select(
        "genre", "release_year", "movies", "budgeted", "total_budget", "total_revenue",
        F.try_divide("total_revenue", "total_budget").alias("revenue_per_budget"), "ratings", F.try_divide("stars", "ratings").alias("mean_rating"),
    )


def known_before_release() -> Column:
    """A movie's features as words: genres, language, directors, and classes of budget and runtime."""

    def words(kind: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array(F.lit("unknown"))), lambda v: F.concat(F.lit(f"{kind} "), F.coalesce(v, F.lit("unknown"))))

    def grade(value: Column) -> Column:
        return F.array(F.coalesce(F.floor(value).cast("string"), F.lit("unknown")))

    return F.concat(
        words("genre", names("genres")), words("language", F.array("original_language")), words("director", F.col("director")),
        words("budget", grade(2 * F.log10(F.when(F.col("budget") > 0, F.col("budget"))))), words("runtime", grade(F.col("runtime") / 20)),
    )


def predict_popularity(movies: DataFrame, since: str = "2020-01-01") -> DataFrame:
    """Movies released from ``since`` on, with the popularity that earlier movies let expect.

    A ridge regression over hashed features, fitted in one pass over the earlier movies. An
    effect seen on few movies is shrunk; missing and unseen values add nothing. Predictions
    stay within the range learnt from and are 0 without earlier movies.
    """
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    earlier = movies.where((F.col("release_date") < since) & F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    n, mean, spread, low, high = earlier.agg(F.count("*"), F.mean("popularity"), F.stddev("popularity"), F.min("popularity"), F.max("popularity")).first()
    later = movies.where(F.col("release_date") >= since)
    if not spread:
        scored = later.withColumn("predicted_popularity", F.lit(float(mean or 0)))
    else:
        train = hashed.transform(earlier.select(known_before_release().alias("words"), ((F.col("popularity") - mean) / spread).alias("label")))
        fit = LinearRegression(solver="normal", standardization=False, regParam=SHRINKAGE / n)
        model = fit.fit(train)
        value = F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction") * spread + mean))
        # Rounded, since sums over partitions differ in their last digits from run to run.
        scored = model.transform(hashed.transform(later.withColumn("words", known_before_release()))).withColumn("predicted_popularity", F.round(value, 4))
    return scored.select("imdb_id", "kaggle_id", "title", "budget", "release_date", "predicted_popularity")
