"""What was known about a user and a film just before each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mendframe.operators.history import add_earlier, busy_keys, earlier_than_row

SECOND = "epoch_seconds"
COLUMNS = ["user_id", "movie_id", "rating", SECOND]


def rating_history(ratings: DataFrame) -> DataFrame:
    """Each distinct rating with the number and mean of its user's and its film's earlier ratings, and the user's last one of this film.

    Earlier means a smaller ``epoch_seconds``: ratings of one second don't see each other. Counts are 0
    and the other values null where nothing is earlier. Several last ratings in one second give their
    mean. Rows without a user, film, rating or time are left out, and equal rows count once, whatever file they came in.
    """
    known = ratings.select(*COLUMNS).dropna()
    users, films = (busy_keys(known, key, SECOND) for key in ("user_id", "movie_id"))
    # Most users' rows fit one task: dealt by user, they move once for all that concerns the user.
    calm = with_last_own(known.join(F.broadcast(users), "user_id", "left_anti").repartition("user_id").distinct())
    before = earlier_than_row(SECOND, "user_id")
    seen = calm.withColumns({"user_count": F.count("*").over(before), "user_sum": F.sum("rating").over(before)})
    if not users.isEmpty():
        busy = known.join(F.broadcast(users), "user_id", "left_semi")
        own = with_last_own(busy.repartition("user_id", "movie_id").distinct())
        seen = seen.unionByName(add_earlier(own, "user_id", SECOND, "rating", "user", busy.distinct(), users))
    rated = known.join(F.broadcast(films), "movie_id", "left_semi").distinct()
    # Sums move with the rows rather than means, since they take less room.
    found = add_earlier(seen, "movie_id", SECOND, "rating", "film", rated, films)
    means = {name: (F.col(f"{name}_sum") / F.col(f"{name}_count")).alias(f"{name}_mean") for name in ("user", "film")}
    return found.select(*COLUMNS, "user_count", means["user"], "film_count", means["film"], "last_own_rating")


def with_last_own(rated: DataFrame) -> DataFrame:
    """Add ``last_own_rating``: the mean of the user's ratings of this film in the latest second before."""
    same_second = F.avg("rating").over(Window.partitionBy("user_id", "movie_id", SECOND))
    last = F.last("__here").over(earlier_than_row(SECOND, "user_id", "movie_id"))
    return rated.withColumn("__here", same_second).withColumn("last_own_rating", last).drop("__here")
