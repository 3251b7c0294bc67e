"""What was known just before each rating: an as-of join of the rating log with its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000
# A film or user with more ratings, and more than a thousandth of all, is spread over several tasks.
_HEAVY = 1_000_000


def _heavy_days(rated: DataFrame, key: str, heavy: int) -> DataFrame:
    """``(_key, _of, _days_n, _days_s)``: per heavy ``key`` and day, the number and sum of ratings on earlier days."""
    most = rated.agg(F.greatest(F.lit(heavy), F.count(F.lit(1)) / 1000)).scalar()
    keys = rated.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > most).select("_key")
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    return (rated.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_key")))
            .groupBy("_key", F.floor(F.col("_at") / F.lit(_DAY)).alias("_of")).agg(F.count("rating").alias("_n"), F.sum("rating").alias("_s"))
            .select("_key", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_days_n"),
                    F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_days_s")))


def _with_history(rows: DataFrame, key: str, days: DataFrame, num: str, avg: str) -> DataFrame:
    """``rows`` plus the number and mean of ratings with the same ``key`` and an earlier ``_at``.

    The ratings of a key in ``days`` are spread over as many tasks as it has days, and a running total per
    day is added to one within the day. There are few such keys, so rows move only once.
    """
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.floor(F.col("_at") / F.lit(_DAY)) == F.col("_of"))
    earlier = Window.partitionBy(key, "_of").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    n = F.coalesce("_days_n", F.lit(0)) + F.count("rating").over(earlier)
    total = F.coalesce("_days_s", F.lit(0.0)) + F.coalesce(F.sum("rating").over(earlier), F.lit(0.0))
    return (rows.join(F.broadcast(days), same, "left").withColumns({num: n, "_total": total})
            .withColumn(avg, F.when(F.col(num) > 0, F.col("_total") / F.col(num)))
            .drop("_key", "_of", "_days_n", "_days_s", "_total"))


def with_history(ratings: DataFrame, key: str, num: str, avg: str, heavy: int = _HEAVY) -> DataFrame:
    """``ratings`` plus the number and mean of ratings with the same ``key`` and an earlier ``rated_at``."""
    rows = ratings.filter(F.col("rated_at").isNotNull()).withColumn("_at", F.unix_micros("rated_at"))
    return _with_history(rows, key, _heavy_days(rows, key, heavy), num, avg).drop("_at")


def rating_context(ratings: DataFrame, heavy: int = _HEAVY) -> DataFrame:
    """Every row of ``ratings`` with a rating, plus ``film_num``, ``film_avg``, ``user_num`` and ``user_avg``.

    They count only ratings given strictly earlier, so a model trained on them does not look ahead.
    Repeated rows each count; with none before, the number is 0 and the mean null.
    """
    rows = rated = (ratings.filter(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
                    .select("user_id", "film_id", "rating", F.unix_micros("rated_at").alias("_at")))
    for key, num, avg in (("film_id", "film_num", "film_avg"), ("user_id", "user_num", "user_avg")):
        rows = _with_history(rows, key, _heavy_days(rated, key, heavy), num, avg)
    return rows.select("user_id", "film_id", "rating", F.timestamp_micros("_at").alias("rated_at"), "film_num", "film_avg", "user_num", "user_avg")
