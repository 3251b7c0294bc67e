"""Sittings: a user's ratings with no longer pause between them than half an hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

GAP_SEC = 1800
_DAY = 86_400


def _latest_start(df: DataFrame, start: str, end: str, gap: int, within: WindowSpec, name: str) -> DataFrame:
    """``df`` plus ``name``: the newest ``start`` so far that comes ``gap`` or more after the ``end`` before it."""
    begins: Column = F.when(F.col(start) - F.lag(end).over(within) < gap, None).otherwise(F.col(start))
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_begins", begins).withColumn(name, F.last("_begins", ignorenulls=True).over(so_far)).drop("_begins")


def with_sittings(ratings: DataFrame, gap: int = GAP_SEC) -> DataFrame:
    """``ratings`` (``user_id``, ``ts`` in seconds) plus ``started`` and ``ended`` of each one's sitting.

    Sittings are found within each day and then joined over midnight, so a user with a large part of all
    ratings is spread over as many tasks as there are days.
    """
    in_day = Window.partitionBy("user_id", "_day").orderBy("ts")
    rows = _latest_start(ratings.withColumn("_day", F.floor(F.col("ts") / _DAY)), "ts", "ts", gap, in_day, "_run").drop("_day")
    runs = rows.groupBy("user_id", "_run").agg(F.max("ts").alias("_until"))
    runs = _latest_start(runs, "_run", "_until", gap, Window.partitionBy("user_id").orderBy("_run"), "started")
    runs = runs.withColumn("ended", F.max("_until").over(Window.partitionBy("user_id", "started"))).drop("_until")
    return rows.join(runs, ["user_id", "_run"]).drop("_run")


def summarise_sittings(sat: DataFrame) -> DataFrame:
    """One row per sitting of :func:`with_sittings`: its span, ratings, films and mean rating."""
    return (sat.groupBy("user_id", "started", "ended")
            .agg(F.count(F.lit(1)).alias("num_ratings"), F.count_distinct("film_id").alias("num_films"), F.avg("rating").alias("avg_rating"))
            .select("user_id", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
                    "num_ratings", "num_films", "avg_rating"))


def settle_sittings(events: DataFrame, horizon: int, gap: int = GAP_SEC) -> tuple[DataFrame, DataFrame]:
    """Sittings that no event from ``horizon`` on can extend, and the rating events of the others."""
    sat = with_sittings(events.filter("kind = 'rating'"), gap)
    is_over = F.col("ended") + gap <= horizon
    return summarise_sittings(sat.filter(is_over)), sat.filter(~is_over).select(events.columns)
