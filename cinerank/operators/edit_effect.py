"""How many ratings a film gets shortly before and after its page is edited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.context import with_history

WITHIN_SEC = 6 * 3600
COUNTS = ("trending_events", "ratings_before", "ratings_after")


def ratings_around(edits: DataFrame, ratings: DataFrame, within: int = WITHIN_SEC) -> DataFrame:
    """Per ``film_id`` of ``edits``: their number, and the pairs of an edit and a rating of the film that
    is up to ``within`` seconds earlier or later (``ts``). The same second is neither.

    No pair is formed: the ratings in a span are those given until its end less those until its start.
    """
    # The number of ratings earlier than each of these times, added or taken away.
    probes = [("before", 0, 1), ("before", -within, -1), ("after", within + 1, 1), ("after", 1, -1)]
    spans = F.array(*[F.struct(F.lit(side).alias("side"), (F.col("ts") + shift).alias("at"), F.lit(sign).alias("sign"))
                      for side, shift, sign in probes])
    asked = edits.select("film_id", F.inline(spans)).select(
        "film_id", F.lit(None).cast("double").alias("rating"), F.timestamp_seconds("at").alias("rated_at"), "side", "sign")
    given = ratings.select("film_id", "rating", F.timestamp_seconds("ts").alias("rated_at"))
    counted = with_history(given.unionByName(asked, allowMissingColumns=True), "film_id", "earlier", "mean").filter("side IS NOT NULL")

    def total(side: str):
        return F.sum(F.when(F.col("side") == side, F.col("earlier") * F.col("sign")).otherwise(0))
    # Every edit asks four times.
    return counted.groupBy("film_id").agg((F.count(F.lit(1)) / 4).cast("long").alias("trending_events"),
                                          total("before").alias("ratings_before"), total("after").alias("ratings_after"))


def settle_edits(events: DataFrame, horizon: int, within: int = WITHIN_SEC) -> tuple[DataFrame, DataFrame]:
    """Counts of edits that no rating from ``horizon`` on can pair with, and the events still needed:
    the other edits, and ratings that those or later edits can pair with."""
    edit, ts = F.col("kind") == "trending", F.col("ts")
    is_over = ts + within < horizon
    needed = events.filter(F.when(edit, ~is_over).otherwise(ts + 2 * within >= horizon))
    return ratings_around(events.filter(edit & is_over), events.filter(~edit), within), needed
