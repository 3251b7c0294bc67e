"""Who rates what: volumes by genre, decade and month, and distinct raters from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import release_year

NO_GENRE = "(no genres listed)"
# 2^14 registers estimate a distinct count with a standard error below one percent.
SKETCH_BITS = 14


def _monthly(ratings: DataFrame) -> DataFrame:
    # The UTC month, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    return ratings.filter(F.col("rating").isNotNull()).withColumn("month", F.trunc(day, "month"))


def popularity_cube(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre, decade, month, num_ratings, avg_rating)`` for every combination and all subtotals.

    Null stands for all values. A film without a year has decade -1, one without genres its own genre. A
    rating counts once in each row, however many genres its film has. Ratings are summed per film and
    month before anything is multiplied by genres.
    """
    months = _monthly(ratings).groupBy("film_id", "month").agg(F.count("rating").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(F.array(F.lit(NO_GENRE)))
    decade = F.coalesce(F.floor(release_year("title") / 10).cast("int") * 10, F.lit(-1))
    films = catalog.select("film_id", decade.alias("decade"), F.array_append(genres, F.lit(None).cast("string")).alias("genres"))
    rows = months.join(films, "film_id").withColumn("genre", F.explode("genres"))
    # The null genre already stands for all of them, so only decades and months are rolled up.
    sets = [["genre", "decade", "month"], ["genre", "decade"], ["genre", "month"], ["genre"]]
    return (rows.groupingSets([[F.col(c) for c in s] for s in sets], "genre", "decade", "month")
            .agg(F.sum("n").alias("num_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")))


def monthly_raters(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(genre, month, raters)``: a mergeable sketch of the distinct users who rated films of the genre."""
    films = catalog.select("film_id", F.explode("genres").alias("genre"))
    return (_monthly(ratings).join(films, "film_id").groupBy("genre", "month")
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters")))


def audience_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """``(genre, month, raters, raters_12m)`` from the rows of :func:`monthly_raters` alone.

    ``raters_12m`` counts people once over the ``months`` that end with the row's month.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spans = (summaries.select("genre", F.col("month").alias("of"), "raters", ahead.alias("k"))
             .groupBy("genre", F.add_months("of", F.col("k")).alias("month")).agg(F.hll_union_agg("raters").alias("span")))
    return summaries.join(spans, ["genre", "month"]).select(
        "genre", "month", F.hll_sketch_estimate("raters").cast("double").alias("raters"),
        F.hll_sketch_estimate("span").cast("double").alias("raters_12m"))
