"""Catalog statistics, the Bayesian popularity chart, the stats view and the report charts.

Inputs are the typed frames of :mod:`cinerank.sources.tables`: ratings ``(user_id, film_id, rating,
...)`` where ``rating`` may be null, and the catalog ``(film_id, title, genres[, genres_raw])``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import first_n
from cinerank.functions.text import genre_list, release_year

# Metric names of the stats view, in display order.
STAT_METRICS = ["num_ratings", "num_users", "num_movies", "als_rmse", "als_mae", "als_rank"]


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: unrounded mean of its non-null ratings and their count.

    Every film id in the log appears, catalog or not; a film whose ratings are all null gets a null
    mean and a count of 0. The hot film is pre-aggregated map-side before the shuffle.
    """
    return (ratings.groupBy("film_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("num_ratings")))


def enrich_catalog(films: DataFrame, stats: DataFrame) -> DataFrame:
    """The ``movies`` view: every catalog film with its year, 3-decimal mean and count.

    Unrated films get 0.0 and 0; rated ids outside the catalog are dropped. ``films`` is the
    catalog as read (its stored genre text is ``genres_raw``) or the raw table (``genres``).
    """
    genres = F.col("genres_raw" if "genres_raw" in films.columns else "genres").alias("genres")
    s = stats.select("film_id", "avg_rating", "num_ratings")
    return (films.select("film_id", "title", genres)
            .join(s, "film_id", "left")
            .select("film_id", "title", "genres",
                    release_year("title").alias("year"),
                    F.coalesce(F.round("avg_rating", 3), F.lit(0.0)).alias("avg_rating"),
                    F.coalesce("num_ratings", F.lit(0)).cast("bigint").alias("num_ratings")))


def prior_mean(stats: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the per-film means, over every film with a rating."""
    return (stats.filter(F.col("num_ratings") > 0)
            .agg(F.avg("avg_rating").alias("prior_mean")))


def weighted_rating(movies: DataFrame, prior: DataFrame, m: int = 1000) -> DataFrame:
    """Films with at least ``m`` ratings and their Bayesian weighted rating.

    ``weighted = v/(v+m)*R + m/(v+m)*C`` with ``R`` the rounded mean of ``movies`` and ``C`` the
    prior. ``C`` enters as a scalar subquery, so no join is needed. ``v + m = 0`` gives null.
    """
    c = prior.select("prior_mean").scalar()
    v = F.col("num_ratings").cast("double")
    mm = F.lit(float(m))
    weighted = (F.try_divide(v, v + mm) * F.col("avg_rating")
                + F.try_divide(mm, v + mm) * c)
    return (movies.filter(F.col("num_ratings") >= m)
            .select("film_id", "title", "avg_rating", "num_ratings", weighted.alias("weighted")))


def popular_items(weighted: DataFrame, top: int = 100) -> DataFrame:
    """The ``popular_movies`` view: the ``top`` films by weighted rating, ties by film id."""
    order = [F.col("weighted").desc_nulls_last(), F.col("film_id").asc()]
    head = weighted.orderBy(*order).limit(top)
    # The window runs over at most ``top`` rows, after the limit.
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank_pos"),
                       "film_id", "title", "avg_rating", "num_ratings")


def _stats_rows(values: dict[str, Column], counts: DataFrame) -> DataFrame:
    row = counts.select(*[values[name].alias(name) for name in STAT_METRICS])
    return row.unpivot([], STAT_METRICS, "metric_name", "metric_value")


def _fixed4(x: float) -> str:
    return f"{float(x):.4f}"


def run_stats(ratings: DataFrame, films: DataFrame, rmse: float | None, mae: float | None, rank: int = 64,
              approximate_users: bool = False) -> DataFrame:
    """The ``stats`` view: six ``(metric_name, metric_value)`` string rows.

    ``num_ratings`` counts every log row (nulls and repeats too), ``num_users`` the distinct users
    (estimated within 2% at 95% confidence when ``approximate_users``), ``num_movies`` the catalog.
    """
    users = (F.approx_count_distinct("user_id", rsd=0.008) if approximate_users
             else F.count_distinct("user_id"))
    counts = ratings.agg(F.count(F.lit(1)).alias("n"), users.alias("u"))
    n_movies = films.agg(F.count(F.lit(1))).scalar()
    values = {
        "num_ratings": F.col("n").cast("string"),
        "num_users": F.col("u").cast("string"),
        "num_movies": n_movies.cast("string"),
        "als_rmse": F.lit(None if rmse is None else _fixed4(rmse)).cast("string"),
        "als_mae": F.lit(None if mae is None else _fixed4(mae)).cast("string"),
        "als_rank": F.lit(str(int(rank))),
    }
    return _stats_rows(values, counts)


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct non-null rating value, ascending by value."""
    return (ratings.filter(F.col("rating").isNotNull())
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("rating"))


def top_genres(movies: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` genres by summed rating counts of rated catalog films, ties by genre."""
    per_genre = (movies.filter(F.col("num_ratings") > 0)
                 .select(F.explode(genre_list("genres")).alias("genre"), "num_ratings")
                 .groupBy("genre").agg(F.sum("num_ratings").alias("num_ratings")))
    order = [F.col("num_ratings").desc(), F.col("genre").asc()]
    head = per_genre.orderBy(*order).limit(top)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank_pos"),
                       "genre", "num_ratings")


def user_history(ratings: DataFrame, users: DataFrame | None = None, k: int = 10,
                 threshold: float = 4.0) -> DataFrame:
    """The ``user_history`` view: each user's ``k`` best ratings of at least ``threshold``.

    Ordered by rating descending, then film id. ``users`` (a frame with ``user_id``) restricts the
    result. The top-k filter is planned as a window group limit, applied before the shuffle too,
    so one prolific user never sends their whole history to one task.
    """
    liked = ratings.filter(F.col("rating") >= threshold).select("user_id", "film_id", "rating")
    if users is not None:
        liked = liked.join(users.select("user_id"), "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("film_id").asc())
    return (liked.withColumn("rank_pos", F.row_number().over(w))
            .filter(F.col("rank_pos") <= k)
            .select("user_id", "rank_pos", "film_id", "rating"))


def rating_drift(ratings: DataFrame) -> DataFrame:
    """Per film and calendar month (UTC) with a rating: its mean and count, and both to date.

    The running totals walk over a film's months, not over its ratings.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    months = (ratings.filter(F.col("rating").isNotNull())
              .groupBy("film_id", F.trunc(day, "month").alias("month"))
              .agg(F.sum(F.col("rating").cast("double")).alias("total"), F.count(F.lit(1)).alias("num_ratings")))
    so_far = Window.partitionBy("film_id").orderBy("month")
    return months.select("film_id", "month", (F.col("total") / F.col("num_ratings")).alias("avg_rating"), "num_ratings",
                         (F.sum("total").over(so_far) / F.sum("num_ratings").over(so_far)).alias("avg_to_date"),
                         F.sum("num_ratings").over(so_far).alias("num_to_date"))


def sample_ratings(ratings: DataFrame, n: int = 300_000) -> DataFrame:
    """The first ``n`` rating rows by user, film, time and rating (nulls first), for quick runs."""
    order = [F.col("user_id").asc(), F.col("film_id").asc(), F.col("rated_at").asc(),
             F.col("rating").asc_nulls_first()]
    return first_n(ratings.select("user_id", "film_id", "rating", "rated_at"), order, n)
