"""Catalog, popularity and chart jobs over the raw rating log and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators import audience as A
from cinerank.operators import catalog as C
from cinerank.operators.context import rating_context as with_context
from cinerank.operators.similarity import similar_by_audience
from cinerank.plans.inputs import Inputs
from cinerank.session import work_dir
from cinerank.sources.views import ViewStore, stored_view


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating log, typed: ``user_id, film_id, rating``."""
    return Inputs(spark, root).ratings


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with titles as stored and genres parsed into a list."""
    return Inputs(spark, root).catalog


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """Each film's poster-service id, from the last non-blank link line."""
    return Inputs(spark, root).links


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per film in the rating log: unrounded mean of its non-null ratings and their count."""
    return C.item_rating_stats(Inputs(spark, root).ratings)


def movies_view(inputs: Inputs) -> DataFrame:
    """The catalog view (year, 3-decimal mean, count) of one data set."""
    return C.enrich_catalog(inputs.catalog, C.item_rating_stats(inputs.ratings))


def enrich_catalog(spark: SparkSession, root: str, store: ViewStore | None = None) -> DataFrame:
    """Writes the ``movies`` view: every film with its year, rounded mean and count (zero when unrated)."""
    return stored_view(movies_view(Inputs(spark, root)), "movies", store)


def prior_mean(spark: SparkSession, root: str) -> DataFrame:
    """One row: the unweighted mean of per-film means, the popularity prior."""
    return C.prior_mean(C.item_rating_stats(Inputs(spark, root).ratings))


def weighted_view(inputs: Inputs, m: int = 1000) -> DataFrame:
    """Bayesian weighted ratings of the films with at least ``m`` ratings."""
    stats = C.item_rating_stats(inputs.ratings)
    return C.weighted_rating(C.enrich_catalog(inputs.catalog, stats), C.prior_mean(stats), m)


def weighted_rating(spark: SparkSession, root: str, m: int = 1000) -> DataFrame:
    """Bayesian weighted rating of every film with at least ``m`` ratings."""
    return weighted_view(Inputs(spark, root), m)


def popular_view(inputs: Inputs, m: int = 1000) -> DataFrame:
    """The popularity chart of one data set."""
    return C.popular_items(weighted_view(inputs, m))


def popular_items(spark: SparkSession, root: str, m: int = 1000, store: ViewStore | None = None) -> DataFrame:
    """Writes the ``popular_movies`` view: the top 100 films by weighted rating, ranked from 1."""
    return stored_view(popular_view(Inputs(spark, root), m), "popular_movies", store)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value, ascending."""
    return C.rating_histogram(Inputs(spark, root).ratings)


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """The 15 genres with the most ratings over rated catalog films."""
    return C.top_genres(movies_view(Inputs(spark, root)))


def user_history(spark: SparkSession, root: str, k: int = 10, store: ViewStore | None = None) -> DataFrame:
    """Writes the ``user_history`` view: each user's ``k`` best ratings of at least 4.0."""
    return stored_view(C.user_history(Inputs(spark, root).ratings, k=k), "user_history", store)


def sample_ratings(spark: SparkSession, root: str, n: int = 300_000) -> DataFrame:
    """The first ``n`` ratings in user, film, time and rating order, for quick runs."""
    return C.sample_ratings(Inputs(spark, root).rating_log, n)


def rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and volume per film and month, with the totals to date."""
    return C.rating_drift(Inputs(spark, root).rating_log)


def popularity_cube(spark: SparkSession, root: str) -> DataFrame:
    """Rating volume and mean by genre, release decade and month, with all subtotals."""
    inputs = Inputs(spark, root)
    return A.popularity_cube(inputs.rating_log, inputs.catalog)


def audience_reach(spark: SparkSession, root: str, months: int = 12, summary_dir: str | None = None) -> DataFrame:
    """Distinct raters per genre in each month and in the ``months`` up to it.

    Stores one summary per genre and month, a partition for each month, and answers from those alone.
    """
    inputs, target = Inputs(spark, root), summary_dir or work_dir(spark, "monthly-raters")
    (A.monthly_raters(inputs.rating_log, inputs.catalog).withColumn("part", F.col("month").cast("string")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(target))
    return A.audience_reach(spark.read.parquet(target).drop("part"), months)


def rating_context(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with the number and mean of earlier ratings of its film and by its user."""
    return with_context(Inputs(spark, root).rating_log)


def similar_films(spark: SparkSession, root: str, top_n: int = 20, min_common: int = 5) -> DataFrame:
    """For each film, the catalog films whose audience overlaps most with its own."""
    inputs = Inputs(spark, root)
    return similar_by_audience(inputs.ratings, inputs.catalog, top_n, min_common)


def chart_data(spark: SparkSession, root: str, m: int = 1000) -> DataFrame:
    """The three report charts in one frame: ``(chart, pos, label, value)``.

    'ratings' is the histogram (label like '3.5'), 'genres' the top genres by rating totals and
    'popular' the first 15 films of the popularity chart with their rounded mean.
    """
    inputs = Inputs(spark, root)
    hist = C.rating_histogram(inputs.ratings)
    ratings = hist.select(
        F.lit("ratings").alias("chart"),
        # The histogram has one row per distinct rating value, so this window is tiny.
        F.row_number().over(Window.orderBy("rating")).alias("pos"),
        F.format_string("%.1f", F.col("rating").cast("double")).alias("label"),
        F.col("n").cast("double").alias("value"))
    movies = movies_view(inputs)
    genres = C.top_genres(movies).select(F.lit("genres").alias("chart"), F.col("rank_pos").alias("pos"),
                                         F.col("genre").alias("label"),
                                         F.col("num_ratings").cast("double").alias("value"))
    popular = (popular_view(inputs, m).filter(F.col("rank_pos") <= 15)
               .select(F.lit("popular").alias("chart"), F.col("rank_pos").alias("pos"),
                       F.col("title").alias("label"), F.col("avg_rating").cast("double").alias("value")))
    return ratings.unionByName(genres).unionByName(popular)
