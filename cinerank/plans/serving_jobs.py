"""Serving queries over the batch views, the real-time lists and the kept posters.

Per-user queries run for a whole frame of users. The registered jobs use every user known to the
rating log or the event topic, which includes users the model never saw (cold start). Real-time
lists are computed by the same operators the genre stream runs, over the whole topic, which is the
list the stream leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.operators import catalog as C
from cinerank.operators import events as E
from cinerank.operators import serving as Q
from cinerank.plans import catalog_jobs as CJ
from cinerank.plans import feed_jobs as FJ
from cinerank.plans import model_jobs as MJ
from cinerank.plans.inputs import Inputs
from cinerank.plans.model_run import holdout_errors, model_run
from cinerank.sources.speed_view import current_lists, read_speed_view
from cinerank.sources.views import ViewStore


def requested_users(inputs: Inputs) -> DataFrame:
    """Users of the rating log and of the topic's rating events."""
    log_users = inputs.ratings.select("user_id")
    topic_users = E.rating_events(E.decode_messages(inputs.feed)).select("user_id")
    return log_users.unionByName(topic_users).filter(F.col("user_id").isNotNull()).distinct()


def _stats(inputs: Inputs) -> DataFrame:
    rmse, mae = holdout_errors(model_run(inputs, MJ.RANK, MJ.MAX_ITER, MJ.REG))
    return C.run_stats(inputs.rating_log, inputs.catalog, rmse, mae, MJ.RANK)


def stats_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stats metrics pivoted into one record."""
    return Q.stats_summary(_stats(Inputs(spark, root)))


def popular_page(spark: SparkSession, root: str, k: int = 20, m: int = 1000) -> DataFrame:
    """The first ``k`` films of the popularity chart with posters."""
    inputs = Inputs(spark, root)
    return Q.popular_page(CJ.popular_view(inputs, m), inputs.posters, k)


def attach_posters(spark: SparkSession, root: str) -> DataFrame:
    """Posters for every film id of the catalog and of the rating log."""
    inputs = Inputs(spark, root)
    ids = (inputs.catalog.select("film_id").unionByName(inputs.ratings.select("film_id"))
           .filter(F.col("film_id").isNotNull()).distinct())
    return Q.attach_posters(ids, inputs.posters)


def _picks(inputs: Inputs) -> DataFrame:
    # Written, because pages use them several times and every use would score all users again.
    return written(MJ.batch_picks(inputs.spark, inputs.root), "picks")


def user_recommendations_page(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Every requested user's batch picks with title, genres, mean and poster."""
    inputs = Inputs(spark, root)
    return Q.user_recommendations_page(_picks(inputs), requested_users(inputs), CJ.movies_view(inputs),
                                       inputs.posters, k)


def _history_page(inputs: Inputs, users: DataFrame, k: int = 10) -> DataFrame:
    return Q.user_history_page(C.user_history(inputs.ratings, k=k), users, inputs.catalog, inputs.posters, k)


def user_history_page(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Every user's liked films, best first, with title, genres and poster."""
    inputs = Inputs(spark, root)
    return _history_page(inputs, inputs.ratings.select("user_id").distinct(), k)


def trending_page(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """The first ``k`` trending films with posters."""
    inputs = Inputs(spark, root)
    return Q.trending_page(FJ.trending_list(inputs), inputs.posters, k)


def search_items(spark: SparkSession, root: str, keyword: str = "the", limit: int = 20) -> DataFrame:
    """Films whose title contains ``keyword``, most rated first."""
    inputs = Inputs(spark, root)
    return Q.search_items(CJ.movies_view(inputs), inputs.posters, keyword, limit)


def user_feed(spark: SparkSession, root: str) -> DataFrame:
    """The recommendation page of every requested user, by section."""
    inputs = Inputs(spark, root)
    users = requested_users(inputs)
    recs = Q.user_recommendations_page(_picks(inputs), users, CJ.movies_view(inputs), inputs.posters, 20)
    popular = Q.popular_page(CJ.popular_view(inputs), inputs.posters, 12)
    return Q.user_feed(users, _history_page(inputs, users, 10), recs, FJ.genre_picks(inputs), popular,
                       inputs.posters)


def stored_user_feed(users: DataFrame, views: ViewStore, speed_view: str | list[str], posters: DataFrame) -> DataFrame:
    """:func:`user_feed` for ``users`` from what earlier runs stored, as a page view needs it.

    Reads the views ``movies``, ``popular_movies``, ``user_history`` and ``user_recommendations`` and the
    speed view, but neither the rating log, the topic nor a model: pages change when those are written.
    """
    spark = users.sparkSession
    movies = views.read(spark, "movies")
    history = Q.user_history_page(views.read(spark, "user_history"), users, movies, posters, 10)
    recs = Q.user_recommendations_page(views.read(spark, "user_recommendations"), users, movies, posters, 20)
    lists = (read_speed_view(spark, speed_view, users.select(F.col("user_id").cast("string").alias("view_key")), 20)
             .select(F.col("view_key").cast("bigint").alias("user_id"), "rank_pos", "film_id", "score"))
    realtime = lists.join(movies.select("film_id", "title"), "film_id", "left")
    popular = Q.popular_page(views.read(spark, "popular_movies"), posters, 12)
    return Q.user_feed(users, history, recs, realtime, popular, posters)


def combined_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Batch and real-time picks side by side for every requested user."""
    inputs = Inputs(spark, root)
    return Q.combined_recommendations(requested_users(inputs), _picks(inputs), FJ.genre_picks(inputs),
                                      inputs.catalog)


def home_feed(spark: SparkSession, root: str) -> DataFrame:
    """The home page: stats, the popular 12 and the trending 24."""
    inputs = Inputs(spark, root)
    popular = Q.popular_page(CJ.popular_view(inputs), inputs.posters, 12)
    trending = Q.trending_page(FJ.trending_list(inputs), inputs.posters, 24)
    return Q.home_feed(_stats(inputs), popular, trending)


def write_home_stores(spark: SparkSession, root: str, views: ViewStore, rmse: float, mae: float, m: int = 1000) -> str:
    """Writes what :func:`stored_home_feed` reads; returns where the trending list lies.

    ``rmse`` and ``mae`` are the errors of the model in use.
    """
    inputs = Inputs(spark, root)
    views.write(CJ.movies_view(inputs), "movies")
    views.write(CJ.popular_view(inputs, m), "popular_movies")
    views.write(C.run_stats(inputs.rating_log, inputs.catalog, rmse, mae, MJ.RANK), "stats")
    return FJ.consume_feed(spark, root, genres=False).trending_view


def stored_home_feed(spark: SparkSession, views: ViewStore, trending_view: str, posters: DataFrame, keyword: str = "the") -> DataFrame:
    """:func:`home_feed` and the films that a search for ``keyword`` finds, from what earlier runs stored.

    Reads the views ``movies``, ``popular_movies`` and ``stats`` and the stored trending list alone, so
    answers change when those are written.
    """
    home = Q.home_feed(views.read(spark, "stats"), Q.popular_page(views.read(spark, "popular_movies"), posters, 12),
                       Q.trending_page(current_lists(spark, trending_view), posters, 24))
    found = Q.search_items(views.read(spark, "movies"), posters, keyword).select(
        F.lit("search").alias("section"), "rank_pos", "film_id", "title", F.col("avg_rating").cast("double").alias("value"), "poster_url")
    return home.unionByName(found, allowMissingColumns=True)
