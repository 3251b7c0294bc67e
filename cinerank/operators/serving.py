"""Set-based serving queries: every per-user page takes a frame of users, one user being the
one-row case. Posters come from the kept-poster table; a missing, null or empty URL gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.catalog import STAT_METRICS


def attach_posters(items: DataFrame, posters: DataFrame) -> DataFrame:
    """``items`` plus ``poster_url`` (null when absent, null or empty; blanks kept)."""
    p = posters.select("film_id", F.nullif(F.col("poster_url"), F.lit("")).alias("poster_url"))
    return items.join(p, "film_id", "left")


def stats_summary(stats: DataFrame) -> DataFrame:
    """The six stats rows pivoted into one record of strings; a missing metric gives null."""
    return stats.groupBy().pivot("metric_name", STAT_METRICS).agg(F.first("metric_value"))


def popular_page(popular: DataFrame, posters: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` films of the popularity chart with their posters."""
    head = popular.filter(F.col("rank_pos") <= k)
    return (attach_posters(head, posters)
            .select("rank_pos", "film_id", "title", "avg_rating", "num_ratings", "poster_url"))


def user_recommendations_page(picks: DataFrame, users: DataFrame, movies: DataFrame,
                              posters: DataFrame, k: int = 20) -> DataFrame:
    """Requested users' batch picks up to rank ``k`` with title, genres, mean and poster."""
    mine = (picks.filter(F.col("rank_pos") <= k)
            .join(users.select("user_id").distinct(), "user_id", "left_semi"))
    with_movie = mine.join(movies.select("film_id", "title", "genres", "avg_rating"), "film_id", "left")
    return (attach_posters(with_movie, posters)
            .select("user_id", "rank_pos", "film_id", "score", "title", "genres", "avg_rating",
                    "poster_url"))


def user_history_page(history: DataFrame, users: DataFrame, films: DataFrame, posters: DataFrame,
                      k: int = 10) -> DataFrame:
    """Requested users' liked films, best first, with title, genres and poster."""
    mine = (history.filter(F.col("rank_pos") <= k)
            .join(users.select("user_id").distinct(), "user_id", "left_semi"))
    genres = "genres_raw" if "genres_raw" in films.columns else "genres"
    with_film = mine.join(films.select("film_id", "title", F.col(genres).alias("genres")), "film_id", "left")
    return (attach_posters(with_film, posters)
            .select("user_id", "rank_pos", "film_id", "rating", "title", "genres", "poster_url"))


def trending_page(trending: DataFrame, posters: DataFrame, k: int = 12) -> DataFrame:
    """The first ``k`` films of the trending list with their posters."""
    return (attach_posters(trending.filter(F.col("rank_pos") <= k), posters)
            .select("rank_pos", "film_id", "title", "score", "poster_url"))


def like_pattern(keyword: str) -> str | None:
    """The ``LIKE`` pattern of a search keyword; ``%`` and ``_`` stay wildcards."""
    kw = keyword.strip()
    if not kw:
        return None
    return "%" + kw.replace("\\", "\\\\") + "%"


def search_items(movies: DataFrame, posters: DataFrame, keyword: str | None, limit: int = 20) -> DataFrame:
    """Films whose title contains ``keyword`` ignoring case, most-rated first, up to ``limit``.

    The keyword is trimmed of Unicode white space; an empty one returns no rows.
    """
    pattern = like_pattern(keyword or "")
    hits = movies.filter(F.col("title").ilike(pattern)) if pattern else movies.limit(0)
    order = [F.col("num_ratings").desc(), F.col("film_id").asc()]
    head = hits.orderBy(*order).limit(limit)
    ranked = head.select(F.row_number().over(Window.orderBy(*order)).alias("rank_pos"),
                         "film_id", "title", "genres", "avg_rating", "num_ratings")
    return (attach_posters(ranked, posters)
            .select("rank_pos", "film_id", "title", "genres", "avg_rating", "num_ratings", "poster_url"))


FEED_COLUMNS = ["user_id", "section", "rank_pos", "film_id", "title", "score", "poster_url"]


def user_feed(users: DataFrame, history_page: DataFrame, recs_page: DataFrame, realtime: DataFrame,
              popular: DataFrame, posters: DataFrame) -> DataFrame:
    """The recommendation page of each user, as ``section`` rows.

    'history' for everyone; users with batch picks get 'batch' and 'realtime'; users without get
    'popular' (the given, already cut popular page) and no real-time picks. Scores are never
    blended: batch or real-time score, the mean for popular, the rating for history.
    """
    users = users.select("user_id").distinct()
    history = history_page.select("user_id", F.lit("history").alias("section"), "rank_pos", "film_id",
                                  "title", F.col("rating").cast("double").alias("score"), "poster_url")
    warm = recs_page.select("user_id").distinct()
    batch = recs_page.select("user_id", F.lit("batch").alias("section"), "rank_pos", "film_id", "title",
                             "score", "poster_url")
    live = (realtime.filter(F.col("rank_pos") <= 20).join(warm, "user_id", "left_semi")
            .join(users, "user_id", "left_semi"))
    live = attach_posters(live, posters).select("user_id", F.lit("realtime").alias("section"), "rank_pos",
                                                "film_id", "title", "score", "poster_url")
    cold = users.join(warm, "user_id", "left_anti")
    # The popular page has a fixed, small number of rows; it travels as one array value.
    entry = F.struct("rank_pos", "film_id", "title", F.col("avg_rating").alias("score"), "poster_url")
    shelf = popular.agg(F.sort_array(F.collect_list(entry)).alias("shelf")).scalar()
    fallback = (cold.select("user_id", F.inline(shelf))
                .select("user_id", F.lit("popular").alias("section"), "rank_pos", "film_id", "title",
                        F.col("score").cast("double").alias("score"), "poster_url"))
    return history.unionByName(batch).unionByName(live).unionByName(fallback).select(*FEED_COLUMNS)


def combined_recommendations(users: DataFrame, picks: DataFrame, realtime: DataFrame,
                             films: DataFrame) -> DataFrame:
    """Batch and real-time picks side by side (``layer``), first 20 of each, no fallback."""
    users = users.select("user_id").distinct()
    titles = films.select("film_id", "title")
    batch = (picks.filter(F.col("rank_pos") <= 20).join(users, "user_id", "left_semi")
             .join(titles, "film_id", "left")
             .select("user_id", F.lit("batch").alias("layer"), "rank_pos", "film_id", "title", "score"))
    live = (realtime.filter(F.col("rank_pos") <= 20).join(users, "user_id", "left_semi")
            .select("user_id", F.lit("realtime").alias("layer"), "rank_pos", "film_id", "title", "score"))
    return batch.unionByName(live)


def home_feed(stats: DataFrame, popular_12: DataFrame, trending_24: DataFrame) -> DataFrame:
    """The home page as ``section`` rows: 'stats' (6 metrics in display order), 'popular', 'trending'."""
    order = F.array_position(F.array(*[F.lit(m) for m in STAT_METRICS]), F.col("metric_name"))
    s = stats.select(F.lit("stats").alias("section"), order.cast("int").alias("rank_pos"),
                     F.lit(None).cast("bigint").alias("film_id"), F.lit(None).cast("string").alias("title"),
                     F.lit(None).cast("double").alias("value"), "metric_name", "metric_value",
                     F.lit(None).cast("string").alias("poster_url"))
    none = F.lit(None).cast("string")
    p = popular_12.select(F.lit("popular").alias("section"), "rank_pos", "film_id", "title",
                          F.col("avg_rating").cast("double").alias("value"), none.alias("metric_name"),
                          none.alias("metric_value"), "poster_url")
    t = trending_24.select(F.lit("trending").alias("section"), "rank_pos", "film_id", "title",
                           F.col("score").cast("double").alias("value"), none.alias("metric_name"),
                           none.alias("metric_value"), "poster_url")
    return s.unionByName(p).unionByName(t)
