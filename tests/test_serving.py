import os

import pytest
from pyspark.sql import functions as F

from cinerank.operators import posters as P
from cinerank.operators import serving as Q
from cinerank.operators.catalog import STAT_METRICS


def _posters(spark):
    return spark.createDataFrame([(1, "http://x/t/p/w342/a.jpg", None), (2, "", None), (3, "  ", None)],
                                 "film_id long, poster_url string, updated_at timestamp")


def test_attach_posters_nulls_empty(spark):
    items = spark.createDataFrame([(1,), (2,), (3,), (4,)], "film_id long")
    got = dict((r.film_id, r.poster_url) for r in Q.attach_posters(items, _posters(spark)).collect())
    assert got == {1: "http://x/t/p/w342/a.jpg", 2: None, 3: "  ", 4: None}


def test_feed_cold_user_sees_popular_not_realtime(spark):
    users = spark.createDataFrame([(1,), (2,), (0,)], "user_id long")
    recs = spark.createDataFrame([(1, 1, 10, 4.5, "A", None)],
                                 "user_id long, rank_pos int, film_id long, score double, title string, poster_url string")
    realtime = spark.createDataFrame([(1, 1, 11, "B", 2.0), (2, 1, 12, "C", 1.5)],
                                     "user_id long, rank_pos int, film_id long, title string, score double")
    popular = spark.createDataFrame([(1, 20, "P", 4.1, 9, None), (2, 21, "Q", 4.0, 9, None)],
                                    "rank_pos int, film_id long, title string, avg_rating double, num_ratings long, poster_url string")
    history = spark.createDataFrame([], "user_id long, rank_pos int, film_id long, rating float, title string, poster_url string")
    feed = Q.user_feed(users, history, recs, realtime, popular, _posters(spark))
    got = sorted((r.user_id, r.section, r.film_id) for r in feed.collect())
    assert got == [(0, "popular", 20), (0, "popular", 21), (1, "batch", 10), (1, "realtime", 11),
                   (2, "popular", 20), (2, "popular", 21)]
    films = spark.createDataFrame([(10, "A"), (11, "B")], "film_id long, title string")
    both = Q.combined_recommendations(users, recs.select("user_id", "rank_pos", "film_id", "score"), realtime, films)
    assert sorted((r.user_id, r.layer, r.film_id) for r in both.collect()) == \
        [(1, "batch", 10), (1, "realtime", 11), (2, "realtime", 12)]


@pytest.mark.parametrize("kw,want", [("  lights ", [1, 3]), ("", []), ("   ", []), ("H_rbor", [1, 3]),
                                     ("har%ts", [1, 3]), ("NOIR", [4]), ("cafe", [])])
def test_search_keywords(spark, kw, want):
    movies = spark.createDataFrame(
        [(1, "Harbor Lights (1995)", "Drama", 4.0, 3), (3, "Harbor Lights (2019)", "Romance", 3.5, 3),
         (4, "Café Noir (2010)", "Comedy", 2.0, 1)],
        "film_id long, title string, genres string, avg_rating double, num_ratings long")
    got = [r.film_id for r in Q.search_items(movies, _posters(spark), kw).orderBy("rank_pos").collect()]
    assert got == want


def test_stats_summary_missing_metric_is_null(spark):
    rows = spark.createDataFrame([("num_ratings", "8"), ("als_rank", "64")], "metric_name string, metric_value string")
    row = Q.stats_summary(rows).first().asDict()
    assert list(row) == STAT_METRICS and row["num_ratings"] == "8" and row["als_mae"] is None


def test_merge_never_clears_a_kept_url(spark):
    films = spark.createDataFrame([(1,), (2,), (3,)], "film_id long")
    new = spark.createDataFrame([(1, "r", None), (2, "r", "http://new/2.jpg")],
                                "film_id long, tmdb_ref string, poster_url string")
    kept = spark.createDataFrame([(1, "http://old/1.jpg", None), (3, "", None)],
                                 "film_id long, poster_url string, updated_at timestamp")
    got = dict((r.film_id, r.poster_url) for r in P.merge_posters(films, new, kept).collect())
    assert got == {1: "http://old/1.jpg", 2: "http://new/2.jpg", 3: ""}
    again = P.merge_posters(films, new, P.merge_posters(films, new, kept).withColumn("updated_at", F.lit(None)))
    assert dict((r.film_id, r.poster_url) for r in again.collect()) == got


def test_poster_urls_final_reply_only(spark):
    rows = [(1, 7, "a", 500, None), (2, 7, "a", 200, '{"poster_path": "/p.jpg"}'),
            (3, 8, "b", 200, '{"poster_path": null}'), (4, 9, "c", 404, '{"x": 1}'),
            (5, 10, "d", 200, '{"poster_path": "/q.jpg"'), (6, 11, "e", 200, '{"poster_path": ""}')]
    df = spark.createDataFrame(rows, "response_id long, film_id long, tmdb_ref string, http_status int, body string")
    got = dict((r.film_id, r.poster_url) for r in P.poster_urls(df, "https://img/t/p/").collect())
    assert got == {7: "https://img/t/p/w342/p.jpg", 8: None, 9: None, 10: None, 11: None}
