from pyspark.sql import functions as F

import fixtures as fx
from cinerank.operators import catalog as C


def test_item_stats(spark):
    got = {r.film_id: (r.avg_rating, r.num_ratings) for r in C.item_rating_stats(fx.ratings(spark)).collect()}
    assert got == {1: (4.0, 3), 2: (3.5, 2), 3: (3.5, 1), 4: (2.0, 1), 99: (1.0, 1)}


def test_enrich_catalog_zero_fills_and_drops_unknown(spark):
    stats = C.item_rating_stats(fx.ratings(spark))
    rows = {r.film_id: r for r in C.enrich_catalog(fx.catalog(spark), stats).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert (rows[5].avg_rating, rows[5].num_ratings, rows[5].year) == (0.0, 0, None)
    assert (rows[6].avg_rating, rows[6].num_ratings, rows[6].year) == (0.0, 0, 1988)
    assert rows[2].genres == "Drama|Thriller"


def test_year_is_first_four_digits_in_parentheses(spark):
    from cinerank.functions.text import release_year
    df = spark.createDataFrame([("A (1995-1998)",), ("B (2001) (1990)",), ("C",), ("D (19955)",)], "t string")
    assert [r[0] for r in df.select(release_year("t")).collect()] == [None, 2001, None, None]


def test_prior_is_mean_of_item_means(spark):
    assert abs(C.prior_mean(C.item_rating_stats(fx.ratings(spark))).first()[0] - 2.8) < 1e-12


def test_weighted_and_popular_with_small_threshold(spark):
    stats = C.item_rating_stats(fx.ratings(spark))
    movies = C.enrich_catalog(fx.catalog(spark), stats)
    w = C.weighted_rating(movies, C.prior_mean(stats), 2)
    got = {r.film_id: round(r.weighted, 6) for r in w.collect()}
    assert got == {1: 3.52, 2: 3.15}
    pop = [(r.rank_pos, r.film_id) for r in C.popular_items(w).collect()]
    assert pop == [(1, 1), (2, 2)]


def test_zero_threshold_gives_null_for_unrated(spark):
    stats = C.item_rating_stats(fx.ratings(spark))
    movies = C.enrich_catalog(fx.catalog(spark), stats)
    w = {r.film_id: r.weighted for r in C.weighted_rating(movies, C.prior_mean(stats), 0).collect()}
    assert w[5] is None and w[6] is None and w[1] is not None


def test_run_stats_strings(spark):
    rows = dict(C.run_stats(fx.ratings(spark), fx.catalog(spark), 0.79654999, 0.61865, 64).collect())
    assert rows == {"num_ratings": "8", "num_users": "3", "num_movies": "6", "als_rmse": "0.7965",
                    "als_mae": "0.6186" if f"{0.61865:.4f}" == "0.6186" else "0.6187", "als_rank": "64"}


def test_histogram_ascending(spark):
    got = [(r.rating, r.n) for r in C.rating_histogram(fx.ratings(spark)).collect()]
    assert got == [(1.0, 1), (2.0, 1), (3.0, 2), (3.5, 1), (4.0, 2), (5.0, 1)]


def test_top_genres(spark):
    movies = C.enrich_catalog(fx.catalog(spark), C.item_rating_stats(fx.ratings(spark)))
    got = [(r.genre, r.num_ratings) for r in C.top_genres(movies).collect()]
    assert got == [("Drama", 6), ("Romance", 4), ("Thriller", 2), ("Comedy", 1)]


def test_user_history(spark):
    got = sorted((r.user_id, r.rank_pos, r.film_id) for r in C.user_history(fx.ratings(spark)).collect())
    assert got == [(1, 1, 1), (1, 2, 2), (2, 1, 1)]


def test_user_history_keeps_repeats_and_caps(spark):
    rows = [(7, f, 4.5) for f in range(30)] + [(7, 3, 4.5)]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating float")
    got = [(r.rank_pos, r.film_id) for r in C.user_history(df, k=5).orderBy("rank_pos").collect()]
    assert got == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 3)]


def test_genre_list_rules(spark):
    from cinerank.functions.text import genre_list
    df = spark.createDataFrame([("Drama||Comedy|Drama",), (None,), ("(no genres listed)",), ("",)], "g string")
    assert [r[0] for r in df.select(genre_list("g")).collect()] == [["Drama", "Comedy"], [], [], []]


def test_sample_orders_nulls_first(spark):
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    rows = [(2, 1, 3.0, t), (1, 5, None, t), (1, 5, 2.0, t), (1, 2, 4.0, t)]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating float, rated_at timestamp")
    got = [(r.user_id, r.film_id, r.rating) for r in C.sample_ratings(df, 3).collect()]
    assert got == [(1, 2, 4.0), (1, 5, None), (1, 5, 2.0)]
    assert C.sample_ratings(df, 10).count() == 4
    assert df.filter(F.col("rating").isNull()).count() == 1


def test_null_ratings_count_nowhere(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 6, 4.5), (2, 6, None)]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating float")
    stats = {r.film_id: (r.avg_rating, r.num_ratings) for r in C.item_rating_stats(df).collect()}
    assert stats == {5: (None, 0), 6: (4.5, 1)}
    assert abs(C.prior_mean(C.item_rating_stats(df)).first()[0] - 4.5) < 1e-12
    assert [(r.user_id, r.film_id) for r in C.user_history(df).collect()] == [(2, 6)]
    assert [(r.rating, r.n) for r in C.rating_histogram(df).collect()] == [(4.5, 1)]
    stats_rows = dict(C.run_stats(df, fx.catalog(spark), 1.0, 1.0).collect())
    assert stats_rows["num_ratings"] == "4" and stats_rows["num_users"] == "2"
