"""Pruned search, vectors of new users, and streams that pass messages on once."""

import datetime as dt
import os
import re

import numpy as np
import pytest

from cinerank import schemas
from cinerank.operators import context, fold_in
from cinerank.plans import feed_jobs, model_jobs


def _vectors(spark, matrix, name):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(matrix)], f"{name} long, features array<float>").repartition(3)


def test_recommending_to_everyone_needs_no_cartesian_product(spark, data_dir):
    picks = model_jobs.recommend_all_users(spark, os.path.join(data_dir, "sf0.001"))
    assert "CartesianProduct" not in picks._jdf.queryExecution().executedPlan().toString()


def test_nonnegative_solution_is_optimal():
    rng = np.random.default_rng(2)
    for n in (1, 3, 40, 200):
        v, r = rng.gamma(0.5, 1, (n, 16)), rng.uniform(0.5, 5, n)
        gram, target = v.T @ v + 0.08 * np.eye(16), v.T @ r
        x = fold_in.solve_nonnegative(gram, target)
        slope = target - gram @ x
        assert (x >= 0).all() and (slope <= 1e-6).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6
    assert not fold_in.solve_nonnegative(np.eye(2), np.array([-1.0, 0.0])).any()


def test_solving_many_problems_at_once_equals_solving_each():
    rng = np.random.default_rng(7)
    v = rng.normal(size=(300, 12, 8))
    grams, targets = v.transpose(0, 2, 1) @ v + 0.1 * np.eye(8), rng.normal(size=(300, 8))
    want = [fold_in.solve_nonnegative(g, t) for g, t in zip(grams, targets)]
    assert np.allclose(fold_in.solve_each(grams, targets), want, atol=1e-8)
    assert np.allclose((grams @ fold_in.solve_each(grams, targets, nonnegative=False)[..., None])[..., 0], targets)


def test_folding_in_sends_no_vector_along_with_a_rating(spark, capsys):
    films = _vectors(spark, np.eye(4), "film_id")
    ratings = spark.createDataFrame([(u, f, 3.0) for u in range(5) for f in range(4)], "user_id long, film_id long, rating float")
    folded = fold_in.fold_in_users(ratings, films)
    folded.explain()
    assert "Join" not in capsys.readouterr().out and folded.count() == 5


def test_folding_in_sums_heavy_users_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    films = rng.gamma(0.5, 1, (40, 4)).astype(np.float32)
    ratings = [(u, int(rng.integers(45)), float(rng.integers(1, 11)) / 2) for u in range(12) for _ in range(5 + 30 * (u == 3))]
    ratings += [(3, 1, None), (50, 44, 3.0), (3, 2, 4.0), (3, 2, 4.0)]  # null, unknown film, repeated
    df, f = spark.createDataFrame(ratings, "user_id long, film_id long, rating float"), _vectors(spark, films, "film_id")
    monkeypatch.setattr(fold_in, "_PART_ROWS", 10)
    got = {r.user_id: r.features for r in fold_in.fold_in_users(df, f).collect()}
    for user in {r[0] for r in ratings}:
        own = [(films[i].astype(float), r) for u, i, r in ratings if u == user and i < 40 and r is not None]
        if not own:
            assert user not in got
            continue
        v, r = np.array([o[0] for o in own]), np.array([o[1] for o in own])
        assert np.allclose(got[user], fold_in.solve_nonnegative(v.T @ v + 0.08 * np.eye(4), v.T @ r), atol=1e-6)
    assert 50 not in got


def test_only_users_with_new_ratings_are_refreshed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    landed = feed_jobs.land_topic_ratings(spark, root)
    got = model_jobs.refresh_active_users(spark, root).collect()
    assert got and {r.user_id for r in got} <= {r.user_id for r in landed.select("user_id").distinct().collect()}
    assert all(1 <= r.rank_pos <= 20 for r in got) and len({(r.user_id, r.film_id) for r in got}) == len(got)
    trained = {r.user_id for r in model_jobs._run(spark, root).train.select("user_id").distinct().collect()}
    assert any(r.user_id not in trained for r in got) or {r.user_id for r in landed.collect()} <= trained


# Made-up messages: seconds of arrival, key and payload; nulls and empty text are different.
MESSAGES = [(0, "a", "x"), (5, "a", "x"), (10, None, "x"), (11, "", "x"), (12, None, "x"), (600, "a", "x"), (605, "b", None), (606, "b", ""),
            (1200, "a", "x"), (1801, "a", "x"), (1801, "a", "x"), (2402, "a", "x"), (2402, "a", "X"), (2403, "b", None)]


def test_a_timestamp_at_the_edge_of_its_type_is_set_aside(spark, scratch, data_dir):
    """A made-up message whose time has no positive counterpart."""
    os.makedirs(f"{scratch}/tables")
    payload = '{"userId": 1, "movieId": 2, "rating": 3.0, "timestamp": -9223372036854775808, "event_type": "rating"}'
    spark.createDataFrame([(1, 0, "1", payload, dt.datetime(2026, 11, 1))], schemas.FEED_MESSAGES).write.parquet(f"{scratch}/tables/feed_messages.parquet")
    spark.createDataFrame([], schemas.RATINGS).write.parquet(f"{scratch}/tables/film_ratings.parquet")
    assert feed_jobs.land_topic_ratings(spark, f"{scratch}/tables", quarantine_dir=f"{scratch}/untimed").count() == 0
    assert spark.read.parquet(f"{scratch}/untimed").count() == 1


def test_rating_context_moves_rows_once_per_key_and_spreads_heavy_keys(spark):
    start = dt.datetime(2026, 1, 1)
    log = spark.createDataFrame([(i % 7, i % 3 if i % 11 else None, (i % 9) / 2 + 0.5, start + dt.timedelta(hours=i * 5 % 190)) for i in range(300)],
                                "user_id long, film_id long, rating float, rated_at timestamp")
    whole, spread = context.rating_context(log), context.rating_context(log, heavy=42)
    assert whole.count() == 300 and whole.exceptAll(spread).count() == 0 and spread.filter("film_num > 42").count() > 0
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        assert "SortMergeJoin" not in context.rating_context(log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
