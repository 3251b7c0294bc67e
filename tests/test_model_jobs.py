"""Model-based jobs on the smallest tables, checked by brute force and by their laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.plans import model_jobs, serving_jobs
from cinerank.plans.inputs import Inputs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_error_metrics_match_brute_force(spark):
    rows = [(1, 1, 4.0, 3.5), (1, 2, None, 2.0), (2, 1, 2.0, 3.0), (2, 2, 5.0, 4.25), (3, 3, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating float, prediction float")
    got = als.evaluate_predictions(df).first()
    used = [(r, p) for _, _, r, p in rows if r is not None]
    rmse = math.sqrt(sum((p - r) ** 2 for r, p in used) / len(used))
    mae = sum(abs(p - r) for r, p in used) / len(used)
    assert got.n == 4 and abs(got.rmse - rmse) < 1e-9 and abs(got.mae - mae) < 1e-9


def test_holdout_laws(spark, root):
    row = model_jobs.holdout_evaluation(spark, root).first()
    split = model_jobs.split_ratings(spark, root)
    non_null = Inputs(spark, root).ratings.filter(F.col("rating").isNotNull()).count()
    raw_test = split.filter("side = 'test' AND rating IS NOT NULL").count()
    assert row.rank == 64 and row.n_train + raw_test == non_null
    assert row.rmse >= row.mae and 0 < row.n_test <= raw_test
    train_mean = split.filter("side = 'train'").agg(F.avg("rating")).first()[0]
    baseline = (split.filter("side = 'test' AND rating IS NOT NULL")
                .agg(F.sqrt(F.avg((F.col("rating") - train_mean) ** 2))).first()[0])
    assert row.rmse < baseline


def test_user_subset_is_a_restriction(spark, root):
    everyone = model_jobs.recommend_all_users(spark, root)
    some = model_jobs.recommend_user_subset(spark, root, users=7)
    ids = [r.user_id for r in model_jobs.select_users(spark, root, 7).collect()]
    assert sorted(r.user_id for r in some.collect()) == sorted(ids)
    want = {r.user_id: [x.film_id for x in r.recommendations] for r in everyone.filter(F.col("user_id").isin(ids)).collect()}
    got = {r.user_id: [x.film_id for x in r.recommendations] for r in some.collect()}
    for u in ids:
        assert len(got[u]) == 20 and set(got[u]) == set(want[u])


def test_flattened_scores_are_rounded_ratings(spark, root):
    nested = model_jobs.recommend_all_users(spark, root).limit(5).collect()
    flat = {(r.user_id, r.rank_pos): r for r in model_jobs.flatten_recommendations(spark, root).collect()}
    for r in nested:
        for i, rec in enumerate(r.recommendations):
            got = flat[(r.user_id, i + 1)]
            assert got.film_id == rec.film_id and abs(got.score - round(rec.rating, 4)) < 1e-9


def test_approximate_stats_within_bound(spark, root):
    exact = dict(model_jobs.run_stats(spark, root).collect())
    approx = dict(model_jobs.approx_run_stats(spark, root).collect())
    assert {k: v for k, v in approx.items() if k != "num_users"} == \
        {k: v for k, v in exact.items() if k != "num_users"}
    assert abs(int(approx["num_users"]) - int(exact["num_users"])) <= 0.02 * int(exact["num_users"])


def test_recommendation_page_joins_catalog_and_posters(spark, root):
    inputs = Inputs(spark, root)
    page = serving_jobs.user_recommendations_page(spark, root).collect()
    films = {r.film_id: r for r in inputs.catalog.collect()}
    posters = {r.film_id: (r.poster_url or None) for r in inputs.posters.collect()}
    picks = {(r.user_id, r.rank_pos): r for r in model_jobs.flatten_recommendations(spark, root).collect()}
    assert len(page) == len(picks)
    for r in page:
        p = picks[(r.user_id, r.rank_pos)]
        assert (r.film_id, r.score) == (p.film_id, p.score)
        f = films.get(r.film_id)
        assert r.title == (f.title if f else None) and r.genres == (f.genres_raw if f else None)
        assert r.poster_url == posters.get(r.film_id)


def test_home_feed_sections(spark, root):
    rows = serving_jobs.home_feed(spark, root).collect()
    stats = sorted((r.rank_pos, r.metric_name) for r in rows if r.section == "stats")
    assert stats == list(enumerate(["num_ratings", "num_users", "num_movies", "als_rmse", "als_mae",
                                    "als_rank"], start=1))
    popular = [r for r in rows if r.section == "popular"]
    trending = [r for r in rows if r.section == "trending"]
    assert len(popular) <= 12 and len(trending) <= 24
    assert all(r.metric_name is None and r.film_id is not None for r in popular + trending)
