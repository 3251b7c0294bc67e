"""One topic from producers to consumer, topic ratings into the log, back-tests and shared audiences."""

import datetime as dt
import os

import fixtures as fx
from cinerank import schemas
from cinerank.operators import als
from cinerank.operators import similarity
from cinerank.plans import feed_jobs
from cinerank.plans.inputs import Inputs


def test_a_topic_used_twice_returns_only_the_new_events(spark, data_dir, scratch):
    root, topic = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "topic")
    first = feed_jobs.publish_rating_events(spark, root, 10, topic).count()
    again = feed_jobs.publish_rating_events(spark, root, 10, topic)
    assert first == 10 and sorted(r.pos for r in again.collect()) == list(range(1, 11))
    assert sorted(r.seq for r in spark.read.parquet(topic).select("seq").collect()) == list(range(1, 21))


def test_topic_ratings_land_once(spark, data_dir, scratch):
    root, lake = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "lake")
    before = Inputs(spark, root).rating_log.count()
    added = feed_jobs.land_topic_ratings(spark, root, lake).count()
    assert added > 0 and spark.read.parquet(os.path.join(lake, "film_ratings")).count() == before + added
    assert feed_jobs.land_topic_ratings(spark, root, lake).count() == 0


def test_backtest_cut_and_empty_sides(spark):
    start = dt.datetime(2026, 1, 1)
    times = [start + dt.timedelta(days=d, microseconds=us) for d, us in [(0, 0), (3, 7), (3, 9), (3, 9), (8, 1)]]
    log = spark.createDataFrame([(u, 1, 4.0, t) for u, t in enumerate(times)], schemas.RATINGS)
    assert als.time_at_share(log, 0.8) == times[3] and als.time_at_share(log, 0.4) == times[1]
    row = als.backtest(log, rank=2, max_iter=1).first()
    assert (row.n_train, row.n_test, row.n_scored, row.rmse, row.users_judged, row.hit_rate) == (4, 1, 0, None, 0, None)
    assert als.backtest(log.limit(0)).first().n_train == 0


def test_shared_audience_does_not_depend_on_blocks(spark, data_dir):
    inputs = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    whole = similarity.similar_by_audience(inputs.ratings, inputs.catalog)
    split = similarity.similar_by_audience(inputs.ratings, inputs.catalog, user_block=12, film_block=150)
    assert whole.count() > 0 and whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_shared_audience_by_hand(spark):
    got = similarity.similar_by_audience(fx.ratings(spark), fx.catalog(spark), min_common=1).collect()
    assert [(r.film_id, r.rank_pos, r.similar_id, r.similarity, r.common_users) for r in sorted(got)] == [
        (1, 1, 2, 0.5, 1), (1, 2, 3, 0.5, 1), (2, 1, 1, 0.5, 1), (3, 1, 1, 0.5, 1)]


def test_shared_audience_sends_a_like_twice_per_part(spark):
    likes = [(user, number) for user in range(30) for number in range(40) if (user * number) % 3 != 1]
    cells = similarity.likes_by_parts(spark.createDataFrame(likes, "user_id long, number int"), 4).collect()
    assert sum(len(c.mine) + len(c.others) for c in cells) == 2 * 4 * len(likes)


def test_shared_audience_ranks_equally_similar_films_by_id(spark):
    # Ten films with the same fans, and ten with one fan more, are all alike within their ten.
    fans = {film: range(6 + film % 2) for film in range(20)}
    ratings = spark.createDataFrame([(u, f, 5.0) for f, users in fans.items() for u in users], "user_id long, film_id long, rating double")
    catalog = spark.createDataFrame([(f, str(f)) for f in fans], "film_id long, title string")
    got = {(r.film_id, r.rank_pos): r.similar_id for r in similarity.similar_by_audience(ratings, catalog, top_n=3, user_block=4, film_block=6).collect()}
    for film in fans:
        assert [got[film, rank] for rank in (1, 2, 3)] == [f for f in fans if f % 2 == film % 2 and f != film][:3]
