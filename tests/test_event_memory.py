"""Sessions and ratings around edits, kept by a stream with late, repeated and malformed messages."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from cinerank import schemas
from cinerank.operators import edit_effect, sittings
from cinerank.plans import feed_jobs
from cinerank.streaming import event_memory as EM

START = 1_793_491_200  # midnight UTC
WEEK, GAP, WITHIN = 7 * 86_400, 1800, 6 * 3600


def made_up_messages(n=900, days=30, seed=5):
    """Invented messages in the order of arrival: up to ten days late, some repeated, some unusable."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        at = START + rng.choice([rng.randrange(days * 86_400), rng.randrange(days) * 86_400 + rng.randrange(-40, 40) * 300])
        event = {"movieId": rng.randrange(4), "timestamp": at, "event_type": "rating", "userId": rng.randrange(3), "rating": rng.randrange(1, 11) / 2}
        if rng.random() < 0.2:
            event = {"movieId": rng.randrange(5), "timestamp": at, "event_type": "trending", "source": "wikipedia"}
        if rng.random() < 0.05:
            event["timestamp"] = rng.choice([None, str(at), at + 0.5, 1 << 62])
        payload = json.dumps(event)
        late = rng.choice([0, 1, 600, rng.randrange(10 * 86_400), WEEK, WEEK + 1, -5])
        rows += [(at + late + extra, payload) for extra in [0] + [rng.randrange(WEEK)] * (rng.random() < 0.1)]
    rows.sort()
    return [(i, 0, None, p, dt.datetime.fromtimestamp(a, dt.timezone.utc)) for i, (a, p) in enumerate(rows)]


def usable_events(rows):
    events = {}
    for _, _, _, payload, arrived in rows:
        event = json.loads(payload) if payload else None
        if isinstance(event, dict) and type(event.get("timestamp")) is int and 0 <= arrived.timestamp() - event["timestamp"] <= WEEK:
            events[payload] = event
    return events.values()


def expected_sessions(rows):
    by_user, out = defaultdict(list), set()
    for e in usable_events(rows):
        if e["event_type"] == "rating":
            by_user[e["userId"]].append((e["timestamp"], e["movieId"], e["rating"]))
    for user, given in by_user.items():
        session = []
        for event in [*sorted(given), None]:
            if session and (event is None or event[0] - session[-1][0] >= GAP):
                ratings = [r for _, _, r in session]
                out.add((user, session[0][0], session[-1][0], len(session), len({f for _, f, _ in session}), round(sum(ratings) / len(ratings), 9)))
                session = []
            session.append(event)
    return out


def expected_around(rows):
    events, out = list(usable_events(rows)), {}
    for edit in (e for e in events if e["event_type"] == "trending"):
        gaps = [r["timestamp"] - edit["timestamp"] for r in events if r["event_type"] == "rating" and r["movieId"] == edit["movieId"]]
        n, before, after = out.get(edit["movieId"], (0, 0, 0))
        out[edit["movieId"]] = n + 1, before + sum(-WITHIN <= g < 0 for g in gaps), after + sum(0 < g <= WITHIN for g in gaps)
    return {(film, *counts) for film, counts in out.items()}


def sessions_of(df):
    return {(r.user_id, int(r.started_at.timestamp()), int(r.ended_at.timestamp()), r.num_ratings, r.num_films, round(r.avg_rating, 9))
            for r in df.collect()}


@pytest.mark.parametrize("batches", [1, 3])
def test_results_do_not_depend_on_batches_and_restarts(spark, scratch, batches):
    rows = made_up_messages()
    size = -(-len(rows) // batches)
    for first in range(0, len(rows), size):  # a run, and so a restart, after every file
        part = rows[first:first + size]
        random.Random(first).shuffle(part)
        spark.createDataFrame(part, schemas.FEED_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/feed_messages.parquet")
        sessions = feed_jobs.rating_sessions(spark, scratch, f"{scratch}/sessions")
        around = feed_jobs.ratings_around_edits(spark, scratch, f"{scratch}/edits")
    got = sessions.collect()
    assert sessions_of(sessions) == expected_sessions(rows) and len(got) == len(expected_sessions(rows))
    assert {tuple(r) for r in around.collect()} == expected_around(rows)
    for name in ("sessions", "edits"):  # most of the month is forgotten
        last = spark.read.parquet(f"{scratch}/{name}/recent/batch={batches - 1}").filter("kind <> 'clock'")
        assert last.filter(last.ts < START + 20 * 86_400).count() == 0


def test_no_messages_give_no_rows(spark, scratch):
    spark.createDataFrame([], schemas.FEED_MESSAGES).write.parquet(f"{scratch}/feed_messages.parquet")
    assert feed_jobs.rating_sessions(spark, scratch).count() == feed_jobs.ratings_around_edits(spark, scratch).count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_given_topics(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [(r.seq, 0, None, r.payload, r.arrived_at.astimezone(dt.timezone.utc))
            for r in spark.read.parquet(f"{root}/feed_messages.parquet").collect()]
    events = EM.timed_events(spark.createDataFrame(rows, schemas.FEED_MESSAGES)).dropDuplicates(["identity"])
    assert sessions_of(feed_jobs.rating_sessions(spark, root)) == sessions_of(sittings.settle_sittings(events, 1 << 40)[0])
    around = feed_jobs.ratings_around_edits(spark, root)
    assert {tuple(r) for r in around.collect()} == {tuple(r) for r in edit_effect.settle_edits(events, 1 << 40)[0].collect()}
