"""Jobs over the event topic: decoding, validation, routing, taste, trending and the speed view."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.functions.ordering import with_group_position
from cinerank.lineage import written
from cinerank.operators import edit_effect as EE
from cinerank.operators import events as E
from cinerank.operators import sittings as SI
from cinerank.operators import taste as TS
from cinerank.operators import trending as TR
from cinerank.plans.change_jobs import emit_trending_events
from cinerank.plans.inputs import Inputs
from cinerank.session import default_parallelism, work_dir
from cinerank.sources import speed_view as SV
from cinerank.sources.topics import append_to_folder, last_seq, read_topic_stream
from cinerank.sources.views import ViewStore
from cinerank.streaming import consumer as CS
from cinerank.streaming import event_memory as EM
from cinerank.streaming import redelivery as RD

log = logging.getLogger(__name__)


def _decoded(inputs: Inputs, keep_unparsed: bool = False) -> DataFrame:
    return E.decode_messages(inputs.feed, keep_unparsed)


def validate_feed_messages(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status and reason per message.

    Bad messages are written with their raw payload to ``<dir>/messages`` and the number of
    messages per status to ``<dir>/counts``, which is also logged.
    """
    target = quarantine_dir or work_dir(spark, "quarantine")
    # Written, so that the topic is decoded once.
    classified = written(E.classify(_decoded(Inputs(spark, root), keep_unparsed=True)).select(
        "seq", "topic_partition", "msg_key", "arrived_at", "status", "reason",
        F.when(F.col("status") == "bad", F.col("payload")).alias("payload")), "classified")
    (classified.filter("status = 'bad'").drop("status")
     .write.mode("overwrite").parquet(f"{target}/messages"))
    (classified.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(f"{target}/counts"))
    counts = {r.status: r.n for r in spark.read.parquet(f"{target}/counts").collect()}
    log.info("topic messages per status: %s", counts)
    return classified.select("seq", "status", "reason")


def route_events(spark: SparkSession, root: str, counts_dir: str | None = None) -> DataFrame:
    """Route of every parsed topic message: 'trending' or 'rating'.

    The numbers of parsed and of malformed messages are written to ``counts_dir`` and logged.
    """
    target = counts_dir or work_dir(spark, "route-counts")
    # Written, so that counting and routing share one decoding.
    decoded = written(_decoded(Inputs(spark, root), keep_unparsed=True).select("seq", "parsed", "event_type", "source"), "routed")
    decoded.groupBy("parsed").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(target)
    malformed = spark.read.parquet(target).filter("NOT parsed").agg(F.sum("n")).first()[0] or 0
    log.info("malformed topic messages: %d", malformed)
    return E.route_events(decoded.filter("parsed"))


def seen_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user, film) pairs of the valid rating events."""
    return TS.seen_items(E.rating_events(_decoded(Inputs(spark, root))))


def affinity(inputs: Inputs) -> DataFrame:
    """Per-user genre weights of one data set."""
    return TS.genre_affinity(E.rating_events(_decoded(inputs)), inputs.catalog)


def genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Per-user genre weights from liked rating events, with the first crediting seq."""
    return affinity(Inputs(spark, root))


def top_user_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each user's three heaviest genres."""
    return TS.top_user_genres(affinity(Inputs(spark, root)))


def genre_index(spark: SparkSession, root: str, cap: int = 500) -> DataFrame:
    """Each genre's first ``cap`` films in id order."""
    return TS.genre_index(Inputs(spark, root).catalog, cap)


def genre_picks(inputs: Inputs, cap: int = 500, top_n: int = 20) -> DataFrame:
    """Real-time genre picks of one data set, computed over the whole topic."""
    # Written, so that seen films and genre weights share one decoding of the topic.
    pairs = written(TS.rated_pairs(E.rating_events(_decoded(inputs))), "rated-pairs")
    top = TS.top_user_genres(TS.pair_affinity(pairs, inputs.catalog))
    return TS.genre_recommendations(top, TS.genre_index(inputs.catalog, cap), pairs, inputs.catalog, top_n)


def genre_recommendations(spark: SparkSession, root: str, cap: int = 500, top_n: int = 20) -> DataFrame:
    """Each user's top genre picks among unseen films of their top genres."""
    return genre_picks(Inputs(spark, root), cap, top_n)


def trending_list(inputs: Inputs, window_sec: int = TR.WINDOW_SEC, top: int = TR.TOP) -> DataFrame:
    """The trending list of one data set."""
    return TR.trending_items(E.trending_events(_decoded(inputs)), window_sec, top)


def trending_items(spark: SparkSession, root: str, window_sec: int = TR.WINDOW_SEC,
                   top: int = TR.TOP) -> DataFrame:
    """Films with the most trending events in the trailing window, top 40."""
    return trending_list(Inputs(spark, root), window_sec, top)


def rating_events(spark: SparkSession, root: str, max_events: int = 0) -> DataFrame:
    """Rating-log rows as numbered, stamped rating events (optionally the first ``max_events``)."""
    return E.log_to_rating_events(Inputs(spark, root).rating_log, max_events)


def publish_rating_events(spark: SparkSession, root: str, max_events: int = 0,
                          topic_dir: str | None = None) -> DataFrame:
    """Replay the rating log as keyed JSON rating events into a topic folder; return the events.

    They follow the messages that the topic already holds.
    """
    target = topic_dir or work_dir(spark, "rating-topic")
    before = last_seq(spark, target)
    events = E.rating_payloads(E.log_to_rating_events(Inputs(spark, root).rating_log, max_events))
    sent = append_to_folder(events.select((F.col("pos") + before).alias("seq"), "msg_key", "payload",
                                          F.current_timestamp().alias("arrived_at")), target)
    return sent.select((F.col("seq") - before).alias("pos"), "msg_key",
                       F.get_json_object("payload", "$.userId").cast("bigint").alias("user_id"),
                       F.get_json_object("payload", "$.movieId").cast("bigint").alias("film_id"),
                       F.get_json_object("payload", "$.rating").cast("double").alias("rating"),
                       F.get_json_object("payload", "$.event_type").alias("event_type"),
                       F.get_json_object("payload", "$.timestamp").cast("bigint").alias("ts"))


def write_event_stream(spark: SparkSession, root: str, topic_dir: str | None = None) -> DataFrame:
    """Encode the valid events of the topic as keyed messages, write them, return them."""
    encoded = E.encode_events(_decoded(Inputs(spark, root))).withColumnRenamed("value", "payload")
    return (append_to_folder(encoded, topic_dir or work_dir(spark, "event-topic"))
            .select("seq", "msg_key", F.col("payload").alias("value")))


def read_event_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Subscribe to the topic from the earliest position and decode every payload (a stream)."""
    inputs = Inputs(spark, root)
    base = out_dir or work_dir(spark, "decoded-events")
    stream = read_topic_stream(spark, schemas.FEED_MESSAGES, folder=inputs.path("feed_messages"))
    decoded = E.decode_messages(stream).select(*E.EVENT_FIELDS)
    q = (decoded.writeStream.format("parquet").option("path", f"{base}/rows")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(decoded.schema).parquet(f"{base}/rows")


def _day_batches(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    decoded = E.decode_messages(inputs.feed, keep_unparsed=True).filter(F.col("msg_key").isNotNull())
    # UTC day of arrival, from epoch time so the session time zone plays no part.
    day = F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("bigint")
    decoded = decoded.withColumn("batch", day)
    keys = decoded.select(F.col("msg_key").alias("view_key"), "batch").distinct()
    items = decoded.filter(F.col("film_id").isNotNull()).select(
        F.col("msg_key").alias("view_key"), "batch", "seq", "film_id")
    lists = with_group_position(items, ["view_key", "batch"], [F.col("seq")], "rank_pos")
    return lists.withColumn("rank_pos", F.col("rank_pos").cast("int")), keys


def write_speed_view(spark: SparkSession, root: str, view_dir: str | None = None) -> DataFrame:
    """Apply one stand-in batch per UTC day of arrival: every key's list of that day's films."""
    target = view_dir or work_dir(spark, "speed-view")
    lists, keys = _day_batches(Inputs(spark, root))
    SV.write_lists(lists, keys, target)
    return (SV.current_lists(spark, target)
            .select("view_key", "rank_pos", "film_id", F.date_from_unix_date("batch").alias("batch_day")))


def read_speed_view(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Current lists, up to ``limit`` ranks, of every key on the topic."""
    inputs = Inputs(spark, root)
    target = work_dir(spark, "speed-view")
    lists, keys = _day_batches(inputs)
    SV.write_lists(lists, keys, target)
    wanted = inputs.feed.select(F.col("msg_key").alias("view_key")).filter(F.col("view_key").isNotNull())
    return SV.read_speed_view(spark, target, wanted, limit).select("view_key", "rank_pos", "film_id")


def _consume(inputs: Inputs, topic: str, genres: bool = True, trending: bool = True,
             max_files: int | None = None, paths: CS.ConsumerPaths | None = None) -> CS.ConsumerPaths:
    """Run the consumer over a topic folder until it is drained; a stopped run goes on in its ``paths``."""
    spark = inputs.spark
    paths = paths or CS.ConsumerPaths(work_dir(spark, "consumer"))
    spread = default_parallelism(spark)
    CS.run_consumer(spark, lambda: read_topic_stream(spark, schemas.FEED_MESSAGES, folder=topic,
                                                     max_files=max_files, spread_to=spread),
                    inputs.catalog, paths, genres=genres, trending=trending)
    return paths


def consume_feed(spark: SparkSession, folder: str, genres: bool = True) -> CS.ConsumerPaths:
    """Consume the whole topic as a stream, without ``genres`` for trending alone; return where the speed view lies."""
    inputs = Inputs(spark, folder)
    return _consume(inputs, inputs.path("feed_messages"), genres=genres)


def speed_view_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Consume the whole topic as a stream; return the final speed view."""
    return CS.speed_view(spark, consume_feed(spark, root))


def replay_to_speed_view(spark: SparkSession, root: str, topic_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Publish the rating log and the matched page changes to one topic and consume it as a stream.

    Returns the speed view that the consumer leaves, as a rebuild of it from the logs would.
    """
    inputs = Inputs(spark, root)
    topic = topic_dir or work_dir(spark, "replay-topic")
    publish_rating_events(spark, root, topic_dir=topic)
    emit_trending_events(spark, root, topic_dir=topic)
    return CS.speed_view(spark, _consume(inputs, topic, max_files=max_files))


def stream_genre_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Consume the topic as a stream; return the users' stored genre lists."""
    inputs = Inputs(spark, root)
    paths = _consume(inputs, inputs.path("feed_messages"), trending=False)
    return (SV.current_lists(spark, paths.user_view)
            .select(F.col("view_key").cast("bigint").alias("user_id"), "rank_pos", "film_id", "title", "score"))


def stream_trending(spark: SparkSession, root: str) -> DataFrame:
    """Consume the topic as a stream; return the stored trending list."""
    inputs = Inputs(spark, root)
    paths = _consume(inputs, inputs.path("feed_messages"), genres=False)
    return SV.current_lists(spark, paths.trending_view).select("rank_pos", "film_id", "title", "score")


def deduplicate_topic(spark: SparkSession, root: str, out_dir: str | None = None, within: int = 600) -> DataFrame:
    """Passes each topic message on once; equal ones that arrive up to ``within`` seconds later are dropped.

    Goes on where an earlier run in ``out_dir`` stopped. The number of dropped messages is logged.
    """
    paths = RD.DedupPaths(out_dir or work_dir(spark, "deduplicated-topic"))
    messages = read_topic_stream(spark, schemas.FEED_MESSAGES, folder=Inputs(spark, root).path("feed_messages"))
    RD.start_dedup_stream(messages, paths, within).awaitTermination()
    log.info("dropped %d redelivered messages", RD.dropped_count(spark, paths))
    return RD.passed_messages(spark, paths, schemas.FEED_MESSAGES)


def _remembering(spark: SparkSession, root: str, out_dir: str, settle: EM.Settle) -> DataFrame:
    """Drains the topic into the event memory in ``out_dir``; returns its results as of now."""
    paths = EM.MemoryPaths(out_dir)
    messages = read_topic_stream(spark, schemas.FEED_MESSAGES, folder=Inputs(spark, root).path("feed_messages"))
    EM.start_event_memory(messages, paths, settle).awaitTermination()
    return EM.current_results(spark, paths, settle)


def rating_sessions(spark: SparkSession, root: str, out_dir: str | None = None, gap: int = SI.GAP_SEC) -> DataFrame:
    """How much each user rates in one go: one row per run of ratings with pauses below ``gap`` seconds.

    Goes on where an earlier run in ``out_dir`` stopped. Late events extend or join sessions.
    """
    return _remembering(spark, root, out_dir or work_dir(spark, "rating-sessions"), partial(SI.settle_sittings, gap=gap))


def ratings_around_edits(spark: SparkSession, root: str, out_dir: str | None = None, within: int = EE.WITHIN_SEC) -> DataFrame:
    """Per film whose page was edited, the ratings up to ``within`` seconds before and after the edits.

    Goes on where an earlier run in ``out_dir`` stopped. Late events count like others.
    """
    counts = _remembering(spark, root, out_dir or work_dir(spark, "ratings-around-edits"), partial(EE.settle_edits, within=within))
    return counts.groupBy("film_id").agg(*[F.sum(c).alias(c) for c in EE.COUNTS])


def land_topic_ratings(spark: SparkSession, root: str, lake_dir: str | None = None,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Append the topic's new rating events to the rating log of the lake; return the appended rows.

    A lake without a rating log gets the one of ``root`` first. Each distinct row is appended once, unless
    the log already holds an equal one, so a repeated run or delivery adds nothing. Rating events whose
    timestamp is no integer, or none that a timestamp can hold, go to ``quarantine_dir``.
    """
    inputs = Inputs(spark, root)
    store = ViewStore(lake_dir or work_dir(spark, "lake"))
    if not store.exists(spark, "film_ratings"):
        store.write(inputs.rating_log, "film_ratings")
    events = E.rating_events(_decoded(inputs))
    timed = F.coalesce(F.col("ts").between(-E.LAST_SECOND, E.LAST_SECOND), F.lit(False))
    (events.filter(~timed).select("seq", "msg_key", "arrived_at", "payload")
     .write.mode("append").parquet(quarantine_dir or work_dir(spark, "untimed-ratings")))
    rows = events.filter(timed).select("user_id", "film_id", F.col("rating").cast("float").alias("rating"),
                                       F.timestamp_seconds("ts").alias("rated_at")).distinct()
    new = written(rows.join(store.read(spark, "film_ratings", schemas.RATINGS), rows.columns, "left_anti"), "new-ratings")
    new.write.mode("append").parquet(store.path("film_ratings"))
    return new
