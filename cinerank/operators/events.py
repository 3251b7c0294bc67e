"""Decoding, validating, routing and encoding the events on the shared topic.

A topic message carries either a rating event ``{userId, movieId, rating, timestamp, event_type}``
or a trending event ``{movieId, title, event_type: 'trending', source: 'wikipedia', wiki_title,
wiki_user, timestamp}``. Routing uses null-safe equality: a rating event has no ``source`` field,
and ``NOT (a OR b)`` on a missing field would be null and drop it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.json_fields import computed_once, is_object, parse, with_fields
from cinerank.functions.ordering import with_position

EVENT_FIELDS = ["seq", "msg_key", "arrived_at", "user_id", "film_id", "rating", "ts",
                "event_type", "source", "title", "wiki_title", "wiki_user"]

# Seconds from 1970 to the end of the year 9999.
LAST_SECOND = 253_402_300_799

EVENT_JSON = {
    "user_id": ("userId", "int"),
    "film_id": ("movieId", "int"),
    "rating": ("rating", "number"),
    "ts": ("timestamp", "int"),
    "event_type": ("event_type", "string"),
    "source": ("source", "string"),
    "title": ("title", "string"),
    "wiki_title": ("wiki_title", "string"),
    "wiki_user": ("wiki_user", "string"),
}


def decode_messages(messages: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """Typed event fields of every message whose payload is a JSON object.

    With ``keep_unparsed`` every message is kept and ``parsed`` tells which ones decoded.
    Works on batch and streaming frames alike.
    """
    kept = [c for c in messages.columns if c in ("seq", "msg_key", "arrived_at", "payload", "topic_partition")]
    with_v = (messages.select(*kept, parse("payload").alias("_v"))
              .withColumn("parsed", is_object("payload", F.col("_v"))))
    out = computed_once(with_fields(with_v, "_v", EVENT_JSON).drop("_v"))
    return out if keep_unparsed else out.filter("parsed")


def is_trending(event_type: Column | None = None, source: Column | None = None) -> Column:
    """Routing predicate, null-safe: typed trending or sourced from the wiki feed."""
    et = F.col("event_type") if event_type is None else event_type
    src = F.col("source") if source is None else source
    return et.eqNullSafe("trending") | src.eqNullSafe("wikipedia")


def classify(decoded_all: DataFrame) -> DataFrame:
    """``status`` ('rating', 'trending' or 'bad') and ``reason`` for every message."""
    trending = is_trending()
    good_rating = (F.col("user_id").isNotNull() & F.col("film_id").isNotNull()
                   & F.col("rating").isNotNull())
    status = (F.when(~F.col("parsed"), "bad")
              .when(trending, F.when(F.col("film_id").isNotNull(), "trending").otherwise("bad"))
              .when(good_rating, "rating").otherwise("bad"))
    reason = (F.when(~F.col("parsed"), "unparsable")
              .when(status == "bad", "missing_field"))
    return decoded_all.withColumn("status", status).withColumn("reason", reason)


def validate_feed_messages(messages: DataFrame) -> DataFrame:
    """``(seq, status, reason)`` for every message; bad messages carry a reason."""
    return classify(decode_messages(messages, keep_unparsed=True)).select("seq", "status", "reason")


def status_counts(messages: DataFrame) -> DataFrame:
    """Messages per status."""
    return validate_feed_messages(messages).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def route_events(decoded: DataFrame) -> DataFrame:
    """``route`` per parsed message: 'trending' or 'rating' (everything else)."""
    return decoded.select("seq", F.when(is_trending(), "trending").otherwise("rating").alias("route"))


def rating_events(decoded: DataFrame) -> DataFrame:
    """Valid rating events: not trending, with integer user and film and a numeric rating."""
    return decoded.filter(~is_trending() & F.col("user_id").isNotNull()
                          & F.col("film_id").isNotNull() & F.col("rating").isNotNull())


def trending_events(decoded: DataFrame) -> DataFrame:
    """Trending events: typed trending or from the wiki feed, with an integer film id."""
    return decoded.filter(is_trending() & F.col("film_id").isNotNull())


def encode_events(decoded: DataFrame) -> DataFrame:
    """``(seq, msg_key, value)``: rating events keyed by user, trending events by film.

    ``value`` holds exactly the event's fields; absent ones are written as JSON null.
    """
    keep = (rating_events(decoded).withColumn("_t", F.lit(False))
            .unionByName(trending_events(decoded).withColumn("_t", F.lit(True))))
    rating_value = F.to_json(F.struct(
        F.col("user_id").alias("userId"), F.col("film_id").alias("movieId"), "rating",
        F.col("ts").alias("timestamp"), "event_type"), {"ignoreNullFields": "false"})
    trending_value = F.to_json(F.struct(
        F.col("film_id").alias("movieId"), "title", "event_type", "source", "wiki_title",
        "wiki_user", F.col("ts").alias("timestamp")), {"ignoreNullFields": "false"})
    return keep.select(
        "seq",
        F.when(F.col("_t"), F.col("film_id")).otherwise(F.col("user_id")).cast("string").alias("msg_key"),
        F.when(F.col("_t"), trending_value).otherwise(rating_value).alias("value"))


def log_to_rating_events(ratings: DataFrame, max_events: int = 0,
                         stamp: Column | None = None) -> DataFrame:
    """Rating-log rows as typed rating events ``(pos, user_id, film_id, rating, event_type, ts)``.

    Null ratings are skipped; the rest are numbered in user, time, film, rating order without a
    single-partition window, and optionally capped to the first ``max_events``.
    """
    stamp = F.unix_seconds(F.current_timestamp()) if stamp is None else stamp
    rows = ratings.filter(F.col("rating").isNotNull())
    numbered = with_position(rows, [F.col("user_id"), F.col("rated_at"), F.col("film_id"),
                                    F.col("rating")])
    if max_events and max_events > 0:
        numbered = numbered.filter(F.col("pos") <= max_events)
    return numbered.select("pos", "user_id", "film_id", F.col("rating").cast("double").alias("rating"),
                           F.lit("rating").alias("event_type"), stamp.cast("bigint").alias("ts"))


def rating_payloads(events: DataFrame) -> DataFrame:
    """Keyed messages of rating events: ``msg_key`` is the user id, ``payload`` the JSON."""
    payload = F.to_json(F.struct(F.col("user_id").alias("userId"), F.col("film_id").alias("movieId"),
                                 "rating", F.col("ts").alias("timestamp"), "event_type"))
    return events.withColumn("msg_key", F.col("user_id").cast("string")).withColumn("payload", payload)
