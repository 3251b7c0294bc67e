"""Declared schemas of the raw inputs and of the views the jobs write."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("rated_at", T.TimestampType()),
])

FILMS = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("imdb_ref", T.StringType()),
    T.StructField("tmdb_ref", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PAGE_CHANGES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

POSTER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("tmdb_ref", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FILM_POSTERS = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("poster_url", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Rows of the speed view: one ranked list per key, written whole by one batch.
SPEED_VIEW = T.StructType([
    T.StructField("view_key", T.StringType()),
    T.StructField("rank_pos", T.IntegerType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("batch", T.LongType()),
])

RAW_TABLES = {
    "film_ratings": RATINGS,
    "films": FILMS,
    "film_links": LINKS,
    "film_tags": TAGS,
    "feed_messages": FEED_MESSAGES,
    "page_changes": PAGE_CHANGES,
    "poster_responses": POSTER_RESPONSES,
    "film_posters": FILM_POSTERS,
}
