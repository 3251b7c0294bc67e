"""Typed readers of the raw tables.

Each reader takes a path and a format. Parquet is the lake format; ``csv`` reads the original
header files, with ``"`` as the escape character so quoted titles containing ``""`` and commas stay
in one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank import schemas
from cinerank.functions.text import genre_list, utrim

# Column names of the original CSV files, mapped to ours.
CSV_RENAMES = {"userId": "user_id", "movieId": "film_id", "tmdbId": "tmdb_ref", "imdbId": "imdb_ref",
               "timestamp": "ts"}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; CSV headers are renamed to our column names."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
               .csv(path))
        for src, dst in CSV_RENAMES.items():
            if src in raw.columns:
                raw = raw.withColumnRenamed(src, dst)
        for field in schema.fields:
            if "ts" in raw.columns and isinstance(field.dataType, T.TimestampType):
                raw = raw.withColumn(field.name, F.timestamp_seconds(F.col("ts").cast("bigint")))
        if "line_no" in schema.fieldNames() and "line_no" not in raw.columns:
            # Rises in the order of a file's lines, also where the file is read in several parts.
            raw = raw.withColumn("line_no", F.monotonically_increasing_id() + 1)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in raw.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        return raw.select(*cols)
    raise ValueError(f"unknown format {fmt!r}")


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rating log as ``(user_id bigint, film_id bigint, rating float)``, every row kept."""
    return read_table(spark, path, schemas.RATINGS, fmt).select("user_id", "film_id", "rating")


def read_rating_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rating log with its time column: ``(user_id, film_id, rating, rated_at)``."""
    return read_table(spark, path, schemas.RATINGS, fmt)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The catalog: ``film_id, title`` as stored, ``genres_raw`` text and ``genres`` list."""
    films = read_table(spark, path, schemas.FILMS, fmt)
    return films.select("film_id", "title", F.col("genres").alias("genres_raw"),
                        genre_list("genres").alias("genres"))


def read_links(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Film to poster-service id: trimmed, blanks ignored, the last remaining line per film wins."""
    links = read_table(spark, path, schemas.LINKS, fmt)
    ref = utrim("tmdb_ref")
    kept = links.select("film_id", "line_no", ref.alias("tmdb_ref")).filter(F.col("tmdb_ref") != "")
    return kept.groupBy("film_id").agg(F.max_by("tmdb_ref", "line_no").alias("tmdb_ref"))


def read_posters(spark: SparkSession, path: str) -> DataFrame:
    """Kept poster URLs: ``film_id, poster_url, updated_at`` as stored."""
    return spark.read.schema(schemas.FILM_POSTERS).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The event topic as delivered (batch read)."""
    return spark.read.schema(schemas.FEED_MESSAGES).parquet(path)


def read_page_changes(spark: SparkSession, path: str) -> DataFrame:
    """Landed change-feed lines (batch read)."""
    return spark.read.schema(schemas.PAGE_CHANGES).parquet(path)


def read_poster_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed poster-service replies (batch read)."""
    return spark.read.schema(schemas.POSTER_RESPONSES).parquet(path)
