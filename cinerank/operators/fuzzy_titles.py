"""Catalog films for page titles that the exact key misses by a few letters.

A key is close when its edit distance is at most an eighth of the longer key's length. That is at most
a seventh of the catalog key's own length, so when the catalog key is cut into one piece more than that,
some piece stands unchanged in the page's key, near its old place. Pieces are the index: pages look up
their own substrings of the right sizes, and only pairs that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.titles import title_key

LONGER_SHARE = 8


def _pieces(length: Column) -> Column:
    return F.floor(length / (LONGER_SHARE - 1)).cast("int") + 1


def _digits(key: str) -> Column:
    """Digits in order: films that differ in them are sequels or remakes, not misspellings."""
    return F.regexp_replace(key, "[^0-9]", "")


def title_pieces(index: DataFrame) -> DataFrame:
    """``index`` with one row per piece of its ``title_key``: ``piece``, where it starts, and ``digits``."""
    length = F.length("title_key")
    cuts = index.filter(length >= LONGER_SHARE - 1).withColumn("i", F.explode(F.sequence(F.lit(0), _pieces(length) - 1)))
    start, end = (F.floor((F.col("i") + k) * length / _pieces(length)).cast("int") for k in (0, 1))
    return cuts.select("title_key", "film_id", "title", _digits("title_key").alias("digits"), start.alias("at"),
                       F.col("title_key").substr(start + 1, end - start).alias("piece"))


def _lookups(pages: DataFrame) -> DataFrame:
    """Every substring of a page's key that may be a piece of a close catalog key."""
    length = F.length("page_key")
    lengths = F.sequence(length - F.floor(length / LONGER_SHARE).cast("int"), length + F.floor(length / (LONGER_SHARE - 1)).cast("int"))
    sizes = F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.array(
        F.floor(n / _pieces(n)).cast("int"), F.ceil(n / _pieces(n)).cast("int")))))
    sized = pages.filter(length >= LONGER_SHARE - 1).withColumn("size", F.explode(sizes)).filter(F.col("size") <= length)
    placed = sized.withColumn("from", F.explode(F.sequence(F.lit(0), length - F.col("size"))))
    return placed.select("page_key", "num_changes", _digits("page_key").alias("digits"), "from",
                         F.col("page_key").substr(F.col("from") + 1, F.col("size")).alias("piece"))


def closest_titles(kept: DataFrame, index: DataFrame) -> DataFrame:
    """``(page_key, num_changes, film_id, title, distance)`` for page keys that ``index`` lacks but comes close to.

    ``kept`` holds page changes with a ``title``. The film is the one at the smallest distance, then the
    one with the smallest id. No close key is missed.
    """
    pages = (kept.filter(F.col("title").isNotNull()).select(title_key("title", "page").alias("page_key"))
             .filter("page_key <> ''").groupBy("page_key").agg(F.count(F.lit(1)).alias("num_changes"))
             .join(index.select(F.col("title_key").alias("page_key")), "page_key", "left_anti"))
    page, film = F.length("page_key"), F.length("title_key")
    allowed = F.floor(F.greatest(page, film) / LONGER_SHARE)
    pairs = (_lookups(pages).join(title_pieces(index), ["piece", "digits"])
             .filter((F.abs(page - film) <= allowed) & (F.abs(F.col("from") - F.col("at")) <= allowed))
             .select("page_key", "num_changes", "title_key", "film_id", "title").distinct())
    close = pairs.withColumn("distance", F.levenshtein("page_key", "title_key")).filter(F.col("distance") <= allowed)
    return (close.groupBy("page_key", "num_changes").agg(F.min(F.struct("distance", "film_id", "title")).alias("best"))
            .select("page_key", "num_changes", "best.film_id", "best.title", "best.distance"))
