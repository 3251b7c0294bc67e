"""Poster enrichment as table work: targets, worklist, URLs from landed replies, and the merge.

The lookups themselves happen elsewhere and land as ``poster_responses``; these operators decide
what to look up and fold the results into the kept posters without ever clearing a known URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.json_fields import is_object, json_string, parse
from cinerank.functions.ordering import first_n

# Public prefix of the poster image service and the default image size.
IMAGE_BASE = "https://image.tmdb.org/t/p/"
IMAGE_SIZE = "w342"


def poster_targets(movies: DataFrame, popular: DataFrame, recommended: DataFrame | None = None,
                   limit: int = 3000) -> DataFrame:
    """Distinct film ids: recommended, on the popularity chart, and the ``limit`` most rated."""
    parts = [popular.select("film_id")]
    if recommended is not None:
        parts.append(recommended.select("film_id"))
    if limit and limit > 0:
        parts.append(first_n(movies.select("film_id", "num_ratings"),
                             [F.col("num_ratings").desc(), F.col("film_id").asc()], limit)
                     .select("film_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("film_id").isNotNull()).distinct()


def poster_worklist(targets: DataFrame, links: DataFrame, posters: DataFrame,
                    force: bool = False) -> DataFrame:
    """Targets with a poster-service id and, unless ``force``, no usable kept poster."""
    work = targets.join(links.select("film_id", "tmdb_ref"), "film_id")
    if not force:
        usable = posters.filter(F.col("poster_url").isNotNull() & (F.col("poster_url") != ""))
        work = work.join(usable.select("film_id"), "film_id", "left_anti")
    return work.select("film_id", "tmdb_ref")


def poster_urls(responses: DataFrame, base: str = IMAGE_BASE, size: str = IMAGE_SIZE) -> DataFrame:
    """Per film, the URL from its final reply (largest ``response_id``), or null.

    Only a 200 reply whose body is a JSON object with a non-empty string ``poster_path`` gives a
    URL; 404s, failures after retries, null paths and unparsable bodies give null.
    """
    final = (responses.groupBy("film_id")
             .agg(F.max_by(F.struct("tmdb_ref", "http_status", "body"), "response_id").alias("r"))
             .select("film_id", "r.*"))
    v = parse("body")
    path = json_string(v, "poster_path")
    ok = (F.col("http_status") == 200) & is_object("body", v) & path.isNotNull() & (path != "")
    return final.select("film_id", "tmdb_ref",
                        F.when(ok, F.concat(F.lit(base + size), path)).alias("poster_url"))


def merge_posters(films: DataFrame, new_urls: DataFrame, posters: DataFrame) -> DataFrame:
    """One row per catalog film: the new URL when non-null, else the kept one as stored."""
    new = new_urls.filter(F.col("poster_url").isNotNull()).select("film_id", F.col("poster_url").alias("_new"))
    old = posters.select("film_id", F.col("poster_url").alias("_old"))
    return (films.select("film_id").join(new, "film_id", "left").join(old, "film_id", "left")
            .select("film_id", F.coalesce("_new", "_old").alias("poster_url")))


def ensure_poster_column(movies: DataFrame) -> DataFrame:
    """The catalog view with a ``poster_url`` column, added as null when absent."""
    if "poster_url" in movies.columns:
        return movies
    return movies.withColumn("poster_url", F.lit(None).cast("string"))
