"""Poster enrichment jobs: targets, worklist, URLs, merge, and the whole incremental run."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import posters as P
from cinerank.plans import catalog_jobs as CJ
from cinerank.plans.inputs import Inputs
from cinerank.session import work_dir

log = logging.getLogger(__name__)


def _targets(inputs: Inputs, recommended: DataFrame | None, m: int, limit: int) -> DataFrame:
    return P.poster_targets(CJ.movies_view(inputs), CJ.popular_view(inputs, m), recommended, limit)


def poster_targets(spark: SparkSession, root: str, m: int = 1000, limit: int = 3000) -> DataFrame:
    """Films worth a poster: the popularity chart and the ``limit`` most rated films."""
    return _targets(Inputs(spark, root), None, m, limit)


def poster_worklist(spark: SparkSession, root: str, m: int = 1000, limit: int = 3000,
                    force: bool = False) -> DataFrame:
    """Targets with a poster-service id and (unless ``force``) no usable poster."""
    inputs = Inputs(spark, root)
    return P.poster_worklist(_targets(inputs, None, m, limit), inputs.links, inputs.posters, force)


def poster_urls(spark: SparkSession, root: str, size: str = P.IMAGE_SIZE, base: str = P.IMAGE_BASE) -> DataFrame:
    """Poster URLs from the final landed reply of each film, starting with ``base``."""
    return P.poster_urls(Inputs(spark, root).poster_responses, base, size)


def merge_posters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge all new URLs into the kept posters; the result is written as a new table version."""
    inputs = Inputs(spark, root)
    merged = P.merge_posters(inputs.catalog, P.poster_urls(inputs.poster_responses), inputs.posters)
    target = os.path.join(out_dir or work_dir(spark, "posters"), "film_posters")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def poster_enrichment(spark: SparkSession, root: str, limit: int = 3000, force: bool = False,
                      recommended: DataFrame | None = None, m: int = 1000,
                      out_dir: str | None = None) -> DataFrame:
    """One incremental enrichment run.

    Builds the worklist, takes the new URLs of worklist films from the landed replies, merges them
    into the kept posters (a miss never clears a kept URL) and writes the merged table, the catalog
    view with its poster column, and a one-row report ``(worklist, found)`` as a new version.
    """
    inputs = Inputs(spark, root)
    out = out_dir or work_dir(spark, "posters")
    work = P.poster_worklist(_targets(inputs, recommended, m, limit), inputs.links, inputs.posters,
                             force).persist()
    new = P.poster_urls(inputs.poster_responses).join(work.select("film_id"), "film_id", "left_semi").persist()
    merged = P.merge_posters(inputs.catalog, new, inputs.posters)
    merged.write.mode("errorifexists").parquet(os.path.join(out, "film_posters"))
    movies = P.ensure_poster_column(CJ.movies_view(inputs).drop("poster_url"))
    movies = movies.drop("poster_url").join(merged, "film_id", "left")
    movies.write.mode("errorifexists").parquet(os.path.join(out, "movies"))
    report = work.agg(F.count(F.lit(1)).alias("worklist")).select(
        "worklist", new.filter(F.col("poster_url").isNotNull()).agg(F.count(F.lit(1))).scalar().alias("found"))
    report.write.mode("errorifexists").parquet(os.path.join(out, "report"))
    row = spark.read.parquet(os.path.join(out, "report")).first()
    log.info("poster worklist %s films, %s URLs found", row["worklist"], row["found"])
    work.unpersist()
    new.unpersist()
    return spark.read.parquet(os.path.join(out, "film_posters"))
