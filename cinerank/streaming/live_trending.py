"""Trending straight from the raw change feed, with no topic in between.

One streaming query over landed change-feed lines. Each micro-batch decodes its lines, keeps
article edits and creations on one wiki, matches page titles to the catalog index, stores the
batch's partial counts (timed by receive time, ordered by line number) and replaces the trending
list. Scanned and matched counts are kept per batch. Offsets live in the checkpoint and every
write goes to the batch's own partition, so a restart resumes without double counting.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import matching as M
from cinerank.operators import trending as TR
from cinerank.sources import speed_view as SV
from cinerank.streaming.consumer import COMPACT_EVERY, hold, release, trend_state_batch


@dataclass
class LivePaths:
    root: str

    @property
    def view(self) -> str:
        return os.path.join(self.root, "view")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def counts(self) -> str:
        return os.path.join(self.root, "state", "trend_counts")

    @property
    def counters(self) -> str:
        return os.path.join(self.root, "counters")


def _live_batch(paths: LivePaths, index: DataFrame, wiki: str, window_sec: int, top: int,
                compact_every: int):
    def apply(lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        changes = M.decode_change_log(lines).persist()
        matched = M.match_changes(M.filter_changes(changes, wiki), index).persist()
        scanned = changes.agg(F.count(F.lit(1)).alias("scanned"))
        counted = scanned.select("scanned", matched.agg(F.count(F.lit(1))).scalar().alias("matched"))
        (counted.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(paths.counters))
        trend_state_batch(matched, batch_id, paths.counts, paths.view, window_sec, top,
                          "received_at", "line_no", compact_every)
        matched.unpersist()
        changes.unpersist()
        lines.unpersist()
    return apply


def start_live_trending(lines: DataFrame, films: DataFrame, paths: LivePaths, wiki: str = "enwiki",
                        window_sec: int = TR.WINDOW_SEC, top: int = TR.TOP, trigger: dict | None = None,
                        compact_every: int = COMPACT_EVERY):
    """Start the query over the streaming frame of ``(line_no, received_at, line)``."""
    index = M.title_index(films).persist()
    # Lines per micro-batch also show up in the query's progress reports.
    lines = lines.observe("change_feed", F.count(F.lit(1)).alias("lines"))
    writer = (lines.writeStream.foreachBatch(_live_batch(paths, index, wiki, window_sec, top, compact_every))
              .option("checkpointLocation", paths.checkpoint))
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    hold(query, [index])
    return query


def run_live_trending(lines: DataFrame, films: DataFrame, paths: LivePaths, **options) -> None:
    """Run the query until the source is drained, then release what it cached."""
    query = start_live_trending(lines, films, paths, **options)
    query.awaitTermination()
    release(query)
    if query.exception() is not None:
        raise query.exception()


def live_list(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """The stored trending list: ``(rank_pos, film_id, title, score)``."""
    return (SV.current_lists(spark, paths.view)
            .select("rank_pos", "film_id", "title", "score"))


def live_counters(spark: SparkSession, paths: LivePaths) -> DataFrame:
    """Changes scanned and matched over all batches."""
    return spark.read.parquet(paths.counters).agg(F.sum("scanned").alias("scanned"),
                                                  F.sum("matched").alias("matched"))
