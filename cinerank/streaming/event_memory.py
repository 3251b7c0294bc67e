"""Results over timed topic events that late messages can still change.

A message may arrive up to a week after its event. The events that a later message could still combine
with are remembered; results that none can change any more are written once, and their events forgotten.
Both are replaced when a batch runs again after a failure, so a restart changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import events as E

LATEST_SEC = 7 * 86_400
EVENTS = "identity binary, kind string, user_id bigint, film_id bigint, rating double, ts bigint"

# Given events and the earliest second that a later message can still report: the results that are
# final, and the events to remember.
Settle = Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]


@dataclass
class MemoryPaths:
    """Folders of one such stream: final results, remembered events, checkpoint."""

    root: str

    def __post_init__(self):
        self.settled, self.recent, self.checkpoint = (os.path.join(self.root, n) for n in ("settled", "recent", "checkpoint"))


def timed_events(messages: DataFrame) -> DataFrame:
    """Valid rating and trending events whose time ``ts`` lies at most a week before their arrival.

    ``identity`` is equal for equal payloads, ``kind`` is 'rating' or 'trending'.
    """
    arrived = F.ceil(F.unix_micros("arrived_at") / F.lit(1_000_000))
    valid = E.classify(E.decode_messages(messages, keep_unparsed=True)).filter("status <> 'bad'")
    return (valid.filter(F.col("ts").between(arrived - LATEST_SEC, F.unix_seconds("arrived_at")))
            .select(F.unhex(F.sha2("payload", 256)).alias("identity"), F.col("status").alias("kind"), "user_id", "film_id", "rating", "ts"))


def _remembered(spark: SparkSession, paths: MemoryPaths, before: int | None = None) -> DataFrame | None:
    """What the newest batch (before batch ``before``) left, or None if there is none."""
    try:
        stored = spark.read.schema(f"{EVENTS}, batch bigint").parquet(paths.recent)
    except AnalysisException:
        return None
    if before is not None:
        stored = stored.filter(F.col("batch") < before)
    newest = stored.agg(F.max("batch")).first()[0]
    return None if newest is None else stored.filter(F.col("batch") == newest).drop("batch")


def _batch(paths: MemoryPaths, settle: Settle) -> Callable[[DataFrame, int], None]:
    def put(rows: DataFrame, batch_id: int, folder: str) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    def apply(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        events, reached = timed_events(messages), messages.select((F.unix_seconds("arrived_at") - LATEST_SEC).alias("ts"))
        before = _remembered(spark, paths, batch_id)
        if before is not None:
            events = events.unionByName(before.filter("kind <> 'clock'"))
            reached = reached.unionByName(before.filter("kind = 'clock'").select("ts"))
        events = events.dropDuplicates(["identity"]).persist()
        horizon = reached.agg(F.coalesce(F.max("ts"), F.lit(-E.LAST_SECOND))).first()[0]
        final, needed = settle(events, horizon)
        put(final, batch_id, paths.settled)
        # The clock row also marks a batch that leaves no events as the newest.
        clock = spark.range(1).select(F.lit("clock").alias("kind"), F.lit(horizon).cast("long").alias("ts"))
        put(needed.unionByName(clock, allowMissingColumns=True), batch_id, paths.recent)
        events.unpersist()
    return apply


def start_event_memory(messages: DataFrame, paths: MemoryPaths, settle: Settle, trigger: dict | None = None):
    """Starts keeping the results of ``settle`` for the streaming ``messages``.

    Batches must come in the order of arrival; within a batch order doesn't matter. Each batch rewrites
    the remembered week, so prefer a few large batches to many small ones.
    """
    return (messages.writeStream.foreachBatch(_batch(paths, settle)).option("checkpointLocation", paths.checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_results(spark: SparkSession, paths: MemoryPaths, settle: Settle) -> DataFrame:
    """The final results and those that the remembered events give as of now."""
    recent = _remembered(spark, paths)
    if recent is None:
        recent = spark.createDataFrame([], EVENTS)
    so_far, _ = settle(recent.filter("kind <> 'clock'"), E.LAST_SECOND)
    try:
        settled = spark.read.schema(so_far.schema).parquet(paths.settled)
    except AnalysisException:  # no batch has run
        return so_far
    return settled.select(so_far.columns).unionByName(so_far)
