"""Passing each topic message on once, although the broker delivers some again.

A message is a redelivery when an equal one (same key and payload) arrived up to ``within`` seconds
earlier. Each micro-batch is compared with itself and with the last arrival of every message of that
period, which is all the state there is: it is rewritten with every batch, without what has become too old.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECENT = "identity binary, arrived_at timestamp, batch bigint"


@dataclass
class DedupPaths:
    """Folders of one deduplicated topic: messages passed on, recent arrivals, counts, checkpoint."""

    root: str

    def __post_init__(self):
        self.passed, self.recent, self.dropped, self.checkpoint = (
            os.path.join(self.root, name) for name in ("passed", "recent", "dropped", "checkpoint"))


def mark_redeliveries(messages: DataFrame, recent: DataFrame | None = None, within: int = 600) -> DataFrame:
    """``messages`` plus ``redelivered``; ``recent`` holds earlier arrivals as ``(identity, arrived_at)``."""
    # Null, empty and equal text stay apart; the digest keeps payloads out of the comparison's shuffle.
    identity = F.unhex(F.sha2(F.to_json(F.struct("msg_key", "payload")), 256))
    arrivals = messages.select("seq", "arrived_at", identity.alias("identity"))
    if recent is not None:
        arrivals = arrivals.unionByName(recent.select(F.lit(None).cast("long").alias("seq"), "arrived_at", "identity"))
    last = F.lag("arrived_at").over(Window.partitionBy("identity").orderBy("arrived_at", F.col("seq").asc_nulls_first()))
    gap = F.unix_micros("arrived_at") - F.unix_micros(last)
    known = (arrivals.select(F.col("seq").alias("_seq"), "identity", F.coalesce(gap <= within * 1_000_000, F.lit(False)).alias("redelivered"))
             .filter("_seq IS NOT NULL"))
    return messages.join(known, F.col("seq") == F.col("_seq")).drop("_seq")


def _recent(spark: SparkSession, paths: DedupPaths, batch_id: int) -> DataFrame | None:
    """The arrivals that the newest batch before this one left, or None for the first."""
    try:
        stored = spark.read.schema(RECENT).parquet(paths.recent).filter(F.col("batch") < batch_id)
    except AnalysisException:
        return None
    newest = stored.agg(F.max("batch")).first()[0]
    return None if newest is None else stored.filter(F.col("batch") == newest).drop("batch")


def _batch(paths: DedupPaths, within: int):
    def put(rows: DataFrame, batch_id: int, folder: str) -> None:
        # A batch that runs again after a failure replaces what it left.
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    def apply(messages: DataFrame, batch_id: int) -> None:
        recent = _recent(messages.sparkSession, paths, batch_id)
        marked = mark_redeliveries(messages, recent, within).persist()
        put(marked.filter("NOT redelivered").select(*messages.columns), batch_id, paths.passed)
        put(marked.agg(F.count_if("redelivered").alias("n")), batch_id, paths.dropped)
        arrivals = marked.select("identity", "arrived_at")
        if recent is not None:
            arrivals = arrivals.unionByName(recent)
        newest = arrivals.agg(F.max(F.unix_micros("arrived_at"))).scalar()
        put(arrivals.groupBy("identity").agg(F.max("arrived_at").alias("arrived_at"))
            .filter(F.unix_micros("arrived_at") >= newest - within * 1_000_000), batch_id, paths.recent)
        marked.unpersist()
    return apply


def start_dedup_stream(messages: DataFrame, paths: DedupPaths, within: int = 600, trigger: dict | None = None):
    """Starts passing the streaming ``messages`` on to ``paths.passed``, each once.

    Batches must come in the order of arrival; within a batch order doesn't matter.
    """
    return (messages.writeStream.foreachBatch(_batch(paths, within)).option("checkpointLocation", paths.checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def passed_messages(spark: SparkSession, paths: DedupPaths, schema: StructType) -> DataFrame:
    """The messages passed on so far."""
    return spark.read.schema(schema).parquet(paths.passed).select(*schema.names)


def dropped_count(spark: SparkSession, paths: DedupPaths) -> int:
    """How many redeliveries were dropped so far."""
    return spark.read.schema("n bigint").parquet(paths.dropped).agg(F.sum("n")).first()[0] or 0
