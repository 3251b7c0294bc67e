"""Mixing sources to target weights by exact block quotas.

Every source is dealt into blocks by a hash. Its target says how many blocks the mix draws, whole
passes over the source first. A splitting tree then divides the exact quotas of all sources among the
output shards: each node deals its blocks to its two halves by a multivariate hypergeometric draw, so
every shard is a fair sample of the whole mix and no block is drawn twice in a pass. Rows move once,
to their shard, and are shuffled there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.text import word_count

RESULTS = ("size", "source_size", "target", "draws")


def cycled_weights(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2 in turn for sources in order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def share_out(sizes: list[int], weights: list[float], total: float, most_passes: float) -> list[float]:
    """Targets in proportion to ``weights`` that sum to ``total``, none over ``most_passes`` times
    its source's size; what a full source cannot take is shared out again among the others."""
    targets, left, is_open = [0.0] * len(sizes), total, [True] * len(sizes)
    while any(is_open) and left > 0:
        weight = sum(w for w, o in zip(weights, is_open) if o)
        full = [i for i, o in enumerate(is_open) if o and weight and left * weights[i] / weight >= most_passes * sizes[i]]
        if not full:
            return [left * w / weight if o and weight else t for t, w, o in zip(targets, weights, is_open)]
        for i in full:
            targets[i], is_open[i] = most_passes * sizes[i], False
        left = total - sum(t for t, o in zip(targets, is_open) if not o)
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) that each shard (row) draws; columns sum to ``quotas``."""
    draw = np.random.default_rng(seed)

    def split(held: np.ndarray, leaves: int) -> list[np.ndarray]:
        if leaves == 1:
            return [held]
        left = leaves // 2
        dealt = draw.multivariate_hypergeometric(held, int(held.sum()) * left // leaves, method="marginals")
        return split(dealt, left) + split(held - dealt, leaves - left)
    return np.array(split(np.array(quotas, dtype=np.int64), shards))


def plan_mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cycled_weights,
             share: float = 1.5, most_passes: int = 2, shards: int = 16, blocks: int = 512, seed: int = 42,
             source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` plus ``size`` (words), ``source_size``, ``target`` and ``draws``.

    ``weigh`` gives a weight for each source, listed by code point with null last. The mix takes
    ``share`` times the words of all sources, none more than ``most_passes`` times. ``draws`` holds the
    shard of every time the mix takes the document, at most once per pass; it is empty for a document
    left out. A source's drawn words miss its target by about half a block, or half a document where
    blocks are that small. Weights are configuration, so one number per source and shard is planned on
    the driver; documents without words are drawn with their block.
    """
    rows = docs.drop(*RESULTS).withColumns({
        "size": word_count(F.col(text_col)), "__source": F.col(source_col),
        "__block": F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(blocks))})
    counted = written(rows.groupBy("__source", "__block").agg(F.sum("size").alias("words")), "mixing")
    totals = counted.groupBy("__source").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("blocks")).collect()
    totals.sort(key=lambda r: (r["__source"] is None, r["__source"] or ""))
    sizes = [r["words"] for r in totals]
    targets = share_out(sizes, weigh([r["__source"] for r in totals]), share * sum(sizes), most_passes)
    targets_of = _lookup(docs, [(r["__source"], r["words"], float(t)) for r, t in zip(totals, targets)],
                         "source string, source_size long, target double")

    # Every pass over a source runs through its blocks in the same shuffled order.
    order = Window.partitionBy("__source").orderBy(F.xxhash64(F.lit(seed + 1), "__block"), "__block")
    before = F.sum("words").over(order) - F.col("words")
    placed = counted.withColumns({"place": F.row_number().over(order) - 1, "before": before})
    passes = (placed.join(F.broadcast(targets_of), F.col("__source").eqNullSafe(F.col("source")))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))))
    # A block is in when more of it lies before the target than after.
    drawn = written(passes.filter(F.col("pass") * F.col("source_size") + F.col("before") + F.col("words") / 2 < F.col("target"))
                    .select("__source", "__block", "place", "pass"), "mixing")
    taken = {r["__source"]: r["count"] for r in drawn.groupBy("__source").count().collect()}
    quotas = [taken.get(r["__source"], 0) for r in totals]
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0) if totals else np.zeros((shards, 0))
    ends_of = _lookup(docs, [(r["__source"], r["blocks"], [int(e) for e in ends[:, i]]) for i, r in enumerate(totals)],
                      "source string, blocks long, ends array<long>")
    number = F.col("pass") * F.col("blocks") + F.col("place")
    dealt = (drawn.join(F.broadcast(ends_of), F.col("__source").eqNullSafe(F.col("source")))
             .withColumn("shard", F.size(F.filter("ends", lambda end: end <= number)))
             .groupBy("__source", "__block").agg(F.sort_array(F.collect_list("shard")).alias("draws")))
    dealt = written(dealt.select(F.col("__source").alias("__from"), F.col("__block").alias("__nr"), "draws"), "mixing")

    targets_of = targets_of.withColumnRenamed("source", "__name")
    return (rows.join(F.broadcast(targets_of), F.col("__source").eqNullSafe(F.col("__name")))
            .join(dealt, F.col("__source").eqNullSafe(F.col("__from")) & (F.col("__block") == F.col("__nr")), "left")
            .withColumn("draws", F.coalesce("draws", F.array().cast("array<int>")))
            .drop("__source", "__block", "__name", "__from", "__nr"))


def _lookup(docs: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """A small table with one row per source."""
    return docs.sparkSession.createDataFrame(rows, schema).coalesce(1)


def mix(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every draw, ordered by shard and shuffled within."""
    drawn = plan_mix(docs, seed=seed, **options).withColumn("__shard", F.explode("draws"))
    shuffled = drawn.withColumn("__at", F.xxhash64(F.lit(seed + 2), *[F.col(f"`{c}`") for c in docs.columns]))
    return (shuffled.repartitionByRange("__shard", "__at").sortWithinPartitions("__shard", "__at")
            .select([c for c in docs.columns if c not in RESULTS]))
