"""Dense 1-based positions in a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows are
range-sorted and written together with the bucket each landed in and its index there. The stored
bucket is from then on a value of the row: counting per bucket and adding the counts of earlier
buckets gives the same positions however often, and in whatever partitions, the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.lineage import written

_LOW_BITS = (1 << 33) - 1


def _bucketed(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted and written, plus the stored columns ``_bucket`` and ``_idx`` (from 0)."""
    mid = F.monotonically_increasing_id()
    return written(df.sort(*order).withColumns({"_bucket": F.shiftright(mid, 33),
                                                "_idx": mid.bitwiseAND(F.lit(_LOW_BITS))}), "positions")


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` plus a bigint column ``name``: 1, 2, ... in ``order`` (which should be total)."""
    stored = _bucketed(df, order)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort task, whatever the input holds, so this window and broadcast are bounded.
    offsets = (stored.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (stored.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
            .drop("_bucket", "_idx", "_offset"))


def with_group_position(df: DataFrame, keys: list[str], order: list[Column],
                        name: str = "pos") -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... within each group of ``keys`` in ``order``.

    Unlike ``row_number()`` over ``partitionBy(keys)``, a hot group is not moved into one task: the
    range sort splits it across buckets, and each piece adds the sizes of the group's pieces in
    earlier buckets. Null keys form a group of their own.
    """
    stored = _bucketed(df, [*[F.col(k) for k in keys], *order])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (stored.groupBy(*keys, "_bucket")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
              .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1))
    pieces = pieces.select(F.struct(*keys).alias("_key"), F.col("_bucket").alias("_piece"), "_shift")
    same = F.struct(*[stored[k] for k in keys]).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_piece"))
    return (stored.join(pieces, same)
            .withColumn(name, F.col("_idx") + F.col("_shift"))
            .drop("_bucket", "_idx", "_key", "_piece", "_shift"))


def first_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (which should be total).

    The cut is made on distributed positions, so no task ever merges the first rows of all others.
    """
    return with_position(df, order, "_first_n_pos").filter(F.col("_first_n_pos") <= n).drop("_first_n_pos")
