"""Sharding a table into key ranges of equal bytes by histogram sort.

Splitters between shards are found by counting, not by sampling: every round counts the exact bytes
below a set of candidate boundaries and narrows the bracket of each splitter, until all are within
tolerance. Only then do rows move, once, in key order. The same rows give the same shards on any
cluster.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.lineage import written
from cinerank.session import work_dir

PROBES = 120
# A place in the order is one integer: the key, then a hash that parts rows with equal keys.
_HALF, _WORD = 1 << 63, 1 << 64
_LAST = _WORD * _WORD - 1


def _place(key: int, tie: int) -> int:
    return (key + _HALF) * _WORD + tie + _HALF


def _count_at_or_below(places: list[int], key: str, tie: str) -> Column:
    """How many of the sorted ``places`` are at or before the row's, by nested halving."""
    def within(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        at_key, at_tie = places[middle] // _WORD - _HALF, places[middle] % _WORD - _HALF
        before = f"{key} < {at_key}L OR ({key} = {at_key}L AND {tie} < {at_tie}L)"
        return f"CASE WHEN {before} THEN {within(low, middle)} ELSE {within(middle + 1, high)} END"
    return F.expr(within(0, len(places)))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.002) -> list[int]:
    """The ``shards - 1`` places that part ``sizes`` (columns ``key``, ``tie``, ``size``; no nulls)
    into ranges of equal total size, each splitter off by at most ``tolerance`` of a shard or by one
    row. A few hundred counts per round reach the driver, whatever the table holds.
    """
    rows, total, least, most = sizes.agg(F.count(F.lit(1)), F.sum("size"), F.min("key"), F.max("key")).first()
    if not total:
        return [_LAST] * (shards - 1)
    targets = [total * (i + 1) / shards for i in range(shards - 1)]
    # Size and rows before each place counted so far.
    known = {_place(least, -_HALF): (0, 0), min(_place(most + 1, -_HALF), _LAST): (total, rows)}
    while True:
        places = sorted(known)
        below = [known[p][0] for p in places]
        nearest, brackets = [], set()
        for target in targets:
            i = min(max(bisect_right(below, target), 1), len(places) - 1)
            low, high = places[i - 1], places[i]
            nearest.append(min(low, high, key=lambda p: abs(known[p][0] - target)))
            is_off = abs(known[nearest[-1]][0] - target) > tolerance * total / shards
            if is_off and high - low > 1 and known[high][1] - known[low][1] > 1:
                brackets.add((low, high))
        if not brackets:
            return nearest
        each = PROBES // len(brackets) + 1
        probes = sorted({a + (b - a) * i // (each + 1) for a, b in brackets for i in range(1, each + 1)} - known.keys())
        buckets = sizes.groupBy(_count_at_or_below(probes, "key", "tie").alias("bucket")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        counted = {r["bucket"]: (r["size"], r["rows"]) for r in buckets.collect()}
        steps = [counted.get(i, (0, 0)) for i in range(len(probes))]
        known.update(zip(probes, zip(accumulate(s for s, _ in steps), accumulate(r for _, r in steps))))


def assign_shards(rows: DataFrame, shards: int, size: Column, key_col: str, tolerance: float = 0.002) -> DataFrame:
    """``rows`` plus ``shard`` (from 0) and the columns ``__key`` and ``__tie`` that order them.

    Shards are ranges of ``key_col`` (an integer; null comes first) with near equal sums of ``size``.
    Rows with equal keys are parted by a hash of all their columns; only complete copies of a row
    always share a shard. With fewer rows than shards some shards stay empty.
    """
    rows = rows.drop("shard").withColumns({"__key": F.coalesce(F.col(key_col).cast("long"), F.lit(-_HALF)),
                                           "__tie": F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])})
    sizes = written(rows.select(F.col("__key").alias("key"), F.col("__tie").alias("tie"),
                                F.coalesce(size, F.lit(0)).alias("size")), "sharding")
    splitters = find_splitters(sizes, shards, tolerance)
    return rows.withColumn("shard", _count_at_or_below(splitters, "__key", "__tie"))


def write_shards(rows: DataFrame, folder: str, shards: int, size_col: str, key_col: str = "doc_id",
                 tolerance: float = 0.002) -> None:
    """Writes whole ``rows`` to ``folder``, a subfolder per shard of :func:`assign_shards`.

    Rows move once, in the order of shards and keys. A shard may take several files.
    """
    placed = assign_shards(rows.drop("slot"), shards, F.col(size_col), key_col, tolerance)
    at = F.monotonically_increasing_id()
    (placed.sort("shard", "__key", "__tie").drop("__key", "__tie")
     .withColumns({"__file": F.shiftright(at, 33), "__at": at.bitwiseAND(F.lit((1 << 33) - 1))})
     .write.partitionBy("shard").parquet(folder))


def read_shards(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`write_shards` wrote, of the given ``schema``, plus ``shard`` and ``slot``, the
    row's place in its shard (from 0)."""
    columns = [field for field in schema.fields if field.name not in ("shard", "slot")]
    stored = spark.read.schema(T.StructType(columns).add("__file", T.LongType()).add("__at", T.LongType()).add("shard", T.IntegerType())).parquet(folder)
    before = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    # A row per written file, so this window and the broadcast are small whatever the files hold.
    files = (stored.groupBy("shard", "__file").agg(F.count(F.lit(1)).alias("n"), F.min("__at").alias("first"))
             .select("shard", "__file", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return stored.join(F.broadcast(files), ["shard", "__file"]).select(
        *[F.col(f"`{field.name}`") for field in columns], "shard", (F.col("__at") + F.col("shift")).alias("slot"))


def shard_by_size(rows: DataFrame, shards: int, size_col: str, key_col: str = "doc_id",
                  tolerance: float = 0.002) -> DataFrame:
    """``rows`` plus ``shard`` and ``slot``, written to a new folder by :func:`write_shards` and read back."""
    folder = work_dir(rows.sparkSession, "shards")
    write_shards(rows, folder, shards, size_col, key_col, tolerance)
    return read_shards(rows.sparkSession, folder, rows.schema)
