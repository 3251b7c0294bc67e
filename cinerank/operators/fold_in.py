"""New vectors for one side of the ratings, with the vectors of the other side left as they are.

With films fixed, a user's best vector is a small ridge regression of their own ratings on the vectors of
the films they rated. It needs only sums over those ratings, so nobody else's vector changes. Doing this for
the users and for the films in turn trains a model.

Ratings are dealt once into blocks of bounded size, each with all ratings of its ids, and vectors are kept as
a table in the shared folder. A task solves one block: it reads the table piece by piece and keeps only the
vectors that its ratings need. So a vector is written once, however many blocks use it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.shipping import ship_package
from cinerank.session import default_parallelism, work_dir

# Ratings of one id that a single task sums up; more are split over several tasks.
_PART_ROWS = 2_000_000
# Ratings in a block, about.
_BLOCK_ROWS = 8_000_000
# Ids solved, and ratings whose vectors lie side by side, at a time.
_SOLVED, _SIDE_BY_SIDE = 256, 1 << 16
_LISTS = {"f4": "array<float>", "f8": "array<double>"}


def solve_nonnegative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative ``x`` that minimises ``x·gram·x - 2 target·x``, for a positive definite ``gram``.

    Lawson and Hanson's active sets: entries are freed one by one where the error still falls, and those
    that would turn negative go back to zero. Each step lowers the error, so it ends at the optimum.
    """
    x, free = np.zeros(len(target)), np.zeros(len(target), bool)
    tolerance = 1e-10 * max(1.0, float(np.abs(target).max()))
    while True:
        slope = np.where(free, -np.inf, target - gram @ x)
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            return x
        free[best] = True
        while free.any():
            at = np.flatnonzero(free)
            wish = np.linalg.solve(gram[np.ix_(at, at)], target[at])
            if (wish > 0).all():
                x[:] = 0
                x[at] = wish
                break
            low = wish <= 0
            step = (x[at][low] / (x[at][low] - wish[low])).min()
            x[at] += step * (wish - x[at])
            free[at[low & (x[at] <= 1e-12)]] = False
            x[~free] = 0


def solve_each(grams: np.ndarray, targets: np.ndarray, nonnegative: bool = True) -> np.ndarray:
    """:func:`solve_nonnegative` for many problems at once (or the plain minimum of each).

    All start with every entry free. Then entries that are negative are fixed at zero and fixed ones that
    would lower the error are freed, all together, which nearly always ends at the optimum in a few
    rounds. The few problems that go on are solved one by one.
    """
    found = np.linalg.solve(grams, targets[..., None])[..., 0]
    if not nonnegative:
        return found
    tolerance = 1e-10 * np.maximum(1.0, np.abs(targets).max(axis=1, keepdims=True))
    left = np.flatnonzero((found < 0).any(axis=1))
    free = found[left] >= 0
    diagonal = np.arange(targets.shape[1])
    for _ in range(8):
        if not len(left):
            return found
        gram, target = grams[left], targets[left]
        inner = gram * free[:, :, None]
        inner *= free[:, None, :]
        inner[:, diagonal, diagonal] += ~free
        x = np.linalg.solve(inner, (target * free)[..., None])[..., 0]
        slope = target - (gram @ x[..., None])[..., 0]
        wrong = np.where(free, x < 0, slope > tolerance[left])
        going = wrong.any(axis=1)
        found[left[~going]] = x[~going]
        left, free = left[going], (free ^ wrong)[going]
    for i in left:
        found[i] = solve_nonnegative(grams[i], targets[i])
    return found


@dataclass(frozen=True)
class Blocks:
    """Ratings in ``folder``, as ``(id, other, rating, parts)`` in the order of ids, by block."""

    folder: str
    count: int


def deal(ratings: DataFrame, by: str, other: str) -> Blocks:
    """``ratings`` dealt into blocks by the ids in ``by``; those with a null id are left out.

    An id with very many ratings is split into parts.
    """
    spark = ratings.sparkSession
    rows = ratings.select(F.col(by).alias("id"), F.col(other).alias("other"), "rating").dropna(subset=["id", "other"])
    heavy = (rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > _PART_ROWS)
             .select("id", F.ceil(F.col("n") / _PART_ROWS).cast("int").alias("parts")))
    count = max(default_parallelism(spark), -(-rows.count() // _BLOCK_ROWS))
    part = F.pmod(F.xxhash64("other"), F.col("parts"))
    folder = work_dir(spark, "rating-blocks")
    (rows.join(F.broadcast(heavy), "id", "left").fillna(1, "parts")
     .withColumn("block", F.pmod(F.xxhash64("id", part), F.lit(count)).cast("int"))
     .repartition(count, "block").sortWithinPartitions("block", "id", "other", "rating")
     .write.partitionBy("block").parquet(folder))
    return Blocks(folder, count)


def _batches(folder: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    files = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    for path in sorted(f.path for f in files if f.path.endswith(".parquet")):
        with store.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(_SIDE_BY_SIDE, columns=columns, use_threads=False)


def discard(folder: str) -> None:
    """Removes a table that this module wrote and nobody needs any more."""
    store, root = fs.FileSystem.from_uri(folder)
    store.delete_dir(root)


def _packed(rows: np.ndarray) -> pa.Array:
    """A binary value for each row of numbers."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _unpacked(column: pa.Array, dtype: str) -> np.ndarray:
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2][ends[0]:ends[-1]], dtype).reshape(len(column), -1)


def _solve_sums(sums: np.ndarray, nonnegative: bool, reg: float = 0.0) -> np.ndarray:
    rank = int(np.sqrt(sums.shape[1]))
    return solve_each(sums[:, rank:].reshape(-1, rank, rank) + reg * np.eye(rank), sums[:, :rank], nonnegative)


def _vectors(folder: str, dtype: str, nonnegative: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a table that :func:`fold_in` wrote. Those of split ids follow from their parts' sums."""
    split: dict[int, np.ndarray] = {}
    for batch in _batches(folder, ["id", "vector", "sums"]):
        ids, whole = batch["id"].to_numpy(), batch["sums"].is_null()
        if batch["sums"].null_count < len(ids):
            sums = batch.filter(batch["sums"].is_valid())
            for i, s in zip(sums["id"].to_pylist(), _unpacked(sums["sums"], "f8")):
                split[i] = split.get(i, 0) + s
            batch = batch.filter(whole)
            ids = batch["id"].to_numpy()
        if len(ids):
            yield ids, _unpacked(batch["vector"], dtype)
    if split:
        yield np.array(list(split)), _solve_sums(np.stack(list(split.values())), nonnegative).astype(dtype)


def _needed(folder: str, wanted: np.ndarray, rank: int, dtype: str, nonnegative: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of the ids in ``wanted``, which rise, and which of them the table in ``folder`` has."""
    vectors, there = np.zeros((len(wanted), rank), dtype), np.zeros(len(wanted), bool)
    for ids, found in _vectors(folder, dtype, nonnegative):
        at = np.minimum(np.searchsorted(wanted, ids), len(wanted) - 1)
        hit = wanted[at] == ids
        vectors[at[hit]] = found[hit]
        there[at[hit]] = True
    return vectors, there


def random_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Non-negative vectors of length 1 in random directions, the same for an id wherever they are drawn."""
    def uniform(salt: int) -> np.ndarray:
        h = (ids.astype(np.uint64)[:, None] * np.uint64(2 * rank) + np.arange(salt, 2 * rank, 2, dtype=np.uint64)
             + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return ((h ^ (h >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53)

    normal = np.abs(np.sqrt(-2 * np.log1p(-uniform(0))) * np.cos(2 * np.pi * uniform(1)))
    return (normal / np.linalg.norm(normal, axis=1, keepdims=True)).astype(np.float32)


def fold_in(spark: SparkSession, blocks: Blocks, known: str | None, rank: int, reg: float, per_rating: bool = False,
            nonnegative: bool = True, dtype: str = "f8", seed: int = 0) -> str:
    """Writes a vector for every id of ``blocks`` and returns the new table's folder.

    ``known`` is the table of the other side's vectors; without one they are random. Ratings of ids that it
    lacks don't count. ``reg`` counts once, or once ``per_rating``.
    """
    ship_package()
    reg = max(reg, 1e-6)  # without any, few ratings leave a vector open

    def solved(block: int) -> Iterator[pa.RecordBatch]:
        batches = list(_batches(f"{blocks.folder}/block={block}", ["id", "other", "rating", "parts"]))
        if not batches:
            return
        ids, other, rating, parts = (np.concatenate([b[c].to_numpy() for b in batches]) for c in ("id", "other", "rating", "parts"))
        del batches
        others, at = np.unique(other, return_inverse=True)
        if known is None:
            vectors, there = random_vectors(others, rank, seed).astype(dtype), np.ones(len(others), bool)
        else:
            vectors, there = _needed(known, others, rank, dtype, nonnegative)
        if not there.all():
            counts = there[at]
            ids, at, rating, parts = ids[counts], at[counts], rating[counts], parts[counts]
        rating = rating.astype(dtype)
        begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.array([], int)
        ends = np.append(begins[1:], len(ids))
        for lo in range(0, len(begins), _SOLVED):
            some = slice(lo, lo + _SOLVED)
            grams, targets = np.zeros((len(begins[some]), rank, rank)), np.zeros((len(begins[some]), rank))
            for i, (begin, end) in enumerate(zip(begins[some].tolist(), ends[some].tolist())):
                for first in range(begin, end, _SIDE_BY_SIDE):
                    rows = slice(first, min(end, first + _SIDE_BY_SIDE))
                    v = vectors.take(at[rows], 0)
                    grams[i] += v.T @ v
                    targets[i] += rating[rows] @ v
            split = parts[begins[some]]
            # What counts once for an id cannot be shared among its parts, of which some may be empty.
            weight = reg * (ends[some] - begins[some] if per_rating else split == 1)
            grams[:, np.arange(rank), np.arange(rank)] += weight[:, None]
            whole, keys = split == 1, pa.array(ids[begins[some]].astype(np.int64))
            if whole.any():
                found = _packed(solve_each(grams[whole], targets[whole], nonnegative).astype(dtype))
                yield pa.record_batch([keys.filter(pa.array(whole)), found, pa.nulls(len(found), pa.binary())], ["id", "vector", "sums"])
            if not whole.all():
                sums = _packed(np.hstack([targets[~whole], grams[~whole].reshape(-1, rank * rank)]))
                yield pa.record_batch([keys.filter(pa.array(~whole)), pa.nulls(len(sums), pa.binary()), sums], ["id", "vector", "sums"])

    def solve(numbers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in numbers:
            for block in batch["id"].to_pylist():
                yield from solved(block)

    folder = work_dir(spark, "vectors")
    (spark.range(0, blocks.count, 1, blocks.count).mapInArrow(solve, "id long, vector binary, sums binary")
     .write.option("compression", "none").parquet(folder))
    return folder


def dot_products(ratings: DataFrame, users: DataFrame, films: DataFrame, rank: int) -> DataFrame:
    """``(user_id, film_id, rating, prediction)`` for the ratings whose user and film both have ``features``.

    No vector travels with a rating: each task reads those that its block of ratings needs.
    """
    spark, kind = ratings.sparkSession, ratings.schema["rating"].dataType.simpleString()
    blocks = deal(ratings, "user_id", "film_id")
    tables = write_vectors(users, "user_id", "f4"), write_vectors(films, "film_id", "f4")

    def multiplied(numbers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in numbers for b in batch["id"].to_pylist()):
            rows = list(_batches(f"{blocks.folder}/block={block}", ["id", "other", "rating"]))
            if not rows:
                continue
            sides = []
            for name, table in zip(("id", "other"), tables):
                ids = np.unique(np.concatenate([b[name].to_numpy() for b in rows]))
                sides.append((name, ids, *_needed(table, ids, rank, "f4")))
            for batch in rows:
                (u, has_u), (f, has_f) = ((vectors[at], there[at]) for name, ids, vectors, there in sides
                                          for at in [np.searchsorted(ids, batch[name].to_numpy())])
                dots = pa.array(np.einsum("ij,ij->i", u, f))
                yield pa.record_batch([batch["id"], batch["other"], batch["rating"], dots],
                                      ["user_id", "film_id", "rating", "prediction"]).filter(pa.array(has_u & has_f))

    return spark.range(0, blocks.count, 1, blocks.count).mapInArrow(
        multiplied, f"user_id long, film_id long, rating {kind}, prediction float")


def write_vectors(vectors: DataFrame, key: str, dtype: str = "f8") -> str:
    """A table for :func:`fold_in` of the ``features`` of each ``key``."""
    ship_package()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _packed(batch["features"].flatten().to_numpy().reshape(len(batch), -1))
                yield pa.record_batch([batch["id"], found, pa.nulls(len(batch), pa.binary())], ["id", "vector", "sums"])

    folder = work_dir(vectors.sparkSession, "vectors")
    (vectors.select(F.col(key).cast("long").alias("id"), F.col("features").cast(_LISTS[dtype]).alias("features"))
     .mapInArrow(pack, "id long, vector binary, sums binary").write.option("compression", "none").parquet(folder))
    return folder


def read_vectors(spark: SparkSession, folder: str, nonnegative: bool = True, dtype: str = "f8", reg: float = 0.0) -> DataFrame:
    """``(id, features)`` of a table that :func:`fold_in` wrote; ``reg`` is what counted once there."""
    ship_package()
    schema = f"id long, features {_LISTS[dtype]}"
    table = spark.read.schema("id long, vector binary, sums binary").parquet(folder)

    def rows(ids: pa.Array, found: np.ndarray) -> pa.RecordBatch:
        ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
        return pa.record_batch([ids, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["id", "features"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield rows(batch["id"], _unpacked(batch["vector"], dtype))

    def add(parts: pa.Table) -> pa.Table:
        sums = np.sum([np.frombuffer(s, "f8") for s in parts["sums"].to_pylist()], axis=0)
        return pa.Table.from_batches([rows(parts["id"].combine_chunks()[:1], _solve_sums(sums[None], nonnegative, reg).astype(dtype))])

    return (table.filter("sums IS NULL").mapInArrow(unpack, schema)
            .unionByName(table.filter("sums IS NOT NULL").groupBy("id").applyInArrow(add, schema)))


def fold_in_users(ratings: DataFrame, films: DataFrame, reg: float = 0.08) -> DataFrame:
    """``(user_id, features)``: for every user of ``ratings`` the non-negative ``x`` with the least
    ``sum((rating - x·film)²) + reg·|x|²`` over their ratings of films in ``films``.

    Null ratings and films without ``features`` don't count, repeated rows each do; users with nothing
    left have no row. A user's ratings are summed in parts, so no task needs all those of a heavy user.
    """
    spark = ratings.sparkSession
    first = films.select(F.size("features")).first()
    if first is None:
        return spark.createDataFrame([], "user_id long, features array<double>")
    rated = ratings.filter(F.col("rating").isNotNull())
    found = fold_in(spark, deal(rated, "user_id", "film_id"), write_vectors(films, "film_id"), first[0], reg)
    return read_vectors(spark, found, reg=reg).withColumnRenamed("id", "user_id")
