"""Films with a shared audience, counted from lists of what each user likes.

Of two films, the users who like both are found by going through the fans of one and counting what else
they like. Films are dealt into parts, and each task counts one part's films against another's: it gets,
per user, the liked films of both parts. So a like is sent twice for each part, never once for each pair
of films, and a task returns only the best partners of each film, never all that have a common user.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import with_position
from cinerank.functions.shipping import ship_package
from cinerank.lineage import written
from cinerank.session import default_parallelism

LIKED = 3.5
# Likes in one part; a task holds those of two parts.
_PART_LIKES = 16_000_000
_FOUND = "film int, other int, common_users bigint, similarity double"


def likes_by_parts(likes: DataFrame, parts: int) -> DataFrame:
    """``(x, y, mine, others)``: per user and two parts with films they like, those films.

    ``likes`` has ``(user_id, number)``, each once. Film ``number`` is in part ``number % parts``, and listed
    there as ``number // parts``.
    """
    lists = likes.groupBy("user_id", (F.col("number") % parts).cast("int").alias("part")).agg(
        F.collect_list(F.floor(F.col("number") / parts).cast("int")).alias("films"))
    return (lists.select("user_id", F.col("part").alias("x"), F.col("films").alias("mine"))
            .join(lists.select("user_id", F.col("part").alias("y"), F.col("films").alias("others")), "user_id").drop("user_id"))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of lists, and where each list starts and the last one ends."""
    chunks = [chunk for chunk in lists.chunks if len(chunk)]
    sizes = np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in chunks])
    return np.concatenate([chunk.flatten().to_numpy() for chunk in chunks]), np.concatenate([[0], np.cumsum(sizes)])


def _best(common: np.ndarray, fans: int, others_fans: np.ndarray, top_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which partners can be among the ``top_n``, and all similarities. Partners come by falling number of
    fans, then film id, so of those with equal fans and similarity the first ``top_n`` are enough."""
    similarity = common / (fans + others_fans - common)
    if len(similarity) <= top_n:
        return np.arange(len(similarity)), similarity
    bar = np.partition(similarity, -top_n)[-top_n]
    tied = np.flatnonzero(similarity == bar)
    same_fans = np.searchsorted(-others_fans[tied], -others_fans[tied])
    return np.concatenate([np.flatnonzero(similarity > bar), tied[np.arange(len(tied)) - same_fans < top_n]]), similarity


def similar_by_audience(ratings: DataFrame, catalog: DataFrame, top_n: int = 20, min_common: int = 5,
                        user_block: int = 16384, film_block: int = 1 << 20) -> DataFrame:
    """``(film_id, rank_pos, similar_id, title, similarity, common_users)``: each film's ``top_n``.

    A user likes a film when any of their ratings of it is at least 3.5. ``similarity`` is the number of
    users who like both films over the number who like either; pairs with fewer than ``min_common`` common
    users are left out. Only catalog films take part. Ties go to the smaller film id.

    A part holds at most ``film_block`` films, and a task looks up the likes of ``user_block`` fans at a time.
    """
    ship_package()
    spark = ratings.sparkSession
    likes = written(ratings.filter((F.col("rating") >= LIKED) & F.col("user_id").isNotNull())
                    .join(catalog.select("film_id"), "film_id", "left_semi").select("user_id", "film_id").distinct(), "likes")
    counted = likes.groupBy("film_id").agg(F.count(F.lit(1)).alias("fans")).filter(F.col("fans") >= min_common)
    films = written(with_position(counted, [F.col("fans").desc(), F.col("film_id")], "place")
                    .select("film_id", "fans", (F.col("place") - 1).cast("int").alias("number")), "fans")
    # Films are numbered by falling number of fans, so a row per distinct number of fans tells those of all.
    steps = films.groupBy("fans").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("fans").desc()).collect()
    fans_of, films_with = [np.array([row[c] for row in steps], np.int64) for c in ("fans", "n")]
    parts = max(math.ceil(math.sqrt(3 * default_parallelism(spark))), math.ceil(films_with.sum() / film_block),
                math.ceil((fans_of * films_with).sum() / _PART_LIKES))

    def partners(key: tuple, cell: pa.Table) -> pa.Table:
        x, y = key[0].as_py(), key[1].as_py()
        fans = np.repeat(fans_of, films_with)
        (mine, mine_at), (others, at) = _flat(cell["mine"]), _flat(cell["others"])
        width = len(fans[y::parts])
        order = np.argsort(mine, kind="stable")
        users = np.repeat(np.arange(len(cell), dtype=np.int32), np.diff(mine_at))[order]
        liked, first = np.unique(mine[order], return_index=True)
        found = [(np.zeros(0, np.int32),) * 2 + (np.zeros(0, np.int64), np.zeros(0))]
        for film, start, end in zip(liked.tolist(), first.tolist(), [*first[1:].tolist(), len(users)]):
            number, common = film * parts + x, None
            for block in range(start, end, user_block):
                some = users[block:min(block + user_block, end)]
                sizes = at[some + 1] - at[some]
                ends = np.cumsum(sizes)
                seen = others[np.arange(ends[-1]) + np.repeat(at[some] - ends + sizes, sizes)]
                if end - start <= user_block and len(seen) < width // 8:
                    partner, common = np.unique(seen, return_counts=True)
                else:
                    counts = np.bincount(seen, minlength=width)
                    common, partner = counts if common is None else common + counts, np.arange(width)
            partner = partner * parts + y
            kept = (common >= min_common) & (partner != number)
            partner, common = partner[kept], common[kept]
            best, similarity = _best(common, fans[number], fans[partner], top_n)
            found.append((np.full(len(best), number, np.int32), partner[best].astype(np.int32), common[best], similarity[best]))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["film", "other", "common_users", "similarity"])

    cells = likes_by_parts(likes.join(films, "film_id").select("user_id", "number"), parts)
    found = cells.groupBy("x", "y").applyInArrow(partners, _FOUND)
    named = found.join(films.select(F.col("number").alias("other"), F.col("film_id").alias("similar_id")), "other")
    best = Window.partitionBy("film").orderBy(F.col("similarity").desc(), "similar_id")
    return (named.withColumn("rank_pos", F.row_number().over(best)).filter(F.col("rank_pos") <= top_n)
            .join(films.select(F.col("number").alias("film"), "film_id"), "film")
            .join(catalog.select(F.col("film_id").alias("similar_id"), "title"), "similar_id")
            .select("film_id", "rank_pos", "similar_id", "title", "similarity", "common_users"))
