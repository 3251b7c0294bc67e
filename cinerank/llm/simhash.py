"""Near duplicates by SimHash fingerprints, found by meeting in the middle.

Two fingerprints at most three bits apart have a common variant in between: each side emits every
fingerprint within its half of the radius, and equal variants meet in one shuffle.

The radius is odd, so one side would have to flip two bits, which makes a thousand variants. That
full search runs only where it is needed. A first pass leaves out one 16-bit block at a time: some
block holds at least one of the differing bits (or may be left out anyway), and of the others each
side flips at most one, 196 variants in all. Keys shared by exactly two fingerprints give one pair
to verify. Fingerprints that share a key with two or more others go through the full search, where
the variant itself certifies the distance, so every one links to a single centre, not to all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.components import connected_components

MAX_BITS = 3
HASH_SEED = 42
RESULTS = ("fingerprint", "component_id")
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, as a signed integer.

    A-Z are lower-cased; shingles are ``shingle_words`` successive words joined by spaces, repeats
    included. A shorter text is one shingle; a text without words gives 0. A bit is set when it is
    set in over half the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    total, ones = 0, np.zeros(64, np.int64)
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
                              for _, s in zip(range(_CHUNK), shingles)), np.uint64)
        if not len(hashes):
            break
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """:func:`simhash` of a text column."""
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return prints(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _variants(print_col: str, masks: list[tuple[int, int]]) -> Column:
    """``(print & keep) ^ flip`` for every pair of masks, as an array."""
    table = ", ".join(f"struct({_signed(keep)}L AS keep, {_signed(flip)}L AS flip)" for keep, flip in masks)
    return F.transform(F.expr(f"array({table})"), lambda m: F.col(print_col).bitwiseAND(m["keep"]).bitwiseXOR(m["flip"]))


def _block_masks() -> list[tuple[int, int]]:
    """For each 16-bit block: leave it out (its number takes its place), flip none or one other bit."""
    full = (1 << 64) - 1
    masks = []
    for block in range(4):
        keep, tag = full ^ (0xFFFF << 16 * block), block << 16 * block
        masks += [(keep, tag)] + [(keep, tag ^ (1 << bit)) for bit in range(64) if bit // 16 != block]
    return masks


def _close_pairs(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verified pairs ``(a, b)``, and the prints that share a key with two or more others."""
    keyed = prints.select("print", F.explode(_variants("print", _block_masks())).alias("key"))
    group = Window.partitionBy("key")
    met = written(keyed.select("print", F.lag("print").over(group.orderBy("print")).alias("other"),
                               F.count(F.lit(1)).over(group).alias("n")).filter("n > 1"), "simhash")
    pairs = (met.filter("n = 2 AND other IS NOT NULL").select(F.col("print").alias("a"), F.col("other").alias("b"))
             .distinct().filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    return pairs, met.filter("n > 2").select("print").distinct()


def _star_links(prints: DataFrame) -> DataFrame:
    """Links that join any two of ``prints`` within three bits, directly or through a centre.

    Every print emits its variants within one bit. Prints with an odd number of set bits also emit
    those with two bits flipped in the same half: prints three bits apart differ in parity, and two
    of the three bits lie in one half. A variant within one bit of a print is within three of every
    other print that emitted it, so the least such print is the centre for all.
    """
    full = (1 << 64) - 1
    near = [(full, 0)] + [(full, 1 << i) for i in range(64)]
    far = [(full, 1 << i | 1 << j) for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]
    col = F.col("print")
    emitted = prints.select("print", F.explode(_variants("print", near)).alias("key"), F.lit(True).alias("near")).unionByName(
        prints.filter(F.bit_count("print") % 2 == 1)
        .select("print", F.explode(_variants("print", far)).alias("key"), F.lit(False).alias("near")))
    centre = F.min(F.when(F.col("near"), col)).over(Window.partitionBy("key"))
    return (emitted.select(col.alias("a"), centre.alias("b"))
            .filter("b IS NOT NULL AND a <> b").distinct())


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most three bits; ``component_id`` is
    the smallest id reachable over links, the document's own included (null if all ids there are
    null). Null, empty and blank texts have fingerprint zero and link like any other.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                 fingerprint(F.col(text_col), shingle_words).alias("print")), "simhash")
    # Distinct first, or all copies of a print would meet in one task. Then a fixed number of partitions:
    # few bytes go in, but each print makes hundreds of variants.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs, crowded = _close_pairs(prints.select("print").distinct().repartition(parts, "print"))
    roots = written(connected_components(pairs.unionByName(_star_links(crowded))), "simhash")
    rooted = written(prints.join(roots, F.col("print") == F.col("node"), "left")
                     .select("id", "text_hash", "print", F.coalesce("root", "print").alias("root")), "simhash")
    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("text_hash"))).alias("first")
    firsts = written(rooted.groupBy("root").agg(first), "simhash")
    return rooted.join(firsts, "root").select(
        F.col("id").alias(id_col), "text_hash", F.col("print").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows that repeat the kept document's id and text count as that document and stay with it;
    remove them first with :mod:`cinerank.llm.exact_dedup`.
    """
    gone = written(near_duplicate_components(docs, shingle_words, id_col, text_col).filter("NOT kept")
                   .select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash")).distinct(), "simhash")
    return docs.join(gone, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash")),
                     "left_anti")
