"""Removing lines that several documents share, such as menus, licences and footers.

Two Bloom filters tell the few repeated lines from the many that occur once: a line's bits go into the
first filter, and those that were already set there into the second. Every task fills a pair for its
own documents; merging two pairs also moves the bits that both have set to the second filter. Only
lines found in the merged second filter are suspects. Their digests alone are shuffled, which settles
exactly which lines repeat and which document holds each first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.storage import open_store
from cinerank.session import work_dir

RESULTS = ("n_lines", "n_dropped")
HASHES = 4
_SEGMENT = 1 << 17  # bytes of a filter that travel as one row
_KEY_BYTES = 16
_FOLLOW_BYTES = bytes(range(0x80, 0xC0))  # UTF-8 bytes that continue a character
_SLICE_ROWS = 512
_HOT_KEYS = 5000


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A digest for every line of ``text``; None for lines that are too short to be compared.

    White space at both ends and the case of A-Z do not matter.
    """
    keys = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        long_enough = len(line) >= min_chars and len(line.translate(None, _FOLLOW_BYTES)) >= min_chars
        keys.append(xxhash.xxh3_128_digest(line) if long_enough else None)
    return keys


def _bits_of(keys: list[bytes], n_bits: int) -> np.ndarray:
    """The bits of each key (row), by double hashing."""
    halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    steps = np.arange(HASHES, dtype=np.uint64)
    return (halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) % np.uint64(n_bits)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def _set(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


class SeenTwice:
    """The pair of filters of one task."""

    def __init__(self, n_bits: int):
        self.n_bits = n_bits
        self.once, self.twice = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)

    def add(self, keys: list[bytes]) -> None:
        """Adds keys, each once per document that holds it."""
        if keys:
            places = np.sort(_bits_of(keys, self.n_bits), axis=None)
            _set(self.twice, places[1:][places[1:] == places[:-1]])
            _set(self.twice, places[_has(self.once, places)])
            _set(self.once, places)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _merged_filter(texts: DataFrame, n_bits: int, min_chars: int) -> str:
    """The folder of the second filter over all ``texts``, as Parquet rows ``(segment, bits)``."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(n_bits)
        for part in _slices(batches):
            seen.add([k for text in part.column(0) for k in set(line_keys(text.as_py(), min_chars)) - {None}])
        for i, at in enumerate(range(0, n_bits // 8, _SEGMENT)):
            once, twice = (bits[at:at + _SEGMENT] for bits in (seen.once, seen.twice))
            if once.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "once": [zlib.compress(once, 1)],
                                                  "twice": [zlib.compress(twice, 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment, once, twice = None, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = (np.frombuffer(zlib.decompress(bits), np.uint8) for bits in (row.once, row.twice))
                if row.segment != segment:
                    if segment is not None:
                        yield pd.DataFrame({"segment": [segment], "bits": [twice.tobytes()]})
                    segment, once, twice = row.segment, a, b
                else:
                    once, twice = once | a, twice | b | once & a
        if segment is not None:
            yield pd.DataFrame({"segment": [segment], "bits": [twice.tobytes()]})

    folder = work_dir(texts.sparkSession, "line-filter")
    (texts.mapInArrow(fill, "segment int, once binary, twice binary")
     .repartition("segment").sortWithinPartitions("segment")
     .mapInPandas(merge, "segment int, bits binary").write.parquet(folder))
    return folder


@lru_cache(maxsize=1)
def load_filter(folder: str, n_bits: int) -> np.ndarray:
    """The filter in ``folder``; a Python process reads it once."""
    store, root = open_store(folder)
    bits = np.zeros(n_bits // 8, np.uint8)
    for row in pq.read_table(root, filesystem=store).to_pylist():
        at = row["segment"] * _SEGMENT
        bits[at:at + _SEGMENT] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspects(rows: DataFrame, folder: str, n_bits: int, min_chars: int) -> DataFrame:
    """``(id, key)`` for every line key of ``rows`` (``id``, ``text``) that the filter has seen twice."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = load_filter(folder, n_bits)
        for part in _slices(batches):
            keys, owners = [], []
            for i, text in enumerate(part.column(1)):
                own = set(line_keys(text.as_py(), min_chars)) - {None}
                keys += own
                owners += [i] * len(own)
            if keys:
                hit = np.flatnonzero(_has(bits, _bits_of(keys, n_bits)).all(axis=1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.array(owners)[hit])),
                                                  pa.array([keys[i] for i in hit], pa.binary())], ["id", "key"])
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, key binary")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        bits_per_line: int = 8, max_bits: int = 1 << 30) -> DataFrame:
    """``docs`` without the lines that an earlier document has, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower case. One of at least
    ``min_chars`` characters that two or more documents hold stays only in the document with the
    smallest id, in all its places there. A null id is larger than any other, and rows that repeat an id
    count as one document. A null or empty text is one empty line and comes back as it was.

    The filters take ``bits_per_line`` bits for each line of the corpus, at most ``max_bits``. Smaller
    filters let more lines through to the exact step; the result is the same.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line_feeds = (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long")
    n_lines = docs.agg(F.sum(line_feeds + 1)).first()[0] or 0
    n_bits = min(max(1 << (bits_per_line * n_lines).bit_length(), 8 * _SEGMENT), max_bits)

    rows = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("text"))
    suspects = written(_suspects(rows, _merged_filter(rows.select("text"), n_bits, min_chars), n_bits, min_chars), "line-dedup")
    order = F.struct(F.col("id").isNull(), F.col("id").alias("id"))
    repeated = written(suspects.groupBy("key").agg(F.min(order).alias("first"), F.max(order).alias("last"), F.count("*").alias("n"))
                       .filter("first <> last").select("key", F.col("first.id").alias("first"), "n"), "line-dedup")
    # At most _HOT_KEYS keys hold more than such a part of all suspects. They are broadcast, so that no
    # task gets all documents with a very common line.
    is_hot = F.col("n") * _HOT_KEYS > suspects.count()
    hot = F.broadcast(repeated.filter(is_hot).drop("n"))
    others = suspects.join(hot, "key", "left_anti").join(repeated.filter(~is_hot).drop("n"), "key")
    gone = (suspects.join(hot, "key").unionByName(others).filter(~F.col("id").eqNullSafe(F.col("first")))
            .groupBy("id").agg(F.collect_set("key").alias("__gone")).withColumnRenamed("id", "__id"))

    @F.pandas_udf("text string, dropped long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in batches:
            kept = []
            for text, drop in zip(texts, drops):
                if text is None:
                    kept.append((None, 0))
                else:
                    drop, data = set(drop), text.encode()
                    lines = [line for line, key in zip(data.split(b"\n"), line_keys(data, min_chars)) if key not in drop]
                    kept.append((b"\n".join(lines).decode(), data.count(b"\n") + 1 - len(lines)))
            yield pd.DataFrame(kept, columns=["text", "dropped"])

    changed = F.col("__gone").isNotNull()
    return (docs.drop(*[c for c in RESULTS if c not in (id_col, text_col)])
            .join(gone, F.col(id_col).eqNullSafe(F.col("__id")), "left")
            .withColumns({"n_lines": line_feeds + 1, "__new": without(F.when(changed, text), F.col("__gone"))})
            .withColumns({text_col: F.when(changed, F.col("__new.text")).otherwise(F.col(text_col)),
                          "n_dropped": F.col("__new.dropped")})
            .drop("__id", "__gone", "__new"))
