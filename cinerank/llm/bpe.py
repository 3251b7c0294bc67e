"""Byte-level BPE encoding and decoding, with long texts cut into overlapping chunks.

BPE merges never cross a pre-token, so a text may be cut at any pre-token boundary. Where those lie
is only known after splitting from the text's start, but two splits that begin at different places
soon fall into step. Long texts are therefore split chunk by chunk in parallel; where two overlapping
chunks agree on a boundary the text is cut, and the pieces are encoded in parallel. Where they never
agree (one endless word) there is no cut and the piece grows, so the ids are always those of the
whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.lineage import written

# How the vocabulary's authors split text before merging: contractions, words, numbers, other
# characters, each with a leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A match this close to a chunk's end might have been longer had the chunk gone on.
_MARGIN = 4
_SLICE_ROWS = 256


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank per line, without special tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_cuts(chunk: str, first: int, until: int, is_end: bool) -> list[int]:
    """Offsets in ``[first, until)`` of ``chunk`` at which a pre-token starts after a visible
    character; there the text before and after can be split apart from each other."""
    cuts, sure = [], len(chunk) if is_end else len(chunk) - _MARGIN
    for match in regex.finditer(PATTERN, chunk):
        start = match.start()
        if start >= until or start > sure:
            break
        if start >= max(first, 1) and not chunk[start - 1].isspace():
            cuts.append(start)
        if match.end() > sure:
            break
    return cuts


def _converted(df: DataFrame, column: str, result: str, kind: T.DataType,
               convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with ``column`` replaced by ``result`` (also one already there), converted a few rows at a time: ids and texts of
    a whole Arrow batch would not fit next to each other in a small executor."""
    schema = T.StructType([f for f in df.schema if f.name not in (column, result)] + [T.StructField(result, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            carried = [i for i, name in enumerate(batch.schema.names) if name not in (column, result)]
            for start in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(start, _SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in carried], convert(part.column(at))], names=schema.names)
    return df.mapInArrow(run, schema)


def _encoded(df: DataFrame, text_col: str, ranks_path: str) -> DataFrame:
    def ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks_path)
        arrays = [np.array(encoding.encode_ordinary(t), np.int32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(arrays))
    return _converted(df, text_col, "ids", T.ArrayType(T.IntegerType()), ids)


def _pieces(long_docs: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """``(__row, __from, __piece)``: the texts of ``long_docs`` cut where overlapping chunks agree."""
    @F.pandas_udf("array<long>")
    def head_cuts(chunk: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([safe_cuts(c, 0, overlap, e) for c, e in zip(chunk, last)])

    @F.pandas_udf("array<long>")
    def tail_cuts(chunk: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[c - chunk_chars for c in safe_cuts(c, chunk_chars, chunk_chars + overlap, e)]
                          for c, e in zip(chunk, last)])

    length = F.length("__text")
    chunks = long_docs.select("__row", length.alias("chars"), "__text", F.explode(
        F.sequence(F.lit(0), ((length - 1) / chunk_chars).cast("int"))).alias("k"))
    chunks = chunks.select("__row", "k", F.col("__text").substr(F.col("k") * chunk_chars + 1, F.lit(chunk_chars + overlap)).alias("chunk"),
                           ((F.col("k") + 1) * chunk_chars + overlap >= F.col("chars")).alias("last"))
    known = (chunks.repartition("__row", "k")
             .select("__row", "k", head_cuts("chunk", "last").alias("head"), tail_cuts("chunk", "last").alias("tail")))
    in_order = Window.partitionBy("__row").orderBy("k")
    agreed = known.select("__row", "k", F.array_min(F.array_intersect("head", F.lag("tail").over(in_order))).alias("at"))
    # A chunk that never fell into step says nothing about the boundaries after it.
    in_step = F.min((F.col("k") == 0) | F.col("at").isNotNull()).over(in_order)
    cuts = (agreed.select("__row", F.when(in_step, F.col("k") * chunk_chars + F.col("at")).alias("cut"))
            .groupBy("__row").agg(F.sort_array(F.collect_list("cut")).alias("cuts")))  # null cuts are left out
    bounds = F.concat(F.array(F.lit(0).cast("long")), "cuts", F.array(length.cast("long")))
    spans = long_docs.join(cuts, "__row").select("__row", "__text", F.explode(F.arrays_zip(
        F.slice(bounds, 1, F.size(bounds) - 1).alias("from"), F.slice(bounds, 2, F.size(bounds) - 1).alias("to"))).alias("s"))
    return spans.select("__row", F.col("s.from").alias("__from"), F.col("__text").substr(
        (F.col("s.from") + 1).cast("int"), (F.col("s.to") - F.col("s.from")).cast("int")).alias("__piece"))


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", chunk_chars: int = 1 << 16,
           overlap: int = 1 << 11) -> DataFrame:
    """``docs`` with its text replaced by ``ids``, the token ids of the whole text.

    Null and empty texts have no ids. Texts over ``chunk_chars`` characters go through chunks that
    overlap by ``overlap`` characters.
    """
    rest = [c for c in docs.columns if c not in (text_col, "ids")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    is_long = F.length(text) > chunk_chars
    short = _encoded(docs.filter(~is_long).select(*rest, text.alias("__text")), "__text", ranks_path)
    # Written, so that the row numbers that tie pieces to their text cannot change.
    long_docs = written(docs.filter(is_long).select(*rest, text.alias("__text"), F.monotonically_increasing_id().alias("__row")), "bpe")
    pieces = _encoded(_pieces(long_docs, chunk_chars, overlap).repartition("__row", "__from"), "__piece", ranks_path)
    whole = pieces.groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("__from", "ids"))).alias("__parts"))
    joined = long_docs.drop("__text").join(whole, "__row").select(*rest, F.flatten("__parts.ids").alias("ids"))
    return short.unionByName(joined)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with its ids replaced by ``decoded``, the bytes they stand for."""
    def texts(ids: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks_path)
        return pa.array([encoding.decode_bytes(i) for i in ids.to_pylist()], pa.binary())
    return _converted(encoded, ids_col, "decoded", T.BinaryType(), texts)
