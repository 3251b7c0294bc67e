"""Exact duplicates by progressive refinement.

Cheap keys go first: texts are told apart by length, those of one length by a hash of their
beginning, and only rows that still have company are hashed in full. Most texts of a corpus are
unique and leave after the first two steps, which are counted in one pass and shuffle nothing but
counts per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.text import one_spaced

RESULTS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          prefix_chars: int = 256) -> DataFrame:
    """``docs`` plus ``keep_id``, ``group_size`` and ``kept`` for rows with the same text.

    Texts are the same when they agree after every run of white space became one space; null counts
    as empty, so all null, empty and blank-free texts form one group. Of a group the row with the
    smallest id stays, a null id being larger than any other; of rows that repeat that id, one stays.
    """
    text = one_spaced(F.col(text_col))
    rows = docs.drop(*RESULTS).withColumns({
        "__bytes": F.octet_length(text), "__start": F.xxhash64(F.substring(text, 1, prefix_chars))})
    shared = written(rows.groupBy("__bytes", "__start").count().filter("count > 1").drop("count"), "exact-dedup")

    key = ["__bytes", "__start"]
    alone = (rows.join(shared, key, "left_anti")
             .withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))

    # Written, so that the row numbers that break ties between repeated ids cannot change.
    suspects = written(rows.join(shared, key, "left_semi").withColumns({
        "__digest": F.sha2(text, 256), "__row": F.monotonically_increasing_id()}), "exact-dedup")
    groups = written(
        suspects.groupBy("__bytes", "__digest")
        .agg(F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col("__row").alias("row")))
             .alias("__first"), F.count(F.lit(1)).alias("group_size")), "exact-dedup")
    grouped = (suspects.join(groups, ["__bytes", "__digest"])
               .withColumns({"keep_id": F.col("__first.id"), "kept": F.col("__row") == F.col("__first.row")}))
    columns = [c for c in rows.columns if not c.startswith("__")] + list(RESULTS)
    return alone.select(columns).unionByName(grouped.select(columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_duplicates` keeps."""
    return mark_exact_duplicates(docs, id_col, text_col).filter("kept").select(
        [c for c in docs.columns if c not in RESULTS])
