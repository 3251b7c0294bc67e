"""Text expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return) parts words;
# Python's bytes.split() parts at the same six.
SPACES = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"


def one_spaced(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def group_key(*columns: str) -> Column:
    """One string for the values of ``columns``, distinct for distinct values; null is a value."""
    return F.to_json(F.struct(*[F.col(c).alias(str(i)) for i, c in enumerate(columns)]))


def use_small_batches(spark: SparkSession) -> None:
    """Makes this session read and hand over rows a few hundred at a time.

    Spark's defaults of thousands suit short rows. With whole texts they fill buffers of tens of
    megabytes for every running task, in the JVM and again in its Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")
