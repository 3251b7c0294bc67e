"""Landing raw tables in the lake.

Every source is checked readable before anything is written, so a missing required table fails the
job without replacing earlier copies. Optional sources that are missing are skipped.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.sources.tables import read_table

REQUIRED = ("film_ratings", "films")
OPTIONAL = ("film_links", "film_tags")


def _try_read(spark: SparkSession, name: str, path: str, fmt: str) -> DataFrame | None:
    """The source, or None when it is missing. CSV sources of known tables get their declared
    schema (and our column names); Parquet sources keep their own types."""
    try:
        if fmt == "csv" and name in schemas.RAW_TABLES:
            df = read_table(spark, path, schemas.RAW_TABLES[name], "csv")
        else:
            reader = spark.read.option("header", True) if fmt == "csv" else spark.read
            df = reader.format(fmt).load(path)
        df.schema  # resolves the files now
        return df
    except AnalysisException:
        return None


def lake_ingest(spark: SparkSession, sources: dict[str, str], lake_root: str,
                fmt: str = "parquet", required=REQUIRED, optional=OPTIONAL) -> DataFrame:
    """Copy each source into ``lake_root/<name>`` (overwrite); return ``(table_name, row_count)``.

    ``row_count`` is read back from the landed copy, so it counts what actually landed.
    """
    frames = {}
    for name in required:
        df = _try_read(spark, name, sources[name], fmt) if name in sources else None
        if df is None:
            raise FileNotFoundError(f"required source {name!r} is missing")
        frames[name] = df
    for name in optional:
        df = _try_read(spark, name, sources[name], fmt) if name in sources else None
        if df is not None:
            frames[name] = df
    landed = []
    for name, df in frames.items():
        target = os.path.join(lake_root, name.lower())
        df.write.mode("overwrite").parquet(target)
        landed.append(spark.read.parquet(target)
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name.lower()).alias("table_name"), "row_count"))
    out = landed[0]
    for df in landed[1:]:
        out = out.unionByName(df)
    return out
