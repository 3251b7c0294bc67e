"""Cutting a plan at a written table.

Executors can be lost at any time and a plan may be evaluated more than once, so results that later
steps must agree on are written below the session's shared folder and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinerank.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` after writing it as Parquet to a new folder of :func:`work_dir`; runs at once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
