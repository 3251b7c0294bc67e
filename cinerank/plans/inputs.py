"""The raw tables of one data set, read lazily from a folder of Parquet tables."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources import tables


class Inputs:
    """Typed readers over ``root/<table>.parquet``; each frame is built once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    @cached_property
    def ratings(self) -> DataFrame:
        return tables.read_ratings(self.spark, self.path("film_ratings"))

    @cached_property
    def rating_log(self) -> DataFrame:
        return tables.read_rating_log(self.spark, self.path("film_ratings"))

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.read_catalog(self.spark, self.path("films"))

    @cached_property
    def links(self) -> DataFrame:
        return tables.read_links(self.spark, self.path("film_links"))

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.path("feed_messages"))

    @cached_property
    def page_changes(self) -> DataFrame:
        return tables.read_page_changes(self.spark, self.path("page_changes"))

    @cached_property
    def posters(self) -> DataFrame:
        return tables.read_posters(self.spark, self.path("film_posters"))

    @cached_property
    def poster_responses(self) -> DataFrame:
        return tables.read_poster_responses(self.spark, self.path("poster_responses"))
