"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written before the next
stage reads it. All but the last return the columns of ``documents``. Stages set the session to small
batches of rows, since rows hold whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.lineage import written
from cinerank.llm import bpe, exact_dedup, mixing, simhash, site_quality
from cinerank.llm.jobs import tokenizer_file
from cinerank.llm.storage import ship_code
from cinerank.llm.text import use_small_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on the labels, holds to be bad."""
    use_small_batches(spark)
    model = site_quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return site_quality.judge_quality(docs, model).filter("kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with the same text."""
    use_small_batches(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources reach their weights, some of them twice."""
    use_small_batches(spark)
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces texts by their token ids."""
    use_small_batches(spark)
    return bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("bpe encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the ``documents`` of ``sf_dir``."""
    ship_code(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
