"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``pages``.

Each job is a function of ``(spark, folder)`` and returns one row per document or page, with digests
in place of texts, ids and payloads, so that results can be compared and stored cheaply. Jobs on
conversations take the table of turns instead.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm import (bpe, conversation_repair, conversation_trie, exact_dedup, line_dedup, mixing, quality_rules,
                          sharding, simhash, site_quality, token_files, url_filter, warc)
from cinerank.llm.storage import ship_code
from cinerank.llm.text import one_spaced
from cinerank.session import work_dir

SHARDS = 16
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_code(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one it duplicates up to white space, and the digest of its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_exact_duplicates(docs.withColumn("text_sha256", F.sha2(one_spaced(F.col("text")), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash of three-word shingles and its group of near duplicates."""
    found = simhash.near_duplicate_components(_table(spark, folder, "documents"), shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its text statistics and whether rules and robust covariance keep it."""
    return quality_rules.reject_outliers(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), path).withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(ids, 256)})
    return bpe.decode(encoded, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str, shards_dir: str | None = None) -> DataFrame:
    """Writes all documents as 16 shards of near equal bytes and returns where reading them back finds each."""
    target, text = shards_dir or work_dir(spark, "shards"), F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").withColumn("size", (F.octet_length(text) + 1).cast("long"))
    sharding.write_shards(docs, target, SHARDS, "size")
    return sharding.read_shards(spark, target, docs.schema).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def site_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the probability that it is good by its text, its source and language."""
    docs = _table(spark, folder, "documents")
    model = site_quality.train(docs, _table(spark, folder, "labels"))
    return site_quality.judge_quality(docs, model).select(
        "doc_id", "source", "lang", "evidence", "host_rate", "path_rate", "quality", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpora takes."""
    planned = mixing.plan_mix(_table(spark, folder, "documents").select("doc_id", "source", "text"), shards=SHARDS)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "source", "draws")


def page_archives(spark: SparkSession, folder: str, archives: str | None = None) -> DataFrame:
    """Writes all pages as WARC archives and returns what reading them back finds."""
    archives = archives or work_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), archives)
    # Written, so that the archives are read once. The reader has checked payloads against their digests.
    found = written(warc.read_warc(spark, archives).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"), "warc")
    responses = found.filter("record_type = 'response'")
    # A revisit's payload is that of the response it names.
    named = responses.select(F.col("page_id").alias("named"), F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("bytes")).distinct()
    resolved = (found.filter("record_type = 'revisit'")
                .join(named, F.col("refers_to").eqNullSafe(F.col("named")) & (F.col("payload_digest") == F.col("digest")))
                .withColumn("payload_bytes", F.col("bytes")))
    return responses.unionByName(resolved.select(responses.columns))


def token_archive(spark: SparkSession, folder: str, archive: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns where reading them back finds each."""
    archive = archive or work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), archive, tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, archive).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and whether the URL rules allow it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules, work_dir(spark, "url-rules"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier ones, and the digest of what is left."""
    left = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the digest of the repaired turns for each of ``conversations``.

    One of which ``turns`` has no row has no faults and needs no edits.
    """
    ship_code(turns.sparkSession)
    faults = written(conversation_repair.find_faults(turns), "conversation-repair")
    plans = written(conversation_repair.plan_repairs(faults), "conversation-repair")
    counts = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault").eqNullSafe(name)).alias(name) for name in conversation_repair.FAULTS])
    repaired = conversation_repair.apply_repairs(faults, plans)
    digests = joined_digests(repaired.select("conv_id", "at", F.concat_ws(":", "role", "text").alias("line")))
    numbers = ["gaps", *conversation_repair.FAULTS, "illegal", "cost"]
    return (conversations.join(counts, "conv_id", "left").join(plans.drop("edits"), "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *[F.coalesce(F.col(n).cast("long"), F.lit(0).cast("long")).alias(n) for n in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def joined_digests(lines: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of every conversation's lines in the order of ``at``, joined by line feeds.

    Lines pass one by one, so a conversation of any length needs no memory.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if state is not None and conv_id == conv:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = conv_id, hashlib.sha256()
                state.update(line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state is not None:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv_id", "sha256"])
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInPandas(
        digest, f"conv_id {lines.schema['conv_id'].dataType.simpleString()}, sha256 string")


def conversation_beginnings(turns: DataFrame, order_col: str = "turn") -> DataFrame:
    """The tree of beginnings that conversations share; see :func:`conversation_trie.prefix_trie`."""
    ship_code(turns.sparkSession)
    return conversation_trie.prefix_trie(turns, order_col=order_col).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256).alias("ends_sha256"))
