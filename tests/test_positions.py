"""Distributed positions agree with a brute-force numbering, hot groups included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import first_n, with_group_position, with_position


def test_global_positions_are_contiguous_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a long, b double").repartition(7)
    got = [(r.pos, r.a, r.b) for r in with_position(df, [F.col("a"), F.col("b")]).collect()]
    got.sort()
    want = sorted(rows)
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(a, b) for _, a, b in got] == want


def test_group_positions_with_a_hot_group(spark):
    rnd = random.Random(3)
    # One key holds about a third of the rows.
    rows = [("hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}", i) for i in range(6000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, seq long").repartition(9)
    got = with_group_position(df, ["k"], [F.col("seq")], "pos").collect()
    by_key = {}
    for k, seq in rows:
        by_key.setdefault(k, []).append(seq)
    want = {(k, s, i + 1) for k, seqs in by_key.items() for i, s in enumerate(sorted(seqs))}
    assert {(r.k, r.seq, r.pos) for r in got} == want


def test_first_n_follows_the_order(spark):
    rows = [(i % 13, (i * 7919) % 1000) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    order = [F.col("a").desc(), F.col("b").asc()]
    want = sorted(rows, key=lambda r: (-r[0], r[1]))[:300]
    assert sorted((r.a, r.b) for r in first_n(df, order, 300).collect()) == sorted(want)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_many_rows_with_a_hot_group_and_an_extra_column(spark, coalesce):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        i = F.col("id")
        df = (spark.range(400_000, numPartitions=11)
              .select(F.when(i % 3 == 0, "hot").when(i % 3 == 1, None).otherwise((i % 7).cast("string")).alias("k"),
                      ((i * 7919) % 400_000).alias("seq"), F.repeat(F.lit("x"), 20).alias("extra")))
        want = Window.partitionBy("k").orderBy("seq")
        got = with_group_position(df, ["k"], [F.col("seq")]).withColumn("want", F.row_number().over(want))
        assert got.agg(F.count("*"), F.sum(F.when(F.col("pos") != F.col("want"), 1).otherwise(0))).first()[:] == (400_000, 0)
        whole = with_position(df, [F.col("seq")])
        assert whole.agg(F.count("*"), F.sum(F.when(F.col("pos") != F.col("seq") + 1, 1).otherwise(0))).first()[:] == (400_000, 0)
    finally:
        spark.conf.set(setting, before)
