"""Quality verdicts, mixing and sharding."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpora
from cinerank.llm import jobs, mixing, quality_rules, sharding, site_quality


def _plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", [None, "", " \n", "a b", "a b c a b c", "x x x x x", "ü#ß *\n\nü#ß *\n <日本> ", "a b c d a b c e b c d", "a\x0bb\x0cc\x85d"])
def test_text_counts(text):
    assert quality_rules.count_text(text) == _plain_counts(text)


def test_outliers_of_each_group_are_rejected(spark, no_docs):
    import random
    rnd = random.Random(1)
    clean = [(i, corpora.words(rnd, 80), ["en", "de", None][i % 3], f"s{i % 7 // 6}", "x") for i in range(600)]
    noisy = [(1000 + i, " | ".join(corpora.words(rnd, 80).split()), "en", "s0", "x") for i in range(30)]
    rows = clean + noisy + [(2000, None, None, None, None), (2001, "few words", "en", "s0", "x"), (2002, "a b c " * 40, "en", "s0", "x")]
    got = {r.doc_id: r for r in quality_rules.reject_outliers(spark.createDataFrame(rows, corpora.SCHEMA), min_rows=100).collect()}
    assert len(got) == len(rows)
    assert sum(got[r[0]].kept for r in clean) >= 0.99 * len(clean)
    assert not any(got[r[0]].kept for r in noisy) and not any(got[i].base_failed for i in (1000, 1001))
    assert all(got[i].base_failed and not got[i].kept for i in (2000, 2001, 2002))
    assert quality_rules.reject_outliers(no_docs).count() == 0


def test_outliers_may_be_a_third_of_a_group(spark):
    """The texts are made up; the outliers are full of symbols or have words of three times the length."""
    rnd = random.Random(2)
    rows = [(i, corpora.words(rnd, 80), "en", "s0", "x") for i in range(600)]
    rows += [(1000 + i, corpora.words(rnd, 80).replace(" ", " | "), "en", "s0", "x") for i in range(200)]
    rows += [(2000 + i, " ".join(3 * w for w in corpora.words(rnd, 80).split()), "en", "s0", "x") for i in range(100)]
    kept = {r.doc_id for r in quality_rules.reject_outliers(spark.createDataFrame(rows, corpora.SCHEMA)).filter("kept").collect()}
    assert sum(i < 1000 for i in kept) >= 0.99 * 600 and max(kept) < 1000


def test_small_source_is_judged_by_its_own_style(spark):
    """The texts are made up: prose, a source of 150 texts like code, and one of 3 texts full of symbols."""
    rnd = random.Random(3)
    rows = [(i, corpora.words(rnd, 80), "en", f"s{i % 6}", "x") for i in range(600)]
    rows += [(1000 + i, corpora.words(rnd, 80).replace(" ", " $", rnd.randint(24, 34)), "en", "code", "x") for i in range(150)]
    rows += [(2000 + i, corpora.words(rnd, 80).replace(" ", " | "), "en", "tiny", "x") for i in range(3)]
    kept = Counter(r.doc_id // 1000 for r in quality_rules.reject_outliers(spark.createDataFrame(rows, corpora.SCHEMA)).filter("kept").collect())
    assert kept[0] >= 0.99 * 600 and kept[1] >= 0.95 * 150 and not kept[2]


def test_quality_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    judged = site_quality.judge_quality(docs, site_quality.train(docs, labels.filter(seen)))
    held_out = judged.join(labels.filter(~seen).withColumnRenamed("quality", "label"), "doc_id").collect()
    good, bad = ([r for r in held_out if r.label == k] for k in (1, 0))
    assert sum(r.kept for r in good) > 0.97 * len(good) and sum(r.kept for r in bad) < 0.15 * len(bad)


def test_small_sites_shrink_toward_their_host(spark, docs, no_docs):
    rates = np.array([0.9, 0.2])
    groups = spark.createDataFrame([(n, float(n * rates[i % 2]), 0.55) for i, n in enumerate([1000, 1000, 2, 2])], "n long, good double, prior double")
    got = [r.rate for r in site_quality._shrunk(groups, "rate").sort("n", "good").collect()]
    assert got[2:] == pytest.approx([0.2, 0.9], abs=0.02) and 0.2 < got[0] < 0.55 < got[1] < 0.9
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality.train(docs, no_labels) is None
    assert site_quality.judge_quality(docs, None).filter("kept").count() == docs.count()
    assert site_quality.judge_quality(no_docs, None).count() == 0


def test_targets_are_shared_out_again():
    assert mixing.share_out([10, 10, 80], [3, 1, 2], 150, 2) == [20, 20, 110]
    assert mixing.share_out([100, 100], [3, 1], 100, 2) == [75, 25]
    assert mixing.share_out([0, 0], [3, 1], 0, 2) == [0, 0] and mixing.share_out([], [], 0, 2) == []


def test_quotas_are_exact_and_fair():
    quotas = mixing.split_quotas([700, 0, 5, 95], 16, 1)
    assert quotas.sum(0).tolist() == [700, 0, 5, 95] and set(quotas.sum(1)) <= {50} and (quotas >= 0).all()


def test_mix_meets_its_targets(spark, no_docs):
    import random
    rnd = random.Random(2)
    rows = [(i, corpora.words(rnd, rnd.randint(1, 9)), "en", [None, "a", "b", "hot", "hot", "hot"][i % 6], "x") for i in range(3000)]
    rows += [(3000, None, "en", "empty", "x"), (5, "repeated id", "en", "a", "x")]
    docs = spark.createDataFrame(rows, corpora.SCHEMA)
    got = mixing.plan_mix(docs).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert len(r.draws) <= 2 and all(0 <= s < 16 for s in r.draws)
        taken[r.source] += r.size * len(r.draws)
        size[r.source] += r.size
        target[r.source] = r.target
    assert len(got) == len(rows) and all(r.source_size == size[r.source] for r in got)
    assert all(abs(taken[s] - target[s]) <= 10 + 0.003 * target[s] for s in target)
    order = sorted(size, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == pytest.approx(mixing.share_out([size[s] for s in order], [3, 1, 2, 3, 1], 1.5 * sum(size.values()), 2))
    assert Counter(map(str, got)) == Counter(map(str, mixing.plan_mix(docs.repartition(3)).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.draws) for r in got)
    assert mixing.plan_mix(no_docs).count() == 0 and mixing.mix(no_docs).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, no_docs):
    rows = [(i if i % 3 else None, 1 + i * 37 % 500, f"t{i}") for i in range(5000)] + [(9, 5, "copy")] * 4
    got = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, size long, slot string"), 16, "size").collect()
    sums, slots, ends = defaultdict(int), defaultdict(list), defaultdict(list)
    for r in got:
        sums[r.shard] += r.size
        slots[r.shard].append(r.slot)
        ends[r.shard].append(-1 if r.doc_id is None else r.doc_id)
    ideal = sum(r[1] for r in rows) / 16
    assert len(got) == len(rows) and sorted(sums) == list(range(16))
    assert all(abs(s - ideal) <= 0.005 * ideal + 500 for s in sums.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert all(max(ends[k]) <= min(ends[k + 1]) for k in range(15))
    few = sharding.shard_by_size(docs.limit(3).withColumn("size", F.lit(2)), 16, "size").collect()
    assert len(few) == 3 and all(0 <= r.shard < 16 for r in few)
    assert sharding.shard_by_size(no_docs.withColumn("size", F.lit(1)), 16, "size").count() == 0
    assert math.isfinite(ideal)


def test_documents_are_written_whole_to_their_shards(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = jobs.document_shards(spark, scratch, f"{scratch}/shards").collect()
    stored = spark.read.parquet(f"{scratch}/shards")
    assert stored.select(docs.columns).exceptAll(docs).count() == 0 and stored.count() == docs.count() == len(found)
    written = stored.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).collect()
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    assert sizes == dict(map(tuple, written)) and len({(r.shard, r.slot) for r in found}) == len(found)
