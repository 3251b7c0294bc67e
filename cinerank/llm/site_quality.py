"""Quality classifier that weighs a document's own evidence with what is known of its site.

A logistic model turns the statistics of a text into evidence: how much likelier good texts are to
look like that than bad ones. How many good documents a site has is estimated from the evidence of
all its documents, with or without labels. A path with few documents is shrunk toward its host, a
host with few toward the corpus, the more the less hosts differ (empirical Bayes). The posterior of
a document combines both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.text import group_key

RESULTS = ("evidence", "host_rate", "path_rate", "quality", "kept")
N_FEATURES = 8


def text_features(text: str | None) -> list[float]:
    """Statistics that tell prose from lists, shouting, symbol noise and repetition."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(len(words), 1), max(sum(map(len, words)), 1)

    def share(chars: bytes) -> float:
        return 1 - len(data.translate(None, chars)) / max(len(data), 1)

    pairs = set(zip(words, words[1:]))
    return [np.log1p(len(words)), np.log(size / n), 10 * share(b"#*$%&|<>"), 10 * share(b"!?"),
            10 * share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 10 * share(b"0123456789"),
            len(set(words)) / n, len(pairs) / max(len(words) - 1, 1)]


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> dict[str, np.ndarray]:
    """A ridge logistic regression by Newton's method, on standardised features."""
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (good - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return {"mean": mean, "scale": scale, "weights": weights}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = 20_000) -> dict[str, np.ndarray] | None:
    """The evidence model, or None when ``labels`` hold no good or no bad document.

    It is fitted on at most ``max_rows`` labelled documents, picked by a hash of their id; their few
    statistics, not their texts, reach the driver.
    """
    labelled = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("good"))
    picked = labelled.orderBy(F.xxhash64("__id"), "__id", "good").limit(max_rows)
    rows = (docs.select(F.col(id_col).alias("__doc"), text_col).join(F.broadcast(picked), F.col("__doc") == F.col("__id"))
            .select("good", _features(F.col(text_col)).alias("x")).limit(2 * max_rows).collect())
    good = np.array([r["good"] for r in rows])
    if len(set(good)) < 2:
        return None
    return fit_logistic(np.array([r["x"] for r in rows]), good) | {"rate": good.mean()}


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts], dtype=object)
    return features(text)


def _evidence(text: Column, model: dict[str, np.ndarray] | None) -> Column:
    """Log likelihood ratio of good against bad, from the text alone; 0 without a model."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        base = np.log(model["rate"] / (1 - model["rate"]))
        for texts in batches:
            x = np.array([text_features(t) for t in texts]).reshape(-1, N_FEATURES)
            yield pd.Series(model["weights"][0] + (x - model["mean"]) / model["scale"] @ model["weights"][1:] - base)
    return evidence(text)


def _strength(groups: DataFrame) -> float:
    """How many documents the prior of ``groups`` (``n``, ``good``, ``prior``) counts for.

    Rates scatter around their prior more than chance explains; by the method of moments for a
    beta-binomial, the less they do, the stronger the prior.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    scatter, expected, room = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)),
                                         F.sum(chance), F.sum(chance * (F.col("n") - 1))).first()
    correlation = (scatter - expected) / room if room else 0.0
    return 1 / float(np.clip(correlation, 1e-4, 0.5)) - 1


def _shrunk(groups: DataFrame, rate: str) -> DataFrame:
    """``groups`` plus ``rate``, its share of good documents shrunk toward ``prior``, and ``weight``."""
    weight = _strength(groups)
    return groups.withColumns({"weight": F.lit(weight),
                               rate: (weight * F.col("prior") + F.col("good")) / (weight + F.col("n"))})


def judge_quality(docs: DataFrame, model: dict[str, np.ndarray] | None, host_col: str = "source",
                  path_col: str = "lang", text_col: str = "text", least_quality: float = 0.5) -> DataFrame:
    """``docs`` plus ``evidence``, ``host_rate``, ``path_rate``, ``quality`` and ``kept``.

    ``quality`` is the probability that the document is good: the evidence of its text (log
    likelihood ratio) added to the odds of its path, from which the document itself is left out.
    Null hosts and paths are sites like any other. Without a model (no labels of both kinds) the
    evidence is 0, every rate is one half and every document stays.
    """
    base = float(model["rate"]) if model else 0.5
    evidence = _evidence(F.col(text_col), model)
    good = 1 / (1 + F.exp(-F.col("evidence")) * ((1 - base) / base))
    sums = written(docs.select(group_key(host_col).alias("host"), group_key(host_col, path_col).alias("path"),
                               evidence.alias("evidence"))
                   .groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(good).alias("good")), "site-quality")
    n, total = sums.agg(F.sum("n"), F.sum("good")).first()
    hosts = sums.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(total / n if n else base))
    hosts = _shrunk(hosts, "host_rate").select("host", "host_rate")
    paths = _shrunk(sums.join(hosts, "host").withColumn("prior", F.col("host_rate")), "path_rate")
    sites = written(paths.select(F.struct("path", "n", "good", "weight", "host_rate", "path_rate").alias("__site")), "site-quality")

    judged = docs.drop(*[c for c in RESULTS if c != text_col]).withColumns(
        {"evidence": evidence, "__path": group_key(host_col, path_col)})
    site = F.col("__site")
    others = (site["weight"] * site["host_rate"] + site["good"] - good) / (site["weight"] + site["n"] - 1)
    odds = F.greatest(others, F.lit(1e-6)) / F.greatest(1 - others, F.lit(1e-6))
    return (judged.join(sites, F.col("__path") == site["path"])
            .withColumns({"host_rate": site["host_rate"], "path_rate": site["path_rate"],
                          "quality": 1 / (1 + F.exp(-F.col("evidence")) / odds)})
            .withColumn("kept", F.col("quality") >= least_quality).drop("__path", "__site"))
