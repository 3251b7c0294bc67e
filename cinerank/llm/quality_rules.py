"""Quality rules: fixed base rules, then multivariate outliers by robust covariance.

Four transformed statistics of a text form a vector. Per language and source, the minimum covariance
determinant estimate describes the bulk of the vectors: the mean and covariance of the half of the rows
that lie closest together. Texts whose Mahalanobis distance from it is too large are rejected, also
when they are nearly as many as the others. The fewer rows a source has, the more its estimate leans
on that of its language, and likewise a language's on that of all texts.

The estimate is found by concentration steps over all rows: distances under the current estimate,
then mean and covariance of the closest rows. Steps only lead to a nearby optimum, so they run from
several starts that outliers hardly move, and the result of the smallest determinant counts. A step
gathers the moments of each group in bins of distance, so a group of any size sends a bounded number
of rows through the shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.lineage import written
from cinerank.llm.text import group_key

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULTS = (*COUNTS, "base_failed", "distance", "kept")

WINDOW_WORDS = 3
MIN_WORDS = 50
# Standard deviations below which no statistic counts as spread: most texts have no symbol and no
# repeat at all, and a spread of zero would make the first one infinitely far away.
LEAST_SPREAD = {"__length": 0.10, "__symbols": 0.01, "__lines": 0.5, "__repeats": 0.08}
VECTOR = tuple(LEAST_SPREAD)
PAIRS = tuple(combinations_with_replacement(range(len(VECTOR)), 2))
# Distances are binned at this width up to a last bin that takes the rest.
BIN_WIDTH, LAST_BIN = 0.1, 400
# Medians and quartiles are read from counts of values, rounded to this part of their least spread.
ROUNDED = 0.1
ESTIMATE = ("__group string, __start int, __volume double, __rows long, __mean array<double>, "
            "__cov array<double>, __inverse array<double>")
# Bytes that start a UTF-8 character; what remains without them are continuation bytes.
_STARTS = bytes(b for b in range(256) if b & 0xC0 != 0x80)


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The five counts of one text, in the order of ``COUNTS``."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        end = 0  # first word that no repeated window has covered yet
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + WINDOW_WORDS - max(end, i)
                end = i + WINDOW_WORDS
    chars = sum(map(len, words)) - len(data.translate(None, _STARTS))
    return len(words), chars, len(data) - len(data.translate(None, SYMBOLS.encode())), len(lines) - len(set(lines)), repeated


def text_counts(text: Column) -> Column:
    """:func:`count_text` of a text column, as a struct."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")
    return counts(text)


def _vector() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"__length": F.log(chars / words), "__symbols": F.col("n_symbols") / chars,
            "__lines": F.log1p("n_dup_lines"), "__repeats": F.col("n_repeat_words") / words}


def _estimate(group: str, start: int, rows: int, mean: np.ndarray, cov: np.ndarray) -> tuple:
    """A row of ``ESTIMATE``."""
    spread = cov + np.diag(np.square(list(LEAST_SPREAD.values())))
    return group, start, np.linalg.det(spread), rows, mean.tolist(), cov.ravel().tolist(), np.linalg.inv(spread).ravel().tolist()


def _starts(values: pd.DataFrame) -> pd.DataFrame:
    """For one group: median, quartiles and mean of each statistic, with its median deviation as spread."""
    centres, spread = np.zeros((4, len(VECTOR))), np.zeros(len(VECTOR))
    for axis, counted in values.groupby("axis"):
        at, n = counted["at"].to_numpy(), counted["n"].to_numpy()

        def quantiles(x: np.ndarray, shares: list[float]) -> np.ndarray:
            order = np.argsort(x, kind="stable")
            return x[order][np.searchsorted(n[order].cumsum(), np.array(shares) * n.sum())]
        centres[:, axis] = *quantiles(at, [0.5, 0.25, 0.75]), np.average(at, weights=n)
        spread[axis] = 1.4826 * quantiles(abs(at - centres[0, axis]), [0.5])[0]  # as a standard deviation
    unit = ROUNDED * np.array(list(LEAST_SPREAD.values()))
    return pd.DataFrame([_estimate(values["__group"].iloc[0], k, n.sum(), centre * unit, np.diag(np.square(spread * unit)))
                         for k, centre in enumerate(centres)])


def _widening(share: float) -> float:
    """Covariance of normal vectors over that of the ``share`` of them closest to their mean."""
    half = np.linspace(0, 40, 40001)  # half of the squared distance
    within = 1 - np.exp(-half) * (1 + half)  # chi-squared distribution of 4 degrees of freedom, then of 6
    return share / np.interp(share, within, within - np.exp(-half) * half ** 2 / 2)


def _concentrated(share: float):
    """For one group and start: the estimate from the closest ``share`` of its rows."""
    widening = _widening(share)

    def estimate(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        before = bins["n"].cumsum() - bins["n"]
        # The last bin counts by the part of it that is still needed.
        part = ((share * bins["n"].sum() - before) / bins["n"]).clip(0, 1)
        n = (part * bins["n"]).sum()
        mean = np.array([(part * bins[f"s{i}"]).sum() / n for i in range(len(VECTOR))])
        cov = np.zeros((len(VECTOR),) * 2)
        for i, j in PAIRS:
            cov[i, j] = cov[j, i] = (part * bins[f"s{i}_{j}"]).sum() / n - mean[i] * mean[j]
        return pd.DataFrame([_estimate(bins["__group"].iloc[0], bins["__start"].iloc[0], bins["n"].sum(), mean, widening * cov)])
    return estimate


def _blended(min_rows: int):
    """For one source: its estimate, blended with those of the wider groups that it belongs to."""
    def blend(levels: pd.DataFrame) -> pd.DataFrame:
        mean, cov = np.zeros(len(VECTOR)), np.zeros(len(VECTOR) ** 2)
        for level in levels.sort_values("level").to_dict("records"):
            own = level["__rows"] / (level["__rows"] + min_rows) if level["level"] else 1.0
            mean = own * np.array(level["__mean"]) + (1 - own) * mean
            cov = own * np.array(level["__cov"]) + (1 - own) * cov
        return pd.DataFrame([_estimate(level["__group"], 0, level["__rows"], mean, cov.reshape((len(VECTOR),) * 2))])
    return blend


def _distance() -> Column:
    """Mahalanobis distance of the row's vector from the estimate joined to it."""
    off = [F.col(v) - F.col("__mean")[i] for i, v in enumerate(VECTOR)]
    terms = [off[i] * off[j] * F.col("__inverse")[i * len(VECTOR) + j] * (1 if i == j else 2) for i, j in PAIRS]
    return F.sqrt(F.greatest(F.lit(0.0), sum(terms[1:], terms[0])))


def reject_outliers(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    share: float = 0.5, steps: int = 4, max_distance: float = 5.0,
                    min_rows: int = 20) -> DataFrame:
    """``docs`` without its text, plus ``COUNTS``, ``base_failed``, ``distance`` and ``kept``.

    The base rules reject texts under 50 words and texts of which more than half the words lie in
    three-word windows that occur twice or more. The others are compared with the estimate of their
    language and source (null being a value like any other). ``share`` of a group's rows form its own
    estimate, which counts as much as its language's at ``min_rows`` rows, more above and less below;
    a language's is blended with that of all texts in the same way. Rows over ``max_distance`` are
    rejected.
    """
    counted = docs.drop(*[c for c in RESULTS if c != text_col]).withColumn("__counts", text_counts(F.col(text_col)))
    others = [c for c in counted.columns if c not in (text_col, "__counts")]
    counted = counted.select(*others, "__counts.*").withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    groups = F.array(F.lit("all"), F.concat(F.lit("language "), group_key(lang_col)),
                     F.concat(F.lit("source "), group_key(lang_col, source_col)))
    rows = written(counted.withColumns(_vector() | {"__groups": groups}), "quality-rules")
    good = rows.filter("NOT base_failed")
    grouped = written(good.select(F.explode("__groups").alias("__group"), *VECTOR), "quality-rules")

    values = F.inline(F.array(*[F.struct(F.lit(i).alias("axis"), F.round(F.col(v) / (ROUNDED * LEAST_SPREAD[v])).alias("at"))
                                for i, v in enumerate(VECTOR)]))
    estimates = written(grouped.select("__group", values).groupBy("__group", "axis", "at").agg(F.count(F.lit(1)).alias("n"))
                        .groupBy("__group").applyInPandas(_starts, ESTIMATE), "quality-rules")
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(VECTOR)]
    sums += [F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])).alias(f"s{i}_{j}") for i, j in PAIRS]
    for _ in range(steps):
        # Grouping by a struct keeps Spark from reusing the partitions of a shuffled join, which would
        # leave all rows of a large group to one task.
        bins = (grouped.join(estimates, "__group")
                .withColumn("bin", F.least(F.lit(LAST_BIN), F.floor(_distance() / BIN_WIDTH)).cast("int"))
                .groupBy(F.struct("__group", "__start").alias("of"), "bin").agg(F.count(F.lit(1)).alias("n"), *sums)
                .select("of.*", "bin", "n", *[f"s{i}" for i in range(len(VECTOR))], *[f"s{i}_{j}" for i, j in PAIRS]))
        estimates = written(bins.groupBy("__group", "__start").applyInPandas(_concentrated(share), ESTIMATE), "quality-rules")
    best = (estimates.groupBy("__group").agg(F.min(F.struct("__volume", "__start", "__rows", "__mean", "__cov")).alias("best"))
            .select("__group", "best.*"))
    levels = good.select("__groups").distinct().select(F.col("__groups")[2].alias("source"),
                                                       F.posexplode("__groups").alias("level", "__group"))
    blended = written(levels.join(best, "__group").groupBy("source").applyInPandas(_blended(min_rows), ESTIMATE), "quality-rules")
    judged = (rows.join(blended, F.col("__groups")[2] == F.col("__group"), "left")
              .withColumn("distance", F.when(~F.col("base_failed"), _distance())))
    return judged.select(*others, *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= max_distance)).alias("kept"))
