"""URL filtering against a list of rules too long for a hash table in every task.

Rules are stored as sorted 64-bit digests with their text beside them. Tasks map the files into
memory, look up all hosts and path beginnings of a batch of URLs by binary search at once, and compare
the stored text of every hit, so equal digests of different rules do no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.storage import make_folder, open_store

HASH_SEED = 42  # the seed of Spark's xxhash64
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
VERDICTS = ("allow", "block")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty for null or without ``://``."""
    found = _URL.search(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


def write_rules(rules: DataFrame, folder: str) -> list[dict]:
    """Stores ``rules`` (``host``, ``path``, ``verdict``) in ``folder``; returns the segments' list.

    Of a repeated rule ``block`` wins. The list has one entry per segment of the sorted digests.
    """
    make_folder(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        name, n, end, lengths, outs = uuid.uuid4().hex, 0, 0, set(), []
        for batch in batches:
            if len(batch) and not outs:
                outs = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("digests", "ends", "rules")]
            for row in batch.itertuples(index=False):
                text = f"{row.verdict[0]}{row.host}{row.path}".encode()
                end += len(text)
                for out, data in zip(outs, (np.int64(row.digest).tobytes(), np.int64(end).tobytes(), text)):
                    out.write(data)
                n, lengths = n + 1, lengths | {len(row.path)}
        for out in outs:
            out.close()
        if n:
            yield pd.DataFrame({"name": [name], "rules": [n], "path_lengths": [sorted(lengths)]})

    unique = (rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("digest", F.xxhash64(F.concat("host", "path"))))
    return [r.asDict() for r in unique.sort("digest").mapInPandas(write, "name string, rules long, path_lengths array<int>").collect()]


def _mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


class RuleFinder:
    """Looks up rules in the stored segments."""

    def __init__(self, folder: str, segments: list[dict]):
        store, root = open_store(folder)
        self.path_lengths = sorted({n for s in segments for n in s["path_lengths"]})
        self.segments = [(np.frombuffer(_mapped(store, f"{root}/{s['name']}.digests"), np.int64),
                          np.frombuffer(_mapped(store, f"{root}/{s['name']}.ends"), np.int64),
                          _mapped(store, f"{root}/{s['name']}.rules")) for s in segments]

    def _candidates(self, host: str, path: str) -> Iterator[str]:
        labels = host.split(".")
        for i in range(len(labels)):
            site = ".".join(labels[i:])
            for n in self.path_lengths:
                if n > len(path):
                    break
                yield site + path[:n]

    def find(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """For each host and path the longest rule that fits and its verdict, or None."""
        texts, owners = [], []
        for i, url in enumerate(urls):
            for text in self._candidates(*url):
                texts.append(text)
                owners.append(i)
        wanted = np.array([xxhash.xxh64_intdigest(t, HASH_SEED) for t in texts], np.uint64).view(np.int64)
        best: list[tuple[int, int, str, str] | None] = [None] * len(urls)
        for digests, ends, rules in self.segments:
            at = np.searchsorted(digests, wanted)
            for k in np.flatnonzero(digests[np.minimum(at, len(digests) - 1)] == wanted):
                text, owner, place = texts[k], owners[k], at[k]
                while place < len(digests) and digests[place] == wanted[k]:
                    start = ends[place - 1] if place else 0
                    stored = rules[int(start):int(ends[place])].to_pybytes().decode()
                    if stored[1:] == text:
                        # Candidates of longer hosts come first, so of equally long rules they win.
                        hit = len(text), -int(k), text, next(v for v in VERDICTS if v[0] == stored[0])
                        best[owner] = max(best[owner] or hit, hit)
                    place += 1
        return [hit and hit[2:] for hit in best]


def judge_urls(pages: DataFrame, rules: DataFrame, folder: str, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains where the URL's path starts with the rule's; the longest
    decides, of equally long ones that with the longer host. URLs that no rule fits get a null rule and ``default``. ``folder`` (new, in shared
    storage) takes the stored rules.
    """
    segments = write_rules(rules, folder)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = RuleFinder(folder, segments)
        for urls in batches:
            parts = [split_url(u) for u in urls]
            found = [hit or (None, default) for hit in finder.find(parts)]
            yield pd.DataFrame([(*p, *f) for p, f in zip(parts, found)], columns=["host", "path", "rule", "verdict"])

    names = ("host", "path", "rule", "verdict")
    judged = pages.withColumn("__judged", judge(F.col(url_col)))
    return judged.select(*[c for c in pages.columns if c not in names], *[F.col("__judged")[n].alias(n) for n in names])
