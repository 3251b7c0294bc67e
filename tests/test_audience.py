"""Distinct raters from stored monthly summaries, and film titles with a few wrong letters."""

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cinerank.operators import fuzzy_titles
from cinerank.plans import catalog_jobs
from cinerank.plans.inputs import Inputs


def test_reach_is_within_five_percent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    inputs = Inputs(spark, root)
    rows = (inputs.rating_log.filter("rating IS NOT NULL").join(inputs.catalog.select("film_id", F.explode("genres").alias("genre")), "film_id")
            .select("genre", "user_id", F.year("rated_at") * 12 + F.month("rated_at")).distinct().collect())
    people = defaultdict(set)
    for genre, user, month in rows:
        people[genre, month].add(user)
    got = catalog_jobs.audience_reach(spark, root, summary_dir=f"{scratch}/summaries").collect()
    assert len(got) == len(people)
    for r in got:
        month = r.month.year * 12 + r.month.month
        exact, year = len(people[r.genre, month]), len(set().union(*(people.get((r.genre, month - k), set()) for k in range(12))))
        assert r.month.day == 1 and abs(r.raters - exact) <= 0.05 * exact and abs(r.raters_12m - year) <= 0.05 * year


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_close_title_is_missed(spark):
    """Made-up titles of many lengths, each with up to eight random edits."""
    rnd = random.Random(7)
    titles = ["".join(rnd.choice("abcdefgh ") for _ in range(n)).strip() or "x" for n in range(5, 75) for _ in range(3)]
    pages = []
    for title in titles:
        for _ in range(4):
            letters = list(title)
            for _ in range(rnd.randint(1, max(1, len(title) // 7))):
                at = rnd.randrange(len(letters))
                letters[at:at + rnd.randint(0, 1)] = rnd.choice(["", "a", "h"])
                letters = letters or ["a"]
            pages.append(" ".join("".join(letters).split()))
    keys = sorted({" ".join(t.split()) for t in titles})
    index = spark.createDataFrame([(k, i, k) for i, k in enumerate(keys)], "title_key string, film_id long, title string")
    got = {r.page_key: (r.distance, r.film_id) for r in fuzzy_titles.closest_titles(spark.createDataFrame([(p,) for p in pages], "title string"), index).collect()}
    want = {}
    for page in set(pages) - set(keys) - {""}:
        close = [(d, i) for i, k in enumerate(keys) if abs(len(k) - len(page)) <= 10 and (d := _distance(page, k)) <= max(len(k), len(page)) // 8]
        if close:
            want[page] = min(close)
    assert len(want) > 200 and got == want
