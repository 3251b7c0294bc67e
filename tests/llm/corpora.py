"""Small invented corpora with the rows that operators trip over."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def words(rnd, n):
    return " ".join("".join(rnd.choice("aeioubdt") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def documents(n=60, seed=5):
    """Prose of many lengths, copies, near copies, null and blank texts, null and repeated ids; the
    column ``kept`` clashes with results. Made up for the tests."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        text = words(rnd, rnd.choice([0, 1, 2, 3, 40, 80, 300]))
        rows.append((i, text, rnd.choice(["en", "de", None]), f"s{i % 4}" if i % 3 else "hot", "x"))
    long_text = words(rnd, 3000)
    rows += [(n, None, None, None, None), (n + 1, "", "en", "hot", "x"), (n + 2, " \t\n", "en", "hot", "x"),
             (n + 3, long_text, "en", "hot", "x"), (n + 4, long_text.replace(" ", " \n "), "en", "s1", "x"),
             (n + 5, long_text + " end", "en", "s1", "x"), (None, long_text, "en", "s1", "x"),
             (n + 6, "Füße  naïve 日本語 's 're don't   \n\n x", "de", "s2", "x"), (7, "other text of a used id", "en", "s2", "x")]
    rows += [rows[4]] * 3 + [(n + 10 + k, "same words here every time", "en", "hot", "x") for k in range(25)]
    rnd.shuffle(rows)
    return rows
