"""Repeated lines against a plain count over all documents."""

from collections import Counter, defaultdict

import pytest

from cinerank.llm import line_dedup

# Made-up pages: a menu in every one, a footer in two, odd spaces and cases, short lines, repeats of a
# line within one document, null and empty texts, a null and a repeated id.
MENU = "Home | About | Contact"
TEXTS = [(i, f"{MENU}\nonly in document {i}\n\n{MENU.lower()} \n" + "short\n" * 3) for i in range(10, 60)] + [
    (3, f"\t{MENU}\r\nLast words of all\nLAST words of all"), (4, "last WORDS of all \n\x0bfirst words\n" + "x\n" * 500), (2, None), (5, ""),
    (6, "日本語日本語日本\n日本語日本語日本語x"), (7, "日本語日本語日本\n日本語日本語日本語X"), (None, "only in document 10"), (None, "twice without id\ntwice without id"),
    (8, "said twice in one\nsaid twice in one"), (9, "rows of one id share this"), (9, "rows of one id share this"), (1, "\n\n")]


def _plain(rows, least=10):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    def order(i):
        return (i is None, i or 0)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[key(line)]) < 2 or order(i) == min(map(order, holders[key(line)]))]
        out.append((i, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


@pytest.mark.parametrize("bits_per_line, max_bits", [(1 << 14, 1 << 30), (8, 64)])
def test_repeated_lines_stay_in_the_first_document_only(spark, bits_per_line, max_bits):
    """With a filter of several segments, and with one that is far too small."""
    df = spark.createDataFrame([(*r, "x") for r in TEXTS], "doc_id long, text string, n_lines string").repartition(7)
    got = line_dedup.drop_repeated_lines(df, bits_per_line=bits_per_line, max_bits=max_bits)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, got.collect())) == _plain(TEXTS)


def test_a_shared_corpus(docs, rows):
    got = line_dedup.drop_repeated_lines(docs.select("doc_id", "text")).collect()
    assert Counter(map(tuple, got)) == _plain([r[:2] for r in rows])


def test_no_lines(no_docs):
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_no_line_seen_twice_is_missed_by_the_filter():
    first, second = line_dedup.SeenTwice(1 << 12), line_dedup.SeenTwice(1 << 12)
    keys = line_dedup.line_keys(b"\n".join(b"line number %d" % i for i in range(300)), 10)
    first.add(keys[:200])
    first.add(keys[100:200])
    second.add(keys[150:])
    bits = first.twice | second.twice | first.once & second.once
    hit = line_dedup._has(bits, line_dedup._bits_of(keys, 1 << 12)).all(axis=1)
    assert hit[100:200].all() and hit[:100].mean() < 0.3 and hit[200:].mean() < 0.3
