"""Exact and near duplicates against brute force over all pairs."""

import re
from collections import Counter, defaultdict

import xxhash

from cinerank.llm import exact_dedup, simhash
from cinerank.llm.components import connected_components


def _order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_duplicates_match_grouping_by_whole_text(docs, rows):
    got = exact_dedup.mark_exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[ \t-\r]+", " ", r[1] or "")].append(r[0])
    want = Counter((i, min(g, key=_order), len(g)) for g in groups.values() for i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_dropping_exact_duplicates_keeps_the_columns(docs, no_docs, rows):
    assert exact_dedup.drop_exact_duplicates(docs.drop("kept")).columns == ["doc_id", "text", "lang", "source"]
    assert exact_dedup.mark_exact_duplicates(no_docs).count() == 0


def _plain_simhash(text, n=3):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values, linked):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in values:
        for b in values:
            if a < b and linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_near_duplicates_match_brute_force(docs, rows):
    got = simhash.near_duplicate_components(docs).collect()
    prints = {(r[0], r[1]): _plain_simhash(r[1]) for r in rows}
    root = _components(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (doc_id, _), p in prints.items():
        least[root[p]] = min(least.get(root[p], None) if root[p] in least else doc_id, doc_id, key=_order)
    want = Counter((r[0], prints[r[0], r[1]], least[root[prints[r[0], r[1]]]]) for r in rows)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


def test_crowded_fingerprints_lose_no_link(spark):
    """Every fingerprint within two bits of two centres five bits apart, and some lone ones."""
    centres = [0x0123456789ABCDEF, 0x0123456789ABCDEF ^ 0x8000000100010011]
    values = {c ^ (1 << i) ^ (1 << j) for c in centres for i in range(0, 64, 5) for j in range(0, 64, 7)}
    values |= {0xF0F0F0F0F0F0F0F0, 0xF0F0F0F0F0F0F0F0 ^ 0b111, 0xF0F0F0F0F0F0F0F0 ^ 0b1111000000000000, 5 << 40}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    pairs, crowded = simhash._close_pairs(prints)
    links = pairs.unionByName(simhash._star_links(crowded))
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = _components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3)
    assert {v: got.get(v, v) for v in signed} == want


def test_one_document_of_each_near_group_stays(docs, no_docs):
    unique = exact_dedup.drop_exact_duplicates(docs)
    left = simhash.drop_near_duplicates(unique)
    again = simhash.near_duplicate_components(left).collect()
    assert again and all(r.kept for r in again) and left.columns == unique.columns
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}
