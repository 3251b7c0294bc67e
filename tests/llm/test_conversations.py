"""Conversation repair and shared beginnings against plain searches."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinerank.llm import conversation_repair as repair
from cinerank.llm.conversation_trie import prefix_trie
from cinerank.llm.jobs import conversation_repairs

ROLES = ["user", "assistant", "system", "tool", "", None]
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(turns):
    """Least (cost, letters) by best-first search. ``turns`` holds (role initial, is truncated, must go)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last, letters) in seen or len(letters) > len(turns) + 3:
            continue
        seen.add((i, last, letters))
        for role in "ua":
            if (last, role) in NEXT:
                heapq.heappush(queue, (cost + 5, letters + "I", i, role))
        if i < len(turns):
            initial, truncated, must_go = turns[i]
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, last))
            if not must_go:
                if (last, initial) in NEXT:
                    heapq.heappush(queue, (cost + 5 * truncated, letters + "K", i + 1, initial))
                for role in "ua":
                    if (last, role) in NEXT:
                        heapq.heappush(queue, (cost + 1 + 5 * truncated, letters + "R", i + 1, role))


def test_cheapest_edits_equal_a_search_over_single_edits():
    rnd = random.Random(3)
    codes = ["".join(rnd.choice("ABCDEFGHIJKL" if i % 3 else "DG") for _ in range(rnd.randint(0, 6))) for i in range(250)]
    got = repair.cheapest_edits(codes)
    for code in codes:
        turns = [("sua?"[(ord(c) - 65) // 3], (ord(c) - 65) % 3 == 1, (ord(c) - 65) % 3 == 2) for c in code]
        assert got[code] == _cheapest(turns), code


def test_rules_spell_the_words_they_shorten():
    rnd = random.Random(4)
    words = [np.array([rnd.choice([0, 0, 0, 1, 2]) for _ in range(rnd.randint(0, 60))], np.int64) for _ in range(40)]
    rules, short = repair.find_rules(words, 12)

    def expand(symbol):
        return [symbol] if symbol < 12 else [s for part in rules[symbol - 12] for s in expand(part)]
    assert [[s for x in word if x >= 0 for s in expand(x)] for word in short] == [w.tolist() for w in words]
    assert len(rules) > 5 and sum(map(len, short)) < sum(map(len, words)) / 2


def _made_up_turns(rnd):
    texts = ["Yes.", "What now?", "no end", " \t", "", None, "Wait! ", "日本。", "One. Two"]
    turns = [(c, rnd.choice([None, 0, 1, 2, 3, 9]), rnd.choice(ROLES[:2] * 3 + ROLES), rnd.choice(texts)) for c in range(40) for _ in range(rnd.randint(1, 7))]
    return turns + [(77, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(300)] + [(None, 1, "user", "Lost.")]


def test_repairs_of_whole_conversations(spark):
    """Made-up conversations with null, repeated and missing turns, and one long one."""
    turns = _made_up_turns(random.Random(5))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*range(42), 77]], "conv_id long")
    got = {r.conv_id: r for r in conversation_repairs(df, ids).collect()}
    assert set(got) == {*range(42), 77} and got[41].audit == "" and got[41].cost == 0
    left = defaultdict(list)
    for r in repair.repair_conversations(df).orderBy("conv_id", "at").collect():
        left[r.conv_id].append((r.role, r.text))
    for conv in {*range(40), 77}:
        rows = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
        known, coded, count = set(), [], Counter()
        for _, _, role, text in rows:
            end = text.strip()
            fault = "blank" if not end else "duplicate" if (role, text) in known else "truncated" if end[-1] not in ".!?" else None
            known.add((role, text))
            count[fault] += 1
            coded.append((role[:1] if role[:1] in ("s", "u", "a") else "?", fault == "truncated", fault in ("blank", "duplicate")))
        r = got[conv]
        given = [t for _, t, _, _ in [(0, t, 0, 0) for c, t, _, _ in turns if c == conv] if t is not None]
        assert r.gaps == (max(given) - min(given) + 1 - len(set(given)) if given else 0)
        assert (r.blank, r.duplicate, r.truncated) == (count["blank"], count["duplicate"], count["truncated"])
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(coded, coded[1:]))
        if conv != 77:
            assert (r.cost, r.audit) == _cheapest(coded)
        roles = "".join(role[0] for role, _ in left[conv])
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
    assert got[77].audit == "D" + "K" * 298 + "D" and len(left[77]) == 298
    assert left[None] == [] or len(left[None]) == 2


def _plain_trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    kids = defaultdict(list)
    for path in members:
        if path:
            kids[path[:-1]].append(path)

    def below(path):
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        parts = [below(k) for k in kids[path]]
        return own + sum(p[0] for p in parts), sum(p[1] for p in parts) or 1
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(kids[p]), below(p)[1], below(p)[0],
                    tuple(sorted(c for c in m if convs[c] == p))) for p, m in members.items())


@pytest.mark.parametrize("shard", [2048, 3])
def test_shared_beginnings(spark, shard):
    """Made-up conversations: many begin alike, some are equal, some have no turns."""
    rnd = random.Random(6)
    rows = [(c, i, rnd.choice(["user", None]), rnd.choice(["hi there", "a b c", None])) for c in range(150) for i in range(rnd.randint(0, 5))]
    rows += [(c, i, "user", "same every time") for c in range(200, 260) for i in range(4)] + [(c, None, None, None) for c in range(150)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    convs = {c: () for c, *_ in rows}
    for c, i, role, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[:2]):
        convs[c] += ((role or "", text or ""),)
    got = prefix_trie(df, shard_convs=shard).collect()
    assert Counter((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, tuple(r.ends)) for r in got) == _plain_trie(convs)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0 and repair.repair_conversations(none).count() == 0
