"""Finding faults in conversations and mending their structure at the least cost.

A sound conversation is empty or has turns of user and assistant in alternation, user first and
assistant last, after at most one system turn. Turns are kept, given another role, deleted or inserted.

What an edit may do depends only on a turn's role and fault, so a conversation is a word over twelve
symbols. For every symbol a small matrix holds the cheapest edits from each state of the pattern to
each other one; a word's matrix is the min-plus product of its symbols'. Conversations share most of
their pieces: Re-Pair turns frequent pairs of symbols into rules, and every rule's matrix is multiplied
once, bottom-up, for all conversations of a batch. The edits of an entry are a rope that refers to
those of its parts, and is spelled out only to settle ties and for the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ordering import with_group_position
from cinerank.lineage import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
_SPACES = " \t\n\x0b\x0c\r"
_ROLES, _WAYS = "sua?", 3  # a role's initial, or any other; sound, truncated, or to be deleted
_BLOCK = 4096

# States: nothing yet, after system, after user, after assistant. An entry is (cost, edits) or None.
_STATES, _FINAL = 4, (0, 3)
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "?": {}}
_TURNS = {**_NEXT["u"], **_NEXT["a"]}


def spell(edits: str | tuple) -> str:
    """The letters of a rope: a string, or a pair of ropes."""
    out, stack = [], [edits]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            stack += (part[1], part[0])
    return "".join(out)


def _better(a: tuple | None, b: tuple | None) -> tuple | None:
    """The cheaper entry; of equally cheap ones the first in the alphabet.

    Neither of two equally cheap ones begins with the other, since it could only go on with insertions
    and would cost more. So the choice stays right whatever follows.
    """
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda e: e[0])
    return min(a, b, key=lambda e: spell(e[1]))


def product(a: list[list], b: list[list]) -> list[list]:
    """The min-plus product of two matrices."""
    def entry(i: int, j: int) -> tuple | None:
        ways = [(a[i][k][0] + b[k][j][0], (a[i][k][1], b[k][j][1])) for k in range(_STATES) if a[i][k] and b[k][j]]
        return reduce(_better, ways, None)
    return [[entry(i, j) for j in range(_STATES)] for i in range(_STATES)]


def _insertions() -> list[list]:
    """Between two turns: nothing, or as many new turns as lead from one state to another."""
    one = {(i, j): (INSERT_COST, INSERT) for i, j in _TURNS.items()}
    two = {(i, _TURNS[j]): (2 * INSERT_COST, 2 * INSERT) for i, j in _TURNS.items()}
    none = {(i, i): (0, "") for i in range(_STATES)}
    ways = two | one | none
    return [[ways.get((i, j)) for j in range(_STATES)] for i in range(_STATES)]


def _symbol_matrix(role: str, way: int) -> list[list]:
    matrix = [[(DELETE_COST, DELETE) if i == j else None for j in range(_STATES)] for i in range(_STATES)]
    if way < 2:
        extra = way * TRUNCATED_COST
        for i, j in _TURNS.items():
            matrix[i][j] = _better(matrix[i][j], (REROLE_COST + extra, REROLE))
        for i, j in _NEXT[role].items():
            matrix[i][j] = _better(matrix[i][j], (extra, KEEP))
    return product(_insertions(), matrix)


def find_rules(words: list[np.ndarray], first: int, least: int = 4) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: replaces the most frequent pair of symbols by a new one, ``first`` and up, until none
    occurs ``least`` times. Returns the pair behind each new symbol, and the shortened ``words``."""
    text = np.concatenate([part for word in words for part in (word, [-1])]).astype(np.int64)
    rules = []
    while True:
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] << 32 | text[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or counts.max() < least:
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        # In a run of one symbol pairs overlap: take every other one.
        run_starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run_starts, np.diff(run_starts, append=len(at)))) % 2 == 0]
        text[at] = first + len(rules)
        text = np.delete(text, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return rules, np.split(text, np.flatnonzero(text < 0))[:-1]


def cheapest_edits(codes: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and letters of the best repair for each word of symbols (``A`` and up)."""
    words = sorted(set(codes))
    matrices = [_symbol_matrix(role, way) for role in _ROLES for way in range(_WAYS)]
    rules, short = find_rules([np.frombuffer(w.encode(), np.uint8).astype(np.int64) - 65 for w in words], len(matrices))
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    best = {}
    for word, symbols in zip(words, short):
        parts = [matrices[s] for s in symbols if s >= 0] + [_insertions()]
        while len(parts) > 1:  # in pairs, so that ties compare short ropes
            parts = [product(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        cost, edits = reduce(_better, [parts[0][0][j] for j in _FINAL], None)
        best[word] = cost, spell(edits)
    return best


def edit_list(code: str, audit: str) -> list[tuple[int | None, str, str | None]]:
    """For every letter of ``audit``: the turn it edits (from 1; None if inserted), the letter, and the
    initial of the role that the turn then has (None if deleted)."""
    out, turn, last = [], 0, None
    for letter in audit:
        turn += letter != INSERT
        if letter == DELETE:
            out.append((turn, letter, None))
            continue
        is_system = letter == KEEP and _ROLES[(ord(code[turn - 1]) - 65) // _WAYS] == "s"
        last = "s" if is_system else "a" if last == "u" else "u"
        out.append((None if letter == INSERT else turn, letter, last))
    return out


def find_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """``(conv_id, place, turn, role, text, fault)`` for all ``turns``.

    ``place`` counts a conversation's turns from 1 by ``turn`` (null first), then role and text. Null roles
    and texts count as empty. ``fault`` is the first that applies of ``blank`` (only white space),
    ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (no full stop, exclamation or
    question mark at the end), else null.
    """
    def filled(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"),
                        filled(text_col).alias("text"))
    placed = with_group_position(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place")
    firsts = (placed.groupBy(F.col("conv_id").alias("of"), "role", F.sha2("text", 256)).agg(F.min("place").alias("first"))
              .select("of", "first"))
    end = F.rtrim("text", F.lit(_SPACES))
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (placed.join(firsts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("first")), "left")
            .select("conv_id", "place", "turn", "role", "text", fault.alias("fault")))


def _words(faults: DataFrame) -> DataFrame:
    """``(conv_id, code)``: a conversation's symbols in order, one byte a turn.

    Long conversations are joined from blocks, so no task gathers their single turns.
    """
    role = F.coalesce(F.nullif(F.instr(F.lit(_ROLES[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    role = F.when(F.col("role") == "", 4).otherwise(role)
    way = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault").isNotNull(), 1).otherwise(0)
    rows = faults.select("conv_id", F.floor((F.col("place") - 1) / _BLOCK).alias("block"), "place",
                         F.char((65 + (role - 1) * _WAYS + way).cast("long")).alias("code"))

    def joined(order: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, "code"))), lambda p: p["code"]), "").alias("code")
    return rows.groupBy("conv_id", "block").agg(joined("place")).groupBy("conv_id").agg(joined("block"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """``(conv_id, illegal, cost, audit, edits)`` for every conversation of :func:`find_faults`.

    ``illegal`` counts neighbours whose roles may not follow each other. ``audit`` has a letter for every
    edit of the cheapest repair (the first in the alphabet of several): keep (free), give another role
    (1), delete (2; a must for blank and duplicate turns) and insert an empty turn (5). Truncated turns
    that stay cost 5 more. ``edits`` lists them with the turn and its new role (see :func:`edit_list`).
    """
    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                best = cheapest_edits(batch["code"].tolist())
                initials = [[_ROLES[(ord(c) - 65) // _WAYS] for c in code] for code in batch["code"]]
                yield pd.DataFrame({
                    "conv_id": batch["conv_id"], "illegal": [sum(a + b not in LEGAL for a, b in zip(r, r[1:])) for r in initials],
                    "cost": [best[c][0] for c in batch["code"]], "audit": [best[c][1] for c in batch["code"]],
                    "edits": [[dict(zip(("place", "edit", "initial"), e)) for e in edit_list(c, best[c][1])] for c in batch["code"]]})
    kind = faults.schema["conv_id"].dataType.simpleString()
    return _words(faults).mapInPandas(
        plan, f"conv_id {kind}, illegal long, cost long, audit string, edits array<struct<place: long, edit: string, initial: string>>")


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, at, role, text)``: the turns of every repaired conversation in the order of ``at``."""
    edits = (plans.select(F.col("conv_id").alias("of"), F.posexplode("edits").alias("at", "e"))
             .select("of", "at", F.col("e.place").alias("from"), F.col("e.edit").alias("edit"), F.col("e.initial").alias("initial"))
             .filter(F.col("edit") != DELETE))
    role = (F.when(F.col("edit") == KEEP, F.col("role")).when(F.col("initial") == "u", "user").otherwise("assistant"))
    return (edits.join(faults, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("from") == F.col("place")), "left")
            .select(F.col("of").alias("conv_id"), "at", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def repair_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """The repaired ``turns``; conversations of which nothing is left have no rows."""
    faults = written(find_faults(turns, **columns), "conversation-repair")
    return apply_repairs(faults, plan_repairs(faults))
