"""The tree of beginnings that conversations share, to see what caching them would save.

Conversations are put in the order of their turns, so that shared beginnings lie together, and each is
compared with the one before it: turns they have in common were seen already. The ordered table is
then taken in shards. A shard indexes which of its conversations have which turn at which position, as
bitsets. Going down the tree, a node's bitset intersected with the postings of the next position gives
its children; counts are numbers of set bits. A node that several shards hold is the sum of its parts,
because what is new is counted only where it first occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ordering import with_position
from cinerank.lineage import written
from cinerank.llm.text import word_count

_ROOT = b""
_NODE = ("path binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends array<long>")
_COLUMNS = [part.split()[0] for part in _NODE.split(", ")]


def shard_nodes(convs: list[dict]) -> list[tuple]:
    """The nodes of one shard, as rows of ``_NODE``.

    A conversation has ``conv_id``, ``keys`` and ``words`` of its turns, ``seen`` (how many of them the one
    before it begins with) and ``is_leaf`` (no other one goes on from its end, and it is the last such).
    """
    convs = sorted(convs, key=lambda c: c["conv_id"])  # the lowest bit is the smallest id
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    longer, fresh, seen, ends = (defaultdict(int) for _ in range(4))  # by depth
    leaves = 0
    for i, conv in enumerate(convs):
        bit, n = 1 << i, len(conv["keys"])
        for depth, key in enumerate(conv["keys"]):
            postings[depth, key] |= bit
            longer[depth] |= bit
            if depth >= conv["seen"]:
                fresh[depth] |= bit
            else:
                seen[depth + 1] |= bit
        ends[n] |= bit
        leaves |= bit * conv["is_leaf"]

    nodes, stack = [], [((1 << len(convs)) - 1, 0, None, _ROOT, 0)]
    while stack:
        members, depth, parent, path, words = stack.pop()
        done, ended = members & ends[depth], []
        while done:
            ended.append(convs[(done & -done).bit_length() - 1]["conv_id"])
            done &= done - 1
        at = len(nodes)
        nodes.append([path, None if parent is None else nodes[parent][0], depth, convs[(members & -members).bit_length() - 1]["conv_id"],
                      members.bit_count(), (members & fresh[depth]).bit_count(), (members & leaves).bit_count(),
                      (members & seen[depth]).bit_count() * words, ended, parent])
        rest = members & longer[depth]
        while rest:
            conv = convs[(rest & -rest).bit_length() - 1]
            key = conv["keys"][depth]
            child = members & postings[depth, key]
            stack.append((child, depth + 1, at, blake2b(path + key, digest_size=16).digest(), conv["words"][depth]))
            rest &= ~child
    for node in reversed(nodes):  # children come after their parent
        if node[-1] is not None:
            nodes[node[-1]][7] += node[7]
    return [tuple(node[:-1]) for node in nodes]


def _in_order(turns: DataFrame, conv_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation with what :func:`shard_nodes` needs, written in the order of turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    turn = F.when(F.col(order_col).isNotNull(), F.struct(F.col(order_col).alias("at"), key.alias("key"), word_count(text).alias("words")))
    convs = (turns.groupBy(F.col(conv_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.words").alias("words")))
    placed = written(with_position(convs, [F.col("keys"), F.col("conv_id")], "place"), "conversation-trie")

    differ = F.array_position(F.zip_with("keys", "before", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(F.col("before").isNull(), 0).when(differ == 0, F.size("keys")).otherwise(differ - 1).cast("int")
    before = placed.select((F.col("place") + 1).alias("place"), F.col("keys").alias("before"))
    seen = written(placed.select("place", "keys").join(before, "place", "left").select("place", shared.alias("seen")), "conversation-trie")
    after = seen.select((F.col("place") - 1).alias("place"), F.col("seen").alias("next"))
    is_leaf = F.coalesce(F.col("next") < F.size("keys"), F.lit(True))
    return written(placed.join(seen, "place").join(after, "place", "left")
                   .select("place", "conv_id", "keys", "words", "seen", is_leaf.alias("is_leaf")).sort("place"), "conversation-trie")


def prefix_trie(turns: DataFrame, conv_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                text_col: str = "text", shard_convs: int = 2048) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` are taken in the order of ``order_col``; a row where it is null stands for a conversation
    that may have no turns. Null roles and texts count as empty; equal turns have equal role and text.
    Columns: ``path`` and ``parent`` (digests of the beginning and of the one a turn shorter), ``depth``,
    ``conv_id`` (smallest conversation that begins so), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (ends of the tree below), ``saved_tokens`` (words below that conversations repeat, which
    a cache would save; the node's own turn included) and ``ends`` (ids of conversations that end here,
    ascending). A conversation must fit in a task with 16 bytes a turn. No turns give no rows.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.list_(pa.int64())]
        for batch in batches:
            for start in range(0, batch.num_rows, shard_convs):
                found = shard_nodes(batch.slice(start, shard_convs).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], _COLUMNS)

    parts = _in_order(turns, conv_col, order_col, role_col, text_col).drop("place").mapInArrow(nodes, _NODE)
    whole = written(parts.groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends")), "conversation-trie")
    parents = whole.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left")
