"""Build a prefix trie over conversation turns to measure how much work prefix sharing would save.

Conversations are range-partitioned into *shards* by id rather than by content, so common prefixes and duplicates do not
cause skew. Each shard keeps a vertical index (Zaki, 2001) that maps each position and turn to the bitset of matching
conversations. A depth-first traversal intersects a node's bitset with these postings to get its children, counts their
members, and lists the conversations that end at the node.

A node is keyed by a 128-bit digest of its turns, and per-shard counts are aggregated on that key. It is *owned* by the
shard of its smallest member, which also contains all its ancestors. Each shard can therefore roll up the nodes it owns
into their ancestors, and one more aggregation gives every subtree total at any trie depth. Texts are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skypass.llm.corpus import text_or_empty
from skypass.operators.joins import salt_skewed_keys
from skypass.operators.partitioning import default_partitions, estimate_partitions
from skypass.sources.scratch import materialize

# A turn is (digest, text size in UTF-8 bytes); a conversation is (id, turns).
_Turn = tuple[bytes, int]
_Conversation = tuple[int, list[_Turn]]

# Nodes are numbered within their shard, parents before children.
_SHARD_NODE_SCHEMA = (
    "shard bigint, number int, parent int, node binary, depth bigint, last_turn binary, n_bytes bigint, "
    "first_member bigint, n_members bigint, ends array<bigint>"
)
_TOTAL_COLS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PARTIAL_TOTALS_SCHEMA = (
    "node binary, conv_id bigint, depth bigint, parent_conv_id bigint, last_turn binary, "
    + ", ".join(f"{name} bigint" for name in _TOTAL_COLS)
)

_TURNS_PER_SHARD = 100_000
_SHARDS_PER_TILE = 1_000_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    ``nodes`` has the key ``node``, ``depth`` (0 for the root), ``conv_id`` (the smallest member), ``parent_conv_id``
    (null for the root), the digest of its ``last_turn``, ``n_convs``, ``n_children``, and two subtree totals that include
    the node itself: ``n_leaves`` and ``saved_bytes``, the UTF-8 bytes saved by storing each shared turn only once.

    ``endings`` lists the ``conv_ids`` that end at each ``node``, in ascending order. Long lists are split across
    several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def _role_or_empty() -> Column:
    return F.coalesce(F.col("role"), F.lit(""))


def _turn_digest() -> Column:
    serialized_turn = F.concat_ws(
        ":", F.octet_length(_role_or_empty()), _role_or_empty(), text_or_empty()
    )
    return F.substring(F.unhex(F.sha2(serialized_turn, 256)), 1, 16)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[list[_Conversation]]:
    """Split sorted (id, digest, size) rows into shards, keeping each conversation in one shard."""
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    shard, n_turns = [], 0
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        shard.append(
            (
                conv_id,
                turns := [
                    (digest, n_bytes) for _, digest, n_bytes in conv_rows if digest
                ],
            )
        )
        n_turns += len(turns)
        if len(shard) == shard_size or n_turns >= _TURNS_PER_SHARD:
            yield shard
            shard, n_turns = [], 0
    if shard:
        yield shard


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1


def _traverse_shard_trie(shard: list[_Conversation]) -> list[tuple]:
    """Return one shard's trie nodes in depth-first order. Bit k of a bitset represents the shard's conversation k."""
    ids, turns = zip(*shard, strict=True)
    postings = defaultdict(int)
    ending_at = defaultdict(int)
    for k, conv_turns in enumerate(turns):
        ending_at[len(conv_turns)] |= 1 << k
        for position_and_turn in enumerate(conv_turns):
            postings[position_and_turn] |= 1 << k

    nodes = []
    stack = [(-1, b"", 0, (None, 0), (1 << len(shard)) - 1)]
    while stack:
        parent, node, depth, last_turn, members = stack.pop()
        node_index, ended = len(nodes), members & ending_at[depth]
        membership = (
            ids[_lowest_set_bit(members)],
            members.bit_count(),
            [ids[k] for k in _iter_set_bits(ended)],
        )
        nodes.append((ids[0], node_index, parent, node, depth, *last_turn, *membership))
        remaining = members ^ ended
        while remaining:
            turn = turns[_lowest_set_bit(remaining)][depth]
            child_members = members & postings[depth, turn]
            stack.append(
                (
                    node_index,
                    xxhash.xxh3_128_digest(node + turn[0]),
                    depth + 1,
                    turn,
                    child_members,
                )
            )
            remaining ^= child_members
    return nodes


def _build_shard_nodes(turns: DataFrame, shard_size: int) -> DataFrame:
    schema = StructType.fromDDL(_SHARD_NODE_SCHEMA)
    node_type = to_arrow_type(schema)

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, shard_size):
            yield pa.RecordBatch.from_struct_array(
                pa.array(_traverse_shard_trie(shard), node_type)
            )

    n_partitions = max(
        estimate_partitions(turns, 1), default_partitions(turns.sparkSession)
    )
    sorted_turns = turns.repartitionByRange(
        n_partitions, "conv_id"
    ).sortWithinPartitions("conv_id", "turn", "digest")
    return materialize(
        sorted_turns.select("conv_id", "digest", "n_bytes").mapInArrow(
            traverse_shards, schema
        ),
        "shard-nodes",
    )


def _compute_partial_totals(shard: pa.Table) -> pa.Table:
    """Compute partial totals for every node in a shard, counting only the nodes that the shard owns."""
    shard = shard.sort_by("number")
    parents, conv_ids, first_members, n_convs, n_ended, n_bytes = (
        shard[name].to_numpy()
        for name in (
            "parent",
            "conv_id",
            "first_member",
            "n_convs",
            "n_ended",
            "n_bytes",
        )
    )
    is_owned = first_members == conv_ids
    is_root = parents < 0

    def sum_subtrees(values: np.ndarray) -> pa.Array:
        sums = (values * is_owned).astype(np.int64).tolist()
        for node_index, parent in zip(
            range(len(sums) - 1, 0, -1), parents[:0:-1].tolist(), strict=True
        ):
            sums[parent] += sums[node_index]
        return pa.array(sums, pa.int64())

    return pa.table(
        {
            **{name: shard[name] for name in ("node", "conv_id", "depth")},
            "parent_conv_id": pa.array(conv_ids[parents], mask=is_root),
            "last_turn": shard["last_turn"],
            "n_convs": n_convs * is_owned,
            "n_children": np.bincount(
                parents[is_owned & ~is_root], minlength=len(shard)
            ),
            "n_leaves": sum_subtrees(n_convs == n_ended),
            "saved_bytes": sum_subtrees((n_convs - 1) * n_bytes),
        }
    )


def build_prefix_trie(
    conversations: DataFrame, ids: DataFrame | None = None, shard_size: int = 2048
) -> PrefixTrie:
    """Build the trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, comparing turns by role and text.

    ``ids`` optionally lists conversations by ``conv_id``; those with no turns are members of the root only. The result
    is independent of the partitioning and of ``shard_size``, the maximum number of conversations per shard.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as repeated turns. A null
    role or text is treated as empty. Texts and conversations may have any length, but one task holds all of a
    conversation's digests. Rows with a null id are dropped and extra columns are ignored. Empty input produces no
    nodes, not even a root.
    """
    if shard_size < 1:
        raise ValueError("a shard must hold at least one conversation")
    conv_id = F.col("conv_id").cast("bigint")
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    turns = conversations.select(
        conv_id, "turn", _turn_digest().alias("digest"), n_bytes.alias("n_bytes")
    )
    if ids is not None:
        turns = turns.unionByName(
            ids.select(conv_id).distinct(), allowMissingColumns=True
        )
    shard_nodes = _build_shard_nodes(
        materialize(turns.where("conv_id IS NOT NULL"), "turn-digests"), shard_size
    )

    aggs = (
        "min(first_member) AS conv_id",
        "sum(n_members) AS n_convs",
        "sum(size(ends)) AS n_ended",
    )
    merged = materialize(
        shard_nodes.groupBy("node").agg(
            *map(F.expr, aggs), F.count("*").alias("count")
        ),
        "merged-nodes",
    )
    join_inputs = shard_nodes.drop("ends"), merged.drop("count")
    salted, replicated, join_key = salt_skewed_keys(
        *join_inputs,
        merged.select("node", "count"),
        by=["shard"],
        tile_rows=_SHARDS_PER_TILE,
    )
    partials = (
        salted.join(replicated.hint("merge"), join_key)
        .groupBy("shard")
        .applyInArrow(_compute_partial_totals, _PARTIAL_TOTALS_SCHEMA)
    )
    node_attrs = (
        F.first(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id")
    )
    nodes = partials.groupBy("node", "last_turn").agg(
        *node_attrs, *(F.sum(name).alias(name) for name in _TOTAL_COLS)
    )
    return PrefixTrie(
        nodes,
        shard_nodes.where("size(ends) > 0").selectExpr("node", "ends AS conv_ids"),
    )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root), storing each shared prefix once."""
    turn_cols = (
        _turn_digest().alias("last_turn"),
        _role_or_empty().alias("role"),
        text_or_empty().alias("text"),
    )
    join_key = ["conv_id", "last_turn"]
    return nodes.join(
        conversations.select("conv_id", *turn_cols)
        .dropDuplicates(join_key)
        .hint("merge"),
        join_key,
        "left",
    )
