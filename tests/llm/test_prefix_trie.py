"""Tests comparing the sharded prefix trie with an in-memory reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from skypass.llm import prefix_trie
from skypass.llm.prefix_trie import build_prefix_trie, with_last_turns
from tests.llm.corpora import make_corpus_df, with_ignored_rows

NODE_STAT_COLS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
)


def reference_trie(conversations):
    """Map each node's statistics to the IDs of the conversations that end at that node.

    `conversations` maps each conversation ID to a list of (role, text) turns.
    """
    ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_node):
        children[node[:-1]].add(node)

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return {
        (
            ids[0],
            len(node),
            ids_by_node[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(ids_by_node[descendant]) - 1) * len(descendant[-1][1].encode())
                for descendant in get_subtree(node)
                if descendant
            ),
        ): [conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)]
        for node, ids in ids_by_node.items()
    }


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, 2 * k, *turn)
        for conv_id, turns in conversations.items()
        for k, turn in enumerate(turns)
    ]
    return make_corpus_df(
        spark, random.Random(0).sample(rows, len(rows)), "conversations"
    )


def collect_node_stats_and_ends(trie):
    ending_ids_by_node = defaultdict(list)
    for node, ids in sorted(trie.endings.collect()):
        ending_ids_by_node[bytes(node)] += ids
    nodes = trie.nodes.select("node", *NODE_STAT_COLS).collect()
    ending_ids_by_stats = {
        tuple(stats): ending_ids_by_node[bytes(node)] for node, *stats in nodes
    }
    assert len(ending_ids_by_stats) == len(nodes)
    return ending_ids_by_stats


@pytest.mark.parametrize("shard_size", [1, 7, 2048])
def test_matches_reference_trie_for_any_shard_size(
    unfriendly_session, monkeypatch, shard_size
):
    monkeypatch.setattr(prefix_trie, "_SHARDS_PER_TILE", 5)
    rng, spark = random.Random(3), unfriendly_session
    turns = [
        ("user", "hi"),
        ("use", "rhi"),
        ("assistant", "hi"),
        ("user", "größer 😀"),
        ("", ""),
    ]
    ids = {
        rng.choice([rng.randrange(-50, 500), rng.randrange(1 << 62)])
        for _ in range(500)
    }
    conversations = {
        k: turns[:3] if k % 3 == 0 else rng.choices(turns, [9, 1, 3, 3, 1], k=k % 7)
        for k in ids
    }
    conv_ids_df = spark.createDataFrame([(k,) for k in [*ids, None]], "conv_id bigint")
    trie = build_prefix_trie(
        make_conversations_df(spark, conversations), conv_ids_df, shard_size
    )
    assert collect_node_stats_and_ends(trie) == reference_trie(conversations)
    assert trie.endings.where(f"size(conv_ids) > {shard_size}").isEmpty()


def test_handles_null_and_tied_turns_duplicate_rows_and_extra_columns(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "a")]
    rows += [(2, 9, "user", "a"), (2, 9, "user", "b"), (2, -1, "", "")]
    conversations_df = with_ignored_rows(make_corpus_df(spark, rows, "conversations"))
    nodes = (
        with_last_turns(build_prefix_trie(conversations_df).nodes, conversations_df)
        .orderBy("depth")
        .collect()
    )
    assert [(row.conv_id, row.n_convs, row.n_leaves) for row in nodes] == [
        (1, 2, 1)
    ] * 7
    assert [row.text for row in nodes] in (
        [None, "", "", *"aabb"],
        [None, "", "", *"bbaa"],
    )
    assert nodes[0].saved_bytes == 4


def test_handles_very_long_conversations_and_texts(spark):
    turns = [("user", "é" * 1_000_000), *(("user", "ok") for _ in range(20_000))]
    nodes_df = build_prefix_trie(
        make_conversations_df(
            spark, {4: turns, 6: [*turns, ("user", "more")], 5: turns[:2]}
        )
    ).nodes
    assert nodes_df.count() == 20_003
    assert nodes_df.where("depth = 0").select(*NODE_STAT_COLS).first() == (
        4,
        0,
        None,
        3,
        1,
        1,
        2 * 2_000_000 + 2 * 20_001,
    )
    assert nodes_df.where("depth = 20002").select(*NODE_STAT_COLS).first() == (
        6,
        20_002,
        4,
        1,
        0,
        1,
        0,
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        collect_node_stats_and_ends(build_prefix_trie(make_conversations_df(spark, {})))
        == {}
    )
