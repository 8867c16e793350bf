"""Prefix trie tests. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.prefix_trie import build_prefix_trie
from ledgerloom.llm.queries import compute_prefix_trie_digests
from tests.llm import corpora


def brute_force_prefix_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (len(conv_ids) - 1) * len(
                node[-1][1] if node else ""
            )

    def build_row(node, conv_ids):
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        metrics = (
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
        )
        return conv_ids[0], len(node), parent_id, *metrics, corpora.sha256(ending_ids)

    return corpora.to_sorted_tuples(
        build_row(*entry) for entry in ids_by_prefix.items()
    )


def make_conversation_turns(spark, conversations):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return corpora.conversations(spark, random.Random(0).sample(rows, len(rows)))


@pytest.mark.parametrize("shard_turns", [250_000, 100, 12])
def test_matches_brute_force_for_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "é🙂?"), ("use", "rhi")]
    conversations = {
        n: rng.choices(messages, [6, 2, 1, 1], k=rng.randint(0, 5))
        for n in range(-20, 100)
    }
    conversations |= dict.fromkeys(range(100, 160), messages[:2])
    conversations |= {2**62: messages[:1] * 40, 200: messages[:1] * 38 + messages}
    conv_ids_df = corpora.conversations(
        spark, [(conv_id, None, None, None) for conv_id in conversations]
    )
    trie = build_prefix_trie(
        make_conversation_turns(spark, conversations),
        conv_ids_df,
        shard_turns=shard_turns,
    )

    ending_ids = defaultdict(list)
    for row in sorted(trie.endings.collect(), key=lambda row: row.ending_ids):
        ending_ids[row.conv_id, row.depth] += map(str, row.ending_ids)
    nodes = trie.nodes.drop("tokens").collect()
    actual = [
        (*row, corpora.sha256(",".join(ending_ids[row.conv_id, row.depth])))
        for row in nodes
    ]
    assert corpora.to_sorted_tuples(actual) == brute_force_prefix_trie(conversations)


def test_duplicate_conversations_are_sharded_and_hashed_in_order(spark):
    conversations = dict.fromkeys(range(3000), [("user", "hi"), ("assistant", "hello")])
    ending_rows = build_prefix_trie(
        make_conversation_turns(spark, conversations), shard_turns=900
    ).endings.collect()
    assert max(len(row.ending_ids) for row in ending_rows) < 600
    actual = compute_prefix_trie_digests(
        make_conversation_turns(spark, conversations)
    ).collect()
    assert corpora.to_sorted_tuples(actual) == brute_force_prefix_trie(conversations)


def test_handles_edge_case_rows(spark):
    long_text = corpora.generate_text(1, 200_000)
    rows = [
        *[
            (1, None, None, None),
            (1, -3, "user", long_text),
            (1, -3, "user", long_text),
        ],
        *[(2, 0, "", ""), (2, 1, "user", long_text), (2, 2, "user", f"{long_text}!")],
        *[
            (3, 0, "a", "tie"),
            (3, 0, "b", "tie"),
            (4, 7, "b", "tie"),
            (4, 7, "a", "tie"),
        ],
        (None, 0, "user", "lost"),
    ]
    turns = corpora.with_conflicting_columns(
        corpora.conversations(spark, rows), "depth", "path", "tokens"
    )
    result_df = compute_prefix_trie_digests(turns).select(
        "conv_id", "depth", "n_convs", "saved_tokens"
    )
    size = len(long_text)
    assert sorted(result_df.collect()) == [
        *[
            (1, 0, 4, size + 6),
            (1, 1, 2, size),
            (1, 2, 2, size),
            (1, 3, 1, 0),
            (2, 3, 1, 0),
        ],
        *[(3, 1, 2, 6), (3, 2, 2, 3)],
    ]


def test_supports_custom_token_counts(spark):
    turns = make_conversation_turns(spark, dict.fromkeys(range(3), [("user", "hi")]))
    nodes = build_prefix_trie(turns, tokens=F.lit(50)).nodes
    assert sorted(nodes.select("tokens", "saved_tokens").collect()) == [
        (0, 100),
        (50, 100),
    ]


def test_empty_table(spark):
    assert compute_prefix_trie_digests(corpora.conversations(spark, [])).collect() == []
