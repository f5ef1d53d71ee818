"""Tests for the prefix trie against brute-force prefix enumeration. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from stallwise.llm import prefix_trie as tries
from stallwise.llm.prefix_trie import build_conversation_paths, build_prefix_trie
from tests.comparing import assert_rows
from tests.llm.corpora import table

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_prefix_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    leaves = set(ids_by_prefix) - set(parents)

    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(node)
        )
        rows.append(
            (
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                parents.count(node),
                sum(other in leaves for other in subtree),
                sum(
                    (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                    for other in subtree
                    if other
                ),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


def make_conversation_paths(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return build_conversation_paths(table(spark, rows, SCHEMA))


@pytest.mark.parametrize("turns_per_shard", [1, 23, 10**6])
def test_trie_is_independent_of_shard_boundaries(spark, as_if_large, turns_per_shard):
    rng = random.Random(turns_per_shard)
    messages = [("user", "yes"), ("user", "no 😐"), ("use", "ryes")]
    hot_conv = rng.choices(messages, k=3)
    long_conv = rng.choices(messages, k=150)
    conversations = [rng.choices(messages, k=rng.randint(1, 6)) for _ in range(200)]
    conversations += [
        *[hot_conv] * 100,
        long_conv,
        long_conv,
        long_conv[:140],
        [*long_conv[:99], ("tool", "")],
    ]
    turns_by_id = dict(
        zip(rng.sample(range(-500, 20_000), len(conversations)), conversations)
    )
    assert_rows(
        build_prefix_trie(make_conversation_paths(spark, turns_by_id), turns_per_shard),
        brute_force_prefix_trie(turns_by_id),
    )


def test_duplicate_conversations_are_spread_across_shards(spark):
    conversations = dict.fromkeys(range(600), [("system", "Be brief."), ("user", "Hi")])
    paths = make_conversation_paths(spark, conversations)
    assert_rows(
        tries._range_partition_paths(paths, 90).groupBy("shard").count(),
        [(n, 30) for n in range(20)],
    )
    assert_rows(build_prefix_trie(paths, 90), brute_force_prefix_trie(conversations))


def test_handles_edge_case_turns_and_empty_conversations(spark):
    long_text = "é" * 500_000
    rows = [
        *[(1, 5, "b", "x"), (1, 5, "a", "z"), (1, 5, "a", "y"), (1, None, None, None)],
        *[
            (2, -9, "", ""),
            (2, 0, "a", "y"),
            (2, 0, "a", "y"),
            (None, 0, "a", "nobody's"),
        ],
        *[
            (3, 0, "a", long_text + "x"),
            (4, 0, "a", long_text + "y"),
            (5, None, "a", long_text + "y"),
        ],
        *[(6, None, "a", "y"), (6, None, None, ""), (7, 0, "a", "emptied below")],
    ]
    conversations = {
        1: [("", ""), ("a", "y"), ("a", "z"), ("b", "x")],
        2: [("", ""), ("a", "y"), ("a", "y")],
        3: [("a", long_text + "x")],
        4: [("a", long_text + "y")],
        5: [("a", long_text + "y")],
        6: [("", ""), ("a", "y")],
        7: [],
    }
    paths = build_conversation_paths(table(spark, rows, SCHEMA))
    paths = paths.selectExpr("conv_id", "filter(path, step -> conv_id != 7) AS path")
    assert_rows(
        build_prefix_trie(paths, turns_per_shard=1),
        brute_force_prefix_trie(conversations),
    )


def test_handles_empty_input(spark):
    assert_rows(build_prefix_trie(make_conversation_paths(spark, {})), [])
