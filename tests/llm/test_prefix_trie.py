"""The trie against one built turn by turn in plain Python; all turns are made up."""

import hashlib
import random

import pytest

from martcube.llm.prefix_trie import describe_trie


def by_hand(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = {}
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in held if len(conversations[c]) == len(node))
        rows[min(held), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(held),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return rows


def check(spark, conversations, extra=()):
    turns = [(c, i, role, text, "x") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    df = spark.createDataFrame([*turns, *extra], "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in describe_trie(df.repartition(5), ids).collect()}
    assert found == by_hand(conversations)


def test_random_conversations_that_branch_inside_and_between_blocks(spark):
    rng = random.Random(6)
    conversations = {}
    for c in range(1, 90):
        start = conversations[rng.choice(list(conversations))] if conversations and rng.random() < 0.8 else []
        kept = start[: rng.randint(0, len(start))]
        conversations[c] = kept + [(rng.choice("ua"), "hi" * rng.randint(0, 2)) for _ in range(rng.randint(0, 6))]
    check(spark, conversations)


def test_copies_long_and_empty_conversations(spark):
    long = [("u", f"turn {i}") for i in range(40)]
    conversations = {c: long for c in range(10, 30)} | {5: long[:8], 6: long[:9] + [("a", "else")], 7: [], 40: [("", "")]}
    check(spark, conversations, extra=[(None, 1, "u", "nobody's", "x")])


def test_order_of_nulls_and_ties(spark):
    rows = [(1, None, "u", "first"), (1, 0, "b", "third"), (1, 0, "a", "second"), (2, 3, "u", "first"), (2, 9, "a", "second")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.depth): r.n_convs for r in describe_trie(df).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1}
    assert describe_trie(df.limit(0)).count() == 0
