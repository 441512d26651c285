"""The prefix tree of conversations against a plain one, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random

from cadenza.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, name string, block long"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, each from a direct look at every conversation that starts with it."""
    members: dict[tuple, list[int]] = {}
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n] for n in members}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * (len(n[-1][1]) if n else 0) + sum(saved[m] for m in children[n])
    return {
        (
            min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n, m in members.items()
    }


def test_tree_equals_plain_tree(spark):
    rng = random.Random(3)
    long = [("user" if i % 2 else "bot", f"line {i} é") for i in range(200)]
    conversations = {
        5: [("", ""), ("user", "x" * 200_000)],
        9: [("", ""), ("user", "x" * 200_000)],
        20: long, 21: long[:130] + [("user", "elsewhere")], 22: long[:64], 23: long[:65], -7: long[:64] + [("bot", "")],
        5000: [],
        **{i: [("user", rng.choice("ab")) for _ in range(rng.randint(1, 5))] for i in range(100, 160)},
        **{i: [("user", "same"), ("bot", "again")] for i in range(4000, 4300)},
    }
    rows = [(c, i, r or None, t or None, "clash", 1) for c, said in conversations.items() for i, (r, t) in enumerate(said)]
    # a missing number comes first, and repeated numbers follow role and text
    rows += [(30, None, "user", "first", "", 0), (30, 7, "bot", "b", "", 0), (30, 7, "bot", "a", "", 0), (30, 7, "bot", "a", "", 0), (30, 10**9, "bot", "end", "", 0)]
    conversations[30] = [("user", "first"), ("bot", "a"), ("bot", "a"), ("bot", "b"), ("bot", "end")]
    rows.append((None, 0, "user", "nobody's", "", 0))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefix_tree(turns, spark.createDataFrame([(5000,), (20,), (None,)], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_tree(conversations)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
