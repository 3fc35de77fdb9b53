import hashlib

import numpy as np
import pytest

from periodlake.llm import prefixes


def plain(conversations):
    """Nodes by looking at every opening of every conversation (id -> list of (role, text))."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(n != () and n[:-1] == node for n in members), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations):
    return [(conv, n, role, text) for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("limit", [1 << 15, 40, 3])
def test_nodes_equal_plain_ones(spark, monkeypatch, limit):
    """Made-up conversations with common openings and copies, in containers that burst or don't."""
    monkeypatch.setattr(prefixes, "CONTAINER_TURNS", limit)
    rng = np.random.default_rng(5)
    start = [("user", "é" * 3), ("assistant", "😀"), ("user", "")]
    made = {}
    for conv in range(120):
        own = [(["user", "assistant"][n % 2], "abcdef"[: rng.integers(1, 4)]) for n in range(rng.integers(0, 6))]
        made[conv] = (start if conv % 2 else []) + own
    made |= {1000 + i: start + [("user", "copy")] for i in range(15)} | {-5: start[:2]}
    frame = spark.createDataFrame(rows_of(made), SCHEMA).repartition(7)
    silent = spark.createDataFrame([(c,) for c, turns in made.items() if not turns], "conv_id long")
    assert sorted(map(tuple, prefixes.conversation_trie(frame, silent).collect()), key=str) == plain(made)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 1, "user", None), (2, 5, "", ""), (None, 1, "user", "x"), (2, 6, "user", ""), (2, 6, "user", "")]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as path", "1 as head", "2 as depth")
    got = sorted(map(tuple, prefixes.conversation_trie(frame).collect()), key=str)
    assert got == plain({1: [("", ""), ("user", ""), ("user", "b")], 2: [("", ""), ("user", ""), ("user", "")]})
    assert prefixes.conversation_trie(frame.limit(0)).count() == 0


def test_long_texts_and_many_turns(spark):
    made = {1: [("user", "x" * 2_000_000)], 2: [("user", "x" * 2_000_000), ("user", "y")], 3: [("user", "a")] * 3000, 4: [("user", "a")] * 2999}
    got = {(r["conv_id"], r["depth"]): r for r in prefixes.conversation_trie(spark.createDataFrame(rows_of(made), SCHEMA)).collect()}
    assert got[1, 1]["saved_tokens"] == 2_000_000 and got[3, 1]["saved_tokens"] == 2999 and len(got) == 3003
