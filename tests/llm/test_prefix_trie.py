"""The conversation trie against a plain dictionary of prefixes, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from radiuslens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node int, shard int, depth int"


def plain_trie(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv, len(path) == d))
    expected = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c, is_end in sorted(convs) if is_end)
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        expected.append((
            min(c for c, _ in convs), len(path), min(c for c, _ in members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(expected, key=str)


def made_up_rows(seed, n=60):
    random.seed(seed)
    rows = []
    for conv in random.sample(range(1000), n):
        talk = [(random.choice(["user", None, ""]), random.choice(["a", "bé", "", None, "ccc"])) for _ in range(random.choice([0, 1, 2, 3, 5, 9]))]
        if conv % 3 == 0:
            talk = [("user", "hello"), ("assistant", "hi")] * 3 + talk[:1]
        rows += [(conv, i or None, role, text) for i, (role, text) in enumerate(talk)]
    # Repeated rows, turns with equal numbers, a long conversation and rows without an id.
    rows += rows[:5] + [(7000, 1, "b", "x"), (7000, 1, "a", "y"), (None, 1, "a", "y")]
    return rows + [(c, i, "user", "z" * (i % 3)) for c in (8000, 8001) for i in range(70 + c % 2)]


def found(spark, rows, shard_turns):
    table = spark.createDataFrame([(*r, 1, 1, 1) for r in rows], TURNS)
    paths = prefix_trie.turn_paths(table, "conv_id", "turn", "role", "text")
    return sorted(map(tuple, prefix_trie.prefix_nodes(paths, shard_turns).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [10**6, 40, 9])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    rows = made_up_rows(shard_turns)
    assert found(spark, rows, shard_turns) == plain_trie(rows)


def test_equal_conversations_fill_many_shards(spark):
    rows = [(c, t, "user", "same" * t) for c in range(200) for t in range(3)] + [(500, 0, "user", "")]
    assert found(spark, rows, 50) == plain_trie(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    paths = spark.createDataFrame([(3, [], []), (1, [], [])], "conv_id long, path array<binary>, chars array<int>")
    ends = hashlib.sha256(b"1,3").hexdigest()
    assert [tuple(r) for r in prefix_trie.prefix_nodes(paths).collect()] == [(1, 0, None, 2, 0, 1, 0, ends)]
    assert prefix_trie.prefix_nodes(paths.limit(0)).collect() == []
