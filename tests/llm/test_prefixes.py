"""The prefix tree against one built from every beginning. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from feedpulse.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def tree_of(conversations: dict) -> list[tuple]:
    members = defaultdict(list)
    for name in sorted(conversations):
        turns = tuple(conversations[name])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for prefix, names in members.items():
        for depth in range(len(prefix) + 1):
            saved[prefix[:depth]] += (len(names) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            leaves[prefix[:depth]] += not children[prefix]
    rows = []
    for prefix, names in members.items():
        ends = ",".join(str(n) for n in names if len(conversations[n]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        rows.append((names[0], len(prefix), parent, len(names), children[prefix], leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def nodes(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("at_once", [7, 500_000])
def test_nodes_equal_those_of_every_beginning(spark, monkeypatch, at_once):
    monkeypatch.setattr(prefixes, "TURNS_AT_ONCE", at_once)
    pick, talks = random.Random(2), {}
    for name in range(200):
        start = talks[pick.randrange(name)] if name and pick.random() < 0.7 else []
        talks[name] = start[: pick.randint(0, 6)] + [(pick.choice(["user", "assistant", ""]), pick.choice(["hi", "né", "", "a" * 30])) for _ in range(pick.randint(0, 4))]
    for name in range(200, 280):  # a large group of copies
        talks[name] = talks[7] or [("user", "hi")]
    talks[300] = [("user", str(i % 3)) for i in range(80)]
    talks[301] = talks[300][:50]
    rows = [(name, i, role or None, text or None, "d", "n") for name, talk in talks.items() for i, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    everyone = spark.createDataFrame([(name,) for name in talks], "conv_id long")
    assert nodes(prefixes.prefix_tree(df, everyone)) == tree_of(talks)


def test_odd_rows(spark):
    """A turn without a number comes first, repeated turns stay, and turns without an id belong together."""
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 1, "user", "a"), (None, 2, "user", "b")]
    found = nodes(prefixes.prefix_tree(spark.createDataFrame([(*r, "d", "n") for r in rows], SCHEMA)))
    a, b = ("user", "a"), ("user", "b")
    expected = tree_of({1: [a, b], 2: [a, a], 3: [a, b]})
    shown = hashlib.sha256(b"1").hexdigest()  # the third has no id to show
    assert found == sorted([(*r[:7], shown) if r[3] == 2 else r for r in expected], key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_tree(none).count() == 0
    assert [r[:6] for r in nodes(prefixes.prefix_tree(none, spark.createDataFrame([(5,), (3,)], "conv_id long")))] == [(3, 0, None, 2, 0, 1)]
