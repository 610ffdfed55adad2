"""The trie of conversation beginnings against one built turn by turn in plain Python. All
chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from riskframe.llm import prefix_trie
from riskframe.llm.parentheses import Parentheses

TURNS = "conv_id long, turn long, role string, text string, node string"


def brute_force(turns, more=()):
    talks = defaultdict(list)
    for c in more:
        talks[c] = []
    for c, turn, role, text, _ in turns:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    found = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = [str(c) for c in convs if paths[c] == node]
        found.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
            hashlib.sha256(",".join(ends).encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def trie_rows(spark, turns, more=()):
    others = spark.createDataFrame([(c,) for c in more], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), others).drop("node")
    return sorted((tuple(r) for r in got.collect()), key=str)


def some_talks(seed, talks, longest):
    """Conversations that share beginnings; an extra column has the name of a result column."""
    draw = random.Random(seed)
    return [
        (c, t, draw.choice(["user", "user", "bot"]), draw.choice(["hello there", "yes", "yes please do"]), "extra")
        for c in range(talks) for t in range(draw.randint(0, longest))
    ]


def test_shared_beginnings(spark):
    turns = some_talks(1, 120, 6)
    assert trie_rows(spark, turns) == brute_force(turns)


def test_paths_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_LEAVES", 3)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE_BITS", 1)
    turns = some_talks(2, 150, 5)
    assert trie_rows(spark, turns) == brute_force(turns)


def test_one_very_long_conversation_and_its_copies(spark):
    long = [(c, t, "user", f"turn {t % 7}", None) for c in (4, 9, 11) for t in range(400)]
    turns = long + [(9, 400, "bot", "the end", None)] + some_talks(3, 4, 3)
    assert trie_rows(spark, turns) == brute_force(turns)


def test_nulls_repeats_and_conversations_without_turns(spark):
    turns = [
        (1, None, "user", "b", None), (1, 0, None, None, None), (1, 0, "", "", None), (1, 0, "user", "a", None),
        (2, None, "user", "b", None), (2, 0, "", None, None), (None, 0, "user", "left out", None),
        (3, 5, "user", "b", None), (3, 5, "user", "b", None), (-4, 1, "user", "b " * 50_000, None),
    ]
    assert trie_rows(spark, turns, [3, 70, 80]) == brute_force(turns, [3, 70, 80])


def test_single_and_no_conversation(spark):
    turns = [(7, 0, "user", "a b", None), (7, 1, "bot", "c", None)]
    assert trie_rows(spark, turns) == brute_force(turns)
    assert trie_rows(spark, []) == []


@pytest.mark.parametrize("pairs", [1, 40, 5000])
def test_closing_parentheses(pairs):
    draw, marks, open_now = random.Random(pairs), [], 0
    left = pairs
    while left or open_now:
        if left and (not open_now or draw.random() < 0.7):
            marks.append(True)
            left, open_now = left - 1, open_now + 1
        else:
            marks.append(False)
            open_now -= 1
    stack, want = [], {}
    for i, opens in enumerate(marks):
        if opens:
            stack.append(i)
        else:
            want[stack.pop()] = i
    opened = np.flatnonzero(marks)
    assert Parentheses(np.array(marks)).find_close(opened).tolist() == [want[i] for i in opened.tolist()]
