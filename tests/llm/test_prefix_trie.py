"""The trie of conversation prefixes against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from basketworks.llm.prefix_trie import prefix_trie, with_end_digests
from tests.llm.samples import table


def plain_trie(rows, silent=()):
    """``conv_id, depth, parent, conversations, children, leaves, saved characters, digest of ends`` per node."""
    talks = defaultdict(list, {i: [] for i in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
        ends[path].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(c), len(p), min(members[p[:-1]]) if p else -1, len(c), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, c in members.items())


def found_trie(turns, conversations=None, **settings):
    nodes = with_end_digests(*prefix_trie(turns, conversations, **settings))
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ends_sha256) for r in nodes.collect())


def made_up_turns():
    """Made-up chat turns: shared openings, equal conversations, repeated rows, NULLs and one long conversation."""
    draw = random.Random(11)
    rows = [(conv, turn, "user" if turn % 2 == 0 else "bot", draw.choice("ab") * (turn + 1))
            for conv in range(60) for turn in range(draw.randrange(1, 6))]
    rows += [(conv, turn, "user", "same") for conv in range(100, 130) for turn in range(3)]
    rows += [(200, None, None, None), (200, 1, "user", "ü😀"), (201, None, "", ""), (201, 1, "user", "ü😀"), (201, 1, "user", "ü😀"),
             (None, 1, "user", "lost"), (202, 5, "use", "ra"), (203, 5, "user", "a")]
    return rows + [(300, turn, "user", f"turn {turn}") for turn in range(120)]


@pytest.mark.parametrize("counters", [1024, 2 ** 20])
def test_trie_of_made_up_turns(spark, counters):
    rows = made_up_turns()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, node string")
    silent = spark.createDataFrame([(5,), (400,), (401,), (None,)], "conv_id long")
    assert found_trie(frame, silent, max_counters=counters) == plain_trie(rows, [400, 401])


def test_trie_of_a_table(spark):
    turns = table(spark, "odd", "conversations")
    assert found_trie(turns) == plain_trie([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])


def test_trie_without_turns(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert found_trie(nothing) == []
    assert found_trie(nothing, spark.createDataFrame([(7,)], "conv_id long")) == plain_trie([], [7])
