"""The trie of conversation prefixes against one built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starlens.llm import prefix_trie


def _plain(rows: list[tuple]) -> list[tuple]:
    talks = defaultdict(list)
    for conv, place, role, text in rows:
        talks[conv] += [(place, role or "", text or "")] if place is not None else []
    nodes = defaultdict(list)
    for conv, turns in talks.items():
        turns = [t[1:] for t in sorted(turns)]
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append((conv, depth == len(turns)))
    below = lambda top: [n for n in nodes if n[:len(top)] == top]
    out = []
    for node, members in nodes.items():
        own = below(node)
        leaves = [n for n in own if not any(len(m) == len(n) + 1 for m in below(n))]
        ends = ",".join(map(str, sorted(c for c, e in members if e)))
        out.append((min(c for c, _ in members), len(node), min(c for c, _ in nodes[node[:-1]]) if node else None, len(members),
                    sum(len(n) == len(node) + 1 for n in own), len(leaves), sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in own if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows() -> list[tuple]:
    pick, rows = random.Random(2), []
    for conv in range(90):
        common = conv % 3 == 0  # a third of them are the same long conversation
        for place in range(9 if common else pick.randrange(7)):
            rows.append((conv, place, "user" if place % 2 else None, "again and again" if common else pick.choice(["", "é日", "yes", None])))
        rows.append((conv, None, None, None))
    return rows + [(200, 3, "a", "same place"), (200, 3, "a", "same place"), (200, 3, "b", ""), (-5, 1, "user:", "x")]


@pytest.mark.parametrize("container", [1000, 3])
def test_nodes_equal_those_built_turn_by_turn(spark, monkeypatch, container):
    monkeypatch.setattr(prefix_trie, "CONTAINER", container)
    monkeypatch.setattr(prefix_trie, "PIECE_BYTES", 20)
    turns = spark.createDataFrame([(*r, "x") for r in _rows()], "conv_id long, place int, role string, text string, head string")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(turns).collect()), key=str)
    assert got == _plain(_rows())


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, place int, role string, text string")).count() == 0
