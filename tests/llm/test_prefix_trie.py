"""The prefix tree against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from glossator.llm.prefix_trie import prefix_trie

_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(rows, ids):
    """Rows of ``prefix_trie`` for turns ``(conv_id, turn, role, text)``."""
    turns = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        parts = [below[k] for k in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below[n],
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if paths[c] == n))).encode()).hexdigest())
                  for n, m in members.items())


def _same(spark, rows, ids=()):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string").repartition(3)
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = sorted(tuple(r[c] for c in _COLUMNS) for r in prefix_trie(turns, known).collect())
    assert got == plain_trie(rows, ids)


@pytest.mark.parametrize("page", [4096, 3])
def test_equals_a_tree_built_turn_by_turn(spark, monkeypatch, page):
    monkeypatch.setattr("glossator.llm.prefix_trie._PAGE", page)
    monkeypatch.setattr("glossator.llm.prefix_trie._ENDS_PER_CHUNK", 7)
    draw = random.Random(11)  # made-up turns from a small vocabulary, so that openings repeat
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", draw.choice(["a", "bb", "ccc"])) for c in range(150) for t in range(draw.randint(1, 11))]
    rows += [(c, t, "user", "the same") for c in range(1000, 1100) for t in range(9)]
    rows += [(2000, None, "user", "late"), (2000, 0, None, None), (2000, 0, None, None), (2001, 0, "", ""), (None, 0, "user", "x"),
             (-5, 0, "user", "a"), (2002, 3, "user", "y" * 100_000), (2002, 3, "system", "y")]
    _same(spark, rows, ids=(3, 4000, 4001))


def test_empty_and_single(spark):
    _same(spark, [])
    _same(spark, [(7, 0, "user", "hello")])
    _same(spark, [], ids=(5, 6))
