"""The trie of conversations against one built turn by turn in plain Python."""

import hashlib
import random
import re

import pytest

from wellspring.llm.conversations import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, depth int, words string"


def plain(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows, totals = [], {}
    for path in sorted(nodes, key=len, reverse=True):
        children = [p for p in nodes if len(p) == len(path) + 1 and p[:-1] == path]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        totals[path] = (sum(totals[p][0] for p in children) or 1, sum(totals[p][1] for p in children) + (len(nodes[path]) - 1) * words)
        ends = ",".join(str(c) for c in sorted(nodes[path]) if len(conversations[c]) == len(path))
        rows.append((min(nodes[path]), len(path), min(nodes[path[:-1]]) if path else None, len(nodes[path]), len(children), *totals[path],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations, seed=0):
    rows = [(c, n * 3 - 4 if n else None, role, text, 5, "mine") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] or [], "conv_id long")
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids)
    assert trie.columns == COLUMNS
    return sorted(map(tuple, trie.collect()), key=str)


def made_up(seed, n):
    """Made-up chats from few different turns, so that many start alike."""
    rng = random.Random(seed)
    return {c * 1000 - 3000: [("user" if d % 2 == 0 else "assistant", rng.choice(["hi", "a b  c", "", "x\x1cy z"])) for d in range(rng.randrange(7))]
            for c in range(n)}


@pytest.mark.parametrize("conversations", [
    made_up(1, 120),
    {1: []},
    {5: [("user", "a b")], 7: [("user", "a b")], -2: [("user", "a b"), ("assistant", "c")], 9: []},
    {c: [("user", f"t {d}") for d in range(60 + (c == 3))] for c in range(6)} | {8: [("user", "t 0")]},
    {1: [("user", "w " * 40_000)], 2: [("user", "w " * 40_000), ("user", "w")]},
])
def test_matches_plain_trie(spark, conversations):
    assert found(spark, conversations) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0, ""), (1, None, None, None, 0, ""), (2, 4, "", "", 0, ""), (2, 4, "", "", 0, ""), (None, 1, "user", "x", 0, "")]
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in trie) == [(0, 2), (1, 2), (2, 2)]
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
