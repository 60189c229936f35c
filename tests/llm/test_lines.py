"""Repeated lines against a plain count over all documents."""

import hashlib
import random
from collections import Counter

import pytest

from wellspring.llm.lines import documents_without_common_lines, drop_repeated_lines
from wellspring.llm.tables import load

from .conftest import odd_rows, prose

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows, min_docs, min_chars=1, keep_first=False):
    docs = [(i, (t or "").split("\n")) for i, t in rows]
    held = Counter(k for _, lines in docs for k in {key(line) for line in lines} if len(k) >= min_chars)
    order = sorted(range(len(docs)), key=lambda at: (docs[at][0] is None, docs[at][0] or 0))
    first, out = {}, [None] * len(docs)
    for at in order:
        kept = []
        for line in docs[at][1]:
            k = key(line)
            if held[k] < min_docs or keep_first and k not in first:
                kept.append(line)
            if held[k] >= min_docs:
                first.setdefault(k, at)
        out[at] = (docs[at][0], len(docs[at][1]), len(docs[at][1]) - len(kept), "\n".join(kept))
    return sorted(out, key=str)


def made_up(n, seed):
    """Documents of own and shared lines, some of them with other case or white space around."""
    rng = random.Random(seed)
    shared = ["Home | About", "ÉCOLE des mines", "terms apply", "x", "", prose(7, 50)] + [f"rare {i}" for i in range(60)]
    return [(i, "\n".join(rng.choice(["", " ", "\t"]) + (line.upper() if line.isascii() and rng.random() < 0.3 else line)
                          for line in rng.sample(shared, 6) + [prose(100 + i, 5)] + ["terms apply"] * rng.randrange(3)))
            for i in range(n)]


@pytest.mark.parametrize("shared_lines", [0, 1000])
@pytest.mark.parametrize("min_docs,min_chars,keep_first", [(10, 1, False), (2, 1, True), (3, 2, True), (2, 0, False)])
def test_matches_plain_count(table, shared_lines, min_docs, min_chars, keep_first):
    rows = made_up(150, 5) + [(1000, None), (1001, ""), (1002, "a\x1cb\r\n\r\nterms apply\r"), (1003, "w " * 50_000), (1004, "w " * 50_000)]
    got = drop_repeated_lines(table(rows).repartition(5), min_docs, min_chars, keep_first, shared_lines)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, min_docs, min_chars, keep_first)


@pytest.mark.parametrize("shared_lines", [0, 1000])
def test_odd_rows(table, shared_lines):
    got = drop_repeated_lines(table(odd_rows()), 2, keep_first=False, shared_lines=shared_lines)
    assert sorted(map(tuple, got.collect()), key=str) == plain(odd_rows(), 2)
    assert drop_repeated_lines(table([])).count() == 0


def test_stored_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in load(spark, small_dir, "documents").select("doc_id", "text").collect()]
    want = sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(rows, 10))
    assert sorted(map(tuple, documents_without_common_lines(spark, small_dir).collect())) == want
