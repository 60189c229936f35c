"""Near-duplicate groups against comparing all pairs."""

import random

import numpy as np
import pytest

from wellspring.llm import near_duplicates as module
from wellspring.llm.near_duplicates import _likely_rows, drop_near_duplicates, estimate, min_hashes, near_duplicates, odd_sketches

from .conftest import odd_rows, prose


def compared(rows, width):
    def shingle_set(text):
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and group[i] != group[j] and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    return sorted(((r[0], len(s), c, r[0] == c) for r, s, c in zip(rows, sets, ids)), key=str)


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("width,block", [(2, 1 << 24), (2, 20_000), (5, 1 << 24)])
def test_matches_all_pairs(table, monkeypatch, width, block):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    rng, rows = random.Random(3), odd_rows()
    for family in range(12):
        text = prose(200 + family, 150)
        for copy in range(14):
            rows.append((1000 + len(rows), text))
            text = edited(text if family % 3 else prose(200 + family, 150), rng.randint(0, 18 if width == 2 else 7), rng)
    rng.shuffle(rows)
    got = [tuple(r) for r in near_duplicates(table(rows), width).collect()]
    assert sorted(got, key=str) == compared(rows, width)


def test_one_of_each_group_stays(table):
    text = prose(9, 100)
    docs = table([(1, text), (2, text + " more"), (3, prose(10, 100)), (None, None), (4, "")])
    assert [r.doc_id for r in drop_near_duplicates(docs).collect()].count(2) == 0
    assert drop_near_duplicates(docs).count() == 4
    assert drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(table([])).count() == 0


def test_repeated_and_missing_ids(table):
    a, b, c, d = (prose(seed, 100) for seed in (20, 21, 22, 23))
    rows = [(1, a), (5, a + " more"), (5, b), (7, c), (7, c), (None, d), (None, d), (None, d + " more"), (None, c + " more"), (8, ""), (8, "")]
    kept = [(r.doc_id, r.text[:100]) for r in drop_near_duplicates(table(rows).repartition(3)).collect()]
    assert sorted(kept, key=str) == sorted([(1, a[:100]), (5, b[:100]), (7, c[:100]), (None, d[:100]), (8, ""), (8, "")], key=str)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for share in (0.7, 0.8, 0.95):
        errors = []
        for _ in range(60):
            both, own = int(1000 * share), (1000 - int(1000 * share)) // 2
            values = np.unique(rng.integers(0, 2 ** 63, 1000, np.uint64))
            x, y = values[:both + own], np.concatenate((values[:both], values[both + own:]))
            sketch = odd_sketches(min_hashes([x, y]))
            differing = np.unpackbits(sketch[0] ^ sketch[1]).sum()
            errors.append(estimate(differing) - share)
        assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2


def test_filter_before_the_exchange_keeps_wanted_rows(spark):
    rows = spark.range(4000).selectExpr("id", "xxhash64(id) AS row_key")
    kept = {r.id for r in _likely_rows(rows, rows.where("id % 10 = 0").select("row_key")).collect()}
    assert set(range(0, 4000, 10)) <= kept and len(kept) < 420
