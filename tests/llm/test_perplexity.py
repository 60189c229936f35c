"""Losses against counting in plain dictionaries."""

import math
from collections import Counter

import pytest

from wellspring.llm import perplexity
from wellspring.llm.perplexity import cross_entropy_difference

from .conftest import odd_rows, prose


def expected(rows, targets):
    texts = [(i, (t or "").encode().lower().split()) for i, t in rows]
    sizes = [sum(len((t or "").encode()) for i, t in rows if chosen(i)) / 7 for chosen in (targets.__contains__, lambda i: True)]
    out = []
    for at, (doc_id, words) in enumerate(texts):
        found = []
        for chosen, size in zip((targets.__contains__, lambda i: True), sizes):
            scale = sizes[0] / size
            others = [w for n, (i, w) in enumerate(texts) if chosen(i) and n != at]
            one, two = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
            loss = []
            for n, word in enumerate(words):
                share = (one[word] * scale + 1) / (sizes[0] + 1)
                if n:
                    pair = two[words[n - 1], word] * scale
                    share = (pair + 2 * share) / (max(one[words[n - 1]] * scale, pair) + 2)
                loss.append(-math.log(share))
            found.append(round(sum(loss) / len(loss), 6) if loss else None)
        out.append((doc_id, len(words), *found))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 3000])
def test_matches_counting(table, spark, monkeypatch, block_bytes):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", block_bytes)
    rows = [r for r in odd_rows() if len(r[1] or "") < 9000] + [(100 + i, prose(i, 30 + i, 60)) for i in range(30)]
    targets = {5, 6, *range(100, 110)}
    got = cross_entropy_difference(table(rows), spark.createDataFrame([(i,) for i in targets], "doc_id long")).collect()
    assert sorted(((r.doc_id, r.n_words, *(x if x is None else round(x, 6) for x in (r.target_loss, r.background_loss)))
                   for r in got), key=str) == expected(rows, targets)


def test_unseen_words_do_not_read_like_the_target(table, spark):
    noise = " ".join(f"zq{i}" for i in range(200))
    rows = [(i, prose(i, 100, 300 if i < 5 else 400)) for i in range(100)] + [(100, noise)]
    found = cross_entropy_difference(table(rows), spark.createDataFrame([(i,) for i in range(5)], "doc_id long"))
    assert found.where("doc_id = 100").first().difference == pytest.approx(0, abs=1e-9)


def test_empty_tables(table, spark):
    none = spark.createDataFrame([], "doc_id long")
    assert cross_entropy_difference(table([]), none).count() == 0
    assert cross_entropy_difference(table([(1, "a b")]), none).count() == 1
