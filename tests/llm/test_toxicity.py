"""Segments against all pairs of ends, and accuracy on texts not trained on."""

import random

import numpy as np
import pytest

from wellspring.llm.toxicity import Model, find_toxic, fit, maximal_segments

from .conftest import odd_rows, prose


@pytest.mark.parametrize("seed", range(20))
def test_first_segment_is_the_best_of_all(seed):
    scores = np.array([random.Random(seed * 100 + i).choice([-3, -2, -1, 1, 2, 4]) for i in range(40)], float)
    best = max(scores[a:b].sum() for a in range(40) for b in range(a + 1, 41))
    found = maximal_segments(scores)
    assert max(s for _, _, s in found) == best
    assert all(scores[a:b].sum() == s > 0 for a, b, s in found)
    assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def labelled(table, spark, first):
    """Made-up texts: toxic ones hold one or more of three invented insults."""
    rng = random.Random(first)
    rows, labels = [], []
    for i in range(first, first + 300):
        words = prose(i, 80).split()
        if i % 5 == 0:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(["zogwit", "zogwitty", "quabbler"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    return table(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_finds_toxic_texts_it_has_not_seen(table, spark):
    model = fit(*labelled(table, spark, 0))
    docs, labels = labelled(table, spark, 1000)
    wrong = find_toxic(docs, model).join(labels, "doc_id").where("(score >= 0.7) != (toxic = 1)").count()
    assert wrong <= 3


def test_finds_every_passage_of_a_repeated_insult(table):
    text = " ".join(["zogwit", *["calm"] * 50] * 3)  # an invented insult
    once, often = find_toxic(table([(1, "zogwit" + " calm" * 152), (2, text)]), Model({"zogwit$": 5.0})).orderBy("doc_id").collect()
    assert [(p.start, p.end, p.score) for p in often.passages] == [(0, 1, 5.0), (51, 52, 5.0), (102, 103, 5.0)]
    assert often.n_words == once.n_words and often.score == once.score


def test_odd_rows(table, spark):
    docs, labels = labelled(table, spark, 0)
    model = fit(docs, labels)
    rows = find_toxic(table(odd_rows()), model).collect()
    assert len(rows) == len(odd_rows())
    assert all(0 <= r.score < 0.7 and not r.passages for r in rows)
    assert find_toxic(table([]), model).count() == 0
    assert find_toxic(docs, fit(docs, labels.where("toxic = 0"))).where("score > 0.5").count() == 0
    assert find_toxic(docs, fit(table([]), labels)).where("score > 0.7").count() == 0
