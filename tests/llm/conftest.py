"""Small document tables with the odd cases that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, kept string, label string"


@pytest.fixture(scope="session")
def table(spark):
    """Make a document table from (doc_id, text) pairs.

    It also holds columns whose names the operators use for their own."""
    def make(rows):
        data = [(i, t, None, None, None, 7, "mine", None) for i, t in rows]
        return spark.createDataFrame(data, SCHEMA)
    return make


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented text: a seed always gives the same words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(2 + int(w) % 7)) + str(w % 10) * (w % 11 == 0)
                    for w in (rng.randrange(vocabulary) for _ in range(words)))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, repeated rows and ids, one very long text."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (None, "one two"),
            (None, None), (6, prose(1, 60)), (7, prose(1, 60).replace(" ", "\n\n")), (8, prose(2, 30_000)),
            (9, "x" * 50_000), (10, "É́ ß naïve\x1cfoo it's 12,5 中文 é"), (-3, prose(3, 400))]
