"""Repeated passages against counting every phrase, and the factors of the parse."""

from collections import Counter

import numpy as np
import pytest

from wellspring.llm import substrings
from wellspring.llm.substrings import TEXT, anchor_words, anchors_of, factors, repeated_passages
from wellspring.llm.words import hash_windows, hash_words

from .conftest import odd_rows, prose


def counted(rows, width):
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + width]) for w in texts for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {j for i in range(len(words) - width + 1) if seen[tuple(words[i:i + width])] > 1 for j in range(i, i + width)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 9000])
def test_matches_counting(table, monkeypatch, block_bytes):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", block_bytes)
    passages = [prose(70 + i, 50) for i in range(4)]
    rows = odd_rows() + [(100 + i, f"{prose(i, 30 + i)} {passages[i % 4] if i % 3 else ''} {prose(900 + i, 40)}") for i in range(40)]
    rows += [(200, "again " * 36), (201, "twice " * 35), (202, passages[0][:-1]), (203, " ".join(passages)), (204, passages[1] + " " + passages[1])]
    got = repeated_passages(table(rows)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=str) == counted(rows, 35)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_empty_table(table):
    assert repeated_passages(table([])).count() == 0


def test_short_phrases_that_repeat_within_texts(table):
    rows = [(i, " ".join(prose(i, 300, vocabulary=3).split())) for i in range(12)]
    got = repeated_passages(table(rows), phrase_words=7).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=str) == counted(rows, 7)


def test_factors_hold_the_words_of_their_sources():
    passage, width = prose(1, 120), anchor_words(35)
    texts = [t.encode().split() for t in (f"{prose(2, 90)} {passage} {prose(3, 50)}", f"{passage} {prose(4, 20)} {prose(2, 90)}", prose(5, 90))]
    first, places, sources, groups = {}, [], [], []
    for number, words in enumerate(texts):
        for at in np.unique(anchors_of(hash_windows(hash_words(words), width), 35)).tolist():
            place = number * TEXT + at
            source = first.setdefault(tuple(words[at:at + width]), place)
            places.append(place)
            sources.append(source)
            groups.append(0 if source != place else -1)
    found = factors(np.array(places), np.array(groups), np.array(sources), 0, 35).T.tolist()
    assert len(found) == 2
    for place, length, group, source in found:
        (text, at), (other, start) = divmod(place, TEXT), divmod(source, TEXT)
        assert (text, other, group) == (1, 0, 0) and length >= 35
        assert texts[text][at:at + length] == texts[other][start:start + length]
