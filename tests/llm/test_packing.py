"""Packing against the tokenizer itself and the laws of a packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from wellspring.llm.packing import WordTokenizer, best_fit, default_tokenizer, pack_documents, pack_pieces, sequences_needed

from .conftest import odd_rows, prose


def expected_pieces(rows, capacity):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    out = []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for n, at in enumerate(range(0, len(ids), capacity)):
            part = ids[at:at + capacity]
            out.append((doc_id, n, at, len(part), zlib.crc32(part.tobytes())))
    return sorted(out, key=str)


def check_sequences(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_pieces_and_places(table):
    rows = odd_rows() + [(20 + i, prose(i, 5 + 7 * i)) for i in range(60)]
    got = pack_documents(table(rows), default_tokenizer(), capacity=512).collect()
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) \
        == expected_pieces(rows, 512)
    check_sequences(got, 512)
    assert pack_documents(table([]), default_tokenizer()).count() == 0


def test_stored_documents_keep_their_ids(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(300)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer()).collect()
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) \
        == expected_pieces(rows, 4096)


def test_exchange_between_groups_saves_sequences(spark):
    rng = random.Random(5)
    lengths = [rng.choice([30, 40, 51, 60, 70]) for _ in range(2000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    alone = check_sequences(pack_pieces(pieces, 100, group_rows=50, rounds=0).collect(), 100)
    packed = pack_pieces(pieces, 100, group_rows=50).collect()
    bound = sequences_needed(np.bincount(lengths, minlength=101), 100)
    assert len(packed) == 2000
    assert bound <= check_sequences(packed, 100) < alone


@pytest.mark.parametrize("seed", range(30))
def test_bound_never_exceeds_the_best_packing(seed):
    rng = random.Random(seed)
    lengths = np.array([rng.randint(1, 20) for _ in range(7)])

    def fewest(at, rooms):
        if at == len(lengths):
            return len(rooms)
        options = [fewest(at + 1, [*rooms, 20 - lengths[at]])]
        options += [fewest(at + 1, [r - lengths[at] * (i == n) for i, r in enumerate(rooms)])
                    for n in range(len(rooms)) if rooms[n] >= lengths[at]]
        return min(options)
    best = fewest(0, [])
    sequence, _ = best_fit(lengths, 20)
    assert sequences_needed(np.bincount(lengths, minlength=21), 20) <= best <= sequence.max() + 1


def test_words_with_marks_are_encoded_as_in_whole_texts():
    from tokenizers import Tokenizer
    with open(default_tokenizer(), encoding="utf-8") as file:
        words = WordTokenizer(file.read(), remembered=5)
    # Invented words: marks behind, before and inside, digits, accents in one and in two code points.
    text = "Plain, plain. PLAIN!! it's o'&& été... e\u0301te, ÜBER;: <s> a<s> </s>. 12, x1. x.y. ... ' a' straße] \u4e2d\u6587, `b` c\" İ. ﬁ!"
    expected = Tokenizer.from_file(default_tokenizer()).encode(text, add_special_tokens=False).ids
    assert words.encode(text) == np.array(expected, "<u4").tobytes()
