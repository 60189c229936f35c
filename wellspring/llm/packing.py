"""Packing tokenised documents into training sequences of one length.

Documents are tokenised, cut only where they exceed a sequence, and the pieces
packed best-fit decreasing inside groups of bounded size.  A lower bound from
dual feasible functions then certifies each group: one that uses exactly as
many sequences as the bound asks for cannot be improved.  What is left in
partly filled sequences is exchanged between the groups and packed again while
that saves sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import load, parts_for, settle
from wellspring.llm.words import small_batches

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_ROWS = 50_000
ROUNDS = 4


class WordTokenizer:
    """Token ids of whole texts, word by word.

    The vocabulary's pieces never cross white space, so a text's ids are its
    words' ids in order and each distinct word is encoded once.  Two
    generations of remembered words bound the memory: words that are still in
    use move to the young one, the others go when it fills up.
    """

    #: Letters that are single code points in every normal form, and whose
    #: lower case is one letter too: such words need no normalisation.
    PLAIN = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþß"

    #: ASCII marks that never join the letters before them.
    MARKS = b"!#$%&()*+,-./:;<=>?@[\\]^_{|}~"

    def __init__(self, definition: str, remembered: int = 200_000):
        self.definition, self.remembered = definition, remembered
        self.young: dict[bytes, bytes] | None = None

    def __getstate__(self):
        return {"definition": self.definition, "remembered": self.remembered, "young": None}

    def _open(self) -> None:
        from tokenizers import Tokenizer

        tokenizer = self

        class Words(dict):
            def __missing__(self, word: bytes) -> bytes:
                return tokenizer._remember(word)

        self.young, self.old = Words(), {}
        self.full = Tokenizer.from_str(self.definition)
        self.model = self.full.model
        # Byte-level vocabularies write each UTF-8 byte as one printable
        # character: printable Latin-1 as itself, the rest from 256 on.
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = (b for b in range(256) if b not in kept)
        letters = {b: chr(b) for b in kept} | {b: chr(256 + n) for n, b in enumerate(rest)}
        shape = json.loads(self.definition)
        word_level = (shape["model"]["type"] == "BPE"
                      and shape["model"].get("end_of_word_suffix")
                      and "Lowercase" in json.dumps(shape["normalizer"]))
        self.plain = {ord(c): "".join(letters[b] for b in c.lower().encode())
                      for c in self.PLAIN + self.PLAIN.upper().replace("SS", "")} if word_level else {}
        self.packed = [n.to_bytes(4, "little") for n in range(self.full.get_vocab_size())]
        self.tails: dict[bytes, bytes] = {}

    def _encode_fully(self, word: bytes) -> bytes:
        return b"".join([self.packed[n] for n in self.full.encode(word.decode(), add_special_tokens=False).ids])

    def _encode(self, word: bytes) -> bytes:
        """Letters go straight to the vocabulary; marks after them are a piece of their own."""
        stem = word.rstrip(self.MARKS)
        if not self.plain or not stem:
            return self._encode_fully(word)
        if stem.isalpha():  # ASCII letters only
            text = stem.lower().decode()
        else:
            text = stem.decode()
            if not all(map(self.plain.__contains__, map(ord, text))):
                return self._encode_fully(word)
            text = text.translate(self.plain)
        ids = b"".join([self.packed[t.id] for t in self.model.tokenize(text)])
        if len(stem) == len(word):
            return ids
        tail = word[len(stem):]
        marks = self.tails.get(tail)
        if marks is None:
            if len(self.tails) >= 10_000:
                self.tails.clear()
            marks = self.tails[tail] = self._encode_fully(tail)
        return ids + marks

    def _remember(self, word: bytes) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self.young) >= self.remembered:
            self.old = dict(self.young)
            self.young.clear()
        self.young[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.young is None:
            self._open()
        return b"".join(map(self.young.__getitem__, text.encode().split()))


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's token ids and then ``end_id``; null and empty
    texts are just ``end_id``.  Only documents over ``capacity`` are cut, and
    then into pieces of that length, the last of which may be shorter.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned
    32-bit integers.  ``tokenizer_json`` is the path of a word-level
    vocabulary in the JSON format of the ``tokenizers`` library.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in small_batches(batches):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, n, n * capacity, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, TYPES)], NAMES)

    TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(pieces, PIECE_SCHEMA)


def sequences_needed(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences for pieces of which ``counts[n]`` have length n.

    The largest bound over a family of dual feasible functions: for each
    threshold k, pieces over capacity - k count as whole sequences, pieces
    under k as nothing, the others as their length.
    """
    size = np.arange(capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * size))
    k = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - k + 1]
    half = capacity // 2 + 1
    large = number[capacity - k + 1] - number[half]
    spare = large * capacity - (total[capacity - k + 1] - total[half])
    small = total[half] - total[k]
    need = np.maximum(0, -(-(small - spare) // capacity))
    return int((whole + large + need).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and its offset in there.

    Open sequences are kept by the room they have left; the bits of one
    integer mark which amounts of room occur, so the tightest fit is its
    lowest bit at or above a piece's length.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[at], offset[at] = chosen, capacity - room
        left = room - length
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack every group of pieces by itself; ``room`` is what its sequence has left."""
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset", "room", "certified")]
    names = [f.name for f in fields]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        used = np.bincount(sequence, lengths).astype(np.int64)
        bound = sequences_needed(np.bincount(lengths, minlength=capacity + 1), capacity)
        group = int(rows["packing_group"].iloc[0])
        return rows[names].assign(
            sequence_id=(turn << 58) + (group << 24) + sequence, offset=offset,
            room=capacity - used[sequence], certified=len(used) == bound)

    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups))
    return (pieces.select(*names, key.alias("packing_group")).groupBy("packing_group")
            .applyInPandas(pack, f"{schema}, sequence_id long, offset long, room long, certified boolean"))


def _sequences(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_rows: int = GROUP_ROWS,
                rounds: int = ROUNDS) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id, offset, room, certified``.

    ``pieces`` must be a stored table with at least the columns of
    ``tokenize_pieces``; repeated rows are packed as often as they occur and
    an empty table gives an empty result.  ``certified`` tells whether the
    piece's group met its lower bound.  A table-wide bound, from the counts of
    each length, ends the exchange as soon as nothing can be saved.
    """
    lengths = pieces.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths:
        counts[length] = count
    bound = sequences_needed(counts, capacity)
    groups = parts_for(int(counts.sum()), group_rows)
    packed = settle(_pack_groups(pieces, groups, 0, capacity), "packing")
    full, open_ = packed.where("room = 0"), packed.where("room > 0")
    used, whole = _sequences(open_), _sequences(full)
    for turn in range(1, rounds + 1):
        if used + whole <= bound:
            break
        groups = parts_for(open_.count(), group_rows)
        again = settle(_pack_groups(open_, groups, turn, capacity), "packing")
        now = _sequences(again)
        if now >= used:
            break
        closed, open_ = again.where("room = 0"), again.where("room > 0")
        done = _sequences(closed)
        full, whole, used = full.unionByName(closed), whole + done, now - done
    return full.unionByName(open_)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences as possible.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, room, certified``.  Pieces of a sequence lie side by side from
    offset 0 on.  Null and empty texts are one end mark long.
    """
    pieces = settle(tokenize_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col), "pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the table packed into sequences of 4096 tokens."""
    return pack_documents(load(spark, base_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The vocabulary that the folder in TOKENIZER_DIR offers for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
