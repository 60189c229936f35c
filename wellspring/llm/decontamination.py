"""Benchmark passages in documents, by a prefix-filtered join of shingles.

A benchmark item is a set of windows of consecutive words.  A document can
only hold a window if it holds all of the window's shingles, so it's enough to
look for the one that is rarest in the documents.  Where that one occurs, the
window's place follows from the shingle's offset; places that would reach over
the text's ends are out, and the others are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import load, parts_for, text_bytes
from wellspring.llm.words import hash_windows, small_batches

WINDOW = 10
SHINGLE = 5

#: Bytes of benchmark text that are searched for at once; more go block by block.
BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z, keeps digits, letters and all beyond ASCII, and blanks the rest.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class Phrases:
    """One block of benchmark items, indexed by the rarest shingle of each window."""

    def __init__(self, items: list[tuple[str, str | None]], window: int, shingle: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                owners[tuple(words[at:at + size])].add(item_id)
        self.windows = [(np.array(w, np.uint64), sorted(ids)) for w, ids in owners.items()]
        self.shingle = shingle
        self.keys: dict[int, np.ndarray] = {}
        self.places: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.index({})

    def widths(self, words: np.ndarray) -> int:
        """Windows shorter than a shingle are one shingle."""
        return min(self.shingle, len(words))

    def index(self, counts: dict[tuple[int, int], int]) -> None:
        """List each window under its rarest shingle by ``counts``.  With none, list all shingles."""
        places = defaultdict(list)
        for n, (words, _) in enumerate(self.windows):
            width = self.widths(words)
            found = [(width, int(k)) for k in hash_windows(words, width)]
            chosen = range(len(found)) if not counts else [min(range(len(found)), key=lambda i: (counts.get(found[i], 0), found[i]))]
            for offset in chosen:
                places[found[offset]].append((n, offset))
        self.places = dict(places)
        self.keys = {w: np.array(sorted(k for v, k in places if v == w), np.uint64) for w in {w for w, _ in places}}

    def ids(self, text: str | None) -> np.ndarray:
        """The text's words by their number in the block; 0 for words it lacks."""
        words = plain_words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))

    def shingles_in(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Listed shingles of a text, as position, width and key."""
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        for width, keys in self.keys.items():
            if len(ids) < width:
                continue
            at = np.flatnonzero(unknown[width:] == unknown[:-width])
            if len(at):
                found = hash_windows(ids, width)[at]
                near = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[near] == found
                yield from zip(at[hit].tolist(), repeat(width), found[hit].tolist())

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the word spans of windows that occur, and their items."""
        ids = self.ids(text)
        spans, items = set(), set()
        for at, width, key in self.shingles_in(ids):
            for n, offset in self.places[width, key]:
                words, owners = self.windows[n]
                start, end = at - offset, at - offset + len(words)
                if start >= 0 and end <= len(ids) and np.array_equal(ids[start:end], words):
                    spans.add((start, end))
                    items.update(owners)
        return len(ids), joined(spans), items


def joined(spans) -> list[tuple[int, int]]:
    """The same words as spans that neither touch nor overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def index_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
                    block_bytes: int = BLOCK_BYTES) -> list:
    """Broadcast the benchmark in blocks of about ``block_bytes``, each ordered by rarity in ``docs``.

    ``benchmark`` needs ``item_id`` and ``text``.  Items without words have no
    windows; a null id counts as the empty string.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    blocks = parts_for(text_bytes(benchmark), block_bytes)
    out = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = Phrases([tuple(r) for r in own.collect()], window, shingle)
        if not phrases.windows:
            continue
        draft = spark.sparkContext.broadcast(phrases)

        def count(batches: Iterator[pa.RecordBatch], draft=draft) -> Iterator[pa.RecordBatch]:
            seen: dict[tuple[int, int], int] = defaultdict(int)
            for batch in small_batches(batches):
                for text in batch.column(0):
                    for _, width, key in draft.value.shingles_in(draft.value.ids(text.as_py())):
                        seen[width, key] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in seen], pa.int32()), pa.array([str(k) for _, k in seen], pa.string()),
                 pa.array(list(seen.values()), pa.int64())], ["width", "key", "n"])

        # One row for each shingle of the block at most.
        counts = (docs.select(F.col("text").cast("string")).mapInArrow(count, "width int, key string, n long")
                  .groupBy("width", "key").agg(F.sum("n").alias("n")).collect())
        phrases.index({(r.width, int(r.key)): r.n for r in counts} or {(0, 0): 0})
        out.append(spark.sparkContext.broadcast(phrases))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark windows occur: ``doc_id, n_words, spans, items``, one row per document row.

    ``spans`` are word ranges (end excluded) covered by windows, ``items`` the
    ids of items that have a window in the text, sorted.  Null texts have no
    words.  Rows that repeat both id and text get the same result.
    """
    blocks = index_benchmark(docs, benchmark, window, shingle, block_bytes)
    schema = "doc_id long, text_hash binary, n_words long, spans array<struct<start int, end int>>, items array<string>"
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def search(phrases):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                texts = [t.as_py() for t in batch.column(1)]
                found = [phrases.value.find(t) if phrases else (len(plain_words(t)), [], ()) for t in texts]
                digests = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(digests, pa.binary()), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.array([[{"start": a, "end": b} for a, b in s] for _, s, _ in found], span),
                     pa.array([sorted(i) for _, _, i in found], pa.list_(pa.string()))],
                    ["doc_id", "text_hash", "n_words", "spans", "items"])
        return task

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [texts.mapInArrow(search(b), schema) for b in blocks or [None]]
    if len(found) == 1:
        return found[0].drop("text_hash")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [[{"start": a, "end": b} for a, b in joined({(s["start"], s["end"]) for s in row.as_py()})]
                      for row in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, span), batch.column(3)],
                                             ["doc_id", "n_words", "spans", "items"])

    return (every.groupBy("doc_id", "text_hash", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 (F.count("*") / len(found)).cast("int").alias("copies"))
            .select("doc_id", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), "copies")))
            .drop("col").mapInArrow(merge, schema.replace("text_hash binary, ", "")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    schema, at = docs.schema, docs.columns.index("text")
    for phrases in index_benchmark(docs, benchmark, window):
        def clean(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                yield batch.filter(pa.array([not phrases.value.find(t.as_py())[1] for t in batch.column(at)], pa.bool_()))
        docs = docs.mapInArrow(clean, schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages."""
    found = find_passages(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans", "items")
