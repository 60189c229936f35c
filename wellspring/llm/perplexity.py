"""Cross-entropy difference of documents under two n-gram models.

The target model counts the words and word pairs of chosen documents, the
background model those of all documents, scaled to the target's size.  So both
share one vocabulary, one size and one smoothing, and a word that neither knows
costs the same in both.  A document's score is the mean difference of its
words' losses: the lower, the more it reads like the target.

The counts grow with the corpus and stay spread over the cluster in blocks by
hash.  Documents travel in groups, and a group asks each block once about its
distinct words and pairs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.substrings import BLOCK_BYTES, by_block
from wellspring.llm.tables import load, parts_for, text_bytes
from wellspring.llm.words import hash_windows, hash_words, split_words

#: Weight of a word's own share against its share after the word before it.
BACKOFF = 2.0


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words (even) and of its word pairs (odd)."""
    hashes = hash_words(split_words(text, lower=True))
    return hash_windows(hashes, 1) & ~np.uint64(1), hash_windows(hashes, 2) | np.uint64(1)


def packed(counts: np.ndarray) -> bytes:
    """Counts as compressed 64-bit integers: nearly all are small."""
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def unpacked(counts: pa.Scalar) -> np.ndarray:
    """The counts that ``packed`` wrote."""
    return np.frombuffer(zlib.decompress(counts.as_buffer()), np.int64)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed steps, byte by byte: the steps' high bytes are zero."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked_keys(keys: pa.Scalar) -> np.ndarray:
    """The keys that ``packed_keys`` wrote."""
    steps = np.frombuffer(zlib.decompress(keys.as_buffer()), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def _sums(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, and the sum of each count for each of them."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], *(np.add.reduceat(c[order], first, dtype=np.int64) if len(keys) else c for c in counts)


def losses(words: np.ndarray, after: np.ndarray, pairs: np.ndarray, total: float) -> np.ndarray:
    """Minus the log-probability of each word, from the counts of words, words before and pairs."""
    share = (words + 1) / (total + 1)
    share[1:] = (pairs + BACKOFF * share[1:]) / (np.maximum(after, pairs) + BACKOFF)
    return -np.log(share)


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference``, one row per document row.

    ``target`` lists the ``doc_id``s of the target model's documents.  Losses
    are means per word, in nats, and a document's own words don't count in
    either model when it is scored.  Texts without words, null ones among them,
    have null losses.  Rows without an id are never targets; rows that repeat
    one all are or aren't.
    """
    total = text_bytes(docs)
    groups = parts_for(total, min(64 << 20, max(8 << 20, total // 200)))
    blocks = parts_for(total * 3 // 2, BLOCK_BYTES)

    def group_of(key):
        return F.pmod(F.xxhash64(key), F.lit(groups))

    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .withColumn("text_group", group_of(F.coalesce("doc_id", F.xxhash64("text")))))
    ids = target.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    # Both models measure their size in bytes, at one rate of bytes a word.
    size = texts.select("doc_id", F.octet_length("text").alias("n")).join(ids, "doc_id").agg(F.sum("n")).first()[0] or 0
    target_words, scale = size / 7, size / max(total, 1)
    ids = ids.withColumn("text_group", group_of(F.col("doc_id")))

    def read(texts: pa.Table, targets: set) -> tuple[list, np.ndarray]:
        """Each text's keys and whether it is a target; all their keys."""
        own = [(*grams(t.as_py()), i in targets) for i, t in zip(texts["doc_id"].to_pylist(), texts["text"])]
        return own, np.concatenate([np.empty(0, np.uint64), *(k for w, p, _ in own for k in (w, p))])

    def ask(texts: pa.Table, targets: pa.Table) -> pa.Table:
        own, every = read(texts, set(targets["doc_id"].to_pylist()))
        marks = np.concatenate([np.empty(0, bool), *(np.full(len(w) + len(p), t) for w, p, t in own)])
        keys, raw, chosen = _sums(every, np.ones(len(every), np.uint32), marks)
        parts = list(by_block(keys, blocks)) if texts.num_rows else []
        group = texts["text_group"][0].as_py() if parts else 0
        return pa.table({"block": pa.array([b for b, _ in parts], pa.int32()), "text_group": pa.array([group] * len(parts), pa.int64()),
                         "keys": pa.array([packed_keys(keys[p]) for _, p in parts], pa.binary()),
                         "raw": pa.array([packed(raw[p]) for _, p in parts], pa.binary()),
                         "chosen": pa.array([packed(chosen[p]) for _, p in parts], pa.binary())})

    def answer(block: pa.Table) -> pa.Table:
        asked = [unpacked_keys(k) for k in block["keys"]]
        counts = [np.concatenate([unpacked(c) for c in block[name]]) for name in ("raw", "chosen")]
        keys, *sums = _sums(np.concatenate(asked), *counts)
        places = [np.searchsorted(keys, k) for k in asked]
        return pa.table({"text_group": block["text_group"], "block": block["block"], "doc_id": pa.nulls(len(asked), pa.int64()),
                         "raw": pa.array([packed(sums[0][p]) for p in places], pa.binary()),
                         "chosen": pa.array([packed(sums[1][p]) for p in places], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own, keys = read(texts, {i for i in answers["doc_id"].to_pylist() if i is not None})
        keys = np.unique(keys)
        blocks = answers.filter(pa.compute.is_valid(answers["block"])).sort_by("block")
        every = [np.concatenate([np.empty(0, np.int64), *(unpacked(c) for c in blocks[name])])
                 for name in ("raw", "chosen")]
        rows = []
        for words, pairs, is_target in own:
            if not len(words):
                rows.append((0, None, None))
                continue
            mine = np.concatenate((words, pairs))
            _, inverse, times = np.unique(mine, return_inverse=True, return_counts=True)
            place = np.searchsorted(keys, mine)
            found = []
            for counts, weight, included in ((every[1], 1.0, is_target), (every[0], scale, True)):
                n = (counts[place] - times[inverse] * included) * weight
                found.append(float(losses(n[:len(words)], n[:len(words) - 1], n[len(words):], target_words).mean()))
            rows.append((len(words), *found))
        n, near, far = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(n, pa.int64()), "target_loss": pa.array(near, pa.float64()),
                         "background_loss": pa.array(far, pa.float64())})

    answers = (texts.groupBy("text_group").cogroup(ids.groupBy("text_group"))
               .applyInArrow(ask, "block int, text_group long, keys binary, raw binary, chosen binary")
               .groupBy("block").applyInArrow(answer, "text_group long, block int, doc_id long, raw binary, chosen binary")
               .unionByName(ids, allowMissingColumns=True))
    return (texts.groupBy("text_group").cogroup(answers.groupBy("text_group"))
            .applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double")
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's losses under models of the good documents and of all."""
    good = load(spark, base_dir, "labels").where("quality = 1")
    return cross_entropy_difference(load(spark, base_dir, "documents"), good)
