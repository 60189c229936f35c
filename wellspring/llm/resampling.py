"""Importance resampling of documents towards a target.

Hashed word n-grams of target documents and of all documents give two
generative models.  A document's weight is the log-ratio of its probability
under them; adding Gumbel noise and keeping the largest sums draws a sample
without replacement in which documents appear in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import load, settle
from wellspring.llm.words import hash_windows, hash_words, split_words

BINS = 1 << 16
TARGET_DOCS = 200_000


def _bins(text: str | None) -> np.ndarray:
    """The bins of a text's words and word pairs."""
    hashes = hash_words(split_words(text, lower=True))
    return np.concatenate([hash_windows(hashes, n) for n in (1, 2)]) % np.uint64(BINS)


def log_ratios(docs: DataFrame, target: DataFrame, target_docs: int = TARGET_DOCS) -> np.ndarray:
    """Per n-gram bin, the log-ratio of its shares in target and in all texts.

    ``target`` lists ``doc_id``s; at most ``target_docs``, chosen by a hash of
    the id, are used.  All texts count for the other model.
    """
    spark = docs.sparkSession
    ids = target.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    chosen = spark.sparkContext.broadcast({r[0] for r in ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs).collect()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BINS), np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.bincount(_bins(text.as_py()).astype(np.int64), minlength=BINS) if text.is_valid else 0
                counts[1] += own
                if doc_id in chosen.value:
                    counts[0] += own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(counts[0]), pa.array(counts[1])], ["bin", "target", "raw"])

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "bin long, target long, raw long")
            .groupBy("bin").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas())  # one row per bin
    target_n, raw_n = np.ones(BINS), np.ones(BINS)
    target_n[rows["bin"]] += rows["target"]
    raw_n[rows["bin"]] += rows["raw"]
    return np.log(target_n / target_n.sum()) - np.log(raw_n / raw_n.sum())


def weigh(docs: DataFrame, ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """``doc_id, log_weight, draw``: the weight, and the weight with Gumbel noise.

    The noise follows from the id and ``seed``, so a rerun draws the same
    sample.  Null and empty texts weigh 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(shared.value[_bins(t.as_py()).astype(np.int64)].sum()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, "doc_id long, log_weight double")
            .withColumn("draw", F.col("log_weight") - F.log(-F.log(chance))))


def top(drawn: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows with the largest ``draw``; rows tied for the last place all stay.

    The bound is found by counting in ever narrower ranges, a few hundred
    counts at a time, instead of sorting the table.
    """
    low, high = drawn.agg(F.min("draw"), F.max("draw")).first()
    if low is None or size <= 0:
        return drawn.limit(0)
    above = 0
    for _ in range(12):
        width = (high - low) / 256
        if width <= 0 or not low + width > low:
            break
        slot = F.floor(F.least(F.greatest((F.col("draw") - low) / width, F.lit(0.0)), F.lit(255.0))).cast("int")
        counts = dict(drawn.where(F.col("draw").between(low, high)).groupBy(slot).count().collect())
        place = 255
        while place > 0 and above + counts.get(place, 0) < size:
            above += counts.get(place, 0)
            place -= 1
        inside = drawn.where((slot == place) & F.col("draw").between(low, high)).agg(F.min("draw"), F.max("draw")).first()
        if inside[0] is None:
            break
        low, high = inside
        if above + counts.get(place, 0) == size:
            break
    return drawn.where(F.col("draw") >= low)


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents towards ``target``: ``doc_id, log_weight, draw``."""
    drawn = settle(weigh(docs, log_ratios(docs, target), seed), "weights")
    return top(drawn, math.ceil(share * drawn.count()))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many documents as are of good quality by the labels' share, drawn towards those labelled good."""
    labels = load(spark, base_dir, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    return resample(load(spark, base_dir, "documents"), labels.where("quality = 1"), share)
