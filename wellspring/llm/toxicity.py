"""Toxic passages by maximum-scoring segments over token log-odds.

Labelled documents give every word, and every beginning of a word, its log-odds
of standing in toxic rather than clean texts, under a Dirichlet prior that
follows its share among all of them.  A text is then a walk: words that speak
for toxicity raise it, all others lower it a little, and its maximal rises are
the toxic passages.  How likely the text is toxic follows from their joint
evidence and its length, by a logistic regression on the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import load
from wellspring.llm.words import small_batches

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 6)

#: Most labelled documents and most word pieces that a model is fitted on.
SAMPLE_DOCS = 200_000
PIECES = 20_000

#: Words that a task remembers, about 200 bytes each.
REMEMBERED_WORDS = 60_000

#: Counts and contexts that a task gathers before it passes them on.
GATHERED = 100_000


class WordWeights(dict):
    """Weights of words, worked out when first asked for; starts anew when it gets large."""

    def __init__(self, pieces: dict[str, float], drift: float) -> None:
        super().__init__()
        self.pieces, self.drift = pieces, drift

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        known = self.pieces
        found = self[word] = max((known[p] for p in pieces_of(word) if p in known), default=-self.drift)
        return found


@dataclass
class Model:
    """Log-odds of word pieces, and the regression's level, slope and weight of length."""

    weights: dict[str, float]
    law: tuple[float, float, float] = (-4.0, 1.0, 0.0)
    drift: float = 0.25

    def __post_init__(self) -> None:
        #: Log-odds of a word: the highest of its weighted pieces, else the drift.
        self.word_weights = WordWeights(self.weights, self.drift)

    def read(self, text: str | None) -> tuple[list[tuple[int, int, float]], float, int]:
        """All maximal-scoring passages (first word, end, score), their joint evidence, and the number of words.

        Every passage counts all its words.  In the evidence for the whole text
        a word speaks once: its repetitions count as neutral.
        """
        words = WORD.findall((text or "").lower())
        scores = np.fromiter(map(self.word_weights.__getitem__, words), float, len(words))
        passages = fresh = maximal_segments(scores)
        heard, repeated = set(), []
        for at in np.flatnonzero(scores > 0).tolist():
            if words[at] in heard:
                repeated.append(at)
            heard.add(words[at])
        if repeated:
            scores[repeated] = -self.drift
            fresh = maximal_segments(scores)
        return passages, total_rise(fresh), len(words)

    def score(self, rise: float, n_words: int) -> float:
        """How likely a text of this length and best passages is toxic."""
        level, slope, length = self.law
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, level + slope * rise + length * math.log1p(n_words)))))


def pieces_of(word: str) -> tuple[str, ...]:
    """The whole word, marked by a final $, and its beginnings."""
    return word + "$", *(word[:n] for n in STEMS if len(word) >= n)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment, in one pass over the positive scores.

    A candidate joins the nearest earlier one that started lower, if it also
    ends higher than that one did.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, low, high = at, float(sums[at]), float(sums[at + 1])
        while True:
            n = len(found) - 1
            while n >= 0 and found[n][2] >= low:
                n -= 1
            if n < 0 or found[n][3] >= high:
                break
            start, low = found[n][0], found[n][2]
            del found[n:]
        found.append((start, at + 1, low, high))
    return [(start, end, high - low) for start, end, low, high in found]


def total_rise(segments: list[tuple[int, int, float]]) -> float:
    """The passages' joint evidence: the best sum of scores less what ordering them costs."""
    total = best = 0.0
    for n, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
        total += score - math.log(n)
        best = max(best, total)
    return min(best, 40.0)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, pieces: int = PIECES,
        prior: float = 10.0, least_z: float = 4.1, least_odds: float = 2.5) -> Model:
    """Learn a model from ``labels`` (``doc_id, toxic``) and their texts in ``docs``.

    At most ``sample_docs`` labels are used, chosen by a hash of their ids;
    rows without an id or label are left out.  Copies and near copies of a text
    don't add up: a piece counts at most as often as it has different neighbours
    in toxic texts.  ``prior`` is the Dirichlet prior's weight in documents;
    ``pieces`` bounds the model's size, and only pieces whose log-odds reach
    ``least_odds`` get a weight, if chance is ruled out: ``least_z`` is the root
    of the likelihood ratio, in standard deviations.  Without labelled documents of both
    kinds nothing is toxic.
    """
    spark = docs.sparkSession
    rows = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect())
    marks = {r.doc_id: r.toxic for r in rows}
    toxic = sum(v == 1 for v in marks.values())
    clean = len(marks) - toxic
    if not toxic or not clean:
        return Model({}, (-30.0, 0.0, 0.0))
    shared = spark.sparkContext.broadcast(marks)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, seen, pieces_in = shared.value, (Counter(), Counter()), lru_cache(REMEMBERED_WORDS)(pieces_of)

        def counted() -> Iterator[pa.RecordBatch]:
            for side, found in enumerate(seen):
                number, none = pa.array(found.values(), pa.int64()), pa.array([0] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), number if side else none, none if side else number],
                                                 ["piece", "toxic", "clean"])
                found.clear()

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc_id in chosen:
                    words = set(WORD.findall((text.as_py() or "").lower()))
                    seen[chosen[doc_id] == 1].update(set().union(*map(pieces_in, words)))
                    if sum(map(len, seen)) > GATHERED:
                        yield from counted()
        yield from counted()

    def chosen(counts: DataFrame, most: int) -> list:
        n_toxic, n_clean = F.col("toxic"), F.col("clean")
        share = (n_toxic + n_clean) * (prior / (toxic + clean))
        odds = (F.log((n_toxic + share) / (toxic + prior)) - F.log((n_clean + share) / (clean + prior)))
        chance = toxic / (toxic + clean)
        ratio = 2 * (n_toxic * F.log(n_toxic / ((n_toxic + n_clean) * chance))
                     + F.when(n_clean > 0, n_clean * F.log(n_clean / ((n_toxic + n_clean) * (1 - chance)))).otherwise(0))
        return (counts.where("toxic > 1").select("*", odds.alias("odds"), F.sqrt(F.greatest(ratio, F.lit(0.0))).alias("z"))
                .where((F.col("z") >= least_z) & (F.col("odds") >= least_odds))
                .orderBy(F.desc("z"), "piece").limit(most).collect())

    likely = chosen(texts.mapInArrow(count, "piece string, toxic long, clean long").groupBy("piece")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), 10 * pieces)
    candidates = spark.sparkContext.broadcast({r.piece for r in likely})

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = candidates.value, set()
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if shared.value.get(doc_id) == 1:
                    words = ["", *WORD.findall((text.as_py() or "").lower()), ""]
                    for before, word, after in zip(words, words[1:], words[2:]):
                        seen.update((p, f"{before} {after}") for p in pieces_of(word) if p in wanted)
                    if len(seen) > GATHERED:
                        yield gathered(seen)
                        seen.clear()
        yield gathered(seen)

    def gathered(seen: set[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*seen) if seen else [[]] * 2)], ["piece", "context"])

    voices = (texts.mapInArrow(contexts, "piece string, context string").distinct()
              .groupBy("piece").agg(F.count("*").alias("voices")))
    counts = spark.createDataFrame([(r.piece, r.toxic, r.clean) for r in likely], "piece string, toxic long, clean long")
    best = chosen(counts.join(voices, "piece").select("piece", F.least("toxic", "voices").alias("toxic"), "clean"), pieces)
    model = Model({r.piece: r.odds for r in best})
    model.law = _fit_law(texts, model, shared)
    return model


def _fit_law(texts: DataFrame, model: Model, marks) -> tuple[float, float, float]:
    """Fit the law of toxic against clean texts on rounded rises and lengths."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc_id in marks.value:
                    _, rise, n = shared.value.read(text.as_py())
                    seen[round(rise * 4), round(math.log1p(n) * 2), marks.value[doc_id]] += 1
        keys = list(zip(*seen)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(k, pa.int64()) for k in (*keys, list(seen.values()))],
                                         ["rise", "length", "toxic", "n"])

    rows = (texts.mapInArrow(measure, "rise long, length long, toxic long, n long")
            .groupBy("rise", "length", "toxic").agg(F.sum("n").alias("n")).toPandas())  # rounded: a few thousand
    x = np.column_stack([np.ones(len(rows)), rows["rise"] / 4, rows["length"] / 2]).astype(float)
    y, n = rows["toxic"].to_numpy(float), rows["n"].to_numpy(float)
    law, ridge = np.zeros(3), np.diag([0.01, 0.1, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ law, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (n * (y - p)) - ridge @ law)
        law = law + step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
    return tuple(map(float, law))


def find_toxic(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: ``doc_id, score, n_words, passages``.

    ``passages`` lists the toxic passages as first word, end and score, words
    being runs of letters.  Null and empty texts have none.  One row per input
    row; ids may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches):
            scores, lengths, passages = [], [], []
            for text in batch.column(1):
                segments, rise, n = model.read(text.as_py())
                scores.append(model.score(rise, n))
                lengths.append(n)
                passages.append([dict(zip(("start", "end", "score"), s)) for s in segments])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(lengths, pa.int64()),
                 pa.array(passages, passage)], ["doc_id", "score", "n_words", "passages"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        score, "doc_id long, score double, n_words long, passages array<struct<start int, end int, score double>>")


def held_out(doc_id: Column) -> Column:
    """Every third document by the checksum of its id, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity by a model of the labels that aren't held out."""
    docs = load(spark, base_dir, "documents")
    model = fit(docs, load(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))
    return find_toxic(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "n_words", "passages")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = (shared.value.read(t.as_py()) for t in batch.column(at))
            yield batch.filter(pa.array([shared.value.score(rise, n) < threshold for _, rise, n in found], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
