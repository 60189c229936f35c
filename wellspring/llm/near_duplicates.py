"""Near-duplicate groups by MinHash bands, odd sketches and exact confirmation.

Each text's set of word shingles gets MinHash samples.  Bands of samples
propose pairs; all samples folded into a bitmap by parity, an odd sketch, give
a sharp estimate of high similarities from one exclusive-or and a bit count,
which discards most chance meetings; the sets themselves decide the rest.

Texts with the same set are one node.  Within a band's bucket a first round
compares every node with one pivot only.  A second round looks at buckets that
still hold nodes of different groups and compares those outside the largest
group with the others, likeliest first, until they are connected or no partner
is left.  So every pair that a band proposes ends up linked, connected or
refuted, without listing all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.components import relabel
from wellspring.llm.tables import load, one_of_each, settle
from wellspring.llm.words import is_in, mix, shingles, small_batches, split_words

#: A pair of similarity 0.8 shares no band once in about 1.6 million cases.
BANDS, BAND_ROWS = 36, 5
SKETCH_BITS = 512

#: How far an odd sketch's estimate may fall short: over five standard deviations.
SLACK = 0.2

#: Bytes of shingle hashes that are compared with each other in one task, per side.
BLOCK_BYTES = 24 << 20

#: The filter before the texts' exchange: so many bitmaps of 4 KB each, 16 MB at every size of input.
BITMAPS, BITMAP_BITS = 4096, 32768

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 2 ** 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2 ** 32, BANDS * BAND_ROWS, np.uint32)


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash samples of non-empty sets of 64-bit hashes, one row per set."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    for n, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[:, n] = np.minimum.reduceat(values * factor + shift, starts)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of samples."""
    keys = np.zeros((len(samples), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys ^ samples[:, row::BAND_ROWS].astype(np.uint64))
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each row's samples folded into a bitmap: a bit is set if an odd number of them hit it."""
    places = mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)))
    places = (places % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    hits = np.bincount(places.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(hits.astype(np.uint8).reshape(len(samples), SKETCH_BITS), axis=1)


def estimate(differing: np.ndarray) -> np.ndarray:
    """The similarity that so many differing bits of two odd sketches speak for."""
    share = np.minimum(2 * differing / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS / 2 * np.log(1 - share) / (2 * BANDS * BAND_ROWS)


def _batches(sets: list[np.ndarray], most: int = 1 << 16) -> Iterator[list[np.ndarray]]:
    """Runs of sets with about ``most`` members: they stay in the processor's cache."""
    run, size = [], 0
    for s in sets:
        run.append(s)
        size += len(s)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per document row: ``doc_id, text_key, n_shingles, set_hash, bands, sketch``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in small_batches(batches):
            sets = [shingles(split_words(t.as_py(), lower=True), width) for t in batch.column(2)]
            full = [s for s in sets if len(s)]
            samples = np.concatenate([np.empty((0, BANDS * BAND_ROWS), np.uint32), *map(min_hashes, _batches(full))])
            keys, sketches = iter(band_keys(samples)), iter(odd_sketches(samples))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                 pa.array([next(sketches).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_hash", "bands", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return texts.mapInArrow(task, "doc_id long, text_key long, n_shingles long, set_hash binary, bands array<long>, sketch binary")


def _likely_rows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``row_key`` isn't in ``wanted``.

    A bitmap of fixed size tells them apart before anything is exchanged.  The
    fuller it gets, the more other rows pass; no wanted row is lost.
    """
    bitmap = F.pmod("row_key", F.lit(BITMAPS))
    bit = F.pmod(F.shiftright("row_key", 12), F.lit(BITMAP_BITS))
    marks = wanted.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return texts.join(F.broadcast(marks), bitmap == F.col("bitmap")).where(is_set).drop("bitmap", "bits")


def _shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, members``: the sorted shingle hashes of the nodes' texts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingles(split_words(t.as_py(), lower=True), width).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "members"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), F.col("text").cast("string"))
    wanted = nodes.select("node", "one.doc_id", "one.text_key")
    texts = _likely_rows(texts.withColumn("row_key", F.xxhash64("id", "key")),
                         wanted.select(F.xxhash64("doc_id", "text_key").alias("row_key")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return settle(texts.join(wanted, same).select("node", "text").mapInArrow(task, "node long, members binary")
                  .dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets share ``percent`` of their union."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = int(is_in(x, y).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(task, "a long, b long"))


def _missing_links(members: DataFrame, labels: DataFrame, sketches: DataFrame, sets: DataFrame,
                   least: float, percent: int) -> DataFrame:
    """``a, b``: links that join groups whose nodes still share a bucket.

    Buckets that hold several groups are put together where they overlap, so a
    node's set travels once and not once per band.  What is large is compared
    block by block.
    """
    now = members.join(labels, "node")
    split = (now.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
             .where("low != high AND n > 2").select("key"))  # the first round compares both nodes of a pair
    links = settle(members.join(split, "key").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(), "meetings")
    met = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    areas = relabel(met.select("node", F.col("node").alias("label")), links).toDF("node", "area")
    rows = settle(areas.join(labels, "node").join(sketches, "node").join(sets, "node"), "areas")
    blocks = rows.groupBy("area").agg(F.ceil(F.sum(F.octet_length("members")) / BLOCK_BYTES).cast("int").alias("blocks"))
    pairs = (rows.join(blocks, "area").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("area", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "node", "label", "sketch", "members"))

    def compare(group: pa.Table) -> pa.Table:
        node, label = group["node"].to_numpy(), group["label"].to_numpy()
        names, label, counts = np.unique(label, return_inverse=True, return_counts=True)
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(node), -1)
        sets = [np.frombuffer(m.as_buffer(), np.uint64) for m in group["members"]]
        sizes, found = np.array([len(s) for s in sets]), []
        for one in np.flatnonzero(label != counts.argmax()).tolist():
            likely = estimate(np.bitwise_count(sketch ^ sketch[one]).sum(axis=1, dtype=np.int64))
            others = np.flatnonzero((likely >= least) & (label != label[one]))
            others = others[np.argsort(-likely[others], kind="stable")]
            step = 4  # most are settled by their likeliest partners
            while len(others):
                some, others = others[:step], others[step:]
                ends = np.cumsum(sizes[some])
                both = np.add.reduceat(is_in(np.concatenate([sets[n] for n in some]), sets[one]).astype(np.int64), ends - sizes[some])
                for other in some[100 * both >= percent * (sizes[one] + sizes[some] - both)].tolist():
                    if label[other] != label[one]:
                        found.append((node[one], node[other]))
                        label[label == label[other]] = label[one]
                others = others[label[others] != label[one]]
                step = min(4 * step, 1024)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return pairs.groupBy("area", "i", "j").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``key, n_shingles, first``: every row's key and the first key of its group.

    ``first`` is null for texts without shingles.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are built for similarities from 80 percent on")
    least = percent / 100 - SLACK
    documents = settle(sketch_documents(docs, width)
                       .withColumn("key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
                       .drop("doc_id", "text_key"), "sketches")
    nodes = settle(documents.where("n_shingles > 0").groupBy("set_hash")
                   .agg(F.min("key").alias("one"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("pivot")).where("n > 1")
    members = settle(keys.join(buckets.drop("n"), "key"), "buckets")
    labels = settle(members.select("node", F.col("node").alias("label")).distinct(), "labels")
    candidates = settle(nodes.join(labels, "node", "left_semi").select("node", "one", "sketch"), "candidates")
    sets, sketches = _shingle_sets(docs, candidates, width), candidates.select("node", "sketch")
    differing = sum((F.bit_count(F.conv(F.hex(F.substring("x", at, 4)), 16, 10).cast("long")
                                 .bitwiseXOR(F.conv(F.hex(F.substring("y", at, 4)), 16, 10).cast("long")))
                     for at in range(1, SKETCH_BITS // 8, 4)), F.lit(0))
    most_differing = int(np.flatnonzero(estimate(np.arange(SKETCH_BITS // 2)) >= least).max())
    stars = (members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
             .join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
             .where(differing <= most_differing).select("a", "b"))
    labels = relabel(labels, _confirmed(stars, sets, percent))
    labels = relabel(labels, _missing_links(members, labels, sketches, sets, least, percent))
    named = nodes.select("set_hash", "node", "one").join(labels, "node", "left")
    smallest = named.where("label IS NOT NULL").groupBy("label").agg(F.min("one").alias("smallest"))
    groups = named.join(smallest, "label", "left").select("set_hash", F.coalesce("smallest", "one").alias("first"))
    return documents.select("key", "n_shingles", "set_hash").join(groups, "set_hash", "left").drop("set_hash")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar texts: ``doc_id, n_shingles, component_id, kept``, one row per document row.

    A text's set holds its distinct shingles of ``width`` words, A-Z in lower
    case; a shorter text is one shingle.  Texts are linked when their sets
    share ``percent`` (80 or more) of their union, and ``component_id`` is the
    smallest id that links lead to.  Null, empty and blank texts have no
    shingles and stay alone.  Rows without an id take part; a group of none but
    such has a null component.  ``kept`` marks rows with the component's id.
    Other columns are ignored.
    """
    component = F.when(F.col("first").isNull(), F.col("key.doc_id")).otherwise(F.col("first.doc_id"))
    return _grouped(docs, width, percent).select(
        "key.doc_id", "n_shingles", component.alias("component_id"), F.col("key.doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar texts, with all its columns; texts without shingles stay."""
    found = _grouped(docs, width, percent).where("first IS NOT NULL")
    return one_of_each(docs, found.select("key", (F.col("key") == F.col("first")).alias("kept")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of texts that share 80 % of their word pairs."""
    return near_duplicates(load(spark, base_dir, "documents"), width=2)
