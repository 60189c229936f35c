"""Lines that many documents share, such as menus, notices and licence lines.

Two Bloom filters find the candidates.  The first remembers every line that was
seen once, the second every line that the first already knew.  Only lines that
the second filter suspects are exchanged, as digests with counts, to confirm how
many documents hold them and which one has them first.  Texts aren't exchanged
unless the confirmed lines outgrow what a task may hold.

A filter forgets nothing, so no repeated line is missed.  When a corpus outgrows
the filters' bound, more lines are suspected wrongly and sorted out by the
confirmation; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import load, parts_for, settle

#: White space that a line's ends may differ in.
SPACE = b" \t\n\x0b\x0c\r"

#: A filter is made of segments; each line belongs to one.
SEGMENT_BITS = 1 << 20
BITS_PER_LINE = 16
MAX_SEGMENTS = 512

#: Confirmed lines that every task may hold; beyond, they reach the texts by joins.
SHARED_LINES = 250_000

#: Suspected lines that a task gathers before it passes their counts on.
GATHERED_LINES = 100_000

ROW = ["no_id", "row_id", "text_key"]


def line_keys(text: bytes | None) -> list[bytes]:
    """What makes lines equal: without white space at both ends, A-Z lower-cased."""
    return [line.strip(SPACE) for line in (text or b"").lower().split(b"\n")]


def line_digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


class LineFilter:
    """A bitmap in which every line sets two bits of its segment."""

    def __init__(self, segments: int, bits: np.ndarray | None = None):
        self.segments = segments
        self.bits = np.zeros(segments * SEGMENT_BITS // 8, np.uint8) if bits is None else bits

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = (hashes >> np.uint64(40)) % np.uint64(self.segments) * np.uint64(SEGMENT_BITS)
        last = np.uint64(SEGMENT_BITS - 1)
        return start + (hashes & last), start + (hashes >> np.uint64(20) & last)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self._places(hashes):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found

    def add(self, hashes: np.ndarray) -> None:
        for place in self._places(hashes):
            np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, keys)), np.uint64)


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars


def twice_seen(texts: DataFrame, min_chars: int) -> LineFilter:
    """The filter of lines that more than one document may hold."""
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = texts.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    segments = min(MAX_SEGMENTS, parts_for(lines * BITS_PER_LINE, SEGMENT_BITS))
    size = SEGMENT_BITS // 8

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = LineFilter(segments), LineFilter(segments)
        for batch in batches:
            keys = [k for text in batch.column("text") for k in set(line_keys(text.as_py())) if _long_enough(k, min_chars)]
            hashes, counts = np.unique(_hashes(keys), return_counts=True)
            twice.add(hashes[(counts > 1) | once.holds(hashes)])
            once.add(hashes)
        parts = [(n, *(f.bits[n * size:(n + 1) * size] for f in (once, twice))) for n in range(segments)]
        rows = [(n, *(pa.compress(part.tobytes(), "zstd", asbytes=True) for part in both)) for n, *both in parts if both[0].any()]
        yield pa.RecordBatch.from_pylist([dict(zip(("segment", "once", "twice"), row)) for row in rows], schema=schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                new = [np.frombuffer(pa.decompress(row[c], size, "zstd", asbytes=True), np.uint8) for c in ("once", "twice")]
                once, twice = met.setdefault(row["segment"], (np.zeros(size, np.uint8), np.zeros(size, np.uint8)))
                twice |= new[1] | (once & new[0])
                once |= new[0]
        yield pa.RecordBatch.from_pylist([{"segment": n, "twice": t.tobytes()} for n, (_, t) in met.items()],
                                         schema=pa.schema([("segment", pa.int32()), ("twice", pa.binary())]))

    schema = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
    merged = (texts.select(F.col("text").cast("binary")).mapInArrow(build, "segment int, once binary, twice binary")
              .repartition("segment").mapInArrow(merge, "segment int, twice binary"))
    found = LineFilter(segments)
    for n, bits in merged.toLocalIterator():  # at most MAX_SEGMENTS rows
        found.bits[n * size:(n + 1) * size] = np.frombuffer(bits, np.uint8)
    return found


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True,
                        shared_lines: int = SHARED_LINES) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more: ``doc_id, n_lines, n_dropped, kept_text``.

    Lines are equal if they are identical without white space (space and the
    controls 9 to 13) at both ends and with A-Z lower-cased; those of fewer than
    ``min_chars`` characters always stay.  With ``keep_first`` such a line stays
    at its first place in the document with the smallest id, documents without
    an id coming last; rows identical in id and text all keep it.  Kept lines
    are joined as they were.

    There is one row per document row.  Null and empty texts are one empty line.
    Rows that repeat an id are documents of their own.  Further columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    suspected = spark.sparkContext.broadcast(twice_seen(texts, min_chars))
    rows = texts.select("doc_id", F.col("text").cast("binary").alias("text"), F.col("doc_id").isNull().alias("no_id"),
                        F.coalesce("doc_id", F.lit(0)).alias("row_id"), F.xxhash64("text").alias("text_key"))

    def suspects(text: bytes | None) -> set[bytes]:
        keys = [k for k in set(line_keys(text)) if _long_enough(k, min_chars)]
        return {line_digest(keys[at]) for at in np.flatnonzero(suspected.value.holds(_hashes(keys)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[bytes, tuple[int, tuple]] = {}

        def counted() -> pa.RecordBatch:
            columns = [pa.array(met, pa.binary()), pa.array([n for n, _ in met.values()], pa.int64()),
                       *(pa.array([row[at] for _, row in met.values()], kind) for at, kind in enumerate((pa.bool_(), pa.int64(), pa.int64())))]
            return pa.RecordBatch.from_arrays(columns, ["digest", "n_docs", *ROW])

        for batch in batches:
            for text, *row in zip(*(batch.column(c).to_pylist() for c in ("text", *ROW))):
                for digest in suspects(text):
                    n, first = met.get(digest, (0, tuple(row)))
                    met[digest] = n + 1, min(first, tuple(row))
                if len(met) >= GATHERED_LINES:
                    yield counted()
                    met.clear()
        yield counted()

    confirmed = settle(
        rows.select("text", *ROW).mapInArrow(count, "digest binary, n_docs long, no_id boolean, row_id long, text_key long")
        .groupBy("digest").agg(F.sum("n_docs").alias("n_docs"), F.min(F.struct(*ROW)).alias("first"))
        .where(F.col("n_docs") >= min_docs).select("digest", "first"), "lines")

    if confirmed.count() <= shared_lines:
        lines = spark.sparkContext.broadcast({bytes(d): tuple(first) for d, first in confirmed.collect()})
        rows = rows.withColumn("own", F.lit(None).cast("array<struct<digest: binary, first: boolean>>"))
    else:
        lines = None

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [list(suspects(text)) for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ROW), pa.array(found, pa.list_(pa.binary()))], [*ROW, "digests"])

        per_row = (rows.select("text", *ROW).mapInArrow(listed, "no_id boolean, row_id long, text_key long, digests array<binary>")
                   .dropDuplicates(ROW).select(*ROW, F.explode("digests").alias("digest")).join(confirmed, "digest")
                   .groupBy(*ROW).agg(F.collect_list(F.struct("digest", (F.col("first") == F.struct(*ROW)).alias("first"))).alias("own")))
        rows = rows.join(per_row, ROW, "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, own, *row in zip(*(batch.column(c).to_pylist() for c in ("text", "own", *ROW))):
                keys = line_keys(text)
                here = {o["digest"]: o["first"] for o in own or ()}
                dropped, spared = set(), set()
                for at in np.flatnonzero(suspected.value.holds(_hashes(keys))).tolist():
                    digest = line_digest(keys[at])
                    if lines is None:
                        is_first = here.get(digest)
                    else:
                        is_first = lines.value[digest] == tuple(row) if digest in lines.value else None
                    if is_first is None:
                        continue
                    if keep_first and is_first and digest not in spared:
                        spared.add(digest)
                    else:
                        dropped.add(at)
                n_lines.append(len(keys))
                n_dropped.append(len(dropped))
                kept.append(b"\n".join(line for at, line in enumerate((text or b"").split(b"\n")) if at not in dropped))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_lines", "n_dropped", "kept_text"])

    return (rows.mapInArrow(rewrite, "doc_id long, n_lines long, n_dropped long, kept_text binary")
            .withColumn("kept_text", F.col("kept_text").cast("string")))


def documents_without_common_lines(spark: SparkSession, base_dir: str, min_docs: int = 10) -> DataFrame:
    """Every document without the lines that ``min_docs`` documents or more hold."""
    return (drop_repeated_lines(load(spark, base_dir, "documents"), min_docs, keep_first=False)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")))
