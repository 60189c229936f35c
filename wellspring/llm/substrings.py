"""Passages that occur more than once, by relative Lempel-Ziv parsing.

The corpus is its own reference, indexed by anchors: of the short word windows
inside a phrase, the one with the smallest hash.  Equal phrases have equal
anchors, and neighbouring anchors touch or overlap, so a text that meets a
source's anchors in the same order and at the same distances holds its words.
Each anchor is listed with its first place in the corpus, its source.

A text is parsed from left to right.  A factor starts at an anchor with an
earlier source and runs on for as long as the next anchor continues there.
Factors of a phrase's length and more are duplicate spans, and so are their
sources.  Phrases that lie in no such factor, those across factor boundaries
and those in first occurrences, are looked up one by one if their anchor occurs
elsewhere.  The first occurrence of a phrase is never inside a factor, since
its source would be an earlier one, so no repetition is missed.

Texts travel in groups, and the index is split into blocks by ranges of the
hash.  A group asks each block once about its distinct keys, packed into
arrays, so a passage that a million texts share costs a block one entry per
group and not one per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.tables import load, parts_for, text_bytes
from wellspring.llm.words import hash_windows, hash_words, split_words

PHRASE_WORDS = 35

#: Bytes of text whose keys one block of the index holds, about.
BLOCK_BYTES = 16 << 20

#: A place in a group of texts is the text's number times this, plus the word's.
TEXT = 1 << 32


def text_groups(docs: DataFrame, total: int) -> DataFrame:
    """``docs`` with ``text_group``: groups of 2 to 32 MB of text, about 200 for a middling table."""
    groups = parts_for(total, min(32 << 20, max(2 << 20, total // 200)))
    return docs.withColumn("text_group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))


def by_block(keys: np.ndarray, blocks: int) -> Iterator[tuple[int, slice]]:
    """The blocks that sorted keys fall into: equal ranges of the hash."""
    block = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])[:len(keys)]).tolist()
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(block[start]), slice(start, end)


def anchor_words(phrase_words: int) -> int:
    """The length of anchors: enough for neighbouring ones to leave no word out between them."""
    return phrase_words // 2 + 1


def anchors_of(windows: np.ndarray, phrase_words: int) -> np.ndarray:
    """Where the anchor of each phrase starts, ascending, given the hashes of the text's anchor-long windows."""
    inside = np.lib.stride_tricks.sliding_window_view(windows, phrase_words - anchor_words(phrase_words) + 1)
    return inside.argmin(axis=1) + np.arange(len(inside))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts two-part keys, equal ones as they come, and where each distinct key starts in it."""
    order = np.lexsort((keys[1], keys[0]))
    high, low = keys[:, order]
    return order, np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(order)])


def factors(places: np.ndarray, source_groups: np.ndarray, sources: np.ndarray, group: int, phrase_words: int) -> np.ndarray:
    """Parse a group's texts: the start, length, source group and source of each long factor, as rows.

    ``places`` are those of all anchors, ascending; a source group of -1 says
    that an anchor occurs nowhere else.
    """
    earlier = (source_groups >= 0) & ((source_groups < group) | ((source_groups == group) & (sources < places)))
    goes_on = (earlier[1:] & earlier[:-1] & (source_groups[1:] == source_groups[:-1]) & (places[1:] // TEXT == places[:-1] // TEXT)
               & (np.diff(sources) == np.diff(places)))
    first = np.flatnonzero(earlier & ~np.append(False, goes_on)[:len(places)])
    last = np.flatnonzero(earlier & ~np.append(goes_on, False)[:len(places)])
    lengths = places[last] - places[first] + anchor_words(phrase_words)
    found = np.stack((places[first], lengths, source_groups[first], sources[first]))
    return found[:, lengths >= phrase_words]


def merged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Spans of places as few that don't overlap: rows of starts and ends."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    gap = starts[1:] > ends[:-1]
    return np.stack((starts[np.append(True, gap)[:len(starts)]], ends[np.append(gap, True)[:len(starts)]]))


def covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which words lie in a phrase, given whether one starts at each place."""
    change = np.zeros(n_words + 1, np.int64)
    change[:len(starts)] += starts
    change[width:width + len(starts)] -= starts
    return np.cumsum(change[:-1]) > 0


def _pack(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([np.ascontiguousarray(a).tobytes() for a in arrays], pa.binary())


def _unpack(column: pa.ChunkedArray, dtype: type, rows: int = 1) -> list[np.ndarray]:
    """Packed arrays, those of several rows as matrices."""
    every = [np.frombuffer(v.as_buffer(), dtype) if v.is_valid else np.empty(0, dtype) for v in column]
    return [a.reshape(rows, -1) for a in every] if rows > 1 else every


def _joined(arrays: list[np.ndarray], dtype: type, rows: int) -> np.ndarray:
    return np.concatenate([np.empty((rows, 0), dtype), *arrays], axis=1)


def repeated_passages(docs: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """What repeats in each text: ``doc_id, n_words, n_removed, spans, kept_text``, one row per document row.

    Words are runs of characters other than space and the controls 9 to 13.  A
    word repeats if it lies in a run of ``phrase_words`` words that also starts
    anywhere else, in the same text or another; copies repeat as a whole, and
    none of them is spared.  ``spans`` are the word ranges (end excluded) and
    ``kept_text`` the other words, joined by single spaces.  Null and short
    texts have no phrases.  Rows with repeated or null ids are texts like all
    others; further columns are ignored.

    Words are compared by two independent 64-bit hashes of each window.
    """
    total = text_bytes(docs)
    blocks = parts_for(total, BLOCK_BYTES)
    texts = text_groups(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), total)

    def ordered(group: pa.Table) -> pa.Table:
        """Rows arrive in any order, but places must mean the same in every step."""
        return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def read(group: pa.Table) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
        """Word hashes and each phrase's anchor, of texts that have phrases; the places and keys of all anchors."""
        width = anchor_words(phrase_words)
        parsed, places, keys = {}, [np.empty(0, np.int64)], []
        for number, text in enumerate(ordered(group)["text"]):
            own = hash_words(split_words(text.as_py()))
            if len(own) >= phrase_words:
                windows = hash_windows(own, width)
                anchors = anchors_of(windows, phrase_words)
                at = anchors[np.append(True, anchors[1:] != anchors[:-1])]
                parsed[number] = own, anchors.astype(np.int32)
                places.append(at + number * TEXT)
                keys.append(np.stack((windows[at], hash_windows(own, width, 1)[at])))
        return parsed, np.concatenate(places), _joined(keys, np.uint64, 2)

    def list_anchors(group: pa.Table) -> pa.Table:
        _, places, keys = read(group)
        order, starts = distinct(keys)
        chosen, often = order[starts], np.diff(np.append(starts, len(order))) > 1
        parts = list(by_block(keys[0, chosen], blocks))
        return pa.table({"block": pa.array([b for b, _ in parts], pa.int32()),
                         "text_group": pa.array([group["text_group"][0].as_py()] * len(parts), pa.int64()),
                         "keys": _pack(keys[:, chosen[p]] for _, p in parts), "places": _pack(places[chosen[p]] for _, p in parts),
                         "often": _pack(often[p] for _, p in parts)})

    def find_sources(block: pa.Table) -> pa.Table:
        """The first place of each anchor that occurs again, by its number among those that a group listed."""
        block = block.sort_by("text_group")
        asked = _unpack(block["keys"], np.uint64, 2)
        sizes = [k.shape[1] for k in asked]
        groups = np.repeat(block["text_group"].to_numpy(), sizes)
        places, often = np.concatenate(_unpack(block["places"], np.int64)), np.concatenate(_unpack(block["often"], bool))
        order, starts = distinct(_joined(asked, np.uint64, 2))
        counts = np.diff(np.append(starts, len(order)))
        again = np.empty(len(order), bool)
        again[order] = np.repeat((counts > 1) | np.logical_or.reduceat(often[order], starts), counts)
        source = np.empty(len(order), np.int64)
        source[order] = np.repeat(order[starts], counts)
        found, end = [], 0
        for size in sizes:
            at = np.flatnonzero(again[end:end + size])
            found.append(np.stack((at, groups[source[end + at]], places[source[end + at]])))
            end += size
        return pa.table({"text_group": block["text_group"], "block": block["block"], "sources": _pack(found)})

    def parse(group: pa.Table, answers: pa.Table) -> pa.Table:
        """Long factors and their sources, and the phrases still to be looked up."""
        number = group["text_group"][0].as_py()
        parsed, places, keys = read(group)
        order, starts = distinct(keys)
        listed = np.full((2, len(starts)), -1, np.int64)
        parts = dict(by_block(keys[0, order[starts]], blocks))
        for block, found in zip(answers["block"].to_pylist(), _unpack(answers["sources"], np.int64, 3)):
            listed[:, parts[block].start + found[0]] = found[1:]
        sources = np.empty((2, len(places)), np.int64)
        sources[:, order] = np.repeat(listed, np.diff(np.append(starts, len(order))), axis=1)
        long = factors(places, *sources, number, phrase_words)

        known = places[sources[0] >= 0]
        phrases = []
        for text, (own, anchors) in parsed.items():
            mine = known[slice(*np.searchsorted(known, (text * TEXT, (text + 1) * TEXT)))] - text * TEXT
            if len(mine):
                marks = np.zeros(len(own), bool)
                marks[mine] = True
                left = marks[anchors]
                for start, length in long[:2, slice(*np.searchsorted(long[0], (text * TEXT, (text + 1) * TEXT)))].T.tolist():
                    left[start - text * TEXT:start - text * TEXT + length - phrase_words + 1] = False
                if left.any():
                    phrases.append(np.stack([hash_windows(own, phrase_words, which)[left] for which in (0, 1)]))
        phrases = _joined(phrases, np.uint64, 2)
        order, starts = distinct(phrases)
        often, phrases = np.diff(np.append(starts, len(order))) > 1, phrases[:, order[starts]]
        rows = [(block, number, phrases[:, p], often[p], ()) for block, p in by_block(phrases[0], blocks)]

        owners = np.append(np.full(long.shape[1], number), long[2])
        at, lengths = np.append(long[0], long[3]), np.tile(long[1], 2)
        for owner in np.unique(owners).tolist():
            rows.append((owner % blocks, owner, (), (), merged(at[owners == owner], lengths[owners == owner])))
        block, owner, asked, often, spans = zip(*rows) if rows else [()] * 5
        return pa.table({"block": pa.array(block, pa.int32()), "text_group": pa.array(owner, pa.int64()), "keys": _pack(asked),
                         "often": _pack(often), "spans": _pack(spans)})

    def look_up(block: pa.Table) -> pa.Table:
        """The phrases of each group that occur again.  Spans of factors pass through, merged by their group."""
        asked, often = _unpack(block["keys"], np.uint64, 2), _unpack(block["often"], bool)
        every = _joined(asked, np.uint64, 2)
        order, starts = distinct(every)
        counts = np.diff(np.append(starts, len(order)))
        again = np.concatenate(often)
        again[order] |= np.repeat(counts > 1, counts)
        ends = np.cumsum([k.shape[1] for k in asked])
        spans: dict[int, list[np.ndarray]] = {}
        rows = []
        for owner, keys, end, found in zip(block["text_group"].to_pylist(), asked, ends, _unpack(block["spans"], np.int64, 2)):
            if found.size:
                spans.setdefault(owner, []).append(found)
            elif keys.size:
                rows.append((owner, keys[:, again[end - keys.shape[1]:end]], ()))
        for owner, found in spans.items():
            starts, ends = np.concatenate(found, axis=1)
            rows.append((owner, (), merged(starts, ends - starts)))
        owner, keys, found = zip(*rows) if rows else [()] * 3
        return pa.table({"text_group": pa.array(owner, pa.int64()), "keys": _pack(keys), "spans": _pack(found)})

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = ordered(group)
        known = _joined(_unpack(answers["keys"], np.uint64, 2), np.uint64, 2)
        known = known[:, np.lexsort((known[1], known[0]))]
        starts, ends = _joined(_unpack(answers["spans"], np.int64, 2), np.int64, 2)
        starts, ends = merged(starts, ends - starts)
        n_words, n_removed, spans, kept = [], [], [], []
        for number, text in enumerate(group["text"]):
            words = split_words(text.as_py())
            n_words.append(len(words))
            out = np.zeros(len(words), bool)
            if known.size and len(words) >= phrase_words:
                hashes = hash_words(words)
                high = hash_windows(hashes, phrase_words)
                at = np.minimum(np.searchsorted(known[0], high), known.shape[1] - 1)
                hit = known[0, at] == high
                if hit.any():
                    low = hash_windows(hashes, phrase_words, 1)
                    # Two phrases may share the first hash, hardly ever more.
                    after = np.minimum(at + 1, known.shape[1] - 1)
                    hit &= (known[1, at] == low) | ((known[0, after] == high) & (known[1, after] == low))
                    out |= covered(hit, phrase_words, len(words))
            for at in range(*np.searchsorted(starts, (number * TEXT, (number + 1) * TEXT)).tolist()):
                out[starts[at] - number * TEXT:ends[at] - number * TEXT] = True
            edges = np.flatnonzero(np.diff(np.concatenate(([False], out, [False])).astype(np.int8))).tolist()
            n_removed.append(int(out.sum()))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(b" ".join([words[at] for at in np.flatnonzero(~out)] if edges else words).decode())
        return pa.table({"doc_id": group["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         "kept_text": pa.array(kept, pa.string())})

    sources = (texts.groupBy("text_group").applyInArrow(list_anchors, "block int, text_group long, keys binary, places binary, often binary")
               .groupBy("block").applyInArrow(find_sources, "text_group long, block int, sources binary"))
    found = (texts.groupBy("text_group").cogroup(sources.groupBy("text_group"))
             .applyInArrow(parse, "block int, text_group long, keys binary, often binary, spans binary")
             .groupBy("block").applyInArrow(look_up, "text_group long, keys binary, spans binary"))
    return texts.groupBy("text_group").cogroup(found.groupBy("text_group")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<struct<start int, end int>>, kept_text string")


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that occur elsewhere too."""
    return (repeated_passages(load(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans"))
