"""Words and hashed word windows of one text, for code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Odd multipliers of the window hash.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def small_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, so that what a task makes of them stays small.

    Python workers outlive their tasks, so memory that is free again at the
    end goes back to the system.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    batch = None
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than space and the controls 9 to 13, as UTF-8.

    ``lower`` turns A-Z into a-z and leaves all other characters alone.
    """
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each salt gives another order."""
    out = values + np.uint64((salt * BASES[0] + BASES[1]) % 2 ** 64)
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(32))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    found = _powers.get(base)
    if found is None or len(found[0]) < n:
        size = max(4096, 1 << int(n - 1).bit_length())
        factors = [np.full(size, b, np.uint64) for b in (base, pow(base, -1, 2 ** 64))]
        for f in factors:
            f[0] = 1
        found = tuple(np.cumprod(f, dtype=np.uint64) for f in factors)
        if size <= 1 << 16:  # longer texts are rare, and workers keep what is stored here
            _powers[base] = found
    return found[0][:n], found[1][:n]


def hash_windows(hashes: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """A hash of every ``width`` consecutive words; empty if there are fewer.

    ``which`` chooses one of two independent hashes of the same words.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = _powers_of(BASES[which], n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes, which) * up, dtype=np.uint64)))
    return mix((sums[width:] - sums[:-width]) * down[:n - width + 1])


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A text of fewer words, but not none, is one shingle as a whole.
    """
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(hash_windows(hash_words(words), min(width, len(words))))


def is_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys a sorted array holds."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
