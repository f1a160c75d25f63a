"""Words of Arrow text columns and 64-bit hashes of word runs, computed a whole batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Each distinct word of a batch is hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the 64-bit mixer.
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
# Text handled at once inside a task; keeps the working arrays of a batch small.
SLICE_BYTES = 1 << 20
# Text sent to a Python worker at once; both sides hold a batch whole.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass
class Words:
    """Words of a batch: text ``i`` holds words ``starts[i]:starts[i + 1]``; ``codes`` index ``distinct``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal in every batch and task."""
        known = pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)
        return known[self.codes] if len(known) else np.zeros(0, np.uint64)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each; a longer text has a range of its own.

    After the last one, memory that the work on them no longer uses goes back to
    the system: a Python worker outlives its task and would keep it.
    """
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // most
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(texts)]]) if len(texts) else [0]
    yield from zip(edges[:-1], edges[1:])
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    counts = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = flat.filter(filled).dictionary_encode()
    return Words(counts[bounds], coded.indices.to_numpy(), coded.dictionary)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the pairs (left, right)."""
    z = left * MULTIPLIERS[0] + right
    z ^= z >> np.uint64(29)
    z *= MULTIPLIERS[1]
    z ^= z >> np.uint64(32)
    return z


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by doubling; runs across texts are for the caller to drop."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    block, width, out, done = hashes, 1, None, 0
    while True:
        if size & width:
            out = block[:count] if out is None else mix(out, block[done : done + count])
            done += width
        if done == size:
            return out
        block = mix(block[:-width], block[width:])
        width *= 2


def run_starts(starts: np.ndarray, size: int) -> np.ndarray:
    """Whether a run of ``size`` words that begins at each position stays inside its text (for ``run_hashes``)."""
    total = int(starts[-1])
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(total)
    return (left >= size)[: max(0, total - size + 1)]
