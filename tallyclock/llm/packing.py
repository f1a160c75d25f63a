"""Packing token ids into rows of one length for training, without padding more than needed.

Each task packs its own documents, a bounded number of tokens at a time.  A
document longer than a row is split: its full rows are written as they are and
only the rest is packed.  The parts are placed longest first, each in the open
row that it fills best (best fit decreasing); a segment tree over free space
finds that row.  No token is dropped, repeated or moved inside its document.

Each packed row has the ids as little-endian 32-bit integers padded to the row
length, the cumulative segment lengths, the position of each id in its segment,
and for each segment the document and the offset in it, so documents can be put
together again.  A null document or one without ids takes no place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyclock.llm.words import slices
from tallyclock.tables import read_table

ROW_LENGTH = 2048
# Tokens that a task gathers before it packs them.
CHUNK_TOKENS = 1 << 20
# Text encoded at once; a byte may well become half a token.
SLICE_BYTES = 1 << 20
# The pattern that splits texts for the public byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids of the vocabulary stop below this one, which pads rows.
PAD_ID = 50256


class FreeSpace:
    """Open rows by free space, with a segment tree that finds the tightest row for a part."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, free space) with the least free space that is at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows as lists of part numbers; no row holds more than ``length``."""
    free, rows = FreeSpace(length), []
    for part in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[part])
        found = free.take(size)
        if found is None:
            found = (len(rows), length)
            rows.append([])
        row, space = found
        rows[row].append(part)
        if space > size:
            free.add(row, space - size)
    return rows


def packed(docs: pa.Array, ids: pa.ListArray, length: int, pad: int) -> pa.RecordBatch:
    """Pack the ids of some documents into rows."""
    tokens = ids.flatten().to_numpy().astype("<i4", copy=False)
    size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(size) - size
    parts = -(-size // length)
    doc = np.repeat(np.arange(len(size)), parts)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    part_size = np.minimum(size[doc] - offset, length)
    rows = best_fit(part_size, length)
    order = np.array([p for row in rows for p in row], np.int64)
    per_row = np.array([len(row) for row in rows], np.int64)
    row_of = np.repeat(np.arange(len(rows)), per_row)
    part_size, doc, offset = part_size[order], doc[order], offset[order]
    ends = np.cumsum(part_size)
    row_first = np.concatenate([[0], np.cumsum(per_row)])
    filled = np.concatenate([[0], ends])[row_first]
    begin = ends - part_size - filled[:-1][row_of]
    total = int(part_size.sum())
    small = np.int32 if max(total, len(rows) * length, len(tokens)) < 1 << 31 else np.int64
    position = np.arange(total, dtype=small) - np.repeat((ends - part_size).astype(small), part_size)
    target = np.repeat((row_of * length + begin).astype(small), part_size) + position
    matrix = np.full(len(rows) * length, pad, "<i4")
    matrix[target] = tokens[np.repeat((first[doc] + offset).astype(small), part_size) + position]
    places = np.zeros(len(rows) * length, "<i4")
    places[target] = position
    lengths = np.insert(begin + part_size, row_first[:-1], 0)
    edges = pa.array(row_first, pa.int32())
    binary = lambda cells: pa.array([r.tobytes() for r in cells.reshape(-1, length)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            binary(matrix),
            binary(places),
            pa.ListArray.from_arrays(pa.array(row_first + np.arange(len(row_first)), pa.int32()), pa.array(lengths, pa.int32())),
            pa.ListArray.from_arrays(edges, docs.take(pa.array(doc))),
            pa.ListArray.from_arrays(edges, pa.array(offset, pa.int64())),
        ],
        ["ids", "positions", "cumulative_lengths", "doc_ids", "offsets"],
    )


ROWS = "ids binary, positions binary, cumulative_lengths array<int>, doc_ids array<{key}>, offsets array<bigint>"


def row_packer(length: int, pad: int, ids_of: Callable[[pa.RecordBatch], Iterator[tuple[pa.Array, pa.ListArray]]]):
    """A ``mapInArrow`` function that packs what ``ids_of`` makes of each batch: documents with their ids, a part at a time."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for docs, ids in ids_of(batch):
                held.append((docs, ids))
                count += len(ids.flatten())
                if count >= CHUNK_TOKENS:
                    yield packed(*map(pa.concat_arrays, zip(*held)), length, pad)
                    held, count = [], 0
        if held:
            yield packed(*map(pa.concat_arrays, zip(*held)), length, pad)

    return rows


def pack(tokens: DataFrame, length: int = ROW_LENGTH, pad: int = PAD_ID) -> DataFrame:
    """Pack ``tokens`` (doc_id, ids) into rows of ``length`` ids."""

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        docs, ids = batch.columns
        chunk = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_TOKENS
        edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1), len(ids)]
        for a, b in zip(edges, edges[1:]):
            yield docs.slice(a, b - a), ids.slice(a, b - a)

    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(row_packer(length, pad, parts), ROWS.format(key=key))


def byte_pair_encoder(ranks: str | None = None) -> Callable[[pa.Array], pa.ListArray]:
    """Turns texts into ids of the byte-level vocabulary file ``ranks``; null for a null text."""
    import tiktoken

    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        known = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    vocabulary = tiktoken.Encoding("byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})

    def encoded(texts: pa.Array) -> pa.ListArray:
        found = [np.zeros(0, np.int32) if t is None else vocabulary.encode_to_numpy(t, disallowed_special=()) for t in texts.to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(f) for f in found])])
        missing = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
        values = np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32(), mask=missing), pa.array(values))

    return encoded


def pack_texts(docs: DataFrame, length: int = ROW_LENGTH, pad: int = PAD_ID, ranks: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and pack the ids in one pass, a slice of text at a time."""
    encode = byte_pair_encoder(ranks)

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        keys, texts = batch.columns
        for a, b in slices(texts, SLICE_BYTES):
            yield keys.slice(a, b - a), encode(texts.slice(a, b - a))

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(row_packer(length, pad, parts), ROWS.format(key=key))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_texts(read_table(spark, root, "documents"))
