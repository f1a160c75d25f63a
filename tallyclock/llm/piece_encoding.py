"""Encoding texts to piece ids and back over a fixed public vocabulary.

Each distinct word of a batch is cut once into the pieces of the highest total
score (a Viterbi search).  Words of one length advance together: hashes of all
their substrings are looked up in the sorted piece hashes, and one vectorised
maximum per end position keeps the best last piece.  Characters outside the
vocabulary are spelled by the ids of their UTF-8 bytes, so every text comes back
unchanged.  The ids follow the piece scores, not a merge order, and may
differ from those of a merging tokenizer over the same vocabulary.

A null text has null ids; an empty text is the added first space alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.pieces import TYPED_SPACE_MARK, Pieces, length_groups, spaced_words, vocabulary_path
from tallyclock.llm.staging import whole_row
from tallyclock.llm.words import slices
from tallyclock.tables import read_table

# Score of a character spelled in bytes: below any path of pieces that covers it.
SPELLED = -100.0
# Text cut at once: the more, the more often a distinct word is met again.
WIDE = 24 << 20


def best_pieces(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best cut of each word (columns of ``codes``), and how many there are.

    Ids from ``pieces.size`` on stand for a character (its code plus that size)
    to be spelled in bytes.
    """
    length, count = codes.shape
    found = pieces.matches(codes)
    best = np.zeros((length + 1, count))
    last = np.empty((length + 1, count), np.int32)
    width = np.ones((length + 1, count), np.int32)
    for end in range(1, length + 1):
        best[end] = best[end - 1] + SPELLED
        last[end] = codes[end - 1] + np.uint64(pieces.size)
        for n in found:
            if n > end:
                break
            words, ids = found[n].at(end - n)
            score = best[end - n, words] + pieces.scores[ids]
            better = score > best[end, words]
            words = words[better]
            best[end, words] = score[better]
            last[end, words] = ids[better]
            width[end, words] = n
    columns, at, back = np.arange(count), np.full(count, length), []
    while at.any():
        back.append(np.where(at > 0, last[at, columns], -1))
        at = np.where(at > 0, at - width[at, columns], 0)
    cut = np.stack(back[::-1], axis=1)
    return cut[cut >= 0], (cut >= 0).sum(axis=1)


def spell(pieces: Pieces, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary by the ids of their bytes."""
    odd = np.flatnonzero(ids >= pieces.size)
    if not len(odd):
        return ids, owner
    codes = ids[odd] - pieces.size
    codes[codes == TYPED_SPACE_MARK] = 0x2581
    spelled = [chr(c).encode() for c in codes]
    repeat = np.ones(len(ids), np.int64)
    repeat[odd] = [len(b) for b in spelled]
    at = np.repeat(ids >= pieces.size, repeat)
    out = np.repeat(ids, repeat)
    out[at] = pieces.bytes_at[np.frombuffer(b"".join(spelled), np.uint8)]
    return out, np.repeat(owner, repeat)


def encode_words(pieces: Pieces, words: pa.Array) -> pa.ListArray:
    """Piece ids of every distinct word."""
    ids, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for group, codes in length_groups(words):
        cut, counts = best_pieces(pieces, codes)
        cut, owner = spell(pieces, cut, np.repeat(group, counts))
        ids.append(cut)
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])
    return pa.ListArray.from_arrays(starts.astype(np.int32), np.concatenate(ids)[order].astype(np.int32))


def encode_texts(pieces: Pieces, texts: pa.Array) -> pa.ListArray:
    words = spaced_words(texts)
    by_word = encode_words(pieces, words.distinct).take(pa.array(words.codes))
    starts = (by_word.offsets.to_numpy() - by_word.offsets[0].as_py())[words.starts]
    missing = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32(), mask=missing), by_word.flatten())


def decode_ids(surfaces: pa.Array, ids: pa.ListArray) -> pa.Array:
    starts = ids.offsets
    spelled = pa.ListArray.from_arrays(starts, surfaces.take(ids.values), mask=ids.is_null() if ids.null_count else None)
    joined = pc.binary_join(spelled, b"")
    return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)


def encode(spark: SparkSession, text: Column, model: str) -> Column:
    """``text`` as an array of piece ids of the vocabulary file ``model``, which the driver reads."""
    shared = spark.sparkContext.broadcast(Pieces.load(model))

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = [encode_texts(shared.value, texts.slice(a, b - a)) for a, b in slices(texts, WIDE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded(text)


def decode(spark: SparkSession, ids: Column, model: str) -> Column:
    """The text that ``encode`` made ``ids`` of."""
    shared = spark.sparkContext.broadcast(Pieces.load(model).surfaces)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return decode_ids(pa.array(shared.value, pa.binary()), lists)

    return decoded(ids)


def tokenize(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` whole as ``doc``, with ``ids`` and the text ``decoded`` from them."""
    spark, path = docs.sparkSession, model or vocabulary_path()
    encoded = docs.select(whole_row(docs).alias("doc"), encode(spark, docs.text, path).alias("ids"))
    return encoded.withColumn("decoded", decode(spark, F.col("ids"), path))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    return tokenize(read_table(spark, root, "documents")).select(
        "doc.doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        F.col("decoded").eqNullSafe(F.col("doc.text")).alias("round_trip"),
    )
