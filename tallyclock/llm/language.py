"""Language identification by piece unigrams, summed over every way to cut a word into pieces.

Training counts, for each language, how often each piece of a fixed public
vocabulary occurs in the labelled texts.  A word's probability in a language is
the sum over all its cuts of the product of the piece probabilities, found with
a forward pass; a text's is the product over its words.  A word may have any length: the forward
values are rescaled on the way, so text without spaces is summed over all its cuts too.

Text without a letter, null text, and every text if there was nothing to learn
from get ``und`` with score 0.  The score is the share of the best language among all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from collections.abc import Iterator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.pieces import Pieces, length_groups, vocabulary_path
from tallyclock.llm.words import Words, slices
from tallyclock.tables import read_table

UNKNOWN_LANGUAGE = "und"
# Characters after which the forward values are rescaled, before they can reach zero.
RESCALED_EVERY = 16
# Text scored at once: the more, the more often a distinct word is met again.
WIDE = 24 << 20
# Added to every count, so that a piece unseen in one language does not rule it out.
SMOOTHING = 0.5
# Probability of a character outside the vocabulary, in every language.
OUTSIDE = 1e-7


def letter_words(texts: pa.Array) -> Words:
    """Lower-case words without digits and signs."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+", " ")
    lists = pc.ascii_split_whitespace(letters)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = flat.filter(filled).dictionary_encode()
    return Words(before[lists.offsets.to_numpy() - lists.offsets[0].as_py()], coded.indices.to_numpy(), coded.dictionary)


def piece_counts(pieces: Pieces, texts: pa.Array) -> np.ndarray:
    """How often each piece occurs anywhere in the words of ``texts``."""
    total = np.zeros(pieces.size)
    for a, b in slices(texts, WIDE):
        words = letter_words(texts.slice(a, b - a))
        times = np.bincount(words.codes, minlength=len(words.distinct))
        for group, codes in length_groups(words.distinct):
            for found in pieces.matches(codes).values():
                total += np.bincount(found.ids, weights=times[group[found.words]], minlength=pieces.size)
    return total


def learn(labelled: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages in ``labelled`` (text, lang) and their piece probabilities, one column each.

    What reaches the driver has at most one row per piece and language.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang")
            for lang in langs.unique().to_pylist():
                found = piece_counts(shared.value, texts.filter(pc.equal(langs, lang)))
                totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(seen), pa.string()), "piece": seen.astype(np.int32), "times": total[seen]}
            )

    counts = (
        labelled.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(counted, "lang string, piece int, times double")
        .groupBy("lang", "piece").agg(F.sum("times").alias("times")).toPandas()
    )
    langs = sorted(counts["lang"].unique())
    table = np.full((pieces.size, len(langs)), SMOOTHING)
    table[counts["piece"], pd.Categorical(counts["lang"], categories=langs).codes] += counts["times"]
    return langs, table / table.sum(axis=0)


def word_scores(pieces: Pieces, chances: np.ndarray, words: pa.Array) -> np.ndarray:
    """Log probability of each word in each language, over all cuts into pieces."""
    out = np.zeros((len(words), chances.shape[1]))
    for group, codes in length_groups(words):
        length, count = codes.shape
        found = pieces.matches(codes)
        # Only as many earlier values are kept as the longest piece reaches back.
        kept = max(found, default=1) + 1
        forward = np.ones((kept, count, chances.shape[1]))
        for end in range(1, length + 1):
            here = forward[(end - 1) % kept] * OUTSIDE
            for n in found:
                if n > end:
                    break
                at, ids = found[n].at(end - n)
                here[at] += forward[(end - n) % kept, at] * chances[ids]
            if end % RESCALED_EVERY == 0 or end == length:
                out[group] += np.log(here)
                forward /= here
                here = np.ones_like(here)
            forward[end % kept] = here
    return out


def predict(spark: SparkSession, text: Column, pieces: Pieces, langs: list[str], chances: np.ndarray) -> Column:
    """Struct of ``lang`` and ``score`` for each text."""
    shared = spark.sparkContext.broadcast((pieces, chances))

    def best(texts: pa.Array) -> pa.Array:
        words = letter_words(texts)
        by_word = word_scores(*shared.value, words.distinct)
        owner = words.owners()
        total = np.stack([np.bincount(owner, by_word[words.codes, k], len(texts)) for k in range(len(langs))], axis=1)
        top = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        none = ~pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        names = np.array([*langs, UNKNOWN_LANGUAGE], object)[np.where(none, len(langs), top)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(none, 0.0, score))], ["lang", "score"])

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [best(texts.slice(a, b - a)) for a, b in slices(texts, WIDE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"lang": pa.string(), "score": pa.float64()}))

    if not langs:
        return F.struct(F.lit(UNKNOWN_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    return predicted(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out")
    )
    pieces = Pieces.load(vocabulary_path())
    found = predict(spark, docs.text, pieces, *learn(docs.where("not held_out"), pieces))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
