"""Quality rules for documents and for the hosts they come from.

Each text is measured in one pass over its words and lines.  A document that
breaks any rule is rejected.  These failures are also summed by host, and each
host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to them, so that a host with few documents is not condemned by one of
them.  All documents of a host whose drawn rate exceeds ``WORST_HOST_RATE`` are
rejected with it.

A null text has no words and fails.  Documents with a null host share one host.
Repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.staging import staged, whole_row
from tallyclock.llm.words import mix, run_hashes, run_starts, slices, split_words
from tallyclock.tables import read_table

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_SYMBOLS_PER_WORD = 0.1
SHORTEST_MEAN_WORD, LONGEST_MEAN_WORD = 2.0, 12.0
REPEAT_WINDOW = 8
WORST_HOST_RATE = 0.5
# Documents that the prior counts for at least, however much hosts differ.
LEAST_PRIOR = 4.0
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def per_text(texts: pa.Array, characters: bytes) -> np.ndarray:
    """How many of the given single-byte characters each text has."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    wanted = np.zeros(256, bool)
    wanted[list(characters)] = True
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return np.diff(np.searchsorted(np.flatnonzero(wanted[raw]), bounds - bounds[0]))


def repeated_words(starts: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each text, the words inside runs of ``REPEAT_WINDOW`` words that occur in it more than once."""
    inside = np.flatnonzero(run_starts(starts, REPEAT_WINDOW))
    runs = mix(run_hashes(codes.astype(np.uint64), REPEAT_WINDOW)[inside], owner[inside].astype(np.uint64))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = inside[order[np.append(same, False) | np.insert(same, 0, False)]] if len(runs) else inside
    change = np.zeros(len(codes) + 1, np.int32)
    np.add.at(change, again, 1)
    np.add.at(change, again + REPEAT_WINDOW, -1)
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=len(starts) - 1)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    worded = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.dictionary_encode().indices.to_numpy()
    keys = (owner.astype(np.int64) * (len(lines) + 1) + codes)[worded]
    return np.bincount(owner[worded], minlength=len(texts)) - np.bincount(np.unique(keys) // (len(lines) + 1), minlength=len(texts))


def measure_texts(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    found = (
        np.diff(words.starts),
        pc.utf8_length(texts).to_numpy() - per_text(texts, SPACES),
        per_text(texts, SYMBOLS),
        repeated_lines(texts),
        repeated_words(words.starts, words.codes, words.owners()),
    )
    return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], MEASURES)


def measures(text: Column) -> Column:
    """Struct of the measures of each text."""

    @F.arrow_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure_texts(texts.slice(a, b - a)) for a, b in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({m: pa.int64() for m in MEASURES}))

    return measured(text)


def fails_alone(m: str = "measured") -> Column:
    """Whether a document is too short or repeats itself."""
    return F.expr(f"{m}.n_words < {FEWEST_WORDS} or 100 * {m}.n_repeat_words > {MOST_REPEATED_PERCENT} * {m}.n_words")


def fails_any(m: str = "measured") -> Column:
    """Whether a document breaks any rule; it is then rejected, and counts against its host."""
    return fails_alone(m) | F.expr(
        f"{m}.n_symbols > {MOST_SYMBOLS_PER_WORD} * {m}.n_words or 2 * {m}.n_dup_lines > {m}.n_words"
        f" or {m}.word_chars not between {SHORTEST_MEAN_WORD} * {m}.n_words and {LONGEST_MEAN_WORD} * {m}.n_words"
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host in ``judged`` (host, failed), drawn towards all hosts by a fitted beta prior.

    The prior's mean is the overall rate; its weight follows from how much
    rates of hosts differ beyond chance.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    hosts = staged(hosts, "hosts")
    whole = hosts.agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"), F.count("*").alias("hosts")).first()
    mean = (whole.failures + 0.5) / (whole.docs + 1) if whole.docs else 0.5
    spread = hosts.agg(F.sum(F.col("docs") * F.pow(F.col("failures") / F.col("docs") - mean, 2)).alias("spread")).first().spread or 0.0
    chance = mean * (1 - mean)
    between = max((spread - chance * whole.hosts) / max(whole.docs, 1), chance / 1000)
    weight = max(chance / between - 1, LEAST_PRIOR)
    return hosts.select("host", ((F.col("failures") + mean * weight) / (F.col("docs") + weight)).alias("host_rate"))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to ``measured`` (host, measured, ...), which is read twice."""
    rates = host_rates(measured.select("host", fails_any().alias("failed"))).withColumnRenamed("host", "of")
    joined = measured.join(rates, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    good = ~fails_any() & (F.col("host_rate") <= WORST_HOST_RATE)
    return joined.withColumn("base_failed", fails_alone()).withColumn("kept", good)


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without those that break a rule or whose host is bad; texts are not shuffled unless hosts outgrow a broadcast."""
    rows = docs.select(whole_row(docs).alias("doc"), docs[host].alias("host"), measures(docs.text).alias("measured"))
    rates = host_rates(rows.select("host", fails_any().alias("failed")))
    bad = rates.where(F.col("host_rate") > WORST_HOST_RATE).withColumnRenamed("host", "of")
    return rows.where(~fails_any()).join(bad, F.col("host").eqNullSafe(F.col("of")), "left_anti").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, root, "documents")
    measured = staged(docs.select("doc_id", F.col("source").alias("host"), measures(docs.text).alias("measured")), "measures")
    return judge(measured).select("doc_id", "measured.*", "base_failed", "kept", "host_rate")
