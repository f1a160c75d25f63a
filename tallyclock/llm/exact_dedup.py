"""Exact deduplication that shuffles only rows whose text may occur twice.

The first pass sets bits for every text hash and keeps the bits that were set
more than once: a Bloom filter of possibly repeated hashes.  The second pass
tests each row against it.  Rows that fail the test are certainly unique and
pass straight through; only the others are shuffled and grouped by their full
SHA-256.  The filter grows with the input up to ``MOST_BITS``; beyond that more
unique rows take the second path, and the result stays the same.

Null counts as the empty text.  Of equal texts the row with the largest doc_id
stays (a null id is the smallest).  Repeated rows are copies like any other:
exactly one of them stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.staging import staged, whole_row
from tallyclock.tables import read_table

BITS_PER_ROW = 16
# 16 MB on the driver and in each worker.
MOST_BITS = 1 << 27
SEEDS = (11, 23)


def fingerprint(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def cells(key: Column, bits: int) -> list[Column]:
    """The filter bits of a fingerprint."""
    return [F.xxhash64(key, F.lit(seed)).bitwiseAND(bits - 1) for seed in SEEDS]


def possibly_repeated(keys: DataFrame) -> Column:
    """Build the filter from all rows of ``keys`` (column ``key``); the result tests a column ``key``."""
    spark = keys.sparkSession
    bits = min(MOST_BITS, 1 << max(10, (BITS_PER_ROW * keys.count()).bit_length()))
    set_twice = (
        keys.select(F.explode(F.array(*cells(F.col("key"), bits))).alias("cell"))
        .groupBy("cell").agg(F.count("*").alias("times")).where("times > 1")
    )
    words = set_twice.groupBy(F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")
    ).toPandas()
    table = np.zeros(bits >> 6, np.int64)
    table[words["word"]] = words["bits"]
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def repeated(*places: pa.Array) -> pa.Array:
        hit = True
        for place in places:
            at = place.to_numpy()
            hit &= (shared.value[at >> 6] >> (at & 63)) & 1 == 1
        return pa.array(hit)

    return repeated(*cells(F.col("key"), bits))


def copies(docs: DataFrame) -> DataFrame:
    """Every document (doc_id, text) with the copy that stays, the number of copies, and whether it stays itself."""
    rows = staged(
        docs.select("doc_id", fingerprint(F.col("text")).alias("key"), F.monotonically_increasing_id().alias("row")), "fingerprints"
    )
    tested = staged(rows.withColumn("repeated", possibly_repeated(rows)), "tested")
    shared = tested.where("repeated")
    groups = staged(
        shared.groupBy("key").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size")), "groups"
    )
    once = tested.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "key"
    )
    grouped = shared.join(groups, "key").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), "key",
    )
    return once.unionByName(grouped).withColumn("text_sha256", F.lower(F.hex("key"))).drop("key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text; extra columns come along whatever their names."""
    rows = docs.select(whole_row(docs).alias("doc"), fingerprint(docs.text).alias("key"))
    marked = rows.withColumn("repeated", possibly_repeated(staged(rows.select("key"), "fingerprints")))
    rank = F.struct(F.col("doc.doc_id"), F.xxhash64("doc"))
    kept = marked.where("repeated").groupBy("key").agg(F.max_by("doc", rank).alias("doc"))
    return marked.where("not repeated").select("doc.*").unionByName(kept.select("doc.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    return copies(read_table(spark, root, "documents"))
