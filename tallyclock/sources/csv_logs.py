"""Per-entity headered CSV logs: writing batches of punches and reading them back in file order.

A log is the folder ``entity_id=<id>/`` under the log root.  Each appended
batch adds one file per entity with that batch's punches in (ts, seq) order.
Only the batch that creates a log writes the ``entry_type,timestamp`` header;
later batches add data lines only.  Instants are written in UTC with nine
fraction digits.
"""

from __future__ import annotations

import os
import shutil
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclock.functions.instants import format_storage_instant, parse_instant
from tallyclock.session import settings
from tallyclock.sources.roster import join_small
from tallyclock.tables import stored

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = "entry_type,timestamp"
# The folder of punches without an entity, as Spark names it.
NO_ENTITY = "__HIVE_DEFAULT_PARTITION__"
# One file is read in one or more splits, each by one task from start to end.
SPLIT = ["_log", "_file", "_block"]
# A log is one small file in a folder of its own.  By default Spark lists each folder in a task of its
# own, and a task reads no more than 32 files.
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "200", "spark.sql.files.openCostInBytes": "262144"}


def run_starts(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Where a row differs from the one before it in any of ``columns``, none of them null; the first row never does."""
    starts = np.zeros(batch.num_rows, dtype=bool)
    for name in columns:
        column = batch.column(name)
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return starts


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the local or a mounted file system, or None when it lies elsewhere."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_local_files(lines: DataFrame, root: str) -> None:
    """Append ``lines`` (entity_id, value), sorted by entity within tasks, to the logs in the folder ``root``.

    Spark's own writer starts a process for each new local file to set its mode, which
    takes longer than writing a short log.  Here tasks write the files themselves,
    first to a folder that readers skip.  They move to their logs when all are
    written, so a run that fails before leaves the logs as they were.
    """
    batch_name = f"batch-{uuid.uuid4().hex}"
    staging = f"{root}/_{batch_name}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt has its own folder; only files of the one that counts are listed.
        folder = f"{staging}/{TaskContext.get().taskAttemptId()}"
        os.makedirs(folder)
        log, out = None, None
        for batch in batches:
            made = []
            bounds = [0, *np.flatnonzero(run_starts(batch, ["log"])).tolist(), batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                name = batch.column("log")[start].as_py()
                if name != log:
                    if out:
                        out.close()
                    log, out = name, open(f"{folder}/{name}", "w", encoding="utf-8", newline="")
                    made.append(name)
                    if not os.path.exists(f"{root}/{name}"):
                        out.write(HEADER + "\n")
                out.write("\n".join(batch.column("value").slice(start, end - start).to_pylist()) + "\n")
            yield pa.RecordBatch.from_pydict({"log": pa.array(made, pa.string()), "file": pa.array([f"{folder}/{n}" for n in made], pa.string())})
        if out:
            out.close()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for log, file in zip(*(column.to_pylist() for column in batch.columns)):
                target = f"{root}/{log}/{batch_name}.csv"
                os.makedirs(os.path.dirname(target), exist_ok=True)
                try:
                    os.replace(file, target)
                except FileNotFoundError:
                    # An earlier attempt of this task may have moved it.
                    if not os.path.exists(target):
                        raise
            yield batch.slice(0, 0)

    log = F.concat(F.lit("entity_id="), F.coalesce(F.col("entity_id").cast("string"), F.lit(NO_ENTITY)))
    try:
        written = stored(lines.select(log.alias("log"), "value").mapInArrow(write, "log string, file string"), "written-logs")
        written.repartition(lines.sparkSession.sparkContext.defaultParallelism).mapInArrow(move, written.schema).count()
    finally:
        shutil.rmtree(staging, ignore_errors=True)


def write_spark_files(lines: DataFrame, path: str) -> None:
    """Append ``lines`` (entity_id, ts, seq, value) to the logs under ``path`` on any file system that Spark writes to."""
    spark = lines.sparkSession
    lines = stored(lines, "log-lines")
    fresh = lines.select("entity_id").distinct()
    try:
        fresh = fresh.join(spark.read.text(path).select("entity_id").distinct(), "entity_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    headers = fresh.select("entity_id", F.lit(HEADER).alias("value"))
    # Headers have no time, so they come first.
    out = lines.unionByName(headers, allowMissingColumns=True).repartition("entity_id").sortWithinPartitions("entity_id", "ts", "seq")
    out.select("entity_id", "value").write.mode("append").partitionBy("entity_id").text(path)


def append_log(punches: DataFrame, path: str, drop_copies: bool = False) -> None:
    """Append valid punches (entity_id, seq, entry_type, ts) to the per-entity logs under ``path``.

    Entities whose log does not exist yet get the header line first.  One
    task writes each entity's batch, so its lines keep their (ts, seq) order.
    With ``drop_copies`` rows that share their entity, ``ts`` and ``seq`` count once.
    """
    if drop_copies:
        in_order = Window.partitionBy("entity_id").orderBy("ts", "seq")
        copy = (F.lag("ts").over(in_order) == F.col("ts")) & (F.lag("seq").over(in_order) == F.col("seq"))
        punches = punches.withColumn("_copy", copy).filter(~F.coalesce("_copy", F.lit(False)))
    else:
        punches = punches.repartition("entity_id")
    value = F.concat_ws(",", F.col("entry_type"), format_storage_instant(F.col("ts")))
    lines = punches.select("entity_id", "ts", "seq", value.alias("value"))
    folder = local_folder(punches.sparkSession, path)
    if folder is None:
        write_spark_files(lines, path)
    else:
        write_local_files(lines.sortWithinPartitions("entity_id", "ts", "seq"), folder)


def numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``_line``: the number of each row in its split, whose rows follow each other."""
    last, lines = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        index = np.arange(batch.num_rows)
        starts = run_starts(batch, SPLIT)
        first = [batch.column(name)[0] for name in SPLIT]
        carried = lines if first == last else 0
        start = np.maximum.accumulate(np.where(starts, index, -carried))
        numbers = index - start + 1
        last, lines = [batch.column(name)[-1] for name in SPLIT], int(numbers[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], names=[*batch.schema.names, "_line"])


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """All data lines of all logs: entity_id, position (1, 2, ... in file order), entry_type, ts.

    File order is the files' write time, then name; within a file, line order
    as scanned.  The header line is skipped.  The many small files are read once;
    each task numbers the lines of its splits, and only splits that follow
    another one of their log are looked up for the lines before them.
    """
    fields = F.split(F.col("value"), ",")
    with settings(spark, SMALL_FILES):
        data = spark.read.text(path).filter(F.col("value") != HEADER).select(
            F.coalesce(F.col("entity_id").cast("string"), F.lit(NO_ENTITY)).alias("_log"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            fields[0].alias("entry_type"),
            parse_instant(fields[1]).alias("ts"),
        )
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in data.schema)
        lines = stored(data.mapInArrow(numbered_lines, f"{columns}, _line long"), "log-lines")
    earlier = Window.partitionBy("_log").orderBy("_mtime", "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*SPLIT, "_mtime").agg(F.max("_line").alias("_lines"))
    later = splits.select(*SPLIT, F.sum("_lines").over(earlier).alias("_before")).filter("_before > 0")
    return join_small(lines, later, SPLIT).select(
        F.nullif(F.col("_log"), F.lit(NO_ENTITY)).cast("long").alias("entity_id"),
        (F.coalesce("_before", F.lit(0)) + F.col("_line")).alias("position"),
        "entry_type",
        "ts",
    )
