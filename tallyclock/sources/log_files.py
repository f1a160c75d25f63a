"""Legacy CSV log files, one row per physical line, from a table of lines or from the files themselves.

Each file is one entity's headered CSV log (``entity_id=<id>`` in its path).
Line 1 names the column order (``entry_type,timestamp`` or
``timestamp,entry_type``; a byte-order mark is ignored).  A trailing ``\\r`` is
part of the line ending.  Blank lines are skipped.  Every other line is one
record: commas separate fields and double quotes around a field are removed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclock.functions.instants import parse_instant
from tallyclock.sources.punch_log import ENTRY_TYPES, MalformedLogError
from tallyclock.sources.roster import join_small

SWAPPED_HEADER = "timestamp,entry_type"
BOM = "﻿"
# Exactly two fields.  A field that begins with a quote ends at its closing quote, and doubled
# quotes inside it are text; in any other field a quote is an ordinary character.
TWO_FIELDS = r'\A(?:"((?:[^"]++|"")*+)"|([^,"][^,]*+|)),(?:"((?:[^"]++|"")*+)"|([^,"][^,]*+|))\z'

REASONS = ("field_count", "bad_entry_type", "bad_timestamp")


def _body(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _field(body: Column, quoted: int, plain: int) -> Column:
    q = F.regexp_extract(body, TWO_FIELDS, quoted)
    p = F.regexp_extract(body, TWO_FIELDS, plain)
    return F.when(q != "", q).when(p != "", p).otherwise(F.lit(""))


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All lines of the files below ``path``, and the first line of each file.

    Lines have ``file_name`` (relative to ``path``), ``line_no`` and, for records of
    two fields, ``position`` among those of the file.  A large file is read in splits
    by many tasks; each numbers its own lines, and the splits' totals carry the
    numbers on.  A missing file or folder has no lines.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = spark.createDataFrame([], "file_name string, line_no long, line string, received_at timestamp, position long")
        return lines, lines.select("file_name", "line")
    root = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().getPath().rstrip("/")
    # Paths come percent-encoded; a plus sign in them stands for itself.
    name = F.url_decode(F.regexp_replace("_metadata.file_path", "\\+", "%2B"))
    below = F.substring_index(name, f"{root}/", -1)
    raw = text.select(
        F.when(name.endswith(root), F.lit(root.rsplit("/", 1)[-1])).otherwise(below).alias("file_name"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_row"),
    )
    first = raw.filter("_split = 0").groupBy("file_name").agg(F.min(F.struct("_row", "line")).alias("first"))
    in_split = Window.partitionBy("file_name", "_split").orderBy("_row")
    record = (~((F.col("_split") == 0) & (F.col("_line") == 1)) & _body(F.col("line")).rlike(TWO_FIELDS)).cast("long")
    numbered = raw.withColumn("_line", F.row_number().over(in_split)).withColumn("_is_record", record)
    numbered = numbered.withColumn("_record", F.sum("_is_record").over(in_split.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = numbered.groupBy("file_name", "_split").agg(F.count("*").alias("_lines"), F.sum("_is_record").alias("_records")).select(
        "file_name", "_split", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_lines", "_records")]
    )
    lines = numbered.join(splits, ["file_name", "_split"]).select(
        "file_name", (F.col("_lines") + F.col("_line")).alias("line_no"), "line", "received_at",
        F.when(F.col("_is_record") == 1, F.col("_records") + F.col("_record")).alias("position"),
    )
    return lines, first.select("file_name", "first.line")


def parse_lines(lines: DataFrame, first_lines: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its parse: ``kind`` (header, blank, record), fields, ``ts`` and ``reason``.

    The header of each file decides which field holds the type.  Headers are
    one row per file, joined back by file name; ``first_lines`` has them if they
    are known already.
    """
    body = _body(F.col("line"))
    if first_lines is None:
        first_lines = lines.filter(F.col("line_no") == 1)
    headers = first_lines.select(
        "file_name",
        (F.regexp_replace(_body(F.col("line")), "\\A" + BOM, "") == SWAPPED_HEADER).alias("swapped"),
    )
    j = join_small(lines, headers, ["file_name"], "left")
    # One step after the other, so that each pattern runs once a line.
    split = j.withColumns({
        "_shaped": body.rlike(TWO_FIELDS), "_first": _field(body, 1, 2), "_second": _field(body, 3, 4),
        "_swapped": F.coalesce(F.col("swapped"), F.lit(False)),
        "kind": F.when(F.col("line_no") == 1, F.lit("header")).when(body == "", F.lit("blank")).otherwise(F.lit("record")),
    })
    named = split.withColumns({
        "entry_type": F.expr("if(_shaped, if(_swapped, _second, _first), null)"),
        "timestamp": F.expr("if(_shaped, if(_swapped, _first, _second), null)"),
    })
    timed = named.withColumn("ts", parse_instant(F.col("timestamp")))
    reason = (
        F.when(F.col("kind") != "record", F.lit(None))
        .when(~F.col("_shaped"), F.lit("field_count"))
        .when(~F.col("entry_type").isin(*ENTRY_TYPES), F.lit("bad_entry_type"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
    )
    entity = F.regexp_extract("file_name", r"entity_id=([0-9]+)", 1).try_cast("long")
    return timed.select(
        "file_name", "line_no", "line", "received_at", "kind", entity.alias("entity_id"), "entry_type", "ts", reason.alias("reason"), "timestamp", *keep
    )


def read_log(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Records of the headered CSV logs at ``path`` as text: entity_id, file_name, position, entry_type, timestamp.

    Each file's header names its columns.  Every record of two fields gives a
    row, valid or not, numbered in file order; an empty field is null.  A missing
    log and one with only a header are empty.  With ``strict`` the call fails if
    any record is malformed.
    """
    lines, first_lines = read_lines(spark, path)
    parsed = parse_lines(lines, first_lines, ("position",))
    if strict:
        bad = parsed.filter(F.col("reason").isNotNull()).agg(F.min(F.struct("file_name", "line_no", "reason")).alias("bad")).first().bad
        if bad:
            raise MalformedLogError(f"malformed record in {bad.file_name}, line {bad.line_no}: {bad.reason}")
    return parsed.filter(F.col("position").isNotNull()).select(
        "entity_id", "file_name", "position", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("entry_type", "timestamp")]
    )


def validate_log_lines(parsed: DataFrame) -> DataFrame:
    """file_name, line_no, line, reason for every bad record."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def good_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter((F.col("kind") == "record") & F.col("reason").isNull())


def ingest_log_files(parsed: DataFrame) -> DataFrame:
    """One typed punch per distinct (entity_id, ts, entry_type), naming its earliest copy.

    Earliest means smallest received_at, then file_name, then line_no, so a file
    delivered twice adds nothing and reruns give the same table.
    """
    good = good_records(parsed)
    first = good.groupBy("entity_id", "ts", "entry_type").agg(
        F.min(F.struct("received_at", "file_name", "line_no")).alias("c")
    )
    return first.select(
        "entity_id", "ts", "entry_type", F.col("c.file_name").alias("file_name"), F.col("c.line_no").alias("line_no")
    )


def log_quality_summary(parsed: DataFrame) -> DataFrame:
    """Per file: all lines, blank lines, good records and bad records by reason."""
    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    record = F.col("kind") == "record"
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(F.col("kind") == "blank").alias("n_blank"),
        n(record & F.col("reason").isNull()).alias("n_good"),
        *[n(F.col("reason") == r).alias(f"n_{r}") for r in REASONS],
    )


def merge_legacy(target: DataFrame, source: DataFrame) -> DataFrame:
    """Union of compacted-log keys (origin ``log``) and legacy keys not already there (origin ``legacy``)."""
    keys = ["entity_id", "ts", "entry_type"]
    old = target.select(*keys).distinct().withColumn("origin", F.lit("log"))
    new = source.select(*keys).distinct().join(target.select(*keys), keys, "left_anti").withColumn(
        "origin", F.lit("legacy")
    )
    return old.unionByName(new)
