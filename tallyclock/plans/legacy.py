"""Legacy log files: validation, ingestion into typed punches, quality summary and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyclock.plans import reports
from tallyclock.session import use_utc
from tallyclock.sources import log_files
from tallyclock.tables import read_table


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return log_files.parse_lines(read_table(spark, root, "log_lines"))


def validate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed record of every legacy file, with a reason."""
    return log_files.validate_log_lines(parsed_lines(spark, root))


def ingest_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed punches from legacy files, one per real punch, naming its earliest copy."""
    return log_files.ingest_log_files(parsed_lines(spark, root))


def log_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per legacy file, counts of good, bad and blank lines by reason."""
    return log_files.log_quality_summary(parsed_lines(spark, root))


def merge_legacy_logs(spark: SparkSession, root: str) -> DataFrame:
    """Compacted punch log with legacy punches merged in, without duplicates."""
    return log_files.merge_legacy(reports.dedupe_log(spark, root), ingest_log_files(spark, root))
