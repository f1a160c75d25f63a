"""Writing punch logs: per-entity CSV logs and synthetic load-test logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyclock.plans import inputs
from tallyclock.session import new_output_dir, use_utc
from tallyclock.sources import csv_logs, synthetic
from tallyclock.tables import read_table


def append_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid punch to per-entity CSV logs, then read the logs back in file order."""
    out_dir = out_dir or new_output_dir(spark, "csv_logs")
    csv_logs.append_log(inputs.valid_rows(spark, root), out_dir, drop_copies=True)
    return csv_logs.read_logs(spark, out_dir)


def generate_log(
    spark: SparkSession, root: str, start: str = "2024-01-01T00:00:00Z", count: int = 10_000, seed: int = 0
) -> DataFrame:
    """A synthetic alternating log of ``count`` punches for every roster entity."""
    use_utc(spark)
    return synthetic.generate_log(read_table(spark, root, "roster"), start, count, seed)
