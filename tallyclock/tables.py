"""Reading the input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyclock.session import new_output_dir

TABLES = (
    "punch_log",
    "log_lines",
    "punch_requests",
    "roster",
    "sites",
    "report_requests",
    "status_probes",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps start from finished files instead of repeating the work, and the
    planner knows the table's true size when it chooses how to join it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
