"""An append-only changelog table: one partition per micro-batch, read back as the latest row per key.

Writing a batch overwrites only its own ``batch_id`` partition, so replaying a
batch after a failure rewrites the same files.  Reading keeps, per key, the row
of the highest batch and drops keys whose latest row is a deletion.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_all(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id long")
    return reader.option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*")


def read_current(spark: SparkSession, table_dir: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Latest row per key across batches, deletions removed (needs a ``deleted`` column)."""
    rows = read_all(spark, table_dir, schema)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    out = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
    return out.filter(~F.col("deleted")).drop("deleted")


def read_first(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The earliest row per key across batches."""
    rows = read_all(spark, table_dir)
    columns = [c for c in rows.columns if c != "batch_id"]
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*columns), "batch_id").alias("_v")).select("_v.*")


def has_batches(spark: SparkSession, table_dir: str) -> bool:
    try:
        spark.read.parquet(f"{table_dir}/batch_id=*").limit(1).collect()
        return True
    except AnalysisException:
        return False
