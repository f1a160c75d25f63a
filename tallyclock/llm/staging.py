"""Intermediate tables, and rows carried whole past clashing column names."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.session import new_output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps then start from finished files: they neither repeat the work
    before this point nor depend on the executors that did it.  Like Spark's own
    checkpoints, the files stay until that folder is purged.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_on_disk(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows on the executors' own disks for later steps.

    No table is written: on a local or mounted folder, every file that Hadoop
    creates starts processes from the executor.  Rows that a lost executor held
    are computed again.  The disk is free again after ``unpersist``, or when the session ends.

    Spark answers an equal query from rows it has kept, even if files were
    replaced since.  The condition, always true, makes each call's query its own.
    """
    kept = df.where(F.lit(uuid.uuid4().hex).isNotNull()).persist(StorageLevel.DISK_ONLY)
    kept.count()
    return kept


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that columns added beside it cannot clash with them."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])
