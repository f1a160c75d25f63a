"""Session settings shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Local wall times are derived with ``from_utc_timestamp`` and printed with
    ``date_format``; both read the result in the session zone, so every job
    fixes it to UTC before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def split_hot_keys(spark: SparkSession) -> None:
    """Let adaptive execution split a hot key in a shuffled join even where that costs one more exchange.

    Without this, an aggregation that reuses the join's partitioning keeps all
    rows of the key in one task.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs that run inside the ``with`` block; the former ones come back after it."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or cut lineage put their files
    here, never in a machine-local temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tallyclock/{name}-{uuid.uuid4().hex}"
