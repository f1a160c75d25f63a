"""Synthetic logs and per-entity CSV logs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyclock.session import settings
from tallyclock.sources import csv_logs, synthetic


def test_synthetic_log_alternates_and_adds_up_its_gaps(spark):
    entities = spark.createDataFrame([(1,), (2,), (2,)], "entity_id long")
    rows = synthetic.generate_log(entities, "2024-03-01T00:00:00Z", count=23, seed=4).orderBy("entity_id", "seq").collect()
    assert [(r.entity_id, r.seq) for r in rows] == [(e, s) for e in (1, 2) for s in range(1, 24)]
    assert all(r.entry_type == ("in" if r.seq % 2 else "out") for r in rows)
    drawn = spark.range(1, 24).selectExpr("id", "floor(pmod(xxhash64(4, 2L, id), 1L << 53) / double(1L << 53) * 2 * 12600) as gap").orderBy("id").collect()
    second = rows[23:]
    assert second[0].ts.isoformat() == "2024-03-01T00:00:00"
    assert [(b.ts - a.ts).total_seconds() for a, b in zip(second, second[1:])] == [d.gap for d in drawn[1:]]


def test_synthetic_log_is_made_by_many_tasks(spark):
    """A few ids, together far smaller than one partition, stand for millions of rows."""
    log = synthetic.generate_log(spark.range(800).select(F.col("id").alias("entity_id")))
    made = [r["count"] for r in log.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(made) == 8_000_000
    assert max(made) <= 4_000_000


@pytest.mark.parametrize("local", [True, False])
def test_logs_grow_by_batches_and_read_back_in_order(spark, tmp_path, monkeypatch, local):
    """Punches made up for the test; one entity has no id, and one batch spans several splits."""
    if not local:
        monkeypatch.setattr(csv_logs, "local_folder", lambda spark, path: None)
    path = str(tmp_path / "logs")
    punch = ("id as seq", "if(id % 3 = 0, 'in', 'out') as entry_type", "timestamp_micros(1700000000123456 - (id div 2) * 1000000) as ts")
    first = spark.range(600).selectExpr("if(id < 400, 7, null) as entity_id", *punch)
    second = spark.range(1000, 1300).selectExpr("if(id < 1200, 7L, 8L) as entity_id", *punch)
    want = {}
    for batch in (first, second):
        csv_logs.append_log(batch.union(batch.filter("seq % 5 = 0")), path, drop_copies=True)
        for r in sorted(batch.collect(), key=lambda r: (r.ts, r.seq)):
            want.setdefault(r.entity_id, []).append((r.entry_type, r.ts))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = csv_logs.read_logs(spark, path).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r.position):
        got.setdefault(r.entity_id, []).append((r.entry_type, r.ts))
        assert len(got[r.entity_id]) == r.position
    assert got == want and set(got) == {7, 8, None}
    text = "".join(f.read_text() for f in (tmp_path / "logs" / "entity_id=7").iterdir() if f.suffix in (".csv", ".txt") and f.name[0] != ".")
    assert text.count(csv_logs.HEADER) == 1
    assert all(name.startswith("entity_id=") or name.strip(".").startswith("_SUCCESS") for name in os.listdir(path))


def test_a_failed_batch_leaves_the_logs_as_they_were(spark, tmp_path):
    punches = spark.range(100).selectExpr("id % 9 as entity_id", "id as seq", "'in' as entry_type", "timestamp_seconds(id) as ts")
    csv_logs.append_log(punches, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        csv_logs.append_log(punches.withColumn("entry_type", F.expr("if(seq = 99, raise_error('stopped'), 'out')")), str(tmp_path))
    assert csv_logs.read_logs(spark, str(tmp_path)).filter("entry_type = 'in'").count() == 100 == csv_logs.read_logs(spark, str(tmp_path)).count()


def test_many_logs_are_listed_by_few_tasks(spark, tmp_path):
    csv_logs.append_log(spark.range(300).selectExpr("id as entity_id", "id as seq", "'in' as entry_type", "timestamp_seconds(id) as ts"), str(tmp_path))
    spark.sparkContext.setJobGroup("read-many-logs", "")
    try:
        assert csv_logs.read_logs(spark, str(tmp_path)).count() == 300
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("read-many-logs") for stage in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 1 < max(stage.numTasks for stage in stages if stage) <= 200
