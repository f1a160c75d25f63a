"""Reading CSV log files and their timestamps, against values worked out by hand and Python's own reader."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyclock.functions.instants import parse_instant
from tallyclock.sources import log_files
from tallyclock.sources.punch_log import MalformedLogError, normalize_log


@pytest.fixture
def folder(tmp_path):
    """Made-up logs: both column orders, odd line ends, blank and bad lines, quotes and a file delivered twice."""
    files = {
        "a site+1/entity_id=7/hours.csv": "﻿entry_type,timestamp\r\nin,2024-01-29T09:00:00+0000\r\n\r\n\"out\",\"2024-01-29T17:00:00+0000\"\r\n IN,\r\n",
        "b/entity_id=8/hours.csv": "timestamp,entry_type\n2024-01-29T09:00:00-1900,in\nonly one\na,b,c\n,\n",
        "b/entity_id=8/hours (1).csv": "timestamp,entry_type\n2024-01-29T09:00:00-1900,in\nonly one\na,b,c\n,\n",
        "b/entity_id=9/hours.csv": "entry_type,timestamp\n",
        "b/entity_id=10/hours.csv": "",
    }
    for name, text in files.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "logs"


def test_records_in_file_order_with_columns_by_header(spark, folder):
    rows = sorted(tuple(r) for r in log_files.read_log(spark, str(folder)).collect())
    twice = [(1, "in", "2024-01-29T09:00:00-1900"), (2, None, None)]
    assert rows == [
        (7, "a site+1/entity_id=7/hours.csv", 1, "in", "2024-01-29T09:00:00+0000"),
        (7, "a site+1/entity_id=7/hours.csv", 2, "out", "2024-01-29T17:00:00+0000"),
        (7, "a site+1/entity_id=7/hours.csv", 3, " IN", None),
        *[(8, "b/entity_id=8/hours (1).csv", *r) for r in twice],
        *[(8, "b/entity_id=8/hours.csv", *r) for r in twice],
    ]


def test_a_missing_log_is_empty_and_a_strict_read_refuses_bad_records(spark, folder):
    assert log_files.read_log(spark, str(folder / "nowhere"), strict=True).count() == 0
    assert log_files.read_log(spark, str(folder / "b" / "entity_id=9"), strict=True).count() == 0
    one = log_files.read_log(spark, str(folder / "b" / "entity_id=8" / "hours.csv"))
    assert {(r.file_name, r.position) for r in one.collect()} == {("hours.csv", 1), ("hours.csv", 2)}
    with pytest.raises(MalformedLogError, match="hours.csv, line 5: bad_entry_type"):
        log_files.read_log(spark, str(folder / "a site+1"), strict=True)


def test_file_order_holds_across_splits(spark, tmp_path):
    records = [("in" if i % 2 else "out", f"t{i}") for i in range(4000)]
    with open(tmp_path / "hours.csv", "w", newline="") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(("entry_type", "timestamp"))
        writer.writerows(records)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = log_files.read_log(spark, str(tmp_path)).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.position, r.entry_type, r.timestamp) for r in found] == [(i, *r) for i, r in enumerate(records, 1)]


@pytest.mark.parametrize(
    "text,utc",
    [
        ("2024-03-09T22:00:00.123456789-0800", (2024, 3, 10, 6, 0, 0, 123456)), ("2024-03-09T22:00:00+1900", (2024, 3, 9, 3)),
        ("2024-03-09T22:00:00.5-23:59", (2024, 3, 10, 21, 59, 0, 500000)), ("2024-03-09T22:00:00+18:30", (2024, 3, 9, 3, 30)),
        ("2024-03-09T22:00:00+2400", None), ("2024-03-09T22:00:00+0560", None), ("2024-03-09T22:00:00+1960", None),
        ("2024-02-30T22:00:00+1900", None), ("2024-03-09T24:00:00+1900", None), ("2024-03-09T22:00:00", None), ("2024-03-09", None), (None, None),
    ],
)
def test_offsets_of_up_to_a_day(spark, text, utc):
    want = dt.datetime(*utc) if utc else None
    rows = spark.createDataFrame([(1, 1, "in", text, "web")], "entity_id long, seq long, entry_type string, timestamp string, source string")
    assert rows.select(parse_instant(F.col("timestamp"))).first()[0] == want
    assert [r.ts for r in normalize_log(rows).collect()] == ([want] if want else [])
