"""Inputs at the edge of what people type: long numbers, stray white space, far dates, quotes in CSV fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyclock.operators import shifts as shift_ops
from tallyclock.functions.months import resolve_month, selector_error, trimmed, whole_number
from tallyclock.operators.status import peak_concurrency
from tallyclock.plans import models, reports
from tallyclock.sources.log_files import TWO_FIELDS


def test_selectors_of_any_length_and_spacing(spark):
    texts = ["0000012", "\tcurrent", "13", "9999999999999", " +3 ", "0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", resolve_month(F.col("t"), F.to_date(F.lit("2024-05-10"))).alias("m")
    ).collect()
    assert [r.m.error for r in rows] == [None, None, "invalid_number", "unknown_month", None, "invalid_number"]
    assert [selector_error(t) for t in texts] == [r.m.error for r in rows]
    assert rows[0].m.month_start == dt.date(2024, 12, 1) and rows[1].m.month_start == dt.date(2024, 5, 1)


def test_long_quantities_count_as_many(spark):
    rows = spark.createDataFrame([("100000000000",), ("\t7 ",), ("0",), ("-1",), ("x",)], "q string")
    assert [r[0] for r in rows.select(whole_number(trimmed(F.col("q")))).collect()] == [2**31 - 1, 7, 0, None, None]


def test_leaving_at_midnight_is_not_counted_in_the_new_day(spark):
    start, midnight = dt.datetime(2024, 5, 1, 20), dt.datetime(2024, 5, 2)
    intervals = spark.createDataFrame([("A", start, midnight)], "site_code string, start timestamp, end timestamp")
    sites = spark.createDataFrame([("A", "UTC")], "site_code string, tz string")
    found = peak_concurrency(intervals, sites, "2024-05-01", "2024-05-02").orderBy("day").collect()
    assert [r.peak for r in found] == [1, 0]


def test_quotes_inside_fields(spark):
    lines = ['i"n,x', '"i""n",x', '"a,b",c', "a,b,c", "a", '""","",']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in rows.select(F.col("line").rlike(TWO_FIELDS)).collect()] == [True, True, True, False, False, False]


def test_export_holds_the_whole_formatted_report(spark, root):
    want = reports.format_report(spark, root)
    got = reports.export_report(spark, root)
    assert got.columns == want.columns
    as_text = want.select([F.col(f"`{c}`").cast("string") for c in want.columns])
    assert sorted(map(str, got.collect())) == sorted(map(str, as_text.collect())) != []


def test_shifts_of_people_with_little_history_are_returned_unscored(spark, tmp_path):
    # Made-up punches: (entity, day, hours worked from 08:00).
    worked = [(1, day, 8) for day in range(1, 10)] + [(1, 10, 15), (2, 1, 8), (2, 2, 15)]
    rows = [
        (who, 2 * day + out, "out" if out else "in", f"2024-05-{day:02}T{8 + out * hours:02}:00:00.000+00:00", "web", dt.datetime(2024, 6, 1))
        for who, day, hours in worked for out in (0, 1)
    ]
    schema = "entity_id long, seq long, entry_type string, timestamp string, source string, loaded_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/punch_log.parquet")
    roster = "entity_id long, display_name string, site_code string, tz string, hired_on date, left_on date, contract_hours double"
    spark.createDataFrame([], roster).write.parquet(f"{tmp_path}/roster.parquet")
    sites = "site_code string, site_name string, tz string, country_code string"
    spark.createDataFrame([], sites).write.parquet(f"{tmp_path}/sites.parquet")
    found = models.unusual_shift_detection(spark, str(tmp_path)).orderBy("entity_id", "seq").collect()
    assert [(r.entity_id, r.seq, r.scored, r.unusual_length) for r in found] == [(1, 21, True, True), (2, 3, False, None), (2, 5, False, None)]


def punches(spark, rows):
    made = spark.createDataFrame(rows, "entity_id bigint, seq bigint, entry_type string, at string")
    return made.select("entity_id", "seq", "entry_type", F.col("at").cast("timestamp").alias("ts"))


def test_neighbours_and_positions_do_not_depend_on_the_chunk_size(spark):
    # One entity with a punch every 40 minutes, each recorded twice, and one with a single punch.
    rows = [(1, i, ("in", "out")[i % 2], f"2024-03-{1 + i // 36:02d} {i * 40 // 60 % 24:02d}:{i * 40 % 60:02d}:00") for i in range(200)]
    valid = punches(spark, rows * 2 + [(2, 0, "out", "2024-03-05 10:00:00")])
    for chunk_rows in (1, 7, 1000):
        linked = shift_ops.linked_punches(valid, chunk_rows).collect()
        assert len(linked) == 201
        assert all(r.prev_seq == (r.seq - 1 if r.seq else None) for r in linked)
        assert all(r.next_seq == (r.seq + 1 if r.entity_id == 1 and r.seq < 199 else None) for r in linked)
        assert all(r.position == r.seq + 1 for r in shift_ops.order_log(valid, chunk_rows).collect())


def test_a_period_keeps_each_entitys_last_punch_before_it(spark):
    valid = punches(spark, [
        (1, 0, "in", "2024-01-01 08:00:00"), (1, 1, "in", "2024-01-31 23:00:00"), (1, 2, "out", "2024-02-01 05:00:00"),
        (1, 2, "out", "2024-02-01 05:00:00"), (1, 3, "in", "2024-03-01 00:00:00"), (2, 0, "out", "2023-01-01 00:00:00"),
    ])
    since, until = (F.lit(t).cast("timestamp") for t in ("2024-02-01", "2024-03-01"))
    kept = shift_ops.punches_for_period(valid, since, until).distinct().collect()
    assert sorted((r.entity_id, r.seq) for r in kept) == [(1, 1), (1, 2), (2, 0)]
