"""Streaming jobs over folders of Parquet files that arrive over time.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived, commits its checkpoint and stops; starting it again resumes from the
checkpoint.  Outputs are changelog tables (see :mod:`changelog`) or micro-batch
partitions overwritten on replay, so replays do not duplicate rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyclock.operators import admission, incremental
from tallyclock.operators.admission import FOLD_COLUMNS, judge
from tallyclock.operators import shifts as shift_ops
from tallyclock.sources import log_files, punch_log
from tallyclock.streaming import changelog

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUNCH_LOG_SCHEMA = (
    "entity_id long, seq long, entry_type string, timestamp string, source string, loaded_at timestamp"
)
REQUEST_SCHEMA = (
    "entity_id long, seq long, action string, submitted_at timestamp, offset_text string, channel string, note string"
)
LOG_LINES_SCHEMA = "file_name string, line_no long, line string, received_at timestamp"
ADMISSION_STATE = "last_type string, last_us long, last_seq long"


def _stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """New files of ``source_dir``, ``files_per_batch`` at a time or, with None, all that have arrived."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def _admit_group(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One entity's requests of one micro-batch, judged in seq order against the carried state.

    A request that arrives after one with a higher seq was judged is refused as out of order.
    """
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        last_type, last_us, last_seq = state.get
    else:
        first = pdf.iloc[0]
        last_type = None if pd.isna(first["seed_type"]) else first["seed_type"]
        last_us = None if pd.isna(first["seed_us"]) else int(first["seed_us"])
        last_seq = None
    judged_up_to, previous = last_seq, None
    keep, types, reasons = [], [], []
    for row in pdf.itertuples(index=False):
        if row.seq in (previous, judged_up_to):
            keep.append(False)
            types.append(None)
            reasons.append(None)
            continue
        previous = int(row.seq)
        ts_us = None if pd.isna(row.ts_us) else int(row.ts_us)
        pre = None if pd.isna(row.pre_reason) else row.pre_reason
        action = None if pd.isna(row.action) else row.action
        if judged_up_to is not None and row.seq < judged_up_to:
            pre = pre or "out_of_order"
        else:
            last_seq = previous
        t, r, last_type, last_us = judge(last_type, last_us, action, ts_us, pre)
        keep.append(True)
        types.append(t)
        reasons.append(r)
    state.update((last_type, last_us, last_seq))
    out = pdf.loc[keep, ["entity_id", "seq", "action", "submitted_us", "offset_us", "ts_us", "channel"]].copy()
    out["entry_type"] = [t for t, k in zip(types, keep) if k]
    out["reason"] = [r for r, k in zip(reasons, keep) if k]
    out["accepted"] = out["reason"].isna()
    yield out[FOLD_COLUMNS]


def admit_stream(
    spark: SparkSession, source_dir: str, seeds: DataFrame, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Admission over a request stream with per-entity state (last type, time, seq).

    Each entity's requests should arrive in seq order; late ones are refused as
    out of order.  The seed state comes from the static punch log through a
    stream-static join.  Verdicts and accepted punches are written per
    micro-batch.  Returns the verdict table, with the first verdict on each request.
    """
    rows = admission.fold_requests(_stream(spark, source_dir, REQUEST_SCHEMA, files_per_batch))
    rows = rows.join(seeds, "entity_id", "left")
    folded = rows.groupBy("entity_id").applyInPandasWithState(
        _admit_group, admission.FOLD_SCHEMA, ADMISSION_STATE, "append", GroupStateTimeout.NoTimeout
    )
    verdicts = admission.verdicts(folded)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/verdicts/batch_id={batch_id}")
        accepted = batch.sparkSession.read.parquet(f"{out_dir}/verdicts/batch_id={batch_id}").filter("accepted")
        accepted.select("entity_id", "seq", "entry_type", "ts").write.mode("overwrite").parquet(
            f"{out_dir}/accepted/batch_id={batch_id}"
        )

    _run(verdicts.writeStream.foreachBatch(sink), checkpoint_dir)
    return changelog.read_first(spark, f"{out_dir}/verdicts", ["entity_id", "seq"])


def status_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1,
    repeat_window: str = "2 days",
) -> DataFrame:
    """Live state per entity from a punch-log stream: last punch by (ts, seq) and distinct punch count.

    Rows must arrive within ``repeat_window`` of the order in which they were
    loaded.  Copies share their load time, so a punch is remembered only that long.
    """
    raw = _stream(spark, source_dir, PUNCH_LOG_SCHEMA, files_per_batch)
    valid = punch_log.valid_punch_rows(raw, ("loaded_at",)).withWatermark("loaded_at", repeat_window)
    valid = valid.dropDuplicatesWithinWatermark(["entity_id", "seq"])
    agg = valid.groupBy("entity_id").agg(
        F.max(F.struct("ts", "seq", "entry_type")).alias("last"), F.count(F.lit(1)).alias("n_punches")
    )
    changes = agg.select(
        "entity_id",
        F.col("last.entry_type").alias("state"),
        F.col("last.ts").alias("last_ts"),
        "n_punches",
        F.lit(False).alias("deleted"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, out_dir, batch_id)

    _run(changes.writeStream.outputMode("update").foreachBatch(sink), checkpoint_dir)
    return changelog.read_current(spark, out_dir, ["entity_id"])


DAILY_SCHEMA = "entity_id long, work_date date, total_us long, n_shifts long, avg_us long, deleted boolean"


def daily_totals_stream(
    spark: SparkSession, source_dir: str, zones: DataFrame, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Daily totals kept current from a punch-log stream; late punches correct the days they touch.

    Each micro-batch lands its rows, then recomputes, per entity, the days from
    its earliest new punch on (see :mod:`tallyclock.operators.incremental`) and
    writes upserts and deletions to the changelog.
    """
    raw = _stream(spark, source_dir, PUNCH_LOG_SCHEMA, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changelog.write_batch(batch, f"{out_dir}/landed", batch_id)
        landed = changelog.read_all(session, f"{out_dir}/landed", PUNCH_LOG_SCHEMA).filter(
            F.col("batch_id") <= batch_id
        )
        new_valid = punch_log.valid_punch_rows(landed.filter(F.col("batch_id") == batch_id))
        all_valid = punch_log.valid_punch_rows(landed)
        cut = incremental.cutoffs(new_valid, zones, "day")
        fresh = incremental.recompute(all_valid, cut, "day")
        if batch_id > 0 and changelog.has_batches(session, f"{out_dir}/totals"):
            stored = _stored_before(session, out_dir, batch_id)
        else:
            stored = session.createDataFrame([], DAILY_SCHEMA).drop("deleted")
        changelog.write_batch(incremental.changes(stored, fresh, cut, "day"), f"{out_dir}/totals", batch_id)

    _run(raw.writeStream.foreachBatch(sink), checkpoint_dir)
    return changelog.read_current(spark, f"{out_dir}/totals", ["entity_id", "work_date"], DAILY_SCHEMA)


def _stored_before(session: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    rows = changelog.read_all(session, f"{out_dir}/totals", DAILY_SCHEMA).filter(F.col("batch_id") < batch_id)
    keys = ["entity_id", "work_date"]
    values = ["total_us", "n_shifts", "avg_us", "deleted"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).filter(~F.col("deleted")).drop("deleted")


ALERT_SCHEMA = "entity_id long, seq long, ts timestamp, alert_at timestamp, next_ts timestamp, deleted boolean"


def long_shift_alerts_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, limit_hours: float = 16,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Alerts for clock-ins with no next punch within ``limit_hours``, retracted when a late punch fills the gap.

    Per micro-batch, each entity's alerts from its last punch before the
    earliest new punch onwards are recomputed and written as upserts and
    retractions.
    """
    limit_us = int(round(limit_hours * 3_600_000_000))
    raw = _stream(spark, source_dir, PUNCH_LOG_SCHEMA, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changelog.write_batch(batch, f"{out_dir}/landed", batch_id)
        landed = changelog.read_all(session, f"{out_dir}/landed", PUNCH_LOG_SCHEMA).filter(
            F.col("batch_id") <= batch_id
        )
        new_valid = punch_log.valid_punch_rows(landed.filter(F.col("batch_id") == batch_id))
        all_valid = punch_log.valid_punch_rows(landed)
        first_new = new_valid.groupBy("entity_id").agg(F.min("ts").alias("first_new"))
        v = all_valid.join(first_new, "entity_id", "inner")
        before = (
            v.filter(F.col("ts") < F.col("first_new"))
            .groupBy("entity_id")
            .agg(F.max(F.struct("ts", "seq", "entry_type")).alias("p"))
            .select("entity_id", "p.seq", "p.entry_type", "p.ts")
        )
        later = v.filter(F.col("ts") >= F.col("first_new")).select("entity_id", "seq", "entry_type", "ts")
        scope = later.unionByName(before)
        start = scope.groupBy("entity_id").agg(F.min("ts").alias("from_ts"))
        linked = shift_ops.linked_punches(scope)
        fresh = linked.filter(
            (F.col("entry_type") == "in")
            & (F.col("next_ts").isNull() | (F.unix_micros("next_ts") - F.unix_micros("ts") > F.lit(limit_us)))
        ).select(
            "entity_id",
            "seq",
            "ts",
            F.timestamp_micros(F.unix_micros("ts") + F.lit(limit_us)).alias("alert_at"),
            "next_ts",
        )
        if batch_id > 0 and changelog.has_batches(session, f"{out_dir}/alerts"):
            rows = changelog.read_all(session, f"{out_dir}/alerts", ALERT_SCHEMA).filter(F.col("batch_id") < batch_id)
            keys = ["entity_id", "seq"]
            vals = ["ts", "alert_at", "next_ts", "deleted"]
            latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), "batch_id").alias("_v"))
            stored = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in vals]).filter(~F.col("deleted"))
            stale = (
                stored.join(start, "entity_id", "inner")
                .filter(F.col("ts") >= F.col("from_ts"))
                .select("entity_id", "seq", "ts", "alert_at", "next_ts")
                .join(fresh.select("entity_id", "seq"), ["entity_id", "seq"], "left_anti")
                .withColumn("deleted", F.lit(True))
            )
        else:
            stale = session.createDataFrame([], ALERT_SCHEMA)
        changelog.write_batch(
            fresh.withColumn("deleted", F.lit(False)).unionByName(stale), f"{out_dir}/alerts", batch_id
        )

    _run(raw.writeStream.foreachBatch(sink), checkpoint_dir)
    return changelog.read_current(spark, f"{out_dir}/alerts", ["entity_id", "seq"], ALERT_SCHEMA)


def ingest_log_lines_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> tuple[DataFrame, DataFrame]:
    """Validate and ingest legacy files as they arrive (each file whole in one micro-batch).

    Good records and quarantined lines are written per micro-batch; the typed
    table keeps, per punch, its earliest copy, so files delivered twice add
    nothing.  Returns (typed punches, quarantine).
    """
    raw = _stream(spark, source_dir, LOG_LINES_SCHEMA, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = log_files.parse_lines(batch)
        log_files.good_records(parsed).select(
            "entity_id", "ts", "entry_type", "received_at", "file_name", "line_no"
        ).write.mode("overwrite").parquet(f"{out_dir}/good/batch_id={batch_id}")
        log_files.validate_log_lines(parsed).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_id={batch_id}"
        )

    _run(raw.writeStream.foreachBatch(sink), checkpoint_dir)
    good = changelog.read_all(
        spark, f"{out_dir}/good",
        "entity_id long, ts timestamp, entry_type string, received_at timestamp, file_name string, line_no long",
    ).withColumn("kind", F.lit("record")).withColumn("reason", F.lit(None).cast("string"))
    typed = log_files.ingest_log_files(good)
    quarantine = changelog.read_all(
        spark, f"{out_dir}/quarantine", "file_name string, line_no long, line string, reason string"
    ).drop("batch_id")
    return typed, quarantine
