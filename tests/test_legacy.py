"""Legacy log files against a plain Python reading of the same lines."""

import csv
import re

from tallyclock.plans import legacy

INSTANT = re.compile(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}:?\d{2}\Z")


def _python_reasons(rows, valid_ts):
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r)
    bad = {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r.line_no)
        header = lines[0].line.removesuffix("\r").removeprefix("﻿")
        swapped = header == "timestamp,entry_type"
        for r in lines[1:]:
            body = r.line.removesuffix("\r")
            if body == "":
                continue
            fields = next(csv.reader([body]))
            if len(fields) != 2:
                bad[(name, r.line_no)] = "field_count"
                continue
            t, ts = (fields[1], fields[0]) if swapped else (fields[0], fields[1])
            if t not in ("in", "out"):
                bad[(name, r.line_no)] = "bad_entry_type"
            elif not (INSTANT.match(ts) and valid_ts(ts)):
                bad[(name, r.line_no)] = "bad_timestamp"
    return bad


def test_validation_matches_python_csv(spark, root):
    from datetime import datetime

    def valid_ts(text):
        t = re.sub(r"\.(\d{1,9})", lambda m: "." + m.group(1)[:6].ljust(6, "0"), text)
        t = re.sub(r"([+-]\d{2})(\d{2})\Z", r"\1:\2", t)
        try:
            datetime.fromisoformat(t)
            return True
        except ValueError:
            return False

    rows = spark.read.parquet(f"{root}/log_lines.parquet").collect()
    want = _python_reasons(rows, valid_ts)
    got = {(r.file_name, r.line_no): r.reason for r in legacy.validate_log_lines(spark, root).collect()}
    assert got == want


def test_quality_counts_add_up(spark, root):
    for r in legacy.log_quality_summary(spark, root).collect():
        assert r.n_lines == 1 + r.n_blank + r.n_good + r.n_field_count + r.n_bad_entry_type + r.n_bad_timestamp


def test_ingest_is_unique_and_merge_is_idempotent(spark, root):
    ing = legacy.ingest_log_files(spark, root)
    assert ing.count() == ing.select("entity_id", "ts", "entry_type").distinct().count()
    merged = legacy.merge_legacy_logs(spark, root)
    keys = ["entity_id", "ts", "entry_type"]
    assert merged.count() == merged.select(*keys).distinct().count()
    from tallyclock.sources import log_files

    again = log_files.merge_legacy(merged, ing)
    assert again.count() == merged.count()
