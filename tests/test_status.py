"""Status jobs against their reference SQL, plus property checks of the probe machinery."""

import pytest
from pyspark.sql import functions as F

from tallyclock.operators import status as status_ops
from tallyclock.plans import inputs, status, status_sql
from tests.conftest import assert_same

CASES = [
    ("status_at", status_sql.STATUS_AT_SQL),
    ("status_asof", status_sql.STATUS_ASOF_SQL),
    ("open_shifts", status_sql.OPEN_SHIFTS_SQL),
    ("stale_entities", status_sql.STALE_ENTITIES_SQL),
    ("headcount_timeline", status_sql.HEADCOUNT_TIMELINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql):
    assert_same(getattr(status, name)(spark, root), sql, root)


def test_probe_answers_do_not_depend_on_chunk_length(spark, root):
    valid = inputs.valid_rows(spark, root)
    probes = spark.read.parquet(f"{root}/status_probes.parquet")
    a = status_ops.status_asof(valid, probes, chunk_rows=5)
    b = status_ops.status_asof(valid, probes, chunk_rows=1_000_000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshots_match_single_instant_status(spark, root):
    snaps = status.status_daily_snapshots(spark, root, "2024-12-18", "2024-12-18")
    zones = inputs.zones(spark, root).collect()
    one = {r.entity_id: r for r in snaps.collect()}
    assert len(one) == len(zones)
    # A fixed-offset zone's midnight is one instant for everyone in it.
    la = [z.entity_id for z in zones if z.tz == "America/Los_Angeles"]
    at = {r.entity_id: r for r in status.status_at(spark, root, "2024-12-18T08:00:00Z").collect()}
    for e in la:
        assert one[e].state == at[e].state and one[e].since_ts == at[e].since_ts


def test_peak_is_at_least_every_hourly_headcount(spark, root):
    peaks = status.peak_concurrency(spark, root, "2024-12-01", "2024-12-31")
    hours = status.headcount_timeline(spark, root, "2024-12-01T08:00:00Z", "2024-12-31T08:00:00Z")
    sites = spark.read.parquet(f"{root}/sites.parquet").select("site_code", "tz")
    h = hours.join(sites, "site_code").withColumn(
        "day", F.to_date(F.from_utc_timestamp("hour_start", F.col("tz")))
    )
    worse = h.join(peaks, ["site_code", "day"]).filter(F.col("clocked_in") > F.col("peak"))
    assert worse.count() == 0
    assert peaks.count() == sites.count() * 31
