"""Reference SQL (DuckDB dialect) for the shift and report jobs, used by the tests.

Each constant states in plain SQL what the matching job in
:mod:`tallyclock.plans.reports` returns, over views named after the tables.
The parameters are the jobs' defaults.
"""

from tallyclock.functions.instants import INSTANT_PATTERN

_AREAS = "'Africa','America','Antarctica','Arctic','Asia','Atlantic','Australia','Europe','Indian','Pacific'"

# Valid punches, one per (entity_id, seq), with the instant parsed by hand.
VALID_PUNCHES_CTE = f"""
raw_once AS (
  SELECT entity_id, seq, any_value(entry_type) AS entry_type, any_value("timestamp") AS text,
         any_value(source) AS source, any_value(loaded_at) AS loaded_at
  FROM punch_log GROUP BY entity_id, seq
),
parsed AS (
  SELECT *, regexp_extract(text, '{INSTANT_PATTERN}',
           ['y','mo','d','h','mi','s','f','sg','oh','om']) AS p,
         try_strptime(regexp_extract(text, '{INSTANT_PATTERN}', 1) || '-' ||
                      regexp_extract(text, '{INSTANT_PATTERN}', 2) || '-' ||
                      regexp_extract(text, '{INSTANT_PATTERN}', 3), '%Y-%m-%d') AS day
  FROM raw_once
),
checked AS (
  SELECT *, coalesce(regexp_full_match(text, '{INSTANT_PATTERN}'), false)
            AND day IS NOT NULL AND try_cast(p.h AS INT) <= 23 AND try_cast(p.mi AS INT) <= 59
            AND try_cast(p.s AS INT) <= 59 AND try_cast(p.om AS INT) <= 59
            AND try_cast(p.oh AS INT) <= 23 AS ts_ok
  FROM parsed
),
valid AS (
  SELECT entity_id, seq, entry_type, source, loaded_at,
    make_timestamp(
      (date_diff('day', DATE '1970-01-01', day::DATE) * 86400
       + try_cast(p.h AS BIGINT) * 3600 + try_cast(p.mi AS BIGINT) * 60 + try_cast(p.s AS BIGINT)
       - (CASE WHEN p.sg = '-' THEN -1 ELSE 1 END)
         * (try_cast(p.oh AS BIGINT) * 3600 + try_cast(p.om AS BIGINT) * 60)) * 1000000
      + try_cast(rpad(p.f, 6, '0') AS BIGINT)) AS ts
  FROM checked
  WHERE entry_type IN ('in', 'out') AND ts_ok
),
gaps AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(entry_type) OVER w AS prev_type, lag(seq) OVER w AS prev_seq,
         lead(ts) OVER w AS next_ts
  FROM valid WINDOW w AS (PARTITION BY entity_id ORDER BY ts, seq)
),
shifts AS (
  SELECT entity_id, seq, prev_ts AS start_ts, ts AS end_ts,
         epoch_us(ts) - epoch_us(prev_ts) AS duration_us, prev_type
  FROM gaps WHERE entry_type = 'out'
),
zones AS (
  SELECT r.entity_id,
         coalesce(z.name, s.tz, 'America/Los_Angeles') AS tz
  FROM roster r
  LEFT JOIN (SELECT name FROM pg_timezone_names() WHERE split_part(name, '/', 1) IN ({_AREAS})
             AND name LIKE '%/%') z ON z.name = r.tz
  LEFT JOIN sites s ON s.site_code = r.site_code
),
local_shifts AS (
  SELECT sh.*, coalesce(z.tz, 'America/Los_Angeles') AS tz,
         CAST(timezone(coalesce(z.tz, 'America/Los_Angeles'), timezone('UTC', sh.end_ts)) AS DATE) AS end_date
  FROM shifts sh LEFT JOIN zones z USING (entity_id)
),
as_of_local AS (
  SELECT entity_id, tz, CAST(timezone(tz, TIMESTAMPTZ '2024-12-18 20:00:00+00') AS DATE) AS base
  FROM (SELECT DISTINCT entity_id, tz FROM local_shifts)
)
"""

NORMALIZE_LOG_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT entity_id, seq, entry_type, ts, source FROM valid
"""

VALIDATE_PUNCH_LOG_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT entity_id, seq, entry_type, text AS "timestamp",
       CASE WHEN entry_type IS NULL OR entry_type NOT IN ('in', 'out') THEN 'bad_entry_type'
            ELSE 'bad_timestamp' END AS reason
FROM checked
WHERE entry_type IS NULL OR entry_type NOT IN ('in', 'out') OR NOT ts_ok
"""

PUNCH_GAPS_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT entity_id, seq, ts, entry_type, epoch_us(ts) - epoch_us(prev_ts) AS gap_us, prev_type FROM gaps
"""

SHIFT_TABLE_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT * FROM shifts
"""

ORDER_LOG_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT entity_id, seq, ts, entry_type,
       row_number() OVER (PARTITION BY entity_id ORDER BY ts, seq) AS position
FROM valid
"""

ENTITY_ZONES_SQL = f"""
WITH named AS (
  SELECT name FROM pg_timezone_names() WHERE split_part(name, '/', 1) IN ({_AREAS}) AND name LIKE '%/%'
)
SELECT r.entity_id, coalesce(z.name, s.tz, 'America/Los_Angeles') AS tz,
       CASE WHEN z.name IS NOT NULL THEN 'roster' WHEN s.tz IS NOT NULL THEN 'site' ELSE 'default' END AS source
FROM roster r LEFT JOIN named z ON z.name = r.tz LEFT JOIN sites s ON s.site_code = r.site_code
"""

DAILY_TOTALS_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT entity_id, end_date AS work_date, CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS total_us,
       count(duration_us) AS n_shifts,
       CASE WHEN count(duration_us) > 0 THEN CAST(coalesce(sum(duration_us), 0) AS BIGINT) // count(duration_us) END AS avg_us
FROM local_shifts GROUP BY entity_id, end_date
"""

_WEEKLY_SELECT = """
SELECT entity_id, week_of, CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS total_us,
       CAST(week_of + INTERVAL 7 DAY AS DATE) AS week_end, count(duration_us) AS n_shifts,
       CASE WHEN count(duration_us) > 0 THEN CAST(coalesce(sum(duration_us), 0) AS BIGINT) // count(duration_us) END AS avg_us
"""

WEEKLY_REPORT_SQL = f"""
WITH {VALID_PUNCHES_CTE},
wk AS (
  SELECT s.*, CAST(date_trunc('week', s.end_date) AS DATE) AS week_of, a.base
  FROM local_shifts s JOIN as_of_local a USING (entity_id, tz)
)
{_WEEKLY_SELECT}
FROM wk
WHERE end_date >= date_trunc('month', base) AND end_date < date_trunc('month', base) + INTERVAL 1 MONTH
GROUP BY entity_id, week_of
"""

WEEKLY_REPORT_SPILL_OVER_SQL = f"""
WITH {VALID_PUNCHES_CTE},
wk AS (
  SELECT s.*, CAST(date_trunc('week', s.end_date) AS DATE) AS week_of
  FROM local_shifts s
),
buckets AS (
  {_WEEKLY_SELECT}, any_value(tz) AS tz
  FROM wk GROUP BY entity_id, week_of
)
SELECT b.entity_id, b.week_of, b.total_us, b.week_end, b.n_shifts, b.avg_us
FROM buckets b JOIN as_of_local a USING (entity_id, tz)
WHERE b.week_of < date_trunc('month', a.base) + INTERVAL 1 MONTH AND b.week_end >= date_trunc('month', a.base)
"""

DAILY_REPORT_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT s.entity_id, s.end_date AS work_date, CAST(coalesce(sum(duration_us), 0) AS BIGINT) AS total_us,
       count(duration_us) AS n_shifts,
       CASE WHEN count(duration_us) > 0 THEN CAST(coalesce(sum(duration_us), 0) AS BIGINT) // count(duration_us) END AS avg_us
FROM local_shifts s JOIN as_of_local a USING (entity_id, tz)
WHERE s.end_date >= date_trunc('week', a.base) AND s.end_date < date_trunc('week', a.base) + INTERVAL 7 DAY
GROUP BY s.entity_id, s.end_date
"""

GRAND_TOTAL_SQL = f"""
WITH rep AS ({WEEKLY_REPORT_SQL})
SELECT entity_id, CAST(sum(total_us) AS BIGINT) AS total_us, count(*) AS n_buckets,
       CAST(sum(n_shifts) AS BIGINT) AS n_shifts
FROM rep GROUP BY entity_id
"""

LATEST_PERIODS_SQL = f"""
WITH {VALID_PUNCHES_CTE},
wk AS (SELECT s.*, CAST(date_trunc('week', s.end_date) AS DATE) AS week_of FROM local_shifts s),
rep AS ({_WEEKLY_SELECT} FROM wk GROUP BY entity_id, week_of)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY week_of DESC) AS INT) AS rank FROM rep
) WHERE rank <= 10
"""

DEDUPE_LOG_SQL = f"""
WITH {VALID_PUNCHES_CTE}
SELECT entity_id, arg_min(seq, seq) AS seq, entry_type, ts, arg_min(source, seq) AS source
FROM valid GROUP BY entity_id, ts, entry_type
"""

LOCALIZE_PUNCHES_SQL = f"""
WITH {VALID_PUNCHES_CTE},
z AS (
  SELECT v.entity_id, v.seq, v.ts, coalesce(zones.tz, 'America/Los_Angeles') AS tz
  FROM valid v LEFT JOIN zones USING (entity_id)
)
SELECT entity_id, seq, ts, tz, timezone(tz, timezone('UTC', ts)) AS local_ts,
       CAST(timezone(tz, timezone('UTC', ts)) AS DATE) AS local_date,
       CAST(date_trunc('week', timezone(tz, timezone('UTC', ts))) AS DATE) AS week_of,
       CAST((epoch_us(timezone(tz, timezone('UTC', ts))) - epoch_us(ts)) // 60000000 AS INT) AS utc_offset_min
FROM z
"""
