"""Reference SQL (DuckDB dialect) for the status jobs, used by the tests."""

from tallyclock.plans.reports_sql import VALID_PUNCHES_CTE

_AS_OF = "TIMESTAMP '2024-12-18 20:00:00'"

STATUS_AT_SQL = f"""
WITH {VALID_PUNCHES_CTE},
last AS (
  SELECT entity_id, arg_max(entry_type, (ts, seq)) AS state, max(ts) AS since_ts
  FROM valid WHERE ts <= {_AS_OF} GROUP BY entity_id
),
nxt AS (SELECT entity_id, min(ts) AS until_ts FROM valid WHERE ts > {_AS_OF} GROUP BY entity_id)
SELECT r.entity_id, {_AS_OF} AS as_of, coalesce(l.state, 'out') AS state, l.state IS NOT NULL AS has_entries,
       l.since_ts, CASE WHEN l.state IS NOT NULL THEN n.until_ts END AS until_ts
FROM roster r LEFT JOIN last l USING (entity_id) LEFT JOIN nxt n USING (entity_id)
"""

STATUS_ASOF_SQL = f"""
WITH {VALID_PUNCHES_CTE},
probes AS (SELECT probe_id, entity_id, CAST(as_of AS TIMESTAMP) AS as_of FROM status_probes WHERE as_of IS NOT NULL),
last AS (
  SELECT p.probe_id, arg_max(v.entry_type, (v.ts, v.seq)) AS state, max(v.ts) AS since_ts
  FROM probes p JOIN valid v ON v.entity_id = p.entity_id AND v.ts <= p.as_of GROUP BY p.probe_id
),
nxt AS (
  SELECT p.probe_id, min(v.ts) AS until_ts
  FROM probes p JOIN valid v ON v.entity_id = p.entity_id AND v.ts > p.as_of GROUP BY p.probe_id
)
SELECT p.probe_id, p.entity_id, p.as_of, coalesce(l.state, 'out') AS state, l.state IS NOT NULL AS has_entries,
       l.since_ts, CASE WHEN l.state IS NOT NULL THEN n.until_ts END AS until_ts
FROM probes p LEFT JOIN last l USING (probe_id) LEFT JOIN nxt n USING (probe_id)
"""

OPEN_SHIFTS_SQL = f"""
WITH {VALID_PUNCHES_CTE},
last AS (
  SELECT entity_id, arg_max(entry_type, (ts, seq)) AS state, max(ts) AS since_ts
  FROM valid WHERE ts <= {_AS_OF} GROUP BY entity_id
),
nxt AS (SELECT entity_id, min(ts) AS next_ts FROM valid WHERE ts > {_AS_OF} GROUP BY entity_id)
SELECT l.entity_id, l.since_ts, epoch_us({_AS_OF}) - epoch_us(l.since_ts) AS open_us, n.next_ts
FROM last l LEFT JOIN nxt n USING (entity_id) WHERE l.state = 'in'
"""

STALE_ENTITIES_SQL = f"""
WITH {VALID_PUNCHES_CTE},
emp AS (
  SELECT entity_id, site_code FROM roster
  WHERE hired_on <= DATE '2024-12-18' AND (left_on IS NULL OR left_on >= DATE '2024-12-18')
),
act AS (
  SELECT entity_id, max(ts) FILTER (WHERE ts <= {_AS_OF}) AS last_ts,
         count(*) FILTER (WHERE ts >= {_AS_OF} - INTERVAL 14 DAY AND ts <= {_AS_OF}) AS recent
  FROM valid GROUP BY entity_id
)
SELECT e.entity_id, e.site_code, a.last_ts FROM emp e LEFT JOIN act a USING (entity_id)
WHERE coalesce(a.recent, 0) = 0
"""

HEADCOUNT_TIMELINE_SQL = f"""
WITH {VALID_PUNCHES_CTE},
hours AS (
  SELECT s.site_code, h.generate_series AS hour_start
  FROM sites s, generate_series(TIMESTAMP '2024-12-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR) h
),
members AS (SELECT r.entity_id, r.site_code FROM roster r JOIN sites s USING (site_code)),
ins AS (
  SELECT g.entity_id, g.ts AS start_ts, g.next_ts AS end_ts, m.site_code
  FROM gaps g JOIN members m USING (entity_id) WHERE g.entry_type = 'in'
)
SELECT h.site_code, h.hour_start, count(i.entity_id) AS clocked_in
FROM hours h LEFT JOIN ins i
  ON i.site_code = h.site_code AND i.start_ts <= h.hour_start AND (i.end_ts IS NULL OR i.end_ts > h.hour_start)
GROUP BY h.site_code, h.hour_start
"""
