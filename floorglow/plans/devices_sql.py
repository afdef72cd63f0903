"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.devices`."""

from floorglow.plans.shared_sql import (
    READINGS,
    SIGHTINGS,
    VISITS,
    exclusion_ctes,
    numbered,
    presence,
)

DEVICE_PRESENCE = (
    f"WITH {READINGS}, {presence('readings', 'id_campaign')} SELECT * FROM presence"
)

READING_PERMANENCY = f"""
WITH {READINGS},
moments AS (SELECT id_campaign, mac_address, day, seen_at, count(*) AS readings FROM readings GROUP BY ALL),
{numbered("moments", "id_campaign, mac_address")}
SELECT id_campaign, mac_address, seen_at, readings, gap AS gap_seconds, visit,
       (sum(gap) OVER so_far)::BIGINT AS permanency_seconds,
       date_diff('second', min(seen_at) OVER so_far, seen_at) AS net_seconds
FROM numbered WINDOW so_far AS (PARTITION BY id_campaign, mac_address, day, visit ORDER BY seen_at)"""

VISIT_SUMMARY = f"""
WITH {VISITS}
SELECT id_campaign, mac_address, day, visit, min(seen_at) AS first_seen,
       date_diff('second', min(seen_at), max(seen_at)) AS span_seconds, count(DISTINCT id_sensor) AS sensors,
       avg(rssi) AS mean_rssi, first(id_sensor ORDER BY seen_at, rssi DESC, id_sensor) AS entry_sensor,
       first(id_sensor ORDER BY seen_at DESC, rssi DESC, id_sensor) AS exit_sensor
FROM numbered GROUP BY ALL"""

WORKER_FILTER = f"""
WITH {VISITS}
SELECT *, max_visit >= 5 OR max_permanency NOT BETWEEN 30 AND 7200 AS excluded,
       max_visit >= 5 OR max_span NOT BETWEEN 30 AND 7200 AS excluded_net
FROM (SELECT id_campaign, mac_address, max(visit) AS max_visit, max(permanency) AS max_permanency,
             max(span_seconds) AS max_span
      FROM visits GROUP BY ALL)"""

_SENSOR_LEVEL_CTES = f"WITH {SIGHTINGS}, {exclusion_ctes('sightings')}"

COLLAPSED_PINGS = f"""{_SENSOR_LEVEL_CTES}
SELECT id_campaign, id_sensor, mac_address, seen_at, frames, rssi AS mean_rssi FROM pings"""

SENSOR_VISITS = f"{_SENSOR_LEVEL_CTES} SELECT * FROM sensor_visits"

DEVICE_EXCLUSIONS = f"{_SENSOR_LEVEL_CTES} SELECT * FROM exclusions"

SIGNAL_FLOOR_SWEEP = f"""
WITH {SIGHTINGS},
swept AS (
    SELECT * FROM (SELECT *, unnest([-85, -80, -75, -70, -65]) AS rssi_floor FROM sightings) WHERE rssi >= rssi_floor),
{presence("swept", "id_campaign, rssi_floor")}
SELECT id_campaign, rssi_floor, count(*) AS readings, count(DISTINCT mac_address) AS devices, threshold,
       count(DISTINCT mac_address) FILTER (passes) AS passing_devices
FROM swept JOIN presence USING (id_campaign, rssi_floor, mac_address) GROUP BY ALL"""

VISIT_GAP_SWEEP = f"""
WITH {READINGS},
swept AS (SELECT *, unnest([120, 300, 900, 1800, 3600]) AS gap_limit FROM readings),
{numbered("swept", "id_campaign, mac_address, gap_limit", "gap > gap_limit")}
SELECT id_campaign, gap_limit, count(*) AS visits, count(*) FILTER (span = 0) AS instant_visits,
       avg(span) AS mean_span, max(span) AS max_span
FROM (SELECT id_campaign, gap_limit, mac_address, day, visit, date_diff('second', min(seen_at), max(seen_at)) AS span
      FROM numbered GROUP BY ALL)
GROUP BY ALL"""
