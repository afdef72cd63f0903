"""DuckDB reference SQL for the results of the queries in :mod:`floorglow.plans.streams` once all input is processed."""

from floorglow.plans.shared_sql import (
    PARSED_LINES,
    READINGS,
    SIGHTINGS,
    PRESENCE_THRESHOLD,
    VISITS,
    numbered,
)

# Duplicates of a frame may report different vendors and deduplication may keep any of them, so list all candidates.
FRAMES_WITH_THEIR_VENDORS = f"""
WITH {SIGHTINGS}
SELECT id_sensor, date_time, id_campaign, mac_address, rssi, list(vendor) AS vendors
FROM sightings SEMI JOIN sensors USING (id_sensor) GROUP BY ALL"""

STREAM_MINUTE_PRESENCE = f"""
WITH {READINGS}
SELECT id_campaign, minute_start, threshold, count(*) AS devices_heard,
       count(*) FILTER (heard_by > threshold) AS devices_inside
FROM (SELECT id_campaign, date_trunc('minute', date_time) AS minute_start, mac_address,
             count(DISTINCT id_sensor) AS heard_by
      FROM readings SEMI JOIN sensors USING (id_campaign, id_sensor) GROUP BY ALL)
JOIN (SELECT id_campaign, count(DISTINCT id_sensor) AS n, {PRESENCE_THRESHOLD} AS threshold FROM sensors GROUP BY id_campaign)
    USING (id_campaign)
GROUP BY ALL"""

STREAM_VISIT_SESSIONS = f"""
WITH {READINGS},
timely AS (SELECT * FROM readings WHERE loaded_at BETWEEN date_time AND date_time + INTERVAL 3600 SECOND),
{numbered("timely", "id_campaign, mac_address")}
SELECT id_campaign, mac_address, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS readings,
       max(rssi) AS max_rssi
FROM numbered GROUP BY id_campaign, mac_address, day, visit"""

STREAM_SENSOR_DAY_UPSERT = f"""
WITH {READINGS}
SELECT id_campaign, id_sensor, day, count(*) AS readings, avg(rssi) AS mean_rssi,
       count(DISTINCT mac_address) AS devices, max(date_time) AS last_seen
FROM readings GROUP BY ALL"""

STREAM_SLIDING_AUDIENCE = f"""
WITH {READINGS}
SELECT id_campaign, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(DISTINCT mac_address) AS devices, count(*) AS readings, avg(rssi) AS mean_rssi
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, date_time) - to_minutes(unnest([0, 10, 20])) AS window_start
      FROM readings)
GROUP BY ALL"""

STREAM_LONG_STAY_ALERTS = f"""
WITH {VISITS}
SELECT id_campaign, mac_address, first_seen, alert, min(seen_at) AS alert_at
FROM (SELECT *, date_diff('second', first_seen, seen_at) AS stayed, unnest(['staff', 'fixed']) AS alert
      FROM numbered JOIN visits USING (id_campaign, mac_address, day, visit))
WHERE CASE alert WHEN 'staff' THEN stayed > 7200 ELSE stayed >= 18000 END GROUP BY ALL"""

STREAM_EXTRACT_FILES = f"""
WITH {PARSED_LINES}
SELECT id_campaign, day, count(*) AS line_count, avg(rssi) AS mean_rssi, count(DISTINCT mac_address) AS devices,
       count(DISTINCT (mac_address, visit)) AS visits
FROM parsed_lines WHERE status = 'ok' GROUP BY ALL"""
