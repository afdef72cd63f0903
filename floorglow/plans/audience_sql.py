"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.audience`."""

from floorglow.plans.shared_sql import (
    READINGS,
    RING_COVERS,
    SENSORS_AND_AREAS,
    VISITS_AND_PRESENCE,
    edges,
)

_INSIDE_VISITS = f"""{VISITS_AND_PRESENCE},
inside AS (SELECT v.* FROM visits v JOIN presence USING (id_campaign, mac_address) WHERE passes)"""

_FLAGGED_DEVICES = f"""{VISITS_AND_PRESENCE},
devices AS (
    SELECT id_campaign, mac_address, passes AND max(visit) < 5 AND max(span_seconds) BETWEEN 30 AND 7200 AS shopper
    FROM visits JOIN presence USING (id_campaign, mac_address) GROUP BY id_campaign, mac_address, passes)"""


def _strongest_sensor_cte(source_table: str) -> str:
    return f"""
moments AS (
    SELECT *, date_diff('second', seen_at, lead(seen_at) OVER in_order) AS wait,
           lead(id_sensor) OVER in_order AS next_sensor
    FROM (SELECT id_campaign, mac_address, day, seen_at, first(id_sensor ORDER BY rssi DESC, id_sensor) AS id_sensor
          FROM {source_table} GROUP BY id_campaign, mac_address, day, seen_at)
    WINDOW in_order AS (PARTITION BY id_campaign, mac_address, day ORDER BY seen_at))"""


DAILY_FOOTFALL = f"""
WITH {_FLAGGED_DEVICES}
SELECT id_campaign, day, count(DISTINCT mac_address) AS devices_heard,
       count(DISTINCT mac_address) FILTER (shopper) AS shoppers, shoppers / devices_heard AS capture_rate,
       count(*) FILTER (shopper) AS visits, avg(span_seconds / 60) FILTER (shopper) AS mean_minutes,
       median(span_seconds / 60) FILTER (shopper) AS median_minutes
FROM visits JOIN devices USING (id_campaign, mac_address) GROUP BY id_campaign, day"""

HOURLY_OCCUPANCY = f"""
WITH {_INSIDE_VISITS},
seconds AS (
    SELECT id_campaign, moment, date_trunc('hour', moment) AS hour_start, count(*) AS present,
           count(*) FILTER (moment = first_seen) AS arriving
    FROM (SELECT *, unnest(generate_series(first_seen, last_seen, INTERVAL 1 SECOND)) AS moment FROM inside)
    GROUP BY ALL)
SELECT id_campaign, hour_start, sum(arriving)::BIGINT AS arrivals,
       sum(CASE WHEN moment = hour_start THEN present ELSE arriving END)::BIGINT AS visits_present,
       max(present) AS peak_present, sum(present) / 3600 AS mean_present
FROM seconds GROUP BY id_campaign, hour_start"""

RETURN_COHORTS = f"""
WITH {_INSIDE_VISITS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY id_campaign, cohort_day) AS cohort_size
    FROM (SELECT id_campaign, mac_address, min(day) AS cohort_day FROM inside GROUP BY ALL))
SELECT *, devices / cohort_size AS return_rate
FROM (SELECT id_campaign, cohort_day, (day - cohort_day)::INTEGER AS days_after,
             count(DISTINCT mac_address) AS devices, cohort_size
      FROM inside JOIN cohorts USING (id_campaign, mac_address) GROUP BY ALL)"""

CROSS_SITE_VISITORS = f"""
WITH {READINGS},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY id_campaign) AS devices
    FROM (SELECT DISTINCT client, id_campaign, mac_address FROM readings JOIN campaigns USING (id_campaign)))
SELECT *, shared_devices / (devices_a + devices_b - shared_devices) AS jaccard
FROM (SELECT a.id_campaign AS campaign_a, b.id_campaign AS campaign_b, client, a.devices AS devices_a,
             b.devices AS devices_b, count(*) AS shared_devices
      FROM audiences a JOIN audiences b USING (client, mac_address) WHERE a.id_campaign < b.id_campaign GROUP BY ALL)"""

AREA_DWELL = f"""
WITH {READINGS}, {SENSORS_AND_AREAS},
placed AS (SELECT * FROM readings SEMI JOIN sensor_positions USING (id_campaign, id_sensor)),
{_strongest_sensor_cte("placed")}
SELECT id_campaign, day, area, count(DISTINCT mac_address) AS devices,
       sum(CASE WHEN wait <= 1800 THEN wait ELSE 0 END)::BIGINT AS dwell_seconds
FROM moments JOIN sensors_and_areas USING (id_campaign, id_sensor) WHERE covered GROUP BY ALL"""

VISIT_ROUTES = f"""
WITH RECURSIVE {_FLAGGED_DEVICES}, {SENSORS_AND_AREAS},
placed AS (SELECT * FROM readings SEMI JOIN sensor_positions USING (id_campaign, id_sensor)),
{_strongest_sensor_cte("placed")},
shopping AS (
    SELECT *, count(*) OVER (PARTITION BY id_campaign) AS total
    FROM visits JOIN devices USING (id_campaign, mac_address) WHERE shopper),
area_numbers AS (
    SELECT *, row_number() OVER (PARTITION BY id_campaign ORDER BY area) AS area_no
    FROM (SELECT DISTINCT id_campaign, area FROM areas)),
reached AS MATERIALIZED (
    SELECT id_campaign, mac_address, first_seen, total, area_no, min(seen_at) AS reached_at
    FROM shopping JOIN moments USING (id_campaign, mac_address, day)
    JOIN sensors_and_areas USING (id_campaign, id_sensor) JOIN area_numbers USING (id_campaign, area)
    WHERE covered AND seen_at BETWEEN first_seen AND last_seen GROUP BY ALL),
followed AS (
    SELECT id_campaign, mac_address, first_seen, total, area_no::VARCHAR AS route, 1 AS stops, reached_at FROM reached
    UNION ALL
    SELECT id_campaign, mac_address, first_seen, total, route || '>' || area_no, stops + 1, later.reached_at
    FROM followed JOIN reached later USING (id_campaign, mac_address, first_seen, total)
    WHERE later.reached_at > followed.reached_at)
SELECT id_campaign, route, stops, count(*) AS visits, count(DISTINCT mac_address) AS devices, count(*) / total AS share
FROM followed WHERE stops > 1 GROUP BY id_campaign, route, stops, total
HAVING count(*) >= 5 AND 20 * count(*) >= total"""

SENSOR_TRANSITIONS = f"""
WITH {READINGS}, {_strongest_sensor_cte("readings")}
SELECT *, moves / sum(moves) OVER (PARTITION BY id_campaign, from_sensor) AS share
FROM (SELECT id_campaign, id_sensor AS from_sensor, next_sensor AS to_sensor, count(*) AS moves,
             count(DISTINCT mac_address) AS devices, avg(wait) AS mean_seconds
      FROM moments WHERE wait <= 1800 AND next_sensor <> id_sensor GROUP BY ALL)"""

DEVICE_POSITIONS = f"""
WITH {edges("outlines", "id_campaign")},
centres AS (
    SELECT id_campaign, mac_address, minute_start, count(*) AS sensors,
           sum(x * weight) / sum(weight) AS x, sum(y * weight) / sum(weight) AS y
    FROM (SELECT id_campaign, mac_address, date_trunc('minute', date_time) AS minute_start, id_sensor, x, y,
                 10 ** (avg(rssi) / 10) AS weight
          FROM measurements JOIN sensor_positions USING (id_campaign, id_sensor)
          WHERE mac_address IS NOT NULL AND rssi >= -75 AND rssi < 0 GROUP BY ALL)
    GROUP BY id_campaign, mac_address, minute_start HAVING count(*) >= 3)
SELECT id_campaign, mac_address, minute_start, sensors, x, y, CASE WHEN count(x1) > 0 THEN {RING_COVERS} END AS on_floor
FROM centres LEFT JOIN edges USING (id_campaign) GROUP BY id_campaign, mac_address, minute_start, sensors, x, y"""
