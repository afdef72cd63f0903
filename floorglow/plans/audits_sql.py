"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.audits`."""

_SITE_SETUP_SQL = """
SELECT *, (SELECT count(*) FROM outlines o WHERE o.id_campaign = listed.id_campaign) >= 3 AS has_outline,
       (SELECT count(DISTINCT metric) FROM stored_models m
        WHERE m.id_campaign = listed.id_campaign AND in_production AND metric IN ('signal', 'time'))
           AS production_metrics
FROM (SELECT client, id_campaign, count(DISTINCT id_sensor) AS sensors,
             count(DISTINCT id_sensor) FILTER (x IS NOT NULL) AS placed_sensors
      FROM sensors LEFT JOIN sensor_positions USING (id_campaign, id_sensor)
      WHERE id_campaign IS NOT NULL GROUP BY ALL) listed"""

CLIENT_CAMPAIGN_CATALOG = f"""
SELECT *, placed_sensors > 0 AND has_outline AND production_metrics = 2 AS ready FROM ({_SITE_SETUP_SQL})"""

REGISTRY_POSITIONS = """
SELECT DISTINCT id_campaign, id_sensor, sensor_name, longitude AS x, latitude AS y
FROM sensors ANTI JOIN sensor_positions USING (id_campaign, id_sensor)
WHERE id_campaign IS NOT NULL AND isfinite(longitude) AND isfinite(latitude) AND (longitude <> 0 OR latitude <> 0)"""

SENSOR_REGISTRY_AUDIT = """
WITH mentions AS (
    SELECT id_campaign, id_sensor, 'listing' AS kind, NULL::TIMESTAMP AS date_time FROM sensors
    UNION ALL SELECT id_campaign, id_sensor, 'position', NULL FROM sensor_positions
    UNION ALL SELECT id_campaign, id_sensor, 'measurement', date_time FROM measurements)
SELECT *,
       (SELECT count(DISTINCT s.id_campaign) FROM sensors s
        WHERE s.id_sensor = known.id_sensor AND s.id_campaign <> known.id_campaign) AS other_sites,
       (SELECT max(sqrt((x - longitude) ** 2 + (y - latitude) ** 2))
        FROM sensors s JOIN sensor_positions USING (id_campaign, id_sensor)
        WHERE s.id_sensor = known.id_sensor AND s.id_campaign = known.id_campaign
          AND isfinite(longitude) AND isfinite(latitude)) AS drift
FROM (SELECT id_campaign, id_sensor, count(*) FILTER (kind = 'listing') AS listings,
             bool_or(kind = 'position') AS placed, count(date_time) AS row_count, max(date_time) AS last_seen
      FROM mentions WHERE id_campaign IS NOT NULL GROUP BY ALL) known"""

MEASUREMENT_QUALITY_AUDIT = """
SELECT id_sensor, loaded_at::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (id_campaign IS NULL OR mac_address IS NULL OR rssi IS NULL) AS incomplete,
       count(*) FILTER (rssi NOT BETWEEN -100 AND -1) AS bad_rssi,
       count(*) FILTER (NOT regexp_full_match(mac_address, '([0-9A-F]{2}:){5}[0-9A-F]{2}')) AS bad_address,
       count(*) FILTER (id_campaign IS NOT NULL AND listed IS NULL) AS unlisted,
       count(*) FILTER (loaded_at > date_time + INTERVAL 3600 SECOND) AS late,
       count(*) - count(DISTINCT (date_time, id_campaign, vendor, mac_address, rssi)) AS repeats
FROM measurements
LEFT JOIN (SELECT DISTINCT id_campaign, id_sensor, true AS listed FROM sensors) USING (id_campaign, id_sensor)
GROUP BY id_sensor, load_day"""

SENSOR_OUTAGES = """
WITH listed AS (SELECT DISTINCT id_campaign, id_sensor FROM sensors WHERE id_campaign IS NOT NULL),
reports AS (
    SELECT DISTINCT id_campaign, id_sensor, date_trunc('hour', date_time) AS hour_start, true AS reported
    FROM measurements JOIN listed USING (id_campaign, id_sensor)),
active AS (
    SELECT id_campaign, hour_start FROM reports r GROUP BY id_campaign, hour_start
    HAVING count(*) >= (SELECT count(*) FROM listed WHERE listed.id_campaign = r.id_campaign) / 2),
states AS (
    SELECT *, count(reported) OVER (PARTITION BY id_campaign, id_sensor ORDER BY hour_start) AS reports_so_far,
           hour_start = max(hour_start) OVER (PARTITION BY id_campaign) AS is_last
    FROM active JOIN listed USING (id_campaign) LEFT JOIN reports USING (id_campaign, id_sensor, hour_start))
SELECT id_campaign, id_sensor, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS silent_hours,
       bool_or(is_last) AS ongoing
FROM states WHERE reported IS NULL GROUP BY id_campaign, id_sensor, reports_so_far HAVING count(*) >= 3"""

SENSOR_CLUSTERS = """
WITH RECURSIVE heard AS (
    SELECT DISTINCT mac_address, date_trunc('minute', date_time) AS minute_start, id_sensor
    FROM measurements WHERE mac_address IS NOT NULL AND rssi >= -75),
links AS (
    SELECT a.id_sensor AS source, b.id_sensor AS target FROM heard a JOIN heard b USING (mac_address, minute_start)
    GROUP BY ALL HAVING count(DISTINCT mac_address) >= 3),
reachable AS (
    SELECT id_sensor, id_sensor AS reached FROM heard
    UNION SELECT id_sensor, target FROM reachable JOIN links ON source = reached),
members AS (SELECT id_sensor, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL),
likely AS (
    SELECT cluster_id, first(id_campaign ORDER BY listed DESC, id_campaign) AS likely_campaign
    FROM (SELECT cluster_id, id_campaign, count(DISTINCT id_sensor) AS listed
          FROM members JOIN sensors USING (id_sensor) WHERE id_campaign IS NOT NULL GROUP BY ALL)
    GROUP BY cluster_id)
SELECT m.*, likely_campaign,
       EXISTS (SELECT 1 FROM sensors s WHERE s.id_sensor = m.id_sensor AND s.id_campaign = likely_campaign)
           AS listed_there
FROM members m LEFT JOIN likely USING (cluster_id)"""
