"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.extracts`."""

from floorglow.plans.shared_sql import PARSED_LINES, REPORTING_PERIOD, VISITS, extract

VISIT_EXTRACT = f"""
WITH {extract("id_campaign")}
SELECT id_campaign, id_sensor, rssi, date_time, stamped_campaign, mac_address, vendor, date_diaria, visit
FROM numbered"""

SHOPPER_EXTRACT = f"""{VISIT_EXTRACT}
SEMI JOIN (SELECT id_campaign, mac_address
           FROM (SELECT id_campaign, mac_address, day, visit,
                        date_diff('second', min(date_time), max(date_time)) AS stay
                 FROM numbered GROUP BY ALL)
           GROUP BY ALL HAVING max(visit) < 5 AND max(stay) BETWEEN 30 AND 7200)
    USING (id_campaign, mac_address)"""

CLIENT_VISIT_EXTRACT = f"""
WITH {extract("client", REPORTING_PERIOD)}
SELECT client, id_sensor, rssi, date_time, stamped_campaign AS id_campaign, mac_address, vendor, date_diaria, visit
FROM numbered"""

HOURLY_SLICE_EXTRACT = """
SELECT s.id_campaign, s.id_sensor, slice_start, slice_start + INTERVAL 1 HOUR AS slice_end,
       count(date_time) AS row_count, count(DISTINCT mac_address) AS devices, avg(rssi) AS mean_rssi
FROM (SELECT *, unnest(range(TIMESTAMP '2025-09-26', TIMESTAMP '2025-10-04', INTERVAL 1 HOUR)) AS slice_start
      FROM (SELECT DISTINCT id_campaign, id_sensor FROM sensors WHERE id_campaign IS NOT NULL)) s
LEFT JOIN measurements m ON m.id_sensor = s.id_sensor AND date_trunc('hour', date_time) = slice_start
GROUP BY ALL"""

EXTRACT_FILE_LOAD = f"WITH {PARSED_LINES} SELECT * FROM parsed_lines"

LATE_ROWS_VISIT_MERGE = f"""
WITH {VISITS}
SELECT id_campaign, mac_address, day, visit, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) AS readings, max(loaded_at)::DATE AS last_load
FROM numbered GROUP BY ALL"""

EXTRACT_FILTER_FUNNEL = f"""
WITH {extract("id_campaign")},
staged AS (
    SELECT id_campaign, 'registered' AS stage, mac_address, id_sensor FROM registered
    UNION ALL SELECT id_campaign, 'complete', mac_address, id_sensor FROM registered
              WHERE mac_address IS NOT NULL AND rssi IS NOT NULL
    UNION ALL SELECT id_campaign, 'strong', mac_address, id_sensor FROM strong
    UNION ALL SELECT id_campaign, 'present', mac_address, id_sensor FROM numbered)
SELECT id_campaign, stage, count(id_sensor) AS row_count, count(DISTINCT mac_address) AS devices,
       count(DISTINCT id_sensor) AS sensors
FROM (SELECT DISTINCT id_campaign, unnest(['registered', 'complete', 'strong', 'present']) AS stage
      FROM sensors WHERE id_campaign IS NOT NULL)
LEFT JOIN staged USING (id_campaign, stage) GROUP BY ALL"""
