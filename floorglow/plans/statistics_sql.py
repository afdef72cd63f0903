"""DuckDB reference SQL for the queries in :mod:`floorglow.plans.statistics`."""

from floorglow.plans.shared_sql import (
    PARSED_LINES,
    POINTS,
    REPORTING_PERIOD,
    exclusion_ctes,
    extract,
    registered,
)

_EXTRACT_PINGS = f"""{PARSED_LINES},
kept AS (
    SELECT *, epoch(max(date_time) OVER same_visit - min(date_time) OVER same_visit) / 60 AS span
    FROM (SELECT id_campaign, id_sensor, mac_address, date_time, day, visit, avg(rssi) AS rssi
          FROM parsed_lines WHERE status = 'ok' GROUP BY ALL)
    WINDOW same_visit AS (PARTITION BY id_campaign, mac_address, day, visit))"""

_LOOKBACK_PERIOD = (
    "date_time >= TIMESTAMP '2025-09-28' AND date_time < TIMESTAMP '2025-10-04'"
)


def _filtered_pings_ctes(period_filter: str) -> str:
    return f"""
{registered("id_campaign", period_filter)},
complete AS (SELECT * FROM registered WHERE mac_address IS NOT NULL AND rssi IS NOT NULL),
{exclusion_ctes("complete")},
kept AS (
    SELECT * FROM (
        SELECT *, epoch(max(seen_at) OVER same_visit - min(seen_at) OVER same_visit) / 60 AS span,
               quantile_cont(rssi, 0.25) OVER site AS q1, quantile_cont(rssi, 0.75) OVER site AS q3
        FROM numbered SEMI JOIN (SELECT * FROM exclusions WHERE NOT excluded) USING (id_campaign, mac_address)
        WINDOW site AS (PARTITION BY id_campaign),
               same_visit AS (PARTITION BY id_campaign, id_sensor, mac_address, day, visit))
    WHERE rssi BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))"""


def _located_stats_sql(ping_ctes: str, keys: str) -> str:
    return f"""
WITH {ping_ctes}
SELECT {keys}, avg(rssi) AS mean_rssi, nullif(count(DISTINCT mac_address) FILTER (strong), 0) AS device_count,
       avg(span) FILTER (strong) AS mean_minutes, x, y
FROM (SELECT *, rssi >= median(rssi) OVER (PARTITION BY id_campaign) AS strong FROM kept)
JOIN sensor_positions USING (id_campaign, id_sensor) GROUP BY ALL"""


def screened_stats(period_filter: str, keys: str = "id_campaign, id_sensor") -> str:
    """Build a query for sensor statistics and positions over a period, dropping excluded devices and RSSI outliers."""
    return _located_stats_sql(_filtered_pings_ctes(period_filter), keys)


SENSOR_DAILY_STATS = _located_stats_sql(_EXTRACT_PINGS, "id_campaign, id_sensor, day")
SENSOR_PERIOD_STATS = _located_stats_sql(_EXTRACT_PINGS, "id_campaign, id_sensor")
LEGACY_SENSOR_STATS = screened_stats(_LOOKBACK_PERIOD)
LEGACY_SENSOR_DAILY_STATS = screened_stats(
    _LOOKBACK_PERIOD, "id_campaign, id_sensor, day"
)

SENSOR_STATS_EXPORT = f"""
WITH {extract("client", REPORTING_PERIOD)}
SELECT client, id_sensor, coalesce(date_diaria, 'all') AS date_diaria, avg(rssi) AS mean_rssi,
       count(DISTINCT mac_address) AS device_count, avg(span) AS mean_minutes
FROM (SELECT *, epoch(max(seen_at) OVER same_visit - min(seen_at) OVER same_visit) / 60 AS span
      FROM numbered WINDOW same_visit AS (PARTITION BY client, mac_address, day, visit)) spans
GROUP BY client, id_sensor, ROLLUP (spans.date_diaria)"""

EXPORTED_STATS_LOCATE = f"""
SELECT exported.*, id_campaign, x, y
FROM ({SENSOR_STATS_EXPORT}) exported
JOIN campaigns USING (client) JOIN sensor_positions USING (id_campaign, id_sensor)"""

STATS_FILES_LOCATE = "SELECT d.*, x, y FROM sensor_days d JOIN sensor_positions USING (id_campaign, id_sensor)"

LOOKBACK_SENSOR_MEANS = """
SELECT id_campaign, id_sensor, run.stat_date AS as_of, count(*) AS days_present, avg(past.mean_rssi) AS mean_rssi,
       avg(past.mean_minutes) AS mean_minutes, sum(past.device_count)::BIGINT AS device_days
FROM sensor_days run JOIN sensor_days past USING (id_campaign, id_sensor)
WHERE past.stat_date BETWEEN run.stat_date - 6 AND run.stat_date GROUP BY ALL"""

SENSOR_DAY_ANOMALIES = f"""
WITH {POINTS},
centred AS (SELECT *, median(value) OVER (PARTITION BY id_campaign, id_sensor, metric) AS usual FROM metric_values),
spreads AS (
    SELECT *, median(abs(value - usual)) OVER series AS mad, count(*) OVER series AS days
    FROM centred WINDOW series AS (PARTITION BY id_campaign, id_sensor, metric))
SELECT id_campaign, id_sensor, metric, stat_date, value, usual, mad, 0.6745 * (value - usual) / mad AS score
FROM spreads WHERE days >= 7 AND mad >= 1e-9 AND abs(score) > 3.5"""
