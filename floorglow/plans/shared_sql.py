"""Common table expressions (CTEs) shared by the DuckDB reference queries. They favour readability over performance."""

# The -75 dBm minimum RSSI, the 1800 s visit gap and the presence threshold rule are hard-coded on purpose, so
# that the reference queries verify the library's constants as well as its logic.

SIGHTINGS = """
sightings AS (
    SELECT *, date_time::DATE AS day, date_trunc('second', date_time) AS seen_at
    FROM measurements WHERE id_campaign IS NOT NULL AND mac_address IS NOT NULL AND rssi IS NOT NULL)"""

READINGS = f"""{SIGHTINGS},
readings AS (SELECT * FROM sightings WHERE rssi >= -75)"""

PRESENCE_THRESHOLD = "CASE WHEN n < 4 THEN n - 1 ELSE 3 * n // 5 + 1 END"


def presence(source_table: str, keys: str) -> str:
    """Build the ``thresholds`` and ``presence`` CTEs, which evaluate the presence test per ``keys`` and device."""
    return f"""
thresholds AS (
    SELECT {keys}, n AS active_sensors, {PRESENCE_THRESHOLD} AS threshold
    FROM (SELECT {keys}, floor(avg(sensors))::BIGINT AS n
          FROM (SELECT {keys}, count(DISTINCT id_sensor) AS sensors FROM {source_table} GROUP BY {keys}, day)
          GROUP BY ALL)),
presence AS (
    SELECT {keys}, mac_address, active_sensors, threshold, max(sensors) AS max_sensors,
           count(*) FILTER (sensors > threshold) AS qualifying_minutes, bool_or(sensors > threshold) AS passes
    FROM (SELECT {keys}, mac_address, date_trunc('minute', date_time), count(DISTINCT id_sensor) AS sensors
          FROM {source_table} GROUP BY ALL)
    JOIN thresholds USING ({keys}) GROUP BY ALL)"""


def numbered(
    source_table: str, keys: str, new_visit_condition: str = "gap > 1800"
) -> str:
    """Build the ``numbered`` CTE, which sessionises ``source_table`` by ``keys`` and day.

    Adds ``gap``, the seconds since the previous row, and a zero-based ``visit`` index.
    """
    return f"""
numbered AS (
    SELECT *, count(*) FILTER ({new_visit_condition}) OVER (PARTITION BY {keys}, day ORDER BY seen_at) AS visit
    FROM (SELECT *, coalesce(date_diff('second', lag(seen_at) OVER (PARTITION BY {keys}, day ORDER BY seen_at),
                                       seen_at), 0) AS gap
          FROM {source_table}))"""


def registered(owner_col: str, period_filter: str = "true") -> str:
    """Build the ``registered`` CTE: one row per measurement and ``owner_col`` value its sensor is registered to."""
    return f"""
registered AS (
    SELECT listed.{owner_col}, id_sensor, rssi, date_time, m.id_campaign AS stamped_campaign, mac_address, vendor,
           date_time::DATE AS day, date_trunc('second', date_time) AS seen_at,
           strftime(date_time, '%Y-%-m-%-d') AS date_diaria
    FROM measurements m
    JOIN (SELECT DISTINCT {owner_col}, id_sensor FROM sensors WHERE {owner_col} IS NOT NULL) listed USING (id_sensor)
    WHERE {period_filter})"""


def extract(owner_col: str, period_filter: str = "true") -> str:
    """Build the visit extract per ``owner_col`` as ``numbered``, preceded by ``registered``, ``strong`` and other CTEs."""
    return f"""{registered(owner_col, period_filter)},
strong AS (SELECT * FROM registered WHERE mac_address IS NOT NULL AND rssi >= -75),
{presence("strong", owner_col)},
inside AS (SELECT * FROM strong SEMI JOIN (SELECT * FROM presence WHERE passes) USING ({owner_col}, mac_address)),
{numbered("inside", f"{owner_col}, mac_address")}"""


REPORTING_PERIOD = (
    "date_time >= TIMESTAMP '2025-09-26' AND date_time < TIMESTAMP '2025-10-04'"
)

_VISIT_BOUNDS = """min(seen_at) AS first_seen, max(seen_at) AS last_seen,
           date_diff('second', min(seen_at), max(seen_at)) AS span_seconds"""

VISITS = f"""{READINGS},
{numbered("readings", "id_campaign, mac_address")},
visits AS (
    SELECT id_campaign, mac_address, day, visit, {_VISIT_BOUNDS}, sum(gap)::BIGINT AS permanency
    FROM numbered GROUP BY ALL)"""

VISITS_AND_PRESENCE = f"{VISITS}, {presence('readings', 'id_campaign')}"


def exclusion_ctes(source_table: str) -> str:
    """Build the ``pings``, ``sensor_visits`` and per-device ``exclusions`` CTEs from the sightings in ``source_table``."""
    return f"""
pings AS (
    SELECT id_campaign, id_sensor, mac_address, day, seen_at, count(*) AS frames, avg(rssi) AS rssi
    FROM {source_table} GROUP BY ALL),
{numbered("pings", "id_campaign, id_sensor, mac_address", "gap >= 120")},
sensor_visits AS (
    SELECT id_campaign, id_sensor, mac_address, day, visit + 1 AS visit, {_VISIT_BOUNDS}, count(*) AS pings
    FROM numbered GROUP BY ALL),
exclusions AS (
    SELECT *, is_fixed OR is_employee OR is_viewer AS excluded
    FROM (SELECT id_campaign, mac_address, bool_or(span_seconds >= 18000) AS is_fixed,
                 bool_or(visit >= 5 OR hour(first_seen) < 11 OR (span_seconds >= 7200 AND days > 3)) AS is_employee,
                 count(DISTINCT id_sensor) <= 5 AS is_viewer
          FROM sensor_visits
          JOIN (SELECT id_campaign, count(DISTINCT day) AS days FROM sensor_visits GROUP BY ALL) USING (id_campaign)
          GROUP BY ALL))"""


PARSED_LINES = r"""
judged_lines AS (
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[1] = '' OR f[5] = '' THEN 'missing_id'
        WHEN NOT (regexp_full_match(f[2], '-?[0-9]{1,9}') AND regexp_full_match(f[8], '-?[0-9]{1,9}'))
            THEN 'bad_number'
        WHEN NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
            OR f[3] LIKE '0000%' OR try_cast(f[3] AS TIMESTAMP) IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(f[7], '\d{4}-\d\d?-\d\d?') OR f[7] LIKE '0000%' OR try_cast(f[7] AS DATE) IS NULL
            THEN 'bad_day'
        ELSE 'ok' END AS status
    FROM (SELECT id_campaign, line_no, string_split(raw_line, ',') AS f FROM extract_lines)),
parsed_lines AS (
    SELECT id_campaign, line_no, status, g[1] AS id_sensor, g[2]::INTEGER AS rssi, g[3]::TIMESTAMP AS date_time,
           g[5] AS mac_address, nullif(g[6], '') AS vendor, g[7]::DATE AS day, g[8]::BIGINT AS visit
    FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged_lines))"""

POINTS = """
metric_values AS (
    SELECT id_campaign, id_sensor, stat_date, 'signal' AS metric, mean_rssi AS value FROM sensor_days
    UNION ALL
    SELECT id_campaign, id_sensor, stat_date, 'time', mean_minutes FROM sensor_days WHERE mean_minutes IS NOT NULL),
points AS (SELECT v.*, x, y FROM metric_values v JOIN sensor_positions USING (id_campaign, id_sensor))"""


def edges(vertices_table: str, keys: str) -> str:
    """Build the ``edges`` CTE: one row per polygon vertex, with the offset ``dx``, ``dy`` to the next vertex."""
    return f"""
edges AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy
    FROM (SELECT {keys}, x AS x1, y AS y1,
                 coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
                 coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
          FROM {vertices_table} WINDOW ring AS (PARTITION BY {keys} ORDER BY seq)))"""


_EDGE_PROJECTION = """CASE WHEN dx = 0 AND dy = 0 THEN 0
    ELSE least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) END"""

# Aggregate expressions over a single point (x, y) joined to every edge of one polygon ring.
RING_DISTANCE = f"min(sqrt((x - x1 - dx * {_EDGE_PROJECTION}) ** 2 + (y - y1 - dy * {_EDGE_PROJECTION}) ** 2))"
RING_COVERS = f"""(count(*) >= 3 AND ({RING_DISTANCE} <= 1e-6
    OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * dx / dy) % 2 = 1))"""


def grid(size: int) -> str:
    """Build the ``grid`` CTE: one row per node of each site's grid, flagged if the floor outline covers it."""
    return f"""{edges("outlines", "id_campaign")},
nodes AS (
    SELECT id_campaign, gx::INTEGER AS gx, gy::INTEGER AS gy,
           xmin + gx * (xmax - xmin) / {size - 1} AS x, ymin + gy * (ymax - ymin) / {size - 1} AS y
    FROM (SELECT *, unnest(range({size})) AS gy
          FROM (SELECT id_campaign, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax,
                       unnest(range({size})) AS gx
                FROM outlines GROUP BY id_campaign))),
grid AS (
    SELECT id_campaign, gx, gy, x, y, {RING_COVERS} AS covered
    FROM nodes JOIN edges USING (id_campaign) GROUP BY id_campaign, gx, gy, x, y)"""


SENSORS_AND_AREAS = f"""{edges("areas", "id_campaign, area")},
sensors_and_areas AS (
    SELECT id_campaign, area, id_sensor, {RING_COVERS} AS covered, {RING_DISTANCE} AS distance
    FROM sensor_positions JOIN edges USING (id_campaign) GROUP BY id_campaign, area, id_sensor)"""
