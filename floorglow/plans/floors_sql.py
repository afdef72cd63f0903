"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.floors`."""

from floorglow.plans.shared_sql import SENSORS_AND_AREAS, edges, grid

FLOOR_GRID = f"WITH {grid(80)} SELECT * FROM grid"

AREA_LEGEND = f"""
WITH {edges("areas", "id_campaign, area")},
shapes AS (
    SELECT id_campaign, area, sum(x1 * y2 - x2 * y1) / 2 AS size,
           sum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 AS x_moment, sum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 AS y_moment,
           row_number() OVER (PARTITION BY id_campaign ORDER BY area) - 1 AS step,
           nullif(count(*) OVER (PARTITION BY id_campaign) - 1, 0) AS steps
    FROM edges GROUP BY id_campaign, area)
SELECT id_campaign, area, (step + 1)::INTEGER AS area_no, area_no || '. ' || area AS label,
       CASE WHEN abs(size) >= 1e-6 THEN x_moment / size END AS x,
       CASE WHEN abs(size) >= 1e-6 THEN y_moment / size END AS y,
       legend_x1 + coalesce(step * (legend_x2 - legend_x1) / steps, 0) AS legend_x,
       legend_y1 + coalesce(step * (legend_y2 - legend_y1) / steps, 0) AS legend_y
FROM shapes LEFT JOIN campaigns USING (id_campaign)"""

AREA_COVERAGE = f"""
WITH {SENSORS_AND_AREAS}
SELECT id_campaign, area, CASE WHEN size < 1e-6 THEN 0 ELSE size END / units_per_metre ** 2 AS square_metres,
       perimeter / units_per_metre AS perimeter_metres, coalesce(inside, 0) AS sensors_inside,
       CASE WHEN inside > 0 THEN 0 ELSE nearest END / units_per_metre AS nearest_sensor_metres
FROM (SELECT id_campaign, area, abs(sum(x1 * y2 - x2 * y1)) / 2 AS size, sum(sqrt(dx * dx + dy * dy)) AS perimeter
      FROM edges GROUP BY ALL)
LEFT JOIN (SELECT id_campaign, area, count(*) FILTER (covered) AS inside, min(distance) AS nearest
           FROM sensors_and_areas GROUP BY ALL) USING (id_campaign, area)
LEFT JOIN campaigns USING (id_campaign)"""
