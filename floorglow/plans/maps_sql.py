"""DuckDB reference SQL for the queries in :mod:`floorglow.plans.maps` that do not require linear algebra."""

from floorglow.plans.shared_sql import grid

DEVICE_COUNT_MAP = f"""
WITH {grid(30)}
SELECT id_campaign, stat_date, gx, gy,
       coalesce(avg(device_count) FILTER (h <= 1e-6), sum(device_count / (h * h)) / sum(1 / (h * h))) AS estimate
FROM (SELECT id_campaign, stat_date, gx, gy, device_count, sqrt((g.x - p.x) ** 2 + (g.y - p.y) ** 2) AS h
      FROM sensor_days JOIN sensor_positions p USING (id_campaign, id_sensor) JOIN grid g USING (id_campaign)
      WHERE covered AND device_count IS NOT NULL)
GROUP BY id_campaign, stat_date, gx, gy"""
