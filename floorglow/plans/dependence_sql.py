"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.dependence` that need no matrix algebra."""

from floorglow.plans.shared_sql import POINTS

EMPIRICAL_VARIOGRAM = f"""
WITH {POINTS},
lags AS (
    SELECT id_campaign, stat_date, metric, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS h,
           (a.value - b.value) ** 2 / 2 AS half_square
    FROM points a JOIN points b USING (id_campaign, stat_date, metric) WHERE a.id_sensor < b.id_sensor AND h > 0),
binned AS (
    SELECT *, max(h) OVER (PARTITION BY id_campaign, stat_date, metric) AS hmax,
           greatest(1, ceil(13 * h / hmax - 1e-9))::INTEGER AS bin
    FROM lags)
SELECT id_campaign, stat_date, metric, bin, (bin - 0.5) * hmax / 13 AS distance, count(*) AS pairs,
       avg(half_square) AS semivariance
FROM binned GROUP BY ALL"""
