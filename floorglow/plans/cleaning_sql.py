"""DuckDB SQL equivalents of the queries in :mod:`floorglow.plans.cleaning`."""

from floorglow.plans.shared_sql import POINTS, SIGHTINGS, exclusion_ctes

VENDOR_BLACKLIST_FILTER = """
SELECT id_sensor, date_time, id_campaign, vendor, mac_address, rssi FROM measurements m
WHERE NOT EXISTS (SELECT 1 FROM campaigns c JOIN vendor_blacklist b USING (client)
                  WHERE c.id_campaign = m.id_campaign AND b.vendor = m.vendor)"""

VENDOR_BLACKLIST_REVIEW = f"""
WITH {SIGHTINGS}, {exclusion_ctes("sightings")},
makers AS (
    SELECT id_campaign, mac_address, first(vendor ORDER BY mentions DESC, vendor) AS vendor
    FROM (SELECT id_campaign, mac_address, vendor, count(*) AS mentions
          FROM measurements WHERE vendor <> '' GROUP BY ALL)
    GROUP BY ALL)
SELECT *, fixed_devices / devices AS fixed_share,
       EXISTS (SELECT 1 FROM vendor_blacklist b WHERE b.client = found.client AND b.vendor = found.vendor) AS listed
FROM (SELECT client, vendor, count(*) AS devices, count(*) FILTER (is_fixed) AS fixed_devices
      FROM exclusions JOIN makers USING (id_campaign, mac_address) JOIN campaigns USING (id_campaign)
      GROUP BY ALL) found"""

RSSI_IQR_TRIM = """
SELECT id_campaign, id_sensor, mac_address, date_time, rssi,
       q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit
FROM measurements
JOIN (SELECT id_campaign, quantile_cont(rssi, 0.25) AS q1, quantile_cont(rssi, 0.75) AS q3
      FROM measurements GROUP BY ALL) USING (id_campaign)
WHERE rssi BETWEEN lower_limit AND upper_limit"""

# The limits are multiples of 0.025, so rounding them only removes floating-point error.
RSSI_PERCENTILE_TRIM = """
SELECT id_campaign, id_sensor, lower_limit, upper_limit, count(*) FILTER (rssi < lower_limit) AS rows_below,
       count(*) FILTER (rssi BETWEEN lower_limit AND upper_limit) AS rows_kept,
       count(*) FILTER (rssi > upper_limit) AS rows_above,
       avg(rssi) FILTER (rssi BETWEEN lower_limit AND upper_limit) AS trimmed_mean
FROM measurements
JOIN (SELECT id_campaign, round(quantile_cont(rssi, 0.025), 3) AS lower_limit,
             round(quantile_cont(rssi, 0.975), 3) AS upper_limit
      FROM measurements GROUP BY ALL) USING (id_campaign)
WHERE rssi IS NOT NULL GROUP BY ALL"""

FIELD_OUTLIER_TRIM = f"""
WITH {POINTS},
flagged AS (
    SELECT id_campaign, stat_date, metric, id_sensor, value,
           value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM points
    JOIN (SELECT id_campaign, stat_date, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM points GROUP BY ALL) USING (id_campaign, stat_date, metric))
SELECT *, NOT (is_outlier AND 5 * count(*) FILTER (is_outlier) OVER field < count(*) OVER field) AS kept
FROM flagged WINDOW field AS (PARTITION BY id_campaign, stat_date, metric)"""
