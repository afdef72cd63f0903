"""DuckDB reference SQL for the queries in :mod:`floorglow.plans.models` that do not require linear algebra."""

MODEL_AS_OF_DAY = """
SELECT d.id_campaign, stat_date, d.metric, fit_date, trend, cov_model, (stat_date - fit_date)::INTEGER AS age_days
FROM (SELECT DISTINCT id_campaign, stat_date, unnest(['signal', 'time']) AS metric FROM sensor_days) d
ASOF LEFT JOIN stored_models m ON d.id_campaign = m.id_campaign AND d.metric = m.metric AND stat_date >= fit_date"""
