"""The inputs of the brute-force calculations, prepared without the library."""

from __future__ import annotations

from functools import cache

import pandas as pd

from floorglow.plans import shared_sql, statistics_sql
from tests.support import brute_force
from tests.support.dataset import Dataset


@cache
def archive_fields(dataset: Dataset) -> list:
    return brute_force.group_points_by_field(
        dataset.sql(statistics_sql.STATS_FILES_LOCATE), "id_campaign", "stat_date"
    )


@cache
def archive_mean_fields(dataset: Dataset) -> list:
    means = f"""SELECT id_campaign, id_sensor, x, y, avg(mean_rssi) AS mean_rssi, avg(mean_minutes) AS mean_minutes
                FROM ({statistics_sql.STATS_FILES_LOCATE}) GROUP BY ALL"""
    return brute_force.group_points_by_field(dataset.sql(means), "id_campaign")


@cache
def extract_period_fields(dataset: Dataset) -> list:
    return brute_force.group_points_by_field(
        dataset.sql(statistics_sql.SENSOR_PERIOD_STATS), "id_campaign"
    )


@cache
def floor_cells(dataset: Dataset, size: int) -> pd.DataFrame:
    return dataset.sql(
        f"WITH {shared_sql.grid(size)} SELECT * EXCLUDE covered FROM grid WHERE covered ORDER BY gx, gy"
    )


def get_production_models(dataset: Dataset) -> pd.DataFrame:
    return dataset.table("stored_models").query("in_production")
