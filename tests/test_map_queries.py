"""Compare the map queries and their derived outputs with brute-force per-cell implementations."""

from __future__ import annotations

import math
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from floorglow.plans import maps, shared_sql, statistics_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.inputs import (
    archive_fields,
    archive_mean_fields,
    extract_period_fields,
    floor_cells,
    get_production_models,
)

MAP_KEYS = ["id_campaign", "stat_date", "metric"]
DAILY_MAP_KEYS = ["id_campaign", "day", "metric"]
PERIOD_MAP_KEYS = ["id_campaign", "metric"]


@pytest.fixture(scope="module")
def archive_maps(dataset):
    """Return the library's kriged cells grouped by map, as verified by ``test_kriging_surface``.

    Reusing this output means colour classes and ties are derived from identical floating-point values.
    """
    return [
        (dict(zip(MAP_KEYS, key)), cells)
        for key, cells in dataset.result(maps.kriging_surface).groupby(MAP_KEYS)
    ]


def assert_query_matches(dataset, query, expected: pd.DataFrame) -> None:
    actual = dataset.result(query)
    assert len(actual) > 0
    assert_same_rows(actual, expected[actual.columns], tolerance=1e-7)


def test_kriging_surface(dataset):
    expected = brute_force.predict_surfaces(
        archive_fields(dataset),
        dataset.table("stored_models"),
        floor_cells(dataset, 30),
    )
    assert_query_matches(dataset, maps.kriging_surface, expected)


def test_every_field_is_either_mapped_or_reported(dataset, archive_maps):
    unmappable = dataset.result(maps.unmappable_fields)
    actual_keys = [key for key, _ in archive_maps] + unmappable[MAP_KEYS].to_dict(
        "records"
    )
    assert_same_rows(actual_keys, [key for key, _ in archive_fields(dataset)])
    assert set(unmappable.reason) <= {"no_model", "no_outline", "unsuited_model"}


def test_daily_heat_maps(dataset):
    fields = brute_force.group_points_by_field(
        dataset.sql(statistics_sql.SENSOR_DAILY_STATS), "id_campaign", "day"
    )
    expected = brute_force.predict_surfaces(
        fields, get_production_models(dataset), floor_cells(dataset, 80)
    )
    actual = dataset.result(maps.daily_heat_maps)
    colour_classes = actual.pop("colour_class")
    assert_same_rows(actual, expected[actual.columns], tolerance=1e-7)
    assert (
        colour_classes
        == actual.groupby(DAILY_MAP_KEYS).prediction.transform(
            brute_force.colour_classes
        )
    ).all()


def test_every_daily_map_has_an_image(dataset):
    images = dataset.result(maps.heat_map_images)
    assert_same_rows(
        images[DAILY_MAP_KEYS],
        dataset.result(maps.daily_heat_maps)[DAILY_MAP_KEYS].drop_duplicates(),
    )
    assert set(zip(images.width, images.height)) == {(1000, 1000)}
    assert images.path.is_unique


def test_single_day_heat_map(dataset):
    last_day_by_site = (
        dataset.table("sensor_days").groupby("id_campaign").stat_date.max()
    )
    fields = [
        (key, points)
        for key, points in archive_fields(dataset)
        if key["stat_date"] == last_day_by_site[key["id_campaign"]]
    ]
    wave_models = dataset.table("stored_models").query(
        "cov_model == 'wave' and trend == 'cte'"
    )
    cells = brute_force.predict_surfaces(
        fields, wave_models, floor_cells(dataset, 80)
    ).merge(dataset.table("campaigns"))
    expected = cells.assign(
        x_metres=cells.x / cells.units_per_metre,
        y_metres=cells.y / cells.units_per_metre,
    )
    assert_query_matches(dataset, maps.single_day_heat_map, expected)


def test_stored_model_heat_map(dataset):
    stored_models = dataset.table("stored_models")
    expected = brute_force.predict_surfaces(
        extract_period_fields(dataset), stored_models, floor_cells(dataset, 30)
    )
    assert_query_matches(dataset, maps.stored_model_heat_map, expected)


def test_nightly_heat_map_run(dataset):
    stats = dataset.sql(f"""
        WITH {shared_sql.registered("id_campaign")},
        strong AS (SELECT * FROM registered WHERE mac_address IS NOT NULL AND rssi >= -75),
        {shared_sql.presence("strong", "id_campaign, day")},
        inside AS (SELECT strong.* FROM strong JOIN presence USING (id_campaign, day, mac_address) WHERE passes),
        {shared_sql.numbered("inside", "id_campaign, mac_address")},
        pings AS (
            SELECT *, epoch(max(date_time) OVER same_visit - min(date_time) OVER same_visit) / 60 AS span,
                   rssi >= median(rssi) OVER (PARTITION BY id_campaign, day) AS near
            FROM (SELECT id_campaign, id_sensor, mac_address, date_time, day, visit, avg(rssi) AS rssi
                  FROM numbered GROUP BY ALL)
            WINDOW same_visit AS (PARTITION BY id_campaign, mac_address, day, visit))
        SELECT id_campaign, day, id_sensor, x, y, avg(rssi) AS mean_rssi, avg(span) FILTER (near) AS mean_minutes
        FROM pings JOIN sensor_positions USING (id_campaign, id_sensor) GROUP BY ALL""")
    fields = brute_force.group_points_by_field(stats, "id_campaign", "day")
    cells = brute_force.predict_surfaces(
        fields, get_production_models(dataset), floor_cells(dataset, 80)
    )
    expected = cells.groupby([*DAILY_MAP_KEYS, "points"]).prediction.agg(
        cells="size", min_prediction="min", mean_prediction="mean", max_prediction="max"
    )
    assert_query_matches(dataset, maps.nightly_heat_map_run, expected.reset_index())


def test_every_nightly_map_is_published_as_client_image(dataset):
    legend_counts = dataset.sql(
        "SELECT id_campaign, count(DISTINCT area) AS legend_entries FROM areas GROUP BY ALL"
    )
    expected = dataset.result(maps.nightly_heat_map_run).merge(
        dataset.table("campaigns"), how="left"
    )
    expected = expected.merge(legend_counts, how="left").fillna({"legend_entries": 0})
    file_name_formats = {"signal": "%Y-%m-%d.png", "time": "%Y_%m_%d.png"}
    expected["file_name"] = [
        day.strftime(file_name_formats[metric])
        for day, metric in zip(expected.day, expected.metric)
    ]
    actual = dataset.result(maps.nightly_picture_publishing)
    assert (
        actual.pop("hot_left").between(0, 999).all()
        and actual.pop("hot_top").between(0, 999).all()
    )
    assert_same_rows(
        actual.fillna({"client": ""}), expected[actual.columns].fillna({"client": ""})
    )


def test_all_models_kriging(dataset):
    stored_models = dataset.table("stored_models")
    cells = brute_force.predict_surfaces(
        archive_mean_fields(dataset),
        stored_models,
        floor_cells(dataset, 30),
        every_model=True,
    )
    cells["consensus"] = cells.groupby(
        [*PERIOD_MAP_KEYS, "gx", "gy"]
    ).prediction.transform("mean")
    assert_query_matches(dataset, maps.all_models_kriging, cells)


def test_sensor_gap_fill(dataset):
    positions = dataset.table("sensor_positions")
    production_models = get_production_models(dataset)
    expected = []
    for key, points in archive_fields(dataset):
        model = brute_force.get_latest_model(production_models, key)
        missing_sensors = positions[
            (positions.id_campaign == key["id_campaign"])
            & ~positions.id_sensor.isin(points.id_sensor)
        ]
        expected.append(points.assign(source="observed"))
        if len(missing_sensors) and brute_force.is_solvable(
            model, brute_force.places(points)
        ):
            estimates, _ = brute_force.krige(
                model, points, brute_force.places(missing_sensors)
            )
            expected.append(
                missing_sensors[["id_sensor"]].assign(
                    **key, value=estimates, source="kriged"
                )
            )
        elif len(missing_sensors):
            expected.append(
                missing_sensors[["id_sensor"]].assign(
                    **key, value=np.nan, source="missing"
                )
            )
    assert_query_matches(dataset, maps.sensor_gap_fill, pd.concat(expected))


def test_next_sensor_placement(dataset):
    cells = floor_cells(dataset, 30)
    production_models = get_production_models(dataset)
    expected = []
    for site, positions in dataset.table("sensor_positions").groupby("id_campaign"):
        model = brute_force.get_latest_model(
            production_models, dict(id_campaign=site, metric="signal")
        )
        sensor_coords = brute_force.places(positions)
        candidates = cells[cells.id_campaign == site]
        for pick in (
            (1, 2, 3)
            if brute_force.is_solvable(model, sensor_coords) and len(candidates)
            else ()
        ):
            _, variance = brute_force.kriging_weights(
                model, sensor_coords, brute_force.places(candidates)
            )
            candidates = candidates.assign(pick=pick, variance=variance)
            best_cell = candidates[
                candidates.variance >= candidates.variance.max() * (1 - 1e-7)
            ].head(1)
            expected.append(best_cell)
            sensor_coords = np.vstack([sensor_coords, brute_force.places(best_cell)])
            candidates = candidates.drop(best_cell.index)
    assert_query_matches(dataset, maps.next_sensor_placement, pd.concat(expected))


@pytest.mark.parametrize(
    "query, stops",
    [
        (
            maps.heat_map_raster,
            [(0, 255, 255), (0, 255, 0), (255, 255, 0), (255, 165, 0), (255, 0, 0)],
        ),
        (maps.traffic_light_raster, [(0, 255, 0), (255, 255, 0), (255, 0, 0)]),
    ],
)
def test_rasters(dataset, archive_maps, query, stops):
    palette = []
    for colour_class in range(100):
        position = Fraction(colour_class, 99) * (len(stops) - 1)
        channels = zip(stops[math.floor(position)], stops[math.ceil(position)])
        palette.append(
            "#"
            + "".join(
                f"{math.floor(low + (high - low) * (position % 1)):02X}"
                for low, high in channels
            )
        )
    expected = []
    for key, cells in archive_maps:
        raster = np.full((30, 30), "", dtype=object)
        raster[cells.gy, cells.gx] = np.array(palette)[
            brute_force.colour_classes(cells.prediction)
        ]
        expected += [
            key | dict(gy=gy, colours="|".join(row)) for gy, row in enumerate(raster)
        ]
    actual = dataset.result(query)
    assert_same_rows(actual.assign(colours=actual.colours.map("|".join)), expected)


def test_map_legend_ticks(dataset, archive_maps):
    expected = pd.DataFrame(
        key
        | dict(
            tick=tick,
            exact=value,
            y_low=cells.y.min() - 2.5,
            y_high=cells.y.max() + 2.5,
        )
        for key, cells in archive_maps
        for tick, value in enumerate(
            np.linspace(cells.prediction.min(), cells.prediction.max(), 5)
        )
    )
    actual = dataset.result(maps.map_legend_ticks)
    assert_same_rows(actual.drop(columns="tick_value"), expected.drop(columns="exact"))
    joined = actual.merge(expected, on=[*MAP_KEYS, "tick"])
    assert (abs(joined.tick_value - joined.exact) <= 0.005 + 1e-9).all()
    assert (joined.tick_value == joined.tick_value.round(2)).all()


def test_area_heat_ranking(dataset):
    area_cells = dataset.sql(f"""
        WITH cells AS (WITH {shared_sql.grid(30)} SELECT * FROM grid), {shared_sql.edges("areas", "id_campaign, area")}
        SELECT id_campaign, area, gx, gy FROM cells JOIN edges USING (id_campaign)
        GROUP BY id_campaign, area, gx, gy HAVING {shared_sql.RING_COVERS}""")
    predictions_by_area = (
        dataset.result(maps.kriging_surface)
        .merge(area_cells)
        .groupby([*MAP_KEYS, "area"])
        .prediction
    )
    expected = predictions_by_area.agg(
        cells="size", mean_prediction="mean", max_prediction="max"
    ).reset_index()
    expected["heat_rank"] = expected.groupby(MAP_KEYS).mean_prediction.transform(
        lambda means: [1 + sum(means - mean > 1e-6) for mean in means]
    )
    assert_query_matches(dataset, maps.area_heat_ranking, expected)


def test_heat_map_weekly_change(dataset):
    cells = dataset.result(maps.kriging_surface)
    previous_cells = cells.rename(
        columns={"prediction": "previous_prediction", "variance": "previous_variance"}
    )
    expected = cells.merge(
        previous_cells.assign(stat_date=previous_cells.stat_date + timedelta(days=7))
    )
    delta = expected.prediction - expected.previous_prediction
    expected["delta"] = delta.where(abs(delta) >= 1e-6, 0)
    expected["notable"] = (
        abs(expected.delta)
        > 1.96 * (expected.variance + expected.previous_variance) ** 0.5
    )
    assert_query_matches(dataset, maps.heat_map_weekly_change, expected)


def test_hot_zones(dataset, archive_maps):
    expected = []
    for key, cells in archive_maps:
        low = cells.prediction.min()
        high = cells.prediction.max()
        hot_cells = cells[
            (cells.prediction >= low + 0.8 * (high - low)) & (high - low >= 1e-6)
        ]
        unvisited = {(cell.gx, cell.gy): cell for cell in hot_cells.itertuples()}
        while unvisited:
            zone = [unvisited.popitem()[1]]
            for cell in zone:
                neighbours = [
                    (cell.gx + 1, cell.gy),
                    (cell.gx - 1, cell.gy),
                    (cell.gx, cell.gy + 1),
                    (cell.gx, cell.gy - 1),
                ]
                zone += [
                    unvisited.pop(neighbour)
                    for neighbour in neighbours
                    if neighbour in unvisited
                ]
            zone_cells = pd.DataFrame(zone)
            zone_stats = dict(
                cells=len(zone_cells),
                x=zone_cells.x.mean(),
                y=zone_cells.y.mean(),
                peak=zone_cells.prediction.max(),
            )
            expected.append(
                key
                | zone_stats
                | dict(zone_id=(30 * zone_cells.gy + zone_cells.gx).min())
            )
    assert_query_matches(dataset, maps.hot_zones, pd.DataFrame(expected))


def test_predictive_draws(dataset):
    actual = dataset.result(maps.predictive_draws)
    cells = dataset.result(maps.stored_model_heat_map)
    deterministic_cols = [*PERIOD_MAP_KEYS, "gx", "gy", "prediction", "sd", "draws"]
    assert_same_rows(
        actual[deterministic_cols],
        cells.assign(sd=cells.variance**0.5, draws=500)[deterministic_cols],
        tolerance=1e-6,
    )
    for column, expected, tolerance_in_sd in [
        ("draw_mean", actual.prediction, 0.3),
        ("draw_sd", actual.sd, 0.25),
        ("q05", actual.prediction - 1.645 * actual.sd, 0.7),
        ("q95", actual.prediction + 1.645 * actual.sd, 0.7),
    ]:
        assert (
            abs(actual[column] - expected) <= tolerance_in_sd * actual.sd + 1e-6
        ).all()
    standardised_means = ((actual.draw_mean - actual.prediction) / actual.sd)[
        actual.sd > 0.01
    ]
    assert standardised_means.round(10).nunique() > 0.999 * len(standardised_means)
    assert standardised_means.std() == pytest.approx(500**-0.5, rel=0.05)


def test_joint_surface_draws(dataset):
    draws_by_map = dict(
        list(dataset.result(maps.joint_surface_draws).groupby(PERIOD_MAP_KEYS))
    )
    cells_by_map = dict(
        list(
            dataset.result(maps.stored_model_heat_map)
            .merge(floor_cells(dataset, 30))
            .groupby(PERIOD_MAP_KEYS)
        )
    )
    assert draws_by_map.keys() == cells_by_map.keys()
    stored_models = dataset.table("stored_models")
    for key, points in extract_period_fields(dataset):
        if (cells := cells_by_map.get(tuple(key.values()))) is None:
            continue
        draws = draws_by_map[tuple(key.values())]
        model = brute_force.get_latest_model(stored_models, key)
        sensor_coords = brute_force.places(points)
        target_coords = brute_force.places(cells)
        weights, _ = brute_force.kriging_weights(model, sensor_coords, target_coords)
        mean_error_weights = np.concatenate(
            [weights.mean(axis=1), np.full(len(cells), -1 / len(cells))]
        )
        expected_sd = math.sqrt(
            mean_error_weights
            @ brute_force.covariance(model, np.vstack([sensor_coords, target_coords]))
            @ mean_error_weights
        )
        assert sorted(draws.draw) == list(range(1, 501))
        assert set(draws.cells) == {len(cells)}
        assert draws.floor_mean.between(draws.floor_min, draws.floor_max).all()
        assert draws.floor_mean.mean() == pytest.approx(
            cells.prediction.mean(), abs=0.3 * expected_sd + 1e-6
        )
        assert draws.floor_mean.std() == pytest.approx(
            expected_sd, abs=0.25 * expected_sd + 1e-6
        )
