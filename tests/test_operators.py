"""Test individual operators on random and edge-case inputs against plain Python reference results."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from floorglow.operators import graphs, joins, sketches
from floorglow.operators.draws import simulate_cells, simulate_surfaces
from floorglow.operators.exclusions import flag_excluded_devices
from floorglow.operators.fields import ARCHIVE_FIELD_KEYS, build_archive_fields
from floorglow.operators.floors import build_floor_grids
from floorglow.operators.interpolation import krige_surfaces
from floorglow.operators.models import get_latest_models
from floorglow.operators.quantiles import compute_exact_quantiles, value_counts
from floorglow.operators.readings import sightings
from floorglow.operators.sensor_network import find_sensor_links
from floorglow.operators.surfaces import cells, find_hot_zones
from floorglow.operators.visits import merge_into_visits
from floorglow.plans.audience import visit_routes
from tests.support.compare import assert_same_rows
from tests.support.tables import make_measurement, ring, make_site


def test_interval_merge_matches_sequential_scan(spark):
    rng = random.Random(1)
    starts = [
        (device, rng.randrange(0, 300, 5))
        for device in range(200)
        for _ in range(rng.randint(1, 15))
    ]
    intervals = [
        (device, 0, start, start + rng.choice([0, 0, 4, 5, 60]))
        for device, start in starts
    ]
    expected = []
    for device, _, start, end in sorted(intervals):
        same_device = bool(expected) and expected[-1]["device"] == device
        if same_device and start - expected[-1]["last_second"] <= 10:
            expected[-1]["last_second"] = max(end, expected[-1]["last_second"])
        else:
            visit = expected[-1]["visit"] + 1 if same_device else 0
            expected.append(
                dict(
                    device=device,
                    day=0,
                    visit=visit,
                    first_second=start,
                    last_second=end,
                )
            )
    intervals_df = spark.createDataFrame(
        intervals, "device int, day int, first_second long, last_second long"
    )
    assert_same_rows(merge_into_visits(intervals_df, ["device"], max_gap=10), expected)


def test_quantiles_from_value_counts_match_numpy(spark):
    rng = random.Random(2)
    groups = {size: [rng.randint(-9, 9) for _ in range(size)] for size in range(1, 90)}
    quantiles = {f"q{i}": Fraction(i, 40) for i in (0, 1, 10, 20, 39, 40)}
    rows_with_nulls = [(key, value) for key in groups for value in [*groups[key], None]]
    df = spark.createDataFrame(rows_with_nulls, "key int, value int")
    expected = [
        dict(key=key)
        | {name: np.quantile(values, float(q)) for name, q in quantiles.items()}
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(
            value_counts(df, ["key"], "value"), ["key"], "value", quantiles
        ),
        expected,
    )


def test_employee_flag_supports_per_device_day_counts(make_tables):
    measurements = [make_measurement(at=at) for at in range(0, 7300, 100)] + [
        make_measurement(device="E", at=day * 86400) for day in range(4)
    ]
    sightings_df = sightings(make_tables(measurements=measurements)["measurements"])
    for days_per_device, expected_employees in [(False, ["D"]), (True, [])]:
        employees_df = flag_excluded_devices(sightings_df, days_per_device).filter(
            "is_employee"
        )
        assert [row.mac_address for row in employees_df.collect()] == expected_employees


@pytest.mark.parametrize("weight", [None, "rows"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, how, weight):
    df = no_broadcast.range(300).selectExpr(
        "nullif(id % 7, 6) AS key", "id div 2 AS value"
    )
    lookup_df = no_broadcast.range(8).selectExpr(
        "nullif(id div 2, 3) AS key", "id AS rows", "array(struct('x')) AS more"
    )
    salted_df = joins.LookupTable(lookup_df, weight).join_to(df, ["key"], how)
    assert Counter(map(str, salted_df.collect())) == Counter(
        map(str, df.join(lookup_df, "key", how).collect())
    )


def test_lookup_above_broadcast_threshold_spreads_identical_skewed_rows_across_partitions(
    no_broadcast,
):
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    no_broadcast.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = no_broadcast.range(4000, numPartitions=40).selectExpr(
        "id div 4000 AS key"
    )

    def count_partitions(text_length: int) -> int:
        lookup_df = no_broadcast.range(1).selectExpr(
            "id AS key", "4000 AS rows", f"repeat('x', {text_length}) AS text"
        )
        return (
            joins.LookupTable(lookup_df, "rows")
            .join_to(skewed_df, ["key"])
            .select(spark_partition_id())
            .distinct()
            .count()
        )

    assert count_partitions(100) == 40
    assert 1 < count_partitions(2_000) <= 4


def test_salting_ignores_floating_point_columns(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    lookup = joins.LookupTable(
        no_broadcast.range(1).selectExpr("id AS key", "200 AS rows"), "rows"
    )

    def get_partition_assignments(rounding_error: float) -> list:
        df = no_broadcast.range(200).selectExpr(
            "id", "id div 200 AS key", f"id + {rounding_error}D AS total"
        )
        return sorted(
            lookup.join_to(df, ["key"]).select("id", spark_partition_id()).collect()
        )

    assert get_partition_assignments(0.0) == get_partition_assignments(1e-12)


def test_tiled_pair_generation_emits_each_pair_once(spark):
    groups_df = spark.createDataFrame(
        [(size, n) for size in range(11) for n in range(size)], "size int, member int"
    )
    expected = [
        dict(size=size, a=a, b=b)
        for size in range(11)
        for a, b in itertools.combinations(range(size), 2)
    ]
    assert_same_rows(
        graphs.generate_member_pairs(groups_df, ["size"], tile=3), expected
    )


def test_connected_components_on_long_chain_star_and_clique(spark):
    nodes = random.Random(3).sample(range(1000), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    clique = nodes[250:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
    ]
    edges += itertools.combinations(clique, 2)
    edges_df = spark.createDataFrame([sorted(edge) for edge in edges], "a int, b int")
    expected = [
        dict(node=node, component=min(group))
        for group in (chain, star, clique)
        for node in group
    ]
    assert_same_rows(graphs.connected_components(edges_df), expected)


def test_sensor_links_are_exact_with_high_fanout_events(spark):
    rng = random.Random(4)
    events = {
        (minute, f"D{rng.randrange(25)}"): rng.sample(
            range(24), rng.choice([1, 2, 3, 4, 9])
        )
        for minute in range(60)
    }
    devices_by_pair = defaultdict(set)
    for (_, device), sensors in events.items():
        for pair in itertools.combinations(sorted(sensors), 2):
            devices_by_pair[pair].add(device)
    rows = [
        (*event, subset)
        for event, sensors in events.items()
        for subset in (sensors[:2], sensors[1:])
    ]
    detections_df = spark.createDataFrame(
        rows, "minute long, mac_address string, sensors array<int>"
    )
    links_df = find_sensor_links(detections_df, widest_plain_event=5)
    assert_same_rows(
        links_df,
        [
            dict(a=a, b=b)
            for (a, b), devices in devices_by_pair.items()
            if len(devices) >= 3
        ],
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    address_expr = """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 90 = 1 THEN 'busy' WHEN id % 300 = 2 THEN 'mild'
                      ELSE string(id) END"""
    heavy_hitters = sketches.find_heavy_hitters(
        spark.range(90_000).selectExpr(f"{address_expr} AS mac_address"), share=0.01
    ).collect()
    assert {row.total_rows for row in heavy_hitters} == {90_000}
    estimates = {row.mac_address: row.approx_rows for row in heavy_hitters}
    assert estimates == pytest.approx({"flood": 30_000, "busy": 1000}, abs=225)


def test_large_reach_estimates_are_accurate_and_ignore_row_order_and_duplicates(spark):
    def estimate_reach(df) -> list[int]:
        day_expr = "date_from_unix_date(int(id % 2)) AS day"
        readings_df = df.selectExpr(
            "1 AS id_campaign", day_expr, "string(id) AS mac_address"
        )
        return [
            row.approx_reach
            for row in sketches.estimate_rolling_reach(
                sketches.build_daily_device_sketches(readings_df)
            ).collect()
        ]

    baseline = estimate_reach(spark.range(100_000, numPartitions=1))
    assert baseline == pytest.approx([50_000, 100_000], rel=0.04)
    assert (
        estimate_reach(
            spark.range(99_999, -1, -1, numPartitions=7).union(spark.range(500))
        )
        == baseline
    )


def test_grid_mask_is_invariant_to_ring_orientation_start_and_closure(make_tables):
    l_shape = [(0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4)]
    variants = [
        l_shape,
        l_shape[::-1],
        l_shape[2:] + l_shape[:2],
        l_shape + l_shape[:1],
    ]
    tables = make_tables(
        outlines=[
            row
            for site, vertices in enumerate(variants)
            for row in ring(site, vertices)
        ]
    )
    masks = [
        "".join(".#"[is_covered] for is_covered in row.grid.covered)
        for row in build_floor_grids(tables["outlines"], 5).collect()
    ]
    assert masks == ["#####" * 3 + "###.." * 2] * 4


def test_hot_zones_connect_spiral_but_not_diagonal_cells(spark):
    mask = ["#####.", "....#.", "###.#.", "#...#.", "#####.", ".....#"]
    axis, prediction = [float(i) for i in range(6)], [
        float(cell == "#") for cell in "".join(mask)
    ]
    schema = "site int, status string, xs array<double>, ys array<double>, prediction array<double>"
    zones = find_hot_zones(
        spark.createDataFrame([(1, "made", axis, axis, prediction)], schema), ["site"]
    ).collect()
    assert [(zone.zone_id, zone.cells) for zone in zones] == [(0, 17), (35, 1)]


def test_simulations_are_independent_of_row_order_and_other_maps(make_tables):
    def run_simulations(site: dict, seed: int = 9) -> tuple[list, list]:
        tables = make_tables(**site)
        fields_df = build_archive_fields(
            tables["sensor_days"], tables["sensor_positions"]
        )
        inputs = (
            fields_df,
            get_latest_models(tables["stored_models"]),
            build_floor_grids(tables["outlines"], 4),
            ARCHIVE_FIELD_KEYS,
        )
        cells_df = cells(
            simulate_cells(krige_surfaces(*inputs), ARCHIVE_FIELD_KEYS, seed=seed),
            ARCHIVE_FIELD_KEYS,
            "q05",
        )
        result_dfs = cells_df, simulate_surfaces(*inputs, draws=3, seed=seed)
        return tuple(
            sorted(df.filter("stat_date = '2025-08-25'").collect()) for df in result_dfs
        )

    site = make_site(1)
    baseline = run_simulations(site)
    assert (
        run_simulations(site | dict(sensor_days=site["sensor_days"][:7:-1])) == baseline
    )
    assert all(
        original != reseeded
        for original, reseeded in zip(baseline, run_simulations(site, seed=10))
    )


def test_routes_are_ordered_by_first_arrival_and_tied_areas_are_unordered(
    spark, make_tables
):
    x_by_area = {"a": 0, "b": 2, "c": 4, "d": 4}
    areas = [
        row
        for name, x in x_by_area.items()
        for row in ring(1, [(x, 0), (x + 1, 0), (x + 1, 1), (x, 1)], area=name)
    ]
    positions = [
        dict(id_campaign=1, id_sensor=name, x=x_by_area[name] + 0.5, y=0.5)
        for name in "abc"
    ]
    paths = ["abac"] * 5 + ["ac", "ca"]
    measurements = [
        make_measurement(sensor, f"D{n}", 15 * step)
        for n, path in enumerate(paths)
        for step, sensor in enumerate(path)
    ]
    measurements += [
        make_measurement("b", "D5", 0, rssi=-70),
        make_measurement("c", "D5", 40),
        make_measurement("b", "D6", 40),
    ]
    routes_df = visit_routes(
        spark,
        make_tables(
            measurements=measurements, sensor_positions=positions, areas=areas
        ).root,
    )
    expected = {
        "1>2": 6,
        "1>3": 6,
        "1>4": 6,
        "2>3": 5,
        "2>4": 5,
        "1>2>3": 5,
        "1>2>4": 5,
    }
    actual = {row.route: (row.visits, row.share) for row in routes_df.collect()}
    assert actual == {route: (visits, visits / 7) for route, visits in expected.items()}
