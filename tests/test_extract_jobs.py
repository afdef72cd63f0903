"""Test the output and rerun behaviour of the extract, statistics and visit-table jobs."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from floorglow.jobs import extracts, statistics
from floorglow.jobs.reach import read_rolling_reach, run_reach_summaries
from floorglow.jobs.scope import Period, SiteSelection
from floorglow.jobs.visit_table import run_visit_merge, visit_table
from floorglow.operators.readings import get_registered_sensors
from floorglow.sources.folders import Folder
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.odd_rows import MALFORMED_LINES
from tests.support.tables import (
    NOON,
    merge_tables,
    format_extract_line,
    make_measurement,
    listing,
    make_extract_line_rows,
    make_site,
)

SECONDS_PER_DAY = 86400


def read_csv_records(directory: str) -> list[list[str]]:
    lines = [
        line
        for path in list_data_files(directory)
        for line in path.read_text().splitlines()
    ]
    return sorted(csv.reader(lines))


def test_visit_extract_writes_eight_fields_and_includes_both_period_bounds(
    make_tables, out
):
    in_period = [
        make_measurement(at=0, vendor='A, "B"'),
        make_measurement(at=1801.25, vendor=None),
        make_measurement(at=3600),
    ]
    measurements = [
        make_measurement(at=-0.001),
        *in_period,
        make_measurement(at=3600.001),
    ]
    tables = make_tables(measurements=measurements, sensors=[listing("S0")])
    extracts.run_visit_extract(tables, out, "north", 1, NOON, NOON + timedelta(hours=1))
    assert read_csv_records(
        f"{out}/client=north/id_campaign=1/period=2025-09-29T120000_2025-09-29T130000"
    ) == [
        ["S0", "-60", "2025-09-29 12:00:00.0", "1", "D", 'A, "B"', "2025-9-29", "0"],
        ["S0", "-60", "2025-09-29 12:30:01.25", "1", "D", "", "2025-9-29", "1"],
        ["S0", "-60", "2025-09-29 13:00:00.0", "1", "D", "Maker", "2025-9-29", "1"],
    ]


def test_extract_rerun_overwrites_only_selected_partitions_even_with_empty_input(
    make_tables, out
):
    tables = make_tables(
        **merge_tables(make_site(1), make_site(2), make_site(3, "south & east"))
    )
    assert extracts.run_visit_extract(tables, out).count() == 3 * 64
    other_client_files = list_data_files(f"{out}/client=north")

    assert extracts.run_visit_extract(tables, out, "south & east").count() == 64
    assert len(read_csv_records(out)) == 3 * 64

    tables_without_measurements = replace(
        tables, overrides={"measurements": tables["measurements"].limit(0)}
    )
    assert (
        extracts.run_visit_extract(
            tables_without_measurements, out, "south & east"
        ).count()
        == 0
    )
    assert (
        len(read_csv_records(out))
        == extracts.read_visit_extract(
            tables.spark, out, SiteSelection(), Period()
        ).count()
        == 128
    )
    assert list_data_files(f"{out}/client=north") == other_client_files


@pytest.mark.parametrize("client", ["", "007", "é ~*{a,b}/%20"])
def test_empty_rerun_clears_output_with_unusual_client_names_and_paths(
    spark, make_tables, tmp_path, client
):
    out = str(tmp_path / "my files 100%")
    assert (
        extracts.run_visit_extract(
            make_tables(**make_site(1, client)), out, client
        ).count()
        == 64
    )
    assert (
        extracts.run_visit_extract(make_tables(), out, client).count()
        == spark.read.text(out).count()
        == 0
    )


def test_staff_filter_optionally_counts_gap_before_visit(make_tables, out):
    tables = make_tables(
        measurements=[make_measurement(at=offset) for offset in (0, 60, 9000, 9060)],
        sensors=[listing("S0")],
    )
    assert extracts.run_visit_extract(tables, out, shoppers_only=True).count() == 4
    assert (
        extracts.run_visit_extract(
            tables, out, shoppers_only=True, net_stays=False
        ).count()
        == 0
    )


def test_client_extract_excludes_period_end(make_tables, out):
    measurements = [
        make_measurement(at=0),
        make_measurement(at=10),
        make_measurement("S1"),
    ]
    tables = make_tables(
        measurements=measurements,
        sensors=[listing("S0", None), listing("S1", 2, "south")],
    )
    extract_df = extracts.run_client_extract(
        tables, out, "north", NOON, NOON + timedelta(seconds=10)
    )
    assert [(row.client, row.date_time) for row in extract_df.collect()] == [
        ("north", NOON)
    ]


def test_stats_export_writes_period_and_daily_fields_and_overwrites_on_rerun(
    make_tables, out
):
    for rssi in (-70, -50):
        tables = make_tables(
            measurements=[make_measurement(rssi=rssi), make_measurement(at=90)],
            sensors=[listing("S0")],
        )
        statistics.run_stats_export(
            tables, out, "north", datetime(2025, 9, 29), datetime(2025, 9, 30)
        )
    partition_path = "client=north/period=2025-09-29_2025-09-30"
    assert read_csv_records(f"{out}/period/{partition_path}") == [
        ["S0", "-55.0", "1", "1.5"]
    ]
    assert read_csv_records(f"{out}/daily/{partition_path}") == [
        ["S0", "2025-9-29", "-55.0", "1", "1.5"]
    ]


def test_sensors_without_positions_are_reported(spark, make_tables, out):
    site = make_site(1)
    tables = make_tables(**site | dict(sensor_positions=site["sensor_positions"][1:]))
    statistics.write_stats_files(tables["sensor_days"], f"{out}/files")
    assert statistics.run_locate_stats(tables, out, f"{out}/files").count() == 21
    (unmatched_sensor,) = spark.read.parquet(f"{out}/unplaced").collect()
    assert (unmatched_sensor.id_sensor, unmatched_sensor.rows_dropped) == ("S1-0", 3)


def test_extract_load_is_idempotent(spark, make_tables, out):
    tables = make_tables(extract_lines=make_extract_line_rows(7, list(MALFORMED_LINES)))
    for _ in range(2):
        extracts.run_extract_load(tables, out)
    quarantined = [
        (row.raw_line, row.reason)
        for row in spark.read.parquet(f"{out}/quarantine").collect()
    ]
    assert sorted(quarantined) == sorted(
        item for item in MALFORMED_LINES.items() if item[1] != "ok"
    )
    loaded = (
        spark.read.parquet(f"{out}/lines/id_campaign=7/day=2025-09-08")
        .orderBy("visit")
        .collect()
    )
    assert [(row.rssi, row.date_time, row.vendor) for row in loaded] == [
        (-60, datetime(2025, 9, 28, 2, 30, 0, 50_000), "null"),
        (0, datetime(2024, 2, 29, 23, 59, 59, 999_000), None),
    ]


def test_same_day_loads_keep_all_lines_and_rerun_overwrites_only_its_own_load(
    spark, make_tables, out
):
    def run_load(load_name: str, lines: list[str]) -> list[list[str]]:
        extracts.run_extract_load(
            make_tables(extract_lines=make_extract_line_rows(7, lines)), out, load_name
        )
        outputs = [
            spark.read.parquet(f"{out}/{subdir}").collect()
            for subdir in ("lines", "quarantine")
        ]
        return [sorted(row[-1] for row in rows) for rows in outputs]

    run_load("early", [format_extract_line(make_measurement()), "cut,off"])
    assert run_load("late", [format_extract_line(make_measurement(at=5))] * 2) == [
        ["early", "late", "late"],
        ["early"],
    ]
    assert run_load("early", []) == [["late", "late"], []]


def test_hourly_slices_align_to_period_start_and_write_their_rows(
    spark, make_tables, out
):
    tables = make_tables(
        measurements=[make_measurement(at=offset) for offset in (599, 600, 4199, 7800)],
        sensors=[listing("S0")] * 2,
    )
    slices_df = extracts.run_hourly_slices(
        tables, out, NOON + timedelta(minutes=10), NOON + timedelta(minutes=150)
    )
    assert [row.row_count for row in slices_df.orderBy("slice_start").collect()] == [
        2,
        0,
    ]
    assert spark.read.parquet(out).count() == 2


def test_percentile_trim_writes_retained_rows(spark, make_tables, out):
    tables = make_tables(
        measurements=[make_measurement(rssi=-rssi) for rssi in range(41)]
    )
    (summary,) = statistics.run_percentile_trim(tables, out).collect()
    assert (summary.lower_limit, summary.upper_limit, summary.rows_kept) == (
        -39,
        -1,
        39,
    )
    assert spark.read.parquet(out).count() == 39


def test_rolling_reach_is_computed_from_incremental_daily_summaries(
    spark, make_tables, out
):
    measurements = [
        make_measurement(device=f"device {i}", at=day * SECONDS_PER_DAY)
        for day in (0, 6, 7)
        for i in range(day, day + 10)
    ]
    tables = make_tables(measurements=measurements)
    run_reach_summaries(tables, out, last_day=NOON.date())
    first_day_files = list_data_files(out)
    run_reach_summaries(tables, out, first_day=NOON.date() + timedelta(days=1))
    assert first_day_files < list_data_files(out)
    assert not any(
        b"device " in row.devices for row in spark.read.parquet(out).collect()
    )
    reach = read_rolling_reach(spark, out).orderBy("day").collect()
    assert [(row.days_present, row.approx_reach) for row in reach] == [
        (1, 10),
        (2, 16),
        (2, 11),
    ]


@pytest.fixture
def late_loads(make_tables):
    """Build tables with two visits on day one, one on day two, and two late-arriving loads for day one.

    The first late load merges the two visits; the second adds an earlier visit.
    """
    on_time = [
        make_measurement(at=0),
        make_measurement(at=3000),
        make_measurement(at=SECONDS_PER_DAY),
    ]
    return make_tables(
        measurements=[
            *on_time,
            make_measurement(at=1500, delay=2 * SECONDS_PER_DAY),
            make_measurement(at=-5000, delay=3 * SECONDS_PER_DAY),
        ]
    )


def collect_visits(visits_df) -> list[tuple]:
    return sorted((row.day.day, row.visit, row.readings) for row in visits_df.collect())


def test_late_arriving_loads_rewrite_only_affected_days(spark, late_loads, out):
    next_day = date(2025, 9, 30)
    assert collect_visits(run_visit_merge(late_loads, out, last_load=next_day)) == [
        (29, 0, 1),
        (29, 1, 1),
        (30, 0, 1),
    ]
    table = visit_table(spark, out)
    next_day_files = table.read([next_day]).inputFiles()

    assert collect_visits(run_visit_merge(late_loads, out)) == [
        (29, 0, 1),
        (29, 1, 3),
        (30, 0, 1),
    ]
    assert table.read([next_day]).inputFiles() == next_day_files
    assert list(table.tags()) == [
        "2025-09-29",
        "2025-09-30",
        "2025-10-01",
        "2025-10-02",
    ]

    files_before = list_data_files(out)
    run_visit_merge(late_loads, out)
    assert list_data_files(out) == files_before


def test_rows_appended_to_already_merged_load_are_counted_once(
    make_tables, out, tmp_path
):
    initial_rows = [
        make_measurement(at=0),
        make_measurement(at=SECONDS_PER_DAY),
        make_measurement(at=3000, delay=SECONDS_PER_DAY),
    ]
    appended_rows = [
        make_measurement(at=SECONDS_PER_DAY),
        make_measurement(at=SECONDS_PER_DAY + 5),
        make_measurement(at=1500, delay=SECONDS_PER_DAY + 9000),
        make_measurement(at=2 * SECONDS_PER_DAY),
    ]
    full_tables = make_tables(measurements=initial_rows + appended_rows)
    run_visit_merge(make_tables(measurements=initial_rows), out)
    assert_same_rows(
        run_visit_merge(full_tables, out),
        run_visit_merge(full_tables, str(tmp_path / "at once")),
    )

    backdated_tables = make_tables(
        measurements=[*initial_rows, *appended_rows, make_measurement(at=1)]
    )
    assert collect_visits(
        run_visit_merge(backdated_tables, out, first_load=NOON.date())
    ) == [(1, 0, 1), (29, 0, 4), (30, 0, 3)]


def test_merge_resumes_after_interruption_before_commit(
    late_loads, out, tmp_path, monkeypatch
):
    original_publish_text = Folder.publish_text

    def interrupt_third_commit(folder: Folder, name: str, text: str) -> None:
        if int(Path(name).stem) == 3:
            raise KeyboardInterrupt
        original_publish_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_text", interrupt_third_commit)
        run_visit_merge(late_loads, out)
    assert_same_rows(
        run_visit_merge(late_loads, out),
        run_visit_merge(late_loads, str(tmp_path / "undisturbed")),
    )
