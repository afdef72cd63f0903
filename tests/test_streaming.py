"""Test streaming jobs across micro-batches: late data, replays, restarts and side outputs."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from floorglow.sources.tables import SCHEMAS
from floorglow.streaming import feeds, live_maps, live_tables, sessions
from tests.support.compare import list_data_files
from tests.support.tables import (
    NOON,
    merge_tables,
    make_measurement,
    listing,
    model,
    make_site,
)

SECONDS_PER_DAY = 86400


@pytest.fixture
def batch(spark):
    return lambda *measurements: spark.createDataFrame(
        measurements, SCHEMAS["measurements"]
    ).coalesce(1)


@pytest.fixture
def deliver(spark, batch, tmp_path):
    """Return a function that appends a measurement file to the landing directory and runs a job until caught up."""

    def append_and_run(job, *measurements) -> None:
        if measurements:
            batch(*measurements).write.mode("append").parquet(str(tmp_path / "landing"))
        feeds.await_all(job(feeds.measurement_feed(spark, str(tmp_path / "landing"))))

    return append_and_run


def seconds(timestamp) -> int:
    return int((timestamp - NOON).total_seconds())


def test_late_row_merges_alerts_and_removes_superseded_ones(spark, deliver, out):
    alerts_rollup = live_tables.long_stay_alerts_rollup()
    job = partial(alerts_rollup.start, out=out)

    def read_alerts() -> list[tuple]:
        rows = alerts_rollup.read(spark, out).collect()
        return sorted(
            (seconds(row.first_seen), row.alert, seconds(row.alert_at)) for row in rows
        )

    deliver(
        job, *(make_measurement(at=at) for at in range(0, 20000, 1500) if at != 9000)
    )
    assert read_alerts() == [(0, "staff", 7500), (10500, "staff", 18000)]
    deliver(job, make_measurement(at=9000), make_measurement(at=0))
    assert read_alerts() == [(0, "fixed", 18000), (0, "staff", 7500)]


def test_visits_are_written_once_after_allowed_lateness_expires(spark, deliver, out):
    def start_job(stream_df):
        return sessions.start_visit_sessions(stream_df, out)

    def collect_spans(visits_df) -> list[tuple]:
        return sorted(
            (seconds(row.first_seen), seconds(row.last_seen), row.readings)
            for row in visits_df.collect()
        )

    deliver(
        start_job,
        make_measurement(at=0),
        make_measurement(at=3600),
        make_measurement(at=5400, delay=0),
    )
    assert collect_spans(sessions.read_visit_sessions(spark, out)) == [
        (0, 0, 1),
        (3600, 5400, 2),
    ]
    deliver(
        start_job,
        make_measurement(at=1800.5, delay=3600),
        make_measurement(at=2000, delay=3601),
        make_measurement(at=9000, delay=-1),
        make_measurement(at=20000),
    )
    assert collect_spans(spark.read.parquet(f"{out}/visits")) == [(0, 5400, 4)]
    assert collect_spans(sessions.read_visit_sessions(spark, out)) == [
        (0, 5400, 4),
        (20000, 20000, 1),
    ]
    assert sorted(
        seconds(row.date_time)
        for row in spark.read.parquet(f"{out}/set_aside").collect()
    ) == [2000, 9000]


def test_live_maps_track_latest_day_without_rewriting_unchanged_sites(
    spark, make_tables, batch, out
):
    tables = make_tables(
        **merge_tables(
            make_site(1) | dict(stored_models=[model(trend="1st")]), make_site(2)
        )
    )

    def read_map_statuses() -> list[tuple]:
        rows = live_maps.read_live_maps(spark, out).collect()
        return sorted((row.id_campaign, row.day.day, row.status) for row in rows)

    live_maps.update_live_maps(tables["measurements"], 0, tables, out)
    assert read_map_statuses() == [(1, 30, "made"), (2, 30, "made")]
    second_site_files = list_data_files(f"{out}/maps/id_campaign=2")
    new_measurements = [
        make_measurement("S1-0", at=2 * SECONDS_PER_DAY),
        make_measurement("S2-0", site=2),
        make_measurement("S2-0", site=2, start=datetime(2000, 1, 1)),
    ]
    for _ in range(2):
        live_maps.update_live_maps(batch(*new_measurements), 1, tables, out)
        assert read_map_statuses() == [(1, 1, "unsuited_model"), (2, 30, "made")]
    assert (
        spark.read.parquet(f"{out}/state/batch=1").groupBy().sum("readings").first()[0]
        == 1 + 32
    )
    assert list_data_files(f"{out}/maps/id_campaign=2") == second_site_files


def test_job_with_trigger_interval_keeps_running(
    spark, make_tables, batch, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    presence_rollup = live_tables.minute_presence_rollup(
        make_tables(sensors=[listing("S0"), listing("S1")])["sensors"]
    )
    (query,) = presence_rollup.start(
        feeds.measurement_feed(spark, str(landing_dir)),
        out,
        interval="100 milliseconds",
    )
    try:
        for sensor, expected_inside in [("S0", 0), ("S1", 1)]:
            batch(make_measurement(sensor)).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            (row,) = presence_rollup.read(spark, out).collect()
            assert (row.devices_heard, row.devices_inside) == (1, expected_inside)
    finally:
        query.stop()
