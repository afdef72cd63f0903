"""Test the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import to_date

from floorglow.jobs.extracts import run_visit_extract
from floorglow.jobs.scope import Period
from floorglow.jobs.statistics import (
    run_percentile_trim,
    run_screened_stats,
    run_stats_export,
)
from floorglow.operators.readings import readings
from floorglow.plans import (
    audience,
    audits,
    cleaning,
    dependence,
    devices,
    floors,
    maps,
)
from floorglow.sources.tables import Tables
from tests.support.tables import make_measurement, make_site

RELATIONAL_QUERIES = [
    devices.device_presence,
    devices.visit_summary,
    devices.device_exclusions,
    devices.visit_gap_sweep,
    cleaning.rssi_iqr_trim,
    floors.floor_grid,
    audience.hourly_occupancy,
    audience.area_dwell,
    audits.sensor_outages,
    dependence.empirical_variogram,
    maps.device_count_map,
]


@pytest.fixture
def plan(spark, make_tables, capsys):
    session = spark.newSession()
    data_dir = make_tables(**make_site(1)).root

    def explain(query) -> str:
        query(session, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", RELATIONAL_QUERIES, ids=lambda query: query.__name__)
def test_relational_queries_avoid_cross_joins_single_partitions_and_python_udfs(
    plan, query
):
    plan_text = plan(query)
    assert "ReadSchema" in plan_text
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow|Pandas", plan_text
    )


def test_visit_summary_pushes_down_filter_prunes_columns_and_shuffles_once_per_grain(
    plan,
):
    plan_text = plan(devices.visit_summary)
    assert "GreaterThanOrEqual(rssi,-75)" in plan_text
    assert not re.search("ReadSchema: .*(vendor|loaded_at)", plan_text)
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2


@pytest.mark.parametrize("query", [dependence.variogram_envelope, maps.kriging_surface])
def test_python_udf_input_partitions_are_never_coalesced(plan, query):
    shuffles = re.findall(r"Arguments: hashpartitioning.*", plan(query))
    assert "REPARTITION_BY_NUM" in shuffles[-1]


def test_period_filter_prunes_day_partitions(spark, make_tables, out):
    measurements_df = make_tables(
        measurements=[make_measurement(), make_measurement(at=5 * 86400)]
    )["measurements"]
    with_day_df = measurements_df.withColumn("day", to_date("date_time"))
    with_day_df.write.partitionBy("day").parquet(f"{out}/measurements.parquet")
    # Add a deliberately corrupt file so the read fails unless its partition is pruned.
    Path(out, "measurements.parquet/day=2025-10-04/damaged.parquet").write_text(
        "not Parquet"
    )
    single_day_df = Period.of_days(date(2025, 9, 29), date(2025, 9, 29)).measurements(
        Tables(spark, out)
    )
    assert [row.asDict() for row in single_day_df.collect()] == [make_measurement()]
    assert (
        Period.of_days(None, date(2025, 9, 30)).measurements(Tables(spark, out)).count()
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        run_visit_extract,
        run_percentile_trim,
        lambda tables, out: run_stats_export(tables, out).daily,
        lambda tables, out: run_screened_stats(tables, out, date(2025, 10, 1)).daily,
    ],
)
def test_job_scans_measurements_at_most_twice_without_broadcast_joins(
    no_broadcast, make_tables, out, job
):
    tables = Tables(no_broadcast, make_tables(**make_site(1)).root)
    measurements_df = tables["measurements"]
    rows_read = no_broadcast.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = measurements_df.mapInArrow(count_rows, measurements_df.schema)
    assert job(
        replace(tables, overrides={"measurements": instrumented_df}), out
    ).collect()
    assert rows_read.value <= 2 * measurements_df.count()
