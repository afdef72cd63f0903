"""Test job resource usage: disk storage, shuffles, per-task memory and recomputation."""

from __future__ import annotations

import re
import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from floorglow.jobs import extracts, maps
from floorglow.jobs.scope import Period, SiteSelection
from floorglow.jobs.statistics import load_lookback_contacts
from floorglow.numerics.covariance import CORRELATIONS
from floorglow.operators.sensor_network import cluster_sensors
from floorglow.operators.sensor_stats import join_sensor_positions
from floorglow.plans import audits, devices
from floorglow.session import bounded_tasks, get_shared_dir
from tests.support.tables import make_site


def get_hash_shuffles(df, capsys) -> list[str]:
    df.explain("formatted")
    return re.findall(r"Arguments: hashpartitioning.*", capsys.readouterr().out)


@pytest.fixture
def kept_files(spark):
    """Return a function that globs the subdirectories added to the shared directory since the test began."""
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    return lambda pattern: [
        path
        for new_dir in set(shared_dir.iterdir()) - existing_paths
        for path in new_dir.glob(pattern)
    ]


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the columns of each checkpointed DataFrame and the file split size in effect at the time."""
    calls, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        calls.append(
            (df.columns, df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return calls


def test_bounded_tasks_scales_shuffle_partitions_with_input_size_and_restores_conf(
    spark, out
):
    spark.range(4_000_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS noise"
    ).write.parquet(out)
    original_conf = spark.conf.getAll
    with bounded_tasks(spark.read.parquet(out)):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= np.ceil(
            4_000_000 * 8 / (4 << 20)
        )
    assert spark.conf.getAll == original_conf


def test_map_rendering_does_not_shuffle_predictions(
    make_tables, out, monkeypatch, capsys
):
    tables = make_tables(**make_site(1))
    stats_df = join_sensor_positions(
        tables["sensor_days"].withColumnRenamed("stat_date", "day"),
        tables["sensor_positions"],
    )
    monkeypatch.setattr(maps, "materialise", lambda df: df)
    maps.render_daily_maps(
        tables,
        maps.build_production_surfaces(tables, stats_df, tables["outlines"]),
        out,
    ).explain("formatted")
    exchange_inputs = "".join(
        re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )
    assert "colour_class#" in exchange_inputs and not re.search(
        r"\bprediction#", exchange_inputs
    )


def test_sensor_pair_generation_uses_small_file_splits(make_tables, checkpoints):
    tables = make_tables(**make_site(1))
    assert cluster_sensors(tables["measurements"], tables["sensors"]).count() == 8
    assert {
        split_size
        for columns, split_size in checkpoints
        if {"sensors", "high"} & set(columns)
    } == {"4m"}


def test_matern_quadrature_has_bounded_peak_memory():
    distances = np.linspace(0.1, 5, 1024)
    tracemalloc.start()
    try:
        CORRELATIONS["matern"](distances, 4.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * distances.nbytes


def test_visit_extract_stores_detections_as_zstd_parquet_instead_of_checkpointing(
    make_tables, out, checkpoints, kept_files
):
    assert extracts.run_visit_extract(make_tables(**make_site(1)), out).count() == 64
    assert kept_files("*.zstd.parquet") and not [
        columns for columns, _ in checkpoints if "minutes" in columns
    ]


def test_gap_sweep_sorts_once_for_all_thresholds(spark, make_tables, capsys):
    devices.visit_gap_sweep(spark, make_tables(**make_site(1)).root).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) == 1
        and "REPARTITION_BY_NUM" in plan
    )


def test_lookback_contacts_do_not_checkpoint_arrivals_or_pings(
    make_tables, checkpoints
):
    assert (
        load_lookback_contacts(
            make_tables(**make_site(1)), SiteSelection(), Period(), days_apart=True
        ).count()
        > 0
    )
    assert not [
        columns for columns, _ in checkpoints if {"arrival", "rssi"} & set(columns)
    ]


def test_client_extract_is_sorted_and_written_in_small_partitions(
    spark, make_tables, out, monkeypatch
):
    partition_sizes = []
    original_write_csv = extracts.write_csv

    def record_write(*args) -> None:
        partition_sizes.append(
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        )
        original_write_csv(*args)

    monkeypatch.setattr(extracts, "write_csv", record_write)
    assert extracts.run_client_extract(make_tables(**make_site(1)), out).count() == 64
    assert partition_sizes == ["8m"]


def test_quality_audit_repartitions_measurements_before_aggregating(
    spark, make_tables, capsys
):
    audit_df = audits.measurement_quality_audit(spark, make_tables(**make_site(1)).root)
    assert "REPARTITION_BY_NUM" in get_hash_shuffles(audit_df, capsys)[0]


def test_production_surfaces_plan_excludes_variance(make_tables, capsys):
    tables = make_tables(**make_site(1))
    stats_df = join_sensor_positions(
        tables["sensor_days"].withColumnRenamed("stat_date", "day"),
        tables["sensor_positions"],
    )
    maps.build_production_surfaces(tables, stats_df, tables["outlines"]).explain(
        "formatted"
    )
    assert "variance" not in capsys.readouterr().out.replace(tables.root, "")


def test_collapsed_pings_use_single_shuffle(spark, make_tables, capsys):
    [shuffle] = get_hash_shuffles(
        devices.collapsed_pings(spark, make_tables(**make_site(1)).root), capsys
    )
    assert "REPARTITION_BY_NUM" in shuffle


def test_sensor_visits_use_single_shuffle(spark, make_tables, capsys):
    [shuffle] = get_hash_shuffles(
        devices.sensor_visits(spark, make_tables(**make_site(1)).root), capsys
    )
    assert "REPARTITION_BY_NUM" in shuffle
