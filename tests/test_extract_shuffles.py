"""Test the visit extract's shuffles and check that they do not affect its output rows."""

from __future__ import annotations

import re

from pyspark.sql.functions import spark_partition_id

from floorglow.jobs import extracts
from floorglow.operators import joins
from floorglow.session import joins_in_place
from floorglow.sources.tables import Tables
from tests.support.compare import list_data_files
from tests.support.tables import merge_tables, make_measurement, listing, make_site


def test_join_and_write_share_single_shuffle_of_readings(
    spark, make_tables, out, monkeypatch, capsys
):
    session = spark.newSession()
    original_write_csv = extracts.write_csv
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")

    def explain_and_write(df, *args) -> None:
        df.explain("formatted")
        original_write_csv(df, *args)

    monkeypatch.setattr(extracts, "write_csv", explain_and_write)
    tables = Tables(
        session, make_tables(**merge_tables(make_site(1), make_site(2, "south"))).root
    )
    assert extracts.run_visit_extract(tables, out).count() == 128
    assert (
        len(re.findall(r"\) Exchange\nInput.*\bdate_time#", capsys.readouterr().out))
        == 1
    )
    assert len(list_data_files(out)) == 2


def test_large_site_counts_distinct_sensors_per_minute(make_tables, out):
    sensors = [f"S{i}" for i in range(130)]
    sensors_by_device = {"inside": sensors[50:], "at the threshold": sensors[:79]}
    measurements = [
        make_measurement(sensor, device, offset)
        for device, device_sensors in sensors_by_device.items()
        for sensor in device_sensors
        for offset in (0, 40)
    ]
    next_minute_measurement = make_measurement(sensors[79], "at the threshold", at=60)
    tables = make_tables(
        measurements=[*measurements, next_minute_measurement],
        sensors=list(map(listing, sensors)),
    )
    extract_df = extracts.run_visit_extract(tables, out, shoppers_only=True)
    assert list(map(tuple, extract_df.groupBy("mac_address").count().collect())) == [
        ("inside", 160)
    ]


def test_join_colocates_small_groups_and_splits_skewed_group(no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "LEAST_PIECE_ROWS", 1)
    skewed_df = no_broadcast.range(2040).selectExpr(
        "if(id < 2000, 0, 1 + id % 2) AS site", "greatest(id, 1000) AS key"
    )
    lookup = joins.LookupTable(skewed_df.groupBy("site", "key").count(), "count")
    joined_df = lookup.join_to(skewed_df, ["site", "key"], together=["site"])
    with joins_in_place(no_broadcast):
        rows = joined_df.select("site", spark_partition_id().alias("task")).collect()
    partitions_per_site = [
        len({row.task for row in rows if row.site == site}) for site in range(3)
    ]
    assert (
        len(rows) == 2040
        and partitions_per_site[0] > 1
        and partitions_per_site[1:] == [1, 1]
    )
