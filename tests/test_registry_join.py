"""Test the choice of broadcast or shuffle join between measurements and the sensor registry."""

from __future__ import annotations

import pytest

from floorglow.operators import readings
from floorglow.session import session_settings
from tests.support.tables import make_measurement, listing


@pytest.mark.parametrize(
    "threshold, task_bytes, shuffled",
    [("1", 1 << 20, False), ("1", 10, True), ("-1", 1 << 20, True)],
)
def test_measurements_are_shuffled_only_when_registry_cannot_be_broadcast(
    spark, make_tables, monkeypatch, capsys, threshold, task_bytes, shuffled
):
    tables = make_tables(
        measurements=[make_measurement(), make_measurement(), make_measurement("S9")],
        sensors=[listing("S0"), listing("S0", 2)],
    )
    monkeypatch.setattr(readings, "HASHED_BYTES", task_bytes)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = readings.assign_by_registry(
            tables["measurements"], readings.get_registered_sensors(tables["sensors"])
        )
        joined_df.explain()
        assert (
            sorted(
                (row.id_campaign, row.stamped_campaign) for row in joined_df.collect()
            )
            == [(1, 1)] * 2 + [(2, 1)] * 2
        )
    assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
