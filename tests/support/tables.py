"""Builders for small test input tables. All addresses and names in the tests are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorglow.sources.tables import SCHEMAS

NOON = datetime(2025, 9, 29, 12)
SENSOR_POSITIONS = [
    (1.0, 1.0),
    (9.0, 1.5),
    (5.0, 4.0),
    (1.5, 8.0),
    (8.5, 8.5),
    (3.0, 5.5),
    (7.0, 6.0),
    (4.5, 0.5),
]


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[dict]], added_to: Path | None = None
) -> str:
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), schema=to_arrow_schema(StructType.fromDDL(ddl))
        )
        if added_to is not None:
            table = pa.concat_tables(
                [pq.read_table(added_to / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_measurement(
    sensor="S0",
    device="D",
    at=0.0,
    rssi=-60,
    site=1,
    vendor="Maker",
    delay=60.0,
    start=NOON,
) -> dict:
    """Build a measurement recorded ``at`` seconds after ``start`` and ingested ``delay`` seconds later."""
    event_time = start + timedelta(seconds=at)
    return dict(
        id_sensor=sensor,
        date_time=event_time,
        id_campaign=site,
        vendor=vendor,
        mac_address=device,
        rssi=rssi,
        loaded_at=event_time + timedelta(seconds=delay),
    )


def listing(sensor: str, site: int | None = 1, client="north", **more) -> dict:
    return dict(id_sensor=sensor, id_campaign=site, client=client, **more)


def ring(site: int, vertices, **more) -> list[dict]:
    return [
        dict(id_campaign=site, seq=seq, x=float(x), y=float(y), **more)
        for seq, (x, y) in enumerate(vertices)
    ]


def model(site=1, metric="signal", day=1, **overrides) -> dict:
    return (
        dict(
            id_campaign=site,
            metric=metric,
            fit_date=date(2025, 8, day),
            in_production=True,
            bic=50.0,
            beta=[0.0],
        )
        | dict(
            trend="cte",
            cov_model="exponential",
            sigmasq=8.0,
            phi=4.0,
            tausq=1.0,
            kappa=None,
        )
        | overrides
    )


def format_extract_line(measurement: dict, visit: int = 0) -> str:
    event_time = measurement["date_time"]
    timestamp_str = f"{event_time:%Y-%m-%d %H:%M:%S}.0"
    fields = [
        measurement["id_sensor"],
        measurement["rssi"],
        timestamp_str,
        measurement["id_campaign"],
    ]
    fields += [
        measurement["mac_address"],
        measurement["vendor"],
        f"{event_time.year}-{event_time.month}-{event_time.day}",
        visit,
    ]
    return ",".join(map(str, fields))


def make_extract_line_rows(site: int, lines: list[str], first: int = 1) -> list[dict]:
    return [
        dict(id_campaign=site, line_no=line_no, raw_line=line)
        for line_no, line in enumerate(lines, start=first)
    ]


def make_site(
    site: int, client: str = "north", places=SENSOR_POSITIONS, days: int = 2
) -> dict[str, list[dict]]:
    """Build a complete site: a square floor, sensor positions, models, and two shoppers a day whose RSSI decreases with x."""
    sensors = [f"S{site}-{i}" for i in range(len(places))]
    measurements = [
        make_measurement(
            sensor,
            f"D{site}-{device}",
            day * 86400 + at,
            round(-45 - 2 * x - (i * device + day) % 3),
            site,
        )
        for day in range(days)
        for device in (1, 2)
        for at in (0, 100 * device)
        for i, (sensor, (x, _)) in enumerate(zip(sensors, places))
    ]
    archived_stats = [
        dict(
            id_campaign=site,
            id_sensor=sensor,
            stat_date=date(2025, 8, 11 + 7 * week),
            device_count=5 + i,
        )
        | dict(
            mean_rssi=-50 - 1.5 * x - (i + week) ** 2 % 5 / 3,
            mean_minutes=6 + y / 2 + i * week % 4 / 7,
        )
        for week in range(3)
        for i, (sensor, (x, y)) in enumerate(zip(sensors, places))
    ]
    return dict(
        measurements=measurements,
        extract_lines=make_extract_line_rows(
            site, [format_extract_line(row) for row in measurements]
        ),
        sensor_days=archived_stats,
        sensors=[listing(sensor, site, client) for sensor in sensors],
        sensor_positions=[
            dict(id_campaign=site, id_sensor=s, x=x, y=y)
            for s, (x, y) in zip(sensors, places)
        ],
        campaigns=[
            dict(
                id_campaign=site,
                client=client,
                units_per_metre=2.0,
                legend_x1=8.0,
                legend_y1=16.0,
            )
        ],
        outlines=ring(site, [(0, 0), (10, 0), (10, 10), (0, 10)]),
        areas=ring(site, [(0, 0), (5, 0), (5, 10), (0, 10)], area="Left"),
        stored_models=[model(site, "signal"), model(site, "time")],
    )


def merge_tables(*table_sets: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: [row for tables in table_sets for row in tables.get(name, [])]
        for name in SCHEMAS
    }
