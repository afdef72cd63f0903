"""Edge-case rows covering the queries' boundary conditions. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import date, datetime

from tests.support.tables import (
    SENSOR_POSITIONS,
    merge_tables,
    make_measurement,
    listing,
    model,
    make_extract_line_rows,
    ring,
    make_site,
)

EDGE_CASE_SITE_ID = 901
EDGE_CASE_CLIENT = "Łódź / 50% = mall"
EDGE_CASE_VENDORS = [
    "",
    None,
    "a,b",
    'say "hi"',
    '"',
    " padded ",
    "a\nb",
    "a\r\nb",
    "back\\",
    '\\",',
    "null",
    "星",
]

MALFORMED_LINES = {
    "": "field_count",
    "S,-60,2025-09-08 10:00:00.0,1,D,Maker, Ltd,2025-9-8,0": "field_count",
    "S,-60,2025-09-08 10:00:00.0,1,D": "field_count",
    ",,,,,,,": "missing_id",
    "S,x,2025-09-08 10:00:00.0,1,,V,2025-9-8,0": "missing_id",
    "S,+60,2025-09-08 10:00:00.0,1,D,V,2025-9-8,0": "bad_number",
    "S, -60,2025-09-08 10:00:00.0,1,D,V,2025-9-8,0": "bad_number",
    "S,-٦٠,2025-09-08 10:00:00.0,1,D,V,2025-9-8,0": "bad_number",
    "S,-60,nonsense,1,D,V,2025-9-8,1234567890": "bad_number",
    "S,-60,2025-09-08 10:00:00.0,1,D,V,2025-9-8,0\r": "bad_number",
    "S,-60,2025-02-29 10:00:00.0,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,2025-09-08 24:00:00,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,2025-09-08 10:00:60,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,2025-09-08 10:00:00.,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,2025-09-08 10:00:00.1234,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,2025-9-8 10:00:00,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,0000-01-01 10:00:00,1,D,V,2025-9-8,0": "bad_time",
    "S,-60,2025-09-08 10:00:00,1,D,V,2025-9-31,0": "bad_day",
    "S,-60,2025-09-08 10:00:00,1,D,V,25-9-8,0": "bad_day",
    "S,-60,2025-09-08 10:00:00,1,D,V,2025-0-8,0": "bad_day",
    "S,-060,2025-09-28 02:30:00.05,,null,null,2025-09-08,-1": "ok",
    "S,-60,0025-09-08 10:00:00,1,D,V,0025-9-8,0": "ok",
    '"S,-0,2024-02-29 23:59:59.999,x,D,,2025-9-8,999999999': "ok",
}


def _make_edge_case_measurements() -> list[dict]:
    def make_detections(
        device: str, offset: float, num_sensors: int = 8, **kwargs
    ) -> list[dict]:
        return [
            make_measurement(
                f"S{EDGE_CASE_SITE_ID}-{i}",
                device,
                offset,
                site=EDGE_CASE_SITE_ID,
                **kwargs,
            )
            for i in range(num_sensors)
        ]

    def make_track(device: str, offsets, **kwargs) -> list[dict]:
        first_offset, *later_offsets = offsets
        return make_detections(device, first_offset, **kwargs) + [
            row
            for offset in later_offsets
            for row in make_detections(device, offset, 1, **kwargs)
        ]

    rows = make_track("gaps", [0, 1800.9, 3601.1, 3601.7])
    rows += make_track("sensor gaps", [0, 119, 239, 240])
    rows += make_track("midnight", [43190, 43199.999, 43200, 43260])
    rows += make_track("six visits", range(0, 6 * 1900, 1900))
    for dwell_seconds in (29, 30, 7200, 7201, 17999, 18000):
        rows += make_track(
            f"stays {dwell_seconds}", [*range(0, dwell_seconds, 100), dwell_seconds]
        )
    for num_sensors in range(1, 9):
        rows += make_detections(f"heard by {num_sensors}", 10, num_sensors)
    rows += (
        make_detections("split minute", 59.9, 4)
        + make_detections("split minute", 60)[4:]
    )
    for rssi in (-75, -76, None, 0, 127, -128):
        rows += make_detections(f"level {rssi}", 20, rssi=rssi)
    rows += (
        make_detections("", 30)
        + make_detections(None, 30)
        + make_detections('#"a", b ', 30.000001)
        + make_detections("AA:BB:CC:DD:EE:FF\n", 30)
    )
    for offset, vendor in enumerate(EDGE_CASE_VENDORS):
        rows += make_detections("vendors", offset, vendor=vendor)
    rows += make_detections("resent", 40) * 2 + make_detections(
        "resent", 40, delay=3 * 86400, vendor=None
    )
    for offset, delay in enumerate((3600, 3600.000001, -1, 0)):
        rows += make_detections("lateness", offset, delay=delay)
    rows += make_track("bridged", [0, 3000, 9000]) + make_detections(
        "bridged", 1500, 1, delay=2 * 86400
    )
    rows += make_detections("bridged", -4000, 1, delay=4 * 86400)
    # Cover a DST gap in the test session's time zone, both ends of the reporting period, and a pre-epoch timestamp.
    for start in map(
        datetime.fromisoformat,
        ("2025-09-28 02:30", "2025-09-26", "2025-10-04", "1969-12-31 23:59"),
    ):
        rows += make_track(
            "clocks",
            [0, 59.5, 1799],
            start=start,
            delay=60 if start.year > 1970 else 1_759_100_000,
        )
    rows += [
        make_measurement("unlisted", site=EDGE_CASE_SITE_ID),
        make_measurement(f"S{EDGE_CASE_SITE_ID}-0", "gaps", site=None),
        make_measurement("spare", "gaps", site=999),
    ]
    return rows + [make_measurement("", "gaps", site=EDGE_CASE_SITE_ID)]


def _make_edge_case_site() -> dict[str, list[dict]]:
    return dict(
        measurements=_make_edge_case_measurements(),
        extract_lines=make_extract_line_rows(
            EDGE_CASE_SITE_ID, [*MALFORMED_LINES, *MALFORMED_LINES], first=1000
        ),
        sensors=[
            listing(
                f"S{EDGE_CASE_SITE_ID}-0",
                EDGE_CASE_SITE_ID,
                EDGE_CASE_CLIENT,
                latitude=0.0,
                longitude=0.0,
            ),
            listing(
                f"S{EDGE_CASE_SITE_ID}-0",
                EDGE_CASE_SITE_ID,
                "another client",
                latitude=float("nan"),
                longitude=1.0,
            ),
            listing(
                f"S{EDGE_CASE_SITE_ID}-1",
                EDGE_CASE_SITE_ID + 1,
                "",
                latitude=float("inf"),
                longitude=1.0,
            ),
            listing("", EDGE_CASE_SITE_ID, EDGE_CASE_CLIENT),
            listing("spare", None, EDGE_CASE_CLIENT),
            listing("silent", EDGE_CASE_SITE_ID, EDGE_CASE_CLIENT),
            listing("lonely", 998, "007"),
        ],
        areas=[
            *ring(
                EDGE_CASE_SITE_ID,
                [(0, 0), (0, 4), (10, 4), (10, 0), (0, 0)],
                area="Ärea, closed and clockwise",
            ),
            *ring(EDGE_CASE_SITE_ID, [(0, 0), (5, 0), (5, 10), (0, 10)], area="left"),
            *ring(EDGE_CASE_SITE_ID, [(1, 1), (9, 1.5)], area="two vertices"),
            *ring(EDGE_CASE_SITE_ID, [(0, 0), (1, 1), (2, 2)], area=""),
            *ring(
                EDGE_CASE_SITE_ID, [(0, 0), (10, 10), (10, 0), (0, 10)], area="bow tie"
            ),
            *ring(EDGE_CASE_SITE_ID, [(20, 20), (25, 20), (25, 25)], area="😀 outside"),
            *ring(
                EDGE_CASE_SITE_ID,
                [(3, 3)],
                area="\N{FULLWIDTH LATIN CAPITAL LETTER A} dot",
            ),
            *ring(997, [(0, 0), (1, 0), (1, 1)], area="of an unknown site"),
        ],
        vendor_blacklist=[
            dict(client=EDGE_CASE_CLIENT, vendor=vendor)
            for vendor in ("a,b", "a,b", "", "padded")
        ],
        stored_models=[
            model(EDGE_CASE_SITE_ID, day=2, in_production=False, cov_model="power"),
            model(EDGE_CASE_SITE_ID, day=3, in_production=False, cov_model="matern"),
            model(
                EDGE_CASE_SITE_ID,
                day=4,
                in_production=False,
                cov_model="powered.exponential",
                kappa=2.5,
            ),
            model(
                EDGE_CASE_SITE_ID, day=5, in_production=False, sigmasq=0.0, tausq=0.0
            ),
            model(EDGE_CASE_SITE_ID, day=6, in_production=False, phi=0.0),
            model(EDGE_CASE_SITE_ID, day=7, in_production=False, trend="3rd"),
            model(
                EDGE_CASE_SITE_ID,
                day=8,
                in_production=False,
                cov_model="pure.nugget",
                phi=0.0,
                tausq=0.0,
            ),
            model(
                EDGE_CASE_SITE_ID, day=9, in_production=False, cov_model="wave", phi=1.0
            ),
            model(EDGE_CASE_SITE_ID, day=10, in_production=False),
            model(
                EDGE_CASE_SITE_ID,
                day=18,
                in_production=False,
                cov_model="matern",
                kappa=0.3,
                trend="2nd",
            ),
            model(
                EDGE_CASE_SITE_ID,
                "time",
                day=25,
                cov_model="spherical",
                tausq=0.0,
                trend="1st",
            ),
            model(EDGE_CASE_SITE_ID, "count"),
        ],
        device_tags=[
            dict(id_campaign=EDGE_CASE_SITE_ID, mac_address=device, device_role=role)
            for device, roles in {
                "gaps": ["staff", "fixed"],
                "resent": ["passer", "other"],
                "": [None],
            }.items()
            for role in roles
        ],
    )


def _make_many_sensor_site() -> dict[str, list[dict]]:
    """Build a site with more sensors than fit in one 64-bit bitmask. A device must be detected by 44 of them."""
    sensors = [f"W{i:02d}" for i in range(70)]
    sensors_by_device = {
        "all": sensors,
        "just enough": sensors[-44:],
        "one short": sensors[-43:],
    }
    return dict(
        sensors=[listing(sensor, 910, "wide") for sensor in sensors],
        measurements=[
            make_measurement(sensor, device, site=910)
            for device, device_sensors in sensors_by_device.items()
            for sensor in device_sensors
        ],
    )


def _with_constant_values(site_tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    constant_values = dict(mean_rssi=-61.3, device_count=None, mean_minutes=None)
    return site_tables | dict(
        sensor_days=[row | constant_values for row in site_tables["sensor_days"]]
    )


def _with_zero_variogram_bin(site_id: int) -> dict[str, list[dict]]:
    """Build a site where a variogram bin has zero semivariance.

    The two closest sensors have the same RSSI, and the two farthest apart have the same dwell time.
    """
    site_tables = make_site(
        site_id, places=[(0.0, 0.0), (0.2, 0.0), (3.0, 4.0), (6.0, 1.0), (-9.0, -9.0)]
    )
    values_by_sensor = dict(
        zip(
            (f"S{site_id}-{i}" for i in range(5)),
            [(-50, 3), (-50, 4), (-58, 9), (-61, 6), (-70, 6)],
        )
    )
    for row in site_tables["sensor_days"]:
        row["mean_rssi"], row["mean_minutes"] = values_by_sensor[row["id_sensor"]]
    return site_tables


def make_edge_case_rows() -> dict[str, list[dict]]:
    collinear_site = make_site(902, "", [(float(x), 3.3) for x in range(1, 9)])
    collinear_site["stored_models"] += [model(902, day=2, trend="1st")]
    duplicate_position_site = make_site(
        903, EDGE_CASE_CLIENT, [(0.0, 0.0), *SENSOR_POSITIONS[1:5], SENSOR_POSITIONS[1]]
    )
    duplicate_position_site["stored_models"] += [model(903, day=2, tausq=0.0)]
    duplicate_position_site["measurements"] += [
        make_measurement("S903-0", "gaps", site=903)
    ]
    duplicate_position_site["sensor_days"] = [
        row
        for row in duplicate_position_site["sensor_days"]
        if (row["id_sensor"], row["stat_date"]) != ("S903-5", date(2025, 8, 18))
    ]
    return merge_tables(
        make_site(EDGE_CASE_SITE_ID, EDGE_CASE_CLIENT),
        _make_edge_case_site(),
        collinear_site,
        duplicate_position_site,
        make_site(904, places=SENSOR_POSITIONS[:1]) | dict(campaigns=[]),
        make_site(905, places=SENSOR_POSITIONS[:1] * 3)
        | dict(outlines=ring(905, [(0, 0), (0, 5), (0, 9)])),
        _with_constant_values(make_site(906))
        | dict(
            outlines=ring(906, [(0, 0), (9, 0), (9, 4), (4, 4), (4, 9), (0, 9), (0, 0)])
        ),
        make_site(907, places=SENSOR_POSITIONS[:2])
        | dict(outlines=ring(907, [(0, 0), (9, 9)])),
        make_site(908, places=SENSOR_POSITIONS[:4])
        | dict(outlines=[], stored_models=[model(908, cov_model="power")]),
        _with_zero_variogram_bin(909),
        _make_many_sensor_site(),
    )
