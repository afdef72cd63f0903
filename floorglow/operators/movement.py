"""Device positioning and movement analysis: dwell times, transitions and routes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from floorglow.functions.clock import MINUTE, floor_to_interval, from_epoch_seconds
from floorglow.functions.geometry import covers
from floorglow.numerics.path_loss import PathLossFit
from floorglow.operators.floors import build_rings, match_sensors_to_areas
from floorglow.operators.joins import join_lookup
from floorglow.operators.readings import DEVICE, SENSOR, SITE
from floorglow.operators.visits import VISIT_GAP, device_days
from floorglow.session import materialise, repartition_across_cores

MIN_SENSORS_FOR_CENTROID = 3
MIN_SENSORS_FOR_FIT = 4
# Minimum support for a frequent route: MIN_ROUTE_VISITS visits and 1 / ROUTE_SUPPORT_DIVISOR of the site's visits.
MIN_ROUTE_VISITS = 5
ROUTE_SUPPORT_DIVISOR = 20

_DEVICE_MINUTE_KEYS = [*DEVICE, "minute_start"]
_READING_COLUMNS = [*DEVICE, "id_sensor", "day", "second", "rssi"]


def _get_strongest_sensor_per_second(readings: DataFrame) -> DataFrame:
    """Return the sensor with the strongest signal per device and second, and the ``next_sensor`` in the same visit.

    ``seconds`` is the time until the next reading, or 0 at the end of a visit.
    """
    strongest_sensor = F.min(
        struct((-col("rssi")).alias("loss"), "id_sensor")
    ).id_sensor
    window = device_days(DEVICE).orderBy("second")
    gap = lead("second").over(window) - col("second")
    is_same_visit = gap <= VISIT_GAP
    return (
        readings.groupBy("second", *DEVICE, "day")
        .agg(strongest_sensor.alias("id_sensor"))
        .withColumns(
            {
                "seconds": when(is_same_visit, gap).otherwise(0),
                "next_sensor": when(is_same_visit, lead("id_sensor").over(window)),
            }
        )
    )


def compute_area_dwell(
    readings: DataFrame, positions: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute device count and dwell time per site, day and area, using each device's strongest positioned sensor."""
    positioned = join_lookup(
        readings.select(_READING_COLUMNS),
        positions.select(*SENSOR),
        SENSOR,
        "left_semi",
    )
    sensor_dwell = (
        _get_strongest_sensor_per_second(positioned)
        .groupBy(*DEVICE, "day", "id_sensor")
        .agg(F.sum("seconds").alias("seconds"))
    )
    return (
        join_lookup(sensor_dwell, match_sensors_to_areas(positions, areas), SENSOR)
        .groupBy(*SITE, "day", "area")
        .agg(
            count_distinct("mac_address").alias("devices"),
            F.sum("seconds").alias("dwell_seconds"),
        )
    )


def count_sensor_transitions(readings: DataFrame) -> DataFrame:
    """Count within-visit transitions per site and sensor pair, with their share of all that leave the source sensor."""
    total_outgoing = F.sum("moves").over(Window.partitionBy(*SITE, "from_sensor"))
    return (
        _get_strongest_sensor_per_second(readings)
        .filter(col("next_sensor") != col("id_sensor"))
        .groupBy(
            *SITE,
            col("id_sensor").alias("from_sensor"),
            col("next_sensor").alias("to_sensor"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("mac_address").alias("devices"),
            avg("seconds").alias("mean_seconds"),
        )
        .withColumn("share", col("moves") / total_outgoing)
    )


def find_frequent_routes(
    readings: DataFrame, visits: DataFrame, positions: DataFrame, areas: DataFrame
) -> DataFrame:
    """Find the frequent sequences of two or more numbered areas in each site's ``visits``.

    A visit reaches an area the first time its strongest positioned sensor is in that area. Each iteration extends
    routes by one stop and prunes the infrequent ones, since a route's support cannot exceed that of its prefix.
    """
    visits = materialise(visits.select(*DEVICE, "day", "first_second", "last_second"))
    site_totals = visits.groupBy(*SITE).agg(count("*").alias("total"))
    area_no = row_number().over(Window.partitionBy(*SITE).orderBy("area"))
    area_numbers = areas.select(*SITE, "area").distinct().withColumn("area_no", area_no)
    positioned = join_lookup(
        readings.select(_READING_COLUMNS),
        positions.select(*SENSOR),
        SENSOR,
        "left_semi",
    )
    is_during_visit = col("second").between(col("first_second"), col("last_second"))
    visit_readings = (
        _get_strongest_sensor_per_second(positioned)
        .join(visits, [*DEVICE, "day"])
        .filter(is_during_visit)
    )
    prefixes = (
        join_lookup(
            visit_readings,
            match_sensors_to_areas(positions, areas).join(
                area_numbers, [*SITE, "area"]
            ),
            SENSOR,
        )
        .groupBy(*DEVICE, "first_second", "area_no")
        .agg(F.min("second").alias("second"))
        .groupBy(*DEVICE, "first_second")
        .agg(collect_list(struct("area_no", "second")).alias("ahead"))
        .withColumn("route", lit(None).cast("string"))
    )
    all_routes = None
    keys = [*SITE, "route"]
    support = col("visits")
    while True:
        suffix = F.filter(
            "ahead", lambda arrival: arrival["second"] > col("stop.second")
        ).alias("ahead")
        route = concat_ws(">", "route", "stop.area_no").alias("route")
        candidates = materialise(
            prefixes.withColumn("stop", explode("ahead")).select(*DEVICE, route, suffix)
        )
        counts = candidates.groupBy(*keys).agg(
            count("*").alias("visits"), count_distinct(*DEVICE).alias("devices")
        )
        is_frequent = (support >= MIN_ROUTE_VISITS) & (
            support * ROUTE_SUPPORT_DIVISOR >= col("total")
        )
        frequent_routes = materialise(
            counts.join(site_totals, SITE).filter(is_frequent)
        )
        all_routes = (
            frequent_routes
            if all_routes is None
            else all_routes.unionByName(frequent_routes)
        )
        if frequent_routes.isEmpty():
            break
        prefixes = candidates.join(
            frequent_routes.hint("shuffle_hash"), keys, "left_semi"
        )
    num_stops = size(split("route", ">")).alias("stops")
    share = (support / col("total")).alias("share")
    return all_routes.select(*keys, num_stops, "visits", "devices", share).filter(
        col("stops") > 1
    )


def compute_minute_centroids(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the power-weighted centroid of the positioned sensors that detected each device in each minute.

    ``heard`` lists each sensor's position and mean RSSI. Readings of 0 dBm or more are sensor faults and are ignored.
    """
    valid_readings = readings.filter(col("rssi") < 0).select(_READING_COLUMNS)
    levels = (
        join_lookup(valid_readings, positions.select(*SENSOR, "x", "y"), SENSOR)
        .groupBy(
            *DEVICE,
            floor_to_interval("second", MINUTE).alias("minute"),
            "id_sensor",
            "x",
            "y",
        )
        .agg(avg("rssi").alias("level"))
    )
    power = F.pow(lit(10.0), col("level") / 10)
    return (
        levels.groupBy("minute", *DEVICE)
        .agg(
            count("*").alias("sensors"),
            (F.sum(power * col("x")) / F.sum(power)).alias("x"),
            (F.sum(power * col("y")) / F.sum(power)).alias("y"),
            sort_array(collect_list(struct("x", "y", "level"))).alias("heard"),
        )
        .withColumn("minute_start", from_epoch_seconds("minute"))
    )


def locate_devices(centroids: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the centroids based on enough sensors, with an ``on_floor`` flag that is null if there is no outline."""
    eligible = centroids.filter(col("sensors") >= MIN_SENSORS_FOR_CENTROID).select(
        *_DEVICE_MINUTE_KEYS, "sensors", "x", "y"
    )
    on_floor = covers("ring", "x", "y").alias("on_floor")
    return join_lookup(eligible, build_rings(outlines, SITE), SITE, "left").select(
        *eligible.columns, on_floor
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        detections = batch["heard"]
        sensor_x, sensor_y, level = (
            field.to_numpy() for field in detections.flatten().flatten()
        )
        sensor_counts = detections.value_lengths().to_numpy()
        units_per_metre = batch["units_per_metre"].to_numpy()
        fit = PathLossFit(sensor_counts, sensor_x, sensor_y, level, units_per_metre)
        start, low, high = (
            [batch[axis + suffix].to_numpy() for axis in "xy"]
            for suffix in ("", "_low", "_high")
        )
        results = dict(zip(["x", "y", "power", "cost"], fit.minimise(start, low, high)))
        yield pa.RecordBatch.from_pydict(
            {name: batch[name] for name in [*_DEVICE_MINUTE_KEYS, "sensors"]} | results
        )


def trilaterate(
    centroids: DataFrame, positions: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Refine centroids by fitting a free-space path loss model, within the bounding box of the site's sensors."""
    bounds = [
        agg_fn(axis).alias(f"{axis}_{name}")
        for axis in "xy"
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    bounding_boxes = (
        positions.groupBy(*SITE)
        .agg(*bounds)
        .join(campaigns.select(*SITE, "units_per_metre"), SITE)
    )
    with_bounds = join_lookup(
        centroids.filter(col("sensors") >= MIN_SENSORS_FOR_FIT), bounding_boxes, SITE
    )
    schema = (
        "id_campaign bigint, mac_address string, minute_start timestamp_ntz, sensors bigint, "
        "x double, y double, power double, cost double"
    )
    return repartition_across_cores(with_bounds, *_DEVICE_MINUTE_KEYS).mapInArrow(
        _fit_batches, schema
    )
