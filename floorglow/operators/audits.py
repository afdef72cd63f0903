"""Data quality checks for the measurement feed and the sensor registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hypot,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    size,
    to_date,
    when,
)

from floorglow.functions.clock import (
    HOUR,
    to_epoch_seconds,
    floor_to_interval,
    from_epoch_seconds,
)
from floorglow.operators.fields import METRICS
from floorglow.operators.presence import device_presence
from floorglow.operators.readings import (
    DEVICE,
    SENSOR,
    SIGNAL_FLOOR,
    SITE,
    assign_by_registry,
    get_registered_sensors,
    readings,
)
from floorglow.session import repartition_by_scan_size

PLAUSIBLE_RSSI = (-100, -1)
ADDRESS_PATTERN = r"\A[0-9A-F]{2}(?::[0-9A-F]{2}){5}\z"
MIN_OUTAGE_HOURS = 3
FUNNEL_STAGES = ["registered", "complete", "strong", "present"]


def is_late_arrival() -> Column:
    """Return whether a measurement was loaded more than an hour after its event time."""
    return col("loaded_at") - col("date_time") > expr("INTERVAL '1' HOUR")


def campaign_catalog(
    sensors: DataFrame, positions: DataFrame, outlines: DataFrame, models: DataFrame
) -> DataFrame:
    """List each registered client and campaign, and whether it has the sensors, outline and models a map requires."""
    registered = (
        sensors.filter(col("id_campaign").isNotNull())
        .select("client", *SENSOR)
        .distinct()
    )
    outline_flags = outlines.groupBy(*SITE).agg((count("*") >= 3).alias("has_outline"))
    production_models = models.filter(
        col("in_production") & col("metric").isin(*METRICS)
    )
    metric_counts = production_models.groupBy(*SITE).agg(
        count_distinct("metric").alias("production_metrics")
    )
    is_ready = (
        (col("placed_sensors") > 0)
        & col("has_outline")
        & (col("production_metrics") == len(METRICS))
    )
    return (
        registered.join(positions, SENSOR, "left")
        .groupBy("client", *SITE)
        .agg(count("*").alias("sensors"), count("x").alias("placed_sensors"))
        .join(outline_flags, SITE, "left")
        .join(metric_counts, SITE, "left")
        .fillna({"has_outline": False, "production_metrics": 0})
        .select(
            "client",
            *SITE,
            "sensors",
            "placed_sensors",
            "has_outline",
            "production_metrics",
            is_ready.alias("ready"),
        )
    )


def registry_positions(sensors: DataFrame) -> DataFrame:
    """Return the distinct positions entered in the registry. Longitude is the floor plan's x and latitude its y."""
    x, y = col("longitude"), col("latitude")
    is_finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    valid_sensors = sensors.filter(col("id_campaign").isNotNull() & is_finite)
    return valid_sensors.select(
        *SENSOR, "sensor_name", x.alias("x"), y.alias("y")
    ).distinct()


def unsurveyed_positions(sensors: DataFrame, positions: DataFrame) -> DataFrame:
    """Return registry positions for sensors with no surveyed position. (0, 0) is treated as a missing value."""
    valid_positions = registry_positions(sensors).filter(
        (col("x") != 0) | (col("y") != 0)
    )
    return valid_positions.join(positions, SENSOR, "left_anti")


def reconcile_registry(
    sensors: DataFrame, positions: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Compare the registry, positions and measurements for every site and sensor found in any of them."""
    registry_counts = (
        sensors.filter(col("id_campaign").isNotNull())
        .groupBy(*SENSOR)
        .agg(count("*").alias("listings"))
    )
    position_drift = (
        positions.select(
            *SENSOR, col("x").alias("placed_x"), col("y").alias("placed_y")
        )
        .join(registry_positions(sensors), SENSOR, "left")
        .groupBy(*SENSOR, lit(True).alias("placed"))
        .agg(
            F.max(hypot(col("x") - col("placed_x"), col("y") - col("placed_y"))).alias(
                "drift"
            )
        )
    )
    measurement_stats = (
        measurements.filter(col("id_campaign").isNotNull())
        .groupBy(*SENSOR)
        .agg(count("*").alias("row_count"), F.max("date_time").alias("last_seen"))
    )
    registered_site_count = count("listings").over(Window.partitionBy("id_sensor"))
    return (
        registry_counts.join(position_drift, SENSOR, "full")
        .join(measurement_stats, SENSOR, "full")
        .withColumn(
            "other_sites",
            registered_site_count - col("listings").isNotNull().cast("long"),
        )
        .fillna({"listings": 0, "placed": False, "row_count": 0})
        .select(
            *SENSOR,
            "listings",
            "placed",
            "row_count",
            "last_seen",
            "other_sites",
            "drift",
        )
    )


def feed_quality(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count incomplete, malformed, unregistered, late and duplicate rows per sensor and load day.

    Frames are deduplicated first, so each distinct frame is validated once. Duplicates are too rare for partial
    aggregation before the shuffle to be worthwhile.
    """
    frame_columns = ["date_time", "id_campaign", "vendor", "mac_address", "rssi"]
    load_day = to_date("loaded_at").alias("load_day")
    hour = floor_to_interval(to_epoch_seconds("date_time"), HOUR).alias("hour")
    rows = measurements.select(
        "id_sensor", load_day, hour, *frame_columns, is_late_arrival().alias("late")
    )
    distinct_frames = (
        repartition_by_scan_size(rows, "id_sensor", "hour")
        .groupBy("id_sensor", "load_day", "hour", *frame_columns)
        .agg(count("*").alias("row_count"), count_if("late").alias("late"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    per_site = distinct_frames.groupBy(*SENSOR, "load_day").agg(
        F.sum("row_count").alias("row_count"),
        count_rows_where(
            isnull("id_campaign") | isnull("mac_address") | isnull("rssi")
        ).alias("incomplete"),
        count_rows_where(~col("rssi").between(*PLAUSIBLE_RSSI)).alias("bad_rssi"),
        count_rows_where(~col("mac_address").rlike(ADDRESS_PATTERN)).alias(
            "bad_address"
        ),
        F.sum("late").alias("late"),
        F.sum(col("row_count") - 1).alias("repeats"),
    )
    return (
        per_site.join(
            get_registered_sensors(sensors).withColumn("listed", lit(True)),
            SENSOR,
            "left",
        )
        .groupBy("id_sensor", "load_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "incomplete", "bad_rssi", "bad_address")
            ),
            count_rows_where(isnotnull("id_campaign") & isnull("listed")).alias(
                "unlisted"
            ),
            *(F.sum(name).alias(name) for name in ("late", "repeats")),
        )
    )


def find_outages(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find runs of three or more active hours in which a registered sensor sent no data.

    An hour is active if at least half of the site's sensors reported. Runs are found with gaps-and-islands: within
    a run, the site's active hour number minus the sensor's row number is constant.
    """
    registered = get_registered_sensors(sensors)
    sensors_by_site = registered.groupBy(*SITE).agg(
        collect_list("id_sensor").alias("listed")
    )
    sensor_hours = measurements.select(
        *SENSOR, floor_to_interval(to_epoch_seconds("date_time"), HOUR).alias("hour")
    ).distinct()
    site_window = Window.partitionBy(*SITE).orderBy("hour")
    active_hours = (
        sensor_hours.join(registered, SENSOR)
        .groupBy(*SITE, "hour")
        .agg(collect_list("id_sensor").alias("reporting"))
        .join(sensors_by_site, SITE)
        .filter(2 * size("reporting") >= size("listed"))
        .withColumns(
            {
                "hour_no": row_number().over(site_window),
                "is_last": lead("hour").over(site_window).isNull(),
            }
        )
    )
    return (
        active_hours.withColumn(
            "id_sensor", explode(array_except("listed", "reporting"))
        )
        .withColumn(
            "run",
            col("hour_no")
            - row_number().over(Window.partitionBy(*SENSOR).orderBy("hour")),
        )
        .groupBy(*SENSOR, "run")
        .agg(
            from_epoch_seconds(F.min("hour")).alias("first_hour"),
            from_epoch_seconds(F.max("hour")).alias("last_hour"),
            count("*").alias("silent_hours"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("silent_hours") >= MIN_OUTAGE_HOURS)
        .drop("run")
    )


def extract_funnel(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count the rows, devices and sensors remaining after each stage of the visit extract, per registered site."""
    registered = get_registered_sensors(sensors)
    is_complete = isnotnull("mac_address") & isnotnull("rssi")
    present_devices = (
        device_presence(readings(measurements, need_site=False), registered)
        .filter("passes")
        .select(*DEVICE, "passes")
    )
    sensor_device_counts = measurements.groupBy("id_sensor", "mac_address").agg(
        count("*").alias("registered"),
        count_if(is_complete).alias("complete"),
        count_if(is_complete & (col("rssi") >= SIGNAL_FLOOR)).alias("strong"),
    )
    assigned_counts = (
        assign_by_registry(sensor_device_counts, registered)
        .join(present_devices, DEVICE, "left")
        .withColumn("present", when(col("passes"), col("strong")).otherwise(0))
    )
    # The grouping sets give one row per device (null id_sensor) and one per sensor (null mac_address).
    totals = assigned_counts.groupingSets([DEVICE, SENSOR], *DEVICE, "id_sensor").agg(
        *(F.sum(stage).alias(stage) for stage in FUNNEL_STAGES)
    )
    stage_counts = (
        totals.unpivot([*DEVICE, "id_sensor"], FUNNEL_STAGES, "stage", "rows")
        .filter(col("rows") > 0)
        .groupBy(*SITE, "stage")
        .agg(
            F.sum(when(isnotnull("id_sensor"), col("rows"))).alias("row_count"),
            count("mac_address").alias("devices"),
            count("id_sensor").alias("sensors"),
        )
    )
    site_stages = (
        registered.select(*SITE)
        .distinct()
        .withColumn("stage", explode(lit(FUNNEL_STAGES)))
    )
    return site_stages.join(stage_counts, [*SITE, "stage"], "left").fillna(
        0, ["row_count", "devices", "sensors"]
    )
