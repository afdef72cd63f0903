"""Per-sensor statistics used by every map: mean RSSI, nearby device count and mean dwell time.

Three builders produce the same intermediate schema, *contacts*: one row per sensor and device visit, with
``pings``, ``rssi_sum``, ``strong_pings`` and the visit's ``span_minutes``.
:func:`summarise_sensors` aggregates contacts into statistics by day or for the whole period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_date,
)

from floorglow.functions.clock import (
    HOUR,
    MINUTE,
    to_epoch_seconds,
    floor_to_interval,
    seconds_between,
)
from floorglow.operators.exclusions import (
    apply_exclusion_rules,
    aggregate_sensor_visits,
)
from floorglow.operators.joins import join_lookup
from floorglow.operators.outliers import (
    LIMIT_COLUMNS,
    add_iqr_limits_to_counts,
    is_within_limits,
)
from floorglow.operators.quantiles import MEDIAN, compute_exact_quantiles, value_counts
from floorglow.operators.readings import (
    DEVICE,
    SENSOR,
    SITE,
    collapse_pings,
    build_registry_lookup,
)
from floorglow.operators.visits import (
    SENSOR_DEVICE_KEYS,
    SENSOR_VISIT_GAP,
    sessionise_seconds,
    span_seconds,
)
from floorglow.session import bounded_tasks, materialise, materialise_as_parquet

LOOKBACK_DAYS = 6

_VISIT_KEYS = ["mac_address", "day", "visit"]


def _aggregate_contacts(
    pings: DataFrame, owner_column: str, is_strong: Column, *aggregations: Column
) -> DataFrame:
    return pings.groupBy(owner_column, "id_sensor", *_VISIT_KEYS).agg(
        count("*").alias("pings"),
        F.sum("rssi").alias("rssi_sum"),
        count_if(is_strong).alias("strong_pings"),
        *aggregations,
    )


def build_extract_contacts(
    extract: DataFrame, median_keys: Sequence[str] = SITE, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Build the contacts used by the map jobs from a visit extract.

    Rows with the same timestamp are merged into a ping. A ping is strong (near its sensor) if its RSSI is at least
    the median of its ``median_keys`` group. If the input is already partitioned by columns that are constant
    within a ping, pass them as ``dealt_by`` to avoid a shuffle.
    """
    if not dealt_by:
        # Partition by device so rows compress well and pings aggregate locally; the hour limits skew from busy devices.
        dealt_by = ["hour"]
        extract = extract.withColumn(
            "hour", floor_to_interval(to_epoch_seconds("date_time"), HOUR)
        ).repartition(*DEVICE, "hour")
    by_timestamp = extract.groupBy(*SENSOR, *_VISIT_KEYS, "date_time", *dealt_by)
    pings = materialise_as_parquet(
        by_timestamp.agg(avg("rssi").alias("rssi")).drop(*dealt_by)
    )
    medians = compute_exact_quantiles(
        value_counts(pings, median_keys, "rssi"),
        median_keys,
        "rssi",
        {"median": MEDIAN},
    )
    visit_window = Window.partitionBy("id_campaign", *_VISIT_KEYS)
    duration = seconds_between(
        F.min("first_seen").over(visit_window), F.max("last_seen").over(visit_window)
    )
    with bounded_tasks(pings):
        contacts = _aggregate_contacts(
            join_lookup(pings, medians, median_keys),
            "id_campaign",
            col("rssi") >= col("median"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
        return materialise(
            contacts.withColumn("span_minutes", duration / MINUTE).drop(
                "first_seen", "last_seen"
            )
        )


def build_frame_contacts(extract: DataFrame, owner_column: str) -> DataFrame:
    """Build contacts from a visit extract, counting every row as a separate strong ping."""
    time_bounds = [
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
    ]
    visit_window = Window.partitionBy(owner_column, *_VISIT_KEYS)
    duration = F.max("last_second").over(visit_window) - F.min("first_second").over(
        visit_window
    )
    contacts = _aggregate_contacts(extract, owner_column, lit(True), *time_bounds)
    return contacts.withColumn("span_minutes", duration / MINUTE).drop(
        "first_second", "last_second"
    )


def build_filtered_contacts(
    sightings: DataFrame, registry: DataFrame, per_day: bool = False
) -> DataFrame:
    """Build contacts from raw sightings using per-sensor visits, dropping excluded devices and RSSI outliers.

    Exclusion rules run first, on aggregated visits, for each site the sensor belongs to in ``registry``. A second scan
    selects the sightings of the remaining devices, so always-on devices are dropped before pings are sorted. Visit
    durations are computed before outlier removal. With ``per_day``, each site and day is filtered independently.
    """
    with bounded_tasks(sightings):
        return materialise(
            _filter_and_aggregate_sightings(sightings, registry, per_day)
        )


def _filter_and_aggregate_sightings(
    sightings: DataFrame, registry: DataFrame, per_day: bool
) -> DataFrame:
    join_keys = ["id_sensor", "mac_address"]
    visit_stats = materialise_as_parquet(
        build_registry_lookup(registry).join_to(
            aggregate_sensor_visits(sightings, join_keys), ["id_sensor"]
        )
    )
    if per_day:
        visit_stats = visit_stats.withColumn("id_campaign", struct(*SITE, "day"))
        join_keys = [*join_keys, "day"]
    shoppers = apply_exclusion_rules(visit_stats, visit_stats).filter(~col("excluded"))
    shopper_stats = visit_stats.join(shoppers.hint("shuffle_hash"), DEVICE, "left_semi")
    shopper_stats = shopper_stats.groupBy(*SITE, *join_keys).agg(
        F.sum("frames").alias("frames")
    )
    shopper_sightings = join_lookup(
        sightings.select(*join_keys, "day", "second", "rssi"),
        shopper_stats,
        join_keys,
        weight="frames",
    )
    pings = materialise_as_parquet(
        sessionise_seconds(
            collapse_pings(shopper_sightings, dealt=True),
            SENSOR_DEVICE_KEYS,
            SENSOR_VISIT_GAP,
        ).select(
            *SENSOR,
            *_VISIT_KEYS,
            "rssi",
            (span_seconds() / MINUTE).alias("span_minutes"),
        )
    )
    inlier_counts = add_iqr_limits_to_counts(value_counts(pings, SITE, "rssi")).filter(
        is_within_limits()
    )
    thresholds = compute_exact_quantiles(
        inlier_counts, [*SITE, *LIMIT_COLUMNS], "rssi", {"median": MEDIAN}
    )
    inlier_pings = join_lookup(pings, thresholds, SITE).filter(is_within_limits())
    duration = F.max("span_minutes").alias("span_minutes")
    contacts = _aggregate_contacts(
        inlier_pings, "id_campaign", col("rssi") >= col("median"), duration
    )
    return (
        contacts.withColumn("id_campaign", col("id_campaign.id_campaign"))
        if per_day
        else contacts
    )


def _sensor_stat_columns() -> list[Column]:
    return [
        expr("sum(rssi_sum) / sum(pings) AS mean_rssi"),
        expr(
            "nullif(count(DISTINCT if(strong_pings > 0, mac_address, NULL)), 0) AS device_count"
        ),
        expr(
            "try_divide(sum(strong_pings * span_minutes), sum(strong_pings)) AS mean_minutes"
        ),
    ]


def summarise_sensors(contacts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per key the mean RSSI of all pings, and device count and mean dwell time of strong pings (null if none).

    Pings are weighted equally, so a long visit contributes more than a short one.
    """
    return contacts.groupBy(*keys).agg(*_sensor_stat_columns())


def summarise_days_and_period(contacts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sensor statistics per key and ``day``, and for the whole period (null ``day``), in one pass."""
    return contacts.groupingSets([[*keys, "day"], keys], *keys, "day").agg(
        *_sensor_stat_columns()
    )


def join_sensor_positions(stats: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each sensor's ``x`` and ``y``, dropping sensors that have no position at their site."""
    return stats.join(positions.select(*SENSOR, "x", "y"), SENSOR)


def find_unplaced_sensors(stats: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the sensors that :func:`join_sensor_positions` drops, with the number of rows dropped for each."""
    return (
        stats.groupBy(*SENSOR)
        .agg(count("*").alias("rows_dropped"))
        .join(positions, SENSOR, "left_anti")
    )


def compute_lookback_means(
    daily_stats: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute rolling statistics per sensor over each date and the preceding ``days`` days."""
    lookback_window = (
        Window.partitionBy(*SENSOR)
        .orderBy(unix_date("stat_date"))
        .rangeBetween(-days, 0)
    )
    return daily_stats.select(
        *SENSOR,
        col("stat_date").alias("as_of"),
        count("*").over(lookback_window).alias("days_present"),
        avg("mean_rssi").over(lookback_window).alias("mean_rssi"),
        avg("mean_minutes").over(lookback_window).alias("mean_minutes"),
        F.sum("device_count").over(lookback_window).alias("device_days"),
    )
