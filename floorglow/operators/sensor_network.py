"""Infer which sensors are in the same shop from co-occurring device detections, independently of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    lit,
    mode,
    row_number,
    size,
    sort_array,
)

from floorglow.functions.clock import MINUTE, floor_to_interval
from floorglow.operators.graphs import (
    connected_components,
    generate_member_pairs,
    compute_set_fingerprints,
)
from floorglow.operators.joins import join_lookup
from floorglow.operators.readings import get_registered_sensors, readings
from floorglow.session import bounded_tasks, materialise, get_shuffle_partitions

MIN_DEVICES_PER_LINK = 3
MAX_NARROW_EVENT_SENSORS = 64

_EVENT_KEYS = ["minute", "mac_address"]


def _limit_devices_per_sensor_set(
    events: DataFrame, *sensor_set_keys: str
) -> DataFrame:
    """Keep at most three devices per sensor set, which is enough to establish every link within the set."""
    device_rank = row_number().over(
        Window.partitionBy(*sensor_set_keys).orderBy("mac_address")
    )
    return (
        events.withColumn("place", device_rank)
        .filter(col("place") <= MIN_DEVICES_PER_LINK)
        .drop("place")
    )


def _pair_narrow_events(detections: DataFrame) -> DataFrame:
    """Return sensor pairs with devices that both detected in the same minute. Each event must fit in one row."""
    members = sort_array(array_distinct(flatten(collect_list("sensors")))).alias(
        "members"
    )
    events = (
        detections.groupBy(*_EVENT_KEYS)
        .agg(members)
        .select("mac_address", "members", get("members", 0).alias("lowest"))
    )
    # Events explode into pairs, so fix the partition count to stop AQE from coalescing by size.
    # Partition by the lowest sensor ID because sets that start with the same sensor share many pairs.
    distinct_events = events.repartition(
        get_shuffle_partitions(detections.sparkSession), "lowest"
    ).distinct()
    exploded = _limit_devices_per_sensor_set(
        distinct_events, "lowest", "members"
    ).withColumn("a", explode("members"))
    return exploded.select("mac_address", "a", explode("members").alias("b")).filter(
        col("a") < col("b")
    )


def _pair_wide_events(detections: DataFrame) -> DataFrame:
    """Return pairs like ``_pair_narrow_events``, for events of any width given as one row per ``id_sensor``."""
    members = materialise(
        detections.select(*_EVENT_KEYS, col("id_sensor").alias("member")).distinct()
    )
    sensor_sets = compute_set_fingerprints(members, _EVENT_KEYS).groupBy(
        "mac_address", "size", "fingerprint"
    )
    sample_events = _limit_devices_per_sensor_set(
        sensor_sets.agg(F.min("minute").alias("minute")), "fingerprint"
    )
    return generate_member_pairs(
        join_lookup(members, sample_events, _EVENT_KEYS, weight="size"), _EVENT_KEYS
    ).drop("minute")


def _add_wide_event_devices(
    narrow_pairs: DataFrame, wide_events: DataFrame
) -> DataFrame:
    """Add devices from events that span many sensors (e.g. a spoofed MAC address) without generating every pair.

    If a link appears in a narrow event, wide events only need to be looked up for that pair. Otherwise it relies on
    wide events alone, so both sensors must have detected at least ``MIN_DEVICES_PER_LINK`` distinct devices in them.
    """
    narrow_pairs = materialise(narrow_pairs.distinct())
    wide_detections = materialise(
        wide_events.select(*_EVENT_KEYS, explode("sensors").alias("id_sensor"))
    )
    matched_pairs = (
        narrow_pairs.select("a", "b")
        .distinct()
        .join(wide_detections.withColumnRenamed("id_sensor", "a"), "a")
        .join(wide_detections.withColumnRenamed("id_sensor", "b"), ["b", *_EVENT_KEYS])
    )
    device_counts = wide_detections.groupBy("id_sensor").agg(
        count_distinct("mac_address").alias("devices")
    )
    candidates = wide_detections.join(
        device_counts.filter(col("devices") >= MIN_DEVICES_PER_LINK),
        "id_sensor",
        "left_semi",
    )
    return narrow_pairs.unionByName(matched_pairs.drop("minute")).unionByName(
        _pair_wide_events(candidates)
    )


def find_sensor_links(
    detections: DataFrame, widest_plain_event: int = MAX_NARROW_EVENT_SENSORS
) -> DataFrame:
    """Return the sensor pairs ``a < b`` that co-occur in events of at least three distinct devices.

    An *event* is one device in one minute; ``detections`` lists its ``sensors`` in one or more rows.
    """
    event_widths = detections.groupBy(*_EVENT_KEYS).agg(
        F.sum(size("sensors")).alias("width")
    )
    wide_keys = materialise(
        event_widths.filter(col("width") > widest_plain_event).select(*_EVENT_KEYS)
    )
    if wide_keys.isEmpty():
        sensor_pairs = _pair_narrow_events(detections)
    else:
        narrow_events, wide_events = (
            join_lookup(detections, wide_keys, _EVENT_KEYS, how)
            for how in ("left_anti", "left_semi")
        )
        sensor_pairs = _add_wide_event_devices(
            _pair_narrow_events(narrow_events), wide_events
        )
    device_counts = sensor_pairs.groupBy("a", "b").agg(
        count_distinct("mac_address").alias("devices")
    )
    return device_counts.filter(col("devices") >= MIN_DEVICES_PER_LINK).select("a", "b")


def cluster_sensors(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Assign each reporting sensor to a cluster of linked sensors, with the cluster's most common registered site."""
    with bounded_tasks(measurements):
        # Grouping by the reported site only splits an event into shop-sized rows; it does not affect the links.
        detections = materialise(
            readings(measurements, need_site=False)
            .groupBy(
                floor_to_interval("second", MINUTE).alias("minute"),
                "mac_address",
                "id_campaign",
            )
            .agg(collect_set("id_sensor").alias("sensors"))
        )
        components = connected_components(find_sensor_links(detections)).toDF(
            "id_sensor", "cluster_id"
        )
        members = materialise(
            detections.select(explode("sensors").alias("id_sensor"))
            .distinct()
            .join(components, "id_sensor", "left")
            .withColumn("cluster_id", coalesce("cluster_id", "id_sensor"))
        )
    registry = get_registered_sensors(sensors).withColumnRenamed(
        "id_campaign", "likely_campaign"
    )
    likely_sites = (
        members.join(registry, "id_sensor")
        .groupBy("cluster_id")
        .agg(mode("likely_campaign", deterministic=True).alias("likely_campaign"))
    )
    clusters = (
        members.groupBy("cluster_id")
        .agg(count("*").alias("cluster_size"))
        .join(likely_sites, "cluster_id", "left")
    )
    return (
        join_lookup(members, clusters, ["cluster_id"])
        .join(
            registry.withColumn("listed_there", lit(True)),
            ["id_sensor", "likely_campaign"],
            "left",
        )
        .fillna({"listed_there": False})
        .select(
            "id_sensor", "cluster_id", "cluster_size", "likely_campaign", "listed_there"
        )
    )
