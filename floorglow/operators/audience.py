"""Audience reports: footfall, occupancy, retention and audience overlap between sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from floorglow.functions.clock import (
    HOUR,
    MINUTE,
    floor_to_interval,
    from_epoch_seconds,
)
from floorglow.operators.exclusions import is_non_shopper
from floorglow.operators.graphs import generate_member_pairs, compute_set_fingerprints
from floorglow.operators.joins import join_lookup
from floorglow.operators.quantiles import MEDIAN, quantile, add_cumulative_weights
from floorglow.operators.readings import DEVICE, SITE
from floorglow.operators.visits import span_seconds
from floorglow.session import materialise


def is_shopper_visit() -> Column:
    """Return whether a visit's device passes both the presence check and the staff filter."""
    device_window = Window.partitionBy(*DEVICE)
    return col("passes") & ~is_non_shopper(
        F.max("visit").over(device_window), F.max(span_seconds()).over(device_window)
    )


def daily_footfall(flagged_visits: DataFrame) -> DataFrame:
    """Aggregate detected devices, shoppers and shopper visit durations per site and day."""
    is_shopper = is_shopper_visit()
    span = col("shopper_span")
    # Each device has exactly one row with visit == 0 per day, so counting those rows counts distinct devices.
    counts = (
        flagged_visits.withColumn("shopper_span", when(is_shopper, span_seconds()))
        .groupBy(*SITE, "day", span)
        .agg(count(span).alias("weight"), count_if(col("visit") == 0).alias("devices"))
    )
    device_count = F.sum("devices")
    shopper_count = F.sum(when(span.isNotNull(), col("devices")).otherwise(0))
    return (
        add_cumulative_weights(counts, [*SITE, "day"], "shopper_span")
        .groupBy(*SITE, "day")
        .agg(
            device_count.alias("devices_heard"),
            shopper_count.alias("shoppers"),
            (shopper_count / device_count).alias("capture_rate"),
            F.sum("weight").alias("visits"),
            (try_divide(F.sum(span * col("weight")), F.sum("weight")) / MINUTE).alias(
                "mean_minutes"
            ),
            (quantile("shopper_span", MEDIAN) / MINUTE).alias("median_minutes"),
        )
    )


def hourly_occupancy(visits: DataFrame) -> DataFrame:
    """Compute arrivals, active visits, and peak and mean occupancy per site and hour.

    Visits are split at hour boundaries into entry and exit events. These are pre-aggregated per second, so the
    running sum sorts at most 3,601 rows per site and hour.
    """
    hours = sequence(
        floor_to_interval("first_second", HOUR),
        floor_to_interval("last_second", HOUR),
        lit(HOUR).cast("long"),
    )
    entry_second = greatest("first_second", "hour")
    exit_second = least(col("last_second") + 1, col("hour") + HOUR)
    events = array(
        struct(entry_second.alias("second"), lit(1).alias("change")),
        struct(exit_second.alias("second"), lit(-1).alias("change")),
    )
    per_second = (
        visits.withColumn("hour", explode(hours))
        .select(*SITE, "hour", "first_second", inline(events))
        .groupBy(*SITE, "hour", "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("entries"),
            count_if(col("second") == col("first_second")).alias("arrivals"),
        )
    )
    seconds_left = col("hour") + HOUR - col("second")
    return (
        per_second.withColumn(
            "present",
            F.sum("change").over(Window.partitionBy(*SITE, "hour").orderBy("second")),
        )
        .groupBy(*SITE, "hour")
        .agg(
            from_epoch_seconds("hour").alias("hour_start"),
            F.sum("arrivals").alias("arrivals"),
            F.sum("entries").alias("visits_present"),
            F.max("present").alias("peak_present"),
            (F.sum(col("change") * seconds_left) / HOUR).alias("mean_present"),
        )
        .drop("hour")
    )


def retention_cohorts(visits: DataFrame) -> DataFrame:
    """Compute device retention per site, cohort (first day seen) and number of days since that day."""
    cohort_window = Window.partitionBy(*SITE, "cohort_day").orderBy("days_after")
    return (
        visits.filter(col("visit") == 0)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy(*DEVICE)))
        .groupBy(*SITE, "cohort_day", datediff("day", "cohort_day").alias("days_after"))
        .agg(count("*").alias("devices"))
        .withColumn("cohort_size", first("devices").over(cohort_window))
        .withColumn("return_rate", col("devices") / col("cohort_size"))
    )


def audience_overlap(readings: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard index for each pair of a client's sites that share devices.

    Devices seen at the same set of sites are aggregated first, so each set is expanded once, and only into pairs
    that appear in the result. A device's sites are never collected in one task, even if it is seen at every site.
    """
    audiences = join_lookup(
        readings.select(*DEVICE).distinct(), campaigns.select(*SITE, "client"), SITE
    )
    members = materialise(audiences.withColumnRenamed("id_campaign", "member"))
    device_keys = ["client", "mac_address"]
    representatives = (
        compute_set_fingerprints(members, device_keys)
        .filter(col("size") > 1)
        .groupBy("client", "size", "fingerprint")
        .agg(F.min("mac_address").alias("mac_address"), count("*").alias("devices"))
    )
    audience_sizes = members.groupBy("member").count()
    shared = col("shared_devices")
    return (
        generate_member_pairs(
            join_lookup(members, representatives, device_keys, weight="size"),
            [*device_keys, "devices"],
        )
        .groupBy("a", "b", "client")
        .agg(F.sum("devices").alias("shared_devices"))
        .join(audience_sizes.toDF("a", "devices_a"), "a")
        .join(audience_sizes.toDF("b", "devices_b"), "b")
        .select(
            col("a").alias("campaign_a"),
            col("b").alias("campaign_b"),
            "client",
            "devices_a",
            "devices_b",
            "shared_devices",
            (shared / (col("devices_a") + col("devices_b") - shared)).alias("jaccard"),
        )
    )
