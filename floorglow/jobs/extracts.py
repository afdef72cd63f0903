"""Extract jobs that export raw measurements to files and load received files into typed tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    mode,
    sequence,
    url_decode,
    url_encode,
)

from floorglow.functions.clock import HOUR, timestamp_ntz_literal, seconds_between
from floorglow.jobs.scope import InvalidScope, Period, SiteSelection
from floorglow.operators.presence import present_readings
from floorglow.operators.readings import (
    SENSOR,
    SITE,
    assign_by_registry,
    get_registered_sensors,
    readings,
)
from floorglow.session import bounded_tasks, joins_in_place, materialise
from floorglow.sources.csv_files import EXTRACT_LAYOUT, read_csv, write_csv
from floorglow.sources.extract_lines import bad_lines, good_lines, parse_lines
from floorglow.sources.folders import Folder
from floorglow.sources.partitions import (
    PartitionScope,
    read_partitions,
    rebalance,
    replace_partitions,
    write_report,
)
from floorglow.sources.tables import Tables

SLICE_ROWS_SCHEMA = "id_campaign bigint, id_sensor string, mac_address string, date_time timestamp_ntz, rssi int"


@dataclass(frozen=True)
class ClientCsvDataset:
    """A run's CSV output under ``root``, partitioned by ``client``, ``id_campaign`` (if ``per_site``) and ``period``."""

    root: str
    layout: str
    selection: SiteSelection
    period: Period
    per_site: bool = False

    def _folders(self) -> dict[str, str]:
        return {
            "client": "string",
            **({"id_campaign": "bigint"} if self.per_site else {}),
            "period": "string",
        }

    def _owned(self) -> PartitionScope:
        """Return this run's partition scope. Client names are URL-encoded to be valid on any file system."""
        client = self.selection.client
        campaign = self.selection.campaign
        # Match Spark's url_encode, which differs from Python's quote_plus for "*" and "~".
        clients = (
            None
            if client is None
            else [quote_plus(client, safe="*").replace("~", "%7E")]
        )
        campaigns = None if campaign is None else [campaign]
        return PartitionScope(
            {"client": clients, "id_campaign": campaigns, "period": [self.period.label]}
        )

    def write(self, rows: DataFrame, together: bool = False) -> None:
        """Overwrite only this run's partitions. Set ``together`` if ``rows`` are already co-located by partition."""
        partition_cols = list(self._folders())
        output_df = rows.withColumns(
            {"client": url_encode("client"), "period": lit(self.period.label)}
        )
        write_csv(
            output_df if together else rebalance(output_df, *partition_cols),
            self.root,
            self.layout,
            partition_cols,
            self._owned(),
        )
        Folder(rows.sparkSession, f"{self.root}/_periods/{self.period.label}").create()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this run's partitions, which may be empty. Raise ``InvalidScope`` if the period was never written."""
        marker_dir = Folder(spark, f"{self.root}/_periods")
        if not marker_dir.exists(self.period.label):
            raise InvalidScope(
                f"{self.root} holds no files for {self.period.label}; latest: {marker_dir.names()[-3:]}"
            )
        partition_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._folders().items()
        )
        path_patterns = self._owned().patterns(spark, self.root, list(self._folders()))
        stored_df = read_csv(
            spark, self.root, self.layout, partition_schema, only=path_patterns
        )
        return stored_df.withColumn(
            "client", url_decode(coalesce("client", lit("")))
        ).drop("period")


def read_period_readings(tables: Tables, period: Period) -> DataFrame:
    """Return a period's readings for the extract jobs, regardless of the site id recorded on them."""
    return readings(period.measurements(tables).drop("loaded_at"), need_site=False)


def client_extract(tables: Tables, client: str | None, period: Period) -> DataFrame:
    """Return readings of in-store devices with visit numbers, treating all of a client's sensors as one shop."""
    registry_df = get_registered_sensors(
        SiteSelection(client).listings(tables["sensors"]), "client"
    )
    return present_readings(
        read_period_readings(tables, period), registry_df, ["client"]
    )


def run_visit_extract(
    tables: Tables,
    out: str,
    client: str | None = None,
    campaign: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    shoppers_only: bool = False,
    net_stays: bool = True,
) -> DataFrame:
    """Write each site's visit extract for a period (both ends inclusive) and return the written rows.

    The extract contains readings of in-store devices, excluding staff and equipment if ``shoppers_only`` is set.
    If ``net_stays`` is false, that filter counts the gap before a visit as dwell time. The sensor registry maps sensors
    to sites; a site registered to several clients is assigned to the one with the most registry entries.
    """
    selection = SiteSelection(client, campaign)
    period = Period(start, end)
    sensors_df = tables["sensors"]
    site_clients_df = (
        selection.listings(sensors_df)
        .groupBy(*SITE)
        .agg(mode("client", deterministic=True).alias("client"))
    )
    registry_df = get_registered_sensors(sensors_df).join(
        site_clients_df.fillna({"client": ""}), SITE
    )
    dataset = ClientCsvDataset(out, EXTRACT_LAYOUT, selection, period, per_site=True)
    readings_df = read_period_readings(tables, period)
    with bounded_tasks(readings_df):
        in_store_df = present_readings(
            readings_df,
            registry_df,
            [*SITE, "client"],
            shoppers_only,
            net_stays,
            by_owner=True,
        )
        with joins_in_place(tables.spark):
            dataset.write(in_store_df, together=True)
    return dataset.read(tables.spark)


def read_visit_extract(
    spark: SparkSession, folder: str, selection: SiteSelection, period: Period
) -> DataFrame:
    """Read the rows that :func:`run_visit_extract` wrote to ``folder`` for a period."""
    return ClientCsvDataset(
        folder, EXTRACT_LAYOUT, selection, period, per_site=True
    ).read(spark)


def run_client_extract(
    tables: Tables,
    out: str,
    client: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write each client's visit extract for a period (end exclusive) and return the written rows."""
    period = Period(start, end, end_included=False)
    dataset = ClientCsvDataset(out, EXTRACT_LAYOUT, SiteSelection(client), period)
    with bounded_tasks(period.measurements(tables)):
        dataset.write(client_extract(tables, client, period))
    return dataset.read(tables.spark)


def run_pull(
    tables: Tables,
    out: str,
    client: str | None = None,
    campaign: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Export a period's raw measurements (both ends inclusive), once per client and site registered for the sensor."""
    selection = SiteSelection(client, campaign)
    period = Period(start, end)
    registry_df = (
        selection.listings(tables["sensors"])
        .filter(isnotnull("id_campaign"))
        .select("client", *SENSOR)
    )
    columns = [
        "client",
        *SENSOR,
        "mac_address",
        "date_time",
        "rssi",
        "stamped_campaign",
        "vendor",
    ]
    measurements_df = assign_by_registry(
        period.measurements(tables), registry_df.distinct()
    ).select(columns)
    run_id = f"{selection.label}_{period.label}"
    write_report(measurements_df, out, run_id)
    written_df = read_partitions(
        tables.spark, out, measurements_df.withColumn("run", lit(run_id)).schema
    )
    return written_df.filter(col("run") == run_id).drop("run")


def run_hourly_slices(
    tables: Tables,
    out: str,
    start: datetime,
    end: datetime,
    client: str | None = None,
    campaign: int | None = None,
) -> DataFrame:
    """Write the registered sensors' measurements for the complete hours from ``start`` to ``end`` as one table.

    Returns summary statistics per sensor and hour, including empty hours, computed from the written data.
    """
    num_hours = (end - start) // timedelta(hours=1)
    selection = SiteSelection(client, campaign)
    period = Period(start, start + timedelta(hours=num_hours), end_included=False)
    registry_df = get_registered_sensors(selection.listings(tables["sensors"]))
    run_id = f"{selection.label}_{period.label}"
    measurements_df = period.measurements(tables).select(
        "id_sensor", "mac_address", "date_time", "rssi"
    )
    write_report(
        assign_by_registry(measurements_df, registry_df).select(
            *SITE, *measurements_df.columns
        ),
        out,
        run_id,
    )

    hourly_stats_df = (
        read_partitions(tables.spark, out, f"{SLICE_ROWS_SCHEMA}, run string")
        .filter(col("run") == run_id)
        .groupBy(
            *SENSOR,
            floor(
                seconds_between(timestamp_ntz_literal(start), "date_time") / HOUR
            ).alias("hour"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("mac_address").alias("devices"),
            avg("rssi").alias("mean_rssi"),
        )
    )
    hour_offset = explode(F.slice(sequence(lit(0), lit(num_hours)), 1, num_hours))
    sensor_hours_df = registry_df.withColumn("hour", hour_offset)
    one_hour = expr("INTERVAL '1' HOUR")
    slice_start = timestamp_ntz_literal(start) + one_hour * col("hour")
    return (
        sensor_hours_df.join(hourly_stats_df, [*SENSOR, "hour"], "left")
        .fillna(0, ["row_count", "devices"])
        .select(
            *SENSOR,
            slice_start.alias("slice_start"),
            (slice_start + one_hour).alias("slice_end"),
            "row_count",
            "devices",
            "mean_rssi",
        )
    )


def run_extract_load(tables: Tables, out: str, load: str = "all") -> DataFrame:
    """Parse received extract lines, writing valid ones to ``lines/`` and invalid ones to ``quarantine/``.

    Returns every line with its status. Valid lines are partitioned by site, day and ``load``, so several loads can
    cover the same day and rerunning a load overwrites only its own partitions.
    """
    parsed_df = materialise(parse_lines(tables["extract_lines"]))
    valid_df = rebalance(good_lines(parsed_df), *SITE).withColumn("load", lit(load))
    replace_partitions(
        valid_df,
        f"{out}/lines",
        [*SITE, "day", "load"],
        PartitionScope({"load": [load]}),
    )
    write_report(bad_lines(parsed_df), f"{out}/quarantine", load)
    return parsed_df.drop("raw_line")
