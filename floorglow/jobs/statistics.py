"""Jobs that produce and consume per-sensor statistics."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from floorglow.jobs.extracts import ClientCsvDataset, client_extract, read_visit_extract
from floorglow.jobs.scope import Period, SiteSelection
from floorglow.operators.outliers import trim_by_percentile
from floorglow.operators.readings import SENSOR, SITE, get_registered_sensors, sightings
from floorglow.operators.sensor_stats import (
    LOOKBACK_DAYS,
    build_extract_contacts,
    build_frame_contacts,
    join_sensor_positions,
    build_filtered_contacts,
    summarise_days_and_period,
    summarise_sensors,
    find_unplaced_sensors,
)
from floorglow.session import materialise, repartition_across_cores
from floorglow.sources.csv_files import (
    DAILY_STATS_LAYOUT,
    PERIOD_STATS_LAYOUT,
    read_csv,
    write_csv,
)
from floorglow.sources.extract_lines import good_lines_by_second
from floorglow.sources.partitions import write_report
from floorglow.sources.tables import Tables


class SensorStats(NamedTuple):
    """Per-sensor statistics at two granularities: the whole ``period`` and ``daily``."""

    period: DataFrame
    daily: DataFrame

    @classmethod
    def split(cls, combined_df: DataFrame) -> SensorStats:
        """Materialise combined statistics and split them into period rows (null ``day``) and daily rows."""
        combined_df = materialise(combined_df)
        return cls(
            period=combined_df.filter("day IS NULL").drop("day"),
            daily=combined_df.filter("day IS NOT NULL"),
        )


def compute_placed_sensor_stats(
    contacts: DataFrame, positions: DataFrame
) -> SensorStats:
    """Compute statistics for the sensors that have a position, and add their coordinates."""
    return SensorStats(
        *(
            join_sensor_positions(summarise_sensors(contacts, keys), positions)
            for keys in (SENSOR, [*SENSOR, "day"])
        )
    )


def compute_extract_stats(
    tables: Tables,
    selection: SiteSelection = SiteSelection(),
    period: Period = Period(),
    extracts_dir: str | None = None,
) -> SensorStats:
    """Compute the statistics used to render maps and train models.

    Reads the valid lines of ``extract_lines`` or, if ``extracts_dir`` is given, the files that the visit extract
    wrote there for the same selection and period.
    """
    if extracts_dir is None:
        df = good_lines_by_second(
            selection.restrict(tables["extract_lines"], tables["sensors"])
        )
        partition_cols = ["stamp"]
    else:
        df = read_visit_extract(tables.spark, extracts_dir, selection, period)
        partition_cols = []
    return compute_placed_sensor_stats(
        build_extract_contacts(df.filter(period.contains()), dealt_by=partition_cols),
        tables["sensor_positions"],
    )


def load_lookback_contacts(
    tables: Tables, selection: SiteSelection, period: Period, days_apart: bool = False
) -> DataFrame:
    """Load the filtered contacts for a period, mapping sensors to sites through the registry."""
    registered_sensors = get_registered_sensors(
        selection.restrict(tables["sensors"], tables["sensors"])
    )
    return build_filtered_contacts(
        sightings(period.measurements(tables), need_site=False),
        registered_sensors,
        days_apart,
    )


def run_screened_stats(
    tables: Tables,
    out: str,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    client: str | None = None,
    campaign: int | None = None,
) -> SensorStats:
    """Write period and daily lookback statistics, excluding equipment, employees, onlookers and outliers."""
    selection = SiteSelection(client, campaign)
    period = Period.before(run_date, lookback_days)
    contacts = load_lookback_contacts(tables, selection, period)
    stats = SensorStats.split(
        join_sensor_positions(
            summarise_days_and_period(contacts, SENSOR), tables["sensor_positions"]
        )
    )
    for name, df in stats._asdict().items():
        write_report(df, f"{out}/{name}", f"{selection.label}_{period.label}")
    return stats


def _get_export_datasets(
    root: str, selection: SiteSelection, period: Period
) -> dict[str, ClientCsvDataset]:
    layouts = {"period": PERIOD_STATS_LAYOUT, "daily": DAILY_STATS_LAYOUT}
    return {
        name: ClientCsvDataset(f"{root}/{name}", layout, selection, period)
        for name, layout in layouts.items()
    }


def run_stats_export(
    tables: Tables,
    out: str,
    client: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> SensorStats:
    """Compute each client's statistics directly from raw measurements, write them as CSV and return them."""
    period = Period(start, end, end_included=False)
    contacts = build_frame_contacts(client_extract(tables, client, period), "client")
    stats = SensorStats.split(
        summarise_days_and_period(contacts, ["client", "id_sensor"])
    )
    for name, dataset in _get_export_datasets(
        out, SiteSelection(client), period
    ).items():
        dataset.write(getattr(stats, name))
    return stats


def write_stats_files(sensor_days: DataFrame, output_dir: str) -> None:
    """Write archived statistics as daily statistics CSV files, partitioned by site."""
    write_csv(
        repartition_across_cores(
            sensor_days.withColumnRenamed("stat_date", "day"), *SITE
        ),
        output_dir,
        DAILY_STATS_LAYOUT,
        SITE,
    )


def run_locate_stats(tables: Tables, out: str, files: str) -> DataFrame:
    """Join daily statistics files to sensor positions; write matches to ``located/``, the rest to ``unplaced/``."""
    stats = read_csv(tables.spark, files, DAILY_STATS_LAYOUT, "id_campaign bigint")
    stats = materialise(stats.withColumnRenamed("day", "stat_date"))
    located = join_sensor_positions(stats, tables["sensor_positions"])
    write_report(located, f"{out}/located", "all")
    write_report(
        find_unplaced_sensors(stats, tables["sensor_positions"]),
        f"{out}/unplaced",
        "all",
    )
    return located


def run_locate_export(
    tables: Tables,
    out: str,
    export: str,
    client: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> SensorStats:
    """Join exported period and daily statistics to sensor positions at each of the client's sites, and write them."""
    selection = SiteSelection(client)
    period = Period(start, end, end_included=False)
    site_clients = tables["campaigns"].select(*SITE, "client")
    positions = (
        tables["sensor_positions"].select(*SENSOR, "x", "y").join(site_clients, SITE)
    )
    located = {}
    for name, dataset in _get_export_datasets(export, selection, period).items():
        located[name] = materialise(
            dataset.read(tables.spark).join(positions, ["client", "id_sensor"])
        )
        write_report(
            located[name], f"{out}/{name}", f"{selection.label}_{period.label}"
        )
    return SensorStats(**located)


def run_percentile_trim(tables: Tables, out: str, percent: float = 95) -> DataFrame:
    """Write the measurements within the central ``percent`` of their site's signals; return a per-sensor summary."""
    trimmed_df, summary_df = trim_by_percentile(tables["measurements"], percent)
    write_report(trimmed_df, out, f"central_{percent:g}")
    return summary_df
