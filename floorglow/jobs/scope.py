"""Job scope: the sites and the time period that a run processes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from floorglow.functions.clock import timestamp_ntz_literal, date_literal
from floorglow.operators.joins import join_lookup
from floorglow.operators.readings import SITE
from floorglow.sources.partitions import PartitionScope
from floorglow.sources.tables import DAY_PARTITIONS, Tables


class InvalidScope(ValueError):
    """Raised when a run specifies an unknown client, an unknown campaign or an invalid period."""


@dataclass(frozen=True)
class Period:
    """A time range in the store's local time. A ``None`` start or end leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None
    end_included: bool = True

    def __post_init__(self):
        if self.start and self.end and self.start > self.end:
            raise InvalidScope(
                f"The period starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def of_days(cls, first_day: date | None, last_day: date | None) -> Period:
        """Create a period of full days from ``first_day`` to ``last_day``, inclusive."""
        end = last_day and datetime.combine(last_day + timedelta(days=1), time())
        return cls(
            first_day and datetime.combine(first_day, time()), end, end_included=False
        )

    @classmethod
    def before(cls, run_date: date, num_days: int) -> Period:
        """Create a period covering the ``num_days`` full days before ``run_date``."""
        return cls.of_days(
            run_date - timedelta(days=num_days), run_date - timedelta(days=1)
        )

    def contains(self, column: str = "date_time") -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to the scan."""
        predicate = lit(True)
        if self.start:
            predicate &= col(column) >= timestamp_ntz_literal(self.start)
        if self.end:
            end = timestamp_ntz_literal(self.end)
            predicate &= col(column) <= end if self.end_included else col(column) < end
        return predicate

    def measurements(self, tables: Tables, column: str = "date_time") -> DataFrame:
        """Read the measurements whose event time or load time, as chosen by ``column``, is in the period."""
        first_day, last_day = (
            date_literal(bound.date())
            for bound in (self.start or datetime.min, self.end or datetime.max)
        )
        df = tables.read(
            "measurements",
            DAY_PARTITIONS[column],
            lambda day: day.between(first_day, last_day),
        )
        return df.filter(self.contains(column))

    def without_closing_midnight(self) -> Period:
        """Make the end exclusive if it falls on midnight, so that daily results omit the day starting then."""
        return (
            replace(self, end_included=False)
            if self.end and self.end.time() == time()
            else self
        )

    def days(self) -> list[date] | None:
        """Return the dates from start to end, inclusive, or ``None`` if the period is unbounded."""
        if not (self.start and self.end):
            return None
        return [
            date.fromordinal(ordinal)
            for ordinal in range(self.start.toordinal(), self.end.toordinal() + 1)
        ]

    @property
    def label(self) -> str:
        """The period's label in output paths, such as ``2025-09-26_2025-09-27``."""

        def format_bound(bound: datetime | None) -> str:
            return (
                bound.isoformat().removesuffix("T00:00:00").replace(":", "")
                if bound
                else "open"
            )

        return f"{format_bound(self.start)}_{format_bound(self.end)}"


@dataclass(frozen=True)
class SiteSelection:
    """A site filter by client and/or campaign. Selects all sites if neither is set."""

    client: str | None = None
    campaign: int | None = None

    def listings(self, sensors: DataFrame) -> DataFrame:
        """Filter the sensor registry, or any table with ``client`` and ``id_campaign``, to the selection."""
        if self.client is not None:
            sensors = sensors.filter(col("client") == self.client)
        return (
            sensors
            if self.campaign is None
            else sensors.filter(col("id_campaign") == self.campaign)
        )

    def restrict(self, df: DataFrame, sensors: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``id_campaign`` is a selected site."""
        if self.campaign is not None:
            df = df.filter(col("id_campaign") == self.campaign)
        if self.client is None:
            return df
        sites = self.listings(sensors).select(*SITE).distinct()
        return join_lookup(df, sites, SITE, "left_semi").select(df.columns)

    def owns(
        self, sensors: DataFrame, **partition_values: Sequence | None
    ) -> PartitionScope:
        """Return the selected sites' ``id_campaign`` partitions, limited by ``partition_values`` on other columns."""
        site_ids = None if self.campaign is None else [self.campaign]
        return PartitionScope(
            {"id_campaign": site_ids, **partition_values},
            lambda partitions: self.restrict(partitions, sensors),
        )

    def checked(self, sensors: DataFrame) -> SiteSelection:
        """Validate the selection and return it with the client name normalised to the registry's casing.

        Raises :class:`InvalidScope` if the registry lacks the client, or lacks the campaign for that client.
        """
        resolved = self
        if self.client is not None:
            matches = sensors.filter(lower("client") == lower(lit(self.client)))
            best_match = matches.orderBy(col("client") != self.client, "client").first()
            if best_match is None:
                raise InvalidScope(f"Unknown client: {self.client}")
            resolved = replace(self, client=best_match.client)
        if self.campaign is not None and resolved.listings(sensors).isEmpty():
            raise InvalidScope(f"Unknown campaign: {self.campaign}")
        return resolved

    @property
    def label(self) -> str:
        """The selection's label in report paths."""
        return "_".join(
            "all" if part is None else quote(str(part), safe="")
            for part in (self.client, self.campaign)
        )
