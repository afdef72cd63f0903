"""Date and time arithmetic in the shop's local wall-clock time.

Sensor timestamps have no time zone. They are represented as whole seconds since 1970-01-01 00:00:00 local
time, so results do not depend on the session time zone or on daylight saving time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    when,
    year,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date | str) -> Column:
    """Return a date, datetime or string as a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``F.lit``, this supports years before 1000, which a reset clock can report."""
    return expr(f"DATE '{day}'")


def is_on_days(days: Iterable[date]) -> Column:
    """Return whether the ``day`` column is in ``days``."""
    return col("day").isin([date_literal(day) for day in days])


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds. Counting from year 1 makes pre-1970 values round down too."""
    return (_to_column(timestamp) - timestamp_ntz_literal("0001-01-01")).cast(
        "long"
    ) - _SECONDS_FROM_YEAR_ONE_TO_1970


def from_epoch_seconds(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_ntz_literal("1970-01-01") + expr(
        "INTERVAL '1' SECOND"
    ) * _to_column(epoch_seconds)


def floor_to_interval(epoch_seconds: Column | str, interval_seconds: int) -> Column:
    """Round ``epoch_seconds`` down to a multiple of ``interval_seconds``, such as the start of the minute or hour."""
    return _to_column(epoch_seconds) - pmod(epoch_seconds, lit(interval_seconds))


def second_of_day(epoch_seconds: Column | str) -> Column:
    """Return the number of seconds since midnight."""
    return pmod(epoch_seconds, lit(DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)").cast("double")


def format_unpadded_date(day: Column | str) -> Column:
    """Format a date for the data exchange files, without zero padding, e.g. ``2025-9-5``."""
    return concat_ws("-", year(day), month(day), dayofmonth(day))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for the data exchange files, appending ``.0`` if it has no fractional seconds."""
    timestamp_str = _to_column(timestamp).cast("string")
    return concat(timestamp_str, when(timestamp_str.contains("."), "").otherwise(".0"))
