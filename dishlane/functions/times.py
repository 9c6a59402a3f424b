"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Supported timestamp formats: 2021-03-07 09:16:05 and 3/7/2021 9:16 (month first).
_YEAR_FIRST = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a string as a UTC timestamp. Return null for an invalid value or unsupported format."""
    normalized = F.when(text.rlike(_YEAR_FIRST), text).when(
        text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2 $4:00")
    )
    return F.concat(normalized, F.lit("Z")).try_cast("timestamp")


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")


def days_until(instant: Column, day: date) -> Column:
    """Count 24-hour periods (not calendar days) from ``instant`` to the start of ``day``, rounding down."""
    return F.floor(
        (F.unix_micros(start_of_day(day)) - F.unix_micros(instant)) / MICROS_PER_DAY
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the UTC month of a timestamp, formatted as ``yyyy-MM``."""
    return F.date_format(utc_date(instant), "yyyy-MM")
