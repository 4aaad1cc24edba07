"""UTC date and time helpers and strict timestamp parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"\A{_DATE_PATTERN}[Tt]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:[Zz]|[+-]{_HOUR_MINUTE_PATTERN})\z"


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and ``instant``."""
    return floor(unix_seconds(instant) / period_seconds)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, 86_400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return timestamp_seconds(period_number(instant, 3_600) * 3_600)


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * 86_400)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def iso_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd date; return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def rfc3339_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with an offset or Z; return null if invalid."""

    def parse_two_digits(position: int) -> Column:
        return substring(text, position, 2).try_cast("long")

    # Parse manually because RFC 3339 allows offsets up to 23:59, while Spark only supports up to 18:00.
    epoch_days = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = when(substring(text, -1, 1).isin("Z", "z"), 0).otherwise(
        sign * (parse_two_digits(-5) * 60 + parse_two_digits(-2))
    )
    epoch_seconds = (
        (epoch_days * 24 + parse_two_digits(12)) * 60
        + parse_two_digits(15)
        - offset_minutes
    ) * 60 + parse_two_digits(18)
    micros = rpad(regexp_extract(text, r"\.(\d+)", 1), 6, "0").try_cast("long")
    return when(
        text.rlike(_RFC_3339_PATTERN),
        timestamp_micros(epoch_seconds * MICROS_PER_SECOND + micros),
    )
