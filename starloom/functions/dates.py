"""Date parsing and calendar attributes, all independent of time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName, as_column

# Valid date strings. Group 1 is the local date and time; a zone offset may only follow a time.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_ISO_DATETIME_PATTERN = rf"\A *({_DAY}(?:{_TIME}|(?= *\z))){_ZONE}? *\z"
# Fast path for the two common formats, which need no trimming and are range-checked by Spark's cast.
_SIMPLE_DATETIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?+\z"

# Additional date formats that callers can select by name.
DATE_FORMATS = {
    "MM/DD/YYYY": r"(?<month>[0-9]{2})/(?<day>[0-9]{2})/(?<year>[0-9]{4})",
    "DD/MM/YYYY": r"(?<day>[0-9]{2})/(?<month>[0-9]{2})/(?<year>[0-9]{4})",
    "DD.MM.YYYY": r"(?<day>[0-9]{2})\.(?<month>[0-9]{2})\.(?<year>[0-9]{4})",
    "YYYY/MM/DD": r"(?<year>[0-9]{4})/(?<month>[0-9]{2})/(?<day>[0-9]{2})",
    "YYYYMMDD": r"(?<year>[0-9]{4})(?<month>[0-9]{2})(?<day>[0-9]{2})",
}


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date string as ``timestamp_ntz``. Invalid input returns null and never raises.

    Accepts ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM[:SS[.fraction]]``,
    ignoring surrounding spaces. A zone offset after the time is dropped without conversion.
    """
    # Spark's cast alone would also accept '2021', '2021-1-2' and named zones.
    text = as_column(text)
    local_part = F.nullif(F.regexp_extract(text, _ISO_DATETIME_PATTERN, 1), F.lit(""))
    return (
        F.when(text.rlike(_SIMPLE_DATETIME_PATTERN), text)
        .otherwise(local_part)
        .try_cast("timestamp_ntz")
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date using the rules of `parse_timestamp`, returning null if invalid."""
    return parse_timestamp(text).cast("date")


def parse_date_formats(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Try the given `DATE_FORMATS` in order and return the first valid date, or null."""
    parsed_dates = []
    for date_format in formats:
        pattern = rf"\A *{DATE_FORMATS[date_format]} *\z"
        iso_text = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
        parsed_dates.append(
            F.when(F.regexp_like(text, F.lit(pattern)), parse_day(iso_text))
        )
    return F.coalesce(*parsed_dates)


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_week(day: ColumnOrName) -> Column:
    """Return the ISO 8601 week (1-53). Dates near New Year can fall in the adjacent year's week."""
    return F.weekofyear(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def date_parts(day: ColumnOrName) -> list[Column]:
    """Return a date's calendar attributes, aliased to the date dimension's column names."""
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        iso_week(day).alias("week"),
        F.dayofmonth(day).alias("day"),
        iso_weekday(day).alias("dayofweek"),
    ]


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(day) * 12 + F.month(day)
