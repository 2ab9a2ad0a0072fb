"""Date expressions, including parsers for strict ISO fields and free-form spreadsheet cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    trunc,
    unix_seconds,
    when,
    year,
)

from dustline.functions.columns import ColumnLike, as_column

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_NAME = "|".join(f"{name[:3]}|{name}" for name in _MONTHS)
_MONTH_DAY_YEAR = (
    rf"\A[ \t]*(?:([0-9]{{1,2}})|(?=([a-z]{{3}}))(?:{_MONTH_NAME}))"
    r"[-/., ]+([0-9]{1,2})[-/., ]+((?!0000)[0-9]{4}|[0-9]{2})[ \t]*\z"
)

# Regex replacements that convert month-day-year to year-month-day. Two-digit years 69-99 map to 19xx.
_TO_YEAR_FIRST = (
    (_MONTH_DAY_YEAR, "$4-$1$2-$3"),
    (r"\A(69|[7-9][0-9])-", "19$1-"),
    (r"\A([0-9]{2})-", "20$1-"),
)

_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_mdy(text: ColumnLike) -> Column:
    """Parse a month-day-year date such as ``3/4/88`` or ``Mar 4, 1988``, returning null if it is invalid."""
    date_str = regexp_substr(lower(text), lit(_MONTH_DAY_YEAR))
    for pattern, replacement in _TO_YEAR_FIRST:
        date_str = regexp_replace(date_str, pattern, replacement)
    for month_number, month_name in enumerate(_MONTHS, start=1):
        date_str = replace(date_str, lit(month_name[:3]), lit(str(month_number)))
    return date_str.try_cast("date")


def year_of(date: ColumnLike) -> Column:
    return year(date)


def month_floor(date: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
