"""Column expressions for codes, numbers and dates. All run in the JVM and never raise on bad input."""

from dustline.functions.dates import (
    month_floor,
    parse_iso_date,
    parse_mdy,
    utc_date,
    year_of,
)
from dustline.functions.numbers import (
    finite,
    first_present,
    is_finite,
    is_sentinel,
    to_double,
    without_sentinel,
)
from dustline.functions.text import (
    blank_to_null,
    clean_cell,
    is_digits,
    na_to_null,
    pad_code,
    partition_value,
    percent_decode,
    squish,
    to_code,
)

__all__ = [
    "blank_to_null",
    "clean_cell",
    "finite",
    "first_present",
    "is_digits",
    "is_finite",
    "is_sentinel",
    "month_floor",
    "na_to_null",
    "pad_code",
    "parse_iso_date",
    "parse_mdy",
    "partition_value",
    "percent_decode",
    "squish",
    "to_code",
    "to_double",
    "utc_date",
    "without_sentinel",
    "year_of",
]
