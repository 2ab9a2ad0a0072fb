"""Column expressions for normalizing codes and free-form text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    try_url_decode,
    typeof,
    when,
)

from dustline.functions.columns import ColumnLike, as_column
from dustline.schema import SITE_CODE_WIDTH

# Missing-value marker used in delimited files.
MISSING_TEXT = "NA"

# Directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_digits(text: ColumnLike) -> Column:
    """Check whether the text contains only ASCII digits. Null and empty strings return false."""
    return coalesce(as_column(text).rlike(r"\A[0-9]+\z"), lit(False))


def pad_code(code: ColumnLike, width: int = SITE_CODE_WIDTH) -> Column:
    """Left-pad an all-digit code with zeros to ``width``. Longer and non-numeric codes are unchanged."""
    code = as_column(code)
    # The two cheap checks short-circuit the regex for most codes; ":" follows "9" in ASCII.
    needs_padding = (octet_length(code) < width) & (code < ":") & is_digits(code)
    return when(needs_padding, lpad(code, width, "0")).otherwise(code)


def to_code(value: ColumnLike) -> Column:
    """Cast an identifier of any type to string, formatting integral floats without an exponent or fraction."""
    value = as_column(value)
    text = value.cast("string")
    double_value = text.try_cast("double")
    long_value = double_value.try_cast("long")
    return when(
        typeof(value).isin("float", "double") & (long_value == double_value),
        long_value.cast("string"),
    ).otherwise(text)


def blank_to_null(text: ColumnLike) -> Column:
    text = as_column(text)
    return when(text != "", text)


def na_to_null(text: ColumnLike) -> Column:
    """Replace the missing-value markers of delimited files (empty string and ``NA``) with null."""
    text = as_column(text)
    return when(~text.isin("", MISSING_TEXT), text)


def clean_cell(text: ColumnLike) -> Column:
    """Trim spaces and tabs from a spreadsheet cell, returning null if the result is empty."""
    return blank_to_null(btrim(as_column(text), lit(" \t")))


def squish(text: ColumnLike) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim, returning null if the result is empty."""
    return blank_to_null(trim(regexp_replace(as_column(text), r"(?U)\s+", " ")))


def percent_decode(text: ColumnLike) -> Column:
    """Decode ``%XX`` escapes in a path, treating plus signs as literals."""
    text = as_column(text)
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def partition_value(path: ColumnLike, key: str) -> Column:
    """Extract the value of a path's innermost ``key=value`` directory, or null if there is none."""
    encoded_value = regexp_extract(
        as_column(path), rf"\A(?:.*/)?{re.escape(key)}=([^/]*)", 1
    )
    return when(~encoded_value.isin("", NULL_PARTITION), percent_decode(encoded_value))
