"""Build deduplicated dimension tables from manually maintained site and parameter sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dustline.functions import (
    clean_cell,
    first_present,
    parse_mdy,
    squish,
    to_code,
    to_double,
)
from dustline.operators.filters import drop_missing_keys
from dustline.operators.relational import first_per_key
from dustline.schema import PARAM_DIMENSION, SITE_DIMENSION

# A version's recency date is the first non-null of these columns, which is not necessarily the latest.
RECENCY_DATES = ("data_end_date", "end_date", "data_start_date", "start_date")

_ID_COLUMNS = ("site_id", "site_code", "param_id", "param_code", "aqs_code")


def _cast_codes_to_string(sheet: DataFrame) -> DataFrame:
    """Cast id and code columns to strings, since schema inference may have read them as numbers."""
    numeric_columns = [
        name
        for name, dtype in sheet.dtypes
        if name in _ID_COLUMNS and dtype != "string"
    ]
    return sheet.withColumns({name: to_code(name) for name in numeric_columns})


def parse_site_dates(sheet: DataFrame) -> DataFrame:
    """Parse the four start and end date columns, and add the ``recency_date`` used to rank versions."""
    parsed = sheet.withColumns({name: parse_mdy(name) for name in RECENCY_DATES})
    return parsed.withColumn("recency_date", first_present(*RECENCY_DATES))


def get_latest_site_versions(
    versions: DataFrame, position: Sequence[str] = ("sheet_row",)
) -> DataFrame:
    """Return the latest version of each site per network, breaking ties by the lowest ``position``."""
    return first_per_key(
        versions, ["network", "site_code"], ["-recency_date", "-start_date", *position]
    )


def clean_sites(
    sheets: DataFrame,
    position: Sequence[str] = ("sheet_row",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the site dimension from the cleaned latest version of each site per ``network``.

    Codes are compared as entered. ``keep`` lists additional columns to retain from the selected row.
    """
    versions = parse_site_dates(_cast_codes_to_string(sheets)).withColumn(
        "site_code", clean_cell("site_code")
    )
    latest = get_latest_site_versions(
        drop_missing_keys(versions, "site_code"), position
    )
    cleaned = latest.withColumns(
        {
            "site_id": clean_cell("site_id"),
            "site_name": squish("site_name"),
            "state_code": clean_cell("state_code"),
            "county": clean_cell("county"),
            "latitude": to_double(clean_cell("latitude")),
            "longitude": to_double(clean_cell("longitude")),
            "aqs_site_code": clean_cell("aqs_code"),
        }
    )
    return cleaned.select("network", *SITE_DIMENSION.names, *keep)


def filter_valid_params(params: DataFrame) -> DataFrame:
    """Keep the parameters that have a name and a code in at least one network."""
    has_code = (col("param_code") != "") | (col("aqs_param_code") != "")
    return params.filter(col("param_name").isNotNull() & has_code)


def clean_params(sheet: DataFrame) -> DataFrame:
    """Build the parameter dimension from the first valid sheet row per ``(param_code, aqs_param_code)``."""
    cleaned = (
        _cast_codes_to_string(sheet)
        .withColumns(
            {
                "param_id": clean_cell("param_id"),
                "param_code": clean_cell("param_code"),
                "param_name": squish("param_name"),
                "units": clean_cell("units"),
                "aqs_param_code": clean_cell("aqs_code"),
            }
        )
        .select(PARAM_DIMENSION.names)
    )
    return first_per_key(
        filter_valid_params(cleaned), ["param_code", "aqs_param_code"], ["sheet_row"]
    )
