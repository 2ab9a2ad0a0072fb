"""Constants, keys and explicit schemas shared by all jobs.

Schemas are declared explicitly because schema inference parses codes as numbers and drops
their leading zeros.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CSN = "CSN"
IMPROVE = "IMPROVE"
NETWORKS = (CSN, IMPROVE)

# Column that identifies the measured parameter in each network's feed.
FEED_CODE_COLUMN = {CSN: "aqs_param_code", IMPROVE: "param_code"}

# Elements included in the study, listed in the parameter sheet as "<Element> (Fine)".
ELEMENTS = (
    "Aluminum",
    "Arsenic",
    "Bromine",
    "Calcium",
    "Chlorine",
    "Chromium",
    "Copper",
    "Iron",
    "Potassium",
    "Magnesium",
    "Manganese",
    "Sodium",
    "Nickel",
    "Phosphorus",
    "Rubidium",
    "Selenium",
    "Silicon",
    "Strontium",
    "Titanium",
    "Vanadium",
    "Zinc",
    "Zirconium",
)
ELEMENT_COLUMNS = {f"{element} (Fine)": element.lower() for element in ELEMENTS}
ELEMENT_NAMES = tuple(ELEMENT_COLUMNS)

# Sentinel values that the networks use for missing data.
SENTINELS = (-999.0, -777.0)

SITE_CODE_WIDTH = 9
DEFAULT_SEED = 2025

# Subset used for audits and initial models; about a third of it is below the detection limit.
CHLORINE_NAME = "Chlorine (Fine)"
CHLORINE_CODE = "88115"
STUDY_YEAR = 2021

SITE_DAY = ("site_code", "fact_date")
MEASUREMENT_KEY = (*SITE_DAY, "param_name", "aqs_param_code", "units", "network")
PARTITION_KEY = ("aqs_param_code", "fact_year")
AUDIT_KEY = (*SITE_DAY, "aqs_param_code", "poc")


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT, _NUMBER = StringType(), DoubleType()

READINGS = _schema(
    site_code=_TEXT,
    fact_date=DateType(),
    param_name=_TEXT,
    aqs_param_code=_TEXT,
    units=_TEXT,
    network=_TEXT,
    poc=_TEXT,
    fact_value=_NUMBER,
    mdl=_NUMBER,
    longitude=_NUMBER,
    latitude=_NUMBER,
)

MEASUREMENTS = StructType([*READINGS.fields, StructField("fact_year", IntegerType())])

SITE_DIMENSION = _schema(
    site_id=_TEXT,
    site_code=_TEXT,
    site_name=_TEXT,
    state_code=_TEXT,
    county=_TEXT,
    latitude=_NUMBER,
    longitude=_NUMBER,
    aqs_site_code=_TEXT,
)

PARAM_DIMENSION = _schema(
    sheet_row=LongType(),
    param_id=_TEXT,
    param_code=_TEXT,
    param_name=_TEXT,
    units=_TEXT,
    aqs_param_code=_TEXT,
)


def feed_schema(network: str) -> StructType:
    """Return the read schema for a network's raw feed, limited to the columns that jobs use."""
    return _schema(
        site_code=_TEXT,
        poc=_TEXT,
        fact_date=DateType(),
        **{FEED_CODE_COLUMN[network]: _TEXT},
        units=_TEXT,
        fact_value=_NUMBER,
        mdl=_NUMBER,
        delivered_at=TimestampType(),
    )
