"""Read and write dimensions as gzip CSV compatible with spreadsheets and other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from dustline.functions.text import MISSING_TEXT
from dustline.sources.outputs import table_to_replace

# Use standard CSV quoting instead of Spark's backslash escapes, and disable trimming, so strings round-trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_dimension_csv(dimension: DataFrame, folder: str, name: str) -> str:
    """Write the dimension ``name`` under ``folder``, overwriting existing output, and return its path.

    Nulls are written as empty fields, and fields are quoted only when necessary.
    """
    path = table_to_replace(dimension.sparkSession, folder, name)
    dimension.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", compression="gzip"
    )
    return path


def read_dimension_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dimension whose header must match ``schema``. Empty fields and ``NA`` are read as null."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, string_schema, multiLine=True, enforceSchema=False
    )
    cast_template = "try_cast(if(`{0}` IN ('', '{1}'), NULL, `{0}`) AS {2}) AS `{0}`"
    return raw_df.selectExpr(
        *(
            cast_template.format(
                field.name, MISSING_TEXT, field.dataType.simpleString()
            )
            for field in schema
        )
    )
