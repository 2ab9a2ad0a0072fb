"""Write named result tables under a job's output directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from dustline.runtime import files

# Expected table directory entries: output of complete or partial Spark writes, and the report's notice file.
_TABLE_ENTRY = re.compile(
    r"part-|(aqs_param_code|fact_year)=|_(SUCCESS|temporary|started|committed|NOTICE)|\.spark-|\..*\.crc$"
)


def table_to_replace(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of table ``name``. Raise ``FileExistsError`` if it contains anything but job output."""
    path = f"{folder}/{name}"
    unexpected_entries = [
        entry
        for entry in files.list_child_names(spark, path)
        if not _TABLE_ENTRY.match(entry)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Refusing to replace {path}, which holds {unexpected_entries[0]}."
        )
    return path


def save_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name``, overwriting existing output, and read it back."""
    path = table_to_replace(df.sparkSession, folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
