"""Ingest xlsx workbooks in parallel, reading all cell values as strings."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dustline.runtime.scratch import materialize
from dustline.runtime.session import ship_library
from dustline.sources.xlsx import first_sheet_rows

# Mappings from the networks' workbook headers to output column names.
SITE_HEADERS = {
    "SiteID": "site_id",
    "SiteCode": "site_code",
    "SiteName": "site_name",
    "Country": "country",
    "State": "state_code",
    "County": "county",
    "AQSCode": "aqs_code",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "StartDate": "start_date",
    "EndDate": "end_date",
    "DataStartDate": "data_start_date",
    "DataEndDate": "data_end_date",
}
PARAM_HEADERS = {
    "ParamID": "param_id",
    "ParamCode": "param_code",
    "ParamName": "param_name",
    "Units": "units",
    "AQSCode": "aqs_code",
}

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Sheets:
    """Parsed rows from valid workbooks, and rejected workbooks with their rejection ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def scan_workbooks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load the xlsx files at or under ``paths`` as ``workbook_path`` and ``xlsx_bytes`` columns."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    )
    return files_df.select(
        col("path").alias("workbook_path"), col("content").alias("xlsx_bytes")
    )


def read_workbooks(
    workbooks: DataFrame, headers: Mapping[str, str] = SITE_HEADERS
) -> Sheets:
    """Parse the first sheet of each ``xlsx_bytes`` value, locating columns by its header row.

    Each output row includes its ``sheet_row`` and the workbook's other columns. A workbook that is
    unreadable or missing a required header is rejected in full without failing the job.
    """
    spark = workbooks.sparkSession
    ship_library(spark)
    schema = StructType(list(workbooks.drop("xlsx_bytes").schema)).add(
        "sheet_row", "long"
    )
    for name in (*headers.values(), "reason"):
        schema.add(name, "string")

    # Parsing costs far more than reading, so repartition even small inputs to use every core.
    parallelism = spark.sparkContext.defaultParallelism
    if workbooks.rdd.getNumPartitions() < parallelism:
        workbooks = workbooks.repartition(parallelism)
    parsed = materialize(
        workbooks.mapInArrow(partial(_parse_batches, headers=dict(headers)), schema)
    )
    return Sheets(
        rows=parsed.filter(col("reason").isNull()).drop("reason"),
        rejected=parsed.filter(col("reason").isNotNull()).drop(
            "sheet_row", *headers.values()
        ),
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], headers: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    names = ["sheet_row", *headers.values(), "reason"]
    types = [pa.int64(), *[pa.string()] * (len(names) - 1)]
    for batch in batches:
        metadata = batch.drop_columns("xlsx_bytes")
        workbook_indices, rows = [], []
        for workbook_index, content in enumerate(batch["xlsx_bytes"]):
            parsed = _parse_workbook(content.as_py(), list(headers))
            rows += parsed
            workbook_indices += [workbook_index] * len(parsed)
            if len(rows) >= _ROWS_PER_BATCH or (
                rows and workbook_index == len(batch) - 1
            ):
                arrays = [
                    pa.array(column, data_type)
                    for column, data_type in zip(zip(*rows), types)
                ]
                yield pa.record_batch(
                    [*metadata.take(workbook_indices).columns, *arrays],
                    names=[*metadata.schema.names, *names],
                )
                workbook_indices, rows = [], []


def _parse_workbook(content: bytes, headers: list[str]) -> list[tuple]:
    """Return the first sheet's data rows, or a single row containing only the rejection reason."""
    null_fields = (None,) * (len(headers) + 1)
    try:
        sheet = dict(first_sheet_rows(content))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise almost any exception from the zip, zlib and XML modules.
        return [(*null_fields, f"unreadable: {error!r}")]

    positions = {
        header: column
        for column, header in sorted(sheet.pop(1, {}).items(), reverse=True)
    }
    missing = [header for header in headers if header not in positions]
    if missing:
        return [(*null_fields, f"missing headers: {', '.join(missing)}")]
    values_by_row = {
        row_number: [cells.get(positions[header]) for header in headers]
        for row_number, cells in sheet.items()
    }
    return [
        (row_number, *values, None)
        for row_number, values in values_by_row.items()
        if any(values)
    ]
