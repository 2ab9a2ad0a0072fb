"""Read pipe-delimited feed downloads, parsing each according to its own header.

Spark's CSV reader maps columns by position across all files and cannot report why a line is malformed.
Instead, files are scanned as text (large ones in multiple splits) and each line is joined to the column
positions from its file's header. Validated lines are materialized once and reused for all outputs.

A download is either a single file or a ``file_name=<name>`` directory of consecutive part files,
ordered by name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    get,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    substring_index,
    trim,
    when,
)

from dustline.functions import (
    na_to_null,
    parse_iso_date,
    partition_value,
    percent_decode,
    to_double,
)
from dustline.operators.harmonize import FEED_COLUMNS
from dustline.operators.relational import first_per_key, union_by_name
from dustline.operators.skew import HotKeys
from dustline.runtime.scratch import materialize_and_check_size, materialize_as_parquet
from dustline.schema import CSN, IMPROVE

# Required source headers, keyed by output column name.
FEED_HEADERS = {
    "site_code": "SiteCode",
    "poc": "POC",
    "fact_date": "FactDate",
    "units": "Units",
    "fact_value": "FactValue",
    "mdl": "MDL",
}
# The parameter code header also identifies the network; IMPROVE takes precedence if a file has both.
CODE_HEADERS = {IMPROVE: "ParamCode", CSN: "AQSParamCode"}

# Rejection reasons, in the order the validation rules are applied.
REJECTION_REASONS = ("bad_header", "bad_field_count", "bad_date", "bad_number")

# A lone carriage return must not end a line. The reader itself drops a leading byte-order mark.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class FeedFiles:
    """Parse results: typed ``accepted`` rows, ``rejected`` lines with reasons, and per-file counts in ``account``."""

    accepted: DataFrame
    rejected: DataFrame
    account: DataFrame


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the downloads at or under ``paths`` as text lines with source file metadata."""
    return _with_source_metadata(spark.read.options(**_TEXT_OPTIONS).text(paths))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, with the same schema as :func:`scan_lines`."""
    trigger_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _with_source_metadata(
        spark.readStream.options(**_TEXT_OPTIONS, **trigger_options).text(folder)
    )


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    line = col("value")
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def read_feed(spark: SparkSession, paths: str | list[str]) -> FeedFiles:
    """Read the downloads at or under ``paths`` as one typed table."""
    return parse_feed(scan_lines(spark, paths))


def parse_feed(lines: DataFrame, headers: DataFrame | None = None) -> FeedFiles:
    """Parse and validate the lines returned by :func:`scan_lines`, skipping empty lines.

    Fields are trimmed, and empty or ``NA`` values become null. Codes and sentinels are unchanged.
    Pass ``headers`` from :func:`resolve_part_headers` if ``lines`` covers only some parts of a download.
    """
    parts, can_broadcast = materialize_and_check_size(
        _with_column_positions(
            resolve_part_headers(get_first_lines(lines)) if headers is None else headers
        )
    )
    hot_keys = (
        HotKeys(["path"], None) if can_broadcast else HotKeys.find(lines, ["path"])
    )
    validated = _parse_and_validate(
        hot_keys.join(lines.filter(col("line") != ""), parts)
    )
    is_rejected = col("reason").isNotNull()
    rejected_line = when(is_rejected, col("line")).alias("line")
    validated = materialize_as_parquet(
        validated.select("file_name", *FEED_COLUMNS, "reason", rejected_line), "lines"
    )

    # Header lines always fail validation, so removing one copy of each from the rejected lines is enough.
    rejection_columns = ["file_name", "reason", "line"]
    header_lines = _parse_and_validate(
        parts.filter("has_header").withColumn("line", col("header"))
    ).select(rejection_columns)
    accepted = validated.filter(~is_rejected).select("file_name", *FEED_COLUMNS)
    rejected = (
        validated.filter(is_rejected).select(rejection_columns).exceptAll(header_lines)
    )
    return FeedFiles(accepted, rejected, _summarize_files(accepted, rejected, parts))


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each physical file's ``path``, its download's ``file_name``, and its first line as ``opening``."""
    first_lines = first_per_key(
        lines.filter(col("block_start") == 0).withColumn(
            "position", monotonically_increasing_id()
        ),
        ["path"],
        [col("line") == "", "position"],
    )
    path = percent_decode("path")
    file_name = coalesce(
        partition_value(path, "file_name"), substring_index(path, "/", -1)
    )
    return first_lines.select(
        "path", file_name.alias("file_name"), col("line").alias("opening")
    )


def resolve_part_headers(first_lines: DataFrame) -> DataFrame:
    """Add the download's ``header`` to each part file, and flag the part containing it with ``has_header``."""
    window = Window.partitionBy("file_name").orderBy(
        col("opening") == "", length("path"), "path"
    )
    has_header = (row_number().over(window) == 1) & (col("opening") != "")
    return first_lines.withColumns(
        {"header": first("opening").over(window), "has_header": has_header}
    )


def _with_column_positions(parts: DataFrame) -> DataFrame:
    """Add each column's 1-based header position, plus the network, field count and header validity."""

    def position_of(header: str) -> Column:
        return array_position(_split_fields("header"), header).cast("int")

    is_improve = position_of(CODE_HEADERS[IMPROVE]) > 0
    positions = {
        f"{column}_at": position_of(header) for column, header in FEED_HEADERS.items()
    }
    positions["feed_code_at"] = when(
        is_improve, position_of(CODE_HEADERS[IMPROVE])
    ).otherwise(position_of(CODE_HEADERS[CSN]))
    return parts.withColumns(positions).withColumns(
        {
            "network": when(is_improve, IMPROVE).otherwise(CSN),
            "n_fields": size(_split_fields("header")),
            "header_ok": least(*positions) > 0,
        }
    )


def _split_fields(column: str) -> Column:
    return split(column, r"\|", -1)


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    """Add the typed columns and a rejection ``reason``, which is null for valid lines."""
    parsers = {"fact_date": parse_iso_date, "fact_value": to_double, "mdl": to_double}
    fields_df = lines.withColumn("fields", _split_fields("line")).withColumns(
        {
            column: na_to_null(trim(get("fields", col(f"{column}_at") - 1)))
            for column in (*FEED_HEADERS, "feed_code")
        }
    )
    typed_df = fields_df.withColumns(
        {
            **{f"{column}_text": col(column) for column in parsers},
            **{column: parse(column) for column, parse in parsers.items()},
        }
    )

    def has_parse_error(column: str) -> Column:
        return col(f"{column}_text").isNotNull() & col(column).isNull()

    rejection_conditions = (
        ~col("header_ok"),
        size("fields") != col("n_fields"),
        has_parse_error("fact_date"),
        has_parse_error("fact_value") | has_parse_error("mdl"),
    )
    # The explode blocks predicate pushdown, which would duplicate all the parsing in filters on this column.
    return typed_df.withColumn(
        "reason",
        explode(array(coalesce(*map(when, rejection_conditions, REJECTION_REASONS)))),
    )


def _summarize_files(
    accepted: DataFrame, rejected: DataFrame, parts: DataFrame
) -> DataFrame:
    validation_results = union_by_name(
        accepted.select("file_name", lit("accepted").alias("reason")), rejected
    )
    return (
        union_by_name(validation_results, parts.select("file_name", "header_ok"))
        .groupBy("file_name")
        .agg(
            bool_or("header_ok").alias("header_ok"),
            count("reason").alias("n_lines"),
            *(
                count_if(col("reason") == status).alias(f"n_{status}")
                for status in (*REJECTION_REASONS, "accepted")
            ),
        )
    )
