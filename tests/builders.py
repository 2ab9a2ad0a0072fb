"""Builders for small test datasets. All values are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.operators.lookups import Lookups, build_lookups
from dustline.runtime.session import create_local_df
from dustline.schema import READINGS

DAY = date(2021, 3, 4)
FEED_SCHEMA = (
    "network string, site_code string, poc string, fact_date date, feed_code string, units string, "
    "fact_value double, mdl double"
)
_DEFAULT_READING = (
    "S1",
    DAY,
    "Chlorine (Fine)",
    "88115",
    "ug/m^3",
    "CSN",
    "1",
    1.0,
    0.5,
    -80.0,
    35.0,
)
_DEFAULT_FEED_ROW = dict(
    network="CSN",
    site_code="7",
    poc="1",
    fact_date=DAY,
    feed_code="88115",
    units="ug/m^3",
    fact_value=1.0,
    mdl=0.5,
)


def epoch_day(days: int) -> date:
    return date(1970, 1, 1) + timedelta(days=days)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def get_file_mtimes(directory) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def make_readings(spark, row_overrides: list[dict]) -> DataFrame:
    """Build one default chlorine reading per entry, applying that entry's column overrides."""
    rows = [
        (dict(zip(READINGS.names, _DEFAULT_READING)) | overrides).values()
        for overrides in row_overrides
    ]
    return create_local_df(spark, rows, READINGS.toDDL())


def make_feed(spark, row_overrides: list[dict]) -> DataFrame:
    return create_local_df(
        spark,
        [(_DEFAULT_FEED_ROW | overrides).values() for overrides in row_overrides],
        FEED_SCHEMA,
    )


def lookups(spark, **options) -> Lookups:
    sites_df = create_local_df(
        spark,
        [("CSN", "7", None, 35.0, -80.0), ("IMPROVE", "PARK1", None, 44.0, -68.0)],
        "network string, site_code string, aqs_site_code string, latitude double, longitude double",
    )
    params_df = create_local_df(
        spark,
        [
            (1, "CLf", "Chlorine (Fine)", "ug/m^3", "88115"),
            (2, "FEf", "Iron (Fine)", "ug/m^3", "08126"),
            (3, "ZRf", "Zirconium (Fine)", "ug/m^3", None),
            (4, "SO4f", "Sulfate (Fine)", "ug/m^3", "88403"),
        ],
        "sheet_row long, param_code string, param_name string, units string, aqs_param_code string",
    )
    return build_lookups(sites_df, params_df, **options)


def points(spark, loc: np.ndarray, **columns: np.ndarray) -> DataFrame:
    """Build a DataFrame of points in random order, with their original row indices as IDs. NaN becomes null."""
    arrays = {"id": np.arange(len(loc)), "loc": loc.astype(float), **columns}
    table = pa.table(
        {
            name: pa.array(values.tolist(), from_pandas=True)
            for name, values in arrays.items()
        }
    )
    return spark.createDataFrame(
        table.take(np.random.default_rng(0).permutation(len(loc)))
    )


def make_sheet_xml(*rows: list[str]) -> str:
    """Build worksheet XML with inline strings and no row or cell references."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(text)) for text in row)}</row>"
        for row in rows
    )


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an xlsx file whose first tab is stored as ``sheet2.xml``, after an empty notes sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def make_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets>'
            "</workbook>"
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
