"""Generate a deliberately corrupted copy of the input tables. All injected values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_DIRTY_VALUES = [*_NULL_AND_NON_FINITE, -999.0, -777.0, 0.0, -0.0, 0.25]
_DIRTY_POCS = [
    None,
    "",
    "A",
    "NA",
    " 2 ",
    "01",
    "1.0",
    "1e0",
    "-1",
    "1d",
    "NaN",
    "1e999",
    "\t1",
]
_DIRTY_SITE_CODES = [None, "", "7", "007", " 7", "12345678901", "NA", "123\n", "١٢٣"]
_DIRTY_STRINGS = [
    None,
    "",
    " \t",
    "NA",
    "#1",
    'a "b", c',
    "line\nbreak",
    "cr\r\nlf\rend",
    "back\\",
    "\u00a0é\n",
]
_DIRTY_DATES = [
    None,
    "2/29/2001",
    "2001-02-03",
    "Sept 3 2001",
    "may.,3-68",
    "1/1/69",
    "13/1/2001",
    "1/2/201",
]
_DIRTY_COORDINATES = [
    None,
    "1e1",
    "+.5",
    "5.",
    "1,5",
    "inf",
    "0x10",
    "1e999",
    "\t12.5 ",
]

_READING_CORRUPTIONS = {
    "site_code": _DIRTY_SITE_CODES,
    "poc": _DIRTY_POCS,
    "fact_date": [None],
    "units": [None, ""],
    "fact_value": _DIRTY_VALUES,
    "mdl": _DIRTY_VALUES,
}
_SITE_CORRUPTIONS = {
    **dict.fromkeys(["site_code", "aqs_code"], _DIRTY_SITE_CODES),
    **dict.fromkeys(["site_id", "site_name", "state_code", "county"], _DIRTY_STRINGS),
    **dict.fromkeys(["latitude", "longitude"], _DIRTY_COORDINATES),
    **dict.fromkeys(
        ["start_date", "end_date", "data_start_date", "data_end_date"], _DIRTY_DATES
    ),
}
_CORRUPTIONS_BY_TABLE = {
    "csn_feed": {**_READING_CORRUPTIONS, "aqs_param_code": [None, "", "NA"]},
    "improve_feed": {**_READING_CORRUPTIONS, "param_code": [None, "", "NA"]},
    "archive_readings": {
        **_READING_CORRUPTIONS,
        "aqs_param_code": [None, "", "a/b=c %2F+"],
        **dict.fromkeys(["longitude", "latitude"], _NULL_AND_NON_FINITE),
    },
    "csn_sites": _SITE_CORRUPTIONS,
    "improve_sites": _SITE_CORRUPTIONS,
    "param_sheet": {
        "param_id": _DIRTY_STRINGS,
        "units": [None, "NA"],
        "param_code": [None, "NA"],
    },
    "soil_samples": dict.fromkeys(["moisture", "x_m", "carbon"], _NULL_AND_NON_FINITE),
    "soil_profiles": dict.fromkeys(
        ["ph", "elevation_m", "assay_18"], _NULL_AND_NON_FINITE
    ),
    "feed_lines": {},
    "site_workbooks": {},
}
_UNIQUE_KEY_COLUMNS = ("sheet_row", "sample_id", "line_id", "workbook_id")


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for name, corruptions in _CORRUPTIONS_BY_TABLE.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        # Sample duplicates from a subset of the rows so that many keys occur three or more times.
        rows += [dict(row) for row in rng.choices(rows[::5], k=len(rows) // 2)]
        for row_index, row in enumerate(rows):
            if row_index >= len(table):
                row.update(
                    {
                        column: 10**12 + row_index
                        for column in _UNIQUE_KEY_COLUMNS
                        if column in row
                    }
                )
            row.update(
                {
                    column: rng.choice(values)
                    for column, values in corruptions.items()
                    if rng.random() < 0.1
                }
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
