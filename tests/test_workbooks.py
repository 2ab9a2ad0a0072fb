import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from dustline.plans import releases
from dustline.plans.sql import equivalent_sql
from dustline.runtime.session import create_local_df
from dustline.sources.workbooks import read_workbooks
from tests.builders import collect_multiset, make_sheet_xml, make_workbook
from tests.comparison import assert_same_rows, run_sql

HEADERS = {"Code": "code", "Name": "name"}


def read(spark, *contents: bytes):
    return read_workbooks(
        create_local_df(spark, enumerate(contents), "book int, xlsx_bytes binary"),
        HEADERS,
    )


def test_parses_cell_types_references_and_duplicate_headers(spark):
    shared_strings_xml = (
        "<si><t>Name</t></si><si><t> Code\t</t></si>"
        "<si><r><t> Bold </t></r><r><t>end_x000D_ </t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = """
        <row r="1"><c r="B1" t="s"><v>0</v></c><c r="AA1" t="s"><v>1</v></c><c t="s"><v>0</v></c></row>
        <row r="3"><c r="B3" t="s"><v>2</v></c><c r="AA3"><v>1.50E3</v></c><c><v>9</v></c></row>
        <row r="4"><c r="A4"><v>1</v></c><c r="B4" t="inlineStr"><is><t> </t></is></c><c r="AA4"/></row>
        <row><c r="AA5" t="str"><f>A1</f><v> NA </v></c></row>
    """
    sheets = read(spark, make_workbook(rows_xml, shared_strings_xml))
    assert collect_multiset(sheets.rows) == {
        (0, 3, "1.50E3", "Bold end\r"): 1,
        (0, 5, "NA", None): 1,
    }
    assert sheets.rejected.isEmpty()


def test_invalid_workbooks_are_rejected_entirely(spark):
    # The malformed files are intentionally corrupted.
    valid_xml = make_sheet_xml(["Name", "Code"], ["a & b", "007"], ["a & b", "007"])
    contents = [
        make_workbook(valid_xml),
        make_workbook(valid_xml)[:-40],
        make_workbook(valid_xml + "<row>"),
        b"",
        make_workbook(make_sheet_xml(["Name"])),
    ]
    sheets = read(spark, *contents, make_workbook(make_sheet_xml(["Code", "Name"])))
    assert collect_multiset(sheets.rows, "book", "code", "name") == {
        (0, "007", "a & b"): 2
    }
    reasons = dict(sheets.rejected.collect())
    assert reasons.pop(4) == "missing headers: Code"
    assert sorted(reasons) == [1, 2, 3] and all(
        reason.startswith("unreadable") for reason in reasons.values()
    )


def test_every_non_empty_workbook_is_parsed_or_rejected(spark, medium_dir, tmp_path):
    parsed_ids = set(
        collect_multiset(
            releases.read_workbooks(spark, medium_dir, str(tmp_path)), "workbook_id"
        )
    )
    rejected_ids = set(
        collect_multiset(
            spark.read.parquet(f"{tmp_path}/rejected_workbooks"), "workbook_id"
        )
    )
    assert rejected_ids and not rejected_ids & parsed_ids
    for workbook in pq.read_table(f"{medium_dir}/site_workbooks.parquet").to_pylist():
        if (workbook["workbook_id"],) not in rejected_ids | parsed_ids:
            xlsx_zip = zipfile.ZipFile(io.BytesIO(workbook["xlsx_bytes"]))
            assert xlsx_zip.read("xl/worksheets/sheet1.xml").count(b"<row") == 1


def test_sites_from_workbooks_matches_clean_sites_sql(spark, medium_dir, tmp_path):
    rows = (
        releases.read_workbooks(spark, medium_dir)
        .orderBy("workbook_id", "sheet_row")
        .toArrow()
    )
    renumbered_rows = rows.drop_columns("sheet_row").append_column(
        "sheet_row", pa.array(range(len(rows)))
    )
    pq.write_table(renumbered_rows, tmp_path / "versions.parquet")
    expected = run_sql(
        equivalent_sql("clean_sites", site_sheets="FROM versions"), str(tmp_path)
    )
    sites_df = releases.sites_from_workbooks(spark, medium_dir, str(tmp_path))
    assert_same_rows(sites_df.drop("workbook_id"), expected)
    assert {path.parent.name for path in tmp_path.rglob("part-*.csv.gz")} == {
        "csn_sites",
        "improve_sites",
    }
