from datetime import date

from dustline.runtime.session import session_settings
from dustline.sources.feed_files import read_feed, scan_lines
from tests.builders import collect_multiset

HEADER = "SiteCode|POC|FactDate|AQSParamCode|Units|FactValue|MDL"
VALID_LINE = "007|1|2021-03-04|88115|ug/m^3|0.5|-999"
PARSED_ROW = ("CSN", "007", "1", date(2021, 3, 4), "88115", "ug/m^3", 0.5, -999.0)

# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    HEADER: "bad_date",
    VALID_LINE + "|": "bad_field_count",
    " ": "bad_field_count",
    "7|1|2021-02-30|88115||x|": "bad_date",
    "7|1|2021-03-04|88115||Inf|": "bad_number",
    "7|1|2021-03-04|88115|||1d": "bad_number",
}


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a b+%41.txt": "\ufeff"
        + "\r\n".join([HEADER, VALID_LINE, "", VALID_LINE, *BAD_LINES]),
        "improve.txt": (
            "\n\nMDL|MDL|AQSParamCode|ParamCode|FactValue|Units|FactDate|POC|SiteCode\n"
            ' 5e-1 |x|1| CLf |NA|"u\rg|||PARK1\n'
        ),
        "unknown.txt": f"{HEADER.replace('MDL', 'mdl')}\n{VALID_LINE}\n",
        "header_only.txt": HEADER,
        "blank.txt": "\r\n\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    feed = read_feed(spark, str(tmp_path))
    assert collect_multiset(feed.accepted) == {
        ("a b+%41.txt", *PARSED_ROW): 2,
        ("improve.txt", "IMPROVE", "PARK1", None, None, "CLf", '"u\rg', None, 0.5): 1,
    }
    assert collect_multiset(feed.rejected) == {
        **{("a b+%41.txt", reason, line): 1 for line, reason in BAD_LINES.items()},
        ("unknown.txt", "bad_header", VALID_LINE): 1,
    }
    assert set(collect_multiset(feed.account)) == {
        ("a b+%41.txt", True, 8, 0, 2, 2, 2, 2),
        ("improve.txt", True, 1, 0, 0, 0, 0, 1),
        ("unknown.txt", False, 1, 1, 0, 0, 0, 0),
        ("header_only.txt", True, 0, 0, 0, 0, 0, 0),
        ("blank.txt", False, 0, 0, 0, 0, 0, 0),
    }


def test_input_splits_and_part_files_share_source_file_header(spark, tmp_path):
    (tmp_path / "long.txt").write_text("\n".join([HEADER, *[VALID_LINE] * 1_000]))
    partition_dir = tmp_path / "file_name=in%2Fparts"
    partition_dir.mkdir()
    for name, lines in {
        "part-8": [""],
        "part-9": [HEADER, VALID_LINE],
        "part-10": [VALID_LINE, VALID_LINE],
    }.items():
        (partition_dir / name).write_text("\n".join(lines) + "\n")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert (
            scan_lines(spark, str(tmp_path)).select("block_start").distinct().count()
            > 5
        )
        feed = read_feed(spark, str(tmp_path))
        assert collect_multiset(feed.accepted) == {
            ("long.txt", *PARSED_ROW): 1_000,
            ("in/parts", *PARSED_ROW): 3,
        }
        assert feed.rejected.isEmpty()
