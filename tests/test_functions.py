import math
from datetime import UTC, date, datetime

from dustline import functions as fn
from dustline.runtime.session import create_local_df


def assert_function_outputs(spark, column_fn, cases: dict, input_type: str = "string"):
    input_df = create_local_df(spark, enumerate(cases), f"n int, given {input_type}")
    results = dict(input_df.select("n", column_fn("given")).collect())
    assert {value: results[n] for n, value in enumerate(cases)} == cases


def test_is_digits(spark):
    assert_function_outputs(
        spark,
        fn.is_digits,
        {"007": True, "": False, None: False, "12\n": False, "١٢": False, "1.0": False},
    )


def test_pad_code_does_not_truncate_or_trim(spark):
    unchanged = ["PARK1", "1234567890", "", " 12", "12\n", "-12", None]
    assert_function_outputs(
        spark,
        fn.pad_code,
        {"10730023": "010730023", "9": "000000009", **dict(zip(unchanged, unchanged))},
    )


def test_to_code(spark):
    assert_function_outputs(
        spark, fn.to_code, {10730023.0: "10730023", 1.5: "1.5", None: None}, "double"
    )
    assert_function_outputs(
        spark, fn.to_code, {"007": "007", "1.0": "1.0", "1e3": "1e3"}
    )
    assert_function_outputs(spark, fn.to_code, {2**60 + 1: str(2**60 + 1)}, "long")


def test_whitespace_and_na_normalization(spark):
    assert_function_outputs(
        spark,
        fn.squish,
        {" a \t\n b\u00a0\u2003c\u00a0": "a b c", " \u00a0": None, None: None},
    )
    assert_function_outputs(
        spark,
        fn.clean_cell,
        {" \ta  b\t": "a  b", "NA": "NA", "\t ": None, "a\n": "a\n"},
    )
    assert_function_outputs(spark, fn.na_to_null, {"NA": None, "": None, "na": "na"})


def test_to_double_accepts_only_finite_decimals(spark):
    invalid = [
        "",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        ".",
        "1\n",
        "\t1",
        None,
    ]
    assert_function_outputs(
        spark,
        fn.to_double,
        {" 01 ": 1.0, "-.5": -0.5, "+5.": 5.0, "5e-1": 0.5, **dict.fromkeys(invalid)},
    )


def test_non_finite_and_sentinel_values_become_null(spark):
    assert_function_outputs(
        spark,
        fn.finite,
        {math.nan: None, math.inf: None, -math.inf: None, -1.0: -1.0},
        "double",
    )
    assert_function_outputs(
        spark,
        fn.without_sentinel,
        {-999.0: None, -777.0: None, -0.5: -0.5, None: None},
        "double",
    )


def test_parse_mdy(spark):
    format_variants = [
        "1/2/2020",
        "01-02-2020",
        " jan. 2, 20\t",
        "JANUARY 02 2020",
        "1 // 2 -20",
    ]
    invalid = [
        "2/30/2020",
        "2020-01-02",
        "n/a",
        "Sept 1 2020",
        "13/1/2020",
        "0/1/2020",
        "1/2/020",
        "",
        None,
    ]
    two_digit_years = {
        "1/2/69": date(1969, 1, 2),
        "1/2/68": date(2068, 1, 2),
        "Feb 29 00": date(2000, 2, 29),
    }
    assert_function_outputs(
        spark,
        fn.parse_mdy,
        dict.fromkeys(format_variants, date(2020, 1, 2))
        | dict.fromkeys(invalid)
        | two_digit_years,
    )


def test_parse_iso_date(spark):
    invalid = ["2021-2-3", "2021-02-30", "2021-02-03 00:00", "0000-01-01", "2021"]
    assert_function_outputs(
        spark,
        fn.parse_iso_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_date_part_extraction(spark):
    assert_function_outputs(
        spark, fn.year_of, {date(2020, 12, 31): 2020, None: None}, "date"
    )
    assert_function_outputs(
        spark, fn.month_floor, {date(2020, 2, 29): date(2020, 2, 1)}, "date"
    )
    year_end_timestamps = [
        datetime(year, 12, 31, 23, 59, tzinfo=UTC) for year in (1969, 2021)
    ]
    assert_function_outputs(
        spark, fn.utc_date, {ts: ts.date() for ts in year_end_timestamps}, "timestamp"
    )


def test_partition_value(spark):
    cases = {
        "store/code=007/year=2021/part-0": "007",
        "code=a%2Fb+c": "a/b+c",
        "store/code=__HIVE_DEFAULT_PARTITION__/x": None,
        "store/zipcode=1/x": None,
    }
    assert_function_outputs(spark, lambda path: fn.partition_value(path, "code"), cases)
