import gzip
import math
from datetime import date

import pytest
from pyspark.sql.functions import rand
from pyspark.sql.types import StructType

from dustline.operators.filters import NoRowsError
from dustline.runtime.session import create_local_df
from dustline.sources import release
from dustline.sources.dimension_csv import read_dimension_csv, write_dimension_csv
from dustline.sources.outputs import save_table
from tests.builders import collect_multiset, get_file_mtimes, make_readings


def test_dimension_round_trip(spark, tmp_path):
    labels = [
        "007",
        "#7",
        'a "b", c',
        '"',
        "x\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " é\u00a0",
        "y" * 9_000,
    ]
    schema = "label string, number double"
    rows = [*((label, 0.1 + 0.2) for label in labels), ("NA", 1e-7), (None, None)]
    write_dimension_csv(
        create_local_df(spark, [("stale", 0.0)], schema), str(tmp_path), "things"
    )
    path = write_dimension_csv(
        create_local_df(spark, rows, schema).coalesce(1), str(tmp_path), "things"
    )

    stored_df = read_dimension_csv(spark, path, StructType.fromDDL(schema))
    assert collect_multiset(stored_df) == dict.fromkeys(
        [*rows[:-2], (None, 1e-7), (None, None)], 1
    )
    (file,) = get_file_mtimes(path)
    lines = gzip.decompress(file.read_bytes()).decode().split("\n")
    assert lines[:2] == ["label,number", "007,0.30000000000000004"] and lines[-2] == ","


def test_release_keeps_codes_as_strings_and_nulls_in_separate_partitions(
    spark, tmp_path
):
    codes = ["007", "7", "1e3", "a/b %41", "", None]
    rows = [
        *(dict(aqs_param_code=code) for code in codes),
        dict(fact_date=None, fact_value=math.nan),
    ]
    path = release.write_measurements(make_readings(spark, rows), str(tmp_path))

    expected_coded = {
        **{(code, 2021, 1.0): 1 for code in codes[:4]},
        ("88115", None, None): 1,
    }
    columns = ("aqs_param_code", "fact_year", "fact_value")
    assert (
        collect_multiset(release.read_measurements(spark, path), *columns)
        == expected_coded
    )
    assert collect_multiset(release.read_release(spark, path), *columns) == {
        **expected_coded,
        (None, 2021, 1.0): 2,
    }
    for code in codes[:4]:
        assert collect_multiset(
            release.read_partition(spark, path, code, 2021), "aqs_param_code"
        ) == {(code,): 1}


def test_write_overwrites_only_affected_partitions(spark, tmp_path):
    path = release.write_measurements(
        make_readings(spark, [{}, {}, dict(fact_date=date(2020, 1, 1))]), str(tmp_path)
    )
    other_year_mtimes = get_file_mtimes(
        tmp_path / "aqs_param_code=88115" / "fact_year=2020"
    )
    for _ in range(2):
        release.write_measurements(make_readings(spark, [dict(fact_value=5.0)]), path)
    assert collect_multiset(
        release.read_release(spark, path), "fact_year", "fact_value"
    ) == {(2020, 1): 1, (2021, 5): 1}
    assert other_year_mtimes.items() < get_file_mtimes(path).items()


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    notes_path = tmp_path / "measurements" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    for write in (release.rebuild_release, write_dimension_csv, save_table):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(make_readings(spark, [{}]), str(tmp_path), "measurements")
    assert notes_path.read_text() == "keep"


def test_read_partition_skips_other_partitions(spark, tmp_path):
    path = release.write_measurements(
        make_readings(spark, [{}, dict(aqs_param_code="1")]).drop("poc"), str(tmp_path)
    )
    for file in get_file_mtimes(tmp_path / "aqs_param_code=1"):
        file.write_text("corrupted for the test")
    chlorine_df = release.read_partition(spark, path, "88115", 2021)
    assert len(chlorine_df.collect()) == 1
    assert chlorine_df.columns == [
        name for name in release.SLICE_COLUMNS if name != "poc"
    ]
    assert release.read_partition(spark, path, "88115", 1999).isEmpty()
    assert release.read_partition(spark, path, "none", 2021).isEmpty()


@pytest.mark.parametrize("rows", [[], [dict(aqs_param_code=None)]])
def test_read_measurements_raises_on_empty_release(spark, tmp_path, rows):
    path = release.write_measurements(make_readings(spark, rows), f"{tmp_path}/release")
    assert release.read_release(spark, path).count() == len(rows)
    with pytest.raises(NoRowsError, match="no parameter folder"):
        release.read_measurements(spark, path)
    (tmp_path / "release" / "aqs_param_code=1").mkdir()
    with pytest.raises(NoRowsError, match="no row"):
        release.read_measurements(spark, path)


def test_large_partition_is_sorted_and_written_by_multiple_tasks(spark, tmp_path):
    random_columns = {
        name: rand(seed)
        for seed, name in zip((0, 100, 200), ("fact_value", "mdl", "latitude"))
    }
    df = (
        spark.range(0, 900_000, numPartitions=8)
        .crossJoin(make_readings(spark, [{}]))
        .withColumns(random_columns)
        .drop("id")
    )
    stored_df = release.read_release(
        spark, release.write_measurements(df, str(tmp_path))
    )
    rows_per_file = [
        n_rows
        for _, n_rows in stored_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 900_000 and max(rows_per_file) < 600_000
