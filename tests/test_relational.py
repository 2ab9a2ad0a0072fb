import math

import pytest

from dustline.operators import filters, relational
from dustline.operators.skew import HotKeys
from dustline.runtime.session import create_local_df
from tests.builders import collect_multiset


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        ("a", 1, -999.0),
        ("a", None, math.nan),
        (None, 3, 1.0),
        (None, 2, math.inf),
        ("", -777, 2.0),
    ]
    return create_local_df(spark, rows, "key string, n int, value_aqs double")


def test_select_existing_columns(table):
    assert relational.select_existing_columns(
        table, ["n", "absent", "key"]
    ).columns == ["n", "key"]
    assert relational.select_existing_columns(table, exclude_suffix="_aqs").columns == [
        "key",
        "n",
    ]
    assert relational.select_existing_columns(
        table, numeric_only=True, exclude=["n"]
    ).columns == ["value_aqs"]


def test_nulls_sort_last_in_both_directions(table):
    assert [row.n for row in relational.sort_nulls_last(table, ["n"]).collect()] == [
        -777,
        1,
        2,
        3,
        None,
    ]
    assert [row.n for row in relational.sort_nulls_last(table, ["-n"]).collect()] == [
        3,
        2,
        1,
        -777,
        None,
    ]


def test_deduplication_and_join_treat_null_keys_as_equal(table):
    deduplicated_df = relational.first_per_key(table, ["key"], ["-n"]).select(
        "key", "n"
    )
    assert collect_multiset(deduplicated_df) == {
        ("a", 1): 1,
        (None, 3): 1,
        ("", -777): 1,
    }
    joined_df = relational.join_null_safe(table.select("key"), deduplicated_df, ["key"])
    assert collect_multiset(joined_df) == {("a", 1): 2, (None, 3): 2, ("", -777): 1}


def test_union_by_name_keeps_duplicates_and_fills_missing_columns(table):
    union_df = relational.union_by_name(
        table.select("key", "n"), table.select("n"), table.select("n")
    )
    assert collect_multiset(union_df)[None, 3] == 3
    assert collect_multiset(relational.distinct_rows(union_df, ["key"], "count")) == {
        ("a", 2): 1,
        ("", 1): 1,
        (None, 12): 1,
    }


def test_filters(table):
    assert collect_multiset(filters.drop_missing_keys(table, "key"), "key") == {
        ("a",): 2
    }
    assert collect_multiset(filters.drop_missing(table, ["key", "value_aqs"]), "n") == {
        (1,): 1,
        (-777,): 1,
    }
    cleaned_df = filters.nullify_sentinels(filters.nullify_non_finite(table))
    assert set(collect_multiset(cleaned_df, "n", "value_aqs")) == {
        (1, None),
        (None, None),
        (3, 1.0),
        (2, None),
        (None, 2.0),
    }
    with pytest.raises(filters.NoRowsError, match="nothing here"):
        filters.require_non_empty(table.filter("n > 9"), "nothing here")


def test_split_isolates_all_hot_key_rows(spark):
    df = spark.range(150_000).selectExpr("if(id % 3 = 0, null, id) AS key")
    regular_df, hot_df = HotKeys.find(df, ["key"]).split(df)
    assert collect_multiset(hot_df.groupBy("key").count()) == {(None, 50_000): 1}
    assert regular_df.count() == 100_000
    assert HotKeys.find(regular_df, ["key"]).hashes is None
