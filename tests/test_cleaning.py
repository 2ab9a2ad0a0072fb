import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from dustline.operators import dimensions, harmonize, lookups, replicates
from dustline.operators.filters import nullify_non_finite
from dustline.operators.skew import HotKeys
from dustline.runtime.session import create_local_df
from dustline.schema import MEASUREMENT_KEY
from dustline.sources.tables import read_archive
from dustline.sources.workbooks import SITE_HEADERS
from tests import builders
from tests.builders import collect_multiset
from tests.comparison import assert_same_rows

# Each case pairs the (poc, fact_value, mdl) feed rows for one site and day with the expected cleaned row.
REPLICATE_CASES = {
    "numbers, not text": ([("10", 9, 1), ("2", 4, 1)], ("2", 4, 1)),
    "ties are averaged": ([("1", 2, 1), ("1", 4, 3), ("2", 9, 1)], ("1", 3, 2)),
    "spellings of a number": ([("1.0", 2, 1), ("01", 4, 1), ("1", 6, 1)], ("01", 4, 1)),
    "copies count once": ([("1", 2, 1), ("1", 2, 1), ("1", 5, 1)], ("1", 3.5, 1)),
    "signed zeros are copies": (
        [("1", 0.0, 1), ("1", -0.0, 1), ("1", 3, 1)],
        ("1", 1.5, 1),
    ),
    "sentinels keep rows apart": (
        [("1", 1, -999), ("1", 1, -777), ("1", 4, 2)],
        ("1", 2, 2),
    ),
    "nan is a copy of null": (
        [("1", 1, None), ("1", 1, math.nan), ("1", 4, 2)],
        ("1", 2.5, 2),
    ),
    "lowest wins without a value": ([("1", -999, 1), ("2", 7, 1)], ("1", None, 1)),
    "any number beats none": ([(None, 1, 1), ("A", 1, 1), ("3", 6, 1)], ("3", 6, 1)),
    "no number keeps one row": (
        [(None, 8, 1), ("B", 2, 1), ("A", -999, 1)],
        ("B", 2, 1),
    ),
    "negatives are data": ([("1", -0.5, 1)], ("1", -0.5, 1)),
}


def make_site_sheet(spark, *versions: dict):
    columns = list(SITE_HEADERS.values())
    rows = [
        ("CSN", n, *map(version.get, columns)) for n, version in enumerate(versions)
    ]
    return create_local_df(
        spark,
        rows,
        "network string, sheet_row long, " + " string, ".join(columns) + " string",
    )


def find_duplicate_keys(readings) -> HotKeys:
    return HotKeys.find(readings, MEASUREMENT_KEY, hot_rows=2)


def test_replicate_rules(spark):
    rows = [
        dict(site_code=case, poc=poc, fact_value=value, mdl=mdl)
        for case, (input_rows, _) in REPLICATE_CASES.items()
        for poc, value, mdl in input_rows
    ]
    clean_df = harmonize.clean_measurements(
        builders.make_feed(spark, rows), builders.lookups(spark)
    )
    expected = Counter((case, *result) for case, (_, result) in REPLICATE_CASES.items())
    assert (
        collect_multiset(clean_df, "site_code", "poc", "fact_value", "mdl") == expected
    )


def test_different_missing_value_encodings_are_not_deduplicated(spark):
    missing_values = [None, -999, -777]
    rows = [
        dict(units=units, fact_value=0, mdl=mdl)
        for units, mdl in product([None, "ug/m^3"], missing_values)
    ]
    rows += [
        dict(units=units, fact_value=value, mdl=0)
        for units, value in product(["", "ug/m^3"], missing_values)
    ]
    feed = builders.make_feed(spark, [*rows, *rows, dict(fact_value=7, mdl=14)])
    clean_df = harmonize.clean_measurements(feed, builders.lookups(spark))
    assert collect_multiset(clean_df, "site_code", "fact_value", "mdl", "latitude") == {
        ("000000007", 1, 2, 35): 1
    }


@pytest.mark.parametrize("distinct", [False, True])
def test_collapse_replicates_is_unchanged_by_hot_key_handling(
    spark, damaged_dir, distinct
):
    archive = nullify_non_finite(read_archive(spark, damaged_dir))
    archive = archive.withColumn("latest", monotonically_increasing_id()).checkpoint()
    options = dict(distinct=distinct, carry={"latest": F.max})
    assert_same_rows(
        replicates.collapse_replicates(
            archive, hot_keys=find_duplicate_keys(archive), **options
        ),
        replicates.collapse_replicates(archive.repartition(5), **options),
    )


def test_filter_lowest_poc_is_unchanged_by_hot_key_handling(spark, damaged_dir):
    archive = nullify_non_finite(read_archive(spark, damaged_dir))
    assert_same_rows(
        replicates.filter_lowest_poc(archive, hot_keys=find_duplicate_keys(archive)),
        replicates.filter_lowest_poc(archive),
    )


def test_site_version_uses_first_non_null_date_not_latest(spark):
    sheet = make_site_sheet(
        spark,
        dict(
            site_id="a",
            site_code="X",
            data_end_date="1/1/2012",
            end_date="1/1/2030",
            county="Kept?",
        ),
        dict(site_id="b", site_code=" X", start_date="1/1/2015"),
        dict(site_id="c", site_code="X", start_date="Jan 1 15"),
        dict(site_id="d", site_code=" "),
    )
    assert collect_multiset(dimensions.clean_sites(sheet), "site_id", "county") == {
        ("b", None): 1
    }


def test_each_coordinate_falls_back_to_alias_independently(spark):
    sheet = make_site_sheet(
        spark,
        dict(site_code="07", longitude="-80"),
        dict(site_code="7", latitude="1", longitude="1"),
        dict(site_code="OTHER", aqs_code="7", latitude="35", longitude="-81"),
        dict(site_code="NA", aqs_code="8", latitude="2", longitude="2"),
    )
    coordinates_df = lookups.site_coordinates(dimensions.clean_sites(sheet))
    assert set(collect_multiset(coordinates_df.drop("network"))) == {
        ("000000007", "site", 35, -80),
        ("OTHER", "site", 35, -81),
        ("000000008", "alias", 2, 2),
    }


def test_harmonize_keeps_unknown_sites_and_drops_unlisted_parameters(spark):
    rows = [
        dict(network="IMPROVE", site_code="PARK1", feed_code="ZRf", units=""),
        dict(network="IMPROVE", site_code="park1", feed_code="CLf"),
        dict(network="IMPROVE", feed_code="88115"),
        dict(feed_code="88403"),
    ]
    result = harmonize.harmonize(
        builders.make_feed(spark, rows), builders.lookups(spark)
    )
    assert collect_multiset(
        result, "site_code", "aqs_param_code", "units", "latitude"
    ) == {
        ("PARK1", None, "ug/m^3", 44): 1,
        ("park1", "88115", "ug/m^3", None): 1,
    }
