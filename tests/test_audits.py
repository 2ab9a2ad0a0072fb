"""Tests for audits and summaries, using small synthetic inputs and hand-calculated expected values."""

import math
from datetime import date

import pytest

from dustline.operators import audit, profile
from dustline.plans import profiles
from dustline.spatial import frames
from tests import builders
from tests.builders import DAY, collect_multiset, make_readings


def test_cleaning_funnel(spark):
    rows = [
        {},
        {},
        dict(fact_value=2.0),
        dict(poc="2"),
        dict(feed_code="88403"),
        dict(feed_code="88403"),
    ]
    rows += [
        dict(site_code="8"),
        dict(network="IMPROVE", feed_code="CLf", fact_date=None),
    ]
    funnel = audit.cleaning_funnel(
        builders.make_feed(spark, rows), builders.lookups(spark).params
    )
    assert set(collect_multiset(funnel)) == {
        ("CSN", 2021, 7, 2, 1, 1, 1, 2),
        ("IMPROVE", None, 1, 0, 0, 0, 0, 1),
    }


def test_release_coverage(spark):
    old_df = make_readings(
        spark,
        [{}, dict(poc="2"), dict(fact_date=date(2021, 5, 7)), dict(fact_date=None)],
    )
    new_df = make_readings(spark, [{}, dict(site_code="S2"), dict(network="IMPROVE")])
    assert set(collect_multiset(audit.release_coverage(old_df, new_df))) == {
        ("88115", 2021, 1, 1, 2),
        ("88115", None, 0, 1, 0),
    }


def test_colocated_agreement(spark):
    values = [
        ("1", 1.0),
        ("01", 3.0),
        ("2", 5.0),
        ("10", 6.0),
        ("A", 99.0),
        ("3", None),
    ]
    df = make_readings(
        spark,
        [
            *(dict(poc=poc, fact_value=value) for poc, value in values),
            dict(site_code="S2"),
        ],
    )
    (row,) = audit.colocated_agreement(df).collect()
    assert row[2:] == pytest.approx((2, 2.0, 5.5, math.sqrt((9 + 16) / 2)))


def test_single_reading_share(spark):
    pocs_by_site = {
        "single": ["1"],
        "also single": [None],
        "repeated": ["1", "1"],
        "several": ["1", "01", "01"],
    }
    df = make_readings(
        spark,
        [
            dict(site_code=site, poc=poc)
            for site, pocs in pocs_by_site.items()
            for poc in pocs
        ],
    )
    assert set(collect_multiset(audit.single_reading_share(df))) == {
        ("CSN", "Chlorine (Fine)", 4, 2, 1, 1, 0.5)
    }


def test_site_match_audit(spark):
    feed = builders.make_feed(
        spark, [{}, dict(site_code="007"), dict(site_code="PARK1"), dict(site_code="")]
    )
    matches = audit.site_match_audit(feed, builders.lookups(spark).sites)
    assert set(
        collect_multiset(matches, "site_code", "n_rows", "matched_by", "latitude")
    ) == {
        ("000000007", 2, "site", 35.0),
        ("PARK1", 1, "none", None),
        (None, 1, "none", None),
    }


def test_duplicate_keys(spark):
    values_by_site = {
        "copies": [1.0, 1.0],
        "conflict": [4.0, 2.0, 2.0, None],
        None: [None, None],
        "alone": [1.0],
    }
    df = make_readings(
        spark,
        [
            dict(site_code=site, fact_value=value)
            for site, values in values_by_site.items()
            for value in values
        ],
    )
    assert set(
        collect_multiset(
            audit.find_duplicate_keys(df),
            "site_code",
            "n_rows",
            "n_values",
            "min_value",
            "max_value",
        )
    ) == {
        ("copies", 2, 1, 1.0, 1.0),
        ("conflict", 4, 2, 2.0, 4.0),
        (None, 2, 0, None, None),
    }


def test_summary_by_param(spark):
    rows = [
        dict(fact_value=0.5),
        dict(fact_value=0.1, site_code=None),
        dict(fact_date=None, mdl=None),
    ]
    rows += [
        dict(fact_date=date(2021, 3, 7), fact_value=None, mdl=2.0),
        dict(fact_date=date(2021, 3, 13)),
    ]
    (row,) = profile.summary_by_param(make_readings(spark, rows)).collect()
    assert row[3:] == (
        5,
        2,
        4,
        DAY,
        date(2021, 3, 13),
        0.1,
        1.0,
        0.5,
        2.0,
        pytest.approx(1 / 3),
        4.5,
    )


def test_preview_slice(spark, tmp_path):
    rows = [dict(site_code=site) for site in (None, *"kjihgfedcba")]
    rows += [
        dict(site_code="A", fact_date=date(2020, 12, 31)),
        dict(site_code="A", aqs_param_code="088115"),
    ]
    make_readings(spark, rows).write.parquet(f"{tmp_path}/archive_readings.parquet")
    preview_df = profiles.preview_slice(spark, str(tmp_path))
    assert sorted(collect_multiset(preview_df, "sort_position", "site_code")) == list(
        enumerate("abcdefghij", 1)
    )


def test_model_frame_reports_its_dimensions(spark):
    df = make_readings(
        spark, [{}, dict(fact_value=None), dict(mdl=math.nan), dict(latitude=None)]
    )
    frame = frames.model_frame(
        df, ["site_code"], "fact_value", ["mdl"], ["longitude", "latitude"]
    )
    assert frames.frame_dimensions(frame) == (2, 1, 2)
