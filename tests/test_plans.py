"""Tests for the query plan properties that determine job performance on a cluster."""

import re
from contextlib import ExitStack
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from dustline.jobs.build import build_measurements
from dustline.jobs.dimensions import dimensions_from_sheets
from dustline.jobs.report import write_report
from dustline.operators import audit, skew, wide
from dustline.operators.harmonize import (
    clean_measurements,
    harmonize,
    harmonize_scrubbed,
    scrub_feed,
)
from dustline.operators.replicates import collapse_replicates
from dustline.operators.skew import repartition_unless_skewed
from dustline.plans import audits, cleaning, profiles
from dustline.runtime.scratch import broadcast_if_small, scratch_folder, scratch_root
from dustline.runtime.session import session_settings
from dustline.sources.feed_files import parse_feed, scan_lines
from dustline.sources.tables import read_archive, read_feeds
from tests import builders
from tests.builders import collect_multiset, make_readings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_clean_measurements_uses_one_shuffle_and_one_sort(spark, small_dir, plan_of):
    lookups = dimensions_from_sheets(spark, small_dir).lookups()
    plan = plan_of(clean_measurements(read_feeds(spark, small_dir), lookups))
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Sort"),
        count_plan_nodes(plan, "Scan parquet"),
    ) == (1, 1, 2)
    assert "delivered_at" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.harmonize_csn, 1),
        (cleaning.lowest_poc, 1),
        (cleaning.collapse_replicates, 1),
        (audits.duplicate_summary, 2),
        (audits.duplicate_keys, 1),
        (audits.colocated_agreement, 2),
        (profiles.pivot_params, 1),
        (profiles.summary_by_param, 2),
        (profiles.sampling_interval, 1),
        (profiles.within_sd, 0),
        (profiles.preview_slice, 0),
    ],
)
def test_query_uses_one_scan_and_expected_shuffles(
    spark, small_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, small_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(profiles.site_counts(spark, small_dir))
    assert "EqualTo(param_name,Chlorine (Fine))" in plan and "fact_value" not in plan
    assert "GreaterThanOrEqual(fact_date,2021-01-01)" in plan_of(
        profiles.preview_slice(spark, small_dir)
    )


def test_hot_key_is_partially_aggregated_before_shuffle(spark, plan_of):
    skewed_df = make_readings(spark, [{}]).withColumn(
        "fact_value", explode(sequence(lit(1), lit(99_999)))
    )
    collapsed_df = collapse_replicates(skewed_df)
    assert repartition_unless_skewed(skewed_df, ["site_code"]) is skewed_df
    assert "partial_avg(fact_value" in plan_of(collapsed_df)
    assert collapsed_df.select("fact_value", "n_replicates").collect() == [
        (50_000, 99_999)
    ]


def with_scan_counter(df: DataFrame):
    """Return a DataFrame with the same rows and a function that reports how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def with_hot_key(df: DataFrame, template_df: DataFrame) -> DataFrame:
    values = explode(sequence(lit(1), lit(60_000)).cast("array<double>"))
    return df.unionByName(template_df.withColumn("fact_value", values))


@pytest.fixture
def large_table(spark):
    """Yield a DataFrame with two readings per site, sized for four 2,000-row tasks per core."""
    df = spark.range(8_000 * spark.sparkContext.defaultParallelism).crossJoin(
        make_readings(spark, [{}])
    )
    overrides = {
        "site_code": expr("string(id div 2)"),
        "fact_value": expr("double(id % 2)"),
    }
    with mock.patch.object(skew, "ROWS_PER_TASK", 2_000):
        yield df.withColumns(overrides).drop("id")


def max_partition_size(df: DataFrame) -> int:
    return max(collect_multiset(df.select(spark_partition_id().alias("task"))).values())


def test_find_duplicate_keys_bounds_partition_size(large_table):
    duplicates_df = audit.find_duplicate_keys(large_table).checkpoint()
    assert collect_multiset(duplicates_df, "n_rows", "n_values", "max_value") == {
        (2, 2, 1.0): large_table.count() // 2
    }
    assert max_partition_size(duplicates_df) < 2_000


def test_collapse_replicates_and_compare_releases_bound_partition_size(
    large_table, plan_of
):
    collapsed_df = collapse_replicates(large_table).checkpoint()
    n_rows = large_table.count()
    comparison_df = audit.compare_releases(
        *(df.withColumn("fact_year", lit(2021)) for df in (large_table, collapsed_df))
    )
    assert max_partition_size(collapsed_df) < 2_000
    assert (
        max(
            map(
                int,
                re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_of(comparison_df)),
            )
        )
        > n_rows / 2_000
    )
    assert collect_multiset(comparison_df, "old_rows", "n_resolved", "n_dropped") == {
        (n_rows, n_rows // 2, 0): 1
    }


def test_pivot_params_bounds_partition_size_with_hot_key(spark, large_table):
    wide_df = wide.pivot_params(
        with_hot_key(large_table, make_readings(spark, [{}]))
    ).checkpoint()
    assert collect_multiset(wide_df, "chlorine") == {
        (0.5,): large_table.count() // 2,
        (30_000.5,): 1,
    }
    assert max_partition_size(wide_df) < 2_000


def test_build_scans_skewed_feeds_at_most_twice(spark, small_dir, tmp_path):
    feed_df, get_scan_count = with_scan_counter(
        with_hot_key(read_feeds(spark, small_dir), builders.make_feed(spark, [{}]))
    )
    path = build_measurements(feed_df, builders.lookups(spark), str(tmp_path))
    assert (
        get_scan_count() <= 2
        and spark.read.parquet(path).filter("fact_value = 30000.5").count() == 1
    )


def test_report_scans_skewed_release_at_most_four_times(spark, small_dir, tmp_path):
    release_df, get_scan_count = with_scan_counter(
        with_hot_key(read_archive(spark, small_dir), make_readings(spark, [{}]))
    )
    write_report(release_df, str(tmp_path))
    assert get_scan_count() <= 4


def test_parse_feed_scans_once_for_headers_and_once_for_rows(spark, tmp_path):
    (tmp_path / "feed.txt").write_text(
        "SiteCode|POC|FactDate|ParamCode|Units|FactValue|MDL\n7|1||CLf|u|2|1\n|\n"
    )
    lines_df, get_scan_count = with_scan_counter(scan_lines(spark, str(tmp_path)))
    feed = parse_feed(lines_df)
    assert [df.count() for df in (feed.accepted, feed.rejected, feed.account)] == [
        1,
        1,
        1,
    ]
    assert get_scan_count() <= 2


def test_skewed_site_is_split_across_partitions_when_lookup_exceeds_broadcast_limit(
    spark,
):
    lookups = builders.lookups(spark, broadcast_limit_bytes=1)
    feed_df = with_hot_key(
        builders.make_feed(spark, [dict(site_code="8")]),
        builders.make_feed(spark, [{}]),
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf, force=True):
        for harmonized_df in (
            harmonize(feed_df, lookups),
            harmonize_scrubbed(scrub_feed(feed_df), lookups),
        ):
            assert collect_multiset(harmonized_df, "latitude") == {
                (35.0,): 60_000,
                (None,): 1,
            }
            assert (
                max(
                    collect_multiset(
                        harmonized_df.select(
                            "latitude", spark_partition_id().alias("task")
                        )
                    ).values()
                )
                < 30_000
            )


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with session_settings(spark, {key: "7"}):
            stack.enter_context(session_settings(spark, {key: "7"}))
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_broadcast_if_small_respects_size_limit(spark, plan_of):
    names_df = spark.range(1_000).selectExpr("id", "repeat('x', 1000) AS name")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit_bytes, expected_broadcasts in ((2_000_000, 1), (500_000, 0)):
            joined_df = spark.range(10).join(
                broadcast_if_small(names_df, limit_bytes), "id"
            )
            assert (
                count_plan_nodes(plan_of(joined_df), "BroadcastExchange")
                == expected_broadcasts
            )


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "test")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
