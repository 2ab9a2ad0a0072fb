import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dustline import cli
from dustline.jobs import build, merge, release_audit, report
from dustline.operators.filters import NoRowsError
from dustline.operators.harmonize import clean_measurements
from dustline.plans.sql import equivalent_sql
from dustline.schema import NETWORKS
from dustline.sources import tables
from dustline.sources.release import read_release, write_measurements
from dustline.sources.workbooks import PARAM_HEADERS, SITE_HEADERS
from tests import builders
from tests.builders import (
    collect_multiset,
    get_file_mtimes,
    make_sheet_xml,
    make_workbook,
)
from tests.comparison import assert_same_rows, run_sql


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def copy_feeds(source_dir: str, target_dir: Path, years: list[int]) -> None:
    for name in tables.FEED_TABLES.values():
        feed = pq.read_table(tables.table_path(source_dir, name))
        pq.write_table(
            feed.filter(pc.year(pc.field("fact_date")).isin(years)),
            target_dir / f"{name}.parquet",
        )


def test_stages_resume_after_failure_and_rerun_when_files_change(
    spark, small_dir, tmp_path
):
    for name in (*tables.SITE_TABLES.values(), tables.PARAM_TABLE):
        shutil.copyfile(
            tables.table_path(small_dir, name), tmp_path / f"{name}.parquet"
        )
    copy_feeds(small_dir, tmp_path, [2020, 2021])
    output_dir = tmp_path / "output"

    def run_pipeline() -> list[str]:
        result = build.run_all_stages(spark, str(tmp_path), str(output_dir))
        assert_same_rows(
            result.summary,
            run_sql(equivalent_sql("clean_table_summary"), str(tmp_path)),
        )
        return result.stages_run

    with mock.patch.object(
        build, "write_report", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        run_pipeline()
    assert run_pipeline() == ["report"]
    mtimes_before = get_file_mtimes(output_dir)
    assert run_pipeline() == [] and get_file_mtimes(output_dir) == mtimes_before

    next(iter(get_file_mtimes(output_dir / "report" / "density"))).write_text(
        "corrupted for the test"
    )
    assert run_pipeline() == ["report"]
    copy_feeds(small_dir, tmp_path, [2021])
    assert run_pipeline() == ["measurements", "report"]
    copy_feeds(small_dir, tmp_path, [1900])
    with pytest.raises(NoRowsError):
        run_pipeline()


def test_report_writes_notice_when_there_are_no_correlations(spark, tmp_path):
    release_df = builders.make_readings(
        spark, [dict(site_code="a"), dict(site_code="b", fact_value=2.0)]
    )
    report_tables = report.write_report(release_df, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(report_tables)
    assert (
        tmp_path / "pairwise_corr" / "_NOTICE.txt"
    ).read_text() == report.NO_CORRELATIONS_MESSAGE
    assert collect_multiset(
        report_tables["digest"], "n_obs", "mean_value", "max_correlation"
    ) == {(2, 1.5, None): 1}
    with pytest.raises(NoRowsError):
        report.write_report(
            builders.make_readings(spark, [dict(aqs_param_code="")]), str(tmp_path)
        )


def test_merge_upserts_by_key_and_recovers_from_failure(spark, tmp_path):
    lookups = builders.lookups(spark)
    store_dir = str(tmp_path)
    first_batch = [
        dict(site_code=site, poc="2")
        for site in ("displaced", "revised", "resent", "kept")
    ]
    first_batch += [
        dict(site_code="old", fact_date=date(2015, 1, 1)),
        dict(site_code="iron", feed_code="08126"),
    ]
    second_batch = [
        dict(site_code="displaced", poc="1", fact_value=7.0),
        dict(site_code="revised", poc="2", fact_value=2.0),
        dict(site_code="revised", poc="2"),
        dict(site_code="resent", poc="3"),
        dict(site_code="undated", fact_date=None, network="IMPROVE", feed_code="ZRf"),
    ]
    merge.merge_load(builders.make_feed(spark, []), lookups, store_dir, 0)
    merge.merge_load(builders.make_feed(spark, first_batch), lookups, store_dir, 1)
    mtimes_before = get_file_mtimes(tmp_path / "measurements")
    with mock.patch.object(
        merge, "write_measurements", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        merge.merge_load(builders.make_feed(spark, second_batch), lookups, store_dir, 2)
    for _ in range(2):
        merge.merge_load(builders.make_feed(spark, second_batch), lookups, store_dir, 2)

    assert sorted(
        collect_multiset(
            merge.read_merged(spark, store_dir),
            "site_code",
            "fact_value",
            *merge.LOAD_COLUMNS,
        ).elements()
    ) == [
        ("displaced", 7.0, 1, 2),
        ("iron", 1.0, 1, 1),
        ("kept", 1.0, 1, 1),
        ("old", 1.0, 1, 1),
        ("resent", 1.0, 1, 2),
        ("revised", 1.5, 1, 2),
        ("undated", 1.0, 2, 2),
    ]
    assert (
        len(mtimes_before.items() & get_file_mtimes(tmp_path / "measurements").items())
        == 2
    )


def test_merge_cleans_only_affected_keys_and_deduplicates_ledger(spark, tmp_path):
    lookups = builders.lookups(spark)
    store_dir = str(tmp_path)
    cleaned_site_counts = []
    first_batch = [
        dict(site_code=f"S{n}", fact_value=value)
        for n in range(50)
        for value in (1.0, 2.0, 2.0)
    ]
    merge.merge_load(builders.make_feed(spark, first_batch), lookups, store_dir, 1)

    def clean_spy(feed_df, *args):
        cleaned_site_counts.append(collect_multiset(feed_df, "site_code"))
        return clean_measurements(feed_df, *args)

    with mock.patch.object(merge, "clean_measurements", clean_spy):
        for load_id in (2, 3, 2):
            merge.merge_load(
                builders.make_feed(spark, [dict(site_code="S7", fact_value=6.0)]),
                lookups,
                store_dir,
                load_id,
            )
    assert (
        cleaned_site_counts[0] == {("S7",): 3}
        and spark.read.parquet(f"{store_dir}/ledger").count() == 101
    )
    assert collect_multiset(
        merge.read_merged(spark, store_dir), "fact_value", "last_load"
    ) == {(1.5, 1): 49, (3.0, 3): 1}


def test_merge_materializes_only_existing_rows_being_updated(spark, tmp_path):
    lookups = builders.lookups(spark)
    store_dir = str(tmp_path)
    materialized_dfs = []
    merge.merge_load(
        builders.make_feed(spark, [dict(site_code=f"S{n}") for n in range(50)]),
        lookups,
        store_dir,
        1,
    )
    incremental_df = builders.make_feed(
        spark, [dict(site_code=f"S{n}", fact_value=3.0) for n in range(48, 90)]
    )

    def materialize_spy(df):
        materialized_dfs.append(df.checkpoint())
        return materialized_dfs[-1]

    with mock.patch.multiple(
        merge, materialize=materialize_spy, broadcast_if_small=materialize_spy
    ):
        merge.merge_load(incremental_df, lookups, store_dir, 2)
    assert max(df.count() for df in materialized_dfs) == 2
    assert collect_multiset(merge.read_merged(spark, store_dir), "fact_value") == {
        (1.0,): 48,
        (2.0,): 2,
        (3.0,): 40,
    }


def test_merge_broadcasts_only_batch_sites_when_lookup_exceeds_limit(spark, tmp_path):
    lookups = builders.lookups(spark, broadcast_limit_bytes=1)
    feed_df = builders.make_feed(spark, [{}, dict(site_code="8")])
    with mock.patch.object(
        merge, "clean_measurements", wraps=clean_measurements
    ) as clean_spy:
        merge.merge_load(feed_df, lookups, str(tmp_path), 1)
    pruned_lookups = clean_spy.call_args.args[1]
    assert pruned_lookups.sites_are_small and pruned_lookups.sites.count() == 1
    assert collect_multiset(merge.read_merged(spark, str(tmp_path)), "latitude") == {
        (35.0,): 1,
        (None,): 1,
    }


def test_release_audit_uses_available_key_columns(spark, tmp_path):
    def write_release(name: str, sites: str, drop_columns=(), **extra_row) -> str:
        rows = [
            *(dict(site_code=site) for site in sites),
            dict(site_code="a", poc="01"),
            extra_row,
        ]
        return write_measurements(
            builders.make_readings(spark, rows).drop(*drop_columns),
            str(tmp_path / name),
        )

    old_path = write_release("old", "aaabbc", aqs_param_code=None, fact_date=None)
    new_path = write_release("new", "abbd", aqs_param_code="007")
    no_poc_path = write_release("coarse", "ab", ["poc"], site_code="e")
    mtimes_before = get_file_mtimes(tmp_path)
    output_dir = str(tmp_path / "output")
    assert set(
        collect_multiset(
            release_audit.audit_releases(spark, old_path, new_path, output_dir)
        )
    ) == {
        ("88115", 2021, 7, 4, 2, 3, 5, 4, 1, 1, 1, 1, 1),
        (None, None, 1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0),
        ("007", 2021, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0, 1),
    }
    cli.main(
        [
            "audit",
            old_path,
            no_poc_path,
            output_dir,
            "--code",
            "88115",
            "--year",
            "2021",
        ]
    )
    assert set(collect_multiset(spark.read.parquet(f"{output_dir}/release_audit"))) == {
        ("88115", 2021, 7, 4, 2, 3, 4, 3, 1, 1, 1, 1, 1)
    }
    assert ("new", "site_code, fact_date, aqs_param_code") in collect_multiset(
        spark.read.parquet(f"{output_dir}/release_audit_keys")
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(NoRowsError, match="no release at"):
        release_audit.audit_releases(spark, old_path, output_dir, output_dir)


def test_cli_persists_all_query_outputs(spark, small_dir, tmp_path):
    for query in ("drop_constant_columns", "chlorine_year_check"):
        cli.main(["query", query, small_dir, str(tmp_path)])
    column_summary_df, varying_df, check_df, preview_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in (
            "drop_constant_columns",
            "varying_elements",
            "chlorine_year_check",
            "chlorine_preview",
        )
    )
    retained_columns = {
        row.column_name for row in column_summary_df.filter("kept").collect()
    }
    assert (
        set(varying_df.columns) == {"site_code", "fact_date", *retained_columns}
        and "rubidium" not in retained_columns
    )
    assert (
        collect_multiset(preview_df, "aqs_param_code", "fact_year")
        == {("88115", 2021): 10}
        and check_df.first().n_rows > 10
    )


def test_cli_builds_from_workbooks_and_downloads(spark, tmp_path, capsys):
    def write_workbook(name: str, headers, **cells: str) -> str:
        row = [cells.get(header, "") for header in headers]
        (tmp_path / name).write_bytes(make_workbook(make_sheet_xml(list(headers), row)))
        return str(tmp_path / name)

    workbooks = [
        write_workbook(
            "csn.xlsx", SITE_HEADERS, SiteCode="X", AQSCode="7", Latitude="35"
        ),
        write_workbook("improve.xlsx", SITE_HEADERS, SiteCode="PARK1", Latitude="44"),
        write_workbook(
            "params.xlsx",
            PARAM_HEADERS,
            ParamCode="CLf",
            ParamName="Chlorine  (Fine)",
            AQSCode="88115",
        ),
    ]
    downloads_dir = tmp_path / "downloads"
    output_dir = str(tmp_path / "output")
    downloads_dir.mkdir()
    header = "SiteCode|POC|FactDate|Units|FactValue|MDL"
    (downloads_dir / "csn.txt").write_text(
        f"{header}|AQSParamCode\n07|1|2021-03-04|u|2|1|88115\ncut off\n"
    )
    (downloads_dir / "improve.txt").write_text(
        f"{header}|ParamCode\nPARK1|1|2020-03-04|u|3|1|CLf\n"
    )

    cli.main(["dimensions", *workbooks, output_dir])
    cli.main(["ingest", str(downloads_dir), output_dir])
    assert "88115" in capsys.readouterr().out
    clean_df = read_release(spark, f"{output_dir}/measurements")
    assert collect_multiset(clean_df, "site_code", "fact_value", "latitude") == {
        ("000000007", 2, 35): 1,
        ("PARK1", 3, 44): 1,
    }
    assert collect_multiset(spark.read.parquet(f"{output_dir}/quarantine")) == {
        ("csn.txt", "bad_field_count", "cut off"): 1
    }
    with pytest.raises(ValueError, match="missing headers"):
        cli.main(["dimensions", *reversed(workbooks), output_dir])

    previous_release = write_measurements(
        builders.make_readings(spark, [{}, {}]), str(tmp_path / "earlier")
    )
    with mock.patch.object(
        build, "write_report", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        cli.main(
            [
                "from-files",
                *workbooks,
                str(downloads_dir),
                output_dir,
                "--earlier-release",
                previous_release,
            ]
        )

    def run_pipeline():
        result = build.run_from_files(
            spark,
            dict(zip(NETWORKS, workbooks)),
            workbooks[2],
            str(downloads_dir),
            output_dir,
            previous_release,
        )
        return result.stages_run, *collect_multiset(
            result.summary, "n_obs", "n_located"
        )

    downstream_stages = ["report", "missing_coordinates", "duplicate_audit"]
    assert run_pipeline() == (downstream_stages, (2, 0)) and run_pipeline() == (
        [],
        (2, 0),
    )
    audit_df = spark.read.parquet(f"{output_dir}/duplicate_audit")
    assert set(collect_multiset(audit_df, "dataset", "n_rows", "extra_rows")) == {
        ("Old parquet", 2, 1),
        ("New parquet", 1, 0),
    }
    write_workbook(
        "csn.xlsx", SITE_HEADERS, SiteCode="7", Latitude="35", Longitude="-80"
    )
    (downloads_dir / "more.txt").write_text(
        f"{header}|ParamCode\nPARK1|1|2020-03-05|u|3|1|CLf\n"
    )
    assert run_pipeline() == (
        ["dimensions", "measurements", *downstream_stages],
        (3, 1),
    )
