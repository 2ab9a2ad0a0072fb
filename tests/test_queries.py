"""Compare every query that has a SQL equivalent against DuckDB on damaged input tables."""

from importlib import resources

import pytest

from dustline.cli import get_queries
from dustline.plans.sql import equivalent_sql
from tests.comparison import assert_same_rows, run_sql

SQL_NAMES = {
    **{
        name: name
        for name in get_queries()
        if (resources.files("dustline.plans.sql") / f"{name}.sql").is_file()
    },
    "run_all_stages": "clean_table_summary",
    "exploratory_report": "report_digest",
}


@pytest.mark.parametrize("name", SQL_NAMES)
def test_query_matches_equivalent_sql(spark, damaged_dir, name):
    expected = run_sql(equivalent_sql(SQL_NAMES[name]), damaged_dir)
    assert expected.num_rows > 0
    assert_same_rows(get_queries()[name](spark, damaged_dir), expected)
