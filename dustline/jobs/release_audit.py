"""Compare two stored releases without rebuilding or modifying either."""

from pyspark.sql import DataFrame, SparkSession

from dustline.operators import audit
from dustline.runtime.session import create_local_df
from dustline.schema import CHLORINE_CODE, STUDY_YEAR
from dustline.sources.outputs import save_table
from dustline.sources.release import open_release, read_partition

AUDIT = "release_audit"
AUDIT_KEYS = "release_audit_keys"


def audit_releases(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output_dir: str,
    code: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Write and return an audit of duplicates in both releases and of keys the new one resolved, dropped or added.

    The result has one row per parameter and year, optionally filtered by ``code`` and ``year``. Each
    release's key columns are listed in a separate table.
    """
    releases = {
        "old": open_release(spark, old_path, code, year),
        "new": open_release(spark, new_path, code, year),
    }
    key_rows = [
        (label, ", ".join(audit.get_audit_key(release)))
        for label, release in releases.items()
    ]
    save_table(
        create_local_df(spark, key_rows, "release string, key_cols string").coalesce(1),
        output_dir,
        AUDIT_KEYS,
    )
    return save_table(audit.compare_releases(**releases), output_dir, AUDIT)


def compare_slice(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    code: str = CHLORINE_CODE,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Audit duplicates in one parameter-year partition, returning one row per release."""
    paths = {"Old parquet": old_path, "New parquet": new_path}
    return audit.compare_duplicates(
        {
            label: read_partition(spark, path, code, year)
            for label, path in paths.items()
        }
    )
