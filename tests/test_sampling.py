import pytest

from dustline.operators import sampling
from dustline.operators.filters import nullify_non_finite
from dustline.plans import models, profiles
from dustline.sources.tables import read_archive
from tests.builders import collect_multiset


def test_sample_is_deterministic_subset_of_expected_size(spark, damaged_dir):
    archive_df = read_archive(spark, damaged_dir).filter("aqs_param_code <> ''")
    sample_df = profiles.sample_per_param(spark, damaged_dir)
    group_sizes = collect_multiset(archive_df, "aqs_param_code")
    assert collect_multiset(sample_df, "aqs_param_code", "n_population") == {
        (*k, n): min(n, 100) for k, n in group_sizes.items()
    }
    assert collect_multiset(
        nullify_non_finite(sample_df), *archive_df.columns
    ) <= collect_multiset(nullify_non_finite(archive_df))
    resampled_df = sampling.sample_per_group(
        archive_df.repartition(7), ["aqs_param_code"], 100
    )
    assert collect_multiset(nullify_non_finite(resampled_df)) == collect_multiset(
        nullify_non_finite(sample_df)
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    # Each of 400 groups has 150 copies of one row, 15 copies of another and 135 unique rows.
    df = spark.range(400 * 300).selectExpr(
        "id div 300 AS batch",
        "CASE WHEN id % 300 < 150 THEN -1 WHEN id % 300 < 165 THEN -2 ELSE id END AS v",
    )
    sample_counts = collect_multiset(sampling.sample_per_group(df, ["batch"], 20), "v")
    assert sample_counts.total() == 8_000
    assert sample_counts[-1,] == pytest.approx(4_000, abs=160)
    assert sample_counts[-2,] == pytest.approx(400, abs=70)


def test_folds_are_balanced_deterministic_and_seed_dependent(spark):
    df = spark.range(2_000).selectExpr("string(id % 103) AS site")
    folds = collect_multiset(sampling.assign_folds(df, "site", 5))
    assert sorted(fold for _, fold in folds) == sorted([1, 2, 3, 4, 5] * 20 + [1, 2, 3])
    assert folds == collect_multiset(
        sampling.assign_folds(df.repartition(7), "site", 5)
    )
    assert folds != collect_multiset(sampling.assign_folds(df, "site", 5, seed=1))


def test_mask_random_masks_only_non_null_values_and_depends_on_seed(spark):
    df = spark.range(100).selectExpr("id", "if(id < 70, null, id) AS y")

    def get_masked_ids(input_df, **options):
        masked_df = sampling.mask_random(input_df, "id", "y", **options)
        assert masked_df.filter("masked AND y IS NOT NULL").isEmpty()
        return {row.id for row in masked_df.filter("masked").collect()}

    assert len(get_masked_ids(df)) == 20
    assert (
        get_masked_ids(df)
        == get_masked_ids(df.repartition(3))
        != get_masked_ids(df, seed=1)
    )
    assert get_masked_ids(df, n=50) == set(range(70, 100))


def test_masked_moisture_preserves_ground_truth(spark, small_dir):
    rows = models.mask_random(spark, small_dir).collect()
    assert sum(row.masked for row in rows) == 20
    assert all(
        row.y == (None if row.masked else row.y_true) and row.y_true for row in rows
    )
