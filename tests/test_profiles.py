import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from dustline.operators import audit, distributions, profile, quantiles, wide
from dustline.plans import profiles
from dustline.plans.sql import equivalent_sql
from dustline.runtime.session import create_local_df
from tests.builders import collect_multiset, epoch_day, make_readings
from tests.comparison import run_sql


def values(spark, **values_by_param: list):
    return make_readings(
        spark,
        [
            dict(param_name=name, fact_value=v)
            for name, vs in values_by_param.items()
            for v in vs
        ],
    )


@pytest.mark.parametrize("per_task", [700, quantiles.VALUES_PER_TASK])
def test_quantiles_are_exact_regardless_of_partition_size(spark, per_task):
    rng = np.random.default_rng(1)
    groups = {
        "skewed": rng.lognormal(size=25_000),
        "tied": np.where(rng.random(3_000) < 0.4, 1.0, rng.normal(size=3_000).round(1)),
        "narrow": 1e9 + rng.random(201) * 1e-3,
        "sorted": np.arange(200.0),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([-4.0]),
    }
    rows = [
        (name, value)
        for name, group in groups.items()
        for value in [*group, None, math.nan]
    ]
    df = create_local_df(spark, [*rows, ("empty", None)], "name string, value double")
    probabilities = {
        "low": 0.0,
        "tenth": 0.1,
        "third": 1 / 3,
        "half": 0.5,
        "high": 0.999,
        "top": 1.0,
    }
    counts_df = quantiles.count_values(df, ["name"], "value")
    result = quantiles.quantiles_from_counts(
        counts_df, ["name"], probabilities, per_task
    ).collect()
    assert {row.name: row.n_values for row in result} == {
        name: len(group) for name, group in groups.items()
    }
    for row in result:
        expected = np.quantile(groups[row.name], list(probabilities.values()))
        np.testing.assert_allclose(row[2:], expected, rtol=1e-15)


def test_ungrouped_quantile(spark):
    assert quantiles.quantile(
        values(spark, a=[1, 2, 3, 10]), "fact_value", 0.1
    ) == pytest.approx(1.3)
    assert quantiles.quantile(values(spark, a=[None]), "fact_value", 0.1) is None


def test_filter_within_sd_keeps_boundary_values_and_constant_groups(spark):
    df = values(
        spark, ends=[1, 2, 3], lone=[5], equal=[0.1] * 7, tail=[0, 0, 0, 9, None]
    )
    assert collect_multiset(profile.within_sd(df), "param_name") == {
        ("ends",): 3,
        ("equal",): 7,
        ("tail",): 3,
    }


def test_sampling_interval(spark):
    days_by_site = {"a": [0, 0, 3, 9], "b": [5]}
    df = make_readings(
        spark,
        [
            dict(site_code=s, fact_date=epoch_day(d))
            for s in days_by_site
            for d in days_by_site[s]
        ],
    )
    assert set(collect_multiset(profile.sampling_interval(df, ["site_code"]))) == {
        ("a", 3, 4.5, 6),
        ("b", 1, None, None),
    }


def test_pocs_are_sorted_as_strings_with_nulls_last(spark):
    counts_df = audit.poc_counts(
        make_readings(spark, [dict(poc=poc) for poc in ["2", "10", None, "1", "1"]])
    )
    assert collect_multiset(audit.poc_usage(counts_df), "n_pocs", "pocs") == {
        (4, "1, 10, 2"): 1
    }
    assert (
        audit.multi_poc_params(counts_df).first().poc_counts
        == "POC 1: 2; POC 10: 1; POC 2: 1; POC NA: 1"
    )


def test_duplicate_audit_uses_available_key_columns(spark):
    df = make_readings(spark, [dict(site_code=site) for site in "aaabcc"])
    result = audit.compare_duplicates(
        {"full": df.drop("aqs_param_code"), "empty": df.limit(0)}
    )
    assert set(collect_multiset(result)) == {
        ("full", "site_code, fact_date, poc", 6, 3, 2, 3),
        ("empty", "site_code, fact_date, aqs_param_code, poc", 0, 0, 0, 0),
    }
    assert collect_multiset(audit.missing_coordinates(df.limit(0))) == {(0, 0, None): 1}


def test_date_histogram_is_right_closed_and_includes_empty_bins(spark):
    df = make_readings(
        spark, [dict(fact_date=epoch_day(day)) for day in (-15, 0, 15, 16, 100)]
    )
    expected = {
        (epoch_day(center), n): 1
        for center, n in [(-30, 1), (0, 2), (30, 1), (60, 0), (90, 1)]
    }
    assert (
        collect_multiset(distributions.date_histogram(df), "bin_center", "n_obs")
        == expected
    )
    assert distributions.date_histogram(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("counts", "bins", "filled"),
    [([1, 2, 3, 4, 59], 30, {0: 2, 1: 2, 29: 1}), ([7, 7], 1, {0: 2}), ([], 0, {})],
)
def test_site_count_histogram(spark, counts, bins, filled):
    rows = distributions.site_count_histogram(
        create_local_df(spark, zip(counts), "n_obs long")
    ).collect()
    assert len(rows) == bins
    assert {row.bin_index: row.n_sites for row in rows if row.n_sites} == filled


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1, 2, 0.1, 5, None),
        (2, 3, 0.1, 5, None),
        (4, 1, 0.1, 5, None),
        (None, 9e12, 0.7, 5, 1),
        (7, None, None, 5, None),
        (None, None, None, None, 2),
    ]
    df = create_local_df(
        spark, rows, "a double, b double, c double, constant double, apart double"
    )
    for partitioned_df in (df.coalesce(1), df.repartition(3)):
        result = wide.pairwise_corr(partitioned_df, {name: name for name in df.columns})
        cells = {(row.var1, row.var2): row[2:] for row in result.collect()}
        assert len(cells) == 16
        assert cells["a", "b"] == cells["b", "a"] == (3, pytest.approx(-0.654654))
        assert cells["a", "c"] == cells["c", "a"] == (3, None)
        assert (cells["a", "apart"], cells["b", "apart"], cells["c", "c"]) == (
            (0, None),
            (1, None),
            (4, 1.0),
        )
    assert wide.pairwise_corr(df, {"a": "a", "constant": "constant"}).isEmpty()
    assert wide.drop_constant_columns(df).columns == ["a", "b", "c", "apart"]


def test_melt_matrix(spark):
    matrix_df = create_local_df(
        spark, [("a", 1.0, None)], "var1 string, a double, b double"
    )
    assert collect_multiset(wide.melt_matrix(matrix_df, ["var1"])) == {
        ("a", "a", 1.0): 1,
        ("a", "b", None): 1,
    }


@pytest.mark.parametrize(
    ("query", "rows"),
    [(profiles.density, "read_measurements"), (profiles.density_zoomed, "within_sd")],
)
@pytest.mark.parametrize("folder", ["medium_dir", "damaged_dir"])
def test_density_matches_exact_gaussian_kde(spark, request, folder, query, rows):
    data_dir = request.getfixturevalue(folder)
    input_pdf = (
        run_sql(equivalent_sql(rows), data_dir).to_pandas().dropna(subset="fact_value")
    )
    samples = {
        name: v.to_numpy()
        for name, v in input_pdf.groupby("param_name").fact_value
        if v.nunique() > 1
    }
    median_mdls = (
        run_sql(equivalent_sql("value_stats"), data_dir)
        .to_pandas()
        .set_index("param_name")
        .median_mdl
    )
    curves = query(spark, data_dir).toArrow().to_pandas().sort_values("point_index")
    assert set(curves.param_name) == set(samples)
    for name, curve in curves.groupby("param_name"):
        v, median_mdl = samples[name], median_mdls[name]
        spread = min(
            v.std(ddof=1), np.ptp(np.quantile(v, [0.25, 0.75])) / 1.34 or np.inf
        )
        bandwidth = 0.9 * spread * len(v) ** -0.2
        x = np.linspace(min(v.min(), median_mdl), max(v.max(), median_mdl), 512)
        z = (x[:, None] - v) / bandwidth
        expected = np.exp(-z * z / 2).mean(axis=1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(
            curve[["bandwidth", "median_mdl"]],
            [[bandwidth, median_mdl]] * 512,
            rtol=1e-9,
        )
        np.testing.assert_allclose(curve.x, x, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(
            curve.density, expected, rtol=1e-3, atol=1e-6 / spread
        )


def assert_near_quantile(
    sample: pd.Series, estimate: float, probability: float, tolerance: float
):
    assert (sample < estimate).mean() <= probability + tolerance
    assert (sample > estimate).mean() <= 1 - probability + tolerance


def test_approx_summary_is_within_tolerance(spark, medium_dir):
    input_pdf = (
        run_sql(equivalent_sql("read_measurements"), medium_dir)
        .to_pandas()
        .fillna({"units": "?"})
    )
    groups = dict(iter(input_pdf.groupby(list(profile.PARAM_KEY))))
    estimates = (
        profiles.approx_summary(spark, medium_dir).fillna({"units": "?"}).collect()
    )
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row[:3]]
        keys = (["site_code"], ["fact_date"], ["site_code", "fact_date"])
        assert row.n_obs == len(group)
        assert row[4:7] == pytest.approx(
            [len(group.drop_duplicates(key)) for key in keys], rel=0.05, abs=2
        )
        if len(mdls := group.mdl.dropna()):
            assert_near_quantile(mdls, row.median_mdl, 0.5, 0.01)


def test_approx_quantiles_are_within_tolerance(spark, damaged_dir):
    sql = f"""
        SELECT network, feed_code, year(fact_date), list(fact_value) FROM ({equivalent_sql("raw_feeds")})
        WHERE isfinite(fact_value) AND fact_value NOT IN (-999, -777) GROUP BY ALL
    """
    groups = {
        tuple(key): v
        for *key, v in map(dict.values, run_sql(sql, damaged_dir).to_pylist())
    }
    estimates_df = profiles.approx_quantiles(spark, damaged_dir)
    assert {row[:3]: row.n_values for row in estimates_df.collect()} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates_df.where(col("n_values") > 1).collect():
        for estimate, probability in zip(row[4:], (0.1, 0.5, 0.9)):
            assert_near_quantile(
                pd.Series(groups[row[:3]]), estimate, probability, 0.005
            )
