"""Tests for box plots, histograms, Q-Q plots and sigma clipping against hand-computed or NumPy results."""

from statistics import NormalDist

import numpy as np
import pytest

from rillgauge.operators import diagnostics
from rillgauge.operators.clipping import sigma_clip_limits
from rillgauge.operators.quantiles import compute_value_counts
from rillgauge.plans.transforms import qq_points
from rillgauge.plans.transforms_sql import NORMALISED_MONTHLY
from tests.support import assert_same_rows, create_key_value_df, run_sql

VALUES_WITH_OUTLIER = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]


def tallies(spark, **groups):
    return compute_value_counts(create_key_value_df(spark, **groups), ["key"])


def compute_bin_counts(spark, values, bins=None):
    rows = (
        diagnostics.histogram(tallies(spark, only=values), ["key"], bins)
        .orderBy("bin")
        .collect()
    )
    return [row.n_values for row in rows]


def compute_expected_qq_points(key, values):
    quantiles = [
        NormalDist().inv_cdf(position / (len(values) + 1))
        for position in range(1, len(values) + 1)
    ]
    return [
        (
            key,
            position,
            float(value),
            quantile,
            float(np.mean(values) + np.std(values) * quantile),
        )
        for position, (value, quantile) in enumerate(
            zip(sorted(values), quantiles), start=1
        )
    ]


def test_whiskers_end_at_last_value_within_fence_and_are_clamped_to_quartiles(spark):
    value_counts_df = tallies(
        spark,
        outlier=VALUES_WITH_OUTLIER,
        far_tail=[1, 1, 1, 100],
        on_fence=[0.1, 0.1, 0.2, 0.3, 0.6],
    )
    assert_same_rows(
        diagnostics.compute_boxplot_stats(value_counts_df, ["key"]),
        [
            ("outlier", 10, 3.25, 5.5, 7.75, 1.0, 9.0, 1),
            ("far_tail", 4, 1.0, 1.0, 25.75, 1.0, 25.75, 1),
            ("on_fence", 5, 0.1, 0.2, 0.3, 0.1, 0.6, 0),
        ],
    )


def test_outliers_report_side_and_fence_value(spark):
    df = create_key_value_df(
        spark,
        high=VALUES_WITH_OUTLIER,
        low=[-value for value in VALUES_WITH_OUTLIER],
        constant=[2, 2, 2],
    )
    assert_same_rows(
        diagnostics.box_outliers(df, ["key"]),
        [("high", 100.0, "high", 14.5), ("low", -100.0, "low", -14.5)],
    )


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        (VALUES_WITH_OUTLIER, [5, 4, *[0] * 21, 1]),
        ([3, 3, 3], [3]),
        ([1] * 8 + [10], [8, 0, 1]),
        ([1, 2, 3, 4, 1e9], [4, *[0] * 48, 1]),
    ],
    ids=["by_rule", "constant", "no_interquartile_range", "at_most_fifty"],
)
def test_histogram_selects_number_of_bins(spark, values, counts):
    assert compute_bin_counts(spark, values) == counts


def test_histogram_matches_numpy_for_values_on_bin_edges(spark):
    values = [round(0.1 * step, 1) for step in range(1, 32)]
    assert (
        compute_bin_counts(spark, values, bins=30)
        == np.histogram(values, 30)[0].tolist()
    )


def test_qq_points_assigns_consecutive_positions_to_ties(spark, either_plan):
    groups = {"outlier": VALUES_WITH_OUTLIER, "tied": [5] * 20 + [1, 9], "single": [4]}
    expected = [
        point
        for key, values in groups.items()
        for point in compute_expected_qq_points(key, values)
    ]
    assert_same_rows(
        diagnostics.qq_points(
            create_key_value_df(spark, **groups, none=[None]), ["key"], "value"
        ),
        expected,
    )


def test_qq_points_matches_reference_on_sample_tables(spark, tiny_data):
    sql = f"SELECT param_code, list(pt_value) AS values FROM ({NORMALISED_MONTHLY}) WHERE pt_value NOTNULL GROUP BY 1"
    expected = [
        point
        for row in run_sql(tiny_data, sql).to_pylist()
        for point in compute_expected_qq_points(*row.values())
    ]
    assert_same_rows(qq_points(spark, tiny_data), expected)


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, either_plan):
    inliers = [1.0, 1.1, 1.2, 1.3, 1.4, 1.5] * 8
    df = create_key_value_df(
        spark,
        layered=[*inliers, 10.0, 1e6, 1e40, 1e250],
        constant=[0.1] * 7,
        calm=inliers,
    )
    assert_same_rows(
        sigma_clip_limits(df, ["key"]),
        [
            ("layered", 52, 48, 4, 1.0, 1.5),
            ("constant", 7, 7, 0, 0.1, 0.1),
            ("calm", 48, 48, 0, 1.0, 1.5),
        ],
    )
