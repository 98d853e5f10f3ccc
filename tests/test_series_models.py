"""Tests for time series analyses and models, using synthetic data with known ground truth."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from rillgauge.functions.dates import is_before_year
from rillgauge.operators import relations, series, trends
from rillgauge.plans.chemistry import NUTRIENT_FORMS
from rillgauge.runtime import settings
from tests.support import (
    assert_same_rows,
    observation,
    observations,
    collect_rows,
    session_settings,
)


def create_yearly_observations(spark, values, months=(6,)):
    rows = [
        observation(value, date(year, month, 1))
        for year, value in enumerate(values, 2000)
        for month in months
    ]
    return observations(spark, rows)


def test_trailing_12_month_mean_skips_unsampled_months(spark):
    values_by_date = {
        date(2000, 1, 31): 1.0,
        date(2000, 12, 1): 3.0,
        date(2001, 1, 1): 8.0,
    }
    result = series.compute_trailing_monthly_means(
        observations(spark, map(observation, values_by_date.values(), values_by_date))
    )
    assert_same_rows(
        result.select("mean", "trailing_months", "trailing_mean"),
        [(1.0, 1, 1.0), (3.0, 2, 2.0), (8.0, 2, 5.5)],
    )


def test_consecutive_month_runs_span_year_boundary(spark):
    days = [
        date(1999, 6, 1),
        date(1999, 12, 5),
        date(2000, 1, 5),
        date(2000, 1, 9),
        date(2000, 2, 1),
    ]
    result = series.compute_completeness(
        observations(spark, [observation(1.0, day) for day in days * 2])
    )
    assert_same_rows(
        result, [("A", "s1", "NITRATE", days[0], days[-1], 5, 4, 4 / 9, 187, 3)]
    )


def test_linear_trend_of_exponential_and_constant_series(spark):
    growth_trend_df = trends.fit_linear_trends(
        create_yearly_observations(spark, [2 * 1.1**year for year in range(6)])
    )
    assert_same_rows(
        growth_trend_df.select("years", "slope", "r2"), [(6, math.log(1.1), 1.0)]
    )
    assert_same_rows(
        trends.fit_linear_trends(create_yearly_observations(spark, [0.1] * 5)).select(
            "slope", "r2"
        ),
        [(0.0, None)],
    )


def test_seasonal_sen_slope_is_robust_to_outlier_year(spark):
    result = trends.compute_seasonal_kendall_trends(
        create_yearly_observations(spark, [1.0, 1.5, 900.0, 2.5, 3.0], months=(1, 7))
    )
    assert_same_rows(
        result.select("pairs", "s", "tau", "sen_slope"), [(20, 12, 0.6, 0.5)]
    )


@pytest.mark.parametrize("stations", [200, 800])
def test_seasonal_kendall_partition_size_stays_bounded_as_series_count_grows(
    spark, stations
):
    station_ids = [f"s{i}" for i in range(stations)]
    rows = [
        observation(1.0 + year, date(2000 + year, 6, 1), station_id=station_id)
        for station_id in station_ids
        for year in range(5)
    ]
    with session_settings(spark, {settings.ROWS_PER_TASK: 100}):
        result = collect_rows(
            trends.compute_seasonal_kendall_trends(observations(spark, rows)).select(
                "*", spark_partition_id()
            )
        )
    assert_same_rows(
        [row[:-1] for row in result],
        [("A", station_id, "NITRATE", 10, 10, 1.0, 1.0) for station_id in station_ids],
    )
    assert max(Counter(row[-1] for row in result).values()) <= 40


@pytest.mark.parametrize("wobble", [1.0, 1.02])
@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([2.0] * 8 + [6.0] * 12, ("step", 2008, 3.0)),
        ([1.0] * 10 + [1.35] * 10, ("step", 2010, 1.35)),
        ([1.03**year for year in range(20)], ("trend", None, None)),
        ([0.1] * 20, ("stable", None, None)),
    ],
)
def test_change_point_detection_classifies_series_and_reports_step_year_and_ratio(
    spark, levels, expected, wobble
):
    result = trends.detect_change_points(
        create_yearly_observations(
            spark, [level * wobble ** (year % 2) for year, level in enumerate(levels)]
        )
    )
    assert_same_rows(result.select("verdict", "shift_year", "ratio"), [expected])


def test_only_values_off_by_power_of_ten_are_magnitude_errors(spark):
    result = series.find_magnitude_errors(
        create_yearly_observations(
            spark, [7.0, 7.2, 7.4, 7.6, 7.8] * 2 + [75.0, 7300.0, 0.74, 30.0]
        )
    )
    assert_same_rows(
        result.select("factor", "suggested_value"),
        [(10.0, 7.5), (1000.0, 7.3), (0.1, 7.4)],
    )


def test_unsampled_months_are_imputed_from_annual_harmonic(spark):
    values_by_month = {
        month: math.exp(1 + 0.5 * math.sin(2 * math.pi * (month - 2) / 12))
        for month in range(1, 13)
    }
    sampled_df = observations(
        spark,
        [
            observation(values_by_month[month], date(2000, month, 1))
            for month in range(4, 10)
        ],
    )
    assert_same_rows(
        trends.fill_seasonal_gaps(sampled_df).select("month", "filled"),
        values_by_month.items(),
    )


def test_quadratic_fit_trains_on_earlier_years_and_evaluates_on_holdout(spark):
    def build_sample_rows(year, temperature, error, origin):
        values_by_code = {
            "WTEMP": temperature,
            "OXY": 14 - 0.4 * temperature + 0.005 * temperature**2 + error,
        }
        return [
            observation(value, date(year, 1, 1), param_code=code, origin=origin)
            for code, value in values_by_code.items()
        ]

    cases = [(2001, 2.0, 0, "A"), (2002, 10.0, 0, "A"), (2003, 20.0, 0, "A")]
    cases += [(2012, 5.0, 0.3, "A"), (2013, 9.0, -0.3, "A")]
    underdetermined_cases = [
        (2001, 2.0, 0, "B"),
        (2002, 2.0, 0, "B"),
        (2003, 20.0, 0, "B"),
    ]
    readings_df = observations(
        spark,
        [
            row
            for case in cases + underdetermined_cases
            for row in build_sample_rows(*case)
        ],
    )
    paired_df = relations.pair_same_day_readings(readings_df, "WTEMP", "OXY")
    result = relations.evaluate_quadratic_fit(
        paired_df, "origin", is_before_year("date", 2012)
    )
    assert_same_rows(
        result.drop("baseline_rmse"), [("A", 3, 2, 14.0, -0.4, 0.005, 0.3)]
    )


def test_ions_are_converted_to_elemental_mass_before_comparison_with_total(spark):
    values_by_code = {"NITRATE": 6.2005, "NTOT": 1.5, "PHOSPHATE": 0.94971, "PTOT": 0.2}
    readings_df = observations(
        spark,
        [observation(value, param_code=code) for code, value in values_by_code.items()],
    )
    result = relations.find_components_exceeding_total(
        readings_df, NUTRIENT_FORMS, tolerance=0.1
    )
    assert_same_rows(
        result.select("total_code", "total", "sum_of_parts"), [("PTOT", 0.2, 0.30974)]
    )
