"""Test column expressions against expected values and reference implementations."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from rillgauge.functions import dates, geo, numbers, statistics, text
from rillgauge.operators.date_guessing import infer_dates
from rillgauge.providers.glorich import TIMESTAMP_PATTERNS
from tests.support import INF, NAN, assert_same_rows, create_df, create_key_value_df


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


def test_parse_iso_date_is_strict_except_for_zero_padding(spark):
    invalid = [
        "2015-02-29",
        "15-02-03",
        "2015-02",
        " 2015-02-03",
        "2015-02-03\n",
        "2015-02-03T10",
        "0000-01-01",
    ]
    expected = {
        "2016-02-29": date(2016, 2, 29),
        "2015-2-3": date(2015, 2, 3),
        None: None,
        **dict.fromkeys(invalid),
    }
    assert_function_outputs(spark, dates.parse_iso_date, expected)


def test_parse_loose_date_uses_first_three_numbers(spark):
    valid = [
        "2015-2-3",
        "2015-02-03-07",
        " 2015 - 02 - 03 ",
        "0002015-002-0003",
        "2015-02-03-",
    ]
    invalid = [
        "2015-02-29",
        "2015-02",
        "2015/02/03",
        "2015-02-03 10:00:00",
        "0-1-1",
        "10000-1-1",
        "NaT",
        "",
        None,
    ]
    expected = {
        **dict.fromkeys(valid, date(2015, 2, 3)),
        "15-02-03": date(15, 2, 3),
        **dict.fromkeys(invalid),
    }
    assert_function_outputs(spark, dates.parse_loose_date, expected)
    assert_function_outputs(
        spark,
        dates.is_valid_date,
        {raw: parsed is not None for raw, parsed in expected.items()},
    )


def test_normalise_datetime_requires_exact_pattern_match(spark):
    valid = ["2001-03-04 23:59:59", "2001-03-04", "03/04/2001 00:00"]
    invalid = [
        "2001-3-4",
        "2001-03-04 24:00:00",
        "13/04/2001 10:00",
        "03/04/2001",
        "spring 1992",
        None,
    ]
    expected = {**dict.fromkeys(valid, date(2001, 3, 4)), **dict.fromkeys(invalid)}
    assert_function_outputs(
        spark, lambda x: dates.normalise_datetime(x, TIMESTAMP_PATTERNS), expected
    )


def test_unsupported_date_pattern_raises(spark):
    with pytest.raises(ValueError, match="EEE"):
        dates.parse_date_with_pattern(col("x"), "EEE yyyy")


def test_infer_dates_parses_mixed_formats_and_flags_ambiguity(spark):
    april_third_variants = [
        "2001-04-03",
        "2001/4/3 9:05",
        "2001-04-03T23:30:00.5+02:00",
        "20010403",
        "3 April 2001",
        "03-Apr-01",
        "Apr 3, 2001 1:15 PM",
        " april 3 2001 ",
    ]
    expected = {
        **dict.fromkeys(april_third_variants, (date(2001, 4, 3), False)),
        "03.04.2001": (date(2001, 3, 4), True),
        "13.04.2001": (date(2001, 4, 13), False),
        "04/04/2001 10:00": (date(2001, 4, 4), False),
        "12/28/97": (date(1997, 12, 28), False),
        **dict.fromkeys(
            ["spring 1992", "2015-02", "2001-02-30", "2001-04-03 25:00", "", None],
            (None, False),
        ),
    }
    df = create_df(spark, "written string", [(raw,) for raw in expected])
    assert {
        row.written: (row.date, row.ambiguous)
        for row in infer_dates(df, "written").collect()
    } == expected

    day_first_row = infer_dates(
        df.where("written = '03.04.2001'"), "written", day_first=True
    ).first()
    assert (day_first_row.date, day_first_row.layout) == (date(2001, 4, 3), "d-M-yyyy")


def test_parse_decimal_comma(spark):
    invalid = [
        "1.234,5",
        "<0,5",
        "-",
        "n.d.",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "",
        None,
    ]
    expected = {
        "1,5": 1.5,
        " 2 ": 2.0,
        "1,5E-3": 0.0015,
        "-,5": -0.5,
        "+3.": 3.0,
        **dict.fromkeys(invalid),
    }
    assert_function_outputs(spark, numbers.parse_decimal_comma, expected)


def test_nan_and_infinity_are_neither_finite_nor_positive(spark):
    values = [1.0, 0.0, -1.0, NAN, INF, -INF, None]
    assert evaluate_column_function(spark, numbers.is_finite, values, "double") == [
        True,
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate_column_function(spark, numbers.is_positive, values, "double") == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]


def test_convert_units_returns_null_for_zero_divisor(spark):
    assert_function_outputs(
        spark,
        lambda x: numbers.convert_units(lit(100.0), x, lit(2.0)),
        {8.0: 25.0, 0.0: None},
        "double",
    )


def test_round_half_even_matches_numpy_and_normalises_negative_zero(spark):
    values = [0.125, 2.675, 1.015, -0.135, -0.001]
    rounded = evaluate_column_function(spark, numbers.round_half_even, values, "double")
    assert rounded == list(np.around(values, 2))
    assert math.copysign(1, rounded[-1]) == 1


def test_parameter_labels(spark):
    expected = {"pH": "pH", "ph": "ph (mg/l)", "OXY": "OXY (mg/l)"}
    assert_function_outputs(
        spark, lambda code: text.parameter_label(code, lit("mg/l")), expected
    )


def test_normal_quantiles_match_standard_library(spark):
    probabilities = [
        1e-15,
        1e-12,
        1e-6,
        0.01,
        0.075,
        1 / 11,
        0.5,
        0.6,
        0.925,
        0.999,
        1 - 1e-12,
    ]
    expected = [NormalDist().inv_cdf(probability) for probability in probabilities]
    assert evaluate_column_function(
        spark, statistics.normal_quantile, probabilities, "double"
    ) == pytest.approx(expected, rel=1e-14)


def test_skewness_and_standard_deviation_match_pandas(spark):
    groups = {"skewed": [1, 2, 4, 10], "two": [1, 2], "one": [5], "constant": [3, 3, 3]}
    grouped = create_key_value_df(spark, **groups).groupBy("key")
    expected = (
        pd.Series(groups).explode().astype(float).groupby(level=0).agg(["skew", "std"])
    )
    assert_same_rows(
        grouped.agg(
            statistics.sample_skewness("value"), statistics.sample_std("value")
        ),
        expected.astype(object).where(expected.notna(), None).itertuples(),
    )


def test_constant_values_have_zero_std_and_skewness_across_partitions(spark):
    df = create_key_value_df(spark, constant=[0.1] * 101).repartition(7)
    assert df.agg(
        statistics.sample_std("value"), statistics.sample_skewness("value")
    ).first() == (0.0, 0.0)


def test_boxcox_is_continuous_at_zero(spark):
    transformed = evaluate_column_function(
        spark,
        lambda exponent: statistics.boxcox(lit(8.0), exponent),
        [0.0, 1e-12, 2.0],
        "double",
    )
    assert transformed == pytest.approx([math.log(8), math.log(8), 31.5])


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    km_per_degree = math.radians(1) * geo.EARTH_RADIUS_KM
    point_pairs = [
        (0, 179.5, 0, -179.5),
        (89.5, 0, 89.5, 180),
        (10, 20, 10, 20),
        (0, 0, 0, 180),
        (None, 0, 0, 0),
    ]
    df = create_df(spark, "a double, b double, c double, d double", point_pairs)
    distances = [
        row[0] for row in df.select(geo.great_circle_km(*map(col, "abcd"))).collect()
    ]
    assert distances == pytest.approx(
        [km_per_degree, km_per_degree, 0, 180 * km_per_degree, None]
    )
