"""Tests for the Box-Cox fit against direct evaluation of the log-likelihood."""

from datetime import date

import numpy as np
import pytest

from rillgauge import schemas
from rillgauge.operators.boxcox import apply_boxcox, apply_standard_scale, fit_boxcox
from rillgauge.operators.quantiles import compute_value_counts
from rillgauge.plans.transforms import apply_saved_boxcox
from tests.support import (
    assert_same_rows,
    create_key_value_df,
    observation,
    observations,
    write_input_table,
)


def log_likelihood(values, exponent):
    log_values = np.log(np.array(values, dtype=np.longdouble))
    centred = log_values - log_values.mean()
    transformed = np.expm1(exponent * centred) / exponent if exponent else centred
    return -log_values.sum() - len(log_values) / 2 * np.log(transformed.var())


def fit_boxcox_by_key(spark, **groups):
    return {
        row.key: row
        for row in fit_boxcox(
            create_key_value_df(spark, **groups), ["key"], "value"
        ).collect()
    }


def test_fit_matches_known_lambdas(spark):
    fits = fit_boxcox_by_key(
        spark,
        skewed=[1, 2, 4, 10],
        geometric=[1, 2, 4, 8, 16],
        close_pair=[7.001, 7.002],
    )
    assert {key: fit["lambda"] for key, fit in fits.items()} == {
        "skewed": -0.1307,
        "geometric": 0,
        "close_pair": 0,
    }


def test_lambda_locally_maximises_log_likelihood_across_distributions(spark):
    rng = np.random.default_rng(3)
    samples = {
        "lognormal": rng.lognormal(0, 2, 800),
        "narrow": rng.normal(7.5, 0.3, 800),
        "left_skewed": 100 - rng.gamma(2, 5, 800),
        "exponential": rng.exponential(1e-9, 800),
        "outlier": np.append(rng.normal(10, 1, 500), 1e7),
        "vast": 10.0 ** rng.uniform(-200, 250, 300),
        "two_levels": np.array([1.0] * 90 + [3.0] * 10),
    }
    for key, fit in fit_boxcox_by_key(
        spark, **{key: values.tolist() for key, values in samples.items()}
    ).items():
        llf_at_fit, llf_below, llf_above = (
            log_likelihood(samples[key], fit["lambda"] + step)
            for step in (0, -1e-4, 1e-4)
        )
        assert llf_at_fit >= max(llf_below, llf_above), key
        assert fit.log_likelihood == pytest.approx(float(llf_at_fit), rel=1e-11), key
        assert not fit.at_bound


def test_out_of_range_lambda_is_clamped_and_flagged(spark):
    fits = fit_boxcox_by_key(
        spark, low=[1000.001] * 9 + [1000.002], high=[1000.002] * 9 + [1000.001]
    )
    assert {key: (fit["lambda"], fit.at_bound) for key, fit in fits.items()} == {
        "low": (-10, True),
        "high": (10, True),
    }


def test_unfittable_groups_are_retained_with_null_parameters(spark):
    fits = fit_boxcox_by_key(spark, constant=[3, 3, 3], single=[2], with_zero=[0, 1, 2])
    assert sorted(map(tuple, fits.values())) == [
        ("constant", 3, None, None, None),
        ("single", 1, None, None, None),
        ("with_zero", 3, None, None, None),
    ]


def test_fit_on_value_counts_matches_fit_on_raw_rows(spark):
    df = create_key_value_df(
        spark, tied=np.random.default_rng(5).integers(1, 20, 500).tolist()
    ).repartition(5)
    assert_same_rows(
        fit_boxcox(compute_value_counts(df, ["key"]), ["key"], "value", "weight"),
        fit_boxcox(df, ["key"], "value"),
    )


def test_transform_is_strictly_increasing(spark):
    df = create_key_value_df(spark, skewed=[0.5, 1, 1.1, 2, 4, 10, 300])
    rows = (
        apply_boxcox(df, fit_boxcox(df, ["key"], "value"), ["key"], "value")
        .orderBy("value")
        .collect()
    )
    assert all(
        previous.pt_value < current.pt_value
        for previous, current in zip(rows, rows[1:])
    )


def test_new_values_use_saved_fit_without_refitting(spark, tmp_path):
    training_rows = [observation(value) for value in (1.0, 2.0, 4.0, 8.0, 16.0)]
    new_rows = [observation(value, date(2015, 1, 1)) for value in (4.0, 1e6)]
    unseen_param_row = observation(3.0, date(2016, 1, 1), param_code="NEW")
    write_input_table(
        tmp_path,
        "river_observations",
        schemas.OBSERVATIONS_SCHEMA,
        [*training_rows, *new_rows, unseen_param_row],
    )
    write_input_table(tmp_path, "trim_limits", schemas.TRIM_LIMITS_SCHEMA, [])

    result_df = apply_saved_boxcox(spark, str(tmp_path), str(tmp_path / "out")).select(
        "value", "lambda", "z"
    )
    stddev = np.log([1, 2, 4, 8, 16]).std(ddof=1)
    assert_same_rows(
        result_df,
        [
            (4.0, 0.0, 0.0),
            (1e6, 0.0, float(np.log(1e6 / 4) / stddev)),
            (3.0, None, None),
        ],
    )

    saved_scale_df = spark.read.parquet(str(tmp_path / "out" / "scale"))
    reapplied_df = apply_standard_scale(
        observations(spark, [*new_rows, unseen_param_row]),
        saved_scale_df,
        ["param_code"],
        "value",
    )
    assert_same_rows(reapplied_df.select("value", "lambda", "z"), result_df)
