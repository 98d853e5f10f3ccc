"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from rillgauge.catalogue import JOBS
from rillgauge.operators.monthly import monthly_stats
from rillgauge.plans import inputs, preparation


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def extract_scan_details(plan, label):
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


def test_cleaning_uses_column_pruning_broadcast_join_and_one_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(
        monthly_stats(
            inputs.load_crosswalk(spark, tiny_data).harmonise(
                inputs.load_source_observations(spark, tiny_data)
            )
        )
    )
    assert count_shuffles(plan) == 1
    assert "BroadcastHashJoin" in plan and "partial_avg" in plan
    assert not re.search(
        r"\b(param_desc|unit|delivered_at):", extract_scan_details(plan, "ReadSchema")
    )


def test_preparation_pushes_down_filters_and_shuffles_only_to_deduplicate(
    spark, tiny_data, plan_of
):
    plan = plan_of(preparation.waterbase_source(spark, tiny_data).observations())
    assert count_shuffles(plan) == 1
    assert "EqualTo(parameter_water_body_category,RW)" in extract_scan_details(
        plan, "PushedFilters"
    )


def test_series_jobs_push_down_filters_and_prune_columns(spark, tiny_data, plan_of):
    plan = plan_of(JOBS["monthly_series"](spark, tiny_data))
    assert "GreaterThan(value,0.0)" in extract_scan_details(plan, "PushedFilters")
    assert not re.search(
        "lat|lon|param_desc|unit", extract_scan_details(plan, "ReadSchema")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("melt_glorich_samples", 0),
        ("guess_sample_dates", 0),
        ("trim_observations", 0),
        ("observation_skew", 0),
        ("box_outliers", 0),
        ("preview_observations", 0),
        ("seasonal_profiles", 1),
        ("seasonal_anomalies", 1),
        ("climatology_release_diff", 1),
        ("record_completeness", 2),
        ("level_shifts", 2),
        ("seasonal_kendall", 2),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, tiny_data, plan_of, name, expected
):
    plan = plan_of(JOBS[name](spark, tiny_data))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
