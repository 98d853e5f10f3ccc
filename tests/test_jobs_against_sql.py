"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from rillgauge.catalogue import JOBS
from tests.expected_results import EXPECTED_SQL
from tests.support import assert_matches_sql

# These jobs summarise their input, so they return rows of zeros or nulls even when it is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "station_filter_counts": 8,
    "glorich_cell_quality": 3,
    "matched_value_counts": 6,
    "cleaning_stage_counts": 5,
    "coverage_totals": 1,
    "observed_year_range": 1,
}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(JOBS[name](spark, sample_data), sample_data, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_data, large_scale_plans, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), awkward_data, EXPECTED_SQL[name]
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
