"""Test approximate and randomised jobs against their error bounds and statistical guarantees."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from rillgauge.operators import estimates
from rillgauge.operators.sampling import sample_per_stratum
from rillgauge.operators.typology import k_means
from rillgauge.plans import chemistry, overview, preparation
from rillgauge.plans.inputs_sql import FINITE_OBSERVATIONS, POSITIVE_OBSERVATIONS
from tests.support import (
    assert_same_rows,
    create_df,
    create_key_value_df,
    observation,
    observations,
    collect_rows,
    run_sql,
)


def load_values_by_key(data_dir, key, where="true"):
    table = run_sql(
        data_dir,
        f"SELECT {key}, list(value) FROM ({FINITE_OBSERVATIONS}) WHERE {where} GROUP BY ALL",
    )
    return {row[:-1]: np.sort(row[-1]) for row in collect_rows(table)}


def assert_rank_within(values, estimate, probability, relative_error):
    assert values[0] <= estimate <= values[-1]
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def compute_within_cluster_sse(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_key = load_values_by_key(data_dir, "param_code")
    rows = overview.approx_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_key) * len(overview.UPPER_PROBABILITIES)
    for row in rows:
        assert row.n == len(values_by_key[row.param_code,])
        assert_rank_within(
            values_by_key[row.param_code,], row.estimate, row.probability, 0.0005
        )


def test_rank_error_bound_holds_across_many_partitions(spark):
    num_rows = 600_000
    df = spark.range(num_rows, numPartitions=24).withColumns(
        {"key": lit("only"), "v": col("id") * 7919 % num_rows}
    )
    for row in estimates.approx_quantiles(
        df, ["key"], "v", [0.999, 0.5], 0.0005
    ).collect():
        assert_rank_within(np.arange(num_rows), row.estimate, row.probability, 0.0005)


def test_whiskers_are_exact_given_approx_quartiles(spark, data_dir):
    values_by_key = load_values_by_key(
        data_dir, "param_code, origin, year(date)", "date IS NOT NULL"
    )
    boxes = overview.approx_box_summary(spark, data_dir).collect()
    assert sorted(box[:3] for box in boxes) == sorted(values_by_key)
    for box in boxes:
        values = values_by_key[box[:3]]
        fence_offset = 1.5 * (box.q3 - box.q1)
        for probability, estimate in (
            (0.25, box.q1),
            (0.5, box.median),
            (0.75, box.q3),
        ):
            assert_rank_within(values, estimate, probability, 0.005)
        inliers = values[
            (values >= box.q1 - fence_offset) & (values <= box.q3 + fence_offset)
        ]
        assert (box.n, box.whisker_low, box.whisker_high) == (
            len(values),
            inliers[0],
            inliers[-1],
        )
        assert box.outliers == len(values) - len(inliers)


def test_approx_station_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT param_code, period, count(*), count(DISTINCT station_id)
        FROM river_observations, unnest([year(date)::VARCHAR, year(date) // 10 || '0s', 'all']) periods(period)
        WHERE param_code NOTNULL AND station_id NOTNULL AND date NOTNULL GROUP BY ALL
    """
    expected = {row[:2]: row[2:] for row in collect_rows(run_sql(data_dir, sql))}
    rows = overview.approx_station_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        observation_count, station_count = expected[row[:2]]
        assert row.observations == observation_count
        assert row.stations == pytest.approx(station_count, rel=0.05, abs=2)


def test_station_in_multiple_years_is_counted_once_per_decade(spark):
    yearly_df = observations(
        spark, [observation(1.0, date(year, 1, 1)) for year in (1990, 1999)]
    ).drop("station_id")
    df = yearly_df.withColumn(
        "station_id", explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    )
    rows = estimates.estimate_stations_by_period(
        estimates.build_yearly_station_sketches(df)
    ).collect()
    expected = dict.fromkeys(["1990", "1999", "1990s", "all"], 100_000)
    assert {row.period: row.stations for row in rows} == pytest.approx(
        expected, rel=0.05
    )


def test_plot_sample_is_representative_subset_of_each_stratum(spark, data_dir):
    values_by_key = load_values_by_key(data_dir, "param_code, origin")
    sample_df = overview.plot_sample(spark, data_dir)
    columns = ["param_code", "origin", "station_id", "date", "value"]
    population = Counter(
        collect_rows(
            run_sql(
                data_dir, f"SELECT {', '.join(columns)} FROM ({FINITE_OBSERVATIONS})"
            )
        )
    )
    assert Counter(collect_rows(sample_df.select(*columns))) <= population

    strata = dict(list(sample_df.toPandas().groupby(["param_code", "origin"])))
    assert strata.keys() == values_by_key.keys()
    for stratum, sample_pdf in strata.items():
        values, sample_size = values_by_key[stratum], min(
            len(values_by_key[stratum]), 500
        )
        assert sorted(sample_pdf["draw_no"]) == list(range(1, sample_size + 1))
        assert set(sample_pdf["weight"]) == {len(values) / sample_size}
        ecdfs = [
            np.searchsorted(np.sort(v), values, "right") / len(v)
            for v in (values, sample_pdf["value"])
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.12


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = create_key_value_df(spark, many=range(300), few=[1, 2])
    baseline = sorted(collect_rows(sample_per_stratum(df, ["key"], 20)))
    assert baseline == sorted(
        collect_rows(sample_per_stratum(df.repartition(7), ["key"], 20))
    )
    assert baseline != sorted(collect_rows(sample_per_stratum(df, ["key"], 20, seed=1)))


def test_sampling_is_uniform_over_rows_including_duplicates(spark):
    num_strata = 1500
    value_counts = {0.0: 4, 1.0: 1, 2.0: 1, 3.0: 1, 4.0: 3}
    df = create_key_value_df(
        spark,
        **{str(key): Counter(value_counts).elements() for key in range(num_strata)},
    )
    sampled_counts = Counter(
        row.value for row in sample_per_stratum(df, ["key"], 3).collect()
    )
    for value, count in value_counts.items():
        assert sampled_counts[value] == pytest.approx(
            num_strata * 0.3 * count, abs=4 * math.sqrt(num_strata * 0.25)
        )


def test_station_typology_converges_on_standardised_log_medians(spark, sample_data):
    feature_exprs = [
        f"ln(median(value) FILTER (param_code = '{code}'))"
        for code in chemistry.TYPOLOGY_FEATURES.values()
    ]
    log_medians = run_sql(
        sample_data,
        f"SELECT origin, station_id, {', '.join(feature_exprs)} FROM ({POSITIVE_OBSERVATIONS}) GROUP BY ALL",
    )
    log_medians = log_medians.to_pandas().dropna().set_index(["origin", "station_id"])
    result_df = chemistry.station_typology(spark, sample_data)
    standardised = (
        (log_medians - log_medians.mean()) / log_medians.std(ddof=0)
    ).reset_index()
    assert_same_rows(result_df.drop("cluster"), standardised.itertuples(index=False))

    stations_pdf = result_df.toPandas().sort_values(
        ["z_nitrate", "origin", "station_id"]
    )
    points = stations_pdf[list(chemistry.TYPOLOGY_FEATURES)].to_numpy()
    labels = stations_pdf["cluster"].to_numpy()
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1 == labels
    ).mean() >= 0.98
    quartile_labels = np.concatenate(
        [np.full(len(chunk), i) for i, chunk in enumerate(np.array_split(points, 4))]
    )
    assert compute_within_cluster_sse(points, labels) <= compute_within_cluster_sse(
        points, quartile_labels
    )


@pytest.mark.parametrize(
    ("positions", "clusters"),
    [
        ([0.1] * 9, 1),
        ([0.1, 5.0], 2),
        ([0.1] * 30 + [0.2, 0.3], 3),
        ([0.1] * 40 + [1.0, 2.0, 3.0, 3.1], 4),
    ],
)
def test_k_means_cluster_count_matches_distinct_points_up_to_k(
    spark, positions, clusters
):
    points_df = create_df(spark, "id int, x double", enumerate(positions))
    labels = {
        row.x: row.cluster
        for row in k_means(points_df, ["x"], 4, ["x", "id"]).collect()
    }
    assert len(set(labels.values())) == clusters
    assert set(labels.values()) <= {1, 2, 3, 4}


@pytest.mark.parametrize(
    "job",
    [overview.approx_box_summary, overview.plot_sample, chemistry.station_typology],
)
def test_large_scale_plans_match_default_plans(spark, awkward_data, request, job):
    expected = collect_rows(job(spark, awkward_data))
    request.getfixturevalue("large_scale_plans")
    assert_same_rows(job(spark, awkward_data), expected)


def test_inferred_dates_match_known_formats_in_sample_data(spark, sample_data):
    expected_date_expr = "try_strptime(result_datetime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M'])::DATE"
    assert_same_rows(
        preparation.guess_sample_dates(spark, sample_data).select(
            "stat_id", "result_datetime", "date"
        ),
        run_sql(
            sample_data,
            f"SELECT stat_id, result_datetime, {expected_date_expr} FROM glorich_samples",
        ),
    )


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(200).selectExpr("id", "exp(id / 20) AS x")
    with pytest.raises(RuntimeError, match="not converged"):
        k_means(points_df, ["x"], 4, ["id"], max_passes=2)
