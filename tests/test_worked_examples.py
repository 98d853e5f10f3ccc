"""Test jobs on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from rillgauge import schemas
from rillgauge.catalogue import JOBS
from tests.awkward_tables import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    observation,
    read_published_rows,
    write_input_table,
)

E = math.e
DAY = date(2001, 1, 15)
JULY = date(2001, 7, 15)
NEXT_YEAR = date(2002, 1, 15)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables, leaving all other tables empty."""

    def run_job(name, *job_args, **tables):
        for table, schema in TABLE_SCHEMAS.items():
            write_input_table(tmp_path, table, schema, tables.get(table, []))
        return JOBS[name](spark, str(tmp_path), *job_args)

    return run_job


def result(
    result_id, value, status=None, year=2010, below=False, site="w1", day="2001-02-03"
):
    return (
        site,
        "RW",
        "n",
        day,
        value,
        "mg/l",
        below,
        None,
        result_id,
        status,
        datetime(year, 1, 1),
    )


def delivery(value, day="2001-01-15", year=2010, **overrides):
    return observation(
        value,
        day,
        delivered_at=datetime(year, 1, 1),
        **{"param_code": "n", **overrides},
    )


RAW_TABLES = {
    "gemstat_stations": [
        *[("g1", "River station", 1.0, 2.0)] * 2,
        ("g2", "Lake station", 3.0, 4.0),
    ],
    "gemstat_observations": [
        *[("g1", "2001-02-03", None, None, "n", None, 4.0, "mg/l")] * 2,
        ("g1", "2001-02-04", None, None, "n", "<", 2.0, "mg/l"),
        ("g1", "2001-02-05", None, None, "n", None, 3000.0, "µg/l"),
        ("g1", "2001-02-06", None, None, "n", None, None, "mg/l"),
        ("g9", "2001-02-07", None, None, "n", None, -1.0, "mg/l"),
    ],
    "glorich_stations": [(7, "Weir", {"x": 1.0, "y": 2.0})],
    "glorich_samples": [
        (7, "2000-02-03", "2,0", None, None, "1,5"),
        (7, "2000-02-03 12:00:00", "4,0", None, None, "2,5"),
        (7, "2000-02-04", "1", None, None, "3,5"),
        (7, "2000-02-05", "1", None, None, "<0,5"),
        (7, "2000-02-06", "1"),
    ],
    "waterbase_sites": [
        ("w1", "Surface", 1.0, 2.0),
        ("w2", "Surface"),
        ("w3", "Ground", 1.0, 2.0),
    ],
    "waterbase_observations": [
        result(1, 100.0),
        result(1, 3.0, "corrected", 2011),
        result(2, 50.0, "withdrawn"),
        result(3, 1.0, below=True),
        result(4, None, day="unknown"),
        result(5, 0.0, site="w3"),
    ],
    "code_lists": [
        *((name, "n", "Nitrate") for name in ("GEMStat", "Waterbase", "wanted")),
        ("GLORICH", "nitra", "Nitrate", "ppm"),
    ],
    "crosswalk": [("nitra", "GLORICH", 1.0, 2.0, "mg/l", "NITRATE", "Nitrate")],
}
DELIVERY_TABLES = {
    "source_observations": [
        delivery(2.0),
        delivery(4.0, year=2018),
        delivery(3000.0, "2001-7-15", 2018, unit="µg/l"),
        delivery(-1.0, station_id="s2"),
        delivery(5.0, "2001-02-30", origin="B"),
        delivery(1.0, param_code="x"),
    ],
    "crosswalk": [
        ("n", "A", 1.0, 1.0, "mg/l", "NITRATE", "Nitrate"),
        ("n", "B", 1.0, 1.0, "ppm", "NITRATE", "Nitrate"),
        ("p", "A", 1.0, 1.0, None, "pH", "Acidity"),
    ],
    "code_lists": [("A", "n", "Nitrate")],
}


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "detection_limit_bias": [
            ("GEMStat", "n", "mg/l", 2, 1, 2.0, 4.0, 3.0, 2.5),
            ("GLORICH", "nitra", "ppm", 4, 1, 0.5, 2.5, 2.0, 1.9375),
            ("Waterbase", "n", "mg/l", 2, 1, 1.0, 3.0, 2.0, 1.75),
        ],
        "matched_value_counts": [
            ("GEMStat", "matched", 4, 1, 1),
            ("GEMStat", "kept", 3, 0, 1),
            ("GLORICH", "matched", 4, 1, 1),
            ("GLORICH", "kept", 3, 0, 1),
            ("Waterbase", "matched", 4, 0, 1),
            ("Waterbase", "kept", 4, 0, 1),
        ],
        "station_type_counts": [
            ("GEMStat", "River station", 1, 1),
            ("GEMStat", "Lake station", 1, 1),
            ("Waterbase", "Surface", 2, 2),
            ("Waterbase", "Ground", 1, 1),
        ],
        "station_filter_counts": [
            ("GEMStat", "listed", 3, 2),
            ("GEMStat", "distinct", 2, 2),
            ("GEMStat", "river", 1, 1),
            ("GLORICH", "listed", 1, 1),
            ("Waterbase", "listed", 3, 3),
            ("Waterbase", "distinct", 3, 3),
            ("Waterbase", "located", 2, 2),
            ("Waterbase", "surface", 1, 1),
        ],
        "station_reference_audit": [
            ("GEMStat", "g1", 2, 1, 5, "repeated"),
            ("GEMStat", "g2", 1, 1, 0, "unused"),
            ("GEMStat", "g9", 0, 0, 1, "unknown"),
            ("Waterbase", "w2", 1, 0, 0, "unlocated"),
        ],
        "gemstat_rejection_reasons": [
            ("n", "kept", 2),
            ("n", "flagged", 1),
            ("n", "no_value", 1),
            ("n", "unknown_station", 1),
        ],
        "glorich_cell_quality": [
            ("acid", 5, 5, 0, 0, 0, 0, 0),
            ("nitra", 5, 1, 0, 0, 1, 0, 3),
            ("stray", 5, 5, 0, 0, 0, 0, 0),
        ],
        "raw_quality_counts": [
            ("GEMStat", "n", 6, 5, 1, 0, 1, 1),
            ("Waterbase", "n", 6, 6, 1, 1, 0, 1),
        ],
        "river_loads": [("7", "NITRATE", 2000, 2, 10.0, 316.224)],
    }.items(),
)
def test_jobs_on_raw_tables(run, name, expected):
    assert_same_rows(run(name, **RAW_TABLES), expected)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "cleaning_stage_counts",
            "*",
            [
                ("loaded", 6, 1, 2),
                ("mapped", 5, 1, 2),
                ("positive", 4, 0, 1),
                ("valid_date", 3, 0, 1),
            ]
            + [("grouped", 3, 0, 1)],
        ),
        (
            "date_validity_counts",
            "*",
            [
                ("A", "9999-99-99", True, 4),
                ("A", "9999-9-99", True, 1),
                ("B", "9999-99-99", False, 1),
            ],
        ),
        (
            "crosswalk_coverage",
            "origin param_code observations status",
            [
                ("A", "n", 4, "ok"),
                ("B", "n", 1, "ok"),
                ("A", "x", 1, "unmapped"),
                ("A", "p", 0, "unused"),
            ],
        ),
        ("unit_catalogue", "*", [("n", ["mg/l", "µg/l"], "Nitrate", "A")]),
        (
            "mixed_unit_report",
            "unit n_rows median_value median_ratio",
            [("mg/l", 2, 3.0, 1.0), ("µg/l", 1, 3e3, 1e3)],
        ),
        (
            "harmonised_units",
            "*",
            [("NITRATE", "mg/l", 4, ["A"], 2), ("NITRATE", "ppm", 1, ["B"], 2)],
        ),
        (
            "station_month_matrix",
            "month mean_nitrate mean_ph parameters",
            [(1, 3.0, None, 1), (7, 3000.0, None, 1)],
        ),
        (
            "climatology_release_diff",
            "month change old_count new_count old_mean new_mean old_stable new_stable",
            [
                (1, "updated", 1, 2, 2.0, 3.0, False, True),
                (7, "added", None, 1, None, 3000.0, None, False),
            ],
        ),
    ],
)
def test_jobs_on_delivery_tables(run, name, columns, expected):
    assert_same_rows(run(name, **DELIVERY_TABLES).select(columns.split()), expected)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "grid_climatology",
            "month stations observations mean median",
            [(1, 2, 4, 6.0, 6.0), (7, 1, 1, 12.0, 12.0)],
        ),
        (
            "seasonal_profiles",
            "origin m01 m02 m07 months peak_month low_month swing",
            [
                ("A", 4.0, None, 12.0, 2, 7, 1, 3.0),
                ("B", 8.0, None, None, 1, 1, 1, 1.0),
            ],
        ),
        (
            "same_day_replicates",
            "date readings distinct_values mean kind",
            [(DAY, 2, 2, 4.0, "replicates")],
        ),
        (
            "station_moves",
            "lat main_lat observations distance_km",
            [(50.5, 50.0, 1, 6371 * math.radians(0.5))],
        ),
        (
            "source_distribution_distance",
            "n_a n_b median_a median_b distance",
            [(4, 1, 4.5, 8.0, 0.75)],
        ),
        ("yearly_coverage", "year n_value n_station_id", [(2001, 4, 4), (2002, 1, 2)]),
    ],
)
def test_jobs_on_short_time_series(run, name, columns, expected):
    rows = [
        observation(3.0),
        observation(5.0),
        observation(4.0, NEXT_YEAR),
        observation(None, NEXT_YEAR),
    ]
    rows += [observation(12.0, JULY, lat=50.5), observation(8.0, origin="B")]
    assert_same_rows(
        run(name, river_observations=rows).select(columns.split()), expected
    )


def test_observed_year_range_and_coverage_totals(run):
    rows = [
        observation(1.0),
        observation(2.0, station_id="s2", origin="B"),
        observation(99.0, date(2009, 1, 1)),
    ]
    tables = {
        "river_observations": [*rows, observation(3.0, NEXT_YEAR)],
        "trim_limits": [(1, "NITRATE", 50.0)],
    }
    assert_same_rows(run("observed_year_range", **tables), [(2001, 2002, 3)])
    assert_same_rows(
        run("coverage_totals", **tables)
        .filter("param_code IS NULL")
        .drop("param_code", "first_date"),
        [
            ("origin", "A", 3, 1, date(2009, 1, 1)),
            ("origin", "B", 1, 1, DAY),
            ("total", None, 4, 2, date(2009, 1, 1)),
        ],
    )


def test_group_is_stable_only_when_cv_is_below_threshold(run):
    sensitivity_df = run(
        "gate_sensitivity",
        river_observations=[observation(value) for value in (1.0, 2.0, 3.0)],
    )
    assert_same_rows(
        sensitivity_df.selectExpr(
            "max_cv > 0.5", "stable_groups", "observations", "share"
        ).distinct(),
        [(False, 0, 0, 0.0), (True, 1, 3, 1.0)],
    )


def test_seasonal_anomalies_detects_outlier(run):
    rows = [
        observation(value, date(year, 1, 9))
        for year, value in enumerate([1.0, 2.0, 3.0, 4.0, 13.0], 2000)
    ]
    anomalies_df = run("seasonal_anomalies", river_observations=rows)
    assert_same_rows(
        anomalies_df.select("value", "median", "mad", "z"), [(13.0, 3.0, 1.0, 6.745)]
    )


def test_parameter_correlations_use_log_values(run):
    exponents = {"NITRATE": (1, 2, 3), "PTOT": (1, 3, 2)}
    rows = [
        observation(E ** exps[n], date(2001, 1, n + 1), param_code=code)
        for code, exps in exponents.items()
        for n in range(3)
    ]
    assert_same_rows(
        run("parameter_correlations", river_observations=rows),
        [("NITRATE", "PTOT", 3, 0.5)],
    )


def test_log_transform_gives_zero_skewness_for_log_symmetric_values(run):
    rows = [
        observation(E**exponent, station_id=f"s{exponent}") for exponent in (-1, 0, 1)
    ] * 2
    assert_same_rows(
        run("parameter_captions", river_observations=rows),
        [("NITRATE", "mg/l", "NITRATE (mg/l)", 3, 3, 0.0, 0.0)],
    )
    zero_skew_df = run("transform_comparison", river_observations=rows).filter(
        "abs(skewness) < 1e-9"
    )
    assert_same_rows(
        zero_skew_df.drop("param_code"),
        [(name, 3, 0.0, -1.5, 0.28125) for name in ("log", "boxcox")],
    )


def test_detects_and_removes_cross_source_duplicates(spark, run, tmp_path):
    nearby_station = {"origin": "B", "station_id": "b1", "lat": 50.005}
    rows = [observation(99.0), observation(101.0), observation(10.0, JULY)]
    rows += [
        observation(99.0, **nearby_station),
        observation(-1.0, **nearby_station),
        observation(9.8, JULY, **nearby_station),
    ]
    rows += [observation(100.0, origin="C", lat=50.1)]
    assert_same_rows(
        run("cross_source_duplicates", river_observations=rows),
        [("A", "s1", "B", "b1", "NITRATE", DAY, 100.0, 99.0)],
    )
    deduplicated_df = run(
        "consolidate_sources", str(tmp_path / "out"), river_observations=rows
    )
    assert_same_rows(deduplicated_df, [row.values() for row in rows[:3] + rows[4:]])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "removed")),
        [(*rows[3].values(), "A", "s1")],
    )


@pytest.mark.parametrize(("multiplier", "basis"), [(1.0, "implied"), (4.0, "saved")])
def test_majority_unit_change_preserves_harmonised_values(
    run, tmp_path, multiplier, basis
):
    crosswalk_rows = [("n", "A", 1.0, multiplier, "mg/l", "NITRATE", "Nitrate")]
    for microgram_row_count in (2, 4):
        rows = [delivery(2.0)] * 3 + [
            delivery(2000.0, unit="µg/l")
        ] * microgram_row_count
        harmonised_df = run(
            "harmonise_by_reported_unit",
            str(tmp_path / "out"),
            source_observations=rows,
            crosswalk=crosswalk_rows,
        )
        assert_same_rows(harmonised_df.select("value"), [(2 * multiplier,)] * len(rows))
    assert read_published_rows(tmp_path / "out" / "source_units") == [
        ("A", "n", "mg/l", basis, "µg/l", "true")
    ]


def test_declared_source_unit_overrides_majority_unit(spark, tmp_path):
    crosswalk_row = ("n", "A", 1.0, 4.0, "mg/l", "NITRATE", "Nitrate", "g/l")
    write_input_table(
        tmp_path,
        "crosswalk",
        {**schemas.CROSSWALK_SCHEMA, "source_unit": "string"},
        [crosswalk_row],
    )
    write_input_table(
        tmp_path, "source_observations", schemas.DELIVERIES_SCHEMA, [delivery(2000.0)]
    )
    assert_same_rows(
        JOBS["harmonise_by_reported_unit"](spark, str(tmp_path)).select("value"),
        [(8.0,)],
    )
