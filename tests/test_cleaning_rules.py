"""Tests for harmonisation, trimming and stability filtering rules, using small synthetic datasets."""

from rillgauge import schemas
from rillgauge.operators.cleaning import deduplicate
from rillgauge.operators.harmonise import Crosswalk
from rillgauge.operators.monthly import filter_stable_groups, monthly_stats
from rillgauge.operators.reshape import unpivot_value_remark_pairs
from rillgauge.operators.trimming import get_latest_limits, trim_upper
from rillgauge.operators.units import get_most_common_units, convert_to_source_unit
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    create_df,
    observation,
    observations,
)


def test_rescales_only_units_that_differ_by_metric_prefix(spark):
    factors = {
        "µg/l": 1e-3,
        "ug/L": 1e-3,
        "g/l": 1e3,
        "mg/L": 1.0,
        "µmol/l": 1.0,
        "mg/kg": 1.0,
        None: 1.0,
    }
    df = observations(
        spark, [observation(2.0, unit=unit) for unit in (*factors, "mg/l", "mg/l")]
    )
    assert_same_rows(
        convert_to_source_unit(df, get_most_common_units(df))
        .filter("unit IS DISTINCT FROM 'mg/l'")
        .select("unit", "value"),
        [(unit, 2 * factor) for unit, factor in factors.items()],
    )


def test_observations_are_harmonised_or_rejected_with_first_failure_reason(spark):
    mappings = [
        ("ok", "A", 2.0, 3.0, None, "OK"),
        ("ok", "A", 0.0, 1.0, None, "OK"),
        ("zero", "A", 0.0, 1.0, "", "Z"),
    ]
    crosswalk = Crosswalk(create_df(spark, schemas.CROSSWALK_SCHEMA, mappings))
    rejects_by_reason = {
        "unmapped": observation(None, None, param_code="ok", origin="B"),
        "no_value": observation(NAN, None, param_code="ok"),
        "bad_value": observation(1.0, None, param_code="zero"),
        "bad_date": observation(1.0, None, param_code="ok"),
    }
    rows = [
        {**row, "station_id": reason} for reason, row in rejects_by_reason.items()
    ] + [observation(4.0, param_code="ok")]
    df = observations(spark, rows)
    assert_same_rows(
        crosswalk.harmonise(df).select("param_code", "value", "unit"), [("OK", 6.0, "")]
    )
    assert_same_rows(
        crosswalk.rejects(df).select("station_id", "reason"),
        zip(rejects_by_reason, rejects_by_reason),
    )


def test_later_nan_limit_clears_earlier_limit(spark):
    limit_rows = [(2, "lifted", NAN), (1, "lifted", 1.0), (3, "set", 1.0)]
    limits = get_latest_limits(create_df(spark, schemas.TRIM_LIMITS_SCHEMA, limit_rows))
    rows = [
        observation(value, param_code=code)
        for code in ("lifted", "set", None)
        for value in (1.0, NAN, INF)
    ]
    assert_same_rows(
        trim_upper(observations(spark, rows), limits).select("param_code", "value"),
        [("lifted", 1.0), ("lifted", NAN), ("lifted", INF), ("set", 1.0), ("set", NAN)],
    )


def test_group_at_threshold_is_unstable_regardless_of_rounding_error(spark):
    threshold_rows = [
        observation(step / 10 * n, station_id=str(step))
        for step in range(1, 40)
        for n in (1, 2, 3)
    ]
    stable_rows = [observation(value, station_id="steady") for value in (1.0, 1.1)]
    df = observations(
        spark, [*threshold_rows, *stable_rows, observation(1.0, station_id="single")]
    ).repartition(3)
    assert [
        row.station_id for row in filter_stable_groups(monthly_stats(df)).collect()
    ] == ["steady"]


def test_deduplicate_treats_nan_as_null_including_in_structs(spark):
    rows = [(NAN, {"x": NAN}), (None, {"x": None}), (None, None)]
    assert (
        deduplicate(
            create_df(spark, "depth double, point struct<x double>", rows)
        ).count()
        == 2
    )


def test_unpivots_only_columns_with_matching_remark_column(spark):
    wide_df = create_df(
        spark,
        "id int, flow string, `N.3_vrc` string, `N.3` int, lost_vrc string",
        [(1, "9", "<", 4, "x")],
    )
    assert_same_rows(
        unpivot_value_remark_pairs(wide_df, ["id"]), [(1, "N.3", "4", "<")]
    )
