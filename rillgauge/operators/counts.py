"""Row and station counts for reporting on job inputs and outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)


def count_distinct_stations(station_col: str = "station_id") -> Column:
    """Return an aggregate for the exact number of distinct station IDs, counting null as one value."""
    return count_distinct(struct(station_col))


def count_by_condition(**conditions: Column) -> list[Column]:
    """Return one aggregate per named condition that counts the matching rows."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def stage_counts(
    df: DataFrame, stages: Mapping[str, Column | bool], **conditions: Column
) -> DataFrame:
    """Count the rows of ``df`` remaining after each successive filter, in a single scan.

    Always returns one row per stage with ``stage``, ``n_rows``, one count per named condition, and ``stations``,
    the distinct count of ``station_id`` with null counted as one value.
    """
    stage_metrics, cumulative_filter = {}, lit(True)
    for stage, predicate in stages.items():
        cumulative_filter = cumulative_filter & predicate
        stage_metrics[stage] = {"n_rows": cumulative_filter} | {
            name: cumulative_filter & cond for name, cond in conditions.items()
        }
    return counts_by_stage(df, stage_metrics)


def counts_by_stage(
    df: DataFrame, stages: Mapping[str, Mapping[str, Column]], weight: Column | int = 1
) -> DataFrame:
    """Like :func:`stage_counts`, with separate conditions per stage (``n_rows`` first) and a ``weight`` per row."""
    station_aggs, stage_aggs = [], []
    for index, (stage, metrics) in enumerate(stages.items()):
        station_aggs += [
            F.sum(when(cond, weight)).alias(f"{name}_{index}")
            for name, cond in metrics.items()
        ]
        stage_aggs.append(
            struct(
                lit(stage).alias("stage"),
                *(
                    coalesce(F.sum(f"{name}_{index}"), lit(0)).alias(name)
                    for name in metrics
                ),
                count(f"n_rows_{index}").alias("stations"),
            )
        )
    totals = (
        df.groupBy("station_id")
        .agg(*station_aggs)
        .agg(array(*stage_aggs).alias("stages"))
    )
    return totals.select(inline("stages"))


def collect_distinct_units(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's distinct units into a sorted ``unit`` array, with null first if present."""
    # Wrap the unit in a struct because collect_list drops bare nulls.
    units = sort_array(collect_list(struct("unit"))).getField("unit")
    return (
        observations.select(*by, "unit")
        .distinct()
        .groupBy(*by)
        .agg(units.alias("unit"))
    )
