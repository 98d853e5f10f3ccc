"""Test the lookup, ranking and quantile operators that distribute large or skewed groups across partitions."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from rillgauge.operators.lookup import LookupTable
from rillgauge.operators.quantiles import (
    group_medians,
    group_quantiles,
    with_median_and_mad,
)
from rillgauge.operators.ranking import with_running_totals
from rillgauge.runtime import settings
from tests.support import (
    assert_same_rows,
    create_df,
    create_key_value_df,
    collect_rows,
    session_settings,
)

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def generate_skewed_groups():
    rng = random.Random(1)
    return {
        "tied": [float(rng.randrange(12)) for _ in range(200)],
        "spread": [rng.gauss(0, 5) for _ in range(151)],
        "four": [1.0, 2.0, 4.0, 10.0],
        "single": [7.0],
        "constant": [0.1] * 30,
    }


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_plan, how):
    keys = ["busy"] * 60 + ["twice"] * 9 + ["quiet", "unknown"] + [None] * 12
    facts_df = create_df(
        spark, "key string, n int", [(key, n % 40) for n, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("busy", 1), ("twice", 2), ("twice", 3), ("quiet", 4), (None, 5)],
    )
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).attach(facts_df, how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different_rows", "identical_rows"]
)
def test_large_lookup_skips_broadcast_and_splits_hot_key_across_partitions(
    spark, large_scale_plans, columns
):
    skewed_key = when(col("id") < 2000, 0).otherwise(col("id"))
    facts_df = (
        spark.range(3000, numPartitions=100)
        .withColumn("key", skewed_key)
        .select(*columns)
    )
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        lookup = LookupTable(spark.range(3000).toDF("key"), ["key"])
        assert not lookup.is_broadcast
        assert get_max_partition_fraction(facts_df.join(lookup.table, "key")) > 0.6
        assert get_max_partition_fraction(lookup.attach(facts_df)) < 0.25


@pytest.mark.parametrize(("label_length", "is_broadcast"), [(10, True), (1500, False)])
def test_lookup_within_row_limit_is_broadcast_only_if_within_byte_limit(
    spark, label_length, is_broadcast
):
    lookup = LookupTable(
        spark.range(50_000).withColumn("label", repeat(lit("x"), label_length)), ["id"]
    )
    assert lookup.is_broadcast == is_broadcast
    assert lookup.attach(spark.range(49_990, 50_010)).count() == 10


def test_running_totals(spark, either_plan):
    groups = {"long": range(1, 120), "short": [4, 9], "next": range(3, 50), "one": [2]}
    df = create_df(
        spark,
        "key string, n bigint",
        [(key, n) for key, values in groups.items() for n in values],
    )
    expected = [
        (key, n, running_total, sum(values))
        for key, values in groups.items()
        for n, running_total in zip(values, accumulate(values))
    ]
    assert_same_rows(with_running_totals(df, ["key"], ["n"], ["n"]), expected)


def test_running_totals_split_large_group_across_partitions(spark, large_scale_plans):
    df = spark.range(4000).withColumn("key", lit("only"))
    with session_settings(
        spark, {**NO_AQE_OR_BROADCAST_CONFIG, "spark.sql.shuffle.partitions": 32}
    ):
        assert (
            get_max_partition_fraction(with_running_totals(df, ["key"], ["id"], ["id"]))
            < 0.2
        )


def test_quantiles_match_numpy(spark, either_plan):
    groups = generate_skewed_groups()
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    df = create_key_value_df(spark, **groups, missing=[None])
    expected = [
        (key, len(v), *map(float, np.quantile(v, list(probabilities.values()))))
        for key, v in groups.items()
    ]
    assert_same_rows(group_quantiles(df, ["key"], "value", probabilities), expected)


@pytest.mark.parametrize("groups", [200, 800])
def test_median_partition_size_stays_bounded_as_group_count_grows(spark, groups):
    values_by_key = {
        f"g{i}": [i + offset for offset in (0.0, 1.0, 2.0, 9.0)] for i in range(groups)
    }
    with session_settings(spark, {settings.ROWS_PER_TASK: 80}):
        medians_df = group_medians(
            create_key_value_df(spark, **values_by_key), ["key"], "value"
        )
        rows = collect_rows(medians_df.select("*", spark_partition_id()))
    assert_same_rows(
        [row[:-1] for row in rows],
        [(key, values[0] + 1.5) for key, values in values_by_key.items()],
    )
    assert max(Counter(row[-1] for row in rows).values()) <= 40


def test_median_and_mad_match_numpy(spark, either_plan):
    groups = generate_skewed_groups()
    medians = {key: float(np.median(values)) for key, values in groups.items()}
    assert_same_rows(
        group_medians(create_key_value_df(spark, **groups), ["key"], "value"),
        medians.items(),
    )

    expected = [
        (
            key,
            value,
            len(values),
            medians[key],
            float(np.median(np.abs(np.array(values) - medians[key]))),
        )
        for key, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        with_median_and_mad(create_key_value_df(spark, **groups), ["key"], "value"),
        expected,
    )


def test_large_lookup_input_is_computed_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    lookup = LookupTable(
        spark.range(100_000).mapInArrow(count_rows, "id bigint").distinct(), ["id"]
    )
    assert [lookup.attach(spark.range(num_rows)).count() for num_rows in (5, 7)] == [
        5,
        7,
    ]
    assert row_counter.value == lookup.rows == 100_000
