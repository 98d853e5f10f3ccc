"""Reshape DataFrames: unpivot, union, deduplicate and preview."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    stack,
)

from rillgauge.functions.numbers import nan_to_null
from rillgauge.functions.text import named
from rillgauge.operators.cleaning import MissingColumnsError

REMARK_SUFFIX = "_vrc"


def find_value_columns(
    column_names: Sequence[str], suffix: str = REMARK_SUFFIX
) -> list[str]:
    """Return the names of the value columns, identified by having a matching remark column."""
    name_set = set(column_names)
    return [name for name in column_names if name + suffix in name_set]


def unpivot_value_remark_pairs(
    wide_df: DataFrame,
    id_columns: Sequence[str],
    suffix: str = REMARK_SUFFIX,
    codes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot each value/remark pair into a row of ``id_columns``, ``param_code``, ``value_text`` and ``remark``.

    A single ``stack`` emits both columns of a pair, so they stay aligned and no shuffle is needed.
    Nulls are kept. ``param_code`` is the name of the value column, unless ``codes`` overrides it.
    """
    value_columns = find_value_columns(wide_df.columns, suffix)
    if not value_columns:
        raise MissingColumnsError(
            f"No column has a partner ending in {suffix!r} among {', '.join(wide_df.columns)}."
        )
    stack_args = [
        column
        for name in value_columns
        for column in (
            lit((codes or {}).get(name, name)),
            named(name).cast("string"),
            named(name + suffix).cast("string"),
        )
    ]
    return wide_df.select(
        *id_columns,
        stack(lit(len(value_columns)), *stack_args).alias(
            "param_code", "value_text", "remark"
        ),
    )


def add_point_coordinates(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``lat`` (the point's y) and ``lon`` (its x), without reprojection."""
    return df.withColumns(
        {"lat": nan_to_null(f"{geometry}.y"), "lon": nan_to_null(f"{geometry}.x")}
    )


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_label(label_column: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as :func:`union_sources` does, with each one's name in a leading ``label_column``."""
    return union_sources(
        df.select(lit(name).alias(label_column), "*") for name, df in frames.items()
    )


def keep_latest(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most one row per key.
    """
    latest_first = Window.partitionBy(*keys).orderBy(desc(version))
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with their ``position``, nulls last. Each task keeps only its local top ``n``."""
    top_rows = df.orderBy(*map(asc_nulls_last, order_by)).limit(n)
    # orderBy followed by limit yields a single sorted partition, so the IDs are consecutive from zero.
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
