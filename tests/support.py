"""Helpers for building small tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillgauge.schemas import OBSERVATIONS_SCHEMA, to_ddl

NAN, INF = math.nan, math.inf


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def stop(*arguments):
    """Raise :class:`SimulatedFailure`. Patch this over a function to fail a job at that point."""
    raise SimulatedFailure("made-up stop")


@contextmanager
def session_settings(spark, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(
    schema: str | Mapping[str, str], rows: Iterable[tuple | dict]
) -> pa.Table:
    """Create an Arrow table from a Spark schema and tuple or dict rows. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark, schema: str | Mapping[str, str], rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from a schema and tuple or dict rows."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_input_table(
    data_dir: Path,
    name: str,
    schema: str | Mapping[str, str],
    rows: Iterable[tuple | dict],
) -> None:
    """Write a small input table to ``data_dir`` as a Parquet file."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")


def observation(value, day=date(2001, 1, 15), **changes) -> dict:
    """Build a default observation row with the given value and day, applying ``changes`` as column overrides."""
    defaults = (50.0, 10.0, day, "s1", "NITRATE", "Nitrate", value, "mg/l", "A")
    return {**dict(zip(OBSERVATIONS_SCHEMA, defaults)), **changes}


def observations(spark, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from :func:`observation` rows."""
    return create_df(spark, OBSERVATIONS_SCHEMA, rows)


def create_key_value_df(spark, **groups) -> DataFrame:
    """Create a DataFrame with ``key`` and ``value`` columns from a list of values per key."""
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_df(spark, "key string, value double", rows)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{parquet_glob}'")
        return connection.sql(sql).to_arrow_table()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``directory``, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_published_rows(output_dir: Path) -> list[tuple]:
    """Read published CSV files in file name order without Spark, skipping header rows."""
    rows = []
    for path in sorted(output_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += list(map(tuple, csv.reader(csv_file, delimiter=";")))[1:]
    return rows


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match, including duplicates, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(_close(a, b, tolerance) for a, b in zip(actual_row, expected_row))
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the reference SQL query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert expected.num_rows, "The data gives this comparison nothing to compare."
    assert_same_rows(actual, expected)


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Return a sort key of non-float values, then rounded floats, so floating-point error does not reorder rows.

    Dividing by pi moves round numbers away from rounding boundaries.
    """
    float_values = [cell for cell in row if isinstance(cell, float)]
    exact_key = repr([None if isinstance(cell, float) else [cell] for cell in row])
    return (
        exact_key,
        [f"{number / math.pi + 0.0:.4e}" for number in float_values],
        float_values,
    )
