"""Incremental loading: find the input data that has not yet been ingested into a stored table.

Progress is tracked by file rather than by timestamp, so late-arriving rows are picked up regardless of event time.
"""

from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, when, xxhash64

from rillgauge.functions.dates import is_before_year
from rillgauge.functions.text import named
from rillgauge.operators.lookup import LookupTable
from rillgauge.sources.files import list_files
from rillgauge.sources.tables import read_table, require_table_path

TimeRange = tuple[int | None, int | None]
"""Start year (inclusive) and end year (exclusive). None leaves that end unbounded."""


class TableSnapshot:
    """Snapshot of an input table. ``files`` holds a fingerprint per file that changes when the file is rewritten."""

    def __init__(self, spark: SparkSession, data_dir: str, table_name: str):
        self._source = spark, data_dir, table_name
        file_listing = list_files(
            spark, require_table_path(spark, data_dir, table_name)
        )
        self._paths = {
            f"{path} {size} {modified_at}": path
            for path, size, modified_at in file_listing
        }
        self.files = sorted(self._paths)

    def files_beyond(self, processed_files: Collection[str]) -> list[str]:
        """Return the files that were added or modified since ``processed_files`` was recorded."""
        return sorted(self._paths.keys() - processed_files)

    def only_grew(self, processed_files: Collection[str]) -> bool:
        """Return whether changes were append-only, i.e. all ``processed_files`` still exist unmodified."""
        return self._paths.keys() >= set(processed_files)

    def read(self, files: Sequence[str]) -> DataFrame:
        """Read the given subset of the snapshot's files."""
        return read_table(*self._source, files=[self._paths[file] for file in files])


def build_period_filters(
    time_col: str, periods: Sequence[TimeRange]
) -> dict[str, Column]:
    """Build a named filter per period. Each row matches exactly one; a null ``time_col`` matches the earliest."""
    sorted_periods = sorted(periods, key=lambda period: period[0] or 0)
    is_contiguous = all(
        earlier[1] is not None and earlier[1] == later[0]
        for earlier, later in pairwise(sorted_periods)
    )
    if not (
        sorted_periods
        and is_contiguous
        and sorted_periods[0][0] is None
        and sorted_periods[-1][1] is None
    ):
        raise ValueError(
            "The periods must follow each other without gap or overlap, and be open at both ends."
        )

    def is_before(year: int | None, default: bool) -> Column:
        return (
            lit(default)
            if year is None
            else isnull(time_col) | is_before_year(time_col, year)
        )

    return {
        f"{start or 'start'}-until-{end or 'end'}": ~is_before(start, False)
        & is_before(end, True)
        for start, end in periods
    }


def compute_checksums(df: DataFrame, conditions: dict[str, Column]) -> dict[str, int]:
    """Sum the hashes of the rows matching each condition.

    The checksums are additive, so they do not depend on how the rows are split across files.
    """
    row_hash = xxhash64(*map(named, df.columns)).cast("decimal(28)")
    totals = df.agg(
        *(F.sum(when(condition, row_hash)) for condition in conditions.values())
    ).first()
    return {name: int(total or 0) for name, total in zip(conditions, totals)}


def exclude_seen_keys(df: DataFrame, seen_keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``seen_keys_df``. Only keys are shuffled, and ``df`` is read twice."""
    duplicate_keys_df = df.select(*seen_keys_df.columns).join(
        seen_keys_df, seen_keys_df.columns, "left_semi"
    )
    return LookupTable(duplicate_keys_df, seen_keys_df.columns).attach(df, "left_anti")
