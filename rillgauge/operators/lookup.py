"""Join a lookup table to a large fact table with heavily skewed join keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, NumericType, StringType

from rillgauge.runtime.scratch import materialise, materialise_with_counts
from rillgauge.runtime.settings import (
    max_broadcast_rows,
    max_group_rows,
    shuffle_partitions,
)

_MAX_BROADCAST_BYTES = 64 << 20

# Only the most frequent keys are salted. Any key beyond this limit has under 1/10,000 of the rows and joins unsalted.
_MAX_SALTED_KEYS = 10_000


class LookupTable:
    """A lookup table that is eagerly materialised and sized, then joined to fact tables on ``keys``.

    If it is within the row and byte limits, it is broadcast to avoid shuffling the facts. Otherwise it uses a
    shuffle join, salting skewed keys to spread their rows across tasks.
    As in SQL, null keys never match and duplicate lookup keys duplicate the matching fact rows.

    If the table was aggregated from the facts, ``tally`` names its fact row count column, which avoids a recount.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        tally: str | None = None,
        max_bytes: int = _MAX_BROADCAST_BYTES,
    ):
        self.keys, self._tally = list(keys), tally
        self.table, self.rows, size_bytes = materialise_with_counts(
            table, _estimate_row_bytes(table)
        )
        self.is_empty = self.rows == 0
        self.is_broadcast = (
            self.rows <= max_broadcast_rows(table.sparkSession)
            and size_bytes <= max_bytes
        )
        self._busy_keys: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()

    def attach(
        self, facts: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Join to ``facts``. ``how`` is inner, left, left_semi or left_anti; ``where`` is an extra join condition."""
        if self.is_broadcast:
            return _join_lookup(facts, broadcast(self.table), self.keys, how, where)
        if facts.isStreaming:
            return _join_lookup(facts, self.table, self.keys, how, where)
        if facts not in self._busy_keys:
            if self._tally:
                key_counts = self.table.select(
                    *self.keys, col(self._tally).alias("count")
                )
            else:
                key_counts = facts.groupBy(*self.keys).count()
            self._busy_keys[facts] = _find_skewed_keys(key_counts, self.keys)
        facts, table = _salt_skewed_keys(
            facts, self.table, self.keys, self._busy_keys[facts]
        )
        return _join_lookup(facts, table, [*self.keys, "_salt"], how, where).drop(
            "_salt"
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    row_bytes = lit(8 * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            row_bytes += 8 * zeroifnull(array_size(field.name))
        elif not isinstance(field.dataType, NumericType):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return row_bytes


def _join_lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _find_skewed_keys(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the number of salt values each one needs."""
    spark = key_counts.sparkSession
    max_rows_per_task = max_group_rows(spark)
    num_salts = least(
        ceil(col("count") / max_rows_per_task), lit(4 * shuffle_partitions(spark))
    )
    return materialise(
        key_counts.filter(col("count") > max_rows_per_task)
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
        .select(struct(*keys).alias("_busy_key"), num_salts.alias("_salts"))
    )


def _salt_skewed_keys(
    facts: DataFrame, table: DataFrame, keys: list[str], skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each skewed key, and replicate that key's lookup rows for every salt value.

    The salt is a hash of the row's numeric and string columns plus its partition ID. This spreads even identical
    rows evenly and, unlike a random salt, is deterministic across task retries.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(skewed_keys), struct(*keys) == col("_busy_key"), "left"
        ).fillna({"_salts": 1})

    hash_cols = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    fact_salt = pmod(
        F.hash(*keys, *hash_cols).cast("bigint") + spark_partition_id(), "_salts"
    ).alias("_salt")
    lookup_salts = explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    return with_salt_count(facts).select(*facts.columns, fact_salt), with_salt_count(
        table
    ).select(*table.columns, lookup_salts)
