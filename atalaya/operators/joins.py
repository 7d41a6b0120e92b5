"""Null-safe joins with size-checked broadcasts and skew handling."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    equal_null,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from atalaya.runtime import checkpoint

# Size limit for explicit broadcasts, in bytes of uncompressed rows.
BROADCAST_BYTES = 64 * 1024 * 1024
# Maximum number of hot keys to broadcast when the full table exceeds the size limit.
HOT_KEYS = 10_000
# Optional lookup table column with the number of rows that match each entry. A table built from
# the same rows it is joined to can provide it to avoid an extra scan.
USES = "_uses"

_ROW_OVERHEAD = 32


def _variable_size_sql(field: StructField) -> str:
    """Return SQL for a field's variable-length size in bytes, overestimating for nested types."""
    dtype = field.dataType
    quoted_name = f"`{field.name}`"
    if isinstance(dtype, (StringType, BinaryType)):
        return f"octet_length({quoted_name})"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"8L * (array_size({quoted_name}) + 2)"
    return (
        "0"
        if isinstance(dtype, AtomicType)
        else f"8L * octet_length(to_json({quoted_name}))"
    )


def _estimate_row_bytes(df: DataFrame) -> DataFrame:
    fixed_bytes = _ROW_OVERHEAD + 8 * len(df.columns)
    variable_sql = " + ".join(
        f"coalesce({_variable_size_sql(field)}, 0)" for field in df.schema
    )
    return df.selectExpr(f"{fixed_bytes}L + {variable_sql} AS bytes")


def check_broadcastable(tables: Sequence[DataFrame]) -> list[bool]:
    """Check whether each table fits within ``BROADCAST_BYTES``, using a single job.

    Spark's own estimate is based on compressed file sizes and is unreliable after an aggregation.
    This check scans the tables again, so they should already be materialized.
    """
    sizes = [
        _estimate_row_bytes(df).withColumn("place", lit(i))
        for i, df in enumerate(tables)
    ]
    table_bytes = dict(
        reduce(DataFrame.union, sizes).groupBy("place").sum("bytes").collect()
    )
    return [table_bytes.get(i, 0) <= BROADCAST_BYTES for i in range(len(tables))]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the size limit, or a sort-merge join hint if not."""
    return broadcast(df) if check_broadcastable([df])[0] else df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping only the left side's join key columns."""
    renamed = {name: f"_right_{name}" for name in on}
    condition = reduce(
        operator.and_, (equal_null(key, alias) for key, alias in renamed.items())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def attach_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join a summary on ``keys``. Without keys, attach its single row to every input row."""
    if keys:
        return null_safe_join(df, summary, keys, "left")
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, such as a dimension, to join with a much larger DataFrame."""

    table: DataFrame
    on: Sequence[str]
    small: bool

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table using ``null_safe_join``.

        A small table is broadcast in full. For a large table, only the entries for the hot keys of
        ``df`` are broadcast. Only the remaining rows are shuffled, which avoids skew.
        """
        entries = self.table.drop(USES)
        if self.small:
            return null_safe_join(df, broadcast(entries), self.on, how)
        key_hash = xxhash64(*self.on)
        usage = (
            self.table if USES in self.table.columns else df.withColumn(USES, lit(1))
        )
        key_counts = usage.groupBy(key_hash.alias("_hot")).agg(F.sum(USES).alias(USES))
        repeated_keys = key_counts.filter(col(USES) > 1)
        hot_keys = checkpoint(
            repeated_keys.orderBy(desc(USES)).limit(HOT_KEYS).select("_hot")
        )

        def join_hot_keys(side: DataFrame, join_type: str) -> DataFrame:
            return side.join(broadcast(hot_keys), key_hash == col("_hot"), join_type)

        hot_entries = broadcast_if_small(
            checkpoint(join_hot_keys(entries, "left_semi"))
        )
        cold_entries = join_hot_keys(entries, "left_anti").hint("merge")
        hot_joined = null_safe_join(
            join_hot_keys(df, "left_semi"), hot_entries, self.on, how
        )
        cold_joined = null_safe_join(
            join_hot_keys(df, "left_anti"), cold_entries, self.on, how
        )
        return hot_joined.unionByName(cold_joined)


def build_lookups(tables: Sequence[tuple[DataFrame, Sequence[str]]]) -> list[Lookup]:
    """Build a ``Lookup`` for each (table, join keys) pair, checking whether it can be broadcast."""
    broadcastable = (
        check_broadcastable([table for table, _ in tables]) if tables else []
    )
    return [
        Lookup(table, on, is_small)
        for (table, on), is_small in zip(tables, broadcastable)
    ]


def join_lookups(
    df: DataFrame, tables: Sequence[Lookup], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to several lookups, large ones first because they scan their input twice."""
    for lookup in sorted(tables, key=lambda lookup: lookup.small):
        df = lookup.join(df, how)
    return df


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single materialized lookup table."""
    return join_lookups(df, build_lookups([(table, on)]), how)
