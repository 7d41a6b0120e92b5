"""Sorting, ranking, pagination and row numbering.

A sort order is a list of column names, where a ``-`` prefix means descending. Strings sort by code
point, and nulls always sort last.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from atalaya.operators.joins import null_safe_join
from atalaya.runtime import checkpoint


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to Spark sort expressions."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]


def order_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows in the given order."""
    return df.orderBy(*to_sort_columns(order_by))


def _place(order_by: Sequence[str], group_cols: Sequence[str] = ()) -> Column:
    return F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*to_sort_columns(order_by))
    )


def top_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the top k rows, numbered in ``row_no``. Each task emits at most k rows."""
    return (
        order_rows(df, order_by).limit(k).select(_place(order_by).alias("row_no"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top k rows per group with ``row_no``. Spark prunes rows before the shuffle."""
    return df.withColumn("row_no", _place(order_by, group_cols)).filter(
        col("row_no") <= k
    )


def paginate(
    df: DataFrame, order_by: Sequence[str], page: int, page_size: int = 20
) -> DataFrame:
    """Return the given zero-based page, with ``row_no``, ``total_rows`` and ``total_pages``.

    Pages neither overlap nor skip rows, provided the sort order has no ties.
    """
    if page < 0 or page_size < 1:
        raise ValueError(f"There is no page {page} of {page_size} rows")
    offset = page * page_size
    return (
        order_rows(df, order_by)
        .offset(offset)
        .limit(page_size)
        .select((_place(order_by).cast("long") + offset).alias("row_no"), "*")
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .withColumn("total_pages", ceil(col("total_rows") / page_size))
    )


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in sort order, starting at ``after + 1``.

    An unpartitioned window would run in a single task, so rows are sorted into range partitions
    and each partition is offset by the preceding row counts. Spark samples the range boundaries,
    so the partitions are checkpointed to keep the numbering stable across task retries.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    checkpointed = checkpoint(order_rows(df, order_by).withColumns(position_cols))
    partition_stats = sorted(
        checkpointed.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    starts = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=after + 1
    )
    offsets = {
        index: start - min_position
        for (index, min_position, _), start in zip(partition_stats, starts)
    }
    offset_lookup = [
        offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
    ]
    row_number = col("_position") + get(lit(offset_lookup), "_range")
    return checkpointed.select(row_number.alias(output_col), *df.columns)


def add_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows in each group.

    To scale to large groups, running sums are computed within sorted range partitions, and only
    subtotals are accumulated across partitions.
    """
    partitioned = df.repartitionByRange(*to_sort_columns([*group_cols, *order_by]))
    checkpointed = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    subtotal_keys = [*group_cols, "_range"]

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *to_sort_columns(sort_cols)
        )
        running_sum = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_sum - col(value_col)

    subtotals = checkpointed.groupBy(*subtotal_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = subtotals.select(
        *subtotal_keys, sum_preceding(group_cols, ["_range"]).alias("_carried")
    )
    local_sums = checkpointed.withColumn(
        "_within", sum_preceding(subtotal_keys, order_by)
    )
    return null_safe_join(local_sums, offsets, subtotal_keys).select(
        *df.columns, (col("_carried") + col("_within")).alias(output_col)
    )
