"""Change detection between two full snapshots of records that have no primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    is_valid_utf8,
    isnull,
    lit,
    split,
    when,
)

_SEPARATOR = "\x1f"


def _concat_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Pack the string columns into a single ``_texts`` column where this is reversible.

    Rows whose strings include a null, the separator or invalid UTF-8 keep their original values.
    """
    packed = concat_ws(_SEPARATOR, *text_cols)
    is_reversible = ~concat(*text_cols).contains(_SEPARATOR) & is_valid_utf8(packed)
    # Use empty strings because a null grouping key bypasses Spark's aggregation fast path.
    cleared = {
        name: when(isnull("_texts"), col(name)).otherwise("") for name in text_cols
    }
    return df.withColumn("_texts", when(is_reversible, packed)).withColumns(cleared)


def _split_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Restore the string columns packed by ``_concat_text_columns``."""
    restored = {
        name: coalesce(get("_texts", i), name) for i, name in enumerate(text_cols)
    }
    split_df = df.withColumn("_texts", split("_texts", _SEPARATOR))
    return split_df.withColumns(restored).drop("_texts")


def diff_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct record whose count differs between the two snapshots.

    Records are compared on all columns with null-safe equality. ``change`` is ``added`` if
    ``new_copies`` exceeds ``old_copies`` and ``removed`` otherwise, so an update appears as one of
    each. Both sides are counted in one aggregation, which combines duplicates before the shuffle.
    String columns are packed for the shuffle, since Spark adds an offset and padding per string.
    """
    unioned = old.withColumn("_new", lit(False)).unionByName(
        new.withColumn("_new", lit(True))
    )
    text_cols = [name for name, dtype in unioned.dtypes if dtype == "string"]
    grouped = _concat_text_columns(unioned, text_cols).groupBy(*old.columns, "_texts")
    counts = grouped.agg(
        count_if(~col("_new")).alias("old_copies"), count_if("_new").alias("new_copies")
    )
    delta = col("new_copies") - col("old_copies")
    change = when(delta > 0, "added").otherwise("removed")
    return _split_text_columns(counts.filter(delta != 0), text_cols).withColumn(
        "change", change
    )
