"""Helpers for adding output columns to a DataFrame, regardless of its existing column names."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, split, struct
from pyspark.sql.types import DataType, StructField, StructType

from atalaya.llm.arrays import iter_chunks


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def add_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_outputs: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table and add the columns returned by ``build_outputs``.

    The first column of ``lookup_df`` must be its unique key. ``build_outputs`` receives the matched
    row as a struct, which is null if there is no match.
    """
    key_col = temp_column_name(df, "key")
    match_col = temp_column_name(df, "match")
    # Compute the join key first so its source columns need not be shuffled.
    keyed_df = df.withColumn(key_col, join_key)
    matches_df = lookup_df.select(struct("*").alias(match_col))
    joined_df = keyed_df.join(
        matches_df, col(key_col) == col(match_col)[lookup_df.columns[0]], "left"
    )
    return joined_df.withColumns(build_outputs(col(match_col))).drop(key_col, match_col)


def add_columns_in_chunks(
    df: DataFrame,
    input_col: str,
    chunk_size: int,
    transform_factory: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    output_types: Mapping[str, DataType],
) -> DataFrame:
    """Add large output columns by transforming ``input_col`` in chunks (see ``iter_chunks``).

    ``transform_factory`` is called once per task. Each chunk's results are yielded immediately,
    whereas a UDF would buffer a whole batch's results in Python and its input rows in the JVM.
    """
    temp_cols = [f"output_{i}" for i in range(len(output_types))]

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in batches:
            offset = 0
            for chunk in iter_chunks(batch["row"].field(input_col), chunk_size):
                chunk_rows = batch["row"].slice(offset, len(chunk))
                yield pa.record_batch(
                    [chunk_rows, *transform(chunk)], ["row", *temp_cols]
                )
                offset += len(chunk)

    packed_df = df.select(struct("*").alias("row"))
    schema = StructType(
        [packed_df.schema["row"], *map(StructField, temp_cols, output_types.values())]
    )
    outputs = {name: col(temp_col) for name, temp_col in zip(output_types, temp_cols)}
    return unpack_row_struct(
        packed_df.mapInArrow(append_outputs, schema), df.columns, outputs
    )


def unpack_row_struct(
    packed_df: DataFrame, columns: Iterable[str], outputs: Mapping[str, Column]
) -> DataFrame:
    """Unpack the ``row`` struct and append ``outputs``, replacing columns with the same name."""
    input_cols = {name.lower(): col("row")[name].alias(name) for name in columns}
    output_cols = {name.lower(): expr.alias(name) for name, expr in outputs.items()}
    return packed_df.select(*(input_cols | output_cols).values())


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal from one string, avoiding a Py4J call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
