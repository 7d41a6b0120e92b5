"""Standalone Parquet tables, each in its own named directory under a job's output."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atalaya.runtime import map_concurrently
from atalaya.sinks.editions import (
    commit_version,
    get_current_version_path,
    read_commit_metadata,
    get_next_version_path,
)

# Maximum open files per task, and the number of encoded bytes buffered per file.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": 64,
    "parquet.block.size": 4 * 1024**2,
}


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes skip the sort.

    By default Spark sorts each task's rows by partition, holding them decoded at many times their
    Parquet size and spilling what does not fit. A task that exceeds the writer limit still sorts
    its remaining rows. Settings already configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _CONCURRENT_WRITER_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _CONCURRENT_WRITER_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write and commit a new version of a table, then read it back."""
    spark = df.sparkSession
    path = get_next_version_path(spark, f"{folder}/{name}")
    df.write.partitionBy(*partition_by).parquet(path)
    commit_version(spark, path, schema=df.schema.jsonValue())
    return _read_parquet(spark, path, df.schema)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed version of a table."""
    path = get_current_version_path(spark, f"{folder}/{name}")
    return _read_parquet(
        spark, path, StructType.fromJson(read_commit_metadata(spark, path)["schema"])
    )
