"""Named results, published as UTF-8 JSON records for downstream applications."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from atalaya.runtime import map_concurrently
from atalaya.sinks.table_set import TableSet

Results = Mapping[str, DataFrame]


def write_results(
    spark: SparkSession, results: Results, folder: str
) -> dict[str, DataFrame]:
    """Publish all results atomically and read them back. Null fields are preserved."""
    table_set = TableSet(spark, folder)
    txn = table_set.draft()
    txn.tables.clear()
    map_concurrently(
        spark, lambda name: txn.replace(name, results[name], "json"), results
    )
    table_set.commit(txn)
    return {name: txn.read(name) for name in results}


def read_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the latest published results in a folder, if any, using their stored schemas."""
    snapshot = TableSet(spark, folder).latest()
    return {name: snapshot.read(name) for name in snapshot.tables}


def get_or_compute_results(
    spark: SparkSession,
    compute: Callable[[], Results],
    folder: str,
    recompute: bool = False,
) -> dict[str, DataFrame]:
    """Return the published results, calling ``compute`` if none exist or ``recompute`` is set."""
    existing = {} if recompute else read_results(spark, folder)
    return existing or write_results(spark, compute(), folder)
