"""Spark session utilities: shared storage, durable intermediate results and concurrency."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from atalaya import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Folders created inside the innermost ``releasing_intermediates`` block.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    app_name: str = "atalaya", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, leaving master and resource settings to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="atalaya-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir() or ""
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _get_temp_folder()
    if not current_checkpoint_dir.startswith(filesystem.qualify_path(spark, folder)):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/atalaya/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new scratch folder."""
    return output.rstrip("/") if output else new_scratch_folder(spark, "output")


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints and staged data created in the block on exit, even if it raises."""
    created_paths: list[str] = []
    token = _intermediates.set(created_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in created_paths:
            filesystem.remove_folder(spark, path)


def new_intermediate_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path registered for cleanup by ``releasing_intermediates``."""
    path = new_scratch_folder(spark, prefix)
    _intermediates.get([]).append(path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile()
    if checkpoint_path.isDefined():
        _intermediates.get([]).append(checkpoint_path.get())
    # Re-alias the columns; otherwise Spark can fail to join a checkpoint back to its source.
    return checkpointed_df.toDF(*rows.columns)


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet.

    Use instead of ``checkpoint`` for large results and iterative state. Downstream steps benefit
    from column pruning and are planned using the table's actual size.
    """
    return stage_result(rows.sparkSession, lambda: rows, partition_by)


def stage_result(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stage the result of ``compute`` as Parquet and delete the intermediates it created."""
    path = new_intermediate_folder(spark, "stage")
    with releasing_intermediates(spark):
        result_df = compute()
        result_df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the default parallelism before an expensive or fan-out step.

    Spark sizes tasks by their input, so it would otherwise run such a step with too few tasks.
    """
    if not keys:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
