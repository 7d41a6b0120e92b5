"""Publish results at fixed paths, for consumers that know only a path and a format::

    <folder>/current/<name>/part-*
    <folder>/previous/v00000007/<name>/part-*

Output is written to a staging directory, which is then renamed to ``current``. The output it
replaces is archived under ``previous``. This requires a file system with atomic directory renames.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from atalaya import filesystem
from atalaya.operators.olap import FILE_REPORT, Analysis, run_analyses
from atalaya.runtime import map_concurrently, releasing_intermediates
from atalaya.sinks.editions import get_next_version_path

CURRENT_DIR = "current"
CLEAN_TABLE = "clean_incidents"

log = logging.getLogger(__name__)


def _promote_to_current(spark: SparkSession, staging_dir: str, folder: str) -> None:
    current_dir = f"{folder}/{CURRENT_DIR}"
    archive_dir = get_next_version_path(spark, f"{folder}/previous")
    current_exists = filesystem.exists(spark, current_dir)
    if current_exists:
        filesystem.rename(spark, current_dir, archive_dir)
    try:
        filesystem.rename(spark, staging_dir, current_dir)
    except Exception:
        if current_exists:
            filesystem.rename(spark, archive_dir, current_dir)
        raise


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory that is promoted to ``current`` if the block succeeds."""
    staging_dir = f"{folder}/incoming-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        _promote_to_current(spark, staging_dir, folder)
    except Exception as error:
        log.error("Nothing was published in %s: %s", folder, error)
        filesystem.remove_folder(spark, staging_dir)
        raise


def publish_incidents(
    incidents: DataFrame, folder: str, analyses: Sequence[Analysis] = FILE_REPORT
) -> None:
    """Publish clean incidents as Parquet and their analyses as JSON records, all or nothing."""
    spark = incidents.sparkSession
    with publishing(spark, folder) as staging_dir, releasing_intermediates(spark):
        incidents.write.parquet(f"{staging_dir}/{CLEAN_TABLE}")
        results = run_analyses(
            spark.read.parquet(f"{staging_dir}/{CLEAN_TABLE}"), analyses
        )

        def write_result(name: str) -> None:
            results[name].write.json(f"{staging_dir}/{name}", ignoreNullFields=False)

        map_concurrently(spark, write_result, results)
