"""Seed the warehouse from a paginated download, leaving it unchanged if any page is missing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators.cleaning import clean_incidents
from atalaya.runtime import stage
from atalaya.sinks.tables import write_table
from atalaya.sources.portal import IncompleteDownloadError, PageSource, download
from atalaya.warehouse.store import Warehouse

REFUSED = "refused"

log = logging.getLogger(__name__)


def seed_from_portal(
    spark: SparkSession,
    source: PageSource,
    folder: str,
    force: bool = False,
    database: str | None = None,
) -> str:
    """Build ``<folder>/warehouse`` from all pulls of a source using ``Warehouse.ensure``.

    Nothing is downloaded if the build is skipped. If any pull is incomplete, return ``refused``;
    ``<folder>/failed_pulls`` then lists each failed pull with its missing offset.
    """

    def download_and_clean() -> DataFrame:
        result = download(spark, source)
        if failure_count := write_table(
            result.failed_pulls, folder, "failed_pulls"
        ).count():
            raise IncompleteDownloadError(f"{failure_count} pull(s) broke off")
        return stage(clean_incidents(result.records))

    warehouse = Warehouse(spark, f"{folder}/warehouse", database)
    try:
        return warehouse.ensure(download_and_clean, force, lossless=False)
    except IncompleteDownloadError as error:
        log.warning(
            "The warehouse is unchanged: %s; see %s/failed_pulls", error, folder
        )
        return REFUSED
