"""Batch jobs over the change feed of published, corrected and withdrawn reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from atalaya.functions.measures import total
from atalaya.operators.revisions import completeness_by_month
from atalaya.runtime import resolve_output_folder
from atalaya.sources.tables import INCIDENT_FEED
from atalaya.warehouse.incremental import CurrentReports, FeedWarehouse
from atalaya.warehouse.star import LOCATION


def feed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, compact: bool = False
) -> DataFrame:
    """Upsert the feed into the current reports table in batches and return the table.

    Reruns on the same output merge only the publication years that have new messages.
    If ``compact`` is set, the table is then rewritten without superseded versions.
    """
    table = CurrentReports(
        spark, f"{resolve_output_folder(spark, output)}/current_reports"
    )
    table.catch_up(INCIDENT_FEED.read(spark, data_dir))
    if compact:
        table.compact()
    return table.read()


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None, compact: bool = False
) -> DataFrame:
    """Incrementally load new publication years into a warehouse with stable surrogate keys.

    Returns each location with the year it was first loaded and its current fact and case counts.
    If ``compact`` is set, the fact table is rewritten without superseded versions before counting.
    """
    warehouse = FeedWarehouse(
        spark, f"{resolve_output_folder(spark, output)}/feed_warehouse"
    )
    warehouse.catch_up(INCIDENT_FEED.read(spark, data_dir))
    if compact:
        warehouse.compact()
    star = warehouse.star()
    counts = star.facts.groupBy(LOCATION.key).agg(count("*").alias("facts"), total())
    locations = star.dimensions[LOCATION.table].join(counts, LOCATION.key, "left")
    return locations.fillna(0, ["facts", "total"])


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each month's total as of month end to its final total."""
    return completeness_by_month(INCIDENT_FEED.read(spark, data_dir))
