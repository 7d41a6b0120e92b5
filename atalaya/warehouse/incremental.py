"""Incremental loads from the feed into stored tables. Each batch is one publication year."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from atalaya.operators.joins import null_safe_join
from atalaya.operators.revisions import (
    VERSION_COLUMNS,
    to_report_versions,
    live_reports,
)
from atalaya.runtime import map_concurrently, releasing_intermediates, stage
from atalaya.sinks.table_set import Transaction, TableSet
from atalaya.sinks.upserts import compact, merge_versions, read_current
from atalaya.warehouse.star import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    Dimension,
    StarSchema,
    attach_dimension_ids,
    get_distinct_members,
)
from atalaya.warehouse.store import read_dimensions


class IncrementalFeedLoader(ABC):
    """Base class for merging feed messages into tables atomically and idempotently."""

    # Name of the table that stores the report versions.
    TABLE: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = TableSet(spark, folder)

    def load(self, messages_df: DataFrame, **metadata) -> None:
        """Merge a batch of stored messages in a single commit."""
        txn = self.tables.draft()
        with releasing_intermediates(self.spark):
            self._merge(txn, to_report_versions(messages_df))
        self.tables.commit(txn, **metadata)

    def catch_up(self, feed_df: DataFrame) -> None:
        """Load all pending batches from the full feed, oldest first, with one commit per batch.

        Each commit records the message count of every loaded year. A year whose count has changed
        is reloaded, which picks up the current year and late-arriving messages. Pending messages
        are staged once, partitioned by year, so each batch reads only its own partition.
        """
        snapshot = self.tables.latest()
        loaded_counts = snapshot.notes.get("loaded", {})
        batched_df = feed_df.withColumn("batch", F.year("published_at"))
        batch_col = col("batch")
        counts = dict(sorted(batched_df.groupBy(batch_col).count().collect()))
        pending = [
            year
            for year, count in counts.items()
            if loaded_counts.get(str(year)) != count
        ]
        if pending:
            with releasing_intermediates(self.spark):
                backlog_df = stage(
                    batched_df.filter(batch_col.isin(pending)), partition_by=["batch"]
                )
                for year in pending:
                    loaded_counts = loaded_counts | {str(year): counts[year]}
                    self.load(
                        backlog_df.filter(batch_col == year), loaded=loaded_counts
                    )
        elif snapshot.edition is None:
            self.load(feed_df)

    def compact(self) -> None:
        """Drop all superseded versions in a single commit to speed up later reads."""
        txn = self.tables.draft()
        compact(txn, self.TABLE)
        self.tables.commit(txn)

    @abstractmethod
    def _merge(self, txn: Transaction, versions_df: DataFrame) -> None:
        """Merge report versions into the transaction's tables."""


class CurrentReports(IncrementalFeedLoader):
    """A flat, clean table with the current version of every live report."""

    TABLE = "reports"

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return live_reports(read_current(self.tables.latest(), self.TABLE))

    def _merge(self, txn: Transaction, versions_df: DataFrame) -> None:
        merge_versions(txn, self.TABLE, versions_df.drop("published_at"))


class FeedWarehouse(IncrementalFeedLoader):
    """A star schema with one fact row per live report and stable surrogate keys.

    Dimensions are append-only: new members get the next available keys, and ``first_batch``
    records the batch year in which each member was added.
    """

    TABLE = FACT_TABLE

    def star(self) -> StarSchema:
        """Read the tables as of the last committed batch. Facts include report ID and revision."""
        snapshot = self.tables.latest()
        return StarSchema(
            live_reports(read_current(snapshot, self.TABLE)), read_dimensions(snapshot)
        )

    def _merge(self, txn: Transaction, versions_df: DataFrame) -> None:
        first_batch = F.min(F.year("published_at")).alias("first_batch")
        members = get_distinct_members(versions_df.filter("live"), first_batch)
        map_concurrently(
            self.spark,
            lambda dim: self._extend(txn, dim, members[dim.table]),
            DIMENSIONS,
        )
        facts_df = attach_dimension_ids(versions_df, read_dimensions(txn))
        merge_versions(
            txn, self.TABLE, facts_df.select(*VERSION_COLUMNS, *FACT_COLUMNS)
        )

    @staticmethod
    def _extend(txn: Transaction, dim: Dimension, members_df: DataFrame) -> None:
        existing_count = 0
        if dim.table in txn:
            existing_df = txn.read(dim.table).select(*dim.natural)
            members_df = null_safe_join(
                members_df, existing_df, dim.natural, "left_anti"
            )
            if members_df.isEmpty():
                return
            existing_count = existing_df.count()
        txn.append(
            dim.table, dim.numbered(members_df, ["first_batch"], after=existing_count)
        )
