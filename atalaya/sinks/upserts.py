"""Merge-on-read upserts of report versions, which avoid rewriting the target table.

Each batch appends only its highest revision per report. The current version is resolved at read
time, and superseded versions are dropped when appended parts are compacted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from atalaya.operators.joins import broadcast_if_small
from atalaya.operators.revisions import VERSION_COLUMNS, current_versions
from atalaya.runtime import checkpoint
from atalaya.sinks.table_set import Transaction, Snapshot


@dataclass(frozen=True)
class ChangeSet:
    """The current versions of a batch's reports, before and after the batch is merged."""

    before: DataFrame
    after: DataFrame


def read_current(snapshot: Snapshot, table: str) -> DataFrame:
    """Read the current version of every report in a table."""
    return current_versions(snapshot.read(table))


def merge_versions(txn: Transaction, table: str, updates: DataFrame) -> None:
    """Insert, update and delete reports in a table.

    A deleted report leaves a tombstone with its id and revision, so a late-arriving older revision
    cannot restore it.
    """
    payload_columns = [name for name in updates.columns if name not in VERSION_COLUMNS]
    masked_payload = {name: when(col("live"), col(name)) for name in payload_columns}
    txn.append(table, updates.withColumns(masked_payload), condense=current_versions)


def compact(txn: Transaction, table: str) -> None:
    """Rewrite a table, keeping only the current version of each report."""
    txn.replace(table, read_current(txn, table))


def filter_to_batch_reports(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the target rows for a batch's reports, skipping files outside its id range."""
    report_ids = checkpoint(batch_df.select("report_id").distinct())
    min_id, max_id = report_ids.agg(F.min("report_id"), F.max("report_id")).first()
    in_range_df = target_df.filter(col("report_id").between(min_id, max_id))
    return in_range_df.join(broadcast_if_small(report_ids), "report_id", "left_semi")


def compute_changes(snapshot: Snapshot, table: str, updates: DataFrame) -> ChangeSet:
    """Compute the changes that merging ``updates`` into a table would make."""
    existing_df = (
        filter_to_batch_reports(snapshot.read(table), updates)
        if table in snapshot
        else updates.limit(0)
    )
    before_df = checkpoint(current_versions(existing_df))
    return ChangeSet(before_df, current_versions(before_df.unionByName(updates)))
