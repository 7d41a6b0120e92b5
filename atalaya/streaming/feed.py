"""Streaming jobs for the feed, whose messages may be duplicated, out of order or arbitrarily late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, trunc, year

from atalaya.functions.measures import rolled_up
from atalaya.models.classification import FEATURES, Classifier, has_class
from atalaya.operators.revisions import to_report_versions, live_reports
from atalaya.runtime import checkpoint
from atalaya.sinks.table_set import Transaction
from atalaya.sinks.upserts import (
    compute_changes,
    merge_versions,
    filter_to_batch_reports,
)
from atalaya.streaming.delivery import (
    LARGE_STATE_CONF,
    StreamedTable,
    deduplicate_messages,
)

YEARLY_TOTALS = "yearly_totals"
WEEKLY_DELAYS = "weekly_delays"
PROPOSALS = "proposals"
OVERDUE_DAYS = 30

_MESSAGE_KEY = ("report_id", "revision")


def _union_with_stored(txn: Transaction, table: str, df: DataFrame) -> DataFrame:
    return df.unionByName(txn.read(table)) if table in txn else df


def build_corrected_totals(messages_df: DataFrame) -> StreamedTable:
    """Build totals per department and year from the current version of each report.

    A streaming aggregation cannot retract rows, so reports are upserted into a stored table. Each
    batch subtracts its reports' previous values from the totals and adds their new values.
    """

    def to_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
        return live_reports(versions_df).select(
            "departamento",
            year("fecha_hecho").alias("anio"),
            lit(sign).alias("reports"),
            (col("cantidad").cast("long") * sign).alias("total"),
        )

    def apply_batch(txn: Transaction, versions_df: DataFrame) -> None:
        changes = compute_changes(txn, "reports", versions_df)
        merge_versions(txn, "reports", versions_df)
        deltas_df = to_deltas(changes.after, 1).union(to_deltas(changes.before, -1))
        grouped = _union_with_stored(txn, YEARLY_TOTALS, deltas_df).groupBy(
            "departamento", "anio"
        )
        totals_df = grouped.agg(*rolled_up("reports", "total"))
        txn.replace(YEARLY_TOTALS, totals_df.filter(col("reports") > 0))

    columns = (*_MESSAGE_KEY, "live", "departamento", "fecha_hecho", "cantidad")
    return StreamedTable(
        YEARLY_TOTALS,
        to_report_versions(messages_df).select(*columns),
        "append",
        apply_batch,
    )


def weekly_delays(messages_df: DataFrame) -> StreamedTable:
    """Count messages, corrections, withdrawals and overdue messages per publication week."""
    published_date = col("published_at").cast("date")
    delays_df = messages_df.select(
        *_MESSAGE_KEY,
        "withdrawn",
        trunc(published_date, "week").alias("week_start"),
        datediff(published_date, "fecha_hecho").alias("delay"),
    )
    count_exprs = {
        "messages": count("*"),
        "corrections": count_if(col("revision") > 1),
        "withdrawals": count_if("withdrawn"),
        "overdue": count_if(col("delay") > OVERDUE_DAYS),
    }

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_stats_df = batch_df.groupBy("week_start").agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("delay").alias("max_delay"),
        )
        grouped = _union_with_stored(txn, WEEKLY_DELAYS, batch_stats_df).groupBy(
            "week_start"
        )
        max_delay = F.max("max_delay").alias("max_delay")
        txn.replace(WEEKLY_DELAYS, grouped.agg(*rolled_up(*count_exprs), max_delay))

    deduplicated_df = deduplicate_messages(delays_df)
    return StreamedTable(
        WEEKLY_DELAYS, deduplicated_df, "update", apply_batch, LARGE_STATE_CONF
    )


def build_class_proposals(messages_df: DataFrame, model: Classifier) -> StreamedTable:
    """Predict a legal class for each unclassified revision that is not a withdrawal.

    The stream is stateless: redelivered messages are deduplicated against the stored proposals.
    """
    unclassified_df = messages_df.filter(~col("withdrawn") & ~has_class()).select(
        *_MESSAGE_KEY, *FEATURES
    )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        if PROPOSALS in txn:
            existing_df = filter_to_batch_reports(
                txn.read(PROPOSALS).select(*_MESSAGE_KEY), batch_df
            )
            new_df = new_df.join(existing_df, list(_MESSAGE_KEY), "left_anti")
        scored_df = model.predict(checkpoint(new_df))
        txn.append(
            PROPOSALS, scored_df.select(*_MESSAGE_KEY, "predicted", "probability")
        )

    return StreamedTable(PROPOSALS, unclassified_df, "append", apply_batch)
