"""Operators for the report change feed, where each revision replaces or withdraws a report.

A report's current version is its highest revision, regardless of arrival order. Merging takes the
maximum revision per report, so duplicate messages and batch boundaries do not affect the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct, try_divide, when

from atalaya.functions.dates import month_start, period_label
from atalaya.functions.measures import sum_or_zero
from atalaya.operators.cleaning import coerce_count, fill_null_category
from atalaya.schemas import REPORT_COLUMNS

# Version metadata columns, excluding the report payload.
VERSION_COLUMNS = ("report_id", "revision", "live")


def to_report_versions(messages: DataFrame) -> DataFrame:
    """Convert messages to cleaned report versions, flagged ``live`` unless withdrawn or undated."""
    is_live = ~col("withdrawn") & col("fecha_hecho").isNotNull()
    return fill_null_category(coerce_count(messages)).select(
        "report_id", "revision", "published_at", is_live.alias("live"), *REPORT_COLUMNS
    )


def current_versions(versions: DataFrame, *within: str) -> DataFrame:
    """Keep each report's highest revision. Partial aggregation deduplicates before the shuffle."""
    keys = ["report_id", *within]
    payload = struct(*(name for name in versions.columns if name not in keys))
    latest = versions.groupBy(*keys).agg(max_by(payload, "revision").alias("_newest"))
    return latest.select(*keys, "_newest.*")


def live_reports(latest_versions: DataFrame) -> DataFrame:
    """Filter the current versions to live reports, dropping tombstones."""
    return latest_versions.filter("live").drop("live")


def completeness_by_month(messages: DataFrame) -> DataFrame:
    """Compare each month's total as of month end with its current total.

    Of a report's revisions published in one month, only the highest can be current at a month end.
    The window therefore processes at most one row per report and calendar month.
    """
    versions = to_report_versions(messages).select(
        "report_id",
        "revision",
        month_start(col("published_at").cast("date")).alias("published"),
        month_start("fecha_hecho").alias("month"),
        when(col("live"), col("cantidad")).alias("cases"),
    )
    revision_window = Window.partitionBy("report_id").orderBy(desc("revision"))
    superseded_at = F.min("published").over(
        revision_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    month, cases = col("month"), col("cases")
    valid_at_month_end = (col("published") <= month) & (
        superseded_at.isNull() | (superseded_at > month)
    )
    case_counts = current_versions(versions, "published").select(
        month,
        when(valid_at_month_end, cases).alias("known"),
        when(superseded_at.isNull(), cases).alias("final"),
    )
    known_total = sum_or_zero("known")
    final_total = sum_or_zero("final")
    return (
        case_counts.unionByName(versions.select(month), allowMissingColumns=True)
        .dropna(subset="month")
        .groupBy(month)
        .agg(known_total.alias("known_total"), final_total.alias("final_total"))
        .select(
            period_label(month).alias("fecha"),
            "known_total",
            "final_total",
            try_divide("known_total", "final_total").alias("completeness"),
        )
    )
