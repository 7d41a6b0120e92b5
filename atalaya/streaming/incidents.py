"""Streaming jobs for incident reports. No watermarks are used, so reports years late still count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from atalaya.functions.measures import reports, total
from atalaya.operators.cleaning import (
    clean_incidents,
    coerce_count,
    fill_null_category,
    normalize_columns,
    parse_date,
    add_calendar_columns,
)
from atalaya.operators.olap import TOP_MUNICIPALITIES, totals_by
from atalaya.operators.ranking import top_k_per_group
from atalaya.schemas import REPORT_COLUMNS
from atalaya.sinks.table_set import Transaction
from atalaya.streaming.delivery import SMALL_STATE_CONF, StreamedTable

MONTHLY_TOTALS = "monthly_totals"
RANKING = "top_municipalities"


def route_records(raw_df: DataFrame) -> DataFrame:
    """Clean records and set ``destination`` to ``clean``, or ``quarantine`` if the date is invalid.

    Missing dates count as invalid. Quarantined records keep their original values in ``raw``.
    """
    normalized_df = normalize_columns(raw_df).withColumn("raw", struct(*REPORT_COLUMNS))
    is_date_null = col("fecha_hecho").isNull()
    return fill_null_category(coerce_count(parse_date(normalized_df))).select(
        *REPORT_COLUMNS,
        when(is_date_null, col("raw")).alias("raw"),
        when(is_date_null, "quarantine").otherwise("clean").alias("destination"),
    )


def append_routed(routed_df: DataFrame, path: str) -> DataStreamWriter:
    """Return an append writer partitioned by destination, so one commit covers both outputs."""
    return (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", path)
    )


def monthly_totals(raw_df: DataFrame) -> StreamedTable:
    """Aggregate monthly totals per department. The state holds only these, so it stays small."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace(MONTHLY_TOTALS, batch_df.hint("rebalance"))

    incidents_df = add_calendar_columns(clean_incidents(raw_df), "anio", "mes")
    totals_df = incidents_df.groupBy("departamento", "anio", "mes").agg(
        reports(), total()
    )
    return StreamedTable(
        MONTHLY_TOTALS, totals_df, "complete", apply_batch, SMALL_STATE_CONF
    )


def build_yearly_ranking(raw_df: DataFrame) -> StreamedTable:
    """Rank the top municipalities for each year.

    The state holds totals for all municipalities, since any of them can enter or leave the top K.
    """
    analysis = TOP_MUNICIPALITIES

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        top_df = top_k_per_group(batch_df, ["anio"], analysis.order, analysis.top)
        txn.replace(RANKING, top_df.select("anio", "row_no", *analysis.keys, "total"))

    totals_df = totals_by(clean_incidents(raw_df), "anio", *analysis.keys)
    return StreamedTable(RANKING, totals_df, "complete", apply_batch, SMALL_STATE_CONF)
