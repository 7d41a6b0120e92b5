"""Jobs that read an input table as a file stream and incrementally update a stored result.

Each job processes all new files, stops, and returns the stored result. If ``every`` specifies a
trigger interval, it keeps running instead. Rerunning with the same output resumes the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atalaya.models.classification import count_profiles, count_values, labelled_rows
from atalaya.models.naive_bayes import NaiveBayes
from atalaya.plans.inputs import read_file_incidents
from atalaya.runtime import resolve_output_folder
from atalaya.schemas import REPORT_COLUMNS
from atalaya.sinks.table_set import TableSet
from atalaya.sources.tables import API_RECORDS, INCIDENT_FEED, INCIDENTS
from atalaya.streaming import feed, incidents
from atalaya.streaming.delivery import run_stream


def _tables(spark: SparkSession, output: str | None, name: str) -> TableSet:
    return TableSet(spark, f"{resolve_output_folder(spark, output)}/{name}")


def stream_clean_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming API records to the clean table and quarantine those without a date."""
    folder = f"{resolve_output_folder(spark, output)}/clean_stream"
    routed_df = incidents.route_records(API_RECORDS.stream(spark, data_dir))
    run_stream(
        spark, incidents.append_routed(routed_df, f"{folder}/records"), folder, every
    )
    stored_df = spark.read.schema(routed_df.schema).parquet(f"{folder}/records")
    return stored_df.filter(col("destination") == "clean").select(*REPORT_COLUMNS)


def stream_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly totals per department, with no cutoff for late-arriving reports."""
    totals = incidents.monthly_totals(INCIDENTS.stream(spark, data_dir))
    return totals.maintain(_tables(spark, output, "trend_stream"), every)


def stream_top_municipalities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a yearly ranking of the top 20 municipalities by case count."""
    ranking = incidents.build_yearly_ranking(INCIDENTS.stream(spark, data_dir))
    return ranking.maintain(_tables(spark, output, "ranking_stream"), every)


def stream_corrected_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain department-year totals as reports are corrected, reassigned or withdrawn."""
    totals = feed.build_corrected_totals(INCIDENT_FEED.stream(spark, data_dir))
    return totals.maintain(_tables(spark, output, "correction_stream"), every)


def stream_publication_delays(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly counts of the feed's corrections, withdrawals and overdue messages."""
    weekly_delays = feed.weekly_delays(INCIDENT_FEED.stream(spark, data_dir))
    return weekly_delays.maintain(_tables(spark, output, "delay_stream"), every)


def stream_classify_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Predict a legal class for unclassified reports as they arrive.

    A Naive Bayes model is trained on the incident file before the first run and stored with the
    predictions, so that a resumed stream scores with the same model.
    """
    tables = _tables(spark, output, "proposal_stream")
    if "model" not in tables.latest():
        draft = tables.draft()
        profile_counts = count_profiles(
            labelled_rows(read_file_incidents(spark, data_dir))
        )
        draft.replace("model", count_values(profile_counts))
        tables.commit(draft)
    model = NaiveBayes.from_table(tables.latest().read("model"))
    predictions = feed.build_class_proposals(
        INCIDENT_FEED.stream(spark, data_dir), model
    )
    return predictions.maintain(tables, every)
