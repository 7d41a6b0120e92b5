"""Jobs that ingest raw data and audit or quarantine invalid input."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    when,
)

from atalaya.functions.measures import date_span, sum_or_zero
from atalaya.operators import quality
from atalaya.operators.changes import diff_records
from atalaya.operators.cleaning import (
    clean_incidents,
    coerce_count,
    fill_null_category,
    normalize_columns,
    parse_date,
    add_calendar_columns,
)
from atalaya.plans.inputs import read_api_incidents, read_file_incidents
from atalaya.runtime import (
    create_empty_df,
    resolve_output_folder,
    releasing_intermediates,
    stage,
)
from atalaya.schemas import API_KEYS, PUBLISHED_HEADERS, REPORT_COLUMNS
from atalaya.sinks.tables import write_table, write_tables, writing_unsorted
from atalaya.sources.csv_exports import (
    summarize_file_outcomes,
    parse_deliveries,
    read_export_records,
)
from atalaya.sources.folders import TextFolder
from atalaya.sources.json_pages import (
    validate_responses,
    latest_pages,
    page_records,
    read_saved_records,
    get_invalid_responses,
)
from atalaya.sources.portal import RecordedPages, download, scan_api
from atalaya.sources.tables import API_PAGES, API_RECORDS, CSV_FILES, INCIDENTS

log = logging.getLogger(__name__)


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged API response and report the reason for any rejection."""
    validated = validate_responses(API_PAGES.read(spark, data_dir))
    return validated.select(
        "response_id", "pull_id", "verdict", col("record_count").alias("records")
    )


def api_pages_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse downloaded JSON pages into a table of raw records.

    Deduplicates pages by keeping the latest valid response. Writes ``raw_records``, and routes
    invalid responses to ``quarantine`` with their rejection reasons.
    """
    with releasing_intermediates(spark):
        validated = stage(validate_responses(API_PAGES.read(spark, data_dir)))
        tables = write_tables(
            resolve_output_folder(spark, output),
            raw_records=page_records(latest_pages(validated)),
            quarantine=get_invalid_responses(validated),
        )
    return tables["raw_records"]


def api_paged_download(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay pagination for each pull in the response log and mark it complete or failed.

    Writes ``pulls``, the ``raw_records`` of complete pulls, and ``failed_pulls`` with the offset
    of each failure. ``portal_download`` does the same over HTTP.
    """
    with releasing_intermediates(spark):
        result = download(spark, RecordedPages(API_PAGES.read(spark, data_dir)))
        tables = write_tables(
            resolve_output_folder(spark, output),
            pulls=result.pulls.drop("failed_offset"),
            raw_records=result.records,
            failed_pulls=result.failed_pulls,
        )
    return tables["pulls"]


def portal_download(
    spark: SparkSession, url: str, output: str | None = None, page_size: int = 1000
) -> DataFrame:
    """Download ``raw_records`` from a URL template with ``{offset}`` and ``{limit}`` placeholders.

    If a page cannot be fetched, raises an error that includes its offset.
    """
    with releasing_intermediates(spark):
        records = scan_api(spark, url, page_size=page_size)
        return write_table(records, resolve_output_folder(spark, output), "raw_records")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered CSV file's load status and rejected record counts by reason."""
    return summarize_file_outcomes(parse_deliveries(CSV_FILES.read(spark, data_dir)))


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest delivery of each CSV export as clean incidents.

    Writes both partitions of ``records`` in a single pass: ``clean`` and ``quarantine``, which
    holds every rejected file and record with its ``reason``.
    """
    records = parse_deliveries(CSV_FILES.read(spark, data_dir))
    reason = nullif(coalesce("outcome", "status"), lit("loaded"))
    routed = fill_null_category(coerce_count(records)).select(
        "file_id",
        "record_no",
        *(when(reason.isNull(), col(name)).alias(name) for name in REPORT_COLUMNS),
        reason.alias("reason"),
        when(reason.isNotNull(), col("record")).alias("record"),
        when(reason.isNull(), "clean").otherwise("quarantine").alias("destination"),
    )
    stored = write_table(
        routed, resolve_output_folder(spark, output), "records", ["destination"]
    )
    return stored.filter(col("destination") == "clean").select(
        "file_id", *REPORT_COLUMNS
    )


def csv_folder_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder of published CSV files and summarize records by outcome, location and year.

    Writes three tables under ``csv_load``: ``clean_incidents``, ``quarantine`` (every rejected
    file and record with its ``reason``) and ``summary``.
    """
    is_loaded = col("outcome") == "loaded"
    reason = coalesce("outcome", "status").alias("reason")
    group_cols = [
        when(is_loaded, col(key)).alias(key)
        for key in ("departamento", "municipio", "anio")
    ]
    with releasing_intermediates(spark):
        records = fill_null_category(
            coerce_count(read_export_records(TextFolder(spark, folder)))
        )
        grouped = add_calendar_columns(
            records.dropna(subset="outcome"), "anio"
        ).groupBy("outcome", *group_cols)
        tables = write_tables(
            f"{resolve_output_folder(spark, output)}/csv_load",
            clean_incidents=records.filter(is_loaded).select(*REPORT_COLUMNS),
            quarantine=records.filter(~reason.isin("loaded", "ok")).select(
                "file", reason, "record"
            ),
            summary=grouped.agg(
                count("*").alias("records"),
                count_distinct("file").alias("files"),
                F.sum(when(is_loaded, col("cantidad"))).alias("total"),
            ),
        )
    return tables["summary"]


def json_folder_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder of saved JSON responses and return a per-file load summary.

    A file is accepted only if it is a single, complete array of objects. Writes three tables under
    ``json_load``: ``clean_incidents``, ``quarantine`` (every rejected file and undated record with
    its ``reason``) and ``files`` (the summary).
    """
    is_accepted = col("verdict") == "ok"
    is_loaded = isnotnull("fecha_hecho")
    is_undated = isnotnull("record") & ~is_loaded
    reason = when(is_undated, "undated").otherwise(col("verdict")).alias("reason")
    with releasing_intermediates(spark):
        raw = read_saved_records(TextFolder(spark, folder)).select("*", "record.*")
        records = fill_null_category(coerce_count(parse_date(normalize_columns(raw))))
        tables = write_tables(
            f"{resolve_output_folder(spark, output)}/json_load",
            clean_incidents=records.filter(is_loaded).select(*REPORT_COLUMNS),
            quarantine=records.filter(is_undated | ~is_accepted).select(
                "file", reason, "record"
            ),
            files=records.groupBy("file", is_accepted.alias("accepted")).agg(
                count_if(is_loaded).alias("loaded"),
                count_if(is_undated).alias("undated"),
                sum_or_zero(when(is_loaded, col("cantidad"))).alias("total"),
                *date_span(),
            ),
        )
    return tables["files"]


def extract_changes(
    spark: SparkSession, old: str, new: str, output: str | None = None
) -> DataFrame:
    """Diff two full Parquet extracts of reports and write the ``changes`` table.

    Both are cleaned first, and either may use the published headers or the API field names.
    """
    source = replace(INCIDENTS, aliases=PUBLISHED_HEADERS | API_KEYS)
    before, after = (clean_incidents(source.scan(spark, path)) for path in (old, new))
    return write_table(
        diff_records(before, after), resolve_output_folder(spark, output), "changes"
    )


def incident_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the incident file, with canonical or published headers, into a clean typed table.

    Writes ``clean_incidents``, partitioned by year to enable partition pruning.
    """
    clean = add_calendar_columns(
        read_file_incidents(spark, data_dir, fill_class=False), "anio", "mes"
    )
    with writing_unsorted(spark):
        return write_table(
            clean, resolve_output_folder(spark, output), "clean_incidents", ["anio"]
        )


def clean_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the API records leniently: drop undated rows and default unparseable counts to 1."""
    return read_api_incidents(spark, data_dir)


def strict_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the API records as ``clean_records``, or fail if any date or count is unparseable."""
    raw = API_RECORDS.read(spark, data_dir)
    quality.require_parseable(raw)
    clean = clean_incidents(raw, strict=True)
    return write_table(clean, resolve_output_folder(spark, output), "clean_records")


def strict_load_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the strict load and return the unparseable values, or an empty DataFrame on success."""
    try:
        strict_load(spark, data_dir, output)
    except quality.UnparseableValuesError as exc:
        log.warning("The strict load wrote nothing. %s", exc)
        return exc.offenders
    return quality.find_unparseable_values(create_empty_df(spark, API_RECORDS.schema))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the two raw sources."""
    file_profile, api_profile = (
        quality.profile_nulls(source.read(spark, data_dir)).select(
            lit(source.name).alias("source"), "*"
        )
        for source in (INCIDENTS, API_RECORDS)
    )
    return file_profile.union(api_profile)


def location_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipality codes with multiple spellings, which split rankings and duplicate facts."""
    return quality.find_name_conflicts(read_file_incidents(spark, data_dir))
