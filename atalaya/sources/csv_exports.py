"""Read the published CSV exports from files, or from a deliveries table holding each file's text.

Spark's CSV reader takes paths rather than a string column, and cannot distinguish a short record
from one with trailing empty fields. Deliveries are therefore parsed with regular expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    length,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from atalaya.functions.parsing import day_first_date
from atalaya.operators.joins import broadcast_if_small, lookup_join
from atalaya.operators.ranking import add_exclusive_prefix_sum
from atalaya.runtime import checkpoint, stage
from atalaya.schemas import CSV_RECORDS, PUBLISHED_HEADERS, REPORT_COLUMNS
from atalaya.sources.folders import TextFolder

# Files above this size are split across tasks instead of being read by a single task.
WHOLE_FILE_BYTES = 64 * 1024 * 1024

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'"(?:[^"]++|"")*+"'
# A record ends at the first line break outside quotes. Blank lines do not match.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"\G({_QUOTED}(?=,)|[^,]*+),"


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files as string columns, failing on a header mismatch or a malformed record.

    Disable ``multiline`` if no field contains a line break, so Spark can split large files.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
    }
    records = spark.read.csv(path, schema=CSV_RECORDS, multiLine=multiline, **options)
    return records.withColumnsRenamed(PUBLISHED_HEADERS)


def _unquote(text: Column) -> Column:
    unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"') & text.endswith('"'), unquoted).otherwise(text)


def _split_fields(record: Column) -> Column:
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _find_superseded_files(deliveries: DataFrame) -> DataFrame:
    """Find superseded files. Usually few enough to broadcast, which avoids shuffling file text."""
    latest_df = deliveries.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    superseded_df = deliveries.select("file_id").join(latest_df, "file_id", "left_anti")
    return broadcast_if_small(
        checkpoint(superseded_df.withColumn("superseded", lit(True)))
    )


def _header_status(header: Column) -> Column:
    is_mismatch = _split_fields(header) != lit(list(PUBLISHED_HEADERS))
    return (
        when(header.isNull(), "empty").when(is_mismatch, "bad_header").otherwise("ok")
    )


def _parse_records_from_texts(
    files: DataFrame, key: str, text: Column, reject_reason: Column
) -> DataFrame:
    """Return each file's ``status`` (``reject_reason`` if not null) and, if ``ok``, its records."""
    text_without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines = when(
        reject_reason.isNull(), regexp_extract_all(text_without_bom, lit(_RECORD), 0)
    )
    validated_df = files.withColumn("lines", lines).select(
        key,
        coalesce(reject_reason, _header_status(get("lines", 0))).alias("status"),
        "lines",
    )
    data_lines = when(col("status") == "ok", F.slice("lines", 2, size("lines")))
    exploded_records = posexplode_outer(data_lines).alias("record_no", "record")
    return validated_df.select(key, "status", exploded_records)


def _parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Like ``_parse_records_from_texts``, but parse the lines of files too large for one task.

    A line ends its record if the file's cumulative quote count is even at the end of that line.
    """
    quote_counts_df = lines.withColumn("quotes", regexp_count("line", lit('"')))
    cumulative_df = add_exclusive_prefix_sum(
        quote_counts_df, "quotes", "earlier", ["place"], ["file"]
    )
    starts_record = col("earlier") % 2 == 0
    ends_record = (col("earlier") + col("quotes")) % 2 == 0
    fragments_df = cumulative_df.filter(~(starts_record & ends_record)).withColumn(
        "closes", ends_record.cast("int")
    )
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    multiline_df = (
        add_exclusive_prefix_sum(
            fragments_df, "closes", "record_no", ["place"], ["file"]
        )
        .groupBy("file", "record_no")
        .agg(F.min("place"), array_join(sorted_lines, "\n"))
        .drop("record_no")
    )
    complete_df = (
        cumulative_df.filter(starts_record & ends_record)
        .select("file", "place", "line")
        .union(multiline_df)
    )
    records = complete_df.select(
        "file", "place", regexp_replace("line", r"\r\z", "").alias("record")
    )
    records = stage(records.filter(col("record") != ""))
    header_aggs = _header_status(min_by("record", "place")).alias("status"), F.min(
        "place"
    ).alias("header")
    validated_df = lookup_join(
        records, checkpoint(records.groupBy("file").agg(*header_aggs)), ["file"]
    )
    is_header = col("place") == col("header")
    return validated_df.filter(is_header | (col("status") == "ok")).select(
        "file", "status", when(~is_header, col("record")).alias("record")
    )


def _with_parsed_fields(records: DataFrame) -> DataFrame:
    field_exprs = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(REPORT_COLUMNS)
    }
    field_exprs["fecha_hecho"] = day_first_date(field_exprs["fecha_hecho"])
    outcome = (
        when(col("record").isNull(), None)
        .when(size("fields") != len(REPORT_COLUMNS), "ragged")
        .when(col("fecha_hecho").isNull(), "undated")
        .otherwise("loaded")
    )
    return (
        records.withColumn("fields", _split_fields(col("record")))
        .withColumns(field_exprs)
        .withColumn("outcome", outcome)
        .drop("fields")
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into records, with file-level and record-level validation results.

    ``status`` is per file: ``superseded``, ``empty``, ``bad_header`` or ``ok``. ``outcome`` is
    per record: ``ragged``, ``undated`` or ``loaded``. A file that yields no records gets one row
    with a null outcome. ``record`` holds the raw text; all fields except the date remain strings.
    """
    files = deliveries.join(_find_superseded_files(deliveries), "file_id", "left")
    reject_reason = when(col("superseded"), "superseded")
    return _with_parsed_fields(
        _parse_records_from_texts(files, "file_id", col("csv_text"), reject_reason)
    )


def read_export_records(folder: TextFolder) -> DataFrame:
    """Like ``parse_deliveries``, but read the CSV files in a folder, keyed by ``file``."""
    texts = folder.texts(WHOLE_FILE_BYTES)
    lines = folder.lines(WHOLE_FILE_BYTES)
    records = _parse_records_from_texts(texts, "file", col("text"), lit(None)).drop(
        "record_no"
    )
    if not lines.isEmpty():
        records = records.unionByName(_parse_records_from_lines(lines))
    parsed_df = stage(_with_parsed_fields(records))
    empty_files = folder.files_without(parsed_df).withColumn("status", lit("empty"))
    return parsed_df.unionByName(empty_files, allowMissingColumns=True)


def summarize_file_outcomes(records: DataFrame) -> DataFrame:
    """Summarize ``parse_deliveries`` output per file: status and, if ``ok``, counts by outcome."""
    outcomes = ("ragged", "undated", "loaded")
    counts = {"records": F.count("outcome")}
    counts |= {outcome: count_if(col("outcome") == outcome) for outcome in outcomes}
    is_valid = col("status") == "ok"
    return records.groupBy("file_id", "status").agg(
        *(when(is_valid, count).alias(name) for name, count in counts.items())
    )
