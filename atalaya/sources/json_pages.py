"""Validate and parse open-data API pages (JSON arrays of flat records) inside the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    forall,
    format_string,
    from_json,
    get,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    raise_error,
    regexp_replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from atalaya.runtime import stage
from atalaya.schemas import API_KEYS, API_RECORDS
from atalaya.sources.folders import TextFolder

PAGE_KEY = ("pull_id", "page_offset")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_ARRAY_START_PATTERN = r"^[ \t\r\n]*+\["
# Matches a number that Spark would reformat, but not the seconds in a timestamp.
_LOSSY_NUMBER_PATTERN = r":(?<!\d:)\s*+(?:-0|-?\d++[.eE])"
# Captures everything up to the next numeric object value outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+[-\d]))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def _quote_numbers(body: Column) -> Column:
    """Quote a body's numbers if parsing would reformat any of them, such as ``2.50``."""
    quoted_body = regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return when(body.rlike(_LOSSY_NUMBER_PATTERN), quoted_body).otherwise(body)


def _make_sentinel(body: Column) -> Column:
    """Build a sentinel string that does not occur in the body.

    ``from_json`` ignores content after the first value, so the body is parsed as
    ``[body, sentinel]``. The sentinel is second and last only if the body is exactly one value.
    """
    return xxhash64(body).cast("string")


def _is_json(body: Column) -> Column:
    wrapped_body = concat(lit("["), body, lit(","), _make_sentinel(body), lit("]"))
    pair = from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(pair, 2, 2).eqNullSafe(array(_make_sentinel(body)))


def _parse_page(body: Column) -> Column:
    """Parse a body into a struct of ``_pair`` (records, sentinel) and ``_corrupt`` (set on error)."""
    wrapped_body = concat(
        lit('{"_pair":['),
        _quote_numbers(body),
        lit(',[{"cantidad":"'),
        _make_sentinel(body),
        lit('"}]]}'),
    )
    schema = StructType().add("_pair", ArrayType(ArrayType(API_RECORDS)))
    return from_json(
        wrapped_body, schema.add("_corrupt", "string"), _STRICT_JSON_OPTIONS
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``verdict`` and, if it is ``ok``, its ``records`` and ``record_count``.

    The verdict is the first match among ``no_response``, ``http_error``, ``bad_json``,
    ``not_array``, ``bad_record`` (an element is not an object) and ``ok``. A valid body is parsed
    once and then set to null; an invalid one is retained and parsed again to classify the error.
    """
    body = col("body")
    status = col("http_status")
    pair = col("_page._pair")
    records = get(pair, 0)
    is_object_array = (
        isnull("_page._corrupt")
        & (size(pair) == 2)
        & (get(get(pair, 1), 0)["cantidad"] == _make_sentinel(body))
        & forall(records, lambda record: record.isNotNull())
    )
    verdict = (
        when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(is_object_array, "ok")
        .when(~_is_json(body), "bad_json")
        .when(~body.rlike(_ARRAY_START_PATTERN), "not_array")
        .otherwise("bad_record")
    )
    is_valid = col("verdict") == "ok"
    payload_exprs = {
        "records": when(is_valid, records),
        "record_count": when(is_valid, size(records)),
        "body": when(~is_valid, body),
    }
    parsed_df = responses.withColumn("_page", when(status < 400, _parse_page(body)))
    return (
        parsed_df.withColumn("verdict", verdict)
        .withColumns(payload_exprs)
        .drop("_page")
    )


def get_invalid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their ``body`` and ``reason``."""
    return validated_df.filter(col("verdict") != "ok").select(
        "response_id", *PAGE_KEY, "http_status", col("verdict").alias("reason"), "body"
    )


def latest_pages(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each page that has one."""
    payload_columns = ("page_size", "record_count", "records")
    return (
        validated_df.filter(col("verdict") == "ok")
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("response_id").alias("response_id"),
            *(max_by(name, "response_id").alias(name) for name in payload_columns),
        )
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with its page key, position and string fields."""
    exploded_df = pages.select(
        *PAGE_KEY, posexplode("records").alias("record_no", "record")
    )
    return exploded_df.select(*PAGE_KEY, "record_no", "record.*").withColumnsRenamed(
        API_KEYS
    )


def _validate_files(folder: TextFolder) -> DataFrame:
    return validate_responses(
        folder.texts().selectExpr("file", "200 AS http_status", "text AS body")
    )


def read_saved_records(folder: TextFolder) -> DataFrame:
    """Read each ``record`` of saved pages as string fields, with its ``file`` and ``verdict``.

    A file that yields no records gets one row with a null record; an empty file's verdict is
    ``empty``. Each file holds one response and is parsed as a whole.
    """
    validated_df = _validate_files(folder)
    records = stage(
        validated_df.select("file", "verdict", explode_outer("records").alias("record"))
    )
    empty_files = stage(folder.files_without(records)).withColumn(
        "verdict", lit("empty")
    )
    return records.unionByName(empty_files, allowMissingColumns=True)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """Read records as string columns from files that each contain one JSON array of objects.

    Any other file fails the read. Spark's built-in reader would treat an error object as a record.
    """
    validation_error = raise_error(
        format_string("%s is no array of records: %s", "file", "verdict")
    )
    records = when(col("verdict") == "ok", col("records")).otherwise(validation_error)
    files = _validate_files(TextFolder(spark, path))
    return files.select(inline(records)).withColumnsRenamed(API_KEYS)
