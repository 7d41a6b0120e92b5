"""Clean raw records into incidents by parsing their dates and counts.

Strings are never trimmed or normalized. Duplicates are kept because identical reports all count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from atalaya.functions.dates import calendar_parts
from atalaya.functions.parsing import whole_number, year_first_date
from atalaya.schemas import (
    API_KEYS,
    PUBLISHED_HEADERS,
    REPORT_COLUMNS,
    UNKNOWN_CLASS,
    require_columns,
)

_COLUMN_ALIASES = PUBLISHED_HEADERS | API_KEYS

# Parses a string to a date, or null if invalid. Use one from ``functions.parsing`` or a custom one.
DateParser = Callable[[Column], Column]


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] = _COLUMN_ALIASES
) -> DataFrame:
    """Rename published headers and API field names to the canonical column names."""
    renamed = [aliases.get(name, name) for name in df.columns]
    return df if renamed == df.columns else df.toDF(*renamed)


def _is_temporal(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] in ("date", "timestamp", "timestamp_ntz")


def read_date(
    df: DataFrame, column: str, layout: DateParser = year_first_date
) -> Column:
    """Convert a string, date or timestamp column to a date. Invalid values become null."""
    if _is_temporal(df, column):
        return col(column).cast("date")
    return layout(col(column).cast("string"))


def read_count(df: DataFrame, column: str) -> Column:
    """Convert a string or numeric column to an int. Invalid values become null."""
    dtype = dict(df.dtypes)[column]
    if dtype == "int":
        return col(column)
    if dtype == "string":
        return whole_number(col(column))
    return F.round(column).try_cast("int")


def _raise_if_unparsed(parsed: Column, column: str) -> Column:
    error_message = format_string(
        f"Cannot read {column} '%s'", col(column).cast("string")
    )
    return when(col(column).isNotNull(), coalesce(parsed, raise_error(error_message)))


def parse_date(
    df: DataFrame,
    column: str = "fecha_hecho",
    strict: bool = False,
    layout: DateParser = year_first_date,
) -> DataFrame:
    """Parse a column as a date. Invalid values become null, or raise an error if ``strict``."""
    date = read_date(df, column, layout)
    return df.withColumn(column, _raise_if_unparsed(date, column) if strict else date)


def drop_undated(df: DataFrame, column: str = "fecha_hecho") -> DataFrame:
    """Drop rows with a null date."""
    return df.filter(col(column).isNotNull())


def coerce_count(
    df: DataFrame, column: str = "cantidad", default: int = 1, strict: bool = False
) -> DataFrame:
    """Convert a column to an int, filling nulls with ``default``.

    Invalid values also become ``default``, or raise an error if ``strict``.
    """
    count = read_count(df, column)
    validated = _raise_if_unparsed(count, column) if strict else count
    return df.withColumn(column, coalesce(validated, lit(default)))


def fill_null_category(
    df: DataFrame, column: str = "spoa_caracterizacion", value: str = UNKNOWN_CLASS
) -> DataFrame:
    """Fill null categories with a placeholder. Empty strings are left unchanged."""
    return df.withColumn(column, coalesce(column, lit(value)))


def clean_incidents(
    raw_df: DataFrame,
    strict: bool = False,
    layout: DateParser = year_first_date,
    fill_class: bool = True,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Clean records from any raw source, dropping those without a date.

    Returns ``extra_cols`` followed by the 11 report columns.
    """
    require_columns(raw_df.columns, REPORT_COLUMNS, "the raw records", _COLUMN_ALIASES)
    normalized = normalize_columns(raw_df)
    if _is_temporal(normalized, "fecha_hecho"):
        # Filter first to avoid converting every timestamp twice.
        with_dates = parse_date(drop_undated(normalized))
    else:
        with_dates = drop_undated(parse_date(normalized, strict=strict, layout=layout))
    typed = coerce_count(with_dates, strict=strict)
    return (fill_null_category(typed) if fill_class else typed).select(
        *extra_cols, *REPORT_COLUMNS
    )


def add_calendar_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Derive the requested calendar columns from the date, ignoring existing or unknown names."""
    missing = [name for name in columns if name not in df.columns]
    if not missing:
        return df
    date_parts = calendar_parts("fecha_hecho")
    return df.withColumns(
        {name: date_parts[name] for name in missing if name in date_parts}
    )
