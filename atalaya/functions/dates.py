"""Calendar attributes of a date column."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    cos,
    date_format,
    dayofweek,
    lit,
    quarter,
    sequence,
    sin,
    transform,
    trunc,
    year,
)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return year, month, quarter and weekday (Sunday = 0), keyed by output column name."""
    return {
        "anio": year(date),
        "mes": F.month(date),
        "trimestre": quarter(date),
        "dia_semana": dayofweek(date) - 1,
    }


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def period_index(month: Column | str) -> Column:
    """Return the month as a ``yyyymm`` integer."""
    return year(month) * 100 + F.month(month)


def period_label(month: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(month, "yyyy-MM")


def next_period(month: Column | str, step: int = 1) -> Column:
    """Add ``step`` months to the given month."""
    return add_months(month, step)


def month_sequence(start: Column, count: Column) -> Column:
    """Return an array of ``count`` consecutive months from ``start``; requires ``count > 0``."""
    return transform(
        sequence(lit(0), count - 1), lambda offset: add_months(start, offset)
    )


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def encode_cyclic_month(month: Column | str) -> dict[str, Column]:
    """Encode the month as sine and cosine features, so December is adjacent to January."""
    angle = F.month(month) * math.tau / 12
    return {"mes_sin": sin(angle), "mes_cos": cos(angle)}
