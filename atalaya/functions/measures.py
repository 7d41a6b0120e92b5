"""Shared column expressions for aggregate measures, bands and labels."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, count, lit, substring, when

# Volume band labels, from low to high.
BANDS = ("Bajo", "Medio", "Alto")


def total() -> Column:
    """Sum the cases. Each report represents ``cantidad`` cases, so this is not a row count."""
    return F.sum("cantidad").alias("total")


def reports() -> Column:
    """Count reports, including duplicates."""
    return count("*").alias("reports")


def date_span() -> list[Column]:
    """Return aggregates for the earliest and latest incident dates."""
    return [
        F.min("fecha_hecho").alias("first_date"),
        F.max("fecha_hecho").alias("last_date"),
    ]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def rolled_up(*measures: str) -> list[Column]:
    """Sum pre-aggregated measures, preserving their column names."""
    return [sum_or_zero(name).alias(name) for name in measures]


def meets_min_share(part: Column, whole: Column, min_share: float) -> Column:
    """Test ``part / whole >= min_share``, using integers to avoid rounding at the threshold."""
    ratio = Fraction(str(min_share))
    wide_type = "decimal(38,0)"
    return (
        part.cast(wide_type) * ratio.denominator
        >= whole.cast(wide_type) * ratio.numerator
    )


def band(
    value: Column, thresholds: Sequence[Column], labels: Sequence[str] = BANDS
) -> Column:
    """Return the label of the first threshold the value does not exceed, or else the last label.

    Upper bounds are inclusive, which matters because thresholds are values taken from the data.
    """
    band_expr = when(value > thresholds[-1], labels[-1])
    for threshold, label in zip(thresholds, labels[:-1], strict=True):
        band_expr = band_expr.when(value <= threshold, label)
    return band_expr


def clamp(value: Column, lower: float = 0.0) -> Column:
    """Clamp the value to a minimum of ``lower``, preserving nulls."""
    return when(value < lower, lit(lower)).otherwise(value)


def clamp_round(value: Column, lower: float = 0.0, digits: int = 0) -> Column:
    """Apply ``clamp``, then round half to even."""
    return bround(clamp(value, lower), digits)


def profile_label(sex: Column | str, modality: Column | str) -> Column:
    """Build a victim profile's chart label from the sex initial, a dash and the modality."""
    return concat(substring(sex, 1, 1), lit(" — "), modality)
