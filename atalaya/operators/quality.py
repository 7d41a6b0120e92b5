"""Data quality checks for missing, unparseable and inconsistent input values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from atalaya.operators.cleaning import read_count, read_date
from atalaya.operators.explore import PLACE_CODES, aggregate_incidents
from atalaya.runtime import checkpoint

_PLACE_NAMES = ("departamento", "municipio")


class UnparseableValuesError(ValueError):
    """Raised when a strict load finds unparseable dates or counts, all listed in ``offenders``."""

    def __init__(self, message: str, invalid_values: DataFrame):
        super().__init__(message)
        self.offenders = invalid_values


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute the record count, null count and null rate of each column in a single scan."""
    non_null_counts = [
        struct(lit(name).alias("column_name"), count(f"`{name}`").alias("filled"))
        for name in df.columns
    ]
    null_count = col("records") - col("filled")
    return (
        df.agg(count("*").alias("records"), array(*non_null_counts).alias("counts"))
        .select("records", inline("counts"))
        .select(
            "column_name",
            "records",
            null_count.alias("null_count"),
            try_divide(null_count, "records").alias("null_rate"),
        )
    )


def find_unparseable_values(raw_df: DataFrame) -> DataFrame:
    """Return each non-null date or count value that fails to parse, with its record count."""
    parsed_cols = {
        "fecha_hecho": read_date(raw_df, "fecha_hecho"),
        "cantidad": read_count(raw_df, "cantidad"),
    }
    unparseable_cols = [
        when(parsed.isNull(), col(name).cast("string")).alias(name)
        for name, parsed in parsed_cols.items()
    ]
    return (
        raw_df.select(*unparseable_cols)
        .unpivot([], list(parsed_cols), "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("records"))
    )


def require_parseable(raw_df: DataFrame) -> None:
    """Raise if any date or count fails to parse, reporting the most frequent invalid value."""
    invalid_values = checkpoint(find_unparseable_values(raw_df))
    most_frequent = invalid_values.orderBy(
        desc("records"), "column_name", "raw_value"
    ).first()
    if most_frequent:
        message = f"Cannot read {most_frequent.column_name} {most_frequent.raw_value!r}"
        raise UnparseableValuesError(
            f"{message} in {most_frequent.records} record(s)", invalid_values
        )


def find_name_conflicts(incidents: DataFrame) -> DataFrame:
    """List conflicting name variants per municipality code, with report counts and date ranges."""
    with_codes = incidents.dropna(subset=list(PLACE_CODES))
    variants = checkpoint(
        aggregate_incidents(with_codes, *PLACE_CODES, *_PLACE_NAMES).drop("total")
    )
    variant_counts = variants.groupBy(*PLACE_CODES).agg(
        count("*").cast("int").alias("spellings")
    )
    return variants.join(
        variant_counts.filter(col("spellings") > 1), list(PLACE_CODES)
    ).select(
        *PLACE_CODES, *_PLACE_NAMES, "spellings", "reports", "first_date", "last_date"
    )


def merge_name_variants(incidents: DataFrame) -> DataFrame:
    """Sum cases per municipality code, preferring the complete name variant with the most reports.

    ``elsewhere`` counts the cases under other variants, which a ranking by name lists separately.
    """
    variant_cols = ("cod_depto", *_PLACE_NAMES)
    is_incomplete = isnull("cod_depto") | isnull("departamento") | isnull("municipio")
    canonical = F.min(struct(is_incomplete, -col("reports"), *variant_cols, "total"))
    return (
        aggregate_incidents(
            incidents.dropna(subset="cod_muni"), "cod_muni", *variant_cols
        )
        .groupBy("cod_muni")
        .agg(
            *(canonical[name].alias(name) for name in variant_cols),
            F.sum("total").alias("total"),
            (F.sum("total") - canonical["total"]).alias("elsewhere"),
        )
        .select(*PLACE_CODES, *_PLACE_NAMES, "total", "elsewhere")
    )
