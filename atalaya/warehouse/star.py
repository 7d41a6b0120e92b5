"""The star schema: four dimensions with sequential surrogate keys and one fact row per report."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from atalaya.functions.measures import reports, rolled_up, sum_or_zero, total
from atalaya.operators.cleaning import add_calendar_columns
from atalaya.operators.grouping import group_by_each
from atalaya.operators.joins import USES, join_lookups, build_lookups
from atalaya.operators.ranking import add_row_numbers
from atalaya.runtime import checkpoint, map_concurrently


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``natural`` key, numbered in natural key order."""

    table: str
    key: str
    natural: tuple[str, ...]
    attributes: tuple[str, ...]

    def numbered(
        self, members_df: DataFrame, sort_prefix: Sequence[str] = (), after: int = 0
    ) -> DataFrame:
        """Build dimension rows from distinct members, with surrogate keys from ``after + 1``.

        Extra columns are preserved. Keys are assigned in ``sort_prefix``, then natural key, order.
        """
        extra_cols = members_df.columns[len(self.natural) :]
        keyed_df = add_row_numbers(
            members_df, self.key, [*sort_prefix, *self.natural], after
        )
        return add_calendar_columns(keyed_df, *self.attributes).select(
            self.key, *self.attributes, *extra_cols
        )

    def build(self, clean_df: DataFrame) -> DataFrame:
        """Build this dimension from cleaned incidents."""
        return self.numbered(clean_df.select(*self.natural).distinct())


LOCATION_CODES = ("cod_depto", "cod_muni", "zona")
_MODALITY_COLUMNS = ("modalidad_presunta", "sexo", "spoa_caracterizacion")

# Warehouse table definitions.
TIME = Dimension(
    "dim_tiempo",
    "tiempo_id",
    natural=("fecha_hecho",),
    attributes=("fecha_hecho", "anio", "mes", "trimestre", "dia_semana"),
)
LOCATION = Dimension(
    "dim_ubicacion",
    "ubicacion_id",
    natural=(*LOCATION_CODES, "departamento", "municipio"),
    attributes=("cod_depto", "departamento", "cod_muni", "municipio", "zona"),
)
WEAPON = Dimension("dim_arma", "arma_id", ("arma_medio",), ("arma_medio",))
MODALITY = Dimension(
    "dim_modalidad", "modalidad_id", _MODALITY_COLUMNS, _MODALITY_COLUMNS
)
DIMENSIONS = (TIME, LOCATION, WEAPON, MODALITY)
FACT_TABLE = "fact_homicidios"
FACT_COLUMNS = (*(dim.key for dim in DIMENSIONS), "cantidad")


class IntegrityError(RuntimeError):
    """Raised when the fact table is inconsistent with its dimensions or its source data."""


def get_distinct_members(
    clean_df: DataFrame, *measures: Column
) -> dict[str, DataFrame]:
    """Return the distinct members of all four dimensions, keyed by table name, in a single scan."""
    groupings = {dim.table: dim.natural for dim in DIMENSIONS}
    return group_by_each(clean_df, groupings, *measures)


def build_dimensions(clean_df: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions, keyed by table name, with each member's row count in ``USES``."""
    members = get_distinct_members(clean_df, count("*").alias(USES))
    dim_dfs = map_concurrently(
        clean_df.sparkSession, lambda dim: dim.numbered(members[dim.table]), DIMENSIONS
    )
    return dict(zip(members, dim_dfs))


def _has_required_join_keys() -> Column:
    """Return a predicate that is true when the keys required to join on codes are all non-null."""
    required_cols = (*LOCATION_CODES, *WEAPON.natural, *MODALITY.natural)
    return reduce(operator.and_, map(isnotnull, required_cols))


def attach_dimension_ids(
    clean_df: DataFrame, dimensions: Mapping[str, DataFrame], lossless: bool = True
) -> DataFrame:
    """Add the four dimension surrogate keys to cleaned incidents.

    If ``lossless``, use null-safe joins on the full natural keys. Otherwise use plain equality and
    match locations on their codes: incidents with a null code, zone, weapon, circumstance or sex
    are dropped, and those whose location has several spellings fan out to one row per spelling.
    """
    lookup_specs = []
    for dim in DIMENSIONS:
        join_keys = LOCATION_CODES if dim is LOCATION and not lossless else dim.natural
        dim_df = dimensions[dim.table]
        lookup_cols = [
            name for name in dim_df.columns if name in (dim.key, *join_keys, USES)
        ]
        lookup_specs.append((dim_df.select(lookup_cols), join_keys))
    if lossless:
        return join_lookups(clean_df, build_lookups(lookup_specs), "left")
    return join_lookups(
        clean_df.filter(_has_required_join_keys()), build_lookups(lookup_specs)
    )


def build_facts(
    clean_df: DataFrame, dimensions: Mapping[str, DataFrame], lossless: bool = True
) -> DataFrame:
    """Build unaggregated facts (keys and count). See ``attach_dimension_ids`` for ``lossless``."""
    return attach_dimension_ids(clean_df, dimensions, lossless).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions, keyed by table name."""

    facts: DataFrame
    dimensions: Mapping[str, DataFrame]

    def join(self, attributes: Sequence[str]) -> DataFrame:
        """Return fact counts with the given attributes, joining only the required dimensions."""
        lookup_specs = []
        for dim in DIMENSIONS:
            if selected_cols := [name for name in dim.attributes if name in attributes]:
                dim_df = self.dimensions[dim.table].select(dim.key, *selected_cols)
                lookup_specs.append((dim_df, [dim.key]))
        output_cols = dict.fromkeys([*attributes, "cantidad"])
        return join_lookups(self.facts, build_lookups(lookup_specs)).select(
            *output_cols
        )

    def totals_by_each(
        self, groupings: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Sum cases for each named grouping set in a single scan of the fact table.

        Free-text notes make the modality dimension high-cardinality, so facts are pre-aggregated
        by its surrogate key before being joined to its text attributes.
        """

        def substitute_modality_key(keys: Sequence[str]) -> list[str]:
            mapped_keys = (
                MODALITY.key if key in MODALITY.attributes else key for key in keys
            )
            return list(dict.fromkeys(mapped_keys))

        fact_groupings = {
            name: substitute_modality_key(keys) for name, keys in groupings.items()
        }
        facts_df = self.join([key for keys in fact_groupings.values() for key in keys])
        totals = group_by_each(facts_df, fact_groupings, total())
        for name, keys in groupings.items():
            if MODALITY.key in totals[name].columns:
                joined_df = totals[name].join(
                    self.dimensions[MODALITY.table], MODALITY.key
                )
                totals[name] = joined_df.groupBy(*keys).agg(*rolled_up("total"))
        return totals

    def check_ids(self) -> None:
        """Raise ``IntegrityError`` unless every foreign key matches exactly one dimension row."""
        keys = [dim.key for dim in DIMENSIONS]
        fact_keys_df = self.facts.unpivot([], keys, "key", "id").withColumn(
            "in_facts", lit(True)
        )
        dim_key_dfs = [
            self.dimensions[dim.table].select(lit(dim.key), dim.key, lit(False))
            for dim in DIMENSIONS
        ]
        bad_row = (
            reduce(DataFrame.union, dim_key_dfs, fact_keys_df)
            .groupBy("key", "id")
            .agg(
                bool_or("in_facts").alias("used"),
                count_if(~col("in_facts")).alias("named"),
            )
            .filter("used AND named != 1")
            .first()
        )
        if bad_row:
            raise IntegrityError(
                f"{bad_row.key} {bad_row.id} names {bad_row.named} dimension rows"
            )

    def check_totals(self, clean_df: DataFrame) -> None:
        """Raise ``IntegrityError`` unless the fact row count and case total match the source."""
        actual, expected = map_concurrently(
            clean_df.sparkSession,
            lambda df: tuple(df.agg(reports(), total()).first()),
            (self.facts, clean_df),
        )
        if actual != expected:
            raise IntegrityError(
                f"Rows and cases: {actual} in the facts, {expected} in the source"
            )


def reconcile(clean_df: DataFrame) -> DataFrame:
    """Count the rows and cases that joining on codes drops or duplicates, per department and year.

    The fact table is not built.
    """
    flagged_df = add_calendar_columns(clean_df, "anio").withColumn(
        "coded", _has_required_join_keys()
    )
    totals_df = checkpoint(
        flagged_df.groupBy(*LOCATION.natural, "anio", "coded").agg(reports(), total())
    )
    locations_df = totals_df.select(*LOCATION.natural).distinct()
    spelling_counts_df = locations_df.groupBy(*LOCATION_CODES).agg(
        count("*").alias("spellings")
    )
    lost_per_row = when(~col("coded"), 1)
    extra_per_row = when(col("coded"), col("spellings") - 1)
    return (
        totals_df.join(spelling_counts_df, list(LOCATION_CODES), "left")
        .groupBy("departamento", "anio")
        .agg(
            F.sum("total").alias("flat_total"),
            sum_or_zero(lost_per_row * col("reports")).alias("lost_records"),
            sum_or_zero(lost_per_row * col("total")).alias("lost_total"),
            sum_or_zero(extra_per_row * col("reports")).alias("extra_facts"),
            sum_or_zero(extra_per_row * col("total")).alias("extra_total"),
        )
        .withColumn("fact_total", expr("flat_total - lost_total + extra_total"))
    )
