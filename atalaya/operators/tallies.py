"""Incident aggregates computed in a single scan and shared across jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from atalaya.functions.measures import date_span, reports, total
from atalaya.operators.cleaning import add_calendar_columns
from atalaya.operators.grouping import group_by_each


class Tallies:
    """Precomputed report counts, case totals and date ranges for several grouping sets.

    Operators that accept this in place of the incidents roll the aggregates up to their own grain.
    The tables stay small as long as the keys are locations, periods and categories, not free text.
    """

    def __init__(self, incidents: DataFrame, groupings: Mapping[str, Sequence[str]]):
        df = add_calendar_columns(
            incidents, *(key for keys in groupings.values() for key in keys)
        )
        self._tables = group_by_each(df, groupings, reports(), total(), *date_span())

    def holding(self, *keys: str) -> DataFrame:
        """Return the first aggregate with all ``keys``, deriving calendar columns as needed."""
        for table in self._tables.values():
            df = (
                add_calendar_columns(table, *keys)
                if "fecha_hecho" in table.columns
                else table
            )
            if set(keys) <= set(df.columns):
                return df
        raise ValueError(f"The reports were not tallied by {', '.join(keys)}")
