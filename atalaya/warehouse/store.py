"""The persisted warehouse: built once, reused afterwards, and rebuilt only on request."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from atalaya.operators.joins import USES
from atalaya.runtime import map_concurrently, releasing_intermediates
from atalaya.sinks.table_set import Transaction, Snapshot, TableSet
from atalaya.warehouse.star import (
    DIMENSIONS,
    FACT_TABLE,
    StarSchema,
    build_dimensions,
    build_facts,
)


def read_dimensions(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the four dimensions from a warehouse snapshot, keyed by table name."""
    return {dim.table: snapshot.read(dim.table) for dim in DIMENSIONS}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """The five star schema tables, stored in a directory.

    Surrogate keys are reassigned on every build, so all tables are committed atomically after the
    fact table is written. Until then readers see the previous warehouse, if any. If ``database``
    is set, the tables are also registered in the session catalog for SQL access.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.database = database
        self._tables = TableSet(spark, folder)

    def is_built(self) -> bool:
        """Return whether a committed fact table exists."""
        return FACT_TABLE in self._tables.latest()

    def star(self) -> StarSchema:
        """Read the star schema from the latest snapshot."""
        snapshot = self._tables.latest()
        return StarSchema(snapshot.read(FACT_TABLE), read_dimensions(snapshot))

    def ensure(
        self,
        load_incidents: Callable[[], DataFrame],
        force: bool = False,
        lossless: bool = True,
        verify: bool = False,
    ) -> str:
        """Build the warehouse if missing or forced. Return ``built``, ``skipped`` or ``rebuilt``.

        ``load_incidents`` returns the cleaned incidents and is not called if the build is skipped.
        With ``verify``, a lossless build is validated before it is committed.
        """
        already_built = self.is_built()
        if force or not already_built:
            with releasing_intermediates(self.spark):
                self._build(load_incidents(), lossless, verify)
        if self.database:
            # Register even after a skipped build, as the views may now point to another warehouse.
            self._register()
        if not already_built:
            return "built"
        return "rebuilt" if force else "skipped"

    def _build(self, clean_df: DataFrame, lossless: bool, verify: bool) -> None:
        dimensions = build_dimensions(clean_df)
        txn = self.write_dimensions(dimensions)
        txn.replace(FACT_TABLE, build_facts(clean_df, dimensions, lossless))
        if verify:
            star = StarSchema(txn.read(FACT_TABLE), read_dimensions(txn))
            star.check_ids()
            star.check_totals(clean_df)
        self._tables.commit(txn)

    def write_dimensions(self, dimensions: Mapping[str, DataFrame]) -> Transaction:
        """Start a build by writing the new dimensions, and return the uncommitted transaction."""
        txn = self._tables.draft()
        map_concurrently(
            self.spark,
            lambda name: txn.replace(name, dimensions[name].drop(USES)),
            dimensions,
        )
        return txn

    def _name_of(self, table: str) -> str:
        return f"{_quote_identifier(self.database)}.{table}"

    def _register(self) -> None:
        """Register the stored tables as views, which can be replaced without touching any data."""
        snapshot = self._tables.latest()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
        )

        def create_view(table: str) -> None:
            query = (
                f"SELECT * FROM parquet.{_quote_identifier(snapshot.paths(table)[0])}"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._name_of(table)} AS {query}")

        map_concurrently(self.spark, create_view, snapshot.tables)
