"""Batch and streaming readers for Parquet input tables with declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from atalaya import filesystem, schemas


@dataclass(frozen=True)
class ParquetSource:
    """A named Parquet input table with a declared schema.

    ``aliases`` maps alternative column names to canonical ones. Columns in ``uncast`` may be stored
    as any type, including string, and are left for the cleaning step to parse.
    """

    name: str
    schema: StructType
    aliases: Mapping[str, str] = field(default_factory=dict)
    uncast: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``. It may be a file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from the input directory."""
        return self.scan(spark, self.path(data_dir))

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read this table from an explicit path."""
        file_schema = self._stored_schema(spark, path)
        return self._conform(spark.read.schema(file_schema).parquet(path), file_schema)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read this table as a file stream, including files that arrive later."""
        path = self.path(data_dir)
        is_file = filesystem.is_file(spark, path)
        has_files = is_file or any(
            filesystem.list_names_descending(spark, f"{path}/[^_.]*")
        )
        file_schema = self._stored_schema(spark, path) if has_files else self.schema
        if is_file:
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(file_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark skips files a week older than the newest; late files must still be read.
        return self._conform(
            reader.option("maxFileAge", "36500d").parquet(path), file_schema
        )

    def _stored_schema(self, spark: SparkSession, path: str) -> StructType:
        """Return the declared columns with the names and types used in the files.

        The footer is validated first because Spark would read a missing column as nulls.
        """
        footer_schema = spark.read.parquet(path).schema
        schemas.require_columns(
            footer_schema.names, self.schema.names, path, self.aliases
        )
        fields = {
            self.aliases.get(column.name, column.name): column
            for column in footer_schema
        }
        file_schema = StructType()
        for column in map(fields.get, self.schema.names):
            # Read timestamps as UTC TIMESTAMP_NTZ so dates do not depend on the session time zone.
            is_tz_aware = column.dataType == TimestampType()
            file_schema.add(
                column.name, TimestampNTZType() if is_tz_aware else column.dataType
            )
        return file_schema

    def _conform(self, df: DataFrame, file_schema: StructType) -> DataFrame:
        select_exprs = []
        for actual, declared in zip(file_schema, self.schema):
            expr = f"`{actual.name}`"
            if (
                actual.dataType != declared.dataType
                and declared.name not in self.uncast
            ):
                expr = f"CAST({expr} AS {declared.dataType.simpleString()})"
            select_exprs.append(f"{expr} AS {declared.name}")
        return df.selectExpr(*select_exprs)


INCIDENTS = ParquetSource(
    "incidents",
    schemas.INCIDENTS,
    schemas.PUBLISHED_HEADERS,
    uncast=("fecha_hecho", "cantidad"),
)
API_RECORDS = ParquetSource("api_records", schemas.API_RECORDS)
API_PAGES = ParquetSource("api_pages", schemas.API_PAGES)
CSV_FILES = ParquetSource("csv_files", schemas.CSV_FILES)
INCIDENT_FEED = ParquetSource("incident_feed", schemas.INCIDENT_FEED)
DASHBOARD_FILTERS = ParquetSource("dashboard_filters", schemas.DASHBOARD_FILTERS)
