"""Read a folder's text files recursively. Names that start with ``_`` or ``.`` are ignored."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from atalaya.filesystem import FileListing, get_compression_suffixes

# Spark assumes a 4 MB open cost per file, so it would pack only a few small files into each task.
SMALL_FILE_BYTES = 64 * 1024
SMALL_FILES_PER_TASK = 1000


def _normalize_file_uri(path: Column | str = "_metadata.file_path") -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, as Spark uses both for URIs without a host."""
    return regexp_replace(path, "^([^:/]+:)///", "$1/").alias("file")


@dataclass(frozen=True)
class TextFolder:
    """Reads a folder of text files, tagging each row with its source ``file``."""

    spark: SparkSession
    path: str

    @cached_property
    def _binary_files(self) -> DataFrame:
        """The ``binaryFile`` DataFrame, reused because each new reader lists the folder again."""
        return self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)

    @cached_property
    def _listing(self) -> FileListing:
        return FileListing(self._binary_files)

    def _whole_files(self) -> DataFrame:
        """Read each file as one ``value``. Only the text reader decompresses, but it is slower per file."""
        suffixes = lit(get_compression_suffixes(self.spark))
        is_compressed = exists(suffixes, lambda suffix: lower("path").endswith(suffix))
        if self._listing.paths().filter(is_compressed).count():
            return self.spark.read.text(
                self.path, wholetext=True, recursiveFileLookup=True
            )
        return self._binary_files.withColumn("value", col("content").cast("string"))

    def texts(self, max_bytes: int = 2**63 - 1) -> DataFrame:
        """Read the full ``text`` of each non-empty file no larger than ``max_bytes``."""
        file_size = col("_metadata.file_size")
        selected_files = self._whole_files().filter(file_size <= max_bytes)
        small_files, large_files = (
            selected_files.filter(size_filter).select(
                _normalize_file_uri(), col("value").alias("text")
            )
            for size_filter in (
                file_size <= SMALL_FILE_BYTES,
                file_size > SMALL_FILE_BYTES,
            )
        )
        num_tasks = ceil(len(self._listing) / SMALL_FILES_PER_TASK)
        return large_files.union(
            small_files.coalesce(
                max(num_tasks, self.spark.sparkContext.defaultParallelism)
            )
        )

    def lines(self, above_bytes: int = 0) -> DataFrame:
        """Read each ``line`` of files over ``above_bytes``, with sort key ``place``. Keeps CRs."""
        lines = self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        selected_lines = lines.filter(col("_metadata.file_size") > above_bytes)
        sort_key = struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        )
        return selected_lines.select(
            _normalize_file_uri(), sort_key.alias("place"), col("value").alias("line")
        )

    def files_without(self, df: DataFrame) -> DataFrame:
        """Return the files with no rows in ``df``. Spark lists empty files but never reads them."""
        source_files = df.select("file").distinct()
        return (
            self._listing.paths()
            .select(_normalize_file_uri("path"))
            .join(source_files, "file", "left_anti")
        )
