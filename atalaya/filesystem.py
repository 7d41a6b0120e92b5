"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_PATHS_PER_TASK = 5000


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the file and directory names matching a glob pattern, in descending path order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


class FileListing:
    """The input files of a DataFrame, including empty files.

    Paths stay in the JVM because ``DataFrame.inputFiles`` would make one Py4J call per path.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._paths = df._jdf.inputFiles()

    def __len__(self) -> int:
        return len(self._paths)

    def paths(self) -> DataFrame:
        """Return a DataFrame with a ``path`` column and one row per file."""
        spark = self._spark
        jvm = self._spark._jvm
        num_files = len(self)
        # Py4J does not accept a String[] where an Object[] is expected.
        paths = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, num_files)
        jvm.java.lang.System.arraycopy(self._paths, 0, paths, 0, num_files)
        num_partitions = num_files // _PATHS_PER_TASK + 1
        paths_rdd = spark._jsc.parallelize(
            jvm.java.util.Arrays.asList(paths), num_partitions
        ).rdd()
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        return DataFrame(
            spark._jsparkSession.createDataset(paths_rdd, encoder), spark
        ).toDF("path")


def get_compression_suffixes(spark: SparkSession) -> list[str]:
    """Return the extensions Spark decompresses: two built-ins plus those of the Hadoop codecs."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    class_names = [codec.getName() for codec in factory.getCodecClasses(hadoop_conf)]
    codecs = map(factory(hadoop_conf).getCodecByClassName, class_names)
    return [
        ".gzip",
        ".zstd",
        *(codec.getDefaultExtension().lower() for codec in codecs),
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. The destination must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, path)
    _, target_path = _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {path} to {new_path}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use on directories the caller wrote in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
