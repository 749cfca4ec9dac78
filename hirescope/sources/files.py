"""Small-file I/O and directory listing utilities for Hadoop-compatible file systems."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_MEASURE = 64


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def input_files(df: DataFrame) -> Sequence[str]:
    """Return the input file paths. Unlike `inputFiles`, this fetches them from the JVM lazily."""
    return df._jdf.inputFiles()


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the optimized plan is a plain file scan, which is cheap to recompute."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def get_size_in_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of the paths in bytes, including subdirectories."""
    resolved_paths = (resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def is_input_smaller_than(df: DataFrame, size_in_bytes: int) -> bool:
    """Return whether the input files total less than `size_in_bytes`.

    The result is False if there are no input files or more than `_MAX_FILES_TO_MEASURE`.
    """
    paths = input_files(df)
    if not 0 < len(paths) <= _MAX_FILES_TO_MEASURE:
        return False
    return get_size_in_bytes(df.sparkSession, map(unquote, paths)) < size_in_bytes


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    return fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that is independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
