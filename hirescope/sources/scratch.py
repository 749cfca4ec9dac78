"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the planner
accurate size statistics, so it is broadcast only when it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirescope.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when its scope or the application exits."""
    path = f"{_get_shared_root(spark)}/hirescope-{purpose}-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to shared scratch storage and read it back."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "table")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append Parquet files without a _SUCCESS marker. Do not read `path` until this returns."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy(*partition_by).mode("append").parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scoped_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirescope-"))
    return sc.getCheckpointDir()
