"""Shared scratch space for multi-pass operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import session_settings
from hirescope.sources.scratch import create_scratch_dir, scratch_scope, write_parquet

_SETTINGS = {
    # Every pass materializes its output, so its shuffle files can be cleaned up afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can be several megabytes, so limit batches and pages by bytes rather than row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    "parquet.page.size.row.check.min": "2",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves a result so it remains available after the context exits.

    All other tables materialized inside the context are deleted on exit. Everything is stored in
    the shared checkpoint directory, so losing an executor only affects the current pass.
    """
    results_dir = create_scratch_dir(spark, "result")
    result_ids = count()

    def save_result(df: DataFrame) -> DataFrame:
        path = f"{results_dir}/{next(result_ids)}"
        write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)

    with session_settings(spark, _SETTINGS), scratch_scope(spark):
        yield save_result
