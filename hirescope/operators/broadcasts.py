"""Explicit broadcast helpers. Each checks the input size and has a fallback for large inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.sources.files import is_input_smaller_than

BROADCAST_IDS_SETTING = "spark.hirescope.maxBroadcastIds"
DEFAULT_BROADCAST_IDS = 10_000_000
MAX_LOOKUP_BYTES = 1 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are smaller than `MAX_LOOKUP_BYTES`.

    Otherwise Spark plans the join itself, shuffling the data and splitting skewed partitions.
    """
    return F.broadcast(df) if is_input_smaller_than(df, MAX_LOOKUP_BYTES) else df


def try_prefilter_by_keys(
    df: DataFrame, key: Column, filter_df: DataFrame, *, bounded_by: DataFrame
) -> DataFrame | None:
    """Semi-join `df` to the 64-bit keys of `filter_df`, or return None if there may be too many.

    Broadcasting the keys drops wide rows in the scan stage. `bounded_by` must be cheap to count
    and have at least as many rows as `filter_df`. On None, the caller should continue unfiltered,
    which costs more parsing but avoids shuffling wide rows.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_IDS_SETTING, str(DEFAULT_BROADCAST_IDS))
    )
    if bounded_by.count() > limit:
        return None
    keys_df = F.broadcast(filter_df.select(key.alias("_wanted")))
    return df.join(keys_df, key == F.col("_wanted"), "left_semi")
