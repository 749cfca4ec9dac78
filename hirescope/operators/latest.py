"""Deduplication to one row per key.

Spark applies the `row_number() == 1` filter both before and after the shuffle, so even a hot key
shuffles only one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the `order` columns."""
    return _first_row_per_key(df, keys, [F.desc(name) for name in order])


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, according to the `order` columns."""
    return _first_row_per_key(df, keys, [F.asc(name) for name in order])


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
