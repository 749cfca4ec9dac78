"""Salted joins for skewed keys when the lookup table is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.ordered import find_hot_keys


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    counted_in: DataFrame | None = None,
    spread_by: Column | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across all tasks.

    Only the lookup rows for hot keys are replicated. Detecting those keys runs a count over `df`,
    so it should be materialized; otherwise pass a stored table with the same keys as `counted_in`.

    The salt is a hash of `spread_by`, or of all columns by default. If there may be duplicate
    rows, pass `spark_partition_id` as `spread_by` to preserve their existing spread.
    """
    hot = find_hot_keys(df if counted_in is None else counted_in, [join_key])
    if hot.hashes is None:
        return df.join(lookup_df, join_key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = (
        F.when(F.col("_hash").isNull(), 1).otherwise(num_partitions).cast("bigint")
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot.hashes, hot.match, "left")
            .withColumn("_salt", salt)
            .drop("_hash")
        )

    salt_hash = F.xxhash64(*df.columns) if spread_by is None else F.xxhash64(spread_by)
    salted_df = add_salt(df, F.pmod(salt_hash, num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
