"""Mix sources to target weights using Poisson replication.

A source's repetition rate is its target size in the mix divided by its actual size. Each of its
documents is replicated a Poisson-distributed number of times with that mean, so the weights are met
in expectation. Hashes replace all random numbers, making the mix deterministic: it depends on the
seed and the rows, not on partitioning or task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.documents import (
    alias_passthrough_columns,
    document_key,
    restore_passthrough_columns,
)
from hirescope.llm.spreading import (
    range_bucket,
    uniform_hash,
    get_shuffle_partitions,
    replicate_rows,
)
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.sources.scratch import materialize

# Above this rate, replication of each input partition is distributed across multiple tasks.
_COPIES_PER_TASK = 16


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute `n_docs`, `size`, the target `weight` and the repetition `rate` for each `source`.

    A document's size is its UTF-8 byte length plus one for a separator, and the mix is `epochs`
    times the corpus size. By default, weights are proportional to size ** (1 / `temperature`),
    which upsamples small sources. Weights are normalized to sum to 1 over the sources present;
    sources missing from `weights` get weight 0. Null is treated as a regular source.
    """
    if temperature <= 0 or not 0 < epochs < math.inf:
        raise ValueError("temperature and epochs must be positive")
    if weights is None:
        raw_weight = F.pow("size", 1 / temperature)
    elif all(0 <= weight < math.inf for weight in weights.values()):
        cases = (
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        raw_weight = F.coalesce(*cases, F.lit(0.0))
    else:
        raise ValueError("weights must be finite and not negative")
    size = F.zeroifnull(F.octet_length("text")).cast("bigint") + 1
    sources = materialize(
        docs.groupBy(_source_column())
        .agg(F.count("*").alias("n_docs"), F.sum(size).alias("size"))
        .withColumn("wish", raw_weight)
    )
    # Sum as decimals so the result does not depend on aggregation order.
    total_weight, total_size = sources.agg(
        F.sum(F.col("wish").cast("decimal(38,18)")), F.sum("size")
    ).first()
    weight = F.col("wish") / float(total_weight or 1)
    rate = weight * float(epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "n_docs", "size", weight.alias("weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Replicate documents at the `rate` of their `source` and shuffle all copies globally.

    Rows keep their columns and are sorted by `shuffle_key`, within and across partitions.
    `annotate` adds that key, `copy` (zero-based) and `n_copies`, overwriting existing columns.
    Documents with a sampled count of 0, or whose source has no rate, are dropped. Null or empty
    texts and null ids are sampled like any other row. Duplicate rows get the same count. Empty
    input returns no rows.
    """
    spark = docs.sparkSession
    # Wrap the join key in a struct to make it null-safe: null struct fields compare equal.
    join_key = F.struct(_source_column()).alias("key")
    uniform = (F.shiftright(uniform_hash(F.lit(seed), "identity"), 11) + 0.5) / 2.0**52
    sampled = (
        docs.select(join_key, document_key(), *alias_passthrough_columns(docs))
        .join(broadcast_if_small(rates.select(join_key, "rate")), "key")
        .withColumn("n_copies", poisson_quantile(uniform, F.col("rate")))
    )
    has_high_rate = not rates.filter(F.col("rate") > _COPIES_PER_TASK).isEmpty()
    copies = replicate_rows(
        sampled, "n_copies", run_length=_COPIES_PER_TASK if has_high_rate else None
    )

    annotations = {
        name: F.col(name) for name in ("copy", "n_copies", "shuffle_key") if annotate
    }
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(spark)
    return (
        copies.withColumn("shuffle_key", uniform_hash(F.lit(seed), "identity", "copy"))
        .repartitionById(
            num_partitions, range_bucket(F.col("shuffle_key"), num_partitions)
        )
        .sortWithinPartitions("shuffle_key")
        .select(restore_passthrough_columns(docs, **annotations))
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`.

    Probabilities are computed in log space because exp(-mean) underflows for large means.
    The search range is truncated where the remaining tail probability is below double precision.
    """

    def make_state(log_probability: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_probability.alias("log"), cdf.alias("sum"), count.alias("count")
        )

    def update_state(acc: Column, count: Column) -> Column:
        log_probability = acc["log"] + F.log(mean / count)
        next_count = F.when(acc["sum"] < probability, count).otherwise(acc["count"])
        return make_state(
            log_probability, acc["sum"] + F.exp(log_probability), next_count
        )

    mean = mean.cast("double")
    zero = F.lit(0).cast("bigint")
    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    quantile = F.aggregate(counts, make_state(-mean, F.exp(-mean), zero), update_state)[
        "count"
    ]
    return F.when(mean > 0, quantile).otherwise(zero)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")
