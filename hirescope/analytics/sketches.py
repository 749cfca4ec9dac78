"""Approximate metrics computed from mergeable, bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import HUNDREDTH, MONEY_TYPE
from hirescope.functions.text import folded

APPROXIMATE_PERCENTILES = {
    "salary_p25": 0.25,
    "salary_median": 0.5,
    "salary_p75": 0.75,
    "salary_p90": 0.9,
}

# A KLL sketch of this size has a rank error below 0.3% at 99% confidence.
_KLL_SIZE = 1000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch of this size has a count error below 0.04% of the total row count.
_MAX_TRACKED_TITLES = 10_000
_PARTIAL_MERGE_GROUPS = 1000


def estimate_salary_percentiles(spans: DataFrame, date_to: date) -> DataFrame:
    """Estimate daily salary percentiles for active vacancies, by region and overall.

    KLL sketches do not support deletion, so each span is split into a few dyadic intervals of
    1, 2, 4, ... days and added to their sketches. The sketches covering each day are then merged.
    """
    cents = (F.col("salary_mid") * 100).cast("bigint").alias("cents")
    # Offsets count back from `date_to`, where most spans end, so they align on dyadic boundaries.
    min_offset, max_offset = (
        F.date_diff(F.lit(date_to), date_col) for date_col in ("last_day", "first_day")
    )
    interval_sketches = (
        spans.filter(F.col("is_active") & F.col("salary_mid").isNotNull())
        .select(
            "region_norm",
            cents,
            F.inline(_split_into_dyadic_intervals(min_offset, max_offset + 1)),
        )
        .groupBy("region_norm", "start", "length")
        .agg(F.kll_sketch_agg_bigint("cents", _KLL_SIZE).alias("sketch"))
    )
    end_date = F.date_sub(F.lit(date_to), "start")
    days = F.explode(F.sequence(F.date_sub(end_date, F.col("length") - 1), end_date))
    is_total = F.grouping("region_norm") == 1
    daily_sketches = (
        interval_sketches.withColumn("dt", days)
        .groupingSets([["dt", "region_norm"], ["dt"]], "dt", "region_norm")
        .agg(
            F.when(is_total, "total").otherwise("region").alias("group_level"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )

    def get_salary_quantile(rank: float) -> Column:
        quantile = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (quantile * F.lit(HUNDREDTH)).cast(MONEY_TYPE)

    return daily_sketches.select(
        "dt",
        "group_level",
        F.coalesce("region_norm", F.lit("ALL")).alias("region_norm"),
        F.kll_sketch_get_n_bigint("sketch").alias("salary_count"),
        *(
            get_salary_quantile(rank).alias(name)
            for name, rank in APPROXIMATE_PERCENTILES.items()
        ),
    )


def estimate_rolling_activity(
    versions: DataFrame, date_to: date, window_days: int = 7
) -> DataFrame:
    """Count versions and estimate distinct employers and vacancies per region and trailing window."""
    distinct_cols = {
        "employer_estimate": "employer_key",
        "vacancy_estimate": "vacancy_id",
    }
    last_window_end = F.least(F.date_add("event_dt", window_days - 1), F.lit(date_to))
    return (
        versions.filter(F.col("event_dt") <= date_to)
        .groupBy("region_norm", "event_dt")
        .agg(
            F.count("*").alias("version_count"),
            *(
                F.hll_sketch_agg(column, _HLL_BITS).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
        .withColumn("dt", F.explode(F.sequence("event_dt", last_window_end)))
        .groupBy("dt", "region_norm")
        .agg(
            F.sum("version_count").alias("version_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )


def estimate_frequent_titles(
    versions: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return titles estimated to account for at least `min_share` of versions with a title.

    Runs in a single pass, shuffling a fixed-size sketch per partition instead of the titles.
    Sketches are merged in two stages so that no single task receives every partition's sketch.
    """
    sketch_size = F.lit(_MAX_TRACKED_TITLES)
    sketch = F.col("sketch")
    total_count = F.col("total_count")
    top_titles = F.call_function("approx_top_k_estimate", sketch, sketch_size)
    return (
        versions.select(folded(F.col("title")).alias("title"))
        .filter(F.col("title") != "")
        .withColumn("merger", F.spark_partition_id() % _PARTIAL_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("title"), sketch_size
            ).alias("sketch"),
            F.count("*").alias("total_count"),
        )
        # Group by a constant so that input with no titles yields no rows instead of an empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", sketch, sketch_size).alias(
                "sketch"
            ),
            F.sum(total_count).alias("total_count"),
        )
        .select(F.inline(top_titles).alias("title", "estimated_count"), total_count)
        .filter(F.col("estimated_count") >= min_share * F.col("total_count"))
    )


def _split_into_dyadic_intervals(start: Column, end: Column) -> Column:
    """Split [start, end) into disjoint (`start`, `length`) intervals aligned to powers of two."""

    def get_intervals_at_level(level: Column) -> Column:
        length = F.pow(2, level).cast("int")
        start_index = F.ceil(start / length)
        end_index = F.floor(end / length)
        # Keep only boundary intervals whose sibling is out of range; higher levels cover the rest.
        unpaired_indices = F.array(
            F.when(start_index % 2 == 1, start_index),
            F.when(end_index % 2 == 1, end_index - 1),
        )
        return F.transform(
            F.filter(
                unpaired_indices,
                lambda index: index.isNotNull() & (start_index < end_index),
            ),
            lambda index: F.struct(
                (index * length).cast("int").alias("start"), length.alias("length")
            ),
        )

    levels = F.sequence(F.lit(0), F.ceil(F.log2(end - start)).cast("int"))
    return F.flatten(F.transform(levels, get_intervals_at_level))
