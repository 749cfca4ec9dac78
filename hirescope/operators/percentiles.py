"""Exact percentiles computed from value frequencies.

Equal values are counted before the shuffle and distinct values are ranked with an ordered scan,
so no task holds a group's values in memory and large groups are distributed across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import HUNDREDTH
from hirescope.operators.ordered import HotKeys, ordered_scan, prefix_sum, total


def count_by_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of `columns` with its row count as `copies`."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    pcts: Mapping[str, int],
    *,
    also: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the named percentiles of `value_col` per key, using `weight_col` as the frequency.

    Percentile p is at position p / 100 * (n - 1) of the n sorted values, linearly interpolated
    between adjacent values; it is exact for decimals and integers. Nulls are ignored, and n is
    returned as `value_count`. `also` adds extra aggregates over all of the key's rows.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col)).otherwise(0)
    ranked = ordered_scan(
        df, keys, [value_col], hot, _below=prefix_sum(weight), _n=total(weight)
    )
    return ranked.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"),
        *(
            _interpolate_percentile(value_col, weight, p).alias(name)
            for name, p in pcts.items()
        ),
        *also,
    )


def _interpolate_percentile(value_col: str, weight: Column, pct: int) -> Column:
    # Scale positions by 100 to keep them integers.
    position = (F.col("_n") - 1) * pct
    start_position = F.when(weight > 0, F.col("_below") * 100)
    lower = F.max(F.when(start_position <= position, F.col(value_col)))
    upper = F.max(F.when(start_position < position + 100, F.col(value_col)))
    fraction = F.max(position % 100).cast("decimal(2,0)") * F.lit(HUNDREDTH)
    return lower + (upper - lower) * fraction
