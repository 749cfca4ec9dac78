"""Skew-aware window aggregates over each key's ordered rows.

A window sorts all rows of a key in one task, which is the cheapest approach for regular keys.
Hot keys are instead range-partitioned into consecutive blocks. Each block is scanned
independently and aggregated into one summary row; a window over those few summaries gives each
block the contribution of the preceding and following blocks. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.sources.files import is_plain_scan, is_input_smaller_than
from hirescope.sources.scratch import materialize

ROWS_PER_KEY_SETTING = "spark.hirescope.maxRowsPerKey"
DEFAULT_ROWS_PER_KEY = 100_000

# Row size estimate, used to skip hot key detection for files small enough for a single task.
# Inputs without key columns are always counted, since all their rows would go to one task.
_STORED_BYTES_PER_ROW = 80


@dataclass(frozen=True)
class ScanAggregate:
    """A window aggregate over ordered rows that can be computed block by block."""

    value: Column
    # Window function, applied within each block and again across the block summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregate that summarises a block, given the value and the sort key.
    fold: Callable[[Column, Column], Column]
    # Combines the result within the row's block with the contribution from the other blocks.
    merge: Callable[[Column, Column], Column]


def lag_value(value: Column) -> ScanAggregate:
    """Return the previous row's value, or null for a key's first row."""
    return _offset_aggregate(value, F.lag, F.max_by)


def lead_value(value: Column) -> ScanAggregate:
    """Return the next row's value, or null for a key's last row."""
    return _offset_aggregate(value, F.lead, F.min_by)


def prefix_max(value: Column) -> ScanAggregate:
    """Return the maximum of the preceding values, or null if there are none."""
    return _prefix_aggregate(value, F.max, F.greatest)


def prefix_min(value: Column) -> ScanAggregate:
    """Return the minimum of the preceding values, or null if there are none."""
    return _prefix_aggregate(value, F.min, F.least)


def prefix_sum(value: Column) -> ScanAggregate:
    """Return the sum of the preceding values, or 0 for a key's first row."""
    return _prefix_aggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def prefix_count() -> ScanAggregate:
    """Return the number of preceding rows with the same key."""
    return prefix_sum(F.lit(1))


def total(value: Column) -> ScanAggregate:
    """Return the sum over all rows with the same key."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanAggregate(
        value,
        over=lambda column, window: F.sum(column).over(window.rowsBetween(*full_frame)),
        fold=lambda column, _: F.sum(column),
        merge=lambda block_total, key_total: F.coalesce(key_total, block_total),
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys in `columns` with too many rows for one task, if there are any."""

    columns: Sequence[str]
    hashes: DataFrame | None

    @property
    def match(self) -> Column:
        """The join condition for matching rows against `hashes`."""
        return _key_hash(self.columns) == F.col("_hash")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Eagerly count rows per key and return the keys above `spark.hirescope.maxRowsPerKey`."""
    limit = int(
        rows.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )
    if keys and is_input_smaller_than(rows, limit * _STORED_BYTES_PER_ROW):
        return HotKeys(keys, None)
    key_counts = rows.groupBy(_key_hash(keys).alias("_hash")).count()
    hot = key_counts.filter(F.col("count") > limit).select("_hash")
    return HotKeys(
        keys, None if hot.isEmpty() else broadcast_if_small(materialize(hot))
    )


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None = None,
    /,
    **outputs: ScanAggregate,
) -> DataFrame:
    """Add one column per output, computed over each key's rows in ascending order.

    Detecting hot keys runs a count over `rows`. If `rows` is expensive to compute, pass `hot` from
    a cheaper DataFrame; it may use fewer key columns and may overestimate row counts.
    """
    hot = hot or find_hot_keys(rows, keys)
    if hot.hashes is None:
        return _scan_whole_keys(rows, keys, order, outputs)
    rows = rows if is_plain_scan(rows) else materialize(rows)
    regular = _scan_whole_keys(
        rows.join(hot.hashes, hot.match, "left_anti"), keys, order, outputs
    )
    skewed = _scan_in_blocks(
        rows.join(hot.hashes, hot.match, "left_semi"), keys, order, outputs
    )
    return regular.unionByName(skewed)


def _scan_whole_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: dict[str, ScanAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: agg.merge(agg.over(agg.value, window), F.lit(None))
            for name, agg in outputs.items()
        }
    )


def _scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: dict[str, ScanAggregate],
) -> DataFrame:
    # Range boundaries are randomly sampled, so materialize the blocks before using them twice.
    blocks = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    # Use a struct as a null-safe join key: structs compare equal even when their fields are null.
    block_id = F.struct(*keys, "_block")
    summaries = blocks.groupBy(*keys, "_block").agg(
        *(
            agg.fold(agg.value, F.struct(*order)).alias(name)
            for name, agg in outputs.items()
        )
    )
    by_key = Window.partitionBy(*keys).orderBy("_block")
    carry = F.struct(
        *(agg.over(F.col(name), by_key).alias(name) for name, agg in outputs.items())
    )
    carry_df = materialize(
        summaries.select(block_id.alias("_id"), carry.alias("_others"))
    )
    by_block = Window.partitionBy("_id").orderBy(*order)
    results = {
        name: agg.merge(agg.over(agg.value, by_block), F.col("_others")[name])
        for name, agg in outputs.items()
    }
    return (
        blocks.withColumn("_id", block_id)
        .join(broadcast_if_small(carry_df), "_id", "left")
        .withColumns(results)
        .drop("_id", "_block", "_others")
    )


def _offset_aggregate(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> ScanAggregate:
    # Wrap in a struct to distinguish an adjacent null value from no adjacent row in this block.
    return ScanAggregate(
        F.struct(value.alias("value")),
        over=lambda column, window: offset_fn(column).over(window),
        fold=boundary_fn,
        merge=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _prefix_aggregate(
    value: Column, agg_fn: Callable, merge_fn: Callable
) -> ScanAggregate:
    preceding_frame = (Window.unboundedPreceding, -1)
    return ScanAggregate(
        value,
        over=lambda column, window: agg_fn(column).over(
            window.rowsBetween(*preceding_frame)
        ),
        fold=lambda column, _: agg_fn(column),
        merge=merge_fn,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    # A collision only treats a regular key as hot. The literal allows an empty key list.
    return F.xxhash64(F.lit(0), *keys)
