"""Upsert helpers that compare source rows with a target table that is usually much larger."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.sources.files import is_input_smaller_than
from hirescope.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
UNTOUCHED = "untouched"

# Below this size, a full table scan is faster than computing the source key bounds.
MIN_PRUNED_BYTES = 4 << 20


def build_key_filter(
    source_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a target table to the keys present in `source_df`.

    The distinct source keys are materialized first so Spark knows their size. Below the broadcast
    threshold, the target is filtered during the scan and never shuffled; above it, Spark uses a
    regular shuffle join. In both cases the min and max source keys are pushed down to the scan,
    which skips row groups and pages outside that range.
    """
    keys_df = materialize(source_df.select(*keys).distinct())
    get_range_predicate = cache(partial(_key_range_predicate, keys_df))

    def filter_by_keys(target_df: DataFrame) -> DataFrame:
        if not is_input_smaller_than(target_df, MIN_PRUNED_BYTES):
            target_df = target_df.filter(get_range_predicate())
        return target_df.join(keys_df, list(keys), "left_semi")

    return filter_by_keys


def with_merge_action(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the upsert `merge_action` to each source row. The source must have one row per key.

    The action is 'inserted' for a new key, 'updated' when the `order` columns are strictly greater
    than the target row's, and 'kept' otherwise. For existing keys, the `keep` columns always
    retain their target values.
    """
    existing_df = target_df.select(
        *keys,
        F.struct(*order).alias("_order"),
        *(F.col(name).alias(f"_{name}") for name in keep),
    )
    is_new = F.col("_order").isNull()
    action = F.when(is_new, INSERTED).when(F.struct(*order) > F.col("_order"), UPDATED)
    retained = {
        name: F.when(is_new, F.col(name)).otherwise(F.col(f"_{name}")) for name in keep
    }
    return (
        source_df.join(existing_df, list(keys), "left")
        .withColumns({"merge_action": action.otherwise(KEPT), **retained})
        .select(*source_df.columns, "merge_action")
    )


def _key_range_predicate(keys_df: DataFrame) -> Column:
    """Build a min/max key predicate from literals, as Spark would not push down two subqueries."""
    columns = [
        name for name, dtype in keys_df.dtypes if dtype in ("string", "int", "bigint")
    ]
    bounds = keys_df.select(
        [F.array(F.min(name), F.max(name)) for name in columns]
    ).first()
    condition = F.lit(True)
    for name, (min_value, max_value) in zip(columns, bounds or ()):
        # Invalid UTF-8 bytes are decoded as U+FFFD, which sorts differently, so skip such bounds.
        if "\ufffd" not in f"{min_value}{max_value}":
            condition &= (F.col(name) >= min_value) & (F.col(name) <= max_value)
    return condition
