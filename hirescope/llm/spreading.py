"""Joins, aggregations and ranking for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.sources.scratch import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ROWS_PER_CELL = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which caps the parallelism for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed non-negative 64-bit integer."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def range_bucket(key: Column, num_buckets: int) -> Column:
    """Map a `uniform_hash` value to one of `num_buckets` equal-width, ascending ranges."""
    return F.shiftright(F.shiftright(key, 32) * num_buckets, 31).cast("int")


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize the rows with a `row` id that is unique even across duplicates.

    The ids depend on partitioning, so they are suitable for salting but not for ordering.
    """
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Inner join a lookup with one row per key, salting each key's rows across all tasks.

    Lookup rows are replicated only for the salts that occur with their key. `rows` is read twice.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"]).drop("_salt")


def with_group_sums(
    rows: DataFrame, key: str, *, spread_by: str, **values: Column
) -> DataFrame:
    """Add the per-key sums of `values` to each row. `rows` is read twice."""
    salted = _with_salt(rows, spread_by)
    partial_sums = salted.groupBy(key, "_salt").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    totals = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy(key)) for name in values}
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    groups: Sequence[str] = (),
    cell: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group. `rows` is read twice.

    Rows are ordered by `cell`, then by `order`. Cells are summed in parallel, and only their
    totals are shuffled to a single partition per group.
    """
    rows = rows.withColumn("_cell", cell)
    group_window = (
        Window.partitionBy(*groups).orderBy("_cell").rowsBetween(*_PRECEDING_ROWS)
    )
    cell_window = (
        Window.partitionBy(*groups, "_cell")
        .orderBy(*order)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    offsets = (
        rows.groupBy(*groups, "_cell")
        .agg(F.sum(value).alias("_offset"))
        .withColumn("_offset", F.zeroifnull(F.sum("_offset").over(group_window)))
    )
    return (
        rows.join(offsets, [*groups, "_cell"])
        .withColumn(
            output_col, F.col("_offset") + F.zeroifnull(F.sum(value).over(cell_window))
        )
        .drop("_cell", "_offset")
    )


def with_random_rank(
    materialized_df: DataFrame,
    output_col: str,
    *,
    group: str,
    drawn_from: Sequence[str],
    seed: int,
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by a seeded hash of `drawn_from`.

    The ranks are independent of partitioning.
    """
    num_cells = max(
        get_shuffle_partitions(materialized_df.sparkSession),
        materialized_df.count() // _ROWS_PER_CELL,
    )
    return with_prefix_sum(
        materialized_df.withColumn("_draw", uniform_hash(F.lit(seed), *drawn_from)),
        output_col,
        F.lit(1),
        groups=[group],
        cell=range_bucket(F.col("_draw"), num_cells),
        order=["_draw", *drawn_from],
    ).drop("_draw")


def replicate_rows(
    rows: DataFrame, count_col: str, *, run_length: int | None = None
) -> DataFrame:
    """Replicate each row by its `count_col` value, adding a zero-based `copy` index.

    If `run_length` is set, runs of that many copies are first distributed across all tasks. This
    costs a shuffle but prevents one task from writing every copy of a heavily replicated row.
    """
    rows = rows.filter(F.col(count_col) > 0)
    last_index = F.col(count_col).cast("bigint") - 1
    if run_length is None:
        return rows.withColumn("copy", F.explode(F.sequence(F.lit(0), last_index)))
    runs = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(run_length)))
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + run_length - 1, last_index)
    )
    return (
        runs.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn("copy", F.explode(copy_indices))
        .drop("_first")
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    num_salts = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
