"""Daily metrics computed from date spans.

A span is a row valid from `first_day` through `last_day`, inclusive. Counting spans per day does
not require exploding them: each span adds a delta to a level (a running total) when it starts and
subtracts it when it ends. Deltas are pre-aggregated before the shuffle, and only the aggregated
levels are expanded to daily rows. Every window here processes at most one row per key and day.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.numbers import flag
from hirescope.functions.times import week_start


def explode_span_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day `dt` that it covers."""
    return spans.withColumn(
        "dt", _explode_date_range(F.col("first_day"), F.col("last_day"))
    )


def count_span_days(spans: DataFrame) -> int:
    """Count the rows `explode_span_days` would produce, without exploding the spans."""
    return spans.select(
        F.zeroifnull(F.sum(F.datediff("last_day", "first_day") + 1))
    ).first()[0]


def clip_spans(
    spans: DataFrame, start_date: Column | date, end_date: Column | date
) -> DataFrame:
    """Clip spans to an inclusive date range, dropping those entirely outside it."""
    clipped_bounds = {
        "first_day": F.greatest("first_day", F.lit(start_date)),
        "last_day": F.least("last_day", F.lit(end_date)),
    }
    return spans.withColumns(clipped_bounds).filter("first_day <= last_day")


def partition_by_week(spans: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Split spans at week boundaries and range-partition them evenly by week and key.

    Exploding the result by day grows each partition at most sevenfold, regardless of span length.
    """
    week = F.col("_week")
    weeks = F.sequence(
        week_start(F.col("first_day")), "last_day", F.expr("interval 7 days")
    )
    clipped_bounds = {
        "first_day": F.greatest("first_day", week),
        "last_day": F.least("last_day", F.date_add(week, 6)),
    }
    weekly_spans = spans.withColumn("_week", F.explode(weeks)).withColumns(
        clipped_bounds
    )
    return weekly_spans.repartitionByRange(num_partitions, "_week", key).drop("_week")


def spans_to_deltas(
    spans: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Column],
    events: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Convert spans to level deltas and event counts per key and day `dt`.

    A span contributes to its levels for its whole duration, and to its events on its first day.
    The result is additive: deltas from different spans can be unioned and summed.
    """
    events = events or {}
    start = F.struct(
        F.col("first_day").alias("dt"),
        *(amount.alias(name) for name, amount in {**levels, **events}.items()),
    )
    end = F.struct(
        F.date_add("last_day", 1).alias("dt"),
        *((-amount).alias(name) for name, amount in levels.items()),
        *(F.lit(0).alias(name) for name in events),
    )
    deltas = spans.select(*keys, F.inline(F.array(start, end)))
    return sum_deltas(deltas, keys, [*levels, *events])


def sum_deltas(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate deltas to one row per key and day."""
    return deltas.groupBy(*keys, "dt").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def accumulate_daily_levels(
    deltas: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    events: Sequence[str] = (),
    *,
    through: date,
    since: date | None = None,
) -> DataFrame:
    """Return each level's running total and that day's event counts, per key and day `dt`.

    `deltas` must be unique by key and day. A key gets an output row for each day with a delta,
    and for any other day on which its first level is nonzero.
    """
    by_day = Window.partitionBy(*keys).orderBy("dt")
    cumulative_window = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = deltas.filter(F.col("dt") <= through).select(
        *keys,
        F.col("dt").alias("_changed_on"),
        F.coalesce(F.date_sub(F.lead("dt").over(by_day), 1), F.lit(through)).alias(
            "_until"
        ),
        *(F.sum(name).over(cumulative_window).alias(name) for name in levels),
        *events,
    )
    changed_on = F.col("_changed_on")
    start_date = F.greatest(changed_on, F.lit(since)) if since else changed_on
    end_date = F.when(F.col(levels[0]) != 0, F.col("_until")).otherwise(changed_on)
    return (
        running_totals.filter(start_date <= end_date)
        .withColumn("dt", _explode_date_range(start_date, end_date))
        .select(
            "dt",
            *keys,
            *levels,
            *(
                F.when(F.col("dt") == changed_on, F.col(e)).otherwise(0).alias(e)
                for e in events
            ),
        )
    )


def distinct_count_deltas(
    spans: DataFrame, keys: Sequence[str], distinct_col: str, level: str
) -> DataFrame:
    """Return deltas, named `level`, of the daily distinct count of `distinct_col` per key."""
    deltas = spans_to_deltas(spans, [*keys, distinct_col], {"_spans": F.lit(1)})
    by_day = Window.partitionBy(*keys, distinct_col).orderBy("dt")
    active = F.sum("_spans").over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    delta = flag(F.col("_after") > 0) - flag(F.col("_after") > F.col("_spans"))
    changes = (
        deltas.withColumn("_after", active)
        .withColumn(level, delta)
        .filter(F.col(level) != 0)
    )
    return sum_deltas(changes, keys, [level])


def lag_one_day(col_name: str) -> Column:
    """Return a column's previous value in a series with one row per day `dt`."""
    return F.lag(col_name).over(Window.orderBy("dt"))


def fill_calendar(daily_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Fill gaps in a daily series with zero counts, returning one row per day `dt`."""
    next_day = F.lead("dt").over(Window.orderBy("dt"))
    spans = daily_df.select(
        F.col("dt").alias("first_day"),
        F.coalesce(F.date_sub(next_day, 1), "dt").alias("last_day"),
        *count_cols,
    )
    is_observed = F.col("dt") == F.col("first_day")
    return explode_span_days(spans).select(
        "dt",
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )


def _explode_date_range(start_date: Column, end_date: Column) -> Column:
    return F.explode(F.sequence(start_date, end_date))
