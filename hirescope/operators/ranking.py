"""Top-N rankings. Each partition keeps only its local top N, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.numbers import percent


def top_with_share(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` groups by the sum of the first measure, breaking ties by `keys`.

    Adds `rank_no` and `share_pct`, the group's percentage of the grand total.
    """
    rank_measure = measures[0]
    # Compute the grand total in the same pass and sort it first so the limit retains it.
    totals = df.groupingSets([list(keys), []], *keys).agg(
        (F.grouping_id() > 0).alias("_is_total"), *(F.sum(m).alias(m) for m in measures)
    )
    order = [F.desc("_is_total"), F.desc(rank_measure), *keys]
    window = Window.orderBy(*order)
    return (
        totals.orderBy(*order)
        .limit(n + 1)
        .select(
            (F.row_number().over(window) - 1).alias("rank_no"),
            *keys,
            *measures,
            percent(F.col(rank_measure), F.first(rank_measure).over(window)).alias(
                "share_pct"
            ),
        )
        .filter(F.col("rank_no") > 0)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, tiebreaker: str, n: int
) -> DataFrame:
    """Return each group's top `n` rows by `measure`, then `tiebreaker`, with their `rank_no`."""
    window = Window.partitionBy(*keys).orderBy(F.desc(measure), tiebreaker)
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= n
    )
