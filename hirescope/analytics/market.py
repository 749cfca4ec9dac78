"""Market metrics that cannot be summed from the marts: inter-region flows and rollups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import flag
from hirescope.functions.vacancy import is_active
from hirescope.marts.market import (
    MARKET_GROUPS,
    compute_salary_deltas,
    compute_salary_metrics,
)
from hirescope.marts.snapshot import is_new, was_active
from hirescope.operators.cards import union_by_name
from hirescope.operators.daily import accumulate_daily_levels, distinct_count_deltas
from hirescope.sources.schemas import VACANCY_COUNTS
from hirescope.sources.scratch import materialize

ROLLUP_LEVELS = {
    "region_profession": ("region_norm", "profession_norm"),
    "region": ("region_norm",),
    "profession": ("profession_norm",),
    "total": (),
}
_INFLOWS = ("opened", "reactivated", "moved_in")
_OUTFLOWS = ("deactivated", "moved_out")


def compute_flow_balance(spans: DataFrame, date_to: date) -> DataFrame:
    """Compute starting and ending active vacancies, inflows and outflows per day and region."""
    region = F.col("region_norm")
    prev_region = F.col("day_before.region_norm")
    flow = F.col("flow")
    region_changed = region != prev_region
    inflow = (
        F.when(is_new(), "opened")
        .when(~was_active(), "reactivated")
        .when(region_changed, "moved_in")
    )
    outflow = F.when(~is_active(), "deactivated").when(region_changed, "moved_out")

    def build_flow_entry(region_col: Column, flow_type: Column) -> Column:
        return F.struct(region_col.alias("region_norm"), flow_type.alias("flow"))

    flow_entries = F.array(
        build_flow_entry(region, F.when(is_active(), inflow)),
        build_flow_entry(prev_region, F.when(was_active(), outflow)),
    )
    net_flow = F.sum(flag(flow.isin(*_INFLOWS)) - flag(flow.isin(*_OUTFLOWS)))
    flow_types = (*_INFLOWS, *_OUTFLOWS)
    deltas = (
        spans.select(F.col("first_day").alias("dt"), F.inline(flow_entries))
        .filter(flow.isNotNull())
        .groupBy("region_norm", "dt")
        .agg(
            net_flow.alias("active_end"),
            net_flow.alias("net"),
            *(
                F.count_if(flow == flow_type).alias(flow_type)
                for flow_type in flow_types
            ),
        )
    )
    daily_balances = accumulate_daily_levels(
        deltas, ["region_norm"], ["active_end"], ["net", *flow_types], through=date_to
    )
    active_start = (F.col("active_end") - F.col("net")).alias("active_start")
    return daily_balances.select(
        "dt", "region_norm", active_start, *flow_types, "active_end"
    )


def compute_group_metrics(
    spans: DataFrame, group_cols: Sequence[str], date_to: date
) -> DataFrame:
    """Compute `VACANCY_COUNTS`, exact `employer_count` and `salary_median` per day and group.

    `spans` is read twice, so callers should materialize it first.
    """
    salary_deltas = materialize(compute_salary_deltas(spans, group_cols))
    salary_metrics = compute_salary_metrics(
        salary_deltas, group_cols, {"salary_median": 50}, date_to
    )
    employer_deltas = distinct_count_deltas(
        spans, group_cols, "employer_key", "employer_count"
    )
    employer_counts = accumulate_daily_levels(
        employer_deltas, group_cols, ["employer_count"], through=date_to
    )
    metric_cols = (*VACANCY_COUNTS, "employer_count", "salary_median")
    # Union and aggregate so that rows with null grouping keys are also merged.
    return (
        union_by_name(
            salary_metrics, employer_counts.filter(F.col("employer_count") > 0)
        )
        .groupBy("dt", *group_cols)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )


def build_market_rollup(spans: DataFrame, date_to: date) -> DataFrame:
    """Aggregate daily active vacancies, employers and median salary at each of `ROLLUP_LEVELS`."""
    rollup_keys = F.array(
        *(
            F.struct(
                F.lit(level).alias("group_level"),
                *(
                    F.when(F.lit(name in level_cols), F.col(name)).alias(name)
                    for name in MARKET_GROUPS
                ),
            )
            for level, level_cols in ROLLUP_LEVELS.items()
        )
    )
    passthrough_cols = [
        "first_day",
        "last_day",
        "first_seen_dt",
        "day_before",
        "is_active",
        "employer_key",
        "salary_mid",
    ]
    active_spans = materialize(
        spans.filter("is_active").select(*passthrough_cols, *MARKET_GROUPS)
    )
    group_cols = ["group_level", *MARKET_GROUPS]
    metrics = compute_group_metrics(
        active_spans.select(*passthrough_cols, F.inline(rollup_keys)),
        group_cols,
        date_to,
    )
    return metrics.select(
        "dt", *group_cols, "active_vacancies", "employer_count", "salary_median"
    )
