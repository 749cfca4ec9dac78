"""Market and employer marts, aggregated from snapshot spans."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import MONEY_TYPE, flag, percent
from hirescope.functions.times import BUSINESS_ZONE
from hirescope.functions.vacancy import is_active, is_unknown_employer
from hirescope.marts.snapshot import is_closing, is_new
from hirescope.operators.daily import accumulate_daily_levels, spans_to_deltas
from hirescope.operators.ordered import find_hot_keys
from hirescope.operators.percentiles import weighted_percentiles
from hirescope.sources.schemas import (
    EMPLOYER_ACTIVITY,
    MARKET_DAILY_KPIS,
    VACANCY_COUNTS,
)
from hirescope.sources.scratch import materialize

MARKET_GROUPS = ("region_norm", "profession_norm")
EMPLOYER_GROUPS = ("employer_key", "region_norm")
MARKET_PERCENTILES = {"salary_median": 50, "salary_p75": 75, "salary_p90": 90}

_LEVEL_COLUMNS = ("vacancies_total", "active_vacancies")
_EVENT_COLUMNS = ("new_vacancies", "closed_vacancies")


def compute_count_deltas(spans_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute daily deltas per group for the total, active, new and closed vacancy counts."""
    levels = {"vacancies_total": F.lit(1), "active_vacancies": flag(is_active())}
    events = {"new_vacancies": flag(is_new()), "closed_vacancies": flag(is_closing())}
    return spans_to_deltas(spans_df, group_cols, levels, events)


def compute_vacancy_counts(
    spans_df: DataFrame, group_cols: Sequence[str], date_to: date
) -> DataFrame:
    """Count total, active, new and closed vacancies per day and non-empty group."""
    return _daily_counts(
        compute_count_deltas(spans_df, group_cols), group_cols, date_to
    )


def compute_salary_deltas(spans_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count deltas per group and `active_salary` (null if inactive or without a salary)."""
    with_salary_df = spans_df.withColumn(
        "active_salary", F.when(is_active(), F.col("salary_mid"))
    )
    return compute_count_deltas(with_salary_df, [*group_cols, "active_salary"])


def compute_salary_metrics(
    deltas_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Mapping[str, int],
    date_to: date,
    date_from: date | None = None,
) -> DataFrame:
    """Compute vacancy counts and exact salary percentiles per day and group.

    `deltas_df` is the materialized output of `compute_salary_deltas`.
    `with_salary` is the number of active vacancies that have a salary.
    """
    salary_counts_df = _daily_counts(
        deltas_df, [*group_cols, "active_salary"], date_to, date_from
    )
    metrics_df = weighted_percentiles(
        salary_counts_df,
        ["dt", *group_cols],
        "active_salary",
        "active_vacancies",
        percentiles,
        also=[F.sum(name).alias(name) for name in VACANCY_COUNTS],
        hot=find_hot_keys(deltas_df, group_cols),
    )
    money_cols = {name: F.col(name).cast(MONEY_TYPE) for name in percentiles}
    return metrics_df.withColumns(money_cols).withColumnRenamed(
        "value_count", "with_salary"
    )


def market_from_changes(
    deltas_df: DataFrame, date_to: date, date_from: date | None = None
) -> DataFrame:
    """Build the market mart from materialized salary deltas per region and profession."""
    metrics_df = compute_salary_metrics(
        deltas_df, MARKET_GROUPS, MARKET_PERCENTILES, date_to, date_from
    )
    coverage = F.zeroifnull(percent(F.col("with_salary"), F.col("active_vacancies")))
    derived_cols = {
        "salary_coverage_pct": coverage,
        "timezone_name": F.lit(BUSINESS_ZONE),
    }
    return MARKET_DAILY_KPIS.conform(metrics_df.withColumns(derived_cols))


def market_kpis(spans_df: DataFrame, date_to: date) -> DataFrame:
    """Compute counts, salary coverage and percentiles per day, region and profession."""
    return market_from_changes(
        materialize(compute_salary_deltas(spans_df, MARKET_GROUPS)), date_to
    )


def employer_kpis(spans_df: DataFrame, date_to: date) -> DataFrame:
    """Build the employer mart: vacancy counts per day, employer and region."""
    derived_cols = {
        "unknown_employer_flag": is_unknown_employer(F.col("employer_key")),
        "timezone_name": F.lit(BUSINESS_ZONE),
    }
    return EMPLOYER_ACTIVITY.conform(
        compute_vacancy_counts(spans_df, EMPLOYER_GROUPS, date_to).withColumns(
            derived_cols
        )
    )


def compute_region_totals(spans_df: DataFrame, date_to: date) -> DataFrame:
    """Count known vacancies per day and region, regardless of status."""
    deltas_df = spans_to_deltas(
        spans_df, ["region_norm"], {"vacancies_count": F.lit(1)}
    )
    totals_df = accumulate_daily_levels(
        deltas_df, ["region_norm"], ["vacancies_count"], through=date_to
    )
    return totals_df.filter(F.col("vacancies_count") > 0)


def _daily_counts(
    deltas_df: DataFrame,
    group_cols: Sequence[str],
    date_to: date,
    date_from: date | None = None,
) -> DataFrame:
    counts_df = accumulate_daily_levels(
        deltas_df,
        group_cols,
        _LEVEL_COLUMNS,
        _EVENT_COLUMNS,
        through=date_to,
        since=date_from,
    )
    return counts_df.filter(F.col("vacancies_total") > 0)
