"""Business views over the marts: trends, the KPI card and top-N rankings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import percent, percent_change
from hirescope.functions.vacancy import is_unknown_employer
from hirescope.marts.market import (
    EMPLOYER_GROUPS,
    compute_salary_deltas,
    compute_salary_metrics,
)
from hirescope.operators.cards import combine_single_rows
from hirescope.operators.daily import lag_one_day
from hirescope.operators.ranking import top_with_share
from hirescope.sources.scratch import materialize

TOP_SIZE = 10
DEFAULT_PERIOD_DAYS = 30

# Severity thresholds for the day-over-day percent change in active vacancies.
DROP_ERROR_PCT = -40
DROP_WARNING_PCT = -25
NO_SIGNAL = "n/a"

_QUARTILES = {"p25_salary_mid": 25, "median_salary_mid": 50, "p75_salary_mid": 75}


def build_market_dynamics(market_df: DataFrame) -> DataFrame:
    """Aggregate the market mart into daily totals with day-over-day change and drop severity."""
    change_pct = F.col("active_change_pct")
    severity = (
        F.when(change_pct.isNull(), NO_SIGNAL)
        .when(change_pct <= DROP_ERROR_PCT, "error")
        .when(change_pct <= DROP_WARNING_PCT, "warning")
        .otherwise("ok")
    )
    return (
        market_df.groupBy("dt")
        .agg(
            F.sum("active_vacancies").alias("active_cnt"),
            F.sum("new_vacancies").alias("new_cnt"),
            F.sum("closed_vacancies").alias("closed_cnt"),
        )
        .withColumn("net_change", F.col("new_cnt") - F.col("closed_cnt"))
        .withColumn("active_cnt_prev", lag_one_day("active_cnt"))
        .withColumn(
            "active_change_pct",
            percent_change(F.col("active_cnt"), F.col("active_cnt_prev")),
        )
        .withColumn("active_drop_severity", severity)
    )


def compute_market_metrics(spans_df: DataFrame, date_to: date) -> DataFrame:
    """Compute daily market-wide vacancy counts and the salary quartiles of active vacancies."""
    return compute_salary_metrics(
        materialize(compute_salary_deltas(spans_df, [])), [], _QUARTILES, date_to
    )


def build_salary_trend(metrics_df: DataFrame) -> DataFrame:
    """Return daily salary coverage and quartiles from the output of `compute_market_metrics`.

    Days without active vacancies are excluded.
    """
    active_count = F.col("active_vacancies")
    with_salary_count = F.col("with_salary")
    return metrics_df.filter(active_count > 0).select(
        "dt",
        active_count.alias("active_cnt"),
        with_salary_count.alias("active_with_salary_cnt"),
        percent(with_salary_count, active_count).alias("salary_coverage_pct"),
        *_QUARTILES,
    )


def build_kpi_card(
    dynamics_df: DataFrame, salary_trend_df: DataFrame, today: date
) -> DataFrame:
    """Return one KPI row for the latest day, or a default row for `today` if there is no data."""
    latest_df = combine_single_rows(
        _join_trends(dynamics_df, salary_trend_df).orderBy(F.desc("dt")).limit(1)
    )
    return latest_df.select(
        F.coalesce("dt", F.lit(today)).alias("dt"),
        F.zeroifnull("active_cnt").alias("active_vacancies_today"),
        F.zeroifnull("new_cnt").alias("new_vacancies_today"),
        F.zeroifnull("closed_cnt").alias("closed_vacancies_today"),
        F.zeroifnull("net_change").alias("net_change_today"),
        F.zeroifnull("salary_coverage_pct")
        .cast("decimal(8,2)")
        .alias("salary_coverage_pct_today"),
        F.col("median_salary_mid").alias("median_salary_mid_today"),
        F.col("p25_salary_mid").alias("p25_salary_mid_today"),
        F.col("p75_salary_mid").alias("p75_salary_mid_today"),
        F.col("active_change_pct").alias("active_change_pct_dod"),
        F.coalesce("active_drop_severity", F.lit(NO_SIGNAL)).alias(
            "active_drop_severity"
        ),
    )


def period_view(
    dynamics_df: DataFrame,
    salary_trend_df: DataFrame,
    today: date,
    periods: Sequence[int] = (DEFAULT_PERIOD_DAYS,),
) -> DataFrame:
    """Return the market and salary trends for each trailing period, given in days.

    Day-over-day changes come from the full series and are not recomputed per period.
    """
    age_days = F.date_diff(F.lit(today), "dt")
    return (
        _join_trends(dynamics_df, salary_trend_df)
        .withColumn("period_days", F.explode(F.lit(list(periods))))
        .filter((age_days >= 0) & (age_days < F.col("period_days")))
        .select(
            "period_days",
            "dt",
            "active_cnt",
            "new_cnt",
            "closed_cnt",
            "active_change_pct",
            "active_drop_severity",
            "salary_coverage_pct",
            "median_salary_mid",
        )
    )


def top_groups(day_df: DataFrame, group_col: str, top_n: int = TOP_SIZE) -> DataFrame:
    """Return the top values of `group_col` by `active_vacancies` from a single day's rows."""
    top_df = top_with_share(day_df, ["dt", group_col], ["active_vacancies"], top_n)
    share = F.col("share_pct").alias("active_share_pct")
    return top_df.select("dt", "rank_no", group_col, "active_vacancies", share)


def top_employer_regions(day_df: DataFrame, top_n: int = TOP_SIZE) -> DataFrame:
    """Return the top employer-region pairs by active vacancies for one day of the employer mart."""
    count_cols = ["active_vacancies", "new_vacancies", "closed_vacancies"]
    return top_with_share(day_df, ["dt", *EMPLOYER_GROUPS], count_cols, top_n).select(
        "dt",
        "rank_no",
        *EMPLOYER_GROUPS,
        is_unknown_employer(F.col("employer_key")).alias("unknown_employer_flag"),
        *count_cols,
        F.col("share_pct").alias("active_share_pct"),
    )


def _join_trends(dynamics_df: DataFrame, salary_trend_df: DataFrame) -> DataFrame:
    return dynamics_df.join(salary_trend_df.drop("active_cnt"), "dt", "left")
