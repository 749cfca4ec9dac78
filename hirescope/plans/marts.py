"""The stored marts and the jobs that refresh them."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.numbers import MONEY_TYPE
from hirescope.functions.times import day_start
from hirescope.jobs.cycle import run_cycle
from hirescope.jobs.mart_run import MartSettings, run_marts
from hirescope.jobs.marts import refresh_directory, refresh_marts
from hirescope.jobs.restatement import restate_statuses
from hirescope.jobs.state import load_state
from hirescope.jobs.versions import normalise_journal
from hirescope.marts.market import MARKET_PERCENTILES, compute_region_totals
from hirescope.marts.snapshot import find_restatements
from hirescope.monitoring.runs import MART_ROW_COUNTERS
from hirescope.operators.cards import union_by_name
from hirescope.operators.percentiles import count_by_values, weighted_percentiles
from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.sources.schemas import (
    EMPLOYER_ACTIVITY,
    JOURNAL,
    MARKET_DAILY_KPIS,
    API_PAGES,
    REGION_TOTALS,
    DAILY_SNAPSHOT,
    STATUS_MAP,
    STATUS_MAP_EDITS,
    VACANCY_COUNTS,
    TableSpec,
)
from hirescope.sources.scratch import materialize, create_scratch_dir
from hirescope.state.attributes import REGION


def vacancy_daily_snapshot(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Build the snapshot mart: the state of every known vacancy on every day through today."""
    return _refresh_and_read_mart(Inputs(spark, data_dir), DAILY_SNAPSHOT, today)


def market_daily_kpis(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Build the market mart: daily counts and salary percentiles per region and profession."""
    return _refresh_and_read_mart(Inputs(spark, data_dir), MARKET_DAILY_KPIS, today)


def employer_activity(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Build the employer mart: daily counts per employer and region."""
    return _refresh_and_read_mart(Inputs(spark, data_dir), EMPLOYER_ACTIVITY, today)


def vacancies_daily(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Store the number of known vacancies per day and region."""
    inputs = Inputs(spark, data_dir)
    totals = compute_region_totals(inputs.spans(today, REGION), today)
    return inputs.working_copy().replace(REGION_TOTALS, totals)


def refresh_all_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date = clock.REFRESH_FROM,
    today: date = clock.TODAY,
    last_refresh_day: date = clock.LAST_REFRESH_DAY,
    last_refresh_at: datetime = clock.LAST_REFRESH_AT,
) -> DataFrame:
    """Build the marts as of the last refresh, refresh a date range, and return daily totals."""
    warehouse = Inputs(spark, data_dir).working_copy(JOURNAL, STATUS_MAP)
    normalise_journal(warehouse)
    refresh_marts(warehouse, date_to=last_refresh_day, ingested_before=last_refresh_at)
    refresh_marts(warehouse, date_from, today)
    release = warehouse.release()
    metric_cols = ("active_vacancies", "new_vacancies", "closed_vacancies")
    mart_rows = union_by_name(
        release.read(DAILY_SNAPSHOT).selectExpr("dt", "1 as snapshot_rows"),
        release.read(MARKET_DAILY_KPIS).selectExpr(
            "dt", "1 as market_rows", *metric_cols
        ),
        release.read(EMPLOYER_ACTIVITY).selectExpr("dt", "1 as employer_rows"),
    )
    return mart_rows.groupBy("dt").agg(
        F.col("dt").between(date_from, today).alias("refreshed"),
        *(F.sum(name).alias(name) for name in (*MART_ROW_COUNTERS, *metric_cols)),
    )


def marts_scheduled_run(
    spark: SparkSession, data_dir: str, *, raw_window_to: str = clock.LAST_WINDOW_END
) -> DataFrame:
    """Run the scheduled mart job for the day of the last ingested window and return its summary."""
    warehouse = Inputs(spark, data_dir).working_copy(JOURNAL, STATUS_MAP)
    settings = MartSettings(raw_window_to=raw_window_to)
    return run_marts(warehouse, settings, create_scratch_dir(spark, "output")).select(
        "date_from",
        "date_to",
        *MART_ROW_COUNTERS,
        "unknown_bucket_rows",
        "avg_salary_coverage_pct",
        "critical_issues",
        "warnings",
        "quality_label",
        "run_status",
    )


def pages_to_marts_cycle(
    spark: SparkSession, data_dir: str, *, today: date = clock.PENDING_DAY
) -> DataFrame:
    """Run the full pipeline cycle on the landed pages and aggregate the marts by day and region."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(JOURNAL, STATUS_MAP)
    run_cycle(
        warehouse, inputs.read(API_PAGES), today, create_scratch_dir(spark, "output")
    )
    release = warehouse.release()
    keys = ["dt", "region_norm"]
    counts = (
        release.read(EMPLOYER_ACTIVITY)
        .groupBy(*keys)
        .agg(
            *(F.sum(c).alias(c) for c in VACANCY_COUNTS),
            F.count("*").alias("employer_count"),
        )
    )
    active_vacancies = release.read(DAILY_SNAPSHOT).filter("is_active")
    salary_counts = materialize(
        count_by_values(active_vacancies, [*keys, "salary_mid"])
    )
    medians = weighted_percentiles(
        salary_counts, keys, "salary_mid", "copies", {"salary_median": 50}
    )
    return counts.join(
        medians.select(*keys, F.col("salary_median").cast(MONEY_TYPE)), keys, "left"
    )


def cycle_changed_days(
    spark: SparkSession, data_dir: str, *, today: date = clock.PENDING_DAY
) -> DataFrame:
    """Run yesterday's cycle, then today's, and return the market mart.

    The `refreshed` column flags the days recomputed by today's cycle.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(JOURNAL, STATUS_MAP)
    output_dir = create_scratch_dir(spark, "output")
    pages = inputs.read(API_PAGES)
    pages_before_today = pages.filter(F.col("fetched_at") < day_start(F.lit(today)))
    run_cycle(warehouse, pages_before_today, today - timedelta(days=1), output_dir)
    cycle = run_cycle(warehouse, pages, today, output_dir)
    market = warehouse.read(MARKET_DAILY_KPIS).drop("timezone_name")
    is_refreshed = (F.col("dt") >= cycle.first_day).alias("refreshed")
    return market.select(
        *MARKET_DAILY_KPIS.key,
        is_refreshed,
        *market.drop(*MARKET_DAILY_KPIS.key).columns,
    )


def status_map_restatement(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Build state and marts, apply the pending status edits, and return the changed market rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(JOURNAL, STATUS_MAP)
    normalise_journal(warehouse)
    load_state(warehouse)
    refresh_marts(warehouse, date_to=today)
    comparison_cols = ("active_vacancies", "closed_vacancies", "salary_median")
    restated_cols = (*comparison_cols[:2], "salary_coverage_pct", *MARKET_PERCENTILES)
    return restate_statuses(
        warehouse, inputs.read(STATUS_MAP_EDITS)
    ).market_changes.select(
        *MARKET_DAILY_KPIS.key,
        *(F.col(f"old.{name}").alias(f"old_{name}") for name in comparison_cols),
        *(f"new.{name}" for name in restated_cols),
    )


def employer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each known employer's name, registration details, and vacancy and region counts."""
    return refresh_directory(Inputs(spark, data_dir).working_copy(JOURNAL, STATUS_MAP))


def late_version_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    last_refresh_day: date = clock.LAST_REFRESH_DAY,
    last_refresh_at: datetime = clock.LAST_REFRESH_AT,
) -> DataFrame:
    """Return the rows that late-arriving versions would add or change in an earlier snapshot."""
    journal, status_map = map(Inputs(spark, data_dir).read, (JOURNAL, STATUS_MAP))
    return find_restatements(journal, status_map, last_refresh_day, last_refresh_at)


def _refresh_and_read_mart(inputs: Inputs, mart: TableSpec, today: date) -> DataFrame:
    warehouse = inputs.working_copy(JOURNAL, STATUS_MAP)
    refresh_marts(warehouse, date_to=today, marts=[mart])
    return warehouse.read(mart)
