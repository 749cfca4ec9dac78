"""Business dashboard and report datasets, computed directly from the journal."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hirescope.functions.numbers import flag
from hirescope.functions.times import business_date
from hirescope.functions.vacancy import is_active
from hirescope.jobs.marts import refresh_marts
from hirescope.jobs.report import export_report
from hirescope.marts import business
from hirescope.marts.labels import with_display_labels
from hirescope.marts.market import employer_kpis, compute_vacancy_counts
from hirescope.marts.report import EXCEPTION_DAYS, build_exceptions_sheet
from hirescope.operators.cards import union_by_name
from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.sources.schemas import JOURNAL, STATUS_MAP
from hirescope.sources.scratch import create_scratch_dir
from hirescope.state.attributes import EMPLOYER, PROFESSION, REGION, SALARY, STATUS

DASHBOARD_PERIODS = (14, 30, 90)

# Per-sheet SQL expressions for the row number, label, employer region and active vacancy count.
_SHEET_OUTLINE = {
    "summary": ("1", "active_drop_severity", "null", "active_vacancies_today"),
    "top_regions": ("rank_no", "region_norm", "null", "active_vacancies"),
    "top_professions": ("rank_no", "profession_norm", "null", "active_vacancies"),
    "top_employers": ("rank_no", "employer_key", "region_norm", "active_vacancies"),
    "exceptions": ("row_no", "signal", "null", "active_cnt"),
}


def market_dynamics_daily(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return daily active, new and closed vacancy counts, flagging sharp drops."""
    spans = Inputs(spark, data_dir).spans(today, STATUS)
    return business.build_market_dynamics(compute_vacancy_counts(spans, [], today))


def salary_daily(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return daily salary coverage and exact quartiles across all active vacancies."""
    spans = Inputs(spark, data_dir).spans(today, STATUS, SALARY)
    return business.build_salary_trend(business.compute_market_metrics(spans, today))


def kpi_cards(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return one row with the latest day's counts, salary quartiles and drop severity."""
    return business.build_kpi_card(
        *_build_recent_trends(Inputs(spark, data_dir), today, days=1), today
    )


def dashboard_period_view(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = clock.TODAY,
    periods: Sequence[int] = DASHBOARD_PERIODS,
    display_labels: bool = False,
) -> DataFrame:
    """Return market dynamics and salary metrics for each dashboard period."""
    trends = _build_recent_trends(Inputs(spark, data_dir), today, max(periods))
    view = business.period_view(*trends, today, periods)
    return with_display_labels(view) if display_labels else view


def top_regions(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return today's top ten regions by active vacancies, with their market shares."""
    vacancies = Inputs(spark, data_dir).snapshot_day(today, REGION, STATUS)
    return business.top_groups(_with_active_count(vacancies), "region_norm")


def top_professions(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return today's top ten professions by active vacancies, with their market shares."""
    vacancies = Inputs(spark, data_dir).snapshot_day(today, PROFESSION, STATUS)
    return business.top_groups(_with_active_count(vacancies), "profession_norm")


def top_employers(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return today's top ten employer-region pairs by active vacancies."""
    spans = Inputs(spark, data_dir).spans(today, REGION, EMPLOYER, STATUS, since=today)
    return business.top_employer_regions(employer_kpis(spans, today))


def report_exceptions(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Build the report's exceptions sheet: a status row and the last seven days' drop signals."""
    since = today - timedelta(days=EXCEPTION_DAYS)
    spans = Inputs(spark, data_dir).spans(today, STATUS, since=since)
    return build_exceptions_sheet(
        business.build_market_dynamics(compute_vacancy_counts(spans, [], today))
    )


def business_report_export(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Build the marts, export the report and read back summary columns from its data sheets."""
    warehouse = Inputs(spark, data_dir).working_copy(JOURNAL, STATUS_MAP)
    today = business_date(now)
    refresh_marts(
        warehouse, today - timedelta(days=EXCEPTION_DAYS), today, look_back=True
    )
    report = export_report(
        warehouse.release(), create_scratch_dir(spark, "output"), now
    )
    return union_by_name(
        *(
            report.read(spark, sheet).selectExpr(
                f"'{sheet}' as sheet",
                f"{row_no_expr} as row_no",
                "dt",
                f"{label_expr} as label",
                f"cast({region_expr} as string) as employer_region",
                f"{active_expr} as active_vacancies",
            )
            for sheet, (
                row_no_expr,
                label_expr,
                region_expr,
                active_expr,
            ) in _SHEET_OUTLINE.items()
        )
    )


def _build_recent_trends(
    inputs: Inputs, today: date, days: int
) -> tuple[DataFrame, DataFrame]:
    """Build market and salary trends for the last `days` days plus one prior day for comparison."""
    spans = inputs.spans(today, STATUS, SALARY, since=today - timedelta(days=days))
    metrics = business.compute_market_metrics(spans, today)
    return business.build_market_dynamics(metrics), business.build_salary_trend(metrics)


def _with_active_count(vacancies: DataFrame) -> DataFrame:
    return vacancies.withColumn("active_vacancies", flag(is_active()))
