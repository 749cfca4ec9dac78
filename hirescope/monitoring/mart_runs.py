"""Date range resolution, quality gate and final status for mart runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import percent
from hirescope.functions.text import (
    UNKNOWN,
    prefix_with_label,
    non_empty,
    non_null_array,
    format_summary_line,
)
from hirescope.functions.times import (
    business_day,
    day_end,
    day_start,
    parse_day,
    parse_setting_time,
)
from hirescope.monitoring.runs import (
    FAILED,
    MART_DAG,
    MART_ROW_COUNTERS,
    PARTIAL,
    SUCCESS,
    failed_tasks,
    get_latest_attempts,
)

# Mart run tasks, in execution order.
PREPARE_TASK, REFRESH_TASK, QUALITY_TASK, REPORT_TASK, MARKER_TASK = MART_TASKS = (
    "prepare_run_context",
    "refresh_marts",
    "run_quality_checks",
    "generate_excel_report",
    "emit_report_quality_marker",
)

# Alerts match on these issue codes in quality markers and error summaries.
EMPTY_MART_CODES = {
    "snapshot_rows": "error_code=DQ_CRITICAL_SNAPSHOT_EMPTY",
    "market_rows": "error_code=DQ_CRITICAL_MARKET_EMPTY",
    "employer_rows": "error_code=DQ_CRITICAL_EMPLOYER_EMPTY",
}
UNKNOWN_BUCKET_CODE = "warning_code=DQ_UNKNOWN_BUCKET_PRESENT"
LOW_COVERAGE_CODE = "warning_code=DQ_LOW_SALARY_COVERAGE"
REPORT_FAILED_CODE = "warning_code=EXCEL_BUILD_FAILED"


@dataclass(frozen=True)
class QualityThresholds:
    """Warning thresholds for unknown market rows (at or above) and salary coverage (below)."""

    unknown_bucket_rows: int = 1
    salary_coverage_pct: float = 20


def filter_mart_runs(scheduler_runs: DataFrame) -> DataFrame:
    """Filter scheduler runs to the mart DAG."""
    return scheduler_runs.filter(F.col("dag_id") == MART_DAG)


def with_run_dates(runs: DataFrame) -> DataFrame:
    """Add each run's business date range, its `date_source` and the equivalent UTC window.

    Sources in order of precedence: explicit dates, ingest window end, data interval, run start
    time. If the first available source cannot be parsed, the dates are null.
    """

    def build_range(source: str, start: Column, end: Column | None = None) -> Column:
        bounds = (start.alias("first"), (start if end is None else end).alias("last"))
        return F.struct(F.lit(source).alias("source"), *bounds)

    date_from = F.col("conf.date_from")
    date_to = F.col("conf.date_to")
    raw_window_to = F.col("conf.raw_window_to")
    interval_start = F.col("data_interval_start")
    date_range = (
        F.when(
            (date_from != "") & (date_to != ""),
            build_range("explicit", parse_day(date_from), parse_day(date_to)),
        )
        .when(
            raw_window_to != "",
            build_range("raw_window", business_day(parse_setting_time(raw_window_to))),
        )
        .when(
            interval_start.isNotNull(),
            build_range("interval", business_day(interval_start)),
        )
        .otherwise(build_range("today", business_day(F.col("started_at"))))
    )
    start_date = F.col("_dates.first")
    end_date = F.col("_dates.last")
    return (
        runs.withColumn("_dates", date_range)
        .withColumn(
            "_dates",
            F.when(start_date.isNotNull() & end_date.isNotNull(), F.col("_dates")),
        )
        .withColumns(
            {
                "date_source": F.coalesce("_dates.source", F.lit("invalid")),
                "date_from": start_date,
                "date_to": end_date,
                "window_from": day_start(start_date),
                "window_to": day_end(end_date),
            }
        )
        .drop("_dates")
    )


def quality_aggregates() -> list[Column]:
    """Return market mart aggregates for the unknown-bucket row count and mean salary coverage."""
    is_unknown = (F.col("region_norm") == UNKNOWN) | (
        F.col("profession_norm") == UNKNOWN
    )
    coverage_hundredths = F.sum((F.col("salary_coverage_pct") * 100).cast("bigint"))
    mean_coverage = F.zeroifnull(percent(coverage_hundredths, F.count("*") * 10_000))
    return [
        F.count_if(is_unknown).alias("unknown_bucket_rows"),
        mean_coverage.cast("decimal(5,2)").alias("avg_salary_coverage_pct"),
    ]


def quality_by_day(market: DataFrame, employers: DataFrame) -> DataFrame:
    """Evaluate the quality gate for each day in the marts."""
    market_metrics = market.groupBy("dt").agg(
        F.sum("vacancies_total").alias("snapshot_rows"),
        F.count("*").alias("market_rows"),
        *quality_aggregates(),
    )
    employer_counts = employers.groupBy("dt").agg(F.count("*").alias("employer_rows"))
    daily_metrics = market_metrics.join(employer_counts, "dt", "left").withColumn(
        "was_checked", F.lit(True)
    )
    return with_quality(daily_metrics).drop("was_checked")


def with_quality(
    runs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add `critical_issues`, `warnings` and `quality_label` from row counts and quality metrics.

    Null metrics count as 0. Runs where `was_checked` is false fail with no issues or warnings.
    """
    was_checked = F.col("was_checked")
    unknown_rows = F.zeroifnull("unknown_bucket_rows")
    coverage = F.zeroifnull("avg_salary_coverage_pct").cast("decimal(5,2)")
    empty_mart_errors = (
        F.when(was_checked & (F.zeroifnull(count_col) <= 0), code)
        for count_col, code in EMPTY_MART_CODES.items()
    )
    warnings = non_null_array(
        F.when(
            was_checked & (unknown_rows >= thresholds.unknown_bucket_rows),
            prefix_with_label(f"{UNKNOWN_BUCKET_CODE} rows=", unknown_rows),
        ),
        F.when(
            was_checked & (coverage < thresholds.salary_coverage_pct),
            prefix_with_label(
                f"{LOW_COVERAGE_CODE} avg_salary_coverage_pct=", coverage
            ),
        ),
    )
    label = (
        F.when(~was_checked | (F.size("critical_issues") > 0), "failed")
        .when(F.size("warnings") > 0, "warning")
        .otherwise("ok")
    )
    issue_cols = {
        "critical_issues": non_null_array(*empty_mart_errors),
        "warnings": warnings,
    }
    return runs.withColumns(issue_cols).withColumn("quality_label", label)


def with_mart_status(runs: DataFrame) -> DataFrame:
    """Add the final status and error summary from `failed_tasks`, quality issues and output paths.

    The report is the only task whose failure does not fail the run.
    """
    critical_failures = F.col("critical_failed_tasks")
    report_failed = F.col("report_failed")
    status = (
        F.when(F.size(critical_failures) > 0, FAILED)
        .when(report_failed | (F.col("quality_label") == "warning"), PARTIAL)
        .otherwise(SUCCESS)
    )
    summary = format_summary_line(
        prefix_with_label(
            "upstream_failed_tasks=", non_empty(F.array_join(critical_failures, ","))
        ),
        F.when(report_failed, REPORT_FAILED_CODE),
        F.col("critical_issues"),
        F.col("warnings"),
        prefix_with_label("quality_marker=", non_empty(F.col("marker_path"))),
        prefix_with_label("excel_report=", non_empty(F.col("report_path"))),
    )
    failure_cols = {
        "critical_failed_tasks": F.array_remove("failed_tasks", REPORT_TASK),
        "report_failed": F.array_contains("failed_tasks", REPORT_TASK),
    }
    return runs.withColumns(failure_cols).withColumns(
        {"run_status": status, "error_summary": summary}
    )


def scheduled_mart_runs(
    scheduler_runs: DataFrame, task_attempts: DataFrame
) -> DataFrame:
    """Derive the quality and status of the scheduler's mart runs from the latest task attempts."""
    run_metrics = (
        filter_mart_runs(scheduler_runs)
        .join(get_latest_attempts(task_attempts, MART_TASKS), "run_id", "left")
        .select(
            "run_id",
            *(f"{REFRESH_TASK}.outputs.{name}" for name in MART_ROW_COUNTERS),
            f"{QUALITY_TASK}.outputs.unknown_bucket_rows",
            f"{QUALITY_TASK}.outputs.avg_salary_coverage_pct",
            F.col(f"{QUALITY_TASK}.outputs").isNotNull().alias("was_checked"),
            F.col(f"{MARKER_TASK}.outputs.file_path").alias("marker_path"),
            F.col(f"{REPORT_TASK}.outputs.file_path").alias("report_path"),
            failed_tasks(MART_TASKS).alias("failed_tasks"),
        )
    )
    return with_mart_status(with_quality(run_metrics))
