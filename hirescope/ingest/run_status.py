"""Derive the status and error summary of ingest runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import (
    prefix_with_label,
    non_null_array,
    format_summary_line,
)
from hirescope.ingest.fetch_log import (
    MAX_ITEMS_REACHED,
    MAX_PAGES_REACHED,
    PAGING_BOUNDARY,
    aggregate_fetch_counters,
    with_stop_reason,
)
from hirescope.ingest.windows import resolve_ingest_windows
from hirescope.monitoring.runs import (
    FAILED,
    PARTIAL,
    SUCCESS,
    duration_sec,
    failed_tasks,
    get_latest_attempts,
    with_defaults,
)
from hirescope.sources.schemas import RECORD_COUNTERS

INGEST_TASKS = ("compute_window", "fetch_pages", "extract_items", "write_raw")
STOP_REQUESTED = "stop_requested"
MAX_SUMMARY_LENGTH = 1000
MAX_SUMMARY_MESSAGES = 3

_WRITE_METRIC_COLUMNS = (
    "raw_rows_inserted",
    "raw_rows_skipped_conflict",
    "quarantine_rows",
    "max_source_modified_at",
    "max_ingested_at",
)
_CLIENT_ERROR_COLUMNS = (
    "http_429_count",
    "terminal_http_error_count",
    "timeout_count",
    "connection_error_count",
    "parse_error_count",
)


def with_ingest_status(runs: DataFrame) -> DataFrame:
    """Add `has_critical_error`, `had_errors`, `run_status` and `error_summary` to ingest runs.

    These are derived from each run's counters, `stop_reason` and `failures` messages.
    Null or missing columns default to zero counts, no stop reason and no failures.
    """
    counters = (*_CLIENT_ERROR_COLUMNS, "http_5xx_count", *RECORD_COUNTERS)
    runs = with_defaults(
        runs,
        {
            **dict.fromkeys(counters, F.lit(0)),
            "stop_reason": F.lit(None).cast("string"),
            "failures": F.array().cast("array<string>"),
        },
    )
    reason = F.col("stop_reason")
    has_server_error = (F.col("http_5xx_count") > 0) & ~reason.eqNullSafe(
        PAGING_BOUNDARY
    )
    is_critical = F.col("has_critical_error")
    had_errors = F.col("had_errors")
    stopped_early = reason.isin(MAX_PAGES_REACHED, MAX_ITEMS_REACHED, STOP_REQUESTED)
    made_progress = F.greatest("items_extracted", "raw_rows_inserted") > 0
    status = (
        F.when(is_critical | (had_errors & ~made_progress), FAILED)
        .when(had_errors | (F.col("quarantine_rows") > 0) | stopped_early, PARTIAL)
        .otherwise(SUCCESS)
    )
    error_flags = {
        "has_critical_error": F.size("failures") > 0,
        "had_errors": (F.greatest(*_CLIENT_ERROR_COLUMNS) > 0) | has_server_error,
    }
    return runs.withColumns(error_flags).withColumns(
        {"run_status": status, "error_summary": _build_error_summary()}
    )


def summarise_scheduled_ingest_runs(
    scheduler_runs: DataFrame,
    fetch_log: DataFrame,
    task_attempts: DataFrame,
    write_metrics: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return the window, counters, status and duration of each ingest run the scheduler started.

    `write_metrics` must include at least `quarantine_rows` for each run; item counts come from
    the fetch log. The duration of an unfinished run is measured up to `now`.
    """
    available = write_metrics.columns
    failures = F.transform(
        failed_tasks(INGEST_TASKS),
        lambda task: prefix_with_label("upstream task failed: ", task),
    )
    runs = (
        resolve_ingest_windows(scheduler_runs)
        .join(aggregate_fetch_counters(fetch_log), "run_id", "left")
        .join(get_latest_attempts(task_attempts, INGEST_TASKS), "run_id", "left")
        .join(
            write_metrics.select(
                "run_id", *(c for c in _WRITE_METRIC_COLUMNS if c in available)
            ),
            "run_id",
            "left",
        )
        .withColumn("failures", failures)
    )
    end_time = F.coalesce("finished_at", F.lit(now))
    return with_ingest_status(with_stop_reason(runs)).withColumn(
        "duration_sec", duration_sec(end_time)
    )


def with_request_log(
    page_totals: DataFrame, fetch_log: DataFrame, scheduler_runs: DataFrame
) -> DataFrame:
    """Merge per-run page totals with counters from the fetch log.

    Requests and runs that landed no pages appear only in the log.
    Record counts still come from the pages so that they reconcile with the rows written.
    """
    shared_counters = ("requests_total", "requests_success", "parse_error_count")
    run_configs = scheduler_runs.select("run_id", "conf")
    fetch_counters = (
        with_stop_reason(
            aggregate_fetch_counters(fetch_log).join(run_configs, "run_id", "left")
        )
        .drop("items_extracted")
        .withColumnsRenamed({name: f"logged_{name}" for name in shared_counters})
    )
    merged_counters = {
        name: F.greatest(name, f"logged_{name}") for name in shared_counters
    }
    return page_totals.join(fetch_counters, "run_id", "full").withColumns(
        merged_counters
    )


def _build_error_summary() -> Column:
    def format_counter(label: str, counter: str) -> Column:
        return prefix_with_label(f"{label}=", F.nullifzero(counter))

    reason = F.col("stop_reason")
    stop_message = F.when(
        reason.isin(MAX_PAGES_REACHED, MAX_ITEMS_REACHED),
        prefix_with_label("safety stop reached: ", reason),
    ).when(reason == STOP_REQUESTED, "error_code=GRACEFUL_SHUTDOWN")
    messages = F.concat(non_null_array(stop_message), F.col("failures"))
    summary = format_summary_line(
        F.when(F.col("has_critical_error"), "critical_error"),
        format_counter("http_429", "http_429_count"),
        format_counter("http_5xx", "http_5xx_count"),
        F.when(reason == PAGING_BOUNDARY, f"stop_reason={PAGING_BOUNDARY}"),
        format_counter("timeouts", "timeout_count"),
        format_counter("connection_errors", "connection_error_count"),
        format_counter("parse_errors", "parse_error_count"),
        format_counter("quarantine_rows", "quarantine_rows"),
        F.slice(messages, 1, MAX_SUMMARY_MESSAGES),
    )
    return F.substring(summary, 1, MAX_SUMMARY_LENGTH)
