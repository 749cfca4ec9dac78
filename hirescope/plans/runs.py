"""Scheduler run datasets: requests, windows, statuses, run records and watermarks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.times import request_time_text
from hirescope.ingest.fetch_log import aggregate_fetch_counters, get_stop_reasons
from hirescope.ingest.journal import summarise_writes
from hirescope.ingest.losses import reconcile_record_counts
from hirescope.ingest.pages import extract_record_metadata
from hirescope.ingest.run_status import summarise_scheduled_ingest_runs
from hirescope.ingest.watermarks import (
    get_watermark_candidates,
    compute_watermark_changes,
)
from hirescope.ingest.windows import resolve_ingest_windows, find_window_gaps
from hirescope.jobs.regional import advance_watermarks
from hirescope.jobs.run_records import Run, apply_run_writes, record_runs
from hirescope.monitoring.audits import reconcile_runs
from hirescope.monitoring.mart_runs import (
    filter_mart_runs,
    scheduled_mart_runs,
    with_run_dates,
)
from hirescope.monitoring.runs import INGEST_DAG, build_run_log, count_runs_per_day
from hirescope.plans import clock
from hirescope.plans.ingest import pending_outcomes
from hirescope.plans.inputs import Inputs
from hirescope.sources.schemas import (
    FETCH_LOG,
    JOURNAL,
    API_PAGES,
    RECORD_COUNTERS,
    RUN_COUNTERS,
    RUN_TOTALS,
    RUN_WRITES,
    SCHEDULER_RUNS,
    TASK_ATTEMPTS,
    WATERMARKS,
)
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Warehouse


def fetch_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's requests, pages, items, retries and errors by type."""
    return aggregate_fetch_counters(Inputs(spark, data_dir).read(FETCH_LOG)).drop(
        "last_line"
    )


def fetch_stop_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason pagination stopped for each run."""
    inputs = Inputs(spark, data_dir)
    return get_stop_reasons(inputs.read(FETCH_LOG), inputs.read(SCHEDULER_RUNS))


def ingest_window_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ingest run's window, run type and filename-safe ID from its settings."""
    return resolve_ingest_windows(Inputs(spark, data_dir).read(SCHEDULER_RUNS)).select(
        "run_id",
        "safe_run_id",
        "run_type",
        "window_source",
        "window_from",
        "window_to",
        "modified_from",
        "modified_to",
    )


def normalize_iso_to_utc_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format configured window bounds for API requests, converting times with an offset to UTC."""
    runs = Inputs(spark, data_dir).read(SCHEDULER_RUNS)
    return runs.select(
        "run_id",
        request_time_text(F.col("conf.window_from")).alias("modified_from"),
        request_time_text(F.col("conf.window_to")).alias("modified_to"),
    )


def ingest_run_status(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.PENDING_END
) -> DataFrame:
    """Classify each ingest run as success, partial or failed, and upsert its run record."""
    inputs = Inputs(spark, data_dir)
    runs = materialize(_build_ingest_runs(inputs, now))
    record_runs(inputs.working_copy(), runs, Run(), INGEST_DAG)
    return runs.select(
        "run_id",
        *RECORD_COUNTERS,
        "stop_reason",
        "has_critical_error",
        "had_errors",
        "run_status",
        "duration_sec",
    )


def ingest_run_record(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.PENDING_END
) -> DataFrame:
    """Upsert and return each ingest run's full record: settings, requests and write metrics."""
    inputs = Inputs(spark, data_dir)
    runs = _build_ingest_runs(inputs, now)
    return record_runs(inputs.working_copy(), runs, Run(), INGEST_DAG).drop(
        "write_count"
    )


def ingest_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line error summary for each ingest run."""
    inputs = Inputs(spark, data_dir)
    # The summary only reports quarantined records, so skip the journal lookup for valid ones.
    quarantine_count = F.count_if(~F.col("is_valid")).alias("quarantine_rows")
    records = extract_record_metadata(inputs.read(API_PAGES), "run_id", "is_valid")
    runs = _build_ingest_runs(
        inputs, clock.PENDING_END, records.groupBy("run_id").agg(quarantine_count)
    )
    return runs.select("run_id", "error_summary")


def mart_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart run's business date range and the equivalent UTC window."""
    runs = with_run_dates(
        filter_mart_runs(Inputs(spark, data_dir).read(SCHEDULER_RUNS))
    )
    return runs.select(
        "run_id", "date_source", "date_from", "date_to", "window_from", "window_to"
    )


def mart_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality check results for each mart run."""
    runs = _build_mart_runs(Inputs(spark, data_dir))
    return runs.select("run_id", "critical_issues", "warnings", "quality_label")


def mart_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart run's final status and error summary."""
    return _build_mart_runs(Inputs(spark, data_dir)).select(
        "run_id",
        "critical_failed_tasks",
        "report_failed",
        "run_status",
        "error_summary",
    )


def run_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert run writes into the run table and return it with counters cast to the source types."""
    inputs = Inputs(spark, data_dir)
    records = apply_run_writes(inputs.working_copy(), inputs.read(RUN_WRITES))
    counter_cols = ("duration_sec", *RUN_COUNTERS)
    return records.withColumns(
        {c: F.col(c).cast(RUN_WRITES.columns[c]) for c in counter_cols}
    )


def last_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of region loops and mart runs, with quality labels and mart row counts."""
    return build_run_log(Inputs(spark, data_dir).runs())


def dag_runs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the number of runs per day, job and status."""
    inputs = Inputs(spark, data_dir)
    return inputs.working_copy().replace(RUN_TOTALS, count_runs_per_day(inputs.runs()))


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the watermarks through the scheduler's regional runs, and return each change."""
    _, changes = _apply_watermark_updates(Inputs(spark, data_dir))
    return changes.drop("entity_name", "changed_at")


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full watermark table after applying updates from the scheduler's regional runs."""
    warehouse, _ = _apply_watermark_updates(Inputs(spark, data_dir))
    return warehouse.read(WATERMARKS).drop("updated_at", "notes")


def ingest_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfill candidates: time ranges not covered by any non-failed regional ingest run."""
    return find_window_gaps(Inputs(spark, data_dir).runs())


def run_journal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ingest run's recorded insert count with its row count in the journal."""
    inputs = Inputs(spark, data_dir)
    return reconcile_runs(inputs.read(JOURNAL), inputs.runs())


def ingest_shortfall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingest run's record shortfall against the API-reported total, and its impact."""
    inputs = Inputs(spark, data_dir)
    runs = inputs.read(SCHEDULER_RUNS)
    candidates = materialize(get_watermark_candidates(runs, inputs.read(TASK_ATTEMPTS)))
    return reconcile_record_counts(
        resolve_ingest_windows(runs),
        extract_record_metadata(inputs.read(API_PAGES), "run_id", "meta_total"),
        get_stop_reasons(inputs.read(FETCH_LOG), runs),
        compute_watermark_changes(candidates, inputs.read(WATERMARKS)),
    )


def _build_ingest_runs(
    inputs: Inputs, now: datetime, write_metrics: DataFrame | None = None
) -> DataFrame:
    if write_metrics is None:
        write_metrics = summarise_writes(pending_outcomes(inputs), ["run_id"])
    logs = map(inputs.read, (SCHEDULER_RUNS, FETCH_LOG, TASK_ATTEMPTS))
    return summarise_scheduled_ingest_runs(*logs, write_metrics, now)


def _build_mart_runs(inputs: Inputs) -> DataFrame:
    return scheduled_mart_runs(inputs.read(SCHEDULER_RUNS), inputs.read(TASK_ATTEMPTS))


def _apply_watermark_updates(inputs: Inputs) -> tuple[Warehouse, DataFrame]:
    warehouse = inputs.working_copy(WATERMARKS)
    candidates = materialize(
        get_watermark_candidates(
            inputs.read(SCHEDULER_RUNS), inputs.read(TASK_ATTEMPTS)
        )
    )
    with warehouse.update() as update:
        return warehouse, advance_watermarks(update, candidates)
