"""Upserts and queries for the run table, which holds one record per run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import non_null_array
from hirescope.functions.times import business_day, seconds_between
from hirescope.operators.checks import Rules, filter_valid_rows
from hirescope.sources.schemas import RUN_RECORD_COLUMNS

# DAG IDs used by the scheduler and the run table.
INGEST_DAG = "raw_ingest_vacancies"
REGION_LOOP_DAG = "raw_master_regions"
MART_DAG = "stg_marts"
REGION_SUFFIX = "__region_"
DEFAULT_SOURCE = "job_portal"

SUCCESS, PARTIAL, FAILED = RUN_STATUSES = ("success", "partial", "failed")
SCHEDULED, MANUAL, BACKFILL = RUN_TYPES = ("scheduled", "manual", "backfill")
FAILED_TASK_STATES = ("failed", "upstream_failed")

# Columns a mart run updates in an existing record. Other writes overwrite the whole record.
MART_WRITE_COLUMNS = (
    "run_status",
    "finished_at",
    "duration_sec",
    "window_from",
    "window_to",
    "items_extracted",
    "raw_rows_inserted",
    "quarantine_rows",
    "max_ingested_at",
    "error_summary",
)

# Maps each mart row count to the run table column that stores it.
MART_ROW_COUNTERS = {
    "snapshot_rows": "items_extracted",
    "market_rows": "raw_rows_inserted",
    "employer_rows": "quarantine_rows",
}


def run_rules() -> Rules:
    """Return the validation rules for run records."""
    return {
        "run_status_domain": ~F.col("run_status").isin(*RUN_STATUSES),
        "run_type_domain": ~F.col("run_type").isin(*RUN_TYPES),
    }


def normalize_run_type(run_type: Column) -> Column:
    """Lowercase the run type, defaulting unknown values to `scheduled`."""
    return F.when(F.lower(run_type).isin(*RUN_TYPES), F.lower(run_type)).otherwise(
        SCHEDULED
    )


def sanitize_run_id(run_id: Column) -> Column:
    """Replace characters in the run ID that are unsafe in file names with '_'."""
    return F.regexp_replace(run_id, r"[^\p{L}\p{N}_-]", "_")


def duration_sec(end: Column) -> Column:
    """Return whole seconds from `started_at` to `end`, clamped at 0 to handle clock skew."""
    return F.greatest(seconds_between(F.col("started_at"), end), F.lit(0))


def quality_label(run_status: Column) -> Column:
    """Map a run status to its dashboard label."""
    label = F.when(run_status == SUCCESS, "ok").when(run_status == PARTIAL, "warning")
    return label.otherwise("failed")


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls and add missing columns using the given defaults."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: F.coalesce(name, v) if name in existing_cols else v
            for name, v in defaults.items()
        }
    )


def get_latest_attempts(task_attempts: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Pivot to one row per run, with the `task_state` and `outputs` of each task's last attempt."""
    task = F.col("task_id")
    result = F.struct("task_state", "outputs")
    return (
        task_attempts.filter(task.isin(*tasks))
        .groupBy("run_id")
        .agg(
            *(
                F.max_by(result, F.when(task == t, F.col("try_number"))).alias(t)
                for t in tasks
            )
        )
    )


def failed_tasks(tasks: Sequence[str]) -> Column:
    """Return failed task IDs in the given order, using the columns from `get_latest_attempts`."""
    return non_null_array(
        *(F.when(F.col(f"{t}.task_state").isin(*FAILED_TASK_STATES), t) for t in tasks)
    )


def apply_writes(
    writes: DataFrame, existing_runs: DataFrame | None = None
) -> DataFrame:
    """Upsert `writes` into the existing run records in `write_id` order and return the result.

    Writes that violate `run_rules` are dropped. Each column takes its value from the last write
    allowed to set it, so a single aggregation replaces a sequential replay.
    """
    records = filter_valid_rows(writes, run_rules()).select(
        *RUN_RECORD_COLUMNS, F.lit(1).alias("write_count"), "write_id"
    )
    if existing_runs is not None:
        records = records.unionByName(existing_runs, allowMissingColumns=True)
    # Existing records have a null `write_id`; wrapping it in a struct sorts them before all writes.
    sort_key = F.struct("write_id")
    non_mart_cols = [
        name
        for name in RUN_RECORD_COLUMNS
        if name not in ("run_id", *MART_WRITE_COLUMNS)
    ]
    last_full_write = F.max_by(
        F.struct(*non_mart_cols), F.when(F.col("dag_id") != MART_DAG, sort_key)
    )
    return (
        records.groupBy("run_id")
        .agg(
            F.max_by(F.struct(*MART_WRITE_COLUMNS), sort_key).alias("last"),
            F.coalesce(
                last_full_write, F.min_by(F.struct(*non_mart_cols), sort_key)
            ).alias("whole"),
            F.sum("write_count").alias("write_count"),
        )
        .select("run_id", "last.*", "whole.*", "write_count")
        .select(*RUN_RECORD_COLUMNS, "write_count")
    )


def build_run_log(runs: DataFrame) -> DataFrame:
    """Return region loop and mart runs, with counters aliased to their mart row count names."""
    return runs.filter(F.col("dag_id").isin(REGION_LOOP_DAG, MART_DAG)).select(
        "run_id",
        "dag_id",
        "run_status",
        quality_label(F.col("run_status")).alias("quality_label"),
        "started_at",
        "finished_at",
        "duration_sec",
        "window_from",
        "window_to",
        *(F.col(counter).alias(name) for name, counter in MART_ROW_COUNTERS.items()),
        "error_summary",
    )


def count_runs_per_day(runs: DataFrame) -> DataFrame:
    """Count runs by the business day they started on, DAG and status."""
    day = business_day(F.col("started_at")).alias("dt")
    return runs.groupBy(day, "dag_id", "run_status").agg(F.count("*").alias("runs"))
