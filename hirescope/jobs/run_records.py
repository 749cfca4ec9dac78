"""Record job runs, including failed ones, in the run table.

All jobs write to this table, so each run record is committed separately, after the job's data.
This way, a write conflict with a concurrent job never discards that data.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.times import utc_now
from hirescope.ingest.run_status import with_ingest_status
from hirescope.monitoring.runs import (
    DEFAULT_SOURCE,
    INGEST_DAG,
    SCHEDULED,
    apply_writes,
    duration_sec,
    normalize_run_type,
    with_defaults,
)
from hirescope.sources.schemas import RUN_COUNTERS, RUN_RECORD_COLUMNS, PIPELINE_RUNS
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single job run. A retry reuses the `run_id` and overwrites the earlier record."""

    run_id: str = field(default_factory=lambda: f"run-{uuid4()}")
    run_type: str = SCHEDULED
    source_system: str = DEFAULT_SOURCE
    started_at: datetime = field(default_factory=utc_now)

    def then(self, stage: str) -> "Run":
        """Create a run for a downstream stage, starting now and with its own run record."""
        return Run(f"{self.run_id}__{stage}", self.run_type, self.source_system)


def apply_run_writes(warehouse: Warehouse, writes: DataFrame) -> DataFrame:
    """Upsert writes into the run table and return the affected records."""
    return warehouse.apply(
        lambda update: update.upsert(
            PIPELINE_RUNS,
            apply_writes(writes, update.read_matching(PIPELINE_RUNS, writes)),
        )
    )


def record_runs(
    warehouse: Warehouse, records: DataFrame, run: Run, dag_id: str
) -> DataFrame:
    """Upsert one run record per row, filling missing fields from `run` or with 0 or null."""
    return apply_run_writes(warehouse, _to_run_writes(records, run, dag_id))


def upsert_changed_ingest_runs(
    update: Transaction, records: DataFrame, run: Run
) -> DataFrame:
    """Upsert and return only the run records that are new or whose results have changed."""
    # Exclude the job-supplied run type and timings from change detection.
    ignored_columns = ("run_type", "started_at", "finished_at", "duration_sec")
    comparison_key = F.struct(
        *(name for name in RUN_RECORD_COLUMNS if name not in ignored_columns)
    )
    writes = _to_run_writes(records, run, INGEST_DAG)
    existing = None
    if update.holds(PIPELINE_RUNS):
        writes = materialize(writes.select(*RUN_RECORD_COLUMNS, "write_id"))
        existing = update.read_matching(PIPELINE_RUNS, writes)
        existing_keys = existing.select(comparison_key.alias("findings"))
        writes = writes.withColumn("findings", comparison_key).join(
            existing_keys, "findings", "left_anti"
        )
        existing = existing.join(writes, "run_id", "left_semi")
    return update.upsert(PIPELINE_RUNS, apply_writes(writes, existing))


def _to_run_writes(records: DataFrame, run: Run, dag_id: str) -> DataFrame:
    defaults = {
        **{
            name: F.lit(None).cast(PIPELINE_RUNS.columns[name])
            for name in RUN_RECORD_COLUMNS
        },
        **dict.fromkeys((*RUN_COUNTERS, "write_id"), F.lit(0)),
        "run_id": F.lit(run.run_id),
        "dag_id": F.lit(dag_id),
        "run_type": normalize_run_type(F.lit(run.run_type)),
        "source_system": F.lit(run.source_system),
        "started_at": F.lit(run.started_at),
    }
    if "finished_at" not in records.columns:
        defaults["finished_at"] = F.lit(utc_now())
    duration = F.coalesce("duration_sec", duration_sec(F.col("finished_at")))
    return with_defaults(records, defaults).withColumn("duration_sec", duration)


def record_ingest_runs(
    warehouse: Warehouse, counters: DataFrame, run: Run
) -> DataFrame:
    """Derive each ingest run's status from its counters and upsert its record."""
    return record_runs(warehouse, with_ingest_status(counters), run, INGEST_DAG)


@contextmanager
def recording_ingest_failure(
    warehouse: Warehouse,
    run: Run,
    error_code: str,
    get_affected_runs: Callable[[], DataFrame],
) -> Iterator[None]:
    """If the block raises, record the affected runs as failed and re-raise the exception."""
    try:
        yield
    except Exception as error:
        first_line = str(error).strip().partition("\n")[0]
        message = f"error_code={error_code} {type(error).__name__}: {first_line}"
        try:
            record_ingest_runs(
                warehouse,
                get_affected_runs().withColumn("failures", F.lit([message])),
                run,
            )
        except Exception:
            log.exception("could not record the failure of run %s", run.run_id)
        raise
