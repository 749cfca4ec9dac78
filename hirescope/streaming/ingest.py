"""Streaming queries over the API pages and request log landed by the feed client."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions.times import hour_start, utc_now
from hirescope.functions.vacancy import region_norm
from hirescope.ingest.fetch_log import count_errors_by_window
from hirescope.ingest.pages import unpack_pages, validate_records
from hirescope.ingest.run_status import (
    summarise_scheduled_ingest_runs,
    with_ingest_status,
)
from hirescope.jobs.ingest import (
    append_deduplicated,
    aggregate_page_totals,
    compute_run_counters,
    store_pages,
)
from hirescope.jobs.run_records import Run, upsert_changed_ingest_runs
from hirescope.jobs.versions import filter_unprocessed_rows
from hirescope.monitoring.runs import INGEST_DAG
from hirescope.operators.cards import union_by_name
from hirescope.session import run_in_parallel
from hirescope.sources.schemas import (
    ERROR_WINDOWS,
    FETCH_LOG,
    HOURLY_VOLUMES,
    INGESTED_PAGES,
    JOURNAL,
    MARKET_VERSIONS,
    RECORD_KEY,
    PIPELINE_RUNS,
    TASK_ATTEMPTS,
    VERSION_KEY,
)
from hirescope.sources.scratch import materialize, scratch_scope
from hirescope.sources.warehouse import Transaction, Warehouse
from hirescope.streaming.journal import closures_batch, market_batch, state_batch
from hirescope.streaming.runner import start_stream, pre_deduplicate_partitions


def start_ingest(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append new versions to the journal and quarantine rejected records, exactly once.

    Rows are deduplicated against the stored tables, so the stream is stateless and can share
    a journal with the batch jobs.
    """
    return start_stream("ingest", pages, warehouse, ingest_batch, interval)


def ingest_batch(update: Transaction, pages: DataFrame) -> None:
    """Store the records from one micro-batch of pages and upsert the affected run records."""
    new_pages, _ = store_pages(update, pages)
    upsert_changed_ingest_runs(
        update, with_ingest_status(compute_run_counters(update, new_pages)), Run()
    )


def start_run_records_stream(
    pages: DataFrame,
    fetch_log: DataFrame,
    task_attempts: DataFrame,
    scheduler_runs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Ingest pages and maintain a run record for each of the scheduler's ingest runs.

    `pages`, `fetch_log` and `task_attempts` are streams whose rows may arrive in any order. Each
    row is stored once and a run's record is recomputed from all of its stored rows, so late data
    is included and duplicates are not double-counted. Unfinished runs are measured up to `now`,
    which defaults to the micro-batch's processing time.
    """
    streams = {"page": pages, "line": fetch_log, "attempt": task_attempts}
    events = union_by_name(
        *(
            df.select(F.struct("*").alias(event_type))
            for event_type, df in streams.items()
        )
    )
    runs = scheduler_runs.filter(F.col("dag_id") == INGEST_DAG)
    # Create missing run records up front to cover runs that never receive any events.
    with scratch_scope(warehouse.spark):
        warehouse.apply(
            lambda update: _update_run_records(
                update,
                runs.join(update.read(PIPELINE_RUNS), "run_id", "left_anti"),
                now,
            )
        )
    apply_batch = partial(run_records_batch, scheduler_runs=runs, now=now)
    return start_stream("run_records", events, warehouse, apply_batch, interval)


def run_records_batch(
    update: Transaction,
    events: DataFrame,
    scheduler_runs: DataFrame,
    now: datetime | None,
) -> None:
    """Store a micro-batch of `page`, log `line` and task `attempt` events and update run records."""
    # Page bodies dominate the batch size and are read only once, so do not materialize them.
    event_metadata = materialize(
        events.withColumn("page", F.col("page").dropFields("body"))
    )

    def select_events(event_type: str, df: DataFrame = event_metadata) -> DataFrame:
        return df.filter(F.isnotnull(f"{event_type}.run_id")).select(f"{event_type}.*")

    appended_dfs = run_in_parallel(
        update.spark,
        lambda: store_pages(
            update, select_events("page", events), select_events("page")
        )[0],
        lambda: append_deduplicated(update, FETCH_LOG, select_events("line")),
        lambda: append_deduplicated(update, TASK_ATTEMPTS, select_events("attempt")),
    )
    affected_run_ids = union_by_name(*(df.select("run_id") for df in appended_dfs))
    _update_run_records(
        update,
        scheduler_runs.join(affected_run_ids.distinct(), "run_id", "left_semi"),
        now,
    )


def _update_run_records(
    update: Transaction, scheduler_runs: DataFrame, now: datetime | None
) -> None:
    runs = materialize(scheduler_runs)
    pages, fetch_log, attempts = (
        update.read(table).join(runs, "run_id", "left_semi")
        for table in (INGESTED_PAGES, FETCH_LOG, TASK_ATTEMPTS)
    )
    run_records = summarise_scheduled_ingest_runs(
        runs, fetch_log, attempts, aggregate_page_totals(pages), now or utc_now()
    )
    upsert_changed_ingest_runs(update, run_records, Run())


def start_cycle(
    pages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    date_to: date | None = None,
) -> StreamingQuery:
    """Ingest pages and update the state, closures and market mart in the same transaction.

    Versions added to the journal by other writers are processed with the next micro-batch.
    """

    def apply_batch(update: Transaction, batch_df: DataFrame) -> None:
        ingest_batch(update, batch_df)
        versions = filter_unprocessed_rows(
            update.read(JOURNAL), update, MARKET_VERSIONS
        )
        run_in_parallel(
            update.spark,
            lambda: state_batch(update, versions),
            lambda: closures_batch(update, versions),
            lambda: market_batch(update, versions, date_to),
        )

    return start_stream("cycle", pages, warehouse, apply_batch, interval)


def start_hourly_volumes(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts record and version counts per region and modification hour."""
    return start_stream(
        "hourly_volumes",
        compute_hourly_volumes(pages),
        warehouse,
        lambda update, counts: update.upsert(HOURLY_VOLUMES, counts),
        interval,
    )


def compute_hourly_volumes(pages: DataFrame) -> DataFrame:
    """Count valid records and distinct versions per region and hour, for batch or streaming input.

    Streaming aggregations do not support exact distinct counts. Instead, each record is exploded
    into two rows, one with its record key and one with its version key, and these rows are
    deduplicated before counting.
    """
    dedup_keys = {
        **{name: F.when(F.col("for_record"), F.col(name)) for name in RECORD_KEY},
        **{name: F.when(~F.col("for_record"), F.col(name)) for name in VERSION_KEY},
    }
    exploded_keys = (
        validate_records(unpack_pages(pages))
        .filter(F.col("is_valid") & F.col("source_modified_at").isNotNull())
        .select(
            hour_start(F.col("source_modified_at")).alias("hour_start"),
            region_norm(F.col("region_code_raw")).alias("region_norm"),
            *dedup_keys,
        )
        .withColumn("for_record", F.explode(F.lit([True, False])))
        .withColumns(dedup_keys)
    )
    return (
        pre_deduplicate_partitions(exploded_keys)
        .dropDuplicates()
        .groupBy("hour_start", "region_norm")
        .agg(
            F.count("page_id").alias("record_count"),
            F.count("vacancy_id").alias("version_count"),
        )
    )


def start_error_windows(
    fetch_log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain request and failure counts per sliding window, without dropping late data."""
    return start_stream(
        "error_windows",
        count_errors_by_window(pre_deduplicate_partitions(fetch_log)),
        warehouse,
        lambda update, windows: update.upsert(ERROR_WINDOWS, windows),
        interval,
    )
