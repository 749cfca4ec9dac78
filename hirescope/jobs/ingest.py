"""Ingest job: load landed pages into the journal and quarantine tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_fields import with_json_fields
from hirescope.functions.times import parse_setting_time
from hirescope.ingest.journal import (
    build_journal_rows,
    find_new_versions,
    quarantine_rows,
    with_outcome,
    with_raw_ids,
    summarise_writes,
)
from hirescope.ingest.pages import parse_page_records
from hirescope.ingest.run_status import with_ingest_status, with_request_log
from hirescope.jobs.run_records import (
    Run,
    recording_ingest_failure,
    upsert_changed_ingest_runs,
)
from hirescope.operators.cards import create_single_row_df, union_by_name
from hirescope.session import run_in_parallel
from hirescope.sources.schemas import (
    FETCH_LOG,
    INGESTED_PAGES,
    JOURNAL,
    QUARANTINE,
    RECORD_COUNTERS,
    SCHEDULER_RUNS,
    TableSpec,
)
from hirescope.sources.scratch import materialize, scratch_scope
from hirescope.sources.warehouse import Release, Transaction, Warehouse

log = logging.getLogger(__name__)

_ERROR_CODE = "INGEST_FAILED"


def ingest_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    run: Run | None = None,
    fetch_log: DataFrame | None = None,
) -> DataFrame:
    """Ingest new pages and return the run records that were inserted or updated.

    The journal, quarantine and ingested-pages tables are committed atomically. Each run's record
    is then aggregated from all its pages so far and its `fetch_log` entries, which capture
    throttling, safety stops and runs without pages. A run record therefore changes only when
    the run has new data. Replayed pages are not parsed; their valid records are counted as
    skipped under the current run.
    """
    run, before = run or Run(), warehouse.release()
    find_pending_runs = partial(_find_runs_with_new_pages, pages, before, run)
    with scratch_scope(warehouse.spark):
        with (
            recording_ingest_failure(warehouse, run, _ERROR_CODE, find_pending_runs),
            warehouse.update(before) as update,
        ):
            new_pages, replayed_pages = store_pages(update, pages)
            affected_runs = union_by_name(new_pages, replayed_pages).select("run_id")
            if fetch_log is not None:
                append_deduplicated(update, FETCH_LOG, fetch_log)
                affected_runs = affected_runs.union(fetch_log.select("run_id"))

        def upsert_run_records(records: Transaction) -> DataFrame:
            counters = compute_run_counters(records, affected_runs)
            if before.holds(INGESTED_PAGES):
                counters = union_by_name(
                    counters,
                    _compute_replay_counters(
                        records, replayed_pages, affected_runs, run
                    ),
                )
            return upsert_changed_ingest_runs(
                records, with_ingest_status(counters), run
            )

        return warehouse.apply(upsert_run_records)


def store_pages(
    update: Transaction, pages: DataFrame, page_keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Store records from new pages and return summaries of the new and the replayed pages.

    If `page_keys` is provided, `pages` is scanned only once.
    """
    replayed_pages = update.read_matching(
        INGESTED_PAGES, pages if page_keys is None else page_keys
    )
    if update.holds(INGESTED_PAGES):
        replayed_pages = materialize(replayed_pages)
        pages = pages.join(replayed_pages, list(INGESTED_PAGES.key), "left_anti")
    outcomes = store_records(
        update, materialize(parse_page_records(pages, keep_empty_pages=True))
    )
    page_columns = ["source_system", "page_readable", "http_status", "request_params"]
    window_fields = {"window_from": "modifiedFrom", "window_to": "modifiedTo"}
    summaries = with_json_fields(
        summarise_writes(outcomes, [*INGESTED_PAGES.key, *page_columns]),
        "request_params",
        window_fields,
    ).withColumns({name: parse_setting_time(F.col(name)) for name in window_fields})
    return update.append(INGESTED_PAGES, summaries), replayed_pages


def store_records(update: Transaction, records: DataFrame) -> DataFrame:
    """Append new versions and new rejected records, and return all records with their `outcome`.

    `records` is scanned several times and should be materialized. New records are identified
    by key alone, without reading stored payloads.
    """

    def append_versions() -> DataFrame:
        new_versions = materialize(find_new_versions(records, update))
        update.append(
            JOURNAL, build_journal_rows(records, with_raw_ids(new_versions, update))
        )
        return new_versions

    new_versions, _ = run_in_parallel(
        update.spark, append_versions, lambda: quarantine(update, records)
    )
    return with_outcome(records, new_versions)


def quarantine(update: Transaction, records: DataFrame) -> DataFrame:
    """Append invalid records that are not already quarantined, matching on page and position."""
    return _append_missing_rows(update, QUARANTINE, quarantine_rows(records))


def append_deduplicated(
    update: Transaction, table: TableSpec, rows: DataFrame
) -> DataFrame:
    """Deduplicate log rows by the table's key and append those not already stored."""
    return _append_missing_rows(update, table, rows.dropDuplicates(list(table.key)))


def compute_run_counters(release: Release, runs: DataFrame) -> DataFrame:
    """Compute counters for the given runs from all their stored pages and fetch log entries."""
    page_totals = aggregate_page_totals(
        release.read_matching(INGESTED_PAGES, runs, ["run_id"])
    )
    if not release.holds(FETCH_LOG):
        return page_totals
    log_entries = release.read_matching(FETCH_LOG, runs, ["run_id"])
    return with_request_log(page_totals, log_entries, release.read(SCHEDULER_RUNS))


def aggregate_page_totals(ingested_pages: DataFrame) -> DataFrame:
    """Aggregate page counts, the requested window and write metrics per run."""
    return ingested_pages.groupBy("run_id").agg(
        F.count("*").alias("requests_total"),
        F.count_if(F.col("http_status") < 400).alias("requests_success"),
        F.count_if(~F.col("page_readable")).alias("parse_error_count"),
        *(F.sum(name).alias(name) for name in RECORD_COUNTERS),
        *(
            F.max(name).alias(name)
            for name in ("max_source_modified_at", "max_ingested_at", "window_to")
        ),
        *(F.min(name).alias(name) for name in ("source_system", "window_from")),
    )


def _append_missing_rows(
    update: Transaction, table: TableSpec, rows: DataFrame
) -> DataFrame:
    existing_rows = update.read_matching(table, rows)
    return update.append(table, rows.join(existing_rows, list(table.key), "left_anti"))


def _compute_replay_counters(
    release: Release, replayed_pages: DataFrame, affected_runs: DataFrame, run: Run
) -> DataFrame:
    """Return the current run's counters for replayed pages, or no rows if it is also a fetch run."""
    valid_count = F.col("raw_rows_inserted") + F.col("raw_rows_skipped_conflict")
    counters = replayed_pages.groupBy(F.lit(run.run_id).alias("run_id")).agg(
        F.sum(valid_count).alias("items_extracted"),
        F.sum(valid_count).alias("raw_rows_skipped_conflict"),
        F.max("max_source_modified_at").alias("max_source_modified_at"),
    )
    run_fetches = union_by_name(affected_runs, release.read(INGESTED_PAGES)).filter(
        F.col("run_id") == run.run_id
    )
    return counters if run_fetches.isEmpty() else counters.limit(0)


def _find_runs_with_new_pages(pages: DataFrame, before: Release, run: Run) -> DataFrame:
    """Return the runs that fetched new pages, or the current run if none exist or the read fails."""
    try:
        new_pages = pages.join(
            before.read(INGESTED_PAGES), list(INGESTED_PAGES.key), "left_anti"
        )
        runs = materialize(
            new_pages.groupBy("run_id").agg(
                F.min("source_system").alias("source_system")
            )
        )
        if not runs.isEmpty():
            return runs
    except Exception:
        log.warning(
            "the landed pages cannot be read; recording run %s as failed", run.run_id
        )
    return create_single_row_df(pages.sparkSession, run_id=run.run_id)
