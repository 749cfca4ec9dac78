"""Backfill job: replay a modification-time window into the journal."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.ingest.journal import find_new_versions, with_outcome, summarise_writes
from hirescope.ingest.pages import filter_source_window, parse_page_records
from hirescope.ingest.run_status import STOP_REQUESTED, with_ingest_status
from hirescope.jobs.ingest import store_records
from hirescope.jobs.run_records import Run, record_ingest_runs, recording_ingest_failure
from hirescope.monitoring.runs import BACKFILL
from hirescope.operators.cards import union_by_name
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Warehouse

DEFAULT_RECORDS_PER_COMMIT = 500_000_000


@dataclass(frozen=True)
class BackfillResult:
    """The `outcome` of each processed record and a single-row summary of counters and status."""

    outcomes: DataFrame
    summary: DataFrame


def backfill(
    warehouse: Warehouse,
    pages: DataFrame,
    window_from: datetime,
    window_to: datetime,
    *,
    regions: Sequence[str] = (),
    run: Run | None = None,
    dry_run: bool = False,
    stop_requested: Callable[[], bool] = lambda: False,
    records_per_commit: int = DEFAULT_RECORDS_PER_COMMIT,
) -> BackfillResult:
    """Ingest records modified within the window without advancing any watermark.

    Whole pages are committed in arrival order, in batches of about `records_per_commit` records.
    A stop request takes effect between batches and marks the run 'partial'; rerunning completes
    the window. A dry run computes the same outcomes without modifying the warehouse.
    """
    run = replace(run or Run(), run_type=BACKFILL)
    in_window = filter_source_window(
        parse_page_records(pages), window_from, window_to, regions
    )
    in_window = in_window.withColumn("run_id", F.lit(run.run_id))
    batch_outcomes = [in_window.withColumn("outcome", F.lit("")).limit(0)]

    def compute_counters(stop_reason: str | None = None) -> DataFrame:
        return summarise_writes(union_by_name(*batch_outcomes), []).withColumns(
            {
                "window_from": F.lit(window_from),
                "window_to": F.lit(window_to),
                "stop_reason": F.lit(stop_reason).cast("string"),
            }
        )

    if dry_run:
        records = materialize(in_window.drop("payload"))
        batch_outcomes.append(
            with_outcome(records, find_new_versions(records, warehouse.release()))
        )
        return BackfillResult(
            batch_outcomes[-1], with_ingest_status(compute_counters())
        )

    stop_reason = None
    with recording_ingest_failure(
        warehouse, run, "BACKFILL_RUNTIME_ERROR", compute_counters
    ):
        records = materialize(in_window)
        for batch_filter in _build_page_range_filters(records, records_per_commit):
            if stop_requested():
                stop_reason = STOP_REQUESTED
                break
            with warehouse.update() as update:
                outcomes = store_records(update, records.filter(batch_filter))
            batch_outcomes.append(outcomes)
    return BackfillResult(
        union_by_name(*batch_outcomes),
        record_ingest_runs(warehouse, compute_counters(stop_reason), run),
    )


def _build_page_range_filters(records: DataFrame, size: int) -> list[Column]:
    """Build filters for ascending `page_id` ranges of about `size` records, keeping pages whole."""
    page_id = F.col("page_id")
    num_batches = ceil(records.count() / size)
    if num_batches <= 1:
        return [F.lit(True)]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = sorted(
        set(records.select(F.percentile_approx(page_id, quantiles)).first()[0])
    )
    inner_filters = [
        (page_id > low) & (page_id <= high) for low, high in pairwise(boundaries)
    ]
    return [page_id <= boundaries[0], *inner_filters, page_id > boundaries[-1]]
