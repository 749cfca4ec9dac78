"""Regional job: ingest each region incrementally from its watermark, then advance the watermark."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import prefix_with_label
from hirescope.functions.vacancy import region_norm
from hirescope.ingest import watermarks
from hirescope.ingest.journal import summarise_writes
from hirescope.ingest.pages import parse_page_records
from hirescope.ingest.watermarks import REGION_KEY
from hirescope.jobs.ingest import store_records
from hirescope.jobs.run_records import Run, record_ingest_runs, recording_ingest_failure
from hirescope.monitoring.runs import DEFAULT_SOURCE, REGION_SUFFIX
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.cards import create_single_row_df, union_by_name
from hirescope.session import run_in_parallel
from hirescope.sources.schemas import WATERMARK_HISTORY, WATERMARKS
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Release, Transaction, Warehouse

log = logging.getLogger(__name__)

_ERROR_CODE = "REGIONAL_INGEST_FAILED"
_COUNTS = ["items_extracted", "raw_rows_inserted", "raw_rows_skipped_conflict"]


@dataclass(frozen=True)
class RegionalIngestResult:
    """Per-region windows and counters, and the window end for the downstream mart run."""

    regions: DataFrame
    raw_window_to: datetime


def ingest_regions(
    warehouse: Warehouse,
    pages: DataFrame,
    now: datetime,
    *,
    regions: Sequence[str] = (),
    safety_lag_sec: int = watermarks.DEFAULT_SAFETY_LAG_SEC,
    default_watermark: datetime = watermarks.DEFAULT_WATERMARK,
    run: Run | None = None,
) -> RegionalIngestResult:
    """Ingest the given regions, or all regions with a watermark or a record, in one batch.

    Versions, watermarks and watermark history are published atomically, so a watermark never
    advances past unwritten versions. If the batch fails, the regions are retried sequentially:
    those before the failing region stay committed, the rest are recorded as failed, and the error
    is raised. Invalid records cannot be reliably assigned to a region's window, so they are all
    quarantined and excluded from the per-region counters.
    """
    run = run or Run()
    window_end = watermarks.get_safe_window_end(now, safety_lag_sec)
    base_release = warehouse.release()

    with recording_ingest_failure(
        warehouse, run, _ERROR_CODE, lambda: create_single_row_df(base_release.spark)
    ):
        region_code = region_norm(F.col("region_code_raw"))
        records = materialize(
            parse_page_records(pages).withColumn("region_code", region_code)
        )
        stored_watermarks = base_release.read(WATERMARKS)
        target_regions = _resolve_regions(
            records.filter("is_valid"), stored_watermarks, regions, run
        )
        windows = materialize(
            watermarks.build_region_windows(
                watermarks.with_watermark(
                    target_regions, stored_watermarks, default_watermark
                ),
                window_end,
            ).withColumn("run_id", _build_regional_run_id(run))
        )

    def ingest_windows(batch_windows: DataFrame, release: Release) -> DataFrame:
        candidates = batch_windows.withColumns(
            {"started_at": F.lit(now), "offered": F.col("window_to")}
        )
        candidates = candidates.select(*REGION_KEY, "run_id", "started_at", "offered")
        with warehouse.update(release) as update:
            counters, _ = run_in_parallel(
                base_release.spark,
                lambda: _store_windows(update, records, batch_windows),
                lambda: advance_watermarks(update, candidates, default_watermark),
            )
        return counters

    try:
        results = [ingest_windows(windows, base_release)]
    except Exception:
        if windows.isEmpty():
            raise
        log.exception(
            "the regions of run %s failed together; trying them in turn", run.run_id
        )
        results = []
        for (run_id,) in windows.select("run_id").orderBy("run_id").toLocalIterator():
            get_pending_windows = partial(windows.where, F.col("run_id") >= run_id)
            with recording_ingest_failure(
                warehouse, run, _ERROR_CODE, get_pending_windows
            ):
                counters = ingest_windows(
                    windows.filter(F.col("run_id") == run_id), warehouse.release()
                )
            record_ingest_runs(warehouse, counters, run)
            results.append(counters)
    else:
        record_ingest_runs(warehouse, results[0], run)
    return RegionalIngestResult(union_by_name(*results), window_end)


def advance_watermarks(
    update: Transaction,
    candidates: DataFrame,
    default: datetime = watermarks.DEFAULT_WATERMARK,
) -> DataFrame:
    """Apply candidate watermarks, append the actual changes to the history, and return them."""
    changes = materialize(
        watermarks.compute_watermark_changes(
            candidates, update.read(WATERMARKS), default
        )
    )
    run_in_parallel(
        update.spark,
        lambda: update.append(WATERMARK_HISTORY, changes),
        lambda: update.upsert(WATERMARKS, watermarks.get_final_watermarks(changes)),
    )
    return changes


def _store_windows(
    update: Transaction, records: DataFrame, windows: DataFrame
) -> DataFrame:
    """Store the records within each region's window and return the windows with counters."""
    in_window = F.col("source_modified_at").between(
        F.col("window_from"), F.col("window_to")
    )
    valid_records = records.filter("is_valid").drop("run_id")
    window_records = valid_records.join(
        broadcast_if_small(windows), list(REGION_KEY)
    ).filter(in_window)
    outcomes = store_records(
        update, union_by_name(window_records, records.filter(~F.col("is_valid")))
    )
    write_counts = summarise_writes(outcomes.filter("is_valid"), REGION_KEY)
    return materialize(
        windows.join(write_counts, list(REGION_KEY), "left").fillna(0, _COUNTS)
    )


def _resolve_regions(
    records: DataFrame, stored_watermarks: DataFrame, regions: Sequence[str], run: Run
) -> DataFrame:
    region_keys = union_by_name(
        records, watermarks.get_stored_watermarks(stored_watermarks)
    ).select(*REGION_KEY)
    if regions:
        codes = F.transform(F.lit(list(regions)), region_norm)
        run_source = create_single_row_df(
            records.sparkSession, source_system=run.source_system
        )
        region_keys = union_by_name(
            region_keys.filter(F.array_contains(codes, F.col("region_code"))),
            run_source.withColumn("region_code", F.explode(codes)),
        )
    return region_keys.distinct()


def _build_regional_run_id(run: Run) -> Column:
    """Build the run ID for a source and region, omitting the source if it is the default."""
    source_suffix = prefix_with_label(
        "__", F.nullif("source_system", F.lit(DEFAULT_SOURCE))
    )
    return F.concat_ws(
        "", F.lit(run.run_id), source_suffix, F.lit(REGION_SUFFIX), "region_code"
    )
