"""Datasets for landed API pages, their records and the jobs that ingest them into the journal."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.ingest.journal import (
    INSERTED,
    compute_fingerprints,
    find_new_versions,
    with_outcome,
    summarise_writes,
)
from hirescope.ingest.losses import triage_rejected_records
from hirescope.ingest.pages import (
    extract_records,
    parse_page_records,
    extract_record_metadata,
)
from hirescope.jobs.backfill import backfill
from hirescope.jobs.ingest import ingest_pages, quarantine, store_records
from hirescope.jobs.regional import ingest_regions
from hirescope.operators.cards import union_by_name
from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.sources.landing import land_archive
from hirescope.sources.lookup import find_versions
from hirescope.sources.schemas import (
    JOURNAL,
    API_PAGES,
    RECORD_POSITION_KEY,
    VERSION_KEY,
    WATERMARKS,
)
from hirescope.sources.scratch import materialize, scratch_scope


def page_records_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed pages into one row per vacancy record, with page metadata."""
    return extract_records(Inputs(spark, data_dir).read(API_PAGES)).select(
        *RECORD_POSITION_KEY,
        "run_id",
        "fetched_at",
        "source_system",
        "meta_total",
        "record_id",
        "date_modify",
        "payload",
    )


def page_records_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's required fields and validation result, quarantining invalid records."""
    inputs = Inputs(spark, data_dir)
    payload_if_invalid = F.when(~F.col("is_valid"), F.col("payload"))
    records = materialize(
        parse_page_records(inputs.read(API_PAGES)).withColumn(
            "payload", payload_if_invalid
        )
    )
    with inputs.working_copy().update() as update:
        quarantine(update, records)
    return records.select(
        *RECORD_POSITION_KEY,
        "vacancy_id",
        "source_modified_at_raw",
        "source_modified_at",
        "region_code_raw",
        "is_valid",
        "error_type",
        "error_reason",
    )


def append_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid records, and return the stored rows without their payloads."""
    inputs = Inputs(spark, data_dir)
    with inputs.working_copy().update() as update:
        return quarantine(update, parse_page_records(inputs.read(API_PAGES))).drop(
            "payload", "fetched_by"
        )


def payload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each valid record's payload to detect versions resent with different content."""
    return compute_fingerprints(
        parse_page_records(Inputs(spark, data_dir).read(API_PAGES))
    )


def journal_append_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new versions from the landed pages to the journal and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    with inputs.working_copy(JOURNAL).update() as update:
        outcomes = store_records(
            update, materialize(parse_page_records(inputs.read(API_PAGES)))
        )
    return outcomes.filter(F.col("outcome") == INSERTED).select(
        *VERSION_KEY,
        "source_modified_at",
        "region_code_raw",
        "run_id",
        F.col("fetched_at").alias("ingested_at"),
        *RECORD_POSITION_KEY,
    )


def pending_outcomes(inputs: Inputs) -> DataFrame:
    """Dry-run ingestion of the landed pages and return each record's outcome."""
    columns = (*VERSION_KEY, "run_id", "fetched_at", "source_modified_at", "is_valid")
    records = materialize(
        extract_record_metadata(inputs.read(API_PAGES), *columns, "error_reason")
    )
    return with_outcome(records, find_new_versions(records, inputs.release))


def page_write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending journal and quarantine writes per landed page, including malformed pages."""
    summary = summarise_writes(
        pending_outcomes(Inputs(spark, data_dir)), ["page_id", "run_id"]
    )
    return summary.selectExpr(
        "page_id",
        "run_id",
        "items_extracted as items_total",
        "items_extracted - quarantine_rows as raw_candidates",
        "raw_rows_inserted",
        "raw_rows_skipped_conflict",
        "quarantine_rows",
        "max_source_modified_at",
        "max_ingested_at",
    )


def ingest_vacancy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pages in a landing directory, run the ingest job and return per-run metrics."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(JOURNAL)
    with scratch_scope(spark):
        run_metrics = ingest_pages(warehouse, land_archive(inputs, API_PAGES).read())
    return run_metrics.selectExpr(
        "run_id",
        "requests_total as page_count",
        "parse_error_count",
        "items_extracted",
        "raw_rows_inserted",
        "raw_rows_skipped_conflict",
        "quarantine_rows",
        "max_source_modified_at",
        "max_ingested_at",
    )


def idempotent_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages twice and return the replay's inserted and skipped counts per run."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(JOURNAL)
    records = materialize(parse_page_records(inputs.read(API_PAGES)))
    for _delivery in ("first", "replay"):
        with warehouse.update() as update:
            outcomes = store_records(update, records)
    return summarise_writes(outcomes, ["run_id"]).select(
        "run_id", "items_extracted", "raw_rows_inserted", "raw_rows_skipped_conflict"
    )


def regional_incremental_ingest(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.PENDING_NOW
) -> DataFrame:
    """Run the regional job from the stored watermarks; return each region's window and counts."""
    inputs = Inputs(spark, data_dir)
    result = ingest_regions(
        inputs.working_copy(JOURNAL, WATERMARKS), inputs.read(API_PAGES), now
    )
    return result.regions.select(
        "source_system",
        "region_code",
        "watermark_created",
        "window_from",
        "window_to",
        "items_extracted",
        "raw_rows_inserted",
        "raw_rows_skipped_conflict",
    )


def backfill_window(
    spark: SparkSession,
    data_dir: str,
    *,
    window_from: datetime = clock.BACKFILL_FROM,
    window_to: datetime = clock.BACKFILL_TO,
) -> DataFrame:
    """Backfill a time window and return the ingestion outcome of each record in it."""
    inputs = Inputs(spark, data_dir)
    result = backfill(
        inputs.working_copy(JOURNAL), inputs.read(API_PAGES), window_from, window_to
    )
    return result.outcomes.select(
        *RECORD_POSITION_KEY, "vacancy_id", "source_modified_at", "outcome"
    )


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rejected records for data loss against the journal, including pending inserts."""
    inputs = Inputs(spark, data_dir)
    outcomes = pending_outcomes(inputs)
    new_versions = outcomes.filter(F.col("outcome") == INSERTED)
    journal = union_by_name(
        inputs.read(JOURNAL),
        new_versions.withColumnRenamed("fetched_at", "ingested_at"),
    )
    return triage_rejected_records(
        materialize(outcomes.filter("not is_valid")), journal
    )


def journal_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    ingested_from: datetime = clock.RECENT_INGESTS[0],
    ingested_to: datetime = clock.RECENT_INGESTS[1],
    modified_from: datetime = clock.INSPECTED_CHANGES[0],
    modified_to: datetime = clock.INSPECTED_CHANGES[1],
    region_code: str = "6600000000000",
) -> DataFrame:
    """Write the journal and query it by run, ingest time, modified time, region and version key.

    The run lookup uses the last run that wrote to the journal. The version keys come from the
    valid landed records.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    journal = warehouse.replace(JOURNAL, inputs.read(JOURNAL))
    landed_keys = extract_record_metadata(
        inputs.read(API_PAGES), *VERSION_KEY, "is_valid"
    ).filter("is_valid")
    lookups = {
        "run": {"run_id": journal.agg(F.max_by("run_id", "raw_id")).first()[0]},
        "ingested": {"ingested": (ingested_from, ingested_to)},
        "modified": {"modified": (modified_from, modified_to)},
        "region": {"region_code": region_code},
        "version_key": {"version_keys": landed_keys},
    }
    results = (
        find_versions(warehouse.release(), **filters).withColumn(
            "lookup_kind", F.lit(kind)
        )
        for kind, filters in lookups.items()
    )
    return union_by_name(*results).select(
        *("lookup_kind", "raw_id", "run_id", "ingested_at", *VERSION_KEY),
        *("source_modified_at", "region_code_raw", "payload"),
    )
