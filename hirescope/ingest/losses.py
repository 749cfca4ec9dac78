"""Detect ingest data loss: records that never landed and rejected records never recovered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.merge import build_key_filter
from hirescope.sources.schemas import RECORD_POSITION_KEY, VERSION_KEY
from hirescope.sources.scratch import materialize
from hirescope.state.versions import with_event_time

# Reported totals at or above this threshold are not valid vacancy counts.
IMPLAUSIBLE_TOTAL = 10**18


def reconcile_record_counts(
    runs: DataFrame,
    records: DataFrame,
    stop_reasons: DataFrame,
    watermark_changes: DataFrame,
) -> DataFrame:
    """Compare the source's reported total with the landed record count for each ingest run.

    `records` must include empty pages. An incomplete run that still advanced its watermark is
    marked 'watermark_passed': no later run will request its window, so it needs a backfill.
    """
    total = F.col("meta_total")
    record_counts = records.groupBy("run_id").agg(
        F.max(F.when((total >= 0) & (total < IMPLAUSIBLE_TOTAL), total)).alias(
            "announced_total"
        ),
        F.count("position").alias("landed_records"),
    )
    watermark_advances = watermark_changes.selectExpr(
        "changed_by_run_id as run_id", "true as has_moved"
    )
    missing_count = F.col("announced_total") - F.col("landed_records")
    verdict = (
        F.when(missing_count.isNull(), "unknown")
        .when(missing_count <= 0, "complete")
        .when(F.col("has_moved"), "watermark_passed")
        .otherwise("short")
    )
    return (
        runs.join(record_counts, "run_id", "left")
        .join(stop_reasons, "run_id", "left")
        .join(watermark_advances, "run_id", "left")
        .select(
            *(
                "run_id",
                "source_system",
                "conf.region_code",
                "window_from",
                "window_to",
            ),
            "stop_reason",
            "announced_total",
            F.zeroifnull("landed_records").alias("landed_records"),
            F.when(missing_count < 0, 0)
            .otherwise(missing_count)
            .alias("missing_records"),
            verdict.alias("verdict"),
        )
    )


def triage_rejected_records(
    rejected_records: DataFrame, journal: DataFrame
) -> DataFrame:
    """Classify each rejected record by whether the journal has the same or a newer version.

    Vacancies with a `verdict` of 'missing' or 'stale' must be refetched. Payloads are not read.
    """
    versions = materialize(
        with_event_time(journal)
        .select(*VERSION_KEY, "event_at")
        .transform(build_key_filter(rejected_records, ["vacancy_id"]))
    )
    latest_events = versions.groupBy("vacancy_id").agg(
        F.max("event_at").alias("latest_event_at")
    )
    existing_versions = versions.select(
        *VERSION_KEY, F.lit(True).alias("is_stored")
    ).distinct()
    record_at = F.coalesce("source_modified_at", "fetched_at")
    has_id = F.isnotnull("vacancy_id")
    verdict = (
        F.when(~has_id, "unidentified")
        .when(F.col("is_stored"), "stored")
        .when(F.col("latest_event_at").isNull(), "missing")
        .when(F.col("latest_event_at") >= record_at, "superseded")
        .otherwise("stale")
    )
    # Null join keys are common and would skew the joins, so union those records in afterwards.
    return (
        rejected_records.filter(has_id)
        .join(latest_events, "vacancy_id", "left")
        .join(existing_versions, list(VERSION_KEY), "left")
        .unionByName(rejected_records.filter(~has_id), allowMissingColumns=True)
        .select(
            *RECORD_POSITION_KEY,
            *("run_id", "vacancy_id", "error_reason"),
            record_at.alias("record_at"),
            "latest_event_at",
            verdict.alias("verdict"),
        )
    )
