"""Classify validated records by write outcome and build journal and quarantine rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_walk import payload_digest
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.latest import earliest_per_key
from hirescope.operators.ordered import ordered_scan, prefix_count
from hirescope.sources.lookup import find_versions
from hirescope.sources.schemas import (
    JOURNAL,
    QUARANTINE,
    RECORD_KEY,
    RECORD_POSITION_KEY,
    VERSION_KEY,
)
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Release

INSERTED = "inserted"
SKIPPED = "skipped"
QUARANTINED = "quarantined"


def find_new_versions(records: DataFrame, release: Release) -> DataFrame:
    """Return the record key (page and position) for each version not yet in the journal.

    Existing versions are never replaced. New records are deduplicated by earliest arrival.
    """
    candidates = records.filter("is_valid").select(*VERSION_KEY, *RECORD_KEY)
    earliest_records = earliest_per_key(candidates, VERSION_KEY, RECORD_KEY)
    existing_versions = find_versions(release, version_keys=candidates)
    return earliest_records.join(
        existing_versions, list(VERSION_KEY), "left_anti"
    ).select(*RECORD_KEY)


def with_raw_ids(versions: DataFrame, release: Release) -> DataFrame:
    """Assign sequential IDs in arrival order, starting after the journal's maximum `raw_id`."""
    max_raw_id = (
        release.read_last_append(JOURNAL).select(F.zeroifnull(F.max("raw_id"))).scalar()
    )
    numbered = ordered_scan(versions, [], RECORD_KEY, raw_id=prefix_count())
    return numbered.withColumn("raw_id", max_raw_id + F.col("raw_id") + 1)


def with_outcome(records: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Add each record's write `outcome`, given the result of `find_new_versions`."""
    is_valid = F.col("is_valid")
    fallback_outcome = F.when(is_valid, SKIPPED).when(~is_valid, QUARANTINED)
    inserted = new_versions.select(*RECORD_KEY, F.lit(INSERTED).alias("outcome"))
    return records.join(inserted, list(RECORD_KEY), "left").withColumn(
        "outcome", F.coalesce("outcome", fallback_outcome)
    )


def build_journal_rows(records: DataFrame, numbered_versions: DataFrame) -> DataFrame:
    """Build journal rows containing the full payload, its digest and request metadata."""
    derived_columns = {
        "ingested_at": F.col("fetched_at"),
        "payload_sha256": payload_digest(F.col("payload")),
    }
    return JOURNAL.conform(
        records.join(numbered_versions, list(RECORD_KEY)).withColumns(derived_columns)
    )


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Select invalid records and conform them to the quarantine schema."""
    column_mapping = {"fetched_at": "ingested_at", "vacancy_id": "vacancy_id_raw"}
    return QUARANTINE.conform(
        records.filter(~F.col("is_valid")).withColumnsRenamed(column_mapping)
    )


def summarise_writes(
    outcomes: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate outcome counts and latest timestamps by the `group_by` columns."""
    outcome = F.col("outcome")
    is_candidate = outcome.isin(INSERTED, SKIPPED)
    is_written = outcome.isin(INSERTED, QUARANTINED)
    return outcomes.groupBy(*group_by).agg(
        *extra_aggs,
        F.count("outcome").alias("items_extracted"),
        F.count_if(outcome == INSERTED).alias("raw_rows_inserted"),
        F.count_if(outcome == SKIPPED).alias("raw_rows_skipped_conflict"),
        F.count_if(outcome == QUARANTINED).alias("quarantine_rows"),
        F.max(F.when(is_candidate, F.col("source_modified_at"))).alias(
            "max_source_modified_at"
        ),
        F.max(F.when(is_written, F.col("fetched_at"))).alias("max_ingested_at"),
    )


def compute_fingerprints(records: DataFrame) -> DataFrame:
    """Compute each valid record's digest and the number of distinct payloads for its version."""
    digests = materialize(
        records.filter("is_valid").select(
            *RECORD_POSITION_KEY,
            *VERSION_KEY,
            payload_digest(F.col("payload")).alias("payload_sha256"),
        )
    )
    # Few versions have conflicting payloads, so join back only those.
    conflicting = materialize(
        digests.groupBy(*VERSION_KEY)
        .agg(F.count_distinct("payload_sha256").alias("content_variants"))
        .filter(F.col("content_variants") > 1)
    )
    return (
        digests.join(broadcast_if_small(conflicting), list(VERSION_KEY), "left")
        .fillna(1, "content_variants")
        .select(
            *RECORD_POSITION_KEY, "vacancy_id", "payload_sha256", "content_variants"
        )
    )
