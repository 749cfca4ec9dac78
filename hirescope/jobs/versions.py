"""Persist the journal's normalised versions in a table to avoid parsing payloads twice.

The table is much smaller than the journal and acts only as a cache: rows not yet in it are parsed
on the fly. Statuses are mapped at read time, so edits to the lookup take effect immediately.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.times import day_start
from hirescope.sources.schemas import JOURNAL, STATUS_MAP, VACANCY_VERSIONS, TableSpec
from hirescope.sources.warehouse import Release, Warehouse
from hirescope.state.attributes import STANDARD_ATTRIBUTES, Attribute
from hirescope.state.versions import (
    get_all_versions,
    with_status,
    prune_superseded_versions,
)


def normalise_journal(warehouse: Warehouse) -> DataFrame:
    """Normalise unprocessed journal rows, append them to the versions table, and return them."""
    journal = warehouse.read(JOURNAL)
    with warehouse.update() as update:
        return update.append(
            VACANCY_VERSIONS,
            get_all_versions(
                filter_unprocessed_rows(journal, update, VACANCY_VERSIONS)
            ),
        )


def read_versions(
    release: Release,
    predicate: Column,
    attributes: Sequence[Attribute] = STANDARD_ATTRIBUTES,
    since: date | None = None,
) -> DataFrame:
    """Read the versions matching `predicate`, with mapped status and at least `attributes`.

    The predicate may reference ID columns and the ingest time. Versions superseded before the
    `since` date may be pruned.
    """
    journal = release.read(JOURNAL).filter(predicate)
    if since and not release.holds(VACANCY_VERSIONS):
        journal = prune_superseded_versions(journal, since)
    versions = _get_normalised_versions(release, journal, predicate, attributes)
    return with_status(versions, release.read(STATUS_MAP))


def read_stored_versions(release: Release) -> DataFrame:
    """Read all versions with the columns of the versions table, without mapped status."""
    return _get_normalised_versions(
        release, release.read(JOURNAL), F.lit(True), STANDARD_ATTRIBUTES
    )


def read_versions_since(
    release: Release, since: date, after_raw_id: int, attributes: Sequence[Attribute]
) -> DataFrame:
    """Like `read_versions`, for versions effective from `since` or ingested after `after_raw_id`.

    The predicates are written to allow data skipping based on file statistics.
    """
    start = day_start(F.lit(since))
    modified_at = F.col("source_modified_at")
    is_new = F.col("raw_id") > after_raw_id
    is_recent = (modified_at >= start) | (
        modified_at.isNull() & (F.col("ingested_at") >= start)
    )
    journal = release.read(JOURNAL).filter(is_new | is_recent)
    versions = _get_normalised_versions(
        release, journal, is_new | (F.col("event_dt") >= since), attributes
    )
    return with_status(versions, release.read(STATUS_MAP))


def filter_unprocessed_rows(
    journal: DataFrame, release: Release, table: TableSpec
) -> DataFrame:
    """Return the journal rows whose `raw_id` exceeds the maximum in a derived table.

    Ingest assigns increasing IDs, so file statistics allow processed rows to be skipped.
    """
    if not release.holds(table):
        return journal
    max_raw_id = release.read(table).agg(F.max("raw_id")).first()[0]
    return (
        journal if max_raw_id is None else journal.filter(F.col("raw_id") > max_raw_id)
    )


def _get_normalised_versions(
    release: Release,
    journal: DataFrame,
    predicate: Column,
    attributes: Sequence[Attribute],
) -> DataFrame:
    """Return journal rows as versions. `predicate` selects the same rows in the versions table."""
    if not release.holds(VACANCY_VERSIONS):
        return get_all_versions(journal, attributes)
    pending = VACANCY_VERSIONS.conform(
        get_all_versions(filter_unprocessed_rows(journal, release, VACANCY_VERSIONS))
    )
    return release.read(VACANCY_VERSIONS).filter(predicate).unionByName(pending)
