"""Jobs that maintain the state table and the status lookup."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hirescope.jobs.versions import read_versions
from hirescope.operators.checks import enforce_rules
from hirescope.operators.latest import latest_per_key
from hirescope.operators.merge import INSERTED, KEPT, with_merge_action
from hirescope.session import run_in_parallel
from hirescope.sources.schemas import (
    JOURNAL,
    LEGACY_STATE,
    VACANCY_STATE,
    STATUS_MAP,
    VACANCY_VERSIONS,
)
from hirescope.sources.scratch import materialize, scratch_scope
from hirescope.sources.warehouse import Transaction, Warehouse
from hirescope.state import legacy
from hirescope.state.current import (
    RECENCY_ORDER_BY_ROW,
    RECENCY_ORDER_BY_RUN,
    PRESERVED_COLUMNS,
    to_state_rows,
    value_rules,
)
from hirescope.state.status_map import apply_edits
from hirescope.state.versions import VERSION_ORDER, get_latest_versions, with_status


@dataclass(frozen=True)
class StateLoadResult:
    """The number of vacancies processed, inserted and updated by a load."""

    processed: int
    inserted: int
    updated: int


def load_state(
    warehouse: Warehouse, run_id: str | None = None, *, after_raw_id: int | None = None
) -> StateLoadResult:
    """Upsert the latest journal versions, optionally filtered by `run_id` or `after_raw_id`."""
    release = warehouse.release()
    predicate = F.lit(True) if run_id is None else F.col("run_id") == run_id
    if after_raw_id is not None:
        predicate &= F.col("raw_id") > after_raw_id
    journal = release.read(JOURNAL).filter(predicate)
    latest_versions = None
    if release.holds(VACANCY_VERSIONS):
        latest_versions = latest_per_key(
            read_versions(release, predicate), VACANCY_STATE.key, VERSION_ORDER
        )
    order_by = RECENCY_ORDER_BY_RUN if after_raw_id is None else RECENCY_ORDER_BY_ROW
    with scratch_scope(warehouse.spark), warehouse.update(release) as update:
        return upsert_state(update, journal, order_by, latest_versions)


def upsert_state(
    update: Transaction,
    journal: DataFrame,
    order_by: Sequence[str] = RECENCY_ORDER_BY_RUN,
    latest_versions: DataFrame | None = None,
) -> StateLoadResult:
    """Upsert each vacancy's latest journal row, updating existing state only if strictly newer.

    `latest_versions` can supply those rows already normalised. Only changed rows are written. If
    any of them violates a value rule, `ConstraintError` is raised and nothing is published.
    """
    if latest_versions is None:
        latest_versions = with_status(
            get_latest_versions(journal), update.read(STATUS_MAP)
        )
    incoming = to_state_rows(latest_versions)
    incoming_keys = journal.select(*VACANCY_STATE.key).distinct()
    existing = update.read_matching(VACANCY_STATE, journal)
    action = F.col("merge_action")
    candidates = with_merge_action(
        incoming, existing, VACANCY_STATE.key, order_by, PRESERVED_COLUMNS
    )
    changes = candidates.filter(action != KEPT)

    def upsert_and_validate() -> Row:
        upserted = update.upsert(
            VACANCY_STATE, changes.withColumn("last_change", action)
        )
        inserted_count = F.count_if(F.col("last_change") == INSERTED).alias("inserted")
        return enforce_rules(upserted, value_rules(), inserted_count)

    counts, processed_count = run_in_parallel(
        update.spark, upsert_and_validate, incoming_keys.count
    )
    return StateLoadResult(
        processed_count, counts["inserted"], counts["total_rows"] - counts["inserted"]
    )


def migrate_state(warehouse: Warehouse) -> DataFrame:
    """Insert the legacy table's vacancies into the state table and return the inserted rows.

    Vacancies already in the state table are skipped, so a rerun never overwrites a later load.
    """
    with warehouse.update() as update:
        pending = update.read(LEGACY_STATE).join(
            update.read(VACANCY_STATE), list(VACANCY_STATE.key), "left_anti"
        )
        migrated = update.upsert(
            VACANCY_STATE, legacy.migrate(pending, update.read(STATUS_MAP))
        )
        enforce_rules(migrated, legacy.required_column_rules())
    return migrated


def repair_legacy_salaries(
    warehouse: Warehouse, *, whole_only: bool = True
) -> DataFrame:
    """Correct and return the legacy rows whose salary does not match their raw JSON."""
    with warehouse.update() as update:
        legacy_state = update.read(LEGACY_STATE)
        corrections = materialize(
            legacy.compute_salary_corrections(legacy_state, whole_only=whole_only)
        )
        update.upsert(LEGACY_STATE, corrections)
    return corrections


def edit_status_map(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Apply edits to the status lookup, and return all entries with their `change_kind`."""
    with warehouse.update() as update:
        entries = apply_edits(update.read(STATUS_MAP), edits)
        update.replace(STATUS_MAP, entries)
    return entries
