"""Restate the state table and marts after edits to the status lookup."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.vacancy import status_key
from hirescope.jobs.marts import ALL_MARTS, replace_mart_days
from hirescope.jobs.versions import read_versions
from hirescope.marts.snapshot import to_snapshot_versions, build_vacancy_spans
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.sources.schemas import (
    EMPLOYER_ACTIVITY,
    MARKET_DAILY_KPIS,
    DAILY_SNAPSHOT,
    SNAPSHOT_BASIS,
    VACANCY_STATE,
    STATUS_MAP,
    TableSpec,
)
from hirescope.sources.scratch import materialize, scratch_scope
from hirescope.sources.warehouse import Release, Transaction, Warehouse
from hirescope.state.status_map import apply_edits, find_changed_mappings


@dataclass(frozen=True)
class RestatementResult:
    """Changed row counts by table name, and the changed rows of the market mart.

    `market_changes` has the mart's key columns, with the rest in `old` and `new` structs.
    """

    rows_changed: dict[str, int]
    market_changes: DataFrame


def restate_statuses(warehouse: Warehouse, edits: DataFrame) -> RestatementResult:
    """Apply lookup edits retroactively and publish the lookup, state and marts atomically.

    The marts are rebuilt from the first day on which a version's active flag changes, excluding
    versions newer than those already loaded. Earlier partitions are not rewritten. Idempotent.
    """
    before = warehouse.release()
    with scratch_scope(warehouse.spark), warehouse.update(before) as update:
        entries = materialize(apply_edits(update.read(STATUS_MAP), edits))
        counts = dict.fromkeys((table.name for table in (VACANCY_STATE, *ALL_MARTS)), 0)
        counts[STATUS_MAP.name] = entries.filter("change_kind != 'unchanged'").count()
        if counts[STATUS_MAP.name]:
            new_status_map = update.replace(STATUS_MAP, entries)
            changed_mappings = materialize(
                find_changed_mappings(before.read(STATUS_MAP), new_status_map)
            )
            counts[VACANCY_STATE.name] = _restate_state(
                update, broadcast_if_small(changed_mappings)
            )
            activity_changed_keys = (
                broadcast_if_small(changed_mappings)
                .filter("activity_changed")
                .select("status_key")
            )
            counts[DAILY_SNAPSHOT.name] = _restate_marts(update, activity_changed_keys)
    changes = {
        table: _diff_mart_rows(before, update, table)
        for table in (MARKET_DAILY_KPIS, EMPLOYER_ACTIVITY)
    }
    counts |= {table.name: diff.count() for table, diff in changes.items()}
    return RestatementResult(counts, changes[MARKET_DAILY_KPIS])


def _restate_state(update: Transaction, changed_mappings: DataFrame) -> int:
    state = update.read(VACANCY_STATE).withColumn(
        "status_key", status_key(F.col("status_raw"))
    )
    restated = state.drop("status_norm", "is_active").join(
        changed_mappings, "status_key"
    )
    return update.upsert(VACANCY_STATE, restated).count()


def _restate_marts(update: Transaction, changed_keys: DataFrame) -> int:
    """Rebuild the partitions affected by the status keys and count the matching snapshot rows."""
    days = update.days(DAILY_SNAPSHOT)
    if not days or changed_keys.isEmpty():
        return 0
    (last_raw_id,) = update.read(SNAPSHOT_BASIS).agg(F.max("last_raw_id")).first()
    is_loaded = F.lit(True) if last_raw_id is None else F.col("raw_id") <= last_raw_id
    versions = materialize(to_snapshot_versions(read_versions(update, is_loaded)))
    (first_affected_day,) = (
        versions.join(changed_keys, "status_key").agg(F.min("event_dt")).first()
    )
    if first_affected_day is None or first_affected_day > days[-1]:
        return 0
    first_day = max(first_affected_day, days[0])
    spans = materialize(
        build_vacancy_spans(versions, days[-1], first_day, look_back=True)
    )
    replace_mart_days(update, ALL_MARTS, spans, first_day, days[-1])
    span_days = F.date_diff("last_day", "first_day") + 1
    return (
        spans.join(changed_keys, "status_key")
        .agg(F.zeroifnull(F.sum(span_days)))
        .first()[0]
    )


def _diff_mart_rows(before: Release, after: Release, table: TableSpec) -> DataFrame:
    """Return the mart rows that differ between two releases, comparing only rewritten days."""
    values = F.struct(*(name for name in table.columns if name not in table.key))
    old, new = (
        release.read_unlike(other, table).select(*table.key, values.alias(name))
        for name, release, other in (("old", before, after), ("new", after, before))
    )
    return old.join(new, list(table.key)).filter("old != new")
