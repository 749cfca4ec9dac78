"""Test state loading, migration and repair, and edits to the status lookup table."""

import json
from decimal import Decimal

import pytest

from hirescope.jobs.state import (
    StateLoadResult,
    edit_status_map,
    load_state,
    migrate_state,
    repair_legacy_salaries,
)
from hirescope.jobs.versions import normalise_journal
from hirescope.operators.checks import ConstraintError
from hirescope.sources.schemas import JOURNAL, LEGACY_STATE, VACANCY_STATE, STATUS_MAP
from hirescope.state.current import load_counts_by_run
from hirescope.state.legacy import migrate
from hirescope.state.status_map import build_default_edits
from tests.builders import utc_time, day, make_df, collect_sorted_rows, version


def make_legacy_row(vacancy_id: str, **overrides) -> dict:
    defaults = {
        "region_label": "66",
        "employer": "Firm",
        "published_at": day(1),
        "loaded_at": utc_time(2),
    }
    return {"vacancy_id": vacancy_id, **defaults, **overrides}


def test_incremental_load_skips_stale_versions(store):
    warehouse = store(
        version(
            1, "a", utc_time(5), run_id="first", salary_max=60000, salary="от 40000"
        ),
        version(2, "b", utc_time(5), run_id="first"),
        version(
            3,
            "a",
            utc_time(4),
            run_id="second",
            ingested_at=utc_time(6),
            status="closed",
        ),
        version(4, "b", utc_time(6), run_id="second", salary_min=None),
    )
    assert load_state(warehouse, "first") == StateLoadResult(
        processed=2, inserted=2, updated=0
    )
    assert load_state(warehouse, "second") == StateLoadResult(
        processed=2, inserted=0, updated=1
    )
    assert load_state(warehouse) == StateLoadResult(processed=2, inserted=0, updated=0)
    load_counts = collect_sorted_rows(load_counts_by_run(warehouse.read(JOURNAL)))
    assert load_counts == [("first", 2, 2, 0, 0), ("second", 2, 0, 1, 1)]

    row_a, row_b = collect_sorted_rows(
        warehouse.read(VACANCY_STATE),
        "raw_id",
        "status_raw",
        "salary_mid",
        "salary_raw",
    )
    assert (row_a[:3], row_b[:3]) == ((1, "open", Decimal(50000)), (4, "open", None))
    salary_fields = {
        "salary_min": "40000",
        "salary_max": "60000",
        "salary_text": "от 40000",
    }
    assert json.loads(row_a[3]) == {**salary_fields, "currency": "руб."}
    assert json.loads(row_b[3]) == {"currency": "руб."}


def test_load_includes_normalised_and_pending_versions(store):
    warehouse = store(version(1, "a", utc_time(1)), version(2, "b", utc_time(5)))
    assert normalise_journal(warehouse).count() == 2
    store(version(3, "a", utc_time(2)), version(4, "b", utc_time(4)))
    load_state(warehouse)
    assert collect_sorted_rows(
        warehouse.read(VACANCY_STATE), "vacancy_id", "raw_id"
    ) == [("a", 3), ("b", 2)]
    assert collect_sorted_rows(normalise_journal(warehouse), "raw_id") == [(3,), (4,)]


def test_constraint_violation_leaves_state_unchanged(spark, store):
    warehouse = store(version(1, "a", utc_time(1)))
    load_state(warehouse)
    store(version(2, "a", utc_time(2), status="gone"))
    warehouse.replace(
        STATUS_MAP, make_df(spark, STATUS_MAP, [("gone", "DELETED", False)])
    )
    with pytest.raises(ConstraintError, match="status_norm_domain"):
        load_state(warehouse)
    assert collect_sorted_rows(
        warehouse.read(VACANCY_STATE), "raw_id", "status_norm"
    ) == [(1, "ACTIVE")]


def test_migration_preserves_legacy_columns_and_does_not_overwrite_loaded_rows(
    spark, store
):
    warehouse = store(version(1, "a", utc_time(3)))
    warehouse.replace(
        LEGACY_STATE,
        make_df(spark, LEGACY_STATE, [make_legacy_row("a"), make_legacy_row("b")]),
    )
    migrated_df = migrate_state(warehouse)
    assert collect_sorted_rows(
        migrate(migrated_df, warehouse.read(STATUS_MAP))
    ) == collect_sorted_rows(migrated_df)
    assert load_state(warehouse) == StateLoadResult(processed=1, inserted=0, updated=1)
    assert migrate_state(warehouse).isEmpty()
    columns = ("employer_key", "salary_mid", "employer", "published_at", "loaded_at")
    assert collect_sorted_rows(warehouse.read(VACANCY_STATE), *columns) == [
        ("100", Decimal(40000), "Firm", day(1), utc_time(2)),
        ("Firm", None, "Firm", day(1), utc_time(2)),
    ]


def test_salary_repair_updates_only_incorrect_rows_and_is_idempotent(spark, warehouse):
    correct_row = make_legacy_row("right", currency="UNKNOWN")
    incorrect_row = make_legacy_row(
        "wrong", salary_raw='{"from": 100.5, "max": "200", "currency_code": "rur"}'
    )
    warehouse.replace(
        LEGACY_STATE, make_df(spark, LEGACY_STATE, [correct_row, incorrect_row])
    )
    assert collect_sorted_rows(repair_legacy_salaries(warehouse), "vacancy_id") == [
        ("wrong",)
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(LEGACY_STATE), "vacancy_id", "salary_mid", "employer"
    )
    assert stored_rows == [("right", None, "Firm"), ("wrong", Decimal(200), "Firm")]
    assert repair_legacy_salaries(warehouse).isEmpty()
    fractional_df = repair_legacy_salaries(warehouse, whole_only=False)
    assert collect_sorted_rows(fractional_df, "salary_mid") == [(Decimal("150.25"),)]


def test_seeding_status_map_with_defaults_is_idempotent(spark, warehouse):
    for change_kind in ("inserted", "unchanged"):
        entries_df = edit_status_map(warehouse, build_default_edits(spark))
        assert collect_sorted_rows(entries_df.groupBy("change_kind").count()) == [
            (change_kind, 13)
        ]
    assert ("закрыта", "INACTIVE", False) in collect_sorted_rows(
        warehouse.read(STATUS_MAP)
    )
