"""Tests for mart refreshes, the scheduled run, report export and the pipeline cycle."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirescope.jobs import cycle, marts, restatement
from hirescope.jobs.cycle import run_cycle
from hirescope.jobs.marts import ALL_MARTS, refresh_from_snapshot, refresh_marts
from hirescope.jobs.report import export_report
from hirescope.jobs.state import load_state
from hirescope.marts.business import build_market_dynamics
from hirescope.marts.report import ReportConfig
from hirescope.plans.health import freshness_current
from hirescope.plans.runs import last_runs, run_journal_reconciliation
from hirescope.sources.schemas import (
    EMPLOYER_ACTIVITY,
    JOURNAL,
    MARKET_DAILY_KPIS,
    MART_PROGRESS,
    API_PAGES,
    PIPELINE_RUNS,
    DAILY_SNAPSHOT,
    VACANCY_STATE,
    STATUS_MAP,
    STATUS_MAP_EDITS,
)
from hirescope.sources.tables import TableReader
from hirescope.views import Views
from tests.builders import (
    utc_time,
    day,
    make_df,
    make_page,
    make_record,
    collect_sorted_rows,
    version,
)

COUNT_COLUMNS = (
    "dt",
    "vacancies_total",
    "active_vacancies",
    "new_vacancies",
    "closed_vacancies",
)
EXPECTED_DAILY_COUNTS = [
    (day(1), 1, 1, 1, 0),
    (day(2), 2, 2, 1, 0),
    (day(3), 2, 1, 0, 1),
]


@pytest.fixture
def filled(store):
    """Return a warehouse where vacancy "a" opens on day 1 and closes on day 3, and "b" opens on day 2."""
    return store(
        version(1, "a", utc_time(1)),
        version(2, "b", utc_time(2), salary_min="50000.01"),
        version(3, "a", utc_time(3), status="closed"),
    )


def fail(*_, **__):
    raise OSError("disk is full")


def read_marker(output_dir: Path) -> dict:
    (path,) = (output_dir / "markers").glob("*.json")
    return json.loads(path.read_text())


def test_refresh_covers_all_event_dates_by_default(filled):
    result = refresh_marts(filled)
    assert (result.date_from, result.date_to) == (day(1), day(3))
    assert list(result.rows_written.values()) == [5, 3, 3]
    assert (
        collect_sorted_rows(filled.read(MARKET_DAILY_KPIS), *COUNT_COLUMNS)
        == EXPECTED_DAILY_COUNTS
    )
    assert (
        collect_sorted_rows(filled.read(EMPLOYER_ACTIVITY), *COUNT_COLUMNS)
        == EXPECTED_DAILY_COUNTS
    )
    percentiles = collect_sorted_rows(
        filled.read(MARKET_DAILY_KPIS), "dt", "salary_median", "salary_p90"
    )[1]
    assert percentiles == (day(2), Decimal("45000.01"), Decimal("49000.01"))

    kpis_from_journal = collect_sorted_rows(filled.read(MARKET_DAILY_KPIS))
    assert refresh_from_snapshot(filled).rows_written == {
        MARKET_DAILY_KPIS.name: 3,
        EMPLOYER_ACTIVITY.name: 3,
    }
    assert collect_sorted_rows(filled.read(MARKET_DAILY_KPIS)) == kpis_from_journal


@pytest.mark.parametrize("refresh", [refresh_marts, refresh_from_snapshot])
def test_first_day_closures_require_lookback(filled, refresh):
    refresh_marts(filled, marts=[DAILY_SNAPSHOT])
    for look_back, expected_closed in ((False, 0), (True, 1)):
        refresh(filled, day(3), day(3), marts=[EMPLOYER_ACTIVITY], look_back=look_back)
        assert collect_sorted_rows(filled.read(EMPLOYER_ACTIVITY), *COUNT_COLUMNS) == [
            (day(3), 2, 1, 0, expected_closed)
        ]


def test_empty_journal_or_reversed_date_range_writes_nothing(warehouse, store):
    assert refresh_marts(warehouse).date_from is None
    initial_release_number = store(version(1, "a", utc_time(1))).release().number
    assert set(refresh_marts(warehouse, day(3), day(2)).rows_written.values()) == {0}
    assert warehouse.release().number == initial_release_number


def test_marts_are_published_atomically(filled, monkeypatch):
    monkeypatch.setattr(marts, "employer_kpis", fail)
    with pytest.raises(OSError):
        refresh_marts(filled)
    assert not any(map(filled.release().holds, ALL_MARTS))


def test_report_preserves_text_and_uses_display_labels(spark, store, tmp_path):
    profession = 'Еда, "кухня"\r\nи зал\\'
    employer = " 7, "
    fields = {"category": {"specialisation": profession}, "company": {"inn": employer}}
    warehouse = store(version(1, "a", utc_time(1), **fields))
    refresh_marts(warehouse)
    settings = {"report": {"title": "Weekly", "sheet_names": {"legend": "About"}}}
    config = ReportConfig.from_json(
        json.dumps({**settings, "contact": {"team": "Data"}})
    )
    report = export_report(warehouse.release(), str(tmp_path), utc_time(5), config)
    assert (report.status, report.data_day) == ("ok", day(1))

    def read_sheet(name):
        (path,) = (Path(report.output_path) / name).glob("*.csv")
        with path.open(newline="") as csv_file:
            return list(csv.reader(csv_file))

    assert read_sheet("top_professions") == [
        ["Дата", "Место", "Профессия", "Активные вакансии"],
        ["2026-02-01", "1", profession, "1"],
    ]
    legend = dict(read_sheet("About"))
    assert (legend["Название отчета"], legend["Контактная команда"]) == (
        "Weekly",
        "Data",
    )
    assert legend["Дата/время формирования"] == "2026-02-05 12:00:00 MSK"
    assert collect_sorted_rows(
        report.read(spark, "top_professions"), "profession_norm"
    ) == [(profession,)]
    assert collect_sorted_rows(report.read(spark, "top_employers"), "employer_key") == [
        (employer,)
    ]


def test_report_flags_empty_marts_when_configured(spark, warehouse, tmp_path):
    config = ReportConfig(flag_empty_marts=True)
    report = export_report(
        warehouse.release(), str(tmp_path), utc_time(5), config, "parquet"
    )
    assert (report.status, report.data_day) == ("no_data", None)
    assert ("Статус отчета", "no_data") in collect_sorted_rows(
        report.read(spark, "legend")
    )


@pytest.mark.parametrize("name", ["../elsewhere", "a/b", "_hidden", "", "summary"])
def test_sheet_name_must_be_valid_unique_directory_name(name):
    with pytest.raises(ValueError):
        ReportConfig(sheet_names={"legend": name})


def test_active_vacancy_drop_severity(spark):
    active_counts = [0, 10000, 7501, 4000, 3000, 1800]
    schema = "dt date, active_vacancies bigint, new_vacancies bigint, closed_vacancies bigint"
    market_df = make_df(
        spark, schema, [(day(n), count, 0, 0) for n, count in enumerate(active_counts)]
    )
    severity_rows = collect_sorted_rows(
        build_market_dynamics(market_df), "dt", "active_drop_severity"
    )
    assert [severity for _, severity in severity_rows] == [
        "n/a",
        "n/a",
        "ok",
        "error",
        "warning",
        "error",
    ]


def test_cycle_resumes_and_restates_only_dates_affected_by_late_data(
    spark, filled, tmp_path, monkeypatch
):
    initial_pages_df = make_df(
        spark, API_PAGES, [make_page(1, make_record("c", utc_time(4)))]
    )
    monkeypatch.setattr(cycle, "load_state", fail)
    with pytest.raises(OSError):
        run_cycle(filled, initial_pages_df, day(4), str(tmp_path))
    assert not filled.release().holds(MARKET_DAILY_KPIS)
    monkeypatch.undo()
    run_cycle(filled, initial_pages_df, day(4), str(tmp_path))

    late_pages_df = make_df(
        spark, API_PAGES, [make_page(2, make_record("b", utc_time(3), status="closed"))]
    )
    mart_run = run_cycle(filled, late_pages_df, day(5), str(tmp_path)).mart_run.first()
    assert (mart_run.date_from, mart_run.date_to) == (day(3), day(5))
    daily_counts_df = (
        filled.read(MARKET_DAILY_KPIS).groupBy("dt").sum(*COUNT_COLUMNS[1:])
    )
    expected_restated_counts = [
        (day(3), 2, 0, 0, 2),
        (day(4), 3, 1, 1, 0),
        (day(5), 3, 1, 0, 0),
    ]
    assert (
        collect_sorted_rows(daily_counts_df)
        == EXPECTED_DAILY_COUNTS[:2] + expected_restated_counts
    )
    assert (filled.read(JOURNAL).count(), filled.read(VACANCY_STATE).count()) == (5, 3)


def test_incremental_cycle_matches_full_rebuild_and_appears_in_monitoring(
    spark, store, tmp_path
):
    warehouse = store()
    monday_page = make_page(
        1,
        make_record("a", utc_time(1)),
        make_record("b", utc_time(2)),
        make_record("c", utc_time(2)),
        run_id="monday",
    )
    late_records = make_record("a", utc_time(2), "66"), make_record(
        "b", utc_time(3), status="closed"
    )
    run_cycle(
        warehouse, make_df(spark, API_PAGES, [monday_page]), day(3), str(tmp_path)
    )
    initial_run_rows = collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS).filter("run_id = 'monday'")
    )
    first_partition_dir = warehouse.release().folders(MARKET_DAILY_KPIS)[0]
    pages_df = make_df(
        spark, API_PAGES, [monday_page, make_page(1, *late_records, run_id="tuesday")]
    )
    assert run_cycle(warehouse, pages_df, day(4), str(tmp_path)).first_day == day(2)
    assert first_partition_dir in warehouse.release().folders(MARKET_DAILY_KPIS)
    assert (
        collect_sorted_rows(warehouse.read(PIPELINE_RUNS).filter("run_id = 'monday'"))
        == initial_run_rows
    )

    rebuilt = TableReader(spark, warehouse.root).working_copy(JOURNAL, STATUS_MAP)
    refresh_marts(rebuilt, date_to=day(4))
    for mart in ALL_MARTS:
        assert collect_sorted_rows(warehouse.read(mart)) == collect_sorted_rows(
            rebuilt.read(mart)
        )
    views = Views(warehouse.release(), utc_time(4))
    assert (
        collect_sorted_rows(last_runs(spark, warehouse.root))
        == collect_sorted_rows(views.last_runs())
        != []
    )
    freshness_df = freshness_current(spark, warehouse.root, now=utc_time(4))
    assert collect_sorted_rows(freshness_df) == collect_sorted_rows(
        views.freshness_current()
    )
    reconciliation_df = run_journal_reconciliation(spark, warehouse.root)
    assert collect_sorted_rows(reconciliation_df, "verdict") == [("match",)] * 3


def test_cycle_writes_only_snapshot_rows_affected_by_late_data(spark, store, tmp_path):
    warehouse = store(*(version(n, f"v{n}", utc_time(2)) for n in range(1, 31)))
    refresh_marts(warehouse, day(1), day(11), look_back=True)
    warehouse.replace(MART_PROGRESS, make_df(spark, MART_PROGRESS, [(30, day(11))]))
    release_before = warehouse.release()

    late_records = (
        make_record("v1", utc_time(1)),
        make_record("v2", utc_time(10), "66", status="closed"),
        make_record("new", utc_time(11)),
    )
    result = run_cycle(
        warehouse,
        make_df(spark, API_PAGES, [make_page(1, *late_records)]),
        day(12),
        str(tmp_path),
    )
    release_after = warehouse.release()
    assert set(release_before.folders(DAILY_SNAPSHOT)) < set(
        release_after.folders(DAILY_SNAPSHOT)
    )
    written_df = release_after.read_unlike(release_before, DAILY_SNAPSHOT).filter(
        F.col("dt") < day(12)
    )
    assert collect_sorted_rows(written_df.groupBy("vacancy_id").count()) == [
        ("new", 1),
        ("v1", 11),
        ("v2", 2),
    ]

    rebuilt = TableReader(spark, warehouse.root).working_copy(JOURNAL, STATUS_MAP)
    row_counts = refresh_marts(rebuilt, date_to=day(12)).rows_written
    assert (result.first_day, result.mart_run.first().snapshot_rows) == (
        day(1),
        row_counts[DAILY_SNAPSHOT.name],
    )
    for mart in ALL_MARTS:
        assert collect_sorted_rows(release_after.read(mart)) == collect_sorted_rows(
            rebuilt.read(mart)
        )
        assert release_after.days(mart) == rebuilt.release().days(mart)


def test_snapshot_partition_is_compacted_when_max_layers_exceeded(store, monkeypatch):
    monkeypatch.setattr("hirescope.sources.warehouse.MAX_LAYERS", 2)
    warehouse = store(*(version(n, f"v{n}", utc_time(1)) for n in range(1, 11)))

    def refresh_and_count_dirs(date_from):
        refresh_marts(warehouse, date_from, day(2), marts=[DAILY_SNAPSHOT], amend=True)
        return len(warehouse.release().folders(DAILY_SNAPSHOT))

    assert refresh_and_count_dirs(day(1)) == 2
    store(version(11, "v1", utc_time(1), salary_min=7))
    assert refresh_and_count_dirs(day(1)) == 4
    store(version(12, "v2", utc_time(2), salary_min=8))
    assert refresh_and_count_dirs(day(2)) == 3
    rows = collect_sorted_rows(
        warehouse.read(DAILY_SNAPSHOT), "salary_mid", "dt", "vacancy_id"
    )
    assert rows[:3] == [(7, day(1), "v1"), (7, day(2), "v1"), (8, day(2), "v2")]
    assert [row[0] for row in rows[3:]] == [40000] * 17


def test_refresh_resumes_from_snapshot_without_reparsing_history(
    spark, filled, store, as_if_large
):
    refresh_marts(filled, date_to=day(3))
    tied_version = version(4, "b", utc_time(2), salary_min=7)
    older_version = version(5, "a", utc_time(0))
    store(
        tied_version,
        older_version,
        version(6, "c", None, ingested_at=utc_time(5)),
        version(7, "d", utc_time(4)),
    )
    rebuilt = TableReader(spark, filled.root).working_copy(JOURNAL, STATUS_MAP)
    refresh_marts(rebuilt, day(5), day(5), look_back=True)

    # Null out payloads already covered by the snapshot so that reparsing them fails the test.
    masked_payload = F.when(F.col("raw_id") > 3, F.col("payload"))
    filled.replace(JOURNAL, filled.read(JOURNAL).withColumn("payload", masked_payload))
    refresh_marts(filled, day(5), day(5), look_back=True)
    for mart in ALL_MARTS:
        assert collect_sorted_rows(
            filled.read(mart).filter("dt = '2026-02-05'")
        ) == collect_sorted_rows(rebuilt.read(mart))


def test_status_edits_restate_state_and_marts_atomically(spark, filled, monkeypatch):
    load_state(filled)
    refresh_marts(filled, date_to=day(4))
    edits = [(1, "closed", "ACTIVE", True), (2, "never seen", "INACTIVE", False)]
    edits = make_df(spark, STATUS_MAP_EDITS, edits)
    release_before = filled.release()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(restatement, "replace_mart_days", fail)
        restatement.restate_statuses(filled, edits)
    assert filled.release().number == release_before.number

    result = restatement.restate_statuses(filled, edits)
    expected_changes = {
        STATUS_MAP: 2,
        VACANCY_STATE: 1,
        DAILY_SNAPSHOT: 2,
        MARKET_DAILY_KPIS: 2,
        EMPLOYER_ACTIVITY: 2,
    }
    assert result.rows_changed == {
        table.name: count for table, count in expected_changes.items()
    }
    old_closed_counts = collect_sorted_rows(
        result.market_changes, "dt", "old.closed_vacancies"
    )
    assert old_closed_counts == [(day(3), 1), (day(4), 0)]
    assert collect_sorted_rows(filled.read(MARKET_DAILY_KPIS), *COUNT_COLUMNS)[2:] == [
        (day(3), 2, 2, 0, 0),
        (day(4), 2, 2, 0, 0),
    ]
    assert (
        filled.release().folders(MARKET_DAILY_KPIS)[:2]
        == release_before.folders(MARKET_DAILY_KPIS)[:2]
    )
    assert (
        collect_sorted_rows(filled.read(VACANCY_STATE), "status_norm")
        == [("ACTIVE",)] * 2
    )
    assert not any(restatement.restate_statuses(filled, edits).rows_changed.values())
