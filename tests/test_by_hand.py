"""Boundary tests for analytics and audit datasets, with hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pytest import approx

from hirescope.plans import analytics, health, ingest, marts, runs
from hirescope.sources.schemas import (
    JOURNAL,
    API_PAGES,
    RUN_WRITES,
    SCHEDULER_RUNS,
    STATUS_MAP,
    TASK_ATTEMPTS,
)
from tests.builders import (
    STATUS_ENTRIES,
    utc_time,
    day,
    make_page,
    make_record,
    collect_sorted_rows,
    make_run_write,
    make_scheduler_run,
    make_task_attempt,
    version,
    write_tables,
)

SECOND = timedelta(seconds=1)


def make_vacancy_change(vacancy_id, modified, **overrides):
    return version(0, vacancy_id, modified, **overrides)


@pytest.fixture
def run(spark, tmp_path):
    """Return a dataset runner that takes journal rows (assigned sequential IDs) and extra tables."""

    def run_dataset(dataset, *journal, tables=None):
        journal_rows = [
            row | {"raw_id": raw_id} for raw_id, row in enumerate(journal, 1)
        ]
        input_tables = {
            JOURNAL: journal_rows,
            STATUS_MAP: STATUS_ENTRIES,
            **(tables or {}),
        }
        return dataset(spark, str(write_tables(tmp_path, input_tables)))

    return run_dataset


def test_repost_must_follow_closure_within_336_hours(run):
    journal = (
        make_vacancy_change("first", utc_time(1)),
        make_vacancy_change("first", utc_time(2), status="closed"),
        make_vacancy_change("at once", utc_time(2)),
        make_vacancy_change("just in time", utc_time(16)),
        make_vacancy_change("too late", utc_time(16) + SECOND),
        make_vacancy_change("elsewhere", utc_time(3), region_code_raw="66"),
        make_vacancy_change("just in time", utc_time(17), status="closed"),
        make_vacancy_change("third", utc_time(18), **{"job-name": " COOK "}),
    )
    reposts_df = run(analytics.vacancy_reposts, *journal)
    assert collect_sorted_rows(
        reposts_df, "vacancy_id", "previous_vacancy_id", "previous_closed_at"
    ) == [
        ("just in time", "first", utc_time(2)),
        ("third", "just in time", utc_time(17)),
    ]
    assert collect_sorted_rows(run(analytics.repost_chains, *journal)) == [
        (vacancy_id, "first", depth, 3, utc_time(1))
        for depth, vacancy_id in enumerate(("first", "just in time", "third"))
    ]


def test_zero_length_spells_are_kept_and_open_spells_are_censored(run):
    journal = (
        make_vacancy_change("a", utc_time(1)),
        make_vacancy_change("a", utc_time(1), status="closed"),
        make_vacancy_change("a", utc_time(19, 20.5)),
        make_vacancy_change("a", utc_time(20)),
        make_vacancy_change("a", utc_time(21), status="closed"),
        make_vacancy_change("b", utc_time(1)),
        make_vacancy_change("b", utc_time(3), status="no such status"),
        make_vacancy_change("c", utc_time(19)),
        make_vacancy_change("d", utc_time(1)),
    )
    spells_df = run(analytics.vacancy_active_spells, *journal).filter(
        "vacancy_id < 'c'"
    )
    assert collect_sorted_rows(spells_df.drop("region_norm", "profession_norm")) == [
        ("a", 1, utc_time(1), utc_time(1), 1, 0),
        ("a", 2, utc_time(19, 20.5), None, 2, 86_400),
        ("b", 1, utc_time(1), utc_time(3), 1, 172_800),
    ]
    assert collect_sorted_rows(run(analytics.vacancy_survival_curve, *journal)) == [
        ("Food", 0, 4, 1, approx(3 / 4)),
        ("Food", 2, 2, 1, approx(3 / 8)),
    ]


def test_intervals_and_field_changes_are_ordered_by_event_time(run):
    journal = (
        make_vacancy_change("a", utc_time(3), salary_min=None),
        make_vacancy_change("a", utc_time(1)),
        make_vacancy_change("a", utc_time(1), status=" OPEN ", region_code_raw="77"),
    )
    intervals_df = run(analytics.vacancy_version_intervals, *journal)
    assert collect_sorted_rows(
        intervals_df, "version_no", "raw_id", "valid_from", "valid_to", "is_current"
    ) == [
        (1, 2, utc_time(1), utc_time(1), False),
        (2, 3, utc_time(1), utc_time(3), False),
        (3, 1, utc_time(3), None, True),
    ]
    changes = collect_sorted_rows(run(analytics.vacancy_field_changes, *journal))
    assert changes == [(1, "salary_mid", "a", utc_time(3), "40000.00", None)]


def test_flow_balance_and_rollup_over_two_days(run):
    journal = (
        make_vacancy_change("mover", utc_time(19)),
        make_vacancy_change(
            "mover", utc_time(20), region_code_raw="66", salary_min="0.01"
        ),
        make_vacancy_change("closer", utc_time(19)),
        make_vacancy_change(
            "closer", utc_time(20), region_code_raw="66", status="closed"
        ),
        make_vacancy_change("sleeper", utc_time(19), status="unknown"),
        make_vacancy_change("sleeper", utc_time(20), salary_min="0.02"),
        make_vacancy_change("new", utc_time(20), salary_min=None, company={}),
    )
    assert collect_sorted_rows(run(analytics.market_flow_balance, *journal)) == [
        (day(19), "77", 0, 2, 0, 0, 0, 0, 2),
        (day(20), "66", 0, 0, 0, 1, 0, 0, 1),
        (day(20), "77", 2, 1, 1, 0, 1, 1, 2),
    ]
    rollup_df = (
        run(analytics.market_rollup, *journal).filter("dt = '2026-02-20'").drop("dt")
    )
    assert collect_sorted_rows(
        rollup_df.filter("group_level in ('region', 'total')")
    ) == [
        ("region", "66", None, 1, 1, Decimal("0.01")),
        ("region", "77", None, 2, 2, Decimal("0.02")),
        ("total", None, None, 3, 2, Decimal("0.02")),
    ]


def test_skill_demand_employer_concentration_and_pay_position(run):
    journal = (
        make_vacancy_change(
            "a", utc_time(1), salary_min=100, skills=[" SQL", "sql", "", 7]
        ),
        make_vacancy_change("b", utc_time(1), salary_min=200, skills=["sql", "Art"]),
        make_vacancy_change(
            "c", utc_time(1), salary_min=600, skills="sql", company={"inn": "200"}
        ),
        make_vacancy_change(
            "d", utc_time(1), salary_min=900, skills=["sql"], status="closed"
        ),
    )
    assert collect_sorted_rows(run(analytics.skill_demand, *journal)) == [
        ("Food", 1, "sql", 2, Decimal("66.67"), 150),
        ("Food", 2, "art", 1, Decimal("33.33"), 200),
    ]
    assert collect_sorted_rows(run(analytics.employer_concentration, *journal)) == [
        ("77", "Food", 3, 2, "100", approx(2 / 3), approx(5 / 9))
    ]
    positions = collect_sorted_rows(run(analytics.employer_pay_position, *journal))
    assert positions == [("100", 2, 1, 0, 0.75), ("200", 1, 1, 1, 3.0)]


def test_outliers_require_twenty_peers_and_over_fivefold_deviation_from_median(run):
    salaries_by_currency = {
        "RUB": [*[100] * 16, 500, 501, 20, 19],
        "USD": [*[100] * 18, 9000],
    }
    journal = [
        make_vacancy_change(
            f"{currency} {n}", utc_time(1), salary_min=salary, currency=currency
        )
        for currency, salaries in salaries_by_currency.items()
        for n, salary in enumerate(salaries)
    ]
    assert collect_sorted_rows(run(analytics.salary_outliers, *journal)) == [
        ("RUB 17", "Food", "RUB", 501, 20, 100, "high"),
        ("RUB 19", "Food", "RUB", 19, 20, 100, "low"),
    ]


def test_ingest_lag_of_exactly_one_day_is_not_late(run):
    event_times = (utc_time(4), utc_time(4) - 2 * SECOND, utc_time(5) + SECOND, None)
    journal = [
        make_vacancy_change(f"v{n}", ts, ingested_at=utc_time(5))
        for n, ts in enumerate(event_times)
    ]
    lag_df = run(
        health.ingest_lag_daily, make_vacancy_change("v0", utc_time(4, 10)), *journal
    )
    assert collect_sorted_rows(lag_df)[1] == (
        day(5),
        "job_portal",
        4,
        1,
        1,
        1,
        1,
        86_401,
        approx(86_401.9),
    )


def test_gap_detection_merges_adjacent_windows_and_ignores_failed_runs(run):
    windows = [
        (1, 4, "success"),
        (2, 3, "partial"),
        (4, 5, "success"),
        (5, 7, "failed"),
    ]
    writes = [
        make_run_write(
            n,
            f"{n}__region_77",
            window_from=utc_time(start),
            window_to=utc_time(end),
            run_status=status,
        )
        for n, (start, end, status) in enumerate(
            [*windows, (6, 6, "success"), (7, 8, "success")]
        )
    ]
    writes.append(
        make_run_write(9, "all regions", window_from=utc_time(1), window_to=utc_time(9))
    )
    gaps_df = run(runs.ingest_window_gaps, tables={RUN_WRITES: writes})
    assert collect_sorted_rows(gaps_df) == [
        ("job_portal", "77", utc_time(5), utc_time(7), 172_800)
    ]


def test_late_arriving_version_adds_one_day_and_restates_the_next(run):
    journal = (
        make_vacancy_change("a", utc_time(13)),
        make_vacancy_change("a", utc_time(12), ingested_at=utc_time(13, 21)),
        make_vacancy_change("b", utc_time(13), ingested_at=utc_time(13, 21) - SECOND),
        make_vacancy_change("b", utc_time(14), status="closed"),
    )
    restated_df = run(marts.late_version_restatement, *journal)
    assert collect_sorted_rows(
        restated_df, "dt", "change_kind", "old_first_seen_dt", "new_first_seen_dt"
    ) == [
        (day(12), "added", None, day(12)),
        (day(13), "changed", day(13), day(12)),
    ]


def test_state_and_snapshot_differ_on_blank_professions_ties_and_future_versions(run):
    journal = (
        make_vacancy_change("blank", utc_time(1), category={"specialisation": ""}),
        make_vacancy_change("future", utc_time(21)),
        make_vacancy_change("plain", utc_time(1)),
        make_vacancy_change("tie", utc_time(1), ingested_at=utc_time(3)),
        make_vacancy_change(
            "tie", utc_time(1), ingested_at=utc_time(2), status="closed"
        ),
    )
    mismatches_df = run(health.state_snapshot_mismatches, *journal)
    assert collect_sorted_rows(
        mismatches_df, "vacancy_id", "mismatch_kind", "differing_fields"
    ) == [
        ("blank", "different", ["profession_norm"]),
        ("future", "missing_in_snapshot", []),
        ("tie", "different", ["is_active"]),
    ]


def test_run_journal_reconciliation_verdicts(run):
    recorded_counts = {"exact": 1, "idle": 0, "modest": 0, "proud": 2}
    writes = [
        make_run_write(n, k, raw_rows_inserted=v)
        for n, (k, v) in enumerate(recorded_counts.items())
    ]
    journal = [
        make_vacancy_change(name, utc_time(1), run_id=name)
        for name in ("exact", "modest", "proud", "silent")
    ]
    reconciliation_df = run(
        runs.run_journal_reconciliation, *journal, tables={RUN_WRITES: writes}
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(reconciliation_df, "run_id", "verdict")
    ]
    assert verdicts == [
        "match",
        "match",
        "journal_has_more",
        "journal_has_fewer",
        "no_record",
    ]


def test_employer_directory_keeps_latest_valid_value_per_field(run):
    def make_company(**fields):
        return {"company": {"inn": "100", **fields}}

    journal = (
        make_vacancy_change(
            "a",
            utc_time(2),
            **make_company(name=" New ", ogrn=1027, kpp=" ", **{"hr-agency": "true"}),
        ),
        make_vacancy_change(
            "b",
            utc_time(3),
            status="closed",
            region_code_raw="66",
            **make_company(name=True, url={}),
        ),
        make_vacancy_change(
            "a",
            utc_time(1),
            **make_company(name="Old", kpp="77", **{"hr-agency": False}),
        ),
        make_vacancy_change("c", utc_time(1), company={"name": "No id"}),
    )
    assert collect_sorted_rows(run(marts.employer_directory, *journal)) == [
        ("100", "New", "1027", "77", None, False, utc_time(1), utc_time(3), 2, 2, 1)
    ]


def test_quarantine_triage_verdicts(run):
    versions = [("", 1), ("a", 2), ("b", 2), ("a", 1), ("a", 3), ("mended", 5)]
    rejects_page = make_page(
        1,
        *(
            make_record(vacancy_id, utc_time(n), region=None)
            for vacancy_id, n in versions
        ),
    )
    pages = [
        rejects_page,
        rejects_page,
        make_page(2, make_record("mended", utc_time(5))),
    ]
    triage_df = run(
        ingest.quarantine_triage,
        make_vacancy_change("a", utc_time(2)),
        tables={API_PAGES: pages},
    )
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(triage_df, "position", "verdict")
    ]
    assert verdicts == [
        "unidentified",
        "stored",
        "missing",
        "superseded",
        "stale",
        "stored",
    ]


def test_ingest_shortfall_audit_verdicts(run):
    def make_page_with_total(number, run_id, total):
        page = make_page(number, make_record("a", utc_time(1)), run_id=run_id)
        return page | {"body": page["body"].replace('"total": 1', f'"total": {total}')}

    totals = {"complete": "0", "passed": "3", "short": "2", "unknown": "2.0"}
    conf = {"region_code": "77", "window_from": "2026-02-01", "window_to": "2026-02-02"}
    tables = {
        API_PAGES: [
            make_page_with_total(n, *entry) for n, entry in enumerate(totals.items())
        ],
        SCHEDULER_RUNS: [make_scheduler_run(run_id, conf=conf) for run_id in totals],
        TASK_ATTEMPTS: [make_task_attempt("passed", "write_raw", "success")],
    }
    audit_df = run(runs.ingest_shortfall_audit, tables=tables)
    assert collect_sorted_rows(audit_df, "run_id", "missing_records", "verdict") == [
        ("complete", 0, "complete"),
        ("passed", 2, "watermark_passed"),
        ("short", 1, "short"),
        ("unknown", None, "unknown"),
    ]
