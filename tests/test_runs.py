"""Test the run classification rules against hand-computed cases."""

from datetime import timedelta
from decimal import Decimal

from hirescope.ingest.run_status import summarise_scheduled_ingest_runs
from hirescope.monitoring import health
from hirescope.monitoring.mart_runs import (
    MARKER_TASK,
    QUALITY_TASK,
    REFRESH_TASK,
    REPORT_TASK,
    scheduled_mart_runs,
)
from hirescope.monitoring.runs import apply_writes
from hirescope.operators.cards import create_single_row_df
from hirescope.sources.schemas import (
    FETCH_LOG,
    JOURNAL,
    RUN_WRITES,
    PIPELINE_RUNS,
    SCHEDULER_RUNS,
    TASK_ATTEMPTS,
)
from tests.builders import (
    utc_time,
    day,
    make_df,
    make_fetch_log_entry,
    collect_sorted_rows,
    make_run_write,
    make_scheduler_run,
    make_task_attempt,
    version,
)


def test_ingest_runs(spark):
    def make_ok_response(item_count):
        return {"http_status": 200, "item_count": item_count}

    timeout = {"error_kind": "timeout"}
    requests = {
        "short": [make_ok_response(2), make_ok_response(1)],
        "throttled": [{"http_status": 429}, make_ok_response(1)],
        "limited": [make_ok_response(2), make_ok_response(2)],
        "refused": [{"http_status": 400}],
        "down": [{"http_status": 503}, timeout, {"http_status": 500, "attempt": 5}],
        "boundary": [make_ok_response(2), {"http_status": 500, "attempt": 5}],
        "rejects": [make_ok_response(0)],
        "crashed": [],
    }
    log_entries = [
        make_fetch_log_entry(run, n, **fields)
        for run in requests
        for n, fields in enumerate(requests[run])
    ]
    run_fields = {
        "conf": {"max_pages": 2},
        "finished_at": utc_time(21) + timedelta(seconds=30.9),
    }
    attempts = [
        make_task_attempt("short", "write_raw", "failed"),
        make_task_attempt("short", "write_raw", "success", number=2),
        make_task_attempt("crashed", "fetch_pages", "failed"),
    ]
    runs_df = summarise_scheduled_ingest_runs(
        make_df(
            spark,
            SCHEDULER_RUNS,
            [make_scheduler_run(run, **run_fields) for run in requests],
        ),
        make_df(spark, FETCH_LOG, log_entries),
        make_df(spark, TASK_ATTEMPTS, attempts),
        make_df(spark, "run_id string, quarantine_rows bigint", [("rejects", 1)]),
        utc_time(28),
    )
    boundary_reason = "http_500_boundary_after_data"
    assert collect_sorted_rows(
        runs_df, "run_id", "stop_reason", "run_status", "error_summary"
    ) == [
        (
            "boundary",
            boundary_reason,
            "success",
            f"http_5xx=1; stop_reason={boundary_reason}",
        ),
        (
            "crashed",
            None,
            "failed",
            "critical_error; upstream task failed: fetch_pages",
        ),
        ("down", None, "failed", "http_5xx=2; timeouts=1"),
        (
            "limited",
            "max_pages_reached",
            "partial",
            "safety stop reached: max_pages_reached",
        ),
        ("refused", None, "failed", None),
        ("rejects", "empty_page", "partial", "quarantine_rows=1"),
        ("short", "short_page", "success", None),
        ("throttled", "short_page", "partial", "http_429=1"),
    ]
    assert collect_sorted_rows(runs_df.select("duration_sec").distinct()) == [(30,)]


def test_mart_runs(spark):
    def make_attempts(
        run, snapshot_rows=10, coverage="55.5", refresh="success", report="success"
    ):
        row_counts = {
            "snapshot_rows": snapshot_rows,
            "market_rows": 20,
            "employer_rows": 30,
        }
        return [
            make_task_attempt(run, REFRESH_TASK, refresh, **row_counts),
            make_task_attempt(
                run, QUALITY_TASK, "success", avg_salary_coverage_pct=Decimal(coverage)
            ),
            make_task_attempt(run, REPORT_TASK, report),
        ]

    attempts = [
        *make_attempts("fine"),
        *make_attempts("no report", report="failed"),
        *make_attempts(
            "broken",
            snapshot_rows=0,
            coverage="5",
            refresh="failed",
            report="upstream_failed",
        ),
        make_task_attempt("broken", MARKER_TASK, "success", file_path="m.json"),
    ]
    run_ids = ("fine", "no report", "broken", "silent")
    scheduler_runs_df = make_df(
        spark,
        SCHEDULER_RUNS,
        [make_scheduler_run(run, dag_id="stg_marts") for run in run_ids],
    )
    runs_df = scheduled_mart_runs(
        scheduler_runs_df, make_df(spark, TASK_ATTEMPTS, attempts)
    )
    full_error_summary = (
        "upstream_failed_tasks=refresh_marts; warning_code=EXCEL_BUILD_FAILED; "
        "error_code=DQ_CRITICAL_SNAPSHOT_EMPTY; "
        "warning_code=DQ_LOW_SALARY_COVERAGE avg_salary_coverage_pct=5.00; quality_marker=m.json"
    )
    assert collect_sorted_rows(
        runs_df, "run_id", "quality_label", "run_status", "error_summary"
    ) == [
        ("broken", "failed", "failed", full_error_summary),
        ("fine", "ok", "success", None),
        ("no report", "ok", "partial", "warning_code=EXCEL_BUILD_FAILED"),
        ("silent", "failed", "success", None),
    ]


def test_incremental_writes_match_single_batch(spark):
    writes = [
        make_run_write(
            1, "r", started_at=utc_time(1), requests_total=9, error_summary="first"
        ),
        make_run_write(
            2, "r", dag_id="stg_marts", started_at=utc_time(2), run_status="partial"
        ),
        make_run_write(3, "r", run_status="done"),
    ]
    single_batch_df = apply_writes(make_df(spark, RUN_WRITES, writes))
    stored_df = apply_writes(make_df(spark, RUN_WRITES, writes[:1]))
    assert collect_sorted_rows(
        apply_writes(make_df(spark, RUN_WRITES, writes[1:]), stored_df)
    ) == collect_sorted_rows(single_batch_df)
    columns = (
        "dag_id",
        "started_at",
        "requests_total",
        "run_status",
        "error_summary",
        "write_count",
    )
    assert collect_sorted_rows(single_batch_df, *columns) == [
        ("raw_ingest_vacancies", utc_time(1), 9, "partial", None, 2)
    ]


def test_freshness_thresholds(spark):
    journal_df = make_df(spark, JOURNAL, [version(1, "a", utc_time(1))])
    runs_df = make_df(spark, PIPELINE_RUNS, [])
    cases = {
        -0.5: (-1, "ok"),
        360.9: (360, "ok"),
        361: (361, "warning"),
        721: (721, "error"),
    }
    for minutes, expected in cases.items():
        freshness_df = health.compute_freshness(
            journal_df, runs_df, utc_time(1) + timedelta(minutes=minutes)
        )
        assert collect_sorted_rows(
            freshness_df, "freshness_delay_min", "freshness_severity"
        ) == [expected]


def test_status_card_counts_errors_and_warnings(spark):
    def get_dq_counts(severity="ok", diff_pct=0, unknown_pct=0, future_rows=0):
        run = {
            "latest_run_id": "r",
            "latest_run_status": "success",
            "quality_label": "ok",
        }
        freshness_df = create_single_row_df(
            spark, **run, freshness_delay_min=1, freshness_severity=severity
        )
        volume_diffs = {f"{layer}_diff_pct": 0 for layer in health.LAYERS} | {
            "stg_rows_diff_pct": diff_pct
        }
        volumes_df = create_single_row_df(
            spark, dt=day(1), **dict.fromkeys(health.LAYERS, 1), **volume_diffs
        )
        quality_df = create_single_row_df(
            spark,
            dt=day(1),
            unknown_region_pct=0,
            unknown_profession_pct=unknown_pct,
            active_without_salary_pct=0,
            source_modified_at_future_rows=future_rows,
            critical_emptiness=False,
        )
        card_df = health.build_status_card(freshness_df, volumes_df, quality_df, day(1))
        return collect_sorted_rows(card_df, "dq_error_count", "dq_warning_count")[0]

    assert get_dq_counts(diff_pct=-39.99, unknown_pct=20) == (0, 0)
    assert get_dq_counts(severity="warning", diff_pct=-40, unknown_pct=40) == (0, 2)
    assert get_dq_counts(diff_pct=-70, unknown_pct=21) == (1, 1)
    assert get_dq_counts(severity="error", unknown_pct=41, future_rows=1) == (2, 0)
