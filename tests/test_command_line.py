"""Tests for the CLI commands and for views over a warehouse built through the CLI."""

import os
import signal

import pyarrow.parquet as pq
import pytest

from hirescope.cli import main
from hirescope.jobs import backfill
from hirescope.jobs.run_records import apply_run_writes
from hirescope.plans import business_sql, clock, health_sql, runs_sql
from hirescope.sources.landing import LandingSource
from hirescope.sources.schemas import (
    EMPLOYER_DIRECTORY,
    FETCH_LOG,
    JOURNAL,
    MARKET_DAILY_KPIS,
    API_PAGES,
    RUN_WRITES,
    PIPELINE_RUNS,
    SCHEDULER_RUNS,
    DAILY_SNAPSHOT,
    VACANCY_STATE,
    TASK_ATTEMPTS,
)
from hirescope.sources.tables import TableReader
from hirescope.sources.warehouse import Warehouse
from hirescope.views import Views
from tests.builders import (
    utc_time,
    day,
    make_df,
    make_fetch_log_entry,
    make_page,
    make_record,
    collect_sorted_rows,
    make_scheduler_run,
    make_task_attempt,
)
from tests.comparison import assert_same_rows, connect, run_query
from tests.test_datasets import DATASETS, REFERENCE_QUERIES

VIEW_QUERIES = {
    **{
        name: getattr(module, name.upper())
        for name in Views.NAMES
        for module in (business_sql, health_sql, runs_sql)
        if hasattr(module, name.upper())
    },
    "period_view": f"from ({business_sql.DASHBOARD_PERIOD_VIEW}) where period_days = 30",
    "state_dq_summary": f"""
        select * exclude (state_name) from ({health_sql.STATE_DQ_SUMMARY})
        where state_name = 'loaded'""",
}


def command(warehouse: Warehouse, *args: object) -> int:
    return main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture(scope="module")
def built(spark, sample_tables, tmp_path_factory) -> Warehouse:
    reader = TableReader(spark, str(sample_tables / "sf0.001"))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    for name in ("vacancy_journal", "status_map"):
        command(warehouse, "adopt", name, f"{reader.folder}/{name}.parquet")
    command(warehouse, "normalise")
    command(warehouse, "load-state")
    command(warehouse, "refresh", "--date-to", clock.TODAY)
    apply_run_writes(warehouse, reader.read(RUN_WRITES))
    return warehouse


@pytest.fixture
def landing(spark, tmp_path) -> str:
    pages = [
        make_page(n, make_record(f"v{n}", utc_time(n), status="Открыта", salary_min=9))
        for n in (1, 2)
    ]
    LandingSource(spark, API_PAGES, str(tmp_path / "landing")).deliver(
        make_df(spark, API_PAGES, pages)
    )
    return str(tmp_path / "landing")


@pytest.mark.parametrize("name", Views.NAMES)
def test_warehouse_views_match_reference_sql(built, sample_tables, tmp_path, name):
    assert (
        command(built, "view", name, "--now", clock.NOW, "--save", tmp_path / "view")
        == 0
    )
    expected = run_query(connect(sample_tables / "sf0.001"), VIEW_QUERIES[name])
    assert_same_rows(pq.read_table(tmp_path / "view"), expected)


def test_sql_command_queries_tables_and_views(built, capsys):
    query = "select dt from top_regions join market_daily_kpis using (dt) limit 1"
    assert command(built, "sql", query, "--labels") == 0
    stdout = capsys.readouterr().out
    assert "Дата" in stdout and "2026-02-20" in stdout


def test_dataset_command_reads_as_of_date_without_modifying_warehouse(built, tmp_path):
    release_before = built.release().number
    args = [
        "--tables",
        built.root,
        "--set",
        "today=2026-02-03",
        "--save",
        str(tmp_path / "x"),
    ]
    assert main(["dataset", "vacancies_daily", *args]) == 0
    counts_df = (
        built.read(DAILY_SNAPSHOT)
        .filter("dt <= '2026-02-03'")
        .groupBy("dt", "region_norm")
        .count()
    )
    expected = counts_df.withColumnRenamed("count", "vacancies_count").toArrow()
    assert_same_rows(pq.read_table(tmp_path / "x"), expected)
    assert built.release().number == release_before


def test_report_dry_run_writes_no_files(built, tmp_path, capsys):
    assert command(built, "report", "--output", tmp_path, "--dry-run") == 0
    assert "2026-02-20" in capsys.readouterr().out
    assert not list(tmp_path.iterdir())


def test_ingest_regions_passes_window_end_to_mart_run(warehouse, landing, tmp_path):
    command(warehouse, "edit-statuses")
    args = [
        "--landing",
        landing,
        "--now",
        utc_time(3, 21.05),
        "--output",
        tmp_path / "out",
    ]
    assert command(warehouse, "ingest-regions", *args, "--run-id", "loop") == 0
    assert collect_sorted_rows(
        warehouse.read(MARKET_DAILY_KPIS), "dt", "active_vacancies"
    ) == [(day(3), 2)]
    assert collect_sorted_rows(warehouse.read(PIPELINE_RUNS), "run_id") == [
        ("loop__marts",),
        ("loop__region_77",),
    ]


def test_failed_mart_run_returns_nonzero_exit_code(warehouse, tmp_path):
    date_args = ["--date-from", "first", "--date-to", "last"]
    assert command(warehouse, "mart-run", "--output", tmp_path / "out", *date_args) == 1


def test_sigterm_stops_backfill_at_page_boundary(warehouse, landing, monkeypatch):
    store_records = backfill.store_records

    def store_with_sigterm(*store_args):
        os.kill(os.getpid(), signal.SIGTERM)
        return store_records(*store_args)

    monkeypatch.setattr(backfill, "store_records", store_with_sigterm)
    window_args = ["--window-from", "2026-01-01", "--window-to", "2026-03-01T00:00:00Z"]
    args = ["--landing", landing, *window_args, "--records-per-commit", 1]
    assert command(warehouse, "backfill", *args) == 0
    assert collect_sorted_rows(warehouse.read(JOURNAL), "vacancy_id") == [("v1",)]
    assert collect_sorted_rows(warehouse.read(PIPELINE_RUNS), "run_status") == [
        ("partial",)
    ]


def test_streamed_journal_can_be_compacted_and_loaded(warehouse, landing, capsys):
    assert command(warehouse, "stream", "ingest", "--landing", landing) == 0
    command(warehouse, "compact", "vacancy_journal")
    command(warehouse, "load-state")
    assert warehouse.read(VACANCY_STATE).count() == 2
    capsys.readouterr()
    command(warehouse, "obsolete", "--keep-releases", 1)
    (obsolete_path,) = capsys.readouterr().out.splitlines()
    assert "/vacancy_journal/write=" in obsolete_path


@pytest.mark.parametrize(
    "name",
    [
        "dq_daily",
        "top_regions",
        "state_snapshot_mismatches",
        "employer_identity_groups",
    ],
)
def test_datasets_on_normalised_warehouse_match_reference_sql(
    spark, built, sample_tables, name
):
    expected = run_query(connect(sample_tables / "sf0.001"), REFERENCE_QUERIES[name])
    assert_same_rows(DATASETS[name](spark, built.root).toArrow(), expected)


def test_directory_and_lookup_commands(built, tmp_path):
    assert command(built, "directory") == 0
    assert not built.read(EMPLOYER_DIRECTORY).isEmpty()
    command(
        built, "lookup", "--region-code", "7700000000000", "--save", tmp_path / "found"
    )
    region_codes = pq.read_table(tmp_path / "found")["region_code_raw"].to_pylist()
    assert set(region_codes) == {"7700000000000"}


def test_ingest_and_stream_runs_derive_run_status_from_logs(
    spark, warehouse, landing, tmp_path
):
    logs = {
        "--request-log": (FETCH_LOG, [make_fetch_log_entry("run", 1, http_status=429)]),
        "--task-attempts": (
            TASK_ATTEMPTS,
            [make_task_attempt("run", "write_raw", "failed")],
        ),
        "--scheduler-runs": (SCHEDULER_RUNS, [make_scheduler_run("run")]),
    }
    args = ["--landing", landing]
    for flag, (table, rows) in logs.items():
        LandingSource(spark, table, str(tmp_path / table.name)).deliver(
            make_df(spark, table, rows)
        )
        args += [flag, tmp_path / table.name]
    command(warehouse, "ingest", *args[:4])
    assert collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_status", "raw_rows_inserted"
    ) == [("partial", 2)]
    command(warehouse, "stream-runs", *args)
    assert collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_status", "raw_rows_inserted"
    ) == [("failed", 2)]
