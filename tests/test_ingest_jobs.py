"""Tests for the ingest, regional and backfill jobs: writes, failure handling and recovery."""

import json
import re
from datetime import timedelta

import pytest

from hirescope.ingest.watermarks import (
    WATERMARK_ADVANCED,
    WATERMARK_CREATED,
    DEFAULT_WATERMARK,
)
from hirescope.jobs import ingest, regional
from hirescope.jobs.backfill import backfill
from hirescope.jobs.ingest import ingest_pages
from hirescope.jobs.regional import ingest_regions
from hirescope.jobs.run_records import Run
from hirescope.sources.landing import LandingSource, ResponseFileSource
from hirescope.sources.lookup import find_versions
from hirescope.sources.schemas import (
    FETCH_LOG,
    JOURNAL,
    API_PAGES,
    QUARANTINE,
    PIPELINE_RUNS,
    WATERMARK_HISTORY,
    WATERMARKS,
)
from hirescope.streaming.ingest import start_ingest
from tests.builders import (
    utc_time,
    make_df,
    make_fetch_log_entry,
    make_page,
    make_record,
    collect_sorted_rows,
    version,
)

COUNTERS = (
    "items_extracted",
    "raw_rows_inserted",
    "raw_rows_skipped_conflict",
    "quarantine_rows",
)


@pytest.fixture
def pages(spark):
    """Return pages with three distinct versions, a conflicting duplicate and an invalid record."""
    first_page = make_page(
        1,
        make_record("stored", utc_time(1)),
        make_record("new", utc_time(2), note="first"),
        make_record("", utc_time(2)),
    )
    second_page = make_page(
        2,
        make_record("new", utc_time(2), note="second"),
        make_record("far", utc_time(5), region="6600"),
    )
    return make_df(spark, API_PAGES, [second_page, first_page, second_page])


@pytest.fixture
def break_quarantine(monkeypatch):
    """Make quarantine writes fail and return a callable that undoes the patch."""

    def raise_disk_full(*_):
        raise OSError("disk is full")

    monkeypatch.setattr(ingest, "quarantine", raise_disk_full)
    return monkeypatch.undo


def test_ingest_deduplicates_and_replay_is_idempotent(store, pages):
    warehouse = store(version(70, "stored", utc_time(1)))
    assert collect_sorted_rows(ingest_pages(warehouse, pages), *COUNTERS) == [
        (5, 2, 2, 1)
    ]
    journal_rows = collect_sorted_rows(
        warehouse.read(JOURNAL), "raw_id", "vacancy_id", "payload", "payload_sha256"
    )
    assert [row[:2] for row in journal_rows] == [
        (70, "stored"),
        (71, "new"),
        (72, "far"),
    ]
    assert json.loads(journal_rows[1][2]) == make_record(
        "new", utc_time(2), note="first"
    )
    assert len(journal_rows[1][3]) == 64
    run_rows = collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_id", "run_status", "error_summary"
    )
    assert run_rows == [("run", "partial", "quarantine_rows=1")]

    initial_run_rows = collect_sorted_rows(warehouse.read(PIPELINE_RUNS))
    replay_df = ingest_pages(warehouse, pages, Run("replay"))
    assert collect_sorted_rows(replay_df, "run_id", *COUNTERS) == [
        ("replay", 4, 0, 4, 0)
    ]
    assert warehouse.read(JOURNAL).count() == 3
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINE), "page_id", "position", "error_reason"
    )
    assert quarantined_rows == [(1, 2, "missing required fields: id")]
    assert (
        collect_sorted_rows(warehouse.read(PIPELINE_RUNS).filter("run_id = 'run'"))
        == initial_run_rows
    )


def test_run_counters_include_pages_split_across_two_jobs(spark, warehouse, pages):
    ingest_pages(warehouse, pages.filter("page_id = 1"))
    ingest_pages(warehouse, pages, Run("run"))
    assert collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_id", "requests_total", *COUNTERS
    ) == [("run", 2, 5, 3, 1, 1)]


def test_page_refetched_on_retry_is_not_treated_as_duplicate(spark, warehouse):
    for vacancy_id, hour in (("first", 9), ("second", 10)):
        page = make_page(
            1, make_record(vacancy_id, utc_time(1)), fetched_at=utc_time(21, hour)
        )
        ingest_pages(warehouse, make_df(spark, API_PAGES, [page]))
    assert collect_sorted_rows(warehouse.read(JOURNAL), "vacancy_id") == [
        ("first",),
        ("second",),
    ]


def test_fetch_log_flags_throttled_truncated_and_failed_runs(spark, warehouse):
    run_ids = ("calm", "cut", "throttled")
    pages_df = make_df(
        spark,
        API_PAGES,
        [
            make_page(1, make_record(run_id, utc_time(1)), run_id=run_id)
            for run_id in run_ids
        ],
    )
    log_entries = [
        make_fetch_log_entry("calm", 1, http_status=200, item_count=1),
        make_fetch_log_entry("cut", 1, http_status=200, item_count=50_000),
        make_fetch_log_entry("down", 1, error_kind="timeout"),
        make_fetch_log_entry("throttled", 1, http_status=429),
        make_fetch_log_entry("throttled", 2, http_status=200, item_count=1),
    ]
    ingest_pages(
        warehouse, pages_df, fetch_log=make_df(spark, FETCH_LOG, log_entries * 2)
    )
    ingest_pages(warehouse, pages_df, Run("without the log"))
    columns = ("run_id", "run_status", "requests_total", "error_summary")
    assert collect_sorted_rows(warehouse.read(PIPELINE_RUNS), *columns) == [
        ("calm", "success", 1, None),
        ("cut", "partial", 1, "safety stop reached: max_items_reached"),
        ("down", "failed", 1, "timeouts=1"),
        ("throttled", "partial", 2, "http_429=1"),
        ("without the log", "success", 0, None),
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_page_ids_can_repeat_across_runs(spark, warehouse, tmp_path, streamed):
    for name in ("runA", "runB"):
        (tmp_path / "responses" / name).mkdir(parents=True)
        body = make_page(
            1, make_record(f"of {name}", utc_time(1)), make_record("", utc_time(1))
        )["body"]
        (tmp_path / "responses" / name / "1.json").write_text(body)
    source = ResponseFileSource(spark, str(tmp_path / "responses"), "feed")
    if streamed:
        start_ingest(source.stream(files_per_batch=1), warehouse).awaitTermination()
    else:
        ingest_pages(warehouse, source.read())
    assert collect_sorted_rows(warehouse.read(JOURNAL), "vacancy_id") == [
        ("of runA",),
        ("of runB",),
    ]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "run_id") == [
        ("runA",),
        ("runB",),
    ]
    assert (
        collect_sorted_rows(warehouse.read(PIPELINE_RUNS), *COUNTERS)
        == [(2, 1, 0, 1)] * 2
    )


def test_version_key_lookup_prunes_date_partitions(spark, store, capsys):
    undated = version(9, "undated", None, ingested_at=utc_time(9))
    misdated = version(8, "misdated", utc_time(2), source_modified_at=None)
    warehouse = store(
        *(version(n, f"v{n}", utc_time(n)) for n in range(1, 5)), misdated, undated
    )
    keys_df = make_df(
        spark, JOURNAL, [version(0, "v2", utc_time(2)), misdated, undated, undated]
    )
    matched_df = find_versions(warehouse.release(), version_keys=keys_df)
    assert collect_sorted_rows(matched_df, "raw_id") == [(2,), (8,), (9,)]
    matched_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*dt#\d+ = 2026-02-02.*isnull", capsys.readouterr().out
    )

    duplicate_record = make_record(
        "undated", utc_time(1), date_modify=undated["source_modified_at_raw"]
    )
    page = make_page(
        1,
        duplicate_record,
        make_record("misdated", utc_time(2)),
        make_record("new", utc_time(400), region="6600"),
    )
    ingest_pages(warehouse, make_df(spark, API_PAGES, [page]))
    assert collect_sorted_rows(warehouse.read(PIPELINE_RUNS), *COUNTERS) == [
        (3, 1, 2, 0)
    ]
    filtered_df = find_versions(
        warehouse.release(), region_code="6600", modified=(utc_time(400), utc_time(401))
    )
    assert collect_sorted_rows(filtered_df, "raw_id") == [(10,)]


def test_failed_ingest_writes_only_run_record(warehouse, pages, break_quarantine):
    with pytest.raises(OSError):
        ingest_pages(warehouse, pages)
    assert not warehouse.release().holds(JOURNAL)
    ((status, summary),) = collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_status", "error_summary"
    )
    assert status == "failed" and "disk is full" in summary

    break_quarantine()
    ingest_pages(warehouse, pages)
    assert collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_status", "raw_rows_inserted"
    ) == [("partial", 3)]


def test_malformed_landing_file_fails_job(spark, warehouse, tmp_path):
    # Simulate a truncated landing file.
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "pages.json").write_text('{"page_id": 1, "run_id": "ru')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        ingest_pages(
            warehouse,
            LandingSource(spark, API_PAGES, str(tmp_path / "landing")).read(),
            Run("job"),
        )
    assert collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_id", "run_status"
    ) == [("job", "failed")]


def test_raw_response_files_are_read_as_pages(spark, warehouse, tmp_path):
    run_dir = tmp_path / "responses" / "run 1+2"
    run_dir.mkdir(parents=True)
    body = {"results": {"vacancies": [make_record("я", utc_time(1))]}}
    (run_dir / "7.json").write_text(
        json.dumps(body, indent=2, ensure_ascii=False), "utf-8"
    )
    source = ResponseFileSource(spark, str(run_dir.parent), "feed")
    start_ingest(source.stream(), warehouse).awaitTermination()
    journal_rows = collect_sorted_rows(
        warehouse.read(JOURNAL), "page_id", "run_id", "source_system", "vacancy_id"
    )
    assert journal_rows == [(7, "run 1+2", "feed", "я")]
    assert source.read().dtypes == list(API_PAGES.columns.items())

    (run_dir / "notes.txt").write_text("not a page")
    with pytest.raises(Exception, match="not named PAGE_ID.json"):
        source.read().collect()


def test_regions_resume_from_their_watermarks(warehouse, pages):
    lag = timedelta(seconds=300)
    first_result = ingest_regions(warehouse, pages, utc_time(2) + lag, run=Run("early"))
    assert first_result.raw_window_to == utc_time(2)
    assert collect_sorted_rows(warehouse.read(JOURNAL), "vacancy_id") == [
        ("new",),
        ("stored",),
    ]

    second_result = ingest_regions(warehouse, pages, utc_time(6) + lag, run=Run("late"))
    assert collect_sorted_rows(
        second_result.regions, "region_code", "window_from", *COUNTERS[:3]
    ) == [
        ("66", utc_time(2), 1, 1, 0),
        ("77", utc_time(2), 2, 0, 2),
    ]
    assert ("far", "late__region_66") in collect_sorted_rows(
        warehouse.read(JOURNAL), "vacancy_id", "run_id"
    )
    assert warehouse.read(PIPELINE_RUNS).count() == 4
    history_df = warehouse.read(WATERMARK_HISTORY).filter("region_code = '66'")
    assert collect_sorted_rows(
        history_df, "new_watermark_value", "old_watermark_value", "change_source"
    ) == [
        (DEFAULT_WATERMARK, None, WATERMARK_CREATED),
        (utc_time(2), DEFAULT_WATERMARK, WATERMARK_ADVANCED),
        (utc_time(6), utc_time(2), WATERMARK_ADVANCED),
    ]


def test_watermark_is_monotonic_and_only_requested_regions_run(warehouse, pages):
    options = {
        "regions": ["66", "78"],
        "default_watermark": utc_time(9),
        "safety_lag_sec": 600,
    }
    result = ingest_regions(
        warehouse, pages, utc_time(9) + timedelta(minutes=1), **options
    )
    assert (
        collect_sorted_rows(result.regions, "window_from", "window_to")
        == [(utc_time(9), utc_time(9))] * 2
    )
    watermarks = collect_sorted_rows(
        warehouse.read(WATERMARKS), "region_code", "watermark_value"
    )
    assert watermarks == [("66", utc_time(9)), ("78", utc_time(9))]


def test_failed_ingest_does_not_advance_watermarks(warehouse, pages, break_quarantine):
    with pytest.raises(OSError):
        ingest_regions(warehouse, pages, utc_time(9), run=Run("loop"))
    assert not any(
        map(warehouse.release().holds, (JOURNAL, WATERMARKS, WATERMARK_HISTORY))
    )
    run_rows = collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_id", "run_status"
    )
    assert run_rows == [("loop__region_66", "failed"), ("loop__region_77", "failed")]


def test_completed_regions_keep_watermarks_when_later_region_fails(
    spark, warehouse, monkeypatch
):
    def fail_on_region_77(
        update, records, windows, store_windows=regional._store_windows
    ):
        if not windows.filter("region_code = '77'").isEmpty():
            raise OSError("disk is full")
        return store_windows(update, records, windows)

    default_source_page = make_page(
        1, make_record("a", utc_time(1), "66"), make_record("b", utc_time(1), "77")
    )
    agency_page = make_page(
        2,
        make_record("c", utc_time(1), "66"),
        make_record("d", utc_time(1), "66"),
        source_system="agency",
    )
    monkeypatch.setattr(regional, "_store_windows", fail_on_region_77)
    with pytest.raises(OSError):
        ingest_regions(
            warehouse,
            make_df(spark, API_PAGES, [default_source_page, agency_page]),
            utc_time(9),
            run=Run("loop"),
        )
    assert collect_sorted_rows(warehouse.read(WATERMARKS), "region_code") == [
        ("66",),
        ("66",),
    ]
    assert collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_id", "run_status", "raw_rows_inserted"
    ) == [
        ("loop__agency__region_66", "success", 2),
        ("loop__region_66", "success", 1),
        ("loop__region_77", "failed", 0),
    ]


def test_backfill_dry_run_reports_counts_without_writing(warehouse, pages):
    result = backfill(
        warehouse, pages, utc_time(2), utc_time(9), regions=["77"], dry_run=True
    )
    assert collect_sorted_rows(result.summary, *COUNTERS) == [(3, 1, 1, 1)]
    assert warehouse.release().number == 0


def test_interrupted_backfill_commits_whole_pages_and_completes_on_rerun(
    warehouse, pages
):
    def stop_requested():
        return warehouse.release().holds(JOURNAL)

    options = {"run": Run("fill"), "records_per_commit": 3}
    backfill(
        warehouse,
        pages,
        utc_time(1),
        utc_time(5),
        stop_requested=stop_requested,
        **options,
    )
    assert collect_sorted_rows(warehouse.read(JOURNAL), "vacancy_id") == [
        ("new",),
        ("stored",),
    ]
    (interrupted_run,) = warehouse.read(PIPELINE_RUNS).collect()
    assert (interrupted_run.run_type, interrupted_run.run_status) == (
        "backfill",
        "partial",
    )
    assert "GRACEFUL_SHUTDOWN" in interrupted_run.error_summary

    backfill(warehouse, pages, utc_time(1), utc_time(5), **options)
    assert collect_sorted_rows(
        warehouse.read(JOURNAL), "raw_id", "vacancy_id", "run_id"
    ) == [
        (1, "stored", "fill"),
        (2, "new", "fill"),
        (3, "far", "fill"),
    ]
    assert collect_sorted_rows(warehouse.read(PIPELINE_RUNS), *COUNTERS) == [
        (5, 1, 3, 1)
    ]
    assert not warehouse.release().holds(WATERMARKS)


def test_failed_backfill_writes_run_record(warehouse, pages, break_quarantine):
    with pytest.raises(OSError):
        backfill(warehouse, pages, utc_time(1), utc_time(5), run=Run("fill"))
    run_rows = collect_sorted_rows(
        warehouse.read(PIPELINE_RUNS), "run_id", "run_type", "run_status", "window_to"
    )
    assert run_rows == [("fill", "backfill", "failed", utc_time(5))]
