"""Test that streams resume from checkpoints, accept late data and replay batches idempotently."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hirescope.plans import streams_sql
from hirescope.plans.runs import ingest_run_record
from hirescope.plans.streams import stream_ingest_pages, stream_run_records
from hirescope.sources import schemas, scratch
from hirescope.sources.landing import LandingSource, replay_as_stream
from hirescope.sources.schemas import FETCH_LOG, JOURNAL, API_PAGES
from hirescope.sources.tables import TableReader
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming import ingest, journal
from hirescope.streaming.runner import start_stream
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
    version,
    write_tables,
)
from tests.comparison import connect


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a helper that writes rows to the landing directory and runs a stream over them.

    With `crash`, the first attempt fails after publishing but before Spark commits the batch,
    so the restarted query replays the same batch.
    """

    def run_stream(start_query, table, *rows, crash=False):
        source = LandingSource(spark, table, str(tmp_path / "landing"))
        source.deliver(make_df(spark, table, rows))
        if crash:
            original_publish = Warehouse._publish

            def publish_then_fail(self, update):
                original_publish(self, update)
                raise OSError("the application was lost")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Warehouse, "_publish", publish_then_fail)
                start_query(source.stream(), warehouse).awaitTermination()
        start_query(source.stream(), warehouse).awaitTermination()

    return run_stream


def test_replay_preserves_all_rows_across_micro_batches(
    spark, sample_tables, warehouse
):
    reader = TableReader(spark, str(sample_tables / "sf0.001"))
    batches = []
    stream_df = replay_as_stream(reader, API_PAGES, "json", batches=3)
    query = start_stream(
        "copy",
        stream_df,
        warehouse,
        lambda _, batch_df: batches.append(collect_sorted_rows(batch_df)),
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, []), key=lambda row: row[0]) == collect_sorted_rows(
        reader.read(API_PAGES)
    )


def test_multi_file_table_is_replayed_in_place(spark, warehouse, tmp_path):
    journal_df = make_df(
        spark, JOURNAL, [version(n, f"v{n}", utc_time(1)) for n in range(40)]
    )
    journal_df.repartition(20).write.parquet(str(tmp_path / "vacancy_journal.parquet"))
    stream_df = replay_as_stream(
        TableReader(spark, str(tmp_path)), JOURNAL, "parquet", batches=2
    )
    source_paths = []
    paths_df = stream_df.select("_metadata.file_path")
    query = start_stream(
        "copy",
        paths_df,
        warehouse,
        lambda _, batch_df: source_paths.extend(collect_sorted_rows(batch_df)),
    )
    query.awaitTermination()
    assert len(source_paths) == 40 and all(
        "vacancy_journal.parquet" in path for (path,) in source_paths
    )


def test_streaming_ingest_appends_same_versions_as_batch_job(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    streamed_df = stream_ingest_pages(spark, str(data_dir))
    modified_at_micros = F.unix_micros("source_modified_at")
    appended_rows = collect_sorted_rows(
        streamed_df.withColumn("source_modified_at", modified_at_micros)
    )
    candidate_rows = connect(data_dir).sql(streams_sql.PAGES_OF_NEW_VERSIONS).fetchall()
    assert [row[:3] for row in appended_rows] == sorted(
        {row[:3] for row in candidate_rows}
    )
    assert set(appended_rows) <= set(candidate_rows)


def test_ingest(warehouse, deliver):
    first_page = make_page(
        1, make_record("a", utc_time(1)), make_record("", utc_time(1))
    )
    deliver(ingest.start_ingest, API_PAGES, first_page, crash=True)
    deliver(
        ingest.start_ingest,
        API_PAGES,
        first_page,
        make_page(2, make_record("a", utc_time(1)), make_record("b", utc_time(-300))),
    )
    assert collect_sorted_rows(warehouse.read(JOURNAL), "raw_id", "vacancy_id") == [
        (1, "a"),
        (2, "b"),
    ]
    assert warehouse.read(schemas.QUARANTINE).count() == 1


def test_run_records_handle_out_of_order_pages_logs_and_attempts(
    spark, warehouse, tmp_path
):
    runs_df = make_df(
        spark,
        schemas.SCHEDULER_RUNS,
        [make_scheduler_run("run"), make_scheduler_run("silent")],
    )
    tables = (API_PAGES, FETCH_LOG, schemas.TASK_ATTEMPTS)
    sources = [
        LandingSource(spark, table, str(tmp_path / table.name)) for table in tables
    ]

    def process_batches(*batches):
        for source, rows in zip(sources, batches):
            source.deliver(make_df(spark, source.table, rows))
        streams = (source.stream() for source in sources)
        ingest.start_run_records_stream(
            *streams, runs_df, warehouse, now=utc_time(22)
        ).awaitTermination()
        columns = ("run_id", "run_status", "requests_total", "raw_rows_inserted")
        return collect_sorted_rows(
            warehouse.read(schemas.PIPELINE_RUNS), *columns, "raw_rows_skipped_conflict"
        )

    page = make_page(1, make_record("a", utc_time(1)))
    log_entry = make_fetch_log_entry("run", 1, http_status=200, item_count=1)
    failure = make_task_attempt("run", "write_raw", "failed")
    retry = make_task_attempt("run", "write_raw", "success", 2)
    empty_run = ("silent", "success", 0, 0, 0)
    assert process_batches([page], [], [failure]) == [
        ("run", "failed", 0, 1, 0),
        empty_run,
    ]
    assert process_batches([page], [log_entry, log_entry], [retry, failure]) == [
        ("run", "success", 1, 1, 0),
        empty_run,
    ]


def test_run_records_do_not_write_page_bodies_to_scratch(spark, tmp_path, monkeypatch):
    tables = {
        API_PAGES: [make_page(1, make_record("a", utc_time(1)))],
        FETCH_LOG: [make_fetch_log_entry("run", 1, http_status=200, item_count=1)],
        schemas.SCHEDULER_RUNS: [make_scheduler_run("run")],
    }
    written_schemas = []

    def spy_write_parquet(df, path, original_write=scratch.write_parquet):
        written_schemas.append(df.schema.simpleString())
        original_write(df, path)

    monkeypatch.setattr(scratch, "write_parquet", spy_write_parquet)
    records_df = stream_run_records(spark, str(write_tables(tmp_path, tables)))
    assert collect_sorted_rows(
        records_df, "run_id", "requests_total", "raw_rows_inserted"
    ) == [("run", 1, 1)]
    assert written_schemas and not any("body:" in schema for schema in written_schemas)


def test_streaming_run_records_match_batch_job_except_for_insert_attribution(
    spark, sample_tables
):
    def collect_comparable_results(dataset):
        records_df = dataset(spark, str(sample_tables / "sf0.01"))
        valid_count = F.col("raw_rows_inserted") + F.col("raw_rows_skipped_conflict")
        comparable_df = records_df.withColumn("raw_rows_skipped_conflict", valid_count)
        total_inserted = records_df.agg(F.sum("raw_rows_inserted")).first()[0]
        return total_inserted, collect_sorted_rows(
            comparable_df.drop("raw_rows_inserted", "max_ingested_at", "run_status")
        )

    assert collect_comparable_results(stream_run_records) == collect_comparable_results(
        ingest_run_record
    )


def test_latest_state(store, deliver):
    warehouse = store()
    start_query = journal.start_latest_state
    initial_versions = version(5, "a", utc_time(300)), version(
        6, "b", utc_time(2), run_id="z"
    )
    deliver(start_query, JOURNAL, *initial_versions, crash=True)
    deliver(
        start_query,
        JOURNAL,
        version(7, "a", utc_time(1)),
        version(8, "b", utc_time(2), run_id="a"),
    )
    assert collect_sorted_rows(
        warehouse.read(schemas.VACANCY_STATE), "vacancy_id", "raw_id"
    ) == [("a", 5), ("b", 8)]


def test_late_version_adds_closure(store, deliver):
    warehouse = store()
    deliver(
        journal.start_closures,
        JOURNAL,
        version(1, "a", utc_time(1)),
        version(2, "a", utc_time(5)),
    )
    assert collect_sorted_rows(warehouse.read(schemas.CLOSURES)) == [
        ("a", 2, 0, 0, None, True)
    ]
    deliver(
        journal.start_closures,
        JOURNAL,
        version(3, "a", utc_time(3), status="?"),
        crash=True,
    )
    assert collect_sorted_rows(warehouse.read(schemas.CLOSURES)) == [
        ("a", 3, 1, 1, utc_time(3), True)
    ]


def test_market_kpis_are_restated_and_extended_to_new_dates(store, deliver):
    warehouse = store()
    initial_version = version(1, "a", utc_time(2), region_code_raw="66")
    deliver(partial(journal.start_market, date_to=day(3)), JOURNAL, initial_version)
    late_versions = version(2, "a", utc_time(1)), version(
        3, "a", utc_time(2, 10), status="closed"
    )
    deliver(
        partial(journal.start_market, date_to=day(4)),
        JOURNAL,
        *late_versions,
        crash=True,
    )
    columns = (
        "dt",
        "region_norm",
        "active_vacancies",
        "new_vacancies",
        "closed_vacancies",
    )
    assert collect_sorted_rows(warehouse.read(schemas.MARKET_DAILY_KPIS), *columns) == [
        (day(1), "77", 1, 1, 0),
        (day(2), "77", 0, 0, 1),
        (day(3), "77", 0, 0, 0),
        (day(4), "77", 0, 0, 0),
    ]


def test_late_version_recomputes_only_affected_group(spark, store, monkeypatch):
    warehouse, recomputed_regions = store(), set()

    def apply_batch(*versions):
        batch_df = make_df(spark, JOURNAL, versions)
        warehouse.apply(lambda update: journal.market_batch(update, batch_df, day(3)))

    def spy_market_from_changes(
        changes_df, *dates, original_compute=journal.market_from_changes
    ):
        recomputed_regions.update(collect_sorted_rows(changes_df, "region_norm"))
        return original_compute(changes_df, *dates)

    apply_batch(
        version(1, "a", utc_time(2)), version(2, "b", utc_time(2), region_code_raw="66")
    )
    (initial_changes_dir,) = warehouse.release().folders(schemas.MARKET_CHANGES)
    monkeypatch.setattr(journal, "market_from_changes", spy_market_from_changes)
    apply_batch(version(3, "c", utc_time(1)))
    assert recomputed_regions == {("77",)}
    assert initial_changes_dir in warehouse.release().folders(schemas.MARKET_CHANGES)
    assert collect_sorted_rows(
        warehouse.read(schemas.MARKET_DAILY_KPIS),
        "region_norm",
        "dt",
        "active_vacancies",
    ) == [
        ("66", day(2), 1),
        ("66", day(3), 1),
        ("77", day(1), 1),
        ("77", day(2), 2),
        ("77", day(3), 2),
    ]


def test_full_cycle_propagates_pages_to_market_kpis(store, deliver):
    warehouse = store(version(1, "a", utc_time(1)), version(2, "b", utc_time(1)))
    closed_record = make_record(
        "a", utc_time(2), status="closed", category={"specialisation": "Food"}
    )
    deliver(
        partial(ingest.start_cycle, date_to=day(2)),
        API_PAGES,
        make_page(1, closed_record),
        crash=True,
    )
    assert collect_sorted_rows(
        warehouse.read(schemas.VACANCY_STATE), "raw_id", "is_active"
    ) == [(2, True), (3, False)]
    assert collect_sorted_rows(warehouse.read(schemas.CLOSURES), "closure_count") == [
        (0,),
        (1,),
    ]
    market_kpis = collect_sorted_rows(
        warehouse.read(schemas.MARKET_DAILY_KPIS),
        "dt",
        "active_vacancies",
        "closed_vacancies",
    )
    assert market_kpis == [(day(1), 2, 0), (day(2), 1, 1)]


def test_hourly_volumes(warehouse, deliver):
    first_page = make_page(
        1, make_record("a", utc_time(1)), make_record("b", utc_time(300))
    )
    deliver(ingest.start_hourly_volumes, API_PAGES, first_page)
    second_page = make_page(
        2, make_record("a", utc_time(1)), make_record("a", utc_time(1, 9.5))
    )
    deliver(ingest.start_hourly_volumes, API_PAGES, first_page, second_page, crash=True)
    counts = collect_sorted_rows(warehouse.read(schemas.HOURLY_VOLUMES))
    assert counts == [(utc_time(1), "77", 3, 2), (utc_time(300), "77", 1, 1)]


def test_error_windows(warehouse, deliver):
    latest_entry = make_fetch_log_entry(
        "r", 2, requested_at=utc_time(25), http_status=200
    )
    deliver(ingest.start_error_windows, FETCH_LOG, latest_entry)
    late_entry = make_fetch_log_entry("r", 1, requested_at=utc_time(1), http_status=429)
    deliver(ingest.start_error_windows, FETCH_LOG, latest_entry, late_entry, crash=True)
    windows = collect_sorted_rows(
        warehouse.read(schemas.ERROR_WINDOWS), "request_count", "failed_count"
    )
    assert windows == [(1, 0)] * 4 + [(1, 1)] * 4
