"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.times import business_date, utc_now
from hirescope.ingest.watermarks import DEFAULT_SAFETY_LAG_SEC, DEFAULT_WATERMARK
from hirescope.jobs import state as state_jobs
from hirescope.jobs.backfill import DEFAULT_RECORDS_PER_COMMIT, backfill
from hirescope.jobs.cycle import run_cycle
from hirescope.jobs.ingest import ingest_pages
from hirescope.jobs.mart_run import MartSettings, run_marts
from hirescope.jobs.marts import (
    ALL_MARTS,
    refresh_directory,
    refresh_from_snapshot,
    refresh_marts,
)
from hirescope.jobs.regional import ingest_regions
from hirescope.jobs.report import REPORT_FORMATS, export_report
from hirescope.jobs.restatement import restate_statuses
from hirescope.jobs.run_records import Run
from hirescope.jobs.versions import normalise_journal
from hirescope.marts.labels import with_display_labels
from hirescope.marts.report import ReportConfig
from hirescope.monitoring.mart_runs import QualityThresholds
from hirescope.monitoring.runs import (
    DEFAULT_SOURCE,
    FAILED,
    MANUAL,
    REGION_LOOP_DAG,
    RUN_TYPES,
)
from hirescope.plans import (
    analytics,
    business,
    health,
    ingest,
    marts,
    models,
    runs,
    state,
    streams,
)
from hirescope.session import build_session
from hirescope.sources import files
from hirescope.sources.landing import LandingSource, ResponseFileSource
from hirescope.sources.lookup import find_versions
from hirescope.sources.schemas import (
    FETCH_LOG,
    JOURNAL,
    API_PAGES,
    SCHEDULER_RUNS,
    STATUS_MAP_EDITS,
    TABLES,
    TASK_ATTEMPTS,
    TableSpec,
)
from hirescope.sources.warehouse import Warehouse
from hirescope.state.status_map import build_default_edits
from hirescope.streaming.ingest import (
    start_cycle,
    start_error_windows,
    start_hourly_volumes,
    start_ingest,
    start_run_records_stream,
)
from hirescope.streaming.journal import start_closures, start_latest_state, start_market
from hirescope.views import Views

Options = argparse.Namespace
Option = tuple[str, dict]

STREAMS = {
    "ingest": (API_PAGES, start_ingest),
    "cycle": (API_PAGES, start_cycle),
    "hourly-volumes": (API_PAGES, start_hourly_volumes),
    "error-windows": (FETCH_LOG, start_error_windows),
    "latest-state": (JOURNAL, start_latest_state),
    "closures": (JOURNAL, start_closures),
    "market": (JOURNAL, start_market),
}

_commands: dict[
    str, tuple[Callable[[SparkSession, Options], int | None], Sequence[Option]]
] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="hirescope", description="Labour-market monitoring."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    handler, _ = _commands[options.command]
    return handler(build_session(options.local_cores), options) or 0


def discover_datasets() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `hirescope.plans` that take `(spark, data_dir)`, keyed by name."""
    modules = (ingest, runs, state, marts, business, health, analytics, streams, models)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def _command(name: str, *options: Option):
    def register(handler):
        _commands[name] = handler, options
        return handler

    return register


def _option(flag: str, **kwargs) -> Option:
    return flag, kwargs


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_time_argument(text: str) -> tuple[str, date | datetime]:
    name, _, value = text.partition("=")
    return name, _parse_timestamp(value) if ":" in value else date.fromisoformat(value)


WAREHOUSE_OPTION = _option(
    "--warehouse", required=True, help="root folder of the stored tables"
)
LANDING_OPTIONS = (
    _option("--landing", required=True, help="folder of landed files"),
    _option(
        "--landing-format", choices=("json", "parquet", "responses"), default="json"
    ),
)
REQUEST_LOG_OPTION = _option(
    "--request-log", help="folder of the feed client's log, as JSON lines"
)
TRIGGER_OPTIONS = (
    _option(
        "--interval", help="keep running, such as '1 minute'; default: catch up and end"
    ),
    _option("--files-per-batch", type=int),
)
SOURCE_OPTION = _option("--source-system", default=DEFAULT_SOURCE)
RUN_OPTIONS = (
    _option("--run-id", help="give the same id again to retry a run"),
    _option("--run-type", choices=RUN_TYPES, default=MANUAL),
    SOURCE_OPTION,
)
REGION_OPTION = _option(
    "--region", action="append", default=[], help="may be repeated; default: all"
)
NOW_OPTION = _option(
    "--now", type=_parse_timestamp, help="the time to work as of; default: the clock"
)
OUTPUT_OPTION = _option(
    "--output", required=True, help="folder for reports and markers"
)
REPORT_CONFIG_OPTION = _option(
    "--report-config", help="JSON file with title, sheet names and contact"
)
LOOK_BACK_OPTION = _option(
    "--look-back", action="store_true", help="count closures on the first day too"
)
RESULT_OPTIONS = (
    _option(
        "--save", help="write the rows to this new Parquet folder and do not show them"
    ),
    _option("--rows", type=int, default=20, help="how many rows to show"),
    _option("--labels", action="store_true", help="use display labels as column names"),
)


@_command(
    "adopt",
    WAREHOUSE_OPTION,
    _option("table", choices=TABLES, metavar="TABLE"),
    _option("path"),
)
def _register_parquet_files(spark: SparkSession, options: Options) -> None:
    """Register existing Parquet files as a table's data without copying them."""
    with Warehouse(spark, options.warehouse).update() as update:
        update.adopt(TABLES[options.table], options.path)


@_command(
    "edit-statuses",
    WAREHOUSE_OPTION,
    _option("--edits", help="Parquet edits; default: built in"),
)
def _edit_statuses(spark: SparkSession, options: Options) -> None:
    """Upsert edits, or the default entries, into the status lookup."""
    if options.edits:
        edits_df = LandingSource(
            spark, STATUS_MAP_EDITS, options.edits, "parquet"
        ).read()
    else:
        edits_df = build_default_edits(spark)
    state_jobs.edit_status_map(Warehouse(spark, options.warehouse), edits_df).show(100)


@_command(
    "restate",
    WAREHOUSE_OPTION,
    _option("--edits", required=True, help="Parquet edits"),
    *RESULT_OPTIONS,
)
def _restate(spark: SparkSession, options: Options) -> None:
    """Apply status lookup edits to all history and show the changed market rows."""
    edits_df = LandingSource(spark, STATUS_MAP_EDITS, options.edits, "parquet").read()
    restatement = restate_statuses(Warehouse(spark, options.warehouse), edits_df)
    print("rows changed:", restatement.rows_changed)
    _save_or_show(restatement.market_changes, options)


@_command(
    "ingest", WAREHOUSE_OPTION, *LANDING_OPTIONS, REQUEST_LOG_OPTION, *RUN_OPTIONS
)
def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest the landed pages, optionally filtered by run ID."""
    pages_df = _create_landing_source(spark, options, API_PAGES).read()
    log_df = _read_request_log(spark, options)
    if options.run_id:
        run_filter = F.col("run_id") == options.run_id
        pages_df = pages_df.filter(run_filter)
        log_df = None if log_df is None else log_df.filter(run_filter)
    ingest_pages(
        Warehouse(spark, options.warehouse), pages_df, _create_run(options), log_df
    ).show()


@_command(
    "ingest-regions",
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    *RUN_OPTIONS,
    REGION_OPTION,
    NOW_OPTION,
    _option("--safety-lag-sec", type=int, default=DEFAULT_SAFETY_LAG_SEC),
    _option("--default-watermark", type=_parse_timestamp, default=DEFAULT_WATERMARK),
    _option(
        "--output", help="go on to the mart run, with report and marker in this folder"
    ),
    REPORT_CONFIG_OPTION,
)
def _ingest_regions(spark: SparkSession, options: Options) -> int:
    """Incrementally ingest each region from its watermark, then advance the watermarks."""
    warehouse = Warehouse(spark, options.warehouse)
    run = _create_run(options)
    config = _load_report_config(spark, options)
    result = ingest_regions(
        warehouse,
        _create_landing_source(spark, options, API_PAGES).read(),
        options.now or utc_now(),
        regions=options.region,
        safety_lag_sec=options.safety_lag_sec,
        default_watermark=options.default_watermark,
        run=run,
    )
    result.regions.show()
    if not options.output:
        return 0
    settings = MartSettings(
        raw_window_to=result.raw_window_to.isoformat(),
        source_run_id=run.run_id,
        source_dag_id=REGION_LOOP_DAG,
    )
    return _get_exit_code(
        run_marts(warehouse, settings, options.output, run.then("marts"), config)
    )


@_command(
    "backfill",
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    *RUN_OPTIONS,
    REGION_OPTION,
    _option("--window-from", type=_parse_timestamp, required=True),
    _option("--window-to", type=_parse_timestamp, required=True),
    _option(
        "--dry-run", action="store_true", help="count the records and write nothing"
    ),
    _option("--records-per-commit", type=int, default=DEFAULT_RECORDS_PER_COMMIT),
)
def _backfill(spark: SparkSession, options: Options) -> int:
    """Backfill a modification time window. SIGINT or SIGTERM stops it at a page boundary."""
    stop_event = threading.Event()
    stop_signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in stop_signals
    }
    try:
        result = backfill(
            Warehouse(spark, options.warehouse),
            _create_landing_source(spark, options, API_PAGES).read(),
            options.window_from,
            options.window_to,
            regions=options.region,
            run=_create_run(options),
            dry_run=options.dry_run,
            stop_requested=stop_event.is_set,
            records_per_commit=options.records_per_commit,
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    return _get_exit_code(result.summary)


@_command("normalise", WAREHOUSE_OPTION)
def _normalise(spark: SparkSession, options: Options) -> None:
    """Normalise and store new journal rows so downstream jobs can skip parsing."""
    print(
        normalise_journal(Warehouse(spark, options.warehouse)).count(),
        "versions stored",
    )


@_command(
    "load-state",
    WAREHOUSE_OPTION,
    _option("--run-id", help="load only this run's versions"),
)
def _load_state(spark: SparkSession, options: Options) -> None:
    """Upsert the journal's latest versions into the state table."""
    print(state_jobs.load_state(Warehouse(spark, options.warehouse), options.run_id))


@_command(
    "migrate-state",
    WAREHOUSE_OPTION,
    _option(
        "--repair-salaries",
        action="store_true",
        help="first recompute the old salaries",
    ),
)
def _migrate_state(spark: SparkSession, options: Options) -> None:
    """Migrate vacancies from the legacy table to the state table."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.repair_salaries:
        print(state_jobs.repair_legacy_salaries(warehouse).count(), "salaries repaired")
    print(state_jobs.migrate_state(warehouse).count(), "vacancies migrated")


@_command(
    "refresh",
    WAREHOUSE_OPTION,
    _option("--date-from", type=date.fromisoformat),
    _option("--date-to", type=date.fromisoformat),
    _option("--mart", action="append", choices=[table.name for table in ALL_MARTS]),
    _option(
        "--from-snapshot",
        action="store_true",
        help="read the snapshot, not the journal",
    ),
    LOOK_BACK_OPTION,
)
def _refresh_marts(spark: SparkSession, options: Options) -> None:
    """Rebuild all marts, or the selected ones, for a date range."""
    refresh = refresh_from_snapshot if options.from_snapshot else refresh_marts
    mart_kwargs = (
        {"marts": [TABLES[name] for name in set(options.mart)]} if options.mart else {}
    )
    warehouse = Warehouse(spark, options.warehouse)
    date_range = (options.date_from, options.date_to)
    print(refresh(warehouse, *date_range, look_back=options.look_back, **mart_kwargs))


@_command(
    "mart-run",
    WAREHOUSE_OPTION,
    OUTPUT_OPTION,
    *RUN_OPTIONS,
    _option("--date-from"),
    _option("--date-to"),
    _option("--raw-window-to", help="end of the ingested window; its day is refreshed"),
    _option("--data-interval-start", type=_parse_timestamp),
    _option(
        "--warn-unknown-rows", type=int, default=QualityThresholds.unknown_bucket_rows
    ),
    _option(
        "--warn-coverage-pct", type=float, default=QualityThresholds.salary_coverage_pct
    ),
    LOOK_BACK_OPTION,
    REPORT_CONFIG_OPTION,
)
def _run_marts(spark: SparkSession, options: Options) -> int:
    """Refresh the marts, run data quality checks, export the report and record the run."""
    settings = MartSettings(
        options.date_from,
        options.date_to,
        options.raw_window_to,
        options.data_interval_start,
        look_back=options.look_back,
        thresholds=QualityThresholds(
            options.warn_unknown_rows, options.warn_coverage_pct
        ),
    )
    warehouse = Warehouse(spark, options.warehouse)
    config = _load_report_config(spark, options)
    return _get_exit_code(
        run_marts(warehouse, settings, options.output, _create_run(options), config)
    )


@_command(
    "report",
    WAREHOUSE_OPTION,
    OUTPUT_OPTION,
    REPORT_CONFIG_OPTION,
    NOW_OPTION,
    _option("--format", choices=REPORT_FORMATS, default="csv"),
    _option(
        "--dry-run",
        action="store_true",
        help="only check the configuration and the marts",
    ),
)
def _export_report(spark: SparkSession, options: Options) -> None:
    """Export the business report from the stored marts."""
    release = Warehouse(spark, options.warehouse).release()
    config = _load_report_config(spark, options)
    now = options.now or utc_now()
    if options.dry_run:
        print(
            f"configuration is valid; newest mart day: {Views(release, now).data_day}"
        )
        return
    report = export_report(release, options.output, now, config, options.format)
    print(
        f"{report.status}: {report.reason} Day {report.data_day}, in {report.output_path}"
    )


@_command(
    "cycle",
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    REQUEST_LOG_OPTION,
    OUTPUT_OPTION,
    *RUN_OPTIONS,
    NOW_OPTION,
    REPORT_CONFIG_OPTION,
)
def _run_cycle(spark: SparkSession, options: Options) -> int:
    """Ingest the landed pages, load the state and refresh the marts and report through today."""
    result = run_cycle(
        Warehouse(spark, options.warehouse),
        _create_landing_source(spark, options, API_PAGES).read(),
        business_date(options.now or utc_now()),
        options.output,
        _create_run(options),
        _load_report_config(spark, options),
        _read_request_log(spark, options),
    )
    print(f"{result.state}; marts refreshed from {result.first_day}")
    return _get_exit_code(result.mart_run)


@_command(
    "stream",
    _option("name", choices=STREAMS),
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    SOURCE_OPTION,
    *TRIGGER_OPTIONS,
)
def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming query on a landing directory, resuming from its checkpoint."""
    table, start_query = STREAMS[options.name]
    stream_df = _create_landing_source(spark, options, table).stream(
        options.files_per_batch
    )
    start_query(
        stream_df, Warehouse(spark, options.warehouse), options.interval
    ).awaitTermination()


@_command(
    "stream-runs",
    WAREHOUSE_OPTION,
    *LANDING_OPTIONS,
    SOURCE_OPTION,
    *(
        _option(flag, required=True, help="folder of JSON lines")
        for flag in ("--request-log", "--task-attempts", "--scheduler-runs")
    ),
    *TRIGGER_OPTIONS,
)
def _stream_runs(spark: SparkSession, options: Options) -> None:
    """Ingest pages as they land and keep the scheduler run records up to date."""
    start_run_records_stream(
        _create_landing_source(spark, options, API_PAGES).stream(
            options.files_per_batch
        ),
        LandingSource(spark, FETCH_LOG, options.request_log).stream(
            options.files_per_batch
        ),
        LandingSource(spark, TASK_ATTEMPTS, options.task_attempts).stream(
            options.files_per_batch
        ),
        LandingSource(spark, SCHEDULER_RUNS, options.scheduler_runs).read(),
        Warehouse(spark, options.warehouse),
        options.interval,
    ).awaitTermination()


@_command("directory", WAREHOUSE_OPTION)
def _refresh_directory(spark: SparkSession, options: Options) -> None:
    """Build the employer directory from the journal."""
    print(
        refresh_directory(Warehouse(spark, options.warehouse)).count(),
        "employers stored",
    )


@_command(
    "lookup",
    WAREHOUSE_OPTION,
    _option("--run-id"),
    _option("--ingested", type=_parse_timestamp, nargs=2, metavar=("FROM", "BEFORE")),
    _option("--modified", type=_parse_timestamp, nargs=2, metavar=("FROM", "BEFORE")),
    _option("--region-code", help="as the feed sent it"),
    _option("--version-keys", help="Parquet files with the three columns of the key"),
    *RESULT_OPTIONS,
)
def _lookup_versions(spark: SparkSession, options: Options) -> None:
    """Show or save the journal versions that match all the given filters."""
    versions_df = find_versions(
        Warehouse(spark, options.warehouse).release(),
        run_id=options.run_id,
        ingested=options.ingested,
        modified=options.modified,
        region_code=options.region_code,
        version_keys=(
            spark.read.parquet(options.version_keys) if options.version_keys else None
        ),
    )
    _save_or_show(versions_df, options)


@_command(
    "view",
    _option("name", choices=Views.NAMES),
    WAREHOUSE_OPTION,
    NOW_OPTION,
    *RESULT_OPTIONS,
)
def _query_view(spark: SparkSession, options: Options) -> None:
    """Show or save a dashboard view of the stored tables."""
    _save_or_show(getattr(_load_views(spark, options), options.name)(), options)


@_command("sql", _option("statement"), WAREHOUSE_OPTION, NOW_OPTION, *RESULT_OPTIONS)
def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL over the stored tables and the dashboard views."""
    _load_views(spark, options).register(
        *(name for name in Views.NAMES if name in options.statement.lower())
    )
    _save_or_show(spark.sql(options.statement), options)


@_command(
    "dataset",
    _option("name", choices=sorted(discover_datasets()), metavar="NAME"),
    _option("--tables", required=True, help="a warehouse, or a folder of NAME.parquet"),
    _option(
        "--set",
        type=_parse_time_argument,
        action="append",
        default=[],
        metavar="ARGUMENT=TIME",
    ),
    *RESULT_OPTIONS,
)
def _query_dataset(spark: SparkSession, options: Options) -> None:
    """Show or save a named dataset without modifying the input tables."""
    _save_or_show(
        discover_datasets()[options.name](spark, options.tables, **dict(options.set)),
        options,
    )


@_command(
    "compact",
    WAREHOUSE_OPTION,
    _option("table", choices=TABLES, metavar="TABLE"),
    _option("--newest", type=int, help="merge only so many of the newest appends"),
)
def _compact(spark: SparkSession, options: Options) -> None:
    """Compact a table into evenly sized files."""
    with Warehouse(spark, options.warehouse).update() as update:
        update.compact(TABLES[options.table], options.newest)


@_command(
    "obsolete", WAREHOUSE_OPTION, _option("--keep-releases", type=int, default=10)
)
def _list_obsolete_folders(spark: SparkSession, options: Options) -> None:
    """List data folders that the latest releases no longer reference, without deleting them."""
    for folder in Warehouse(spark, options.warehouse).obsolete_folders(
        options.keep_releases
    ):
        print(folder)


def _create_landing_source(
    spark: SparkSession, options: Options, table: TableSpec
) -> LandingSource | ResponseFileSource:
    if options.landing_format == "responses":
        if table is not API_PAGES:
            raise SystemExit(f"{table.name} does not land as response files")
        return ResponseFileSource(spark, options.landing, options.source_system)
    return LandingSource(spark, table, options.landing, options.landing_format)


def _read_request_log(spark: SparkSession, options: Options) -> DataFrame | None:
    return (
        LandingSource(spark, FETCH_LOG, options.request_log).read()
        if options.request_log
        else None
    )


def _create_run(options: Options) -> Run:
    return Run(options.run_id or Run().run_id, options.run_type, options.source_system)


def _load_views(spark: SparkSession, options: Options) -> Views:
    return Views(
        Warehouse(spark, options.warehouse).release(), options.now or utc_now()
    )


def _load_report_config(spark: SparkSession, options: Options) -> ReportConfig:
    if not options.report_config:
        return ReportConfig()
    return ReportConfig.from_json(files.read_text(spark, options.report_config))


def _save_or_show(df: DataFrame, options: Options) -> None:
    df = with_display_labels(df) if options.labels else df
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _get_exit_code(run_df: DataFrame) -> int:
    run_df.show(vertical=True, truncate=False)
    return int(run_df.first().run_status == FAILED)
