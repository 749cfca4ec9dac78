"""Schemas and primary keys for all input and output tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hirescope.functions.numbers import MONEY_TYPE


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, ordered column types and primary key.

    A `daily` table is partitioned by its `dt` column. Other tables can be partitioned by
    `key_day`, a SQL expression that derives a date from the key columns alone. Files are sorted
    by the `sorted_by` columns to enable data skipping on Parquet statistics.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    daily: bool = False
    key_day: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.columns.items()
            )
        )


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


VERSION_KEY = ("source_system", "vacancy_id", "source_modified_at_raw")
RECORD_POSITION_KEY = ("page_id", "position")
# Page ids may restart in each run, so the key includes the run that fetched the record.
RECORD_KEY = ("page_id", "fetched_by", "position")
RECORD_COUNTERS = (
    "items_extracted",
    "raw_rows_inserted",
    "raw_rows_skipped_conflict",
    "quarantine_rows",
)
RUN_COUNTERS = (
    "requests_total",
    "requests_success",
    "http_429_count",
    "http_5xx_count",
    "parse_error_count",
    *RECORD_COUNTERS,
)
VACANCY_COUNTS = (
    "vacancies_total",
    "active_vacancies",
    "new_vacancies",
    "closed_vacancies",
)

# Input tables from the feed client and the scheduler.

API_PAGES = TableSpec(
    "api_pages",
    {
        "page_id": "bigint",
        "run_id": "string",
        "fetched_at": "timestamp",
        **_columns_of_type(
            "string", "source_system", "endpoint", "request_params", "request_url"
        ),
        "http_status": "int",
        "body": "string",
    },
    key=("page_id",),
)

FETCH_LOG = TableSpec(
    "fetch_log",
    {
        "run_id": "string",
        "seq": "int",
        "requested_at": "timestamp",
        **_columns_of_type(
            "int", "attempt", "page_offset", "page_limit", "http_status"
        ),
        "error_kind": "string",
        **_columns_of_type("int", "item_count", "latency_ms"),
    },
    key=("run_id", "seq"),
    sorted_by=("run_id",),
)

SCHEDULER_RUNS = TableSpec(
    "scheduler_runs",
    {
        **_columns_of_type("string", "run_id", "dag_id", "source_system", "run_type"),
        **_columns_of_type("timestamp", "started_at", "finished_at"),
        **_columns_of_type("timestamp", "data_interval_start", "data_interval_end"),
        "conf": (
            "struct<region_code: string, window_from: string, window_to: string,"
            " page_limit: int, max_pages: int, max_items: int,"
            " date_from: string, date_to: string, raw_window_to: string>"
        ),
    },
    key=("run_id",),
)

TASK_ATTEMPTS = TableSpec(
    "task_attempts",
    {
        **_columns_of_type("string", "run_id", "task_id"),
        "try_number": "int",
        "task_state": "string",
        "logged_at": "timestamp",
        "outputs": (
            "struct<snapshot_rows: bigint, market_rows: bigint, employer_rows: bigint,"
            " unknown_bucket_rows: bigint, avg_salary_coverage_pct: decimal(5,2),"
            " file_path: string>"
        ),
    },
    key=("run_id", "task_id", "try_number"),
)

_RUN_RECORD = {
    **_columns_of_type("string", "run_id", "dag_id", "run_type", "run_status"),
    **_columns_of_type("timestamp", "started_at", "finished_at"),
    "duration_sec": "int",
    **_columns_of_type("timestamp", "window_from", "window_to"),
    "source_system": "string",
    **_columns_of_type("int", *RUN_COUNTERS),
    **_columns_of_type("timestamp", "max_source_modified_at", "max_ingested_at"),
    "error_summary": "string",
}
RUN_RECORD_COLUMNS = tuple(_RUN_RECORD)

RUN_WRITES = TableSpec(
    "run_writes",
    {"write_id": "bigint", "written_at": "timestamp", **_RUN_RECORD},
    key=("write_id",),
)

STATUS_MAP = TableSpec(
    "status_map",
    {"status_raw_norm": "string", "status_norm": "string", "is_active": "boolean"},
    key=("status_raw_norm",),
)

STATUS_MAP_EDITS = TableSpec(
    "status_map_edits", {"edit_id": "bigint", **STATUS_MAP.columns}, key=("edit_id",)
)

LEGACY_STATE = TableSpec(
    "legacy_vacancies",
    {
        **_columns_of_type("string", "vacancy_id", "region_label", "employer", "title"),
        "published_at": "date",
        "loaded_at": "timestamp",
        **_columns_of_type("string", "source_system", "run_id"),
        **_columns_of_type("timestamp", "source_modified_at", "last_raw_ingested_at"),
        **_columns_of_type(
            "string", "region_raw", "status_raw", "status_norm", "profession_raw"
        ),
        **_columns_of_type("string", "employer_key", "salary_raw"),
        **_columns_of_type(MONEY_TYPE, "salary_from", "salary_to", "salary_mid"),
        "currency": "string",
    },
    key=("vacancy_id",),
)

# Raw layer and state tables.

JOURNAL = TableSpec(
    "vacancy_journal",
    {
        "raw_id": "bigint",
        "run_id": "string",
        "ingested_at": "timestamp",
        **_columns_of_type("string", "source_system", "endpoint", "request_params"),
        "http_status": "int",
        **_columns_of_type("string", "payload", "vacancy_id", "source_modified_at_raw"),
        "source_modified_at": "timestamp",
        **_columns_of_type(
            "string",
            "region_code_raw",
            "response_meta",
            "request_url",
            "payload_sha256",
        ),
        "page_id": "bigint",
    },
    key=VERSION_KEY,
    # Date prefix of the raw source timestamp. Values without a plausible date share one partition.
    key_day="try_cast(regexp_extract(source_modified_at_raw, '^20[0-9-]{8}', 0) as date)",
    sorted_by=("region_code_raw", "vacancy_id"),
)

# One row per ingested page, with its request window and record counts.
INGESTED_PAGES = TableSpec(
    "ingested_pages",
    {
        "run_id": "string",
        "page_id": "bigint",
        "fetched_at": "timestamp",
        "source_system": "string",
        "http_status": "int",
        "page_readable": "boolean",
        **_columns_of_type("timestamp", "window_from", "window_to"),
        **_columns_of_type("bigint", *RECORD_COUNTERS),
        **_columns_of_type("timestamp", "max_source_modified_at", "max_ingested_at"),
    },
    # A retried run may fetch different content under the same page id.
    key=("run_id", "page_id", "fetched_at"),
    sorted_by=("run_id",),
)

QUARANTINE = TableSpec(
    "quarantine",
    {
        "page_id": "bigint",
        "position": "int",
        "run_id": "string",
        "ingested_at": "timestamp",
        **_columns_of_type(
            "string", "source_system", "endpoint", "request_params", "request_url"
        ),
        "http_status": "int",
        **_columns_of_type(
            "string",
            "payload",
            "error_type",
            "error_reason",
            "vacancy_id_raw",
            "fetched_by",
        ),
    },
    key=RECORD_KEY,
    sorted_by=("fetched_by",),
)

VACANCY_VERSIONS = TableSpec(
    "vacancy_versions",
    {
        "raw_id": "bigint",
        **_columns_of_type("string", "vacancy_id", "source_system", "run_id"),
        **_columns_of_type("timestamp", "ingested_at", "event_at"),
        "event_dt": "date",
        **_columns_of_type(
            "string",
            "region_raw",
            "region_norm",
            "employer_key",
            "status_raw",
            "status_key",
        ),
        **_columns_of_type(
            "string",
            "title",
            "profession_raw",
            "profession_norm",
            "snapshot_profession",
        ),
        "salary_raw": "string",
        **_columns_of_type(MONEY_TYPE, "salary_from", "salary_to", "salary_mid"),
        "currency": "string",
    },
    key=("raw_id",),
    sorted_by=("event_dt",),
)

VACANCY_STATE = TableSpec(
    "vacancy_state",
    {
        **LEGACY_STATE.columns,
        **_columns_of_type("string", "region_norm", "profession_norm"),
        "is_active": "boolean",
        "raw_id": "bigint",
        "last_change": "string",
    },
    key=("vacancy_id",),
    sorted_by=("vacancy_id",),
)

# Data marts.

DAILY_SNAPSHOT = TableSpec(
    "vacancy_daily_snapshot",
    {
        "dt": "date",
        **_columns_of_type(
            "string", "vacancy_id", "employer_key", "region_norm", "profession_norm"
        ),
        "is_active": "boolean",
        "salary_mid": MONEY_TYPE,
        "currency": "string",
        "source_modified_at": "timestamp",
        "first_seen_dt": "date",
    },
    key=("dt", "vacancy_id"),
    daily=True,
)

MARKET_DAILY_KPIS = TableSpec(
    "market_daily_kpis",
    {
        "dt": "date",
        **_columns_of_type("string", "region_norm", "profession_norm"),
        **_columns_of_type("bigint", *VACANCY_COUNTS),
        "salary_coverage_pct": "decimal(5,2)",
        **_columns_of_type(MONEY_TYPE, "salary_median", "salary_p75", "salary_p90"),
        "timezone_name": "string",
    },
    key=("dt", "region_norm", "profession_norm"),
    daily=True,
)

EMPLOYER_ACTIVITY = TableSpec(
    "employer_activity",
    {
        "dt": "date",
        **_columns_of_type("string", "employer_key", "region_norm"),
        "unknown_employer_flag": "boolean",
        **_columns_of_type("bigint", *VACANCY_COUNTS),
        "timezone_name": "string",
    },
    key=("dt", "employer_key", "region_norm"),
    daily=True,
)

# Single row: the journal high-water mark and end date of the last mart refresh.
MART_PROGRESS = TableSpec(
    "mart_progress", {"last_raw_id": "bigint", "date_to": "date"}, key=()
)

# The journal high-water mark and status lookup used to build each snapshot date.
SNAPSHOT_BASIS = TableSpec(
    "snapshot_basis",
    {"dt": "date", "last_raw_id": "bigint", "status_map": "string"},
    key=("dt",),
)

EMPLOYER_DIRECTORY = TableSpec(
    "employer_directory",
    {
        **_columns_of_type(
            "string", "employer_key", "employer_name", "ogrn", "kpp", "url"
        ),
        "is_agency": "boolean",
        **_columns_of_type("timestamp", "first_seen_at", "last_seen_at"),
        **_columns_of_type(
            "bigint", "vacancy_count", "region_count", "active_vacancies"
        ),
    },
    key=("employer_key",),
    sorted_by=("employer_key",),
)

REGION_TOTALS = TableSpec(
    "vacancies_daily",
    {"dt": "date", "region_norm": "string", "vacancies_count": "bigint"},
    key=("dt", "region_norm"),
)

VERSION_INTERVALS = TableSpec(
    "vacancy_version_intervals",
    {
        "raw_id": "bigint",
        "vacancy_id": "string",
        "version_no": "int",
        **_columns_of_type("timestamp", "valid_from", "valid_to"),
        "is_current": "boolean",
        **_columns_of_type("string", "region_norm", "employer_key"),
        "is_active": "boolean",
        "salary_mid": MONEY_TYPE,
    },
    key=("raw_id",),
)

# Monitoring.

# Counters are bigint because a single cluster run can overflow an int.
PIPELINE_RUNS = TableSpec(
    "pipeline_runs",
    {
        **_RUN_RECORD,
        **_columns_of_type("bigint", "duration_sec", *RUN_COUNTERS, "write_count"),
    },
    key=("run_id",),
    sorted_by=("run_id",),
)

RUN_TOTALS = TableSpec(
    "dag_runs_daily",
    {"dt": "date", "dag_id": "string", "run_status": "string", "runs": "bigint"},
    key=("dt", "dag_id", "run_status"),
)

WATERMARKS = TableSpec(
    "region_watermarks",
    {
        **_columns_of_type("string", "source_system", "entity_name", "region_code"),
        **_columns_of_type("timestamp", "watermark_value", "updated_at"),
        **_columns_of_type("string", "updated_by_run_id", "notes"),
    },
    key=("source_system", "entity_name", "region_code"),
)

WATERMARK_HISTORY = TableSpec(
    "watermark_history",
    {
        **_columns_of_type("string", *WATERMARKS.key),
        **_columns_of_type(
            "timestamp", "old_watermark_value", "new_watermark_value", "changed_at"
        ),
        **_columns_of_type("string", "changed_by_run_id", "change_source"),
    },
    key=(*WATERMARKS.key, "new_watermark_value"),
)

# Streaming output tables and their supporting state.

HOURLY_VOLUMES = TableSpec(
    "region_hourly_volumes",
    {
        "hour_start": "timestamp",
        "region_norm": "string",
        **_columns_of_type("bigint", "record_count", "version_count"),
    },
    key=("hour_start", "region_norm"),
)

ERROR_WINDOWS = TableSpec(
    "fetch_error_windows",
    {
        **_columns_of_type("timestamp", "window_start", "window_end"),
        **_columns_of_type(
            "bigint", "request_count", "http_429_count", "http_5xx_count"
        ),
        **_columns_of_type("bigint", "timeout_count", "failed_count"),
        "failed_pct": "decimal(8,2)",
        "max_latency_ms": "int",
    },
    key=("window_start",),
)

CLOSURES = TableSpec(
    "vacancy_closures",
    {
        "vacancy_id": "string",
        **_columns_of_type("bigint", "version_count", "closure_count", "reopen_count"),
        "last_closed_at": "timestamp",
        "active_now": "boolean",
    },
    key=("vacancy_id",),
)

CLOSURE_VERSIONS = TableSpec(
    "closure_stream_versions",
    {
        "vacancy_id": "string",
        "raw_id": "bigint",
        **_columns_of_type("timestamp", "event_at", "ingested_at"),
        "is_active": "boolean",
    },
    key=("raw_id",),
    sorted_by=("vacancy_id",),
)

MARKET_VERSIONS = TableSpec(
    "market_stream_versions",
    {
        "vacancy_id": "string",
        "raw_id": "bigint",
        "event_dt": "date",
        "source_modified_at": "timestamp",
        **_columns_of_type("string", "region_norm", "profession_norm"),
        "is_active": "boolean",
        "salary_mid": MONEY_TYPE,
    },
    key=("raw_id",),
    sorted_by=("vacancy_id",),
)

# Rows are additive deltas: sum them per key.
MARKET_CHANGES = TableSpec(
    "market_stream_changes",
    {
        **_columns_of_type("string", "region_norm", "profession_norm"),
        "active_salary": MONEY_TYPE,
        "dt": "date",
        **_columns_of_type("bigint", *VACANCY_COUNTS),
    },
    key=("region_norm", "profession_norm", "active_salary", "dt"),
    sorted_by=("region_norm", "profession_norm"),
)

TABLES = {
    table.name: table
    for layer in (
        (API_PAGES, FETCH_LOG, SCHEDULER_RUNS, TASK_ATTEMPTS, RUN_WRITES),
        (STATUS_MAP, STATUS_MAP_EDITS, LEGACY_STATE),
        (JOURNAL, INGESTED_PAGES, QUARANTINE, VACANCY_VERSIONS, VACANCY_STATE),
        (
            DAILY_SNAPSHOT,
            MARKET_DAILY_KPIS,
            EMPLOYER_ACTIVITY,
            MART_PROGRESS,
            SNAPSHOT_BASIS,
        ),
        (EMPLOYER_DIRECTORY, REGION_TOTALS, VERSION_INTERVALS),
        (PIPELINE_RUNS, RUN_TOTALS, WATERMARKS, WATERMARK_HISTORY),
        (HOURLY_VOLUMES, ERROR_WINDOWS, CLOSURES),
        (CLOSURE_VERSIONS, MARKET_VERSIONS, MARKET_CHANGES),
    )
    for table in layer
}
