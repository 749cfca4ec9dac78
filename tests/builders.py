"""Test data builders. All vacancies, companies and runs are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirescope.sources import schemas
from hirescope.sources.schemas import TableSpec

INPUT_TABLES = (
    schemas.JOURNAL,
    schemas.API_PAGES,
    schemas.FETCH_LOG,
    schemas.SCHEDULER_RUNS,
    schemas.TASK_ATTEMPTS,
    schemas.RUN_WRITES,
    schemas.LEGACY_STATE,
    schemas.WATERMARKS,
    schemas.STATUS_MAP,
    schemas.STATUS_MAP_EDITS,
)

STATUS_ENTRIES = [
    {"status_raw_norm": "open", "status_norm": "ACTIVE", "is_active": True},
    {"status_raw_norm": "идёт набор", "status_norm": "ACTIVE", "is_active": True},
    {"status_raw_norm": "closed", "status_norm": "INACTIVE", "is_active": False},
    {"status_raw_norm": "unknown", "status_norm": "UNKNOWN", "is_active": None},
]


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-02-01."""
    return date(2026, 1, 31) + timedelta(days=number)


def utc_time(number: int, hour: float = 9) -> datetime:
    """Return the UTC timestamp for a day number and hour, where day 1 is 2026-02-01."""
    return datetime(2026, 1, 31, tzinfo=timezone.utc) + timedelta(
        days=number, hours=hour
    )


def version(
    raw_id: int, vacancy_id: str, modified: datetime | None, **overrides
) -> dict:
    """Build a journal row. Each override sets a matching column, or otherwise a payload field."""
    columns = {
        name: overrides.pop(name)
        for name in list(overrides)
        if name in schemas.JOURNAL.columns
    }
    payload = {
        "status": "open",
        "job-name": "Cook",
        "category": {"specialisation": "Food"},
        "company": {"inn": "100"},
        "salary_min": 40000,
        "currency": "руб.",
        **overrides,
    }
    return {
        "raw_id": raw_id,
        "run_id": "run",
        "ingested_at": modified,
        "source_system": "job_portal",
        "endpoint": "/vacancies",
        "request_params": "{}",
        "http_status": 200,
        "payload": json.dumps(payload, ensure_ascii=False),
        "vacancy_id": vacancy_id,
        "source_modified_at_raw": (
            modified.isoformat() if modified else f"unreadable {raw_id}"
        ),
        "source_modified_at": modified,
        "region_code_raw": "7700000000000",
        **columns,
    }


def make_record(
    vacancy_id: object, modified: datetime, region: object = "77", **fields
) -> dict:
    """Build a vacancy record in the source API's format."""
    required = {"id": vacancy_id, "date_modify": modified.isoformat()}
    return {**required, "region": {"region_code": region}, "status": "open", **fields}


def make_page(page_id: int, *records: dict, **columns) -> dict:
    """Build a raw API page row whose body contains the given records."""
    results = {"vacancies": [{"vacancy": record} for record in records]}
    return {
        "page_id": page_id,
        "run_id": "run",
        "fetched_at": utc_time(21),
        "source_system": "job_portal",
        "endpoint": "/vacancies",
        "request_params": "{}",
        "http_status": 200,
        "body": json.dumps({"meta": {"total": len(records)}, "results": results}),
        **columns,
    }


def make_run_write(write_id: int, run_id: str, **columns) -> dict:
    """Build a row that records one write to the run table."""
    return {
        "write_id": write_id,
        "written_at": utc_time(1),
        "run_id": run_id,
        "dag_id": "raw_ingest_vacancies",
        "run_type": "scheduled",
        "run_status": "success",
        "started_at": utc_time(1),
        "source_system": "job_portal",
        **dict.fromkeys(schemas.RUN_COUNTERS, 0),
        **columns,
    }


def make_scheduler_run(run_id: str, **columns) -> dict:
    """Build a scheduler row for a newly started run."""
    defaults = {"dag_id": "raw_ingest_vacancies", "source_system": "job_portal"}
    return {"run_id": run_id, **defaults, "started_at": utc_time(21), **columns}


def make_fetch_log_entry(run_id: str, seq: int, **columns) -> dict:
    """Build a fetch log row for one request."""
    request = {
        "requested_at": utc_time(21),
        "attempt": 1,
        "page_offset": seq,
        "page_limit": 2,
    }
    return {"run_id": run_id, "seq": seq, **request, **columns}


def make_task_attempt(
    run_id: str, task_id: str, state: str | None, number: int = 1, **outputs
) -> dict:
    """Build a row for one task attempt."""
    result = {
        "task_state": state,
        "logged_at": utc_time(21),
        "outputs": outputs or None,
    }
    return {"run_id": run_id, "task_id": task_id, "try_number": number, **result}


def make_df(spark: SparkSession, table: TableSpec | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using a table spec or DDL string as the schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_tables(data_dir: Path, tables: dict[TableSpec, list[dict]]) -> Path:
    """Write all input tables to `data_dir` as Parquet. Tables not in `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return data_dir


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls last."""
    table = df.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _to_arrow_table(table: TableSpec | str, rows: Iterable) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(table if isinstance(table, str) else table.ddl)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
