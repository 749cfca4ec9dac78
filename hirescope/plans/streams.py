"""Streaming datasets, each built by replaying its full input table to completion."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.plans.state import LOADED_COLUMNS
from hirescope.session import session_settings
from hirescope.sources import schemas
from hirescope.sources.files import is_input_smaller_than
from hirescope.sources.landing import replay_as_stream
from hirescope.sources.schemas import (
    FETCH_LOG,
    JOURNAL,
    API_PAGES,
    STATUS_MAP,
    VERSION_KEY,
    TableSpec,
)
from hirescope.sources.scratch import scratch_scope
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming import ingest, journal

REPLAY_BATCHES = 3

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SMALL_INPUT_BYTES = 64 << 20


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API pages and return the versions appended to the journal."""
    inputs = Inputs(spark, data_dir)
    warehouse = _run_stream_replay(inputs, API_PAGES, ingest.start_ingest, JOURNAL)
    max_id_df = inputs.read(JOURNAL).select(F.zeroifnull(F.max("raw_id")))
    appended_df = warehouse.read(JOURNAL).filter(F.col("raw_id") > max_id_df.first()[0])
    return appended_df.select(*VERSION_KEY, "source_modified_at", "page_id")


def stream_run_records(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.PENDING_END
) -> DataFrame:
    """Stream API pages, the fetch log and task attempts, and return the final run table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(JOURNAL)
    runs_df = inputs.read(schemas.SCHEDULER_RUNS)
    with scratch_scope(spark):
        tables = (API_PAGES, FETCH_LOG, schemas.TASK_ATTEMPTS)
        streams = [
            replay_as_stream(inputs, table, "parquet", REPLAY_BATCHES)
            for table in tables
        ]
        ingest.start_run_records_stream(
            *streams, runs_df, warehouse, now=now
        ).awaitTermination()
    return warehouse.read(schemas.PIPELINE_RUNS).drop("write_count")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the state table from a stream of versions and return its final rows."""
    warehouse = _run_stream_replay(
        Inputs(spark, data_dir), JOURNAL, journal.start_latest_state, STATUS_MAP
    )
    return warehouse.read(schemas.VACANCY_STATE).select(
        "vacancy_id", "raw_id", *LOADED_COLUMNS
    )


def stream_market_kpis(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Update the market KPI mart from a stream of versions and return its final rows."""
    start_query = partial(journal.start_market, date_to=today)
    warehouse = _run_stream_replay(
        Inputs(spark, data_dir), JOURNAL, start_query, STATUS_MAP
    )
    return warehouse.read(schemas.MARKET_DAILY_KPIS).drop("timezone_name")


def stream_vacancy_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track closures and reopenings from a stream of versions and return the final counts."""
    warehouse = _run_stream_replay(
        Inputs(spark, data_dir), JOURNAL, journal.start_closures, STATUS_MAP
    )
    return warehouse.read(schemas.CLOSURES)


def stream_region_hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records and versions per region and hour, and return the final counts."""
    warehouse = _run_stream_replay(
        Inputs(spark, data_dir), API_PAGES, ingest.start_hourly_volumes
    )
    return warehouse.read(schemas.HOURLY_VOLUMES)


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fetch log over one-hour sliding windows and return the final metrics."""
    warehouse = _run_stream_replay(
        Inputs(spark, data_dir), FETCH_LOG, ingest.start_error_windows
    )
    return warehouse.read(schemas.ERROR_WINDOWS)


def _run_stream_replay(
    inputs: Inputs,
    table: TableSpec,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    *seed_tables: TableSpec,
) -> Warehouse:
    """Replay all of `table` against a working copy of `seed_tables` and return that warehouse."""
    spark = inputs.spark
    warehouse = inputs.working_copy(*seed_tables)
    num_partitions = int(spark.conf.get(_PARTITIONS_SETTING))
    # State store partitions are never coalesced, and each adds fixed overhead per micro-batch.
    if is_input_smaller_than(inputs.read(table), _SMALL_INPUT_BYTES):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    with scratch_scope(spark):
        stream_df = replay_as_stream(
            inputs, table, "parquet" if table is JOURNAL else "json", REPLAY_BATCHES
        )
        with session_settings(spark, {_PARTITIONS_SETTING: str(num_partitions)}):
            query = start_query(stream_df, warehouse)
        query.awaitTermination()
    return warehouse
