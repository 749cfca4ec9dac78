"""Run the end-to-end pipeline from landed pages to marts."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.jobs.ingest import ingest_pages
from hirescope.jobs.mart_run import MartSettings, run_marts
from hirescope.jobs.run_records import Run
from hirescope.jobs.state import StateLoadResult, load_state
from hirescope.jobs.versions import normalise_journal
from hirescope.marts.report import ReportConfig
from hirescope.monitoring.runs import FAILED, INGEST_DAG
from hirescope.operators.cards import create_single_row_df
from hirescope.sources.schemas import JOURNAL, MART_PROGRESS
from hirescope.sources.warehouse import Warehouse
from hirescope.state.versions import with_event_time


@dataclass(frozen=True)
class CycleResult:
    """Results of the ingest, state load and mart stages.

    `first_day` is the start date of the mart refresh.
    """

    ingest_runs: DataFrame
    state: StateLoadResult
    mart_run: DataFrame
    first_day: date


def run_cycle(
    warehouse: Warehouse,
    pages: DataFrame,
    date_to: date,
    output_dir: str,
    run: Run | None = None,
    report_config: ReportConfig | None = None,
    fetch_log: DataFrame | None = None,
) -> CycleResult:
    """Ingest and normalise the pages, load the state, then refresh the marts up to `date_to`.

    Marts are rebuilt from the earliest event date of any new version, so late-arriving versions
    restate history while files for earlier dates are untouched. Each stage is idempotent and
    starts only after the previous one commits, so an interrupted cycle can be safely rerun.
    """
    run = run or Run()
    ingest_runs = ingest_pages(warehouse, pages, run, fetch_log)
    normalise_journal(warehouse)
    checkpoint_raw_id, checkpoint_date = warehouse.read(MART_PROGRESS).first() or (
        None,
        None,
    )
    first_day, last_raw_id = _get_refresh_bounds(
        warehouse.read(JOURNAL), checkpoint_raw_id, checkpoint_date, date_to
    )
    state = load_state(warehouse, after_raw_id=checkpoint_raw_id)
    settings = MartSettings(
        date_from=str(first_day),
        date_to=str(date_to),
        source_run_id=run.run_id,
        source_dag_id=INGEST_DAG,
        look_back=True,
        amend=True,
    )
    mart_run = run_marts(
        warehouse, settings, output_dir, run.then("marts"), report_config
    )
    if mart_run.first().run_status != FAILED:
        progress = create_single_row_df(
            warehouse.spark, last_raw_id=last_raw_id, date_to=date_to
        )
        warehouse.replace(MART_PROGRESS, progress)
    return CycleResult(ingest_runs, state, mart_run, first_day)


def _get_refresh_bounds(
    journal: DataFrame,
    checkpoint_raw_id: int | None,
    checkpoint_date: date | None,
    date_to: date,
) -> tuple[date, int | None]:
    """Return the earliest mart date that needs refreshing and the journal's maximum `raw_id`."""
    if checkpoint_raw_id is not None:
        journal = journal.filter(F.col("raw_id") > checkpoint_raw_id)
    first_missing_date = (
        min(date_to, checkpoint_date + timedelta(days=1))
        if checkpoint_date
        else date_to
    )
    bounds = with_event_time(journal).agg(
        F.least(F.min("event_dt"), F.lit(first_missing_date)),
        F.coalesce(F.max("raw_id"), F.lit(checkpoint_raw_id)),
    )
    return tuple(bounds.first())
