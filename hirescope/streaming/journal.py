"""Streaming queries over the full journal, whose rows may arrive out of order.

A late version can change any part of a vacancy's history, so the full history must be retained.
It is stored in narrow warehouse tables rather than per-key streaming state, where a hot key's
history would have to fit in one task. Each micro-batch recomputes only the affected vacancies.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.analytics.history import count_closures
from hirescope.functions.times import business_date, utc_now
from hirescope.jobs.state import upsert_state
from hirescope.marts.market import (
    MARKET_GROUPS,
    market_from_changes,
    compute_salary_deltas,
)
from hirescope.marts.snapshot import to_snapshot_versions, build_vacancy_spans
from hirescope.operators.cards import union_by_name
from hirescope.operators.daily import sum_deltas
from hirescope.sources.schemas import (
    CLOSURE_VERSIONS,
    CLOSURES,
    MARKET_DAILY_KPIS,
    MARKET_CHANGES,
    MARKET_VERSIONS,
    STATUS_MAP,
    VACANCY_COUNTS,
    TableSpec,
)
from hirescope.sources.scratch import materialize
from hirescope.sources.warehouse import Transaction, Warehouse
from hirescope.state.attributes import PROFESSION, REGION, SALARY, STATUS
from hirescope.state.current import RECENCY_ORDER_BY_ROW
from hirescope.state.versions import get_all_versions, with_status
from hirescope.streaming.runner import start_stream

# Compute deltas through a date after every version so they stay valid as the mart's end date advances.
_FAR_FUTURE = date(9999, 12, 30)


def start_latest_state(
    journal: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each vacancy's latest version into the state table."""
    return start_stream("latest_state", journal, warehouse, state_batch, interval)


def state_batch(update: Transaction, journal: DataFrame) -> None:
    """Upsert one micro-batch into the state table, breaking ties the same way as a full load."""
    upsert_state(update, journal, RECENCY_ORDER_BY_ROW)


def start_closures(
    journal: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains closure and reopening counts per vacancy."""
    return start_stream("closures", journal, warehouse, closures_batch, interval)


def closures_batch(update: Transaction, journal: DataFrame) -> None:
    """Upsert closure and reopening counts for the vacancies in one micro-batch."""
    versions = with_status(get_all_versions(journal, [STATUS]), update.read(STATUS_MAP))
    existing_versions, new_versions = _store_new_versions(
        update, CLOSURE_VERSIONS, journal, versions
    )
    update.upsert(
        CLOSURES, count_closures(union_by_name(existing_versions, new_versions))
    )


def start_market(
    journal: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    date_to: date | None = None,
) -> StreamingQuery:
    """Maintain the market mart through `date_to` (default: the business date when a batch runs)."""
    apply_batch = partial(market_batch, date_to=date_to)
    return start_stream("market", journal, warehouse, apply_batch, interval)


def market_batch(
    update: Transaction, journal: DataFrame, date_to: date | None = None
) -> None:
    """Recompute the market mart from the earliest date affected by one micro-batch.

    The mart's daily deltas are additive, so the affected vacancies' previous contributions are
    retracted and their new ones added without reading other vacancies. Only the affected groups
    are recomputed; the others keep their stored values.
    """
    date_to = date_to or business_date(utc_now())
    parsed = get_all_versions(journal, [REGION, PROFESSION, STATUS, SALARY])
    versions = to_snapshot_versions(with_status(parsed, update.read(STATUS_MAP)))
    existing_versions, new_versions = _store_new_versions(
        update, MARKET_VERSIONS, journal, versions
    )

    def compute_deltas(history: DataFrame) -> DataFrame:
        return compute_salary_deltas(
            build_vacancy_spans(history, _FAR_FUTURE), MARKET_GROUPS
        )

    retractions = compute_deltas(existing_versions).withColumns(
        {name: -F.col(name) for name in VACANCY_COUNTS}
    )
    additions = compute_deltas(union_by_name(existing_versions, new_versions))
    deltas = update.append(
        MARKET_CHANGES, _aggregate_net_changes(retractions, additions)
    )

    last_stored_dt = max(
        (day for day in update.days(MARKET_DAILY_KPIS) if day <= date_to), default=None
    )
    first_changed_dt = deltas.agg(F.min("dt")).first()[0]
    if last_stored_dt and first_changed_dt and first_changed_dt <= last_stored_dt:
        affected_groups = materialize(deltas.select(*MARKET_GROUPS).distinct())
        changes = update.read(MARKET_CHANGES).join(
            affected_groups, affected_groups.columns, "left_semi"
        )
        recomputed = market_from_changes(
            materialize(_aggregate_net_changes(changes)),
            last_stored_dt,
            first_changed_dt,
        )
        stored = update.read(MARKET_DAILY_KPIS).filter(
            F.col("dt").between(first_changed_dt, last_stored_dt)
        )
        kpis = union_by_name(
            recomputed,
            stored.join(affected_groups, affected_groups.columns, "left_anti"),
        )
        update.replace_days(
            MARKET_DAILY_KPIS,
            kpis.hint("rebalance", "dt"),
            first_changed_dt,
            last_stored_dt,
        )
    # New dates need a row for every group, including unaffected ones.
    if last_stored_dt != date_to:
        first_new_dt = last_stored_dt and last_stored_dt + timedelta(days=1)
        changes = materialize(_aggregate_net_changes(update.read(MARKET_CHANGES)))
        kpis = market_from_changes(changes, date_to, first_new_dt).hint(
            "rebalance", "dt"
        )
        update.replace_days(MARKET_DAILY_KPIS, kpis, first_new_dt or date.min, date_to)


def _aggregate_net_changes(*changes: DataFrame) -> DataFrame:
    """Sum the deltas and drop rows whose counts all net to zero."""
    net_deltas = sum_deltas(
        union_by_name(*changes), [*MARKET_GROUPS, "active_salary"], VACANCY_COUNTS
    )
    return net_deltas.filter(F.greatest(*map(F.abs, VACANCY_COUNTS)) > 0)


def _store_new_versions(
    update: Transaction, table: TableSpec, journal: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append versions not yet stored and return (existing, new) versions of the batch's vacancies."""
    existing = update.read_matching(table, journal, ["vacancy_id"])
    if update.holds(table):
        existing = materialize(existing)
    return existing, update.append(
        table, versions.join(existing, "raw_id", "left_anti")
    )
