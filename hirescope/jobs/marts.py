"""Jobs that refresh a date range in the stored marts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count, takewhile
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.jobs.versions import read_versions, read_versions_since
from hirescope.marts.directory import build_employer_directory
from hirescope.marts.market import employer_kpis, market_kpis
from hirescope.marts.snapshot import (
    build_daily_snapshot,
    snapshot_as_spans,
    snapshot_as_versions,
    to_snapshot_versions,
    build_vacancy_spans,
)
from hirescope.operators.cards import create_single_row_df, union_by_name
from hirescope.operators.daily import count_span_days, clip_spans, partition_by_week
from hirescope.session import run_in_parallel
from hirescope.sources.schemas import (
    EMPLOYER_DIRECTORY,
    EMPLOYER_ACTIVITY,
    JOURNAL,
    MARKET_DAILY_KPIS,
    DAILY_SNAPSHOT,
    SNAPSHOT_BASIS,
    STATUS_MAP,
    TableSpec,
)
from hirescope.sources.scratch import materialize, scratch_scope
from hirescope.sources.warehouse import MAX_LAYER_RATIO, Release, Transaction, Warehouse
from hirescope.state.attributes import (
    EMPLOYER,
    PROFESSION,
    REGION,
    SALARY,
    STANDARD_ATTRIBUTES,
    STATUS,
    Attribute,
)
from hirescope.state.versions import with_event_time

ALL_MARTS = (DAILY_SNAPSHOT, MARKET_DAILY_KPIS, EMPLOYER_ACTIVITY)

# Each task sorts its snapshot rows by day before writing. This limit keeps the sort in memory.
MAX_SNAPSHOT_ROWS_PER_TASK = 500_000
_MIN_SNAPSHOT_ROWS_PER_TASK = 20_000

_ATTRIBUTES = {
    DAILY_SNAPSHOT: STANDARD_ATTRIBUTES,
    MARKET_DAILY_KPIS: (REGION, PROFESSION, STATUS, SALARY),
    EMPLOYER_ACTIVITY: (REGION, EMPLOYER, STATUS),
}


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed date range and the number of rows written, keyed by table name."""

    date_from: date | None
    date_to: date | None
    rows_written: dict[str, int]


@dataclass(frozen=True)
class StaleSnapshotScope:
    """The stored snapshot rows that may be stale, from the start of a range up to `through`.

    Only rows for `vacancies` are affected, each from its `changed_from` date onward.
    """

    vacancies: DataFrame
    through: date


def refresh_marts(
    warehouse: Warehouse,
    date_from: date | None = None,
    date_to: date | None = None,
    *,
    marts: Sequence[TableSpec] = ALL_MARTS,
    look_back: bool = False,
    ingested_before: datetime | None = None,
    amend: bool = False,
) -> RefreshResult:
    """Rebuild a date range of the marts from the journal and publish them atomically.

    The range defaults to the journal's first and last event dates; an empty or reversed range
    writes nothing. Closures on the first day are detected only with `look_back`. With
    `ingested_before`, the marts reflect only data ingested before that time.

    If an earlier snapshot day is stored, the refresh runs incrementally from it, reading only
    versions that took effect later or arrived since. With `amend`, stored snapshot days are
    updated with only the rows affected by new versions. Neither optimisation changes the result.
    """
    release, since = warehouse.release(), date_from
    ingest_filter = (
        F.lit(True)
        if ingested_before is None
        else F.col("ingested_at") < ingested_before
    )
    if date_from is None or date_to is None:
        journal = with_event_time(release.read(JOURNAL).filter(ingest_filter))
        date_from, date_to = journal.agg(
            F.coalesce(F.lit(date_from), F.min("event_dt")),
            F.coalesce(F.lit(date_to), F.max("event_dt")),
        ).first()
    if not _is_valid_range(date_from, date_to):
        return RefreshResult(date_from, date_to, {table.name: 0 for table in marts})
    with scratch_scope(warehouse.spark), warehouse.update(release) as update:
        attributes = [
            attr
            for attr in STANDARD_ATTRIBUTES
            if any(attr in _ATTRIBUTES[mart] for mart in marts)
        ]
        versions = (
            None
            if ingested_before
            else _read_incremental_versions(release, date_from, attributes)
        )
        if versions is None:
            versions = to_snapshot_versions(
                read_versions(release, ingest_filter, attributes, since)
            )
        spans = build_vacancy_spans(versions, date_to, date_from, look_back=look_back)
        if len(marts) > 1:
            spans = materialize(
                spans.drop("raw_id", "ingested_at", "event_dt", "status_key")
            )
        uses_full_journal = ingested_before is None
        stale_scope = (
            _find_stale_scope(release, date_from, date_to)
            if amend and uses_full_journal
            else None
        )
        writers = [
            partial(
                replace_mart_days, update, marts, spans, date_from, date_to, stale_scope
            )
        ]
        if DAILY_SNAPSHOT in marts:
            writers.append(
                partial(
                    _record_snapshot_lineage,
                    update,
                    release,
                    date_from,
                    date_to,
                    uses_full_journal,
                )
            )
        return run_in_parallel(update.spark, *writers)[0]


def refresh_from_snapshot(
    warehouse: Warehouse,
    date_from: date | None = None,
    date_to: date | None = None,
    *,
    marts: Sequence[TableSpec] = (MARKET_DAILY_KPIS, EMPLOYER_ACTIVITY),
    look_back: bool = False,
) -> RefreshResult:
    """Rebuild a date range of the market or employer mart from the stored snapshot.

    The range defaults to the snapshot's first and last day.
    """
    with scratch_scope(warehouse.spark), warehouse.update() as update:
        days = update.days(DAILY_SNAPSHOT)
        date_from = date_from or min(days, default=None)
        date_to = date_to or max(days, default=None)
        if not _is_valid_range(date_from, date_to):
            return RefreshResult(date_from, date_to, {table.name: 0 for table in marts})
        read_from = date_from - timedelta(days=1) if look_back else date_from
        snapshot = update.read(DAILY_SNAPSHOT).filter(
            F.col("dt").between(read_from, date_to)
        )
        spans = snapshot_as_spans(snapshot).filter(F.col("first_day") >= date_from)
        return replace_mart_days(update, marts, spans, date_from, date_to)


def refresh_directory(warehouse: Warehouse) -> DataFrame:
    """Rebuild the employer directory. The previous version stays readable until this succeeds."""
    journal, status_map = map(warehouse.release().read, (JOURNAL, STATUS_MAP))
    with scratch_scope(warehouse.spark):
        return warehouse.replace(
            EMPLOYER_DIRECTORY, build_employer_directory(journal, status_map)
        )


def replace_mart_days(
    update: Transaction,
    marts: Sequence[TableSpec],
    spans: DataFrame,
    date_from: date,
    date_to: date,
    stale_scope: StaleSnapshotScope | None = None,
) -> RefreshResult:
    """Overwrite a date range of each mart from `spans`, which must fall within that range."""

    def write_mart(table: TableSpec) -> int:
        if table is DAILY_SNAPSHOT:
            return _write_snapshot(update, spans, date_from, date_to, stale_scope)
        build_kpis = market_kpis if table is MARKET_DAILY_KPIS else employer_kpis
        kpis = build_kpis(spans, date_to).hint("rebalance", "dt")
        return update.replace_days(table, kpis, date_from, date_to).count()

    counts = run_in_parallel(
        update.spark, *(partial(write_mart, table) for table in marts)
    )
    return RefreshResult(
        date_from, date_to, {table.name: n for table, n in zip(marts, counts)}
    )


def _write_snapshot(
    update: Transaction,
    spans: DataFrame,
    first: date,
    last: date,
    stale_scope: StaleSnapshotScope | None = None,
) -> int:
    """Amend or overwrite snapshot partitions to match `spans` and return their total row count."""
    size = count_span_days(spans)
    if stale_scope and update.can_amend(DAILY_SNAPSHOT, first, stale_scope.through):
        affected_spans = spans.join(stale_scope.vacancies, "vacancy_id")
        changes = materialize(
            clip_spans(affected_spans, F.col("changed_from"), stale_scope.through)
        )
        if (changed_count := count_span_days(changes)) <= MAX_LAYER_RATIO * size:
            update.amend_days(
                DAILY_SNAPSHOT,
                _build_snapshot_rows(
                    changes, changed_count, first, stale_scope.through
                ),
            )
            if (first_new_day := stale_scope.through + timedelta(days=1)) <= last:
                _write_snapshot(
                    update, clip_spans(spans, first_new_day, last), first_new_day, last
                )
            return size
    update.replace_days(
        DAILY_SNAPSHOT, _build_snapshot_rows(spans, size, first, last), first, last
    )
    return size


def _build_snapshot_rows(
    spans: DataFrame, size: int, first: date, last: date
) -> DataFrame:
    """Expand spans within a date range into daily snapshot rows; `size` is the output row count."""
    if (last - first).days <= 7:
        return build_daily_snapshot(spans)
    # Repartition the spans so each task writes few files, without shuffling the snapshot (the
    # largest table). Set the count explicitly, as Spark would size tasks by the far smaller spans.
    parallelism = spans.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(parallelism, 1 + size // _MIN_SNAPSHOT_ROWS_PER_TASK)
    num_partitions = max(min_partitions, ceil(size / MAX_SNAPSHOT_ROWS_PER_TASK))
    return build_daily_snapshot(partition_by_week(spans, "vacancy_id", num_partitions))


def _find_stale_scope(
    release: Release, first: date, last: date
) -> StaleSnapshotScope | None:
    """Return the stale scope of the range's leading days with valid lineage, if there are any."""
    if not release.holds(SNAPSHOT_BASIS):
        return None
    lineage = _get_valid_snapshot_lineage(release).filter(
        F.col("dt").between(first, last)
    )
    last_raw_ids = dict(lineage.select("dt", "last_raw_id").collect())
    days = list(
        takewhile(
            lambda day: day in last_raw_ids,
            (first + timedelta(days=n) for n in count()),
        )
    )
    if not days:
        return None
    new_rows = release.read(JOURNAL).filter(
        F.col("raw_id") > min(last_raw_ids[day] for day in days)
    )
    changed_from = F.min("event_dt").alias("changed_from")
    vacancies = with_event_time(new_rows).groupBy("vacancy_id").agg(changed_from)
    return StaleSnapshotScope(
        materialize(vacancies.filter(F.col("changed_from") <= days[-1])), days[-1]
    )


def _get_valid_snapshot_lineage(release: Release) -> DataFrame:
    """Return lineage for snapshot days built from the full journal and current status lookup."""
    lineage = release.read(SNAPSHOT_BASIS)
    return lineage.filter(
        F.col("status_map") == _get_table_fingerprint(release, STATUS_MAP)
    ).dropna()


def _is_valid_range(first: date | None, last: date | None) -> bool:
    return first is not None and last is not None and first <= last


def _read_incremental_versions(
    release: Release, date_from: date, attributes: Sequence[Attribute]
) -> DataFrame | None:
    """Union the latest valid snapshot before `date_from` with newer versions, if one exists."""
    if not release.holds(SNAPSHOT_BASIS):
        return None
    baseline = (
        _get_valid_snapshot_lineage(release)
        .filter(F.col("dt") < date_from)
        .orderBy(F.desc("dt"))
        .first()
    )
    if baseline is None:
        return None
    snapshot = release.read(DAILY_SNAPSHOT).filter(F.col("dt") == baseline.dt)
    new_versions = read_versions_since(
        release, baseline.dt + timedelta(days=1), baseline.last_raw_id, attributes
    )
    return union_by_name(
        snapshot_as_versions(snapshot, baseline.last_raw_id),
        to_snapshot_versions(new_versions),
    )


def _record_snapshot_lineage(
    update: Transaction,
    release: Release,
    first: date,
    last: date,
    uses_full_journal: bool,
) -> None:
    """Upsert lineage for the refreshed days. `last_raw_id` is null if the journal was filtered."""
    last_raw_id = (
        release.read_last_append(JOURNAL).select(F.max("raw_id")).scalar()
        if uses_full_journal
        else None
    )
    lineage = create_single_row_df(
        update.spark,
        last_raw_id=last_raw_id,
        status_map=_get_table_fingerprint(release, STATUS_MAP),
    )
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    update.upsert(SNAPSHOT_BASIS, lineage.withColumn("dt", days))


def _get_table_fingerprint(release: Release, table: TableSpec) -> str:
    """Return a fingerprint that changes whenever the table does."""
    return " ".join(release.folders(table))
