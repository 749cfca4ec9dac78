"""Pipeline health cards and audits, computed directly from the input tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.salary import SALARY_COLUMNS
from hirescope.functions.times import business_date
from hirescope.marts.market import (
    MARKET_GROUPS,
    employer_kpis,
    market_kpis,
    compute_vacancy_counts,
)
from hirescope.marts.snapshot import (
    SNAPSHOT_ORDER,
    build_daily_snapshot,
    to_snapshot_versions,
    build_vacancy_spans,
)
from hirescope.monitoring import audits, health
from hirescope.monitoring.mart_runs import quality_by_day
from hirescope.monitoring.runs import run_rules
from hirescope.operators.cards import union_by_name
from hirescope.operators.checks import (
    audit_key_uniqueness,
    count_violations,
    find_violations,
)
from hirescope.operators.latest import latest_per_key
from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.sources import schemas
from hirescope.sources.schemas import JOURNAL, LEGACY_STATE
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import (
    EMPLOYER,
    PROFESSION,
    REGION,
    SALARY,
    STANDARD_ATTRIBUTES,
    STATUS,
)
from hirescope.state.current import is_future_dated, quality_rules, value_rules
from hirescope.state.status_map import status_map_rules
from hirescope.state.versions import VERSION_ORDER


def layer_volumes_daily(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Return daily journal, snapshot and market mart row counts, with day-over-day changes."""
    inputs = Inputs(spark, data_dir)
    market = compute_vacancy_counts(
        inputs.spans(today, REGION, PROFESSION, STATUS), MARKET_GROUPS, today
    )
    return health.compute_layer_volumes(inputs.read(JOURNAL), market)


def dq_daily(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Count unknown regions, unknown professions and missing salaries per snapshot day."""
    spans = Inputs(spark, data_dir).spans(today, REGION, PROFESSION, STATUS, SALARY)
    return health.compute_snapshot_quality(spans, today)


def mart_quality_daily(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Apply the mart run's quality gate to every day to backtest its thresholds."""
    spans = materialize(Inputs(spark, data_dir).spans(today, *STANDARD_ATTRIBUTES))
    return quality_by_day(market_kpis(spans, today), employer_kpis(spans, today))


def state_dq_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Count rule violations in the loaded state and the legacy table, one row for each."""
    inputs = Inputs(spark, data_dir)
    rules = quality_rules(now)
    states = {
        "loaded": inputs.state(EMPLOYER, STATUS, SALARY),
        "legacy": inputs.read(LEGACY_STATE),
    }
    return _union_with_labels(
        "state_name", {name: count_violations(df, rules) for name, df in states.items()}
    )


def dq_current(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Return one row with today's snapshot quality metrics and the state's violation counts."""
    today = business_date(now)
    state, versions = _build_state_and_versions(Inputs(spark, data_dir), today)
    quality = health.compute_snapshot_quality(
        build_vacancy_spans(versions, today, today), today
    )
    return health.compute_current_quality(quality, state, now)


def freshness_current(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Return one row with the latest mart run, latest journal timestamps and ingestion lag."""
    inputs = Inputs(spark, data_dir)
    return health.compute_freshness(inputs.read(JOURNAL), inputs.runs(), now)


def status_cards(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Return one row with today's pipeline health metrics and error and warning counts."""
    inputs = Inputs(spark, data_dir)
    today = business_date(now)
    journal = inputs.read(JOURNAL)
    state, versions = _build_state_and_versions(inputs, today)
    spans = build_vacancy_spans(versions, today, today - timedelta(days=1))
    return health.build_status_card(
        health.compute_freshness(journal, inputs.runs(), now),
        health.compute_layer_volumes(
            journal, compute_vacancy_counts(spans, MARKET_GROUPS, today)
        ),
        health.compute_current_quality(
            health.compute_snapshot_quality(spans, today), state, now
        ),
        today,
    )


def constraint_violations(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """List row-level constraint violations in the legacy state, run writes and status map edits."""
    inputs = Inputs(spark, data_dir)
    rules_by_table = {
        LEGACY_STATE: {**value_rules(), "modified_not_future": is_future_dated(now)},
        schemas.RUN_WRITES: run_rules(),
        schemas.STATUS_MAP_EDITS: status_map_rules(),
    }
    violations = {
        t.name: find_violations(inputs.read(t), t.key[0], rules)
        for t, rules in rules_by_table.items()
    }
    return _union_with_labels("table_name", violations)


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Count duplicates of the declared key in each audited input table and mart."""
    inputs = Inputs(spark, data_dir)
    spans = materialize(inputs.spans(today, *STANDARD_ATTRIBUTES))
    input_tables = (JOURNAL, schemas.WATERMARKS, schemas.API_PAGES, schemas.FETCH_LOG)
    datasets = {
        **{table: inputs.read(table) for table in input_tables},
        schemas.DAILY_SNAPSHOT: build_daily_snapshot(spans),
        schemas.MARKET_DAILY_KPIS: compute_vacancy_counts(spans, MARKET_GROUPS, today),
        schemas.EMPLOYER_ACTIVITY: employer_kpis(spans, today),
    }
    key_audits = {
        table.name: audit_key_uniqueness(df, table.key)
        for table, df in datasets.items()
    }
    key_audits[schemas.RUN_WRITES.name] = audit_key_uniqueness(
        inputs.read(schemas.RUN_WRITES), schemas.PIPELINE_RUNS.key
    )
    return _union_with_labels("dataset", key_audits)


def state_snapshot_mismatches(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Reconcile the state against today's snapshot, listing mismatched vacancies and fields."""
    state, versions = _build_state_and_versions(Inputs(spark, data_dir), today)
    as_of_versions = versions.filter(F.col("event_dt") <= today)
    return audits.find_state_mismatches(
        state, latest_per_key(as_of_versions, ["vacancy_id"], SNAPSHOT_ORDER)
    )


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between modification and ingestion per day and source."""
    return audits.compute_ingest_lag(Inputs(spark, data_dir).read(JOURNAL))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and JSON types by week to detect schema drift in the feed."""
    return audits.profile_payload_fields(Inputs(spark, data_dir).read(JOURNAL))


def _build_state_and_versions(
    inputs: Inputs, today: date
) -> tuple[DataFrame, DataFrame]:
    """Build the state and the snapshot versions for today and yesterday, parsing payloads once."""
    versions = materialize(
        inputs.versions(*STANDARD_ATTRIBUTES, since=today).select(
            "vacancy_id",
            *VERSION_ORDER,
            "event_dt",
            "employer_key",
            "region_norm",
            "profession_norm",
            "snapshot_profession",
            "status_norm",
            "is_active",
            *SALARY_COLUMNS,
        )
    )
    state = latest_per_key(versions, ["vacancy_id"], VERSION_ORDER)
    return state.withColumnRenamed(
        "event_at", "source_modified_at"
    ), to_snapshot_versions(versions)


def _union_with_labels(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items())
    )
