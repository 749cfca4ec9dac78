"""Pipeline health metrics: volumes, data quality, freshness and the status card."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import flag, floor_div, percent, percent_change
from hirescope.functions.text import UNKNOWN
from hirescope.functions.times import business_date, business_day, seconds_between
from hirescope.functions.vacancy import is_active
from hirescope.monitoring.runs import FAILED, MART_DAG, quality_label
from hirescope.operators.cards import combine_single_rows, union_by_name
from hirescope.operators.checks import count_violations
from hirescope.operators.daily import (
    accumulate_daily_levels,
    lag_one_day,
    fill_calendar,
    spans_to_deltas,
)
from hirescope.state.current import quality_rules
from hirescope.state.versions import with_event_time

LAYERS = ("raw_rows", "stg_rows", "mart_rows")

# Alert thresholds: minutes since the last ingest, day-over-day percentage change in a layer's
# row count, and the percentage of vacancies with an unknown region or profession.
DELAY_WARNING_MIN, DELAY_ERROR_MIN = 360, 720
VOLUME_WARNING_PCT, VOLUME_ERROR_PCT = -40, -70
UNKNOWN_WARNING_PCT, UNKNOWN_ERROR_PCT = 20, 40

_DAY_PERCENTAGES = (
    "unknown_region_pct",
    "unknown_profession_pct",
    "active_without_salary_pct",
)


def compute_layer_volumes(
    journal: DataFrame, market: DataFrame, snapshot: DataFrame | None = None
) -> DataFrame:
    """Compute daily row counts and day-over-day changes over the layers' combined date range.

    If `snapshot` is omitted, its row counts are derived from the market mart's totals.
    """
    one = F.lit(1)
    ingest_day = business_day(F.col("ingested_at")).alias("dt")
    layers = [journal.select(ingest_day, one.alias("raw_rows"))]
    if snapshot is None:
        snapshot_rows = F.col("vacancies_total").alias("stg_rows")
        layers.append(market.select("dt", snapshot_rows, one.alias("mart_rows")))
    else:
        layers.append(snapshot.select("dt", one.alias("stg_rows")))
        layers.append(market.select("dt", one.alias("mart_rows")))
    counts = (
        union_by_name(*layers)
        .groupBy("dt")
        .agg(*(F.zeroifnull(F.sum(n)).alias(n) for n in LAYERS))
    )
    return (
        fill_calendar(counts, LAYERS)
        .withColumns({f"{n}_prev": lag_one_day(n) for n in LAYERS})
        .withColumns(
            {
                f"{n}_diff_pct": percent_change(F.col(n), F.col(f"{n}_prev"))
                for n in LAYERS
            }
        )
    )


def compute_snapshot_quality(spans: DataFrame, date_to: date) -> DataFrame:
    """Compute daily metrics for unknown regions/professions and active vacancies without salary."""
    indicators = {
        "total_rows": F.lit(1),
        "unknown_region_rows": flag(F.col("region_norm") == UNKNOWN),
        "unknown_profession_rows": flag(F.col("profession_norm") == UNKNOWN),
        "active_rows": flag(is_active()),
        "active_without_salary_rows": flag(is_active() & F.col("salary_mid").isNull()),
    }
    total, unknown_region, unknown_profession, active, missing_salary = map(
        F.col, indicators
    )
    metrics = {
        "unknown_region_pct": percent(unknown_region, total),
        "unknown_profession_pct": percent(unknown_profession, total),
        "active_without_salary_pct": percent(missing_salary, active),
        "critical_emptiness": total == 0,
    }
    counts = accumulate_daily_levels(
        spans_to_deltas(spans, [], indicators), [], list(indicators), through=date_to
    )
    return counts.filter(total > 0).withColumns(metrics)


def compute_current_quality(
    daily_quality: DataFrame, state: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with today's snapshot metrics (0 if missing) and state violation counts."""
    today = business_date(now)
    todays_quality = daily_quality.filter(F.col("dt") == today).select(
        "total_rows", *_DAY_PERCENTAGES
    )
    violation_counts = count_violations(state, quality_rules(now)).select(
        "source_modified_at_future_rows",
        "source_modified_at_null_rows",
        "salary_range_invalid_rows",
    )
    return combine_single_rows(todays_quality, violation_counts).select(
        F.lit(today).alias("dt"),
        F.zeroifnull("total_rows").alias("total_rows"),
        *(
            F.zeroifnull(name).cast("decimal(8,2)").alias(name)
            for name in _DAY_PERCENTAGES
        ),
        F.col("total_rows").isNull().alias("critical_emptiness"),
        *violation_counts.columns,
    )


def compute_freshness(journal: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the latest mart run, latest journal timestamps and ingest delay."""
    latest_run = (
        runs.filter(F.col("dag_id") == MART_DAG)
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .limit(1)
        .select("run_id", "run_status", "finished_at")
    )
    max_timestamps = with_event_time(journal).agg(
        F.max("ingested_at").alias("max_raw_ingested_at"),
        F.max("event_at").alias("max_stg_source_modified_at"),
    )
    delay_minutes = floor_div(
        seconds_between(F.col("max_raw_ingested_at"), F.lit(now)), 60
    )
    severity = (
        F.when(delay_minutes <= DELAY_WARNING_MIN, "ok")
        .when(delay_minutes <= DELAY_ERROR_MIN, "warning")
        .otherwise("error")
    )
    return combine_single_rows(latest_run, max_timestamps).select(
        F.coalesce("run_id", F.lit("n/a")).alias("latest_run_id"),
        F.coalesce("run_status", F.lit(FAILED)).alias("latest_run_status"),
        quality_label(F.col("run_status")).alias("quality_label"),
        F.col("finished_at").alias("last_run_time"),
        *max_timestamps.columns,
        delay_minutes.alias("freshness_delay_min"),
        severity.alias("freshness_severity"),
    )


def build_status_card(
    freshness: DataFrame, volumes: DataFrame, quality: DataFrame, today: date
) -> DataFrame:
    """Build a one-row summary of freshness and today's volumes and quality, with alert counts.

    Freshness adds at most one error or warning. All other checks combined add at most one of each.
    """
    change_cols = [f"{layer}_diff_pct" for layer in LAYERS]
    todays_volumes = volumes.filter(F.col("dt") == today).select(*LAYERS, *change_cols)
    card = combine_single_rows(freshness, todays_volumes, quality).select(
        "dt",
        "latest_run_id",
        "latest_run_status",
        "quality_label",
        "freshness_delay_min",
        "freshness_severity",
        *(F.zeroifnull(layer).alias(f"{layer}_today") for layer in LAYERS),
        *(F.zeroifnull(name).cast("decimal(18,2)").alias(name) for name in change_cols),
        F.greatest("unknown_region_pct", "unknown_profession_pct").alias(
            "dq_unknown_pct"
        ),
        F.col("active_without_salary_pct").alias("dq_without_salary_pct"),
        "source_modified_at_future_rows",
        "critical_emptiness",
    )
    min_change_pct = F.least(*change_cols)
    unknown_pct = F.col("dq_unknown_pct")
    volume_error = min_change_pct <= VOLUME_ERROR_PCT
    unknown_error = unknown_pct > UNKNOWN_ERROR_PCT
    has_critical_issue = F.col("critical_emptiness") | (
        F.col("source_modified_at_future_rows") > 0
    )
    has_error = volume_error | unknown_error | has_critical_issue
    volume_warning = (min_change_pct <= VOLUME_WARNING_PCT) & ~volume_error
    unknown_warning = (unknown_pct > UNKNOWN_WARNING_PCT) & ~unknown_error
    severity = F.col("freshness_severity")
    alerts = {
        "dq_error_count": flag(severity == "error") + flag(has_error),
        "dq_warning_count": flag(severity == "warning")
        + flag(volume_warning | unknown_warning),
    }
    return card.withColumns(alerts).drop("critical_emptiness")
