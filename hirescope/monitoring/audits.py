"""Audits for cross-layer reconciliation and source feed drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_walk import count_field_types
from hirescope.functions.numbers import percent
from hirescope.functions.text import non_null_array
from hirescope.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    business_day,
    micros_between,
    week_start,
)
from hirescope.marts.snapshot import SNAPSHOT_FIELDS
from hirescope.monitoring.runs import INGEST_DAG
from hirescope.operators.ordered import find_hot_keys, prefix_max, ordered_scan
from hirescope.operators.percentiles import weighted_percentiles
from hirescope.sources.scratch import materialize
from hirescope.state.versions import with_event_time


def find_state_mismatches(state: DataFrame, daily_snapshot: DataFrame) -> DataFrame:
    """Return vacancies in `state` that are missing or different in a single-day snapshot."""
    fields = F.struct(*SNAPSHOT_FIELDS)
    is_missing = F.col("snapshot").isNull()
    differing_fields = non_null_array(
        *(
            F.when(
                ~is_missing & ~F.col(f"state.{n}").eqNullSafe(F.col(f"snapshot.{n}")), n
            )
            for n in SNAPSHOT_FIELDS
        )
    )
    return (
        state.select("vacancy_id", fields.alias("state"))
        .join(
            daily_snapshot.select("vacancy_id", fields.alias("snapshot")),
            "vacancy_id",
            "left",
        )
        .filter(~F.col("state").eqNullSafe(F.col("snapshot")))
        .select(
            "vacancy_id",
            F.when(is_missing, "missing_in_snapshot")
            .otherwise("different")
            .alias("mismatch_kind"),
            differing_fields.alias("differing_fields"),
            F.col("state.source_modified_at").alias("state_modified_at"),
            F.col("snapshot.source_modified_at").alias("snapshot_modified_at"),
            F.col("state.profession_norm").alias("state_profession"),
            F.col("snapshot.profession_norm").alias("snapshot_profession"),
        )
    )


def reconcile_runs(journal: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile each ingest run's recorded insert count with its journal row count."""
    recorded_counts = runs.filter(F.col("dag_id") == INGEST_DAG).select(
        "run_id",
        "run_status",
        F.col("raw_rows_inserted").cast("bigint").alias("recorded_rows"),
    )
    journal_counts = journal.groupBy("run_id").agg(
        F.count("*").alias("journal_rows"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    count_diff = F.col("journal_rows") - F.col("recorded_rows")
    match_status = (
        F.when(count_diff.isNull(), "no_record")
        .when(count_diff == 0, "match")
        .when(count_diff > 0, "journal_has_more")
        .otherwise("journal_has_fewer")
    )
    joined = recorded_counts.join(journal_counts, "run_id", "full").fillna(
        0, "journal_rows"
    )
    return joined.withColumn("verdict", match_status)


def compute_ingest_lag(journal: DataFrame) -> DataFrame:
    """Compute ingest lag metrics and out-of-order version counts per ingest day and source."""
    group_cols = ["dt", "source_system"]
    versions = with_event_time(journal).select(
        business_day(F.col("ingested_at")).alias("dt"),
        "source_system",
        "vacancy_id",
        "raw_id",
        "ingested_at",
        "event_at",
        micros_between(F.col("source_modified_at"), F.col("ingested_at")).alias("lag"),
    )
    # Break ties by event time so versions ingested together are not out of order with each other.
    scanned = ordered_scan(
        versions,
        ["vacancy_id"],
        ["ingested_at", "event_at", "raw_id"],
        newest_known=prefix_max(F.col("event_at")),
    )
    lag = F.col("lag")
    counts = {
        "version_count": F.count("*"),
        "unparsed_count": F.count_if(lag.isNull()),
        "future_count": F.count_if(lag < 0),
        "late_count": F.count_if(lag > SECONDS_PER_DAY * MICROS_PER_SECOND),
        "out_of_order_count": F.count_if(F.col("newest_known") > F.col("event_at")),
    }
    lag_histogram = scanned.groupBy(
        *group_cols, F.when(lag >= 0, lag).alias("delay")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    percentiles = {"median_lag_sec": 50, "p95_lag_sec": 95}
    return weighted_percentiles(
        lag_histogram,
        group_cols,
        "delay",
        "version_count",
        percentiles,
        also=[F.sum(name).alias(name) for name in counts],
        hot=find_hot_keys(versions, group_cols),
    ).select(
        *group_cols,
        *counts,
        *(
            (F.col(name) / MICROS_PER_SECOND).cast("double").alias(name)
            for name in percentiles
        ),
    )


def profile_payload_fields(journal: DataFrame) -> DataFrame:
    """Count payloads by ingest week, field and JSON type."""
    weekly = journal.withColumn(
        "week_start", week_start(business_day(F.col("ingested_at")))
    )
    counts = materialize(count_field_types(weekly, "week_start", "payload"))
    is_total = F.col("json_type").isNull()
    totals = counts.filter(is_total).select(
        "week_start", F.col("row_count").alias("week_rows")
    )
    return (
        counts.filter(~is_total)
        .join(totals, "week_start")
        .withColumn("row_pct", percent(F.col("row_count"), F.col("week_rows")))
        .drop("week_rows")
    )
