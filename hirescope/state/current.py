"""The current-state table (one row per vacancy), its validation rules and its load metrics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import non_empty
from hirescope.functions.vacancy import STATUSES
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.checks import Rules
from hirescope.operators.ordered import find_hot_keys, prefix_max, ordered_scan
from hirescope.sources.schemas import VACANCY_STATE
from hirescope.sources.scratch import materialize
from hirescope.state.versions import with_event_time

# How far in the future a modification timestamp may be before it is considered invalid.
FUTURE_TOLERANCE = timedelta(hours=24)

# Columns that order state rows by recency. Per-run loads break ties by run id; breaking them
# by `raw_id` matches the result of a single full load, however the input is batched.
RECENCY_ORDER_BY_RUN = ("source_modified_at", "last_raw_ingested_at", "run_id")
RECENCY_ORDER_BY_ROW = ("source_modified_at", "last_raw_ingested_at", "raw_id")

# These columns are not in the journal, so updates preserve their existing values.
PRESERVED_COLUMNS = ("employer", "published_at", "loaded_at")


def with_state_timestamps(latest_df: DataFrame) -> DataFrame:
    """Copy the event and ingestion timestamps to their state table column names."""
    return latest_df.withColumns(
        {
            "source_modified_at": F.col("event_at"),
            "last_raw_ingested_at": F.col("ingested_at"),
        }
    )


def to_state_rows(latest_df: DataFrame) -> DataFrame:
    """Convert latest versions to state rows. Requires all standard attributes and mapped status."""
    default_columns = {
        "loaded_at": F.col("ingested_at"),
        "region_label": F.col("region_norm"),
        **dict.fromkeys(("employer", "published_at", "last_change"), F.lit(None)),
    }
    return VACANCY_STATE.conform(
        with_state_timestamps(latest_df).withColumns(default_columns)
    )


def value_rules() -> Rules:
    """Return violation predicates for the checks a state row must pass to be published."""
    return {
        "status_norm_domain": ~F.col("status_norm").isin(*STATUSES),
        "salary_non_negative": (F.col("salary_from") < 0) | (F.col("salary_to") < 0),
        "salary_from_lte_to": F.col("salary_from") > F.col("salary_to"),
    }


def is_future_dated(now: datetime) -> Column:
    """Flag state rows whose modification time is more than `FUTURE_TOLERANCE` after `now`."""
    return F.col("source_modified_at") > now + FUTURE_TOLERANCE


def quality_rules(now: datetime) -> Rules:
    """Return the violation predicates counted in the state table's data quality summary."""
    rules = value_rules()
    return {
        "null_vacancy_id_rows": F.col("vacancy_id").isNull(),
        "null_or_empty_employer_key_rows": non_empty(F.trim("employer_key")).isNull(),
        "salary_from_negative_rows": F.col("salary_from") < 0,
        "salary_to_negative_rows": F.col("salary_to") < 0,
        "salary_range_invalid_rows": rules["salary_from_lte_to"],
        "source_modified_at_null_rows": F.col("source_modified_at").isNull(),
        "source_modified_at_future_rows": is_future_dated(now),
        "status_norm_invalid_rows": rules["status_norm_domain"],
    }


def load_counts_by_run(journal_df: DataFrame) -> DataFrame:
    """Compute per-run upsert counts as if runs were loaded in order into an empty state table.

    All runs are evaluated together: a candidate row is applied if and only if it is newer than
    every candidate from earlier runs for the same vacancy.
    """
    run_starts_df = materialize(
        journal_df.groupBy("run_id").agg(F.min("ingested_at").alias("run_start"))
    )
    candidates_df = (
        with_event_time(journal_df)
        .groupBy("vacancy_id", "run_id")
        .agg(F.max(F.struct("event_at", "ingested_at")).alias("version"))
        .join(broadcast_if_small(run_starts_df), "run_id")
    )
    candidate = F.struct("version", "run_id")
    previous_max = F.col("best_earlier")
    hot_keys = find_hot_keys(journal_df, ["vacancy_id"])
    return (
        ordered_scan(
            candidates_df,
            ["vacancy_id"],
            ["run_start", "run_id"],
            hot_keys,
            best_earlier=prefix_max(candidate),
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("processed_count"),
            F.count_if(previous_max.isNull()).alias("inserted_count"),
            F.count_if(candidate > previous_max).alias("updated_count"),
            F.count_if(candidate <= previous_max).alias("stale_count"),
        )
    )
