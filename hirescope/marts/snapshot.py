"""Daily snapshot of every known vacancy on every business day.

The snapshot has one row per vacancy and day, but values change only on days with a new version.
It is therefore represented as spans (validity intervals), one per vacancy and change date. The
marts are aggregated from the spans; only the snapshot table itself is exploded into daily rows.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.times import business_day
from hirescope.functions.vacancy import is_active
from hirescope.operators.broadcasts import try_prefilter_by_keys
from hirescope.operators.daily import explode_span_days
from hirescope.operators.latest import latest_per_key
from hirescope.sources.schemas import DAILY_SNAPSHOT
from hirescope.state.attributes import Attribute
from hirescope.state.versions import (
    get_all_versions,
    get_latest_versions,
    with_event_time,
    with_status,
)

# Unlike the state table, the snapshot breaks event time ties by `raw_id` alone.
SNAPSHOT_ORDER = ("source_modified_at", "raw_id")
SNAPSHOT_FIELDS = (
    "source_modified_at",
    "employer_key",
    "region_norm",
    "profession_norm",
    "is_active",
    "salary_mid",
    "currency",
)
_COMPARED_FIELDS = ("region_norm", "is_active")


def to_snapshot_versions(versions_df: DataFrame) -> DataFrame:
    """Map normalised versions to the snapshot's columns, skipping fields that are absent."""
    renamed_df = versions_df.drop(
        "source_modified_at", "profession_norm"
    ).withColumnsRenamed(
        {"event_at": "source_modified_at", "snapshot_profession": "profession_norm"}
    )
    fields = _existing_columns((*SNAPSHOT_FIELDS, "status_key"), renamed_df)
    return renamed_df.select("vacancy_id", "raw_id", "ingested_at", "event_dt", *fields)


def snapshot_as_versions(day_df: DataFrame, last_raw_id: int) -> DataFrame:
    """Convert one day of the stored snapshot to synthetic versions that replace its history.

    Later days depend only on a vacancy's first-seen date and current version. Versions ingested
    after `last_raw_id` win ties against the synthetic version, as they would against the original.
    """
    current_df = day_df.withColumn(
        "event_dt", business_day(F.col("source_modified_at"))
    )
    first_seen_cols = {
        "event_dt": F.col("first_seen_dt"),
        "source_modified_at": F.lit(None),
    }
    first_seen_df = current_df.filter("first_seen_dt < event_dt").withColumns(
        first_seen_cols
    )
    return current_df.unionByName(first_seen_df).select(
        "vacancy_id", F.lit(last_raw_id).alias("raw_id"), "event_dt", *SNAPSHOT_FIELDS
    )


def build_vacancy_spans(
    versions_df: DataFrame,
    date_to: date,
    date_from: date | None = None,
    *,
    look_back: bool = False,
) -> DataFrame:
    """Build snapshot spans for a date range from the output of `to_snapshot_versions`.

    The `day_before` column holds the vacancy's fields on the day before the span, or null if it
    was not yet known. Unless `look_back` is set, it is also null on `date_from`, so no closures
    are counted on that day.
    """
    as_of_df = versions_df.filter(F.col("event_dt") <= date_to)
    # Deduplicate to one row per vacancy and day, regardless of the number of versions.
    end_of_day_df = latest_per_key(as_of_df, ["vacancy_id", "event_dt"], SNAPSHOT_ORDER)
    vacancy_window = Window.partitionBy("vacancy_id").orderBy("event_dt")
    fields = F.struct(*_existing_columns(_COMPARED_FIELDS, versions_df))
    spans_df = end_of_day_df.withColumns(
        {
            "first_day": F.col("event_dt"),
            "last_day": F.coalesce(
                F.date_sub(F.lead("event_dt").over(vacancy_window), 1), F.lit(date_to)
            ),
            "first_seen_dt": F.first("event_dt").over(vacancy_window),
            "day_before": F.lag(fields).over(vacancy_window),
        }
    )
    if date_from is None:
        return spans_df
    first_day = F.col("first_day")
    prev_state = F.col("day_before")
    if look_back:
        prev_state = F.when(first_day < date_from, fields).otherwise(prev_state)
    else:
        prev_state = F.when(first_day > date_from, prev_state)
    return spans_df.withColumns(
        {"first_day": F.greatest(first_day, F.lit(date_from)), "day_before": prev_state}
    ).filter(first_day <= F.col("last_day"))


def build_daily_snapshot(spans_df: DataFrame) -> DataFrame:
    """Explode spans into the daily rows of the snapshot table."""
    return explode_span_days(spans_df).select(*DAILY_SNAPSHOT.columns)


def snapshot_as_spans(
    snapshot_df: DataFrame, *, with_day_before: bool = True
) -> DataFrame:
    """Convert stored snapshot rows to single-day spans for building marts and views.

    If closures are not needed, `with_day_before=False` leaves `day_before` null to avoid a shuffle.
    """
    fields = F.struct(*_COMPARED_FIELDS)
    if with_day_before:
        prev_state = F.lag(fields).over(Window.partitionBy("vacancy_id").orderBy("dt"))
    else:
        prev_state = F.when(F.lit(False), fields)
    span_cols = {
        "first_day": F.col("dt"),
        "last_day": F.col("dt"),
        "day_before": prev_state,
    }
    return snapshot_df.withColumns(span_cols).drop("dt")


def build_snapshot_as_of(
    journal_df: DataFrame, as_of_date: date, attributes: Sequence[Attribute]
) -> DataFrame:
    """Build one day's snapshot from the journal, without first-seen dates or mapped status."""
    as_of_df = with_event_time(journal_df).filter(F.col("event_dt") <= as_of_date)
    latest_df = get_latest_versions(as_of_df, attributes, ("event_at", "raw_id"))
    return to_snapshot_versions(latest_df).withColumn("dt", F.lit(as_of_date))


def is_new() -> Column:
    """Return whether a span starts on its vacancy's first-seen date."""
    return F.col("first_day") == F.col("first_seen_dt")


def was_active() -> Column:
    """Return whether the vacancy was active on the day before the span."""
    return F.col("day_before.is_active").eqNullSafe(True)


def is_closing() -> Column:
    """Return whether a span starts with a transition from active to inactive."""
    return was_active() & ~is_active()


def find_restatements(
    journal_df: DataFrame,
    status_map_df: DataFrame,
    date_to: date,
    ingestion_cutoff: datetime,
) -> DataFrame:
    """Return the snapshot rows added or changed by versions ingested since `ingestion_cutoff`.

    The old and new snapshots are computed in one pass over each vacancy's change dates, and only
    the spans where they differ are exploded into daily rows.
    """
    is_before_cutoff = F.col("ingested_at") < ingestion_cutoff
    as_of_df = with_event_time(journal_df).filter(F.col("event_dt") <= date_to)
    late_df = as_of_df.filter(~is_before_cutoff)
    affected_df = try_prefilter_by_keys(
        as_of_df, F.xxhash64("vacancy_id"), late_df, bounded_by=late_df
    )
    versions_df = get_all_versions(as_of_df if affected_df is None else affected_df)
    fields = F.struct(*SNAPSHOT_FIELDS)
    sort_key = F.struct(*SNAPSHOT_ORDER)
    end_of_day_df = (
        to_snapshot_versions(with_status(versions_df, status_map_df))
        .groupBy("vacancy_id", F.col("event_dt").alias("first_day"))
        .agg(
            F.max_by(fields, sort_key).alias("new"),
            F.max_by(fields, F.when(is_before_cutoff, sort_key)).alias("old"),
        )
    )
    vacancy_window = Window.partitionBy("vacancy_id").orderBy("first_day")
    first_day = F.col("first_day")
    old_state = F.col("old")
    new_state = F.col("new")
    spans_df = end_of_day_df.withColumns(
        {
            "last_day": F.coalesce(
                F.date_sub(F.lead(first_day).over(vacancy_window), 1), F.lit(date_to)
            ),
            "old": F.last(old_state, ignorenulls=True).over(vacancy_window),
            "old_first_seen_dt": F.min(F.when(old_state.isNotNull(), first_day)).over(
                vacancy_window
            ),
            "new_first_seen_dt": F.min(first_day).over(vacancy_window),
        }
    )
    is_restated = ~old_state.eqNullSafe(new_state) | (
        F.col("old_first_seen_dt") != F.col("new_first_seen_dt")
    )
    return explode_span_days(spans_df.filter(is_restated)).select(
        "dt",
        "vacancy_id",
        F.when(old_state.isNull(), "added").otherwise("changed").alias("change_kind"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("source_modified_at", "is_active", "salary_mid")
            for side in ("old", "new")
        ),
        "old_first_seen_dt",
        "new_first_seen_dt",
    )


def _existing_columns(names: Sequence[str], df: DataFrame) -> list[str]:
    return [name for name in names if name in df.columns]
