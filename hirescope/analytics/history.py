"""Vacancy version history: validity intervals, field changes, active spells and closures.

Input versions must be normalised. `hot_keys` identifies vacancies with too many versions for a
single task. Detecting them directly on the journal avoids parsing payloads.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.numbers import flag, floor_div
from hirescope.functions.times import SECONDS_PER_DAY, seconds_between
from hirescope.functions.vacancy import is_active
from hirescope.operators.ordered import (
    HotKeys,
    ScanAggregate,
    find_hot_keys,
    lead_value,
    ordered_scan,
    lag_value,
    prefix_count,
    prefix_sum,
    total,
)
from hirescope.sources.schemas import VERSION_INTERVALS
from hirescope.state.versions import VERSION_ORDER

TRACKED_FIELDS = (
    "employer_key",
    "region_norm",
    "profession_norm",
    "status_norm",
    "salary_mid",
    "currency",
)


def find_hot_vacancies(journal: DataFrame) -> HotKeys:
    """Find vacancies whose history is large enough to require splitting across tasks."""
    return find_hot_keys(journal, ["vacancy_id"])


def build_version_intervals(
    versions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build each version's validity interval, ending at the next version's event time."""
    scanned = _scan_version_history(
        versions,
        ["region_norm", "employer_key", "is_active", "salary_mid"],
        hot_keys,
        earlier=prefix_count(),
        valid_to=lead_value(F.col("event_at")),
    )
    interval_cols = {
        "version_no": F.col("earlier") + 1,
        "valid_from": F.col("event_at"),
        "is_current": F.col("valid_to").isNull(),
    }
    return VERSION_INTERVALS.conform(scanned.withColumns(interval_cols))


def detect_field_changes(
    versions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per change in a normalised tracked field between consecutive versions."""
    fields = F.struct(*TRACKED_FIELDS)
    comparisons = F.array(
        *(
            F.struct(
                F.lit(name).alias("field_name"),
                F.col(f"before.{name}").cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            )
            for name in TRACKED_FIELDS
        )
    )
    return (
        _scan_version_history(
            versions, TRACKED_FIELDS, hot_keys, before=lag_value(fields)
        )
        .filter(F.col("before") != fields)
        .select("*", F.col("event_at").alias("changed_at"), F.inline(comparisons))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "raw_id", "field_name", "vacancy_id", "changed_at", "old_value", "new_value"
        )
    )


def build_active_spells(
    versions: DataFrame, now: datetime, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Group consecutive active versions into spells as of `now`, measuring open spells to `now`."""
    active = F.col("active")
    versions_as_of = versions.filter(F.col("event_at") <= now).withColumn(
        "active", is_active()
    )
    dimension_cols = ["region_norm", "profession_norm"]
    transitions = _scan_version_history(
        versions_as_of,
        [*dimension_cols, "active"],
        hot_keys,
        was_active=lag_value(active),
        place=prefix_count(),
        places=total(F.lit(1)),
    ).filter(active != F.col("was_active").eqNullSafe(True))
    # Transitions alternate between active and inactive, so a spell ends at the next transition.
    spells = _scan_version_history(
        transitions,
        [*dimension_cols, "active", "place", "places"],
        hot_keys,
        end=lead_value(F.struct("event_at", "place")),
        earlier_spells=prefix_sum(flag(active)),
    ).filter(active)
    effective_end = F.coalesce("end.event_at", F.lit(now))
    return spells.select(
        "vacancy_id",
        (F.col("earlier_spells") + 1).cast("int").alias("spell_no"),
        *dimension_cols,
        F.col("event_at").alias("started_at"),
        F.col("end.event_at").alias("ended_at"),
        (F.coalesce("end.place", "places") - F.col("place")).alias("version_count"),
        seconds_between(F.col("event_at"), effective_end).alias("duration_sec"),
    )


def estimate_survival_curve(spells: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of first spells per profession, by age in days."""
    age = (
        floor_div(F.col("duration_sec"), SECONDS_PER_DAY).cast("int").alias("age_days")
    )
    age_asc_window = Window.partitionBy("profession_norm").orderBy("age_days")
    age_desc_window = Window.partitionBy("profession_norm").orderBy(F.desc("age_days"))
    closed_count = F.col("closed_count")
    return (
        spells.filter(F.col("spell_no") == 1)
        .groupBy("profession_norm", age)
        .agg(F.count("*").alias("spells"), F.count("ended_at").alias("closed_count"))
        .withColumn("at_risk", F.sum("spells").over(age_desc_window))
        .filter(closed_count > 0)
        .withColumn(
            "survival",
            F.product(1 - closed_count / F.col("at_risk")).over(age_asc_window),
        )
        .select("profession_norm", "age_days", "at_risk", "closed_count", "survival")
    )


def count_closures(versions: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return closure and reopen counts, last closure time and active status per vacancy.

    Openings and closures alternate, starting with an opening. Every opening after the first is
    therefore a reopening, and a vacancy is active when its openings outnumber its closures.
    """
    active = is_active()
    was_active = F.col("was_active").eqNullSafe(True)
    is_closure = was_active & ~active
    opening_count = F.count_if(active & ~was_active)
    closure_count = F.count_if(is_closure)
    return (
        _scan_version_history(
            versions, ["is_active"], hot_keys, was_active=lag_value(active)
        )
        .groupBy("vacancy_id")
        .agg(
            F.count("*").alias("version_count"),
            closure_count.alias("closure_count"),
            F.greatest(opening_count - 1, F.lit(0)).alias("reopen_count"),
            F.max(F.when(is_closure, F.col("event_at"))).alias("last_closed_at"),
            (opening_count > closure_count).alias("active_now"),
        )
    )


def _scan_version_history(
    versions: DataFrame,
    columns: Sequence[str],
    hot_keys: HotKeys | None,
    /,
    **aggregates: ScanAggregate,
) -> DataFrame:
    projected = versions.select("vacancy_id", *VERSION_ORDER, *columns)
    return ordered_scan(
        projected, ["vacancy_id"], VERSION_ORDER, hot_keys, **aggregates
    )
