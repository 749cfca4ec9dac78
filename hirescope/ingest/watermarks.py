"""Track ingest progress per region using monotonically increasing watermarks."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.ingest.windows import resolve_ingest_windows
from hirescope.monitoring.runs import get_latest_attempts
from hirescope.operators.cards import union_by_name
from hirescope.operators.latest import latest_per_key
from hirescope.operators.ordered import (
    find_hot_keys,
    prefix_max,
    ordered_scan,
    prefix_count,
)

VACANCIES_ENTITY = "vacancies"
REGION_KEY = ("source_system", "region_code")
DEFAULT_WATERMARK = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_SAFETY_LAG_SEC = 300

# The two values of `change_source` in the history table.
WATERMARK_CREATED = "watermarks_trigger_insert"
WATERMARK_ADVANCED = "watermarks_trigger_update"


def get_safe_window_end(now: datetime, safety_lag_sec: int) -> datetime:
    """Return `now` minus the safety lag, allowing recent source changes to become visible."""
    return now - timedelta(seconds=max(0, safety_lag_sec))


def get_stored_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return the vacancy `watermark_value` for each source and region."""
    vacancy_watermarks = watermarks.filter(F.col("entity_name") == VACANCIES_ENTITY)
    return vacancy_watermarks.select(*REGION_KEY, "watermark_value")


def with_watermark(
    regions: DataFrame, watermarks: DataFrame, default: datetime
) -> DataFrame:
    """Add each region's stored watermark, or use the default and set `watermark_created`."""
    return regions.join(
        get_stored_watermarks(watermarks), list(REGION_KEY), "left"
    ).withColumns(
        {
            "watermark_created": F.col("watermark_value").isNull(),
            "watermark_value": F.coalesce("watermark_value", F.lit(default)),
        }
    )


def build_region_windows(regions: DataFrame, window_end: datetime) -> DataFrame:
    """Add a window from each region's watermark to `window_end`, empty if the watermark is later."""
    return regions.withColumns(
        {
            "window_from": F.col("watermark_value"),
            "window_to": F.greatest("watermark_value", F.lit(window_end)),
        }
    )


def get_watermark_candidates(
    scheduler_runs: DataFrame, task_attempts: DataFrame
) -> DataFrame:
    """Return regional ingest runs with their candidate watermark in the `offered` column.

    The candidate is null unless the run has an explicitly configured window and a successful write.
    """
    write_succeeded = F.col("write_raw.task_state") == "success"
    return (
        resolve_ingest_windows(scheduler_runs)
        .filter(F.col("conf.region_code") != "")
        .join(get_latest_attempts(task_attempts, ["write_raw"]), "run_id", "left")
        .select(
            "source_system",
            "conf.region_code",
            "run_id",
            "started_at",
            F.when(
                write_succeeded & (F.col("window_source") == "conf"), F.col("window_to")
            ).alias("offered"),
        )
    )


def compute_watermark_changes(
    candidates: DataFrame, watermarks: DataFrame, default: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Build watermark history rows from the candidates, numbered per region by `change_no`.

    Runs are applied in start-time order. A region without a stored watermark is first initialised
    to the default, and a candidate is applied only if it is later than the current value.
    """
    regions = candidates.groupBy(*REGION_KEY).agg(
        F.min("started_at").alias("changed_at")
    )
    # A region's initial watermark has no start time, so it sorts before all of the region's runs.
    initial_watermarks = with_watermark(regions, watermarks, default).withColumnRenamed(
        "watermark_value", "offered"
    )
    events = union_by_name(
        initial_watermarks, candidates.withColumn("changed_at", F.col("started_at"))
    )
    hot_keys = find_hot_keys(candidates, REGION_KEY)
    order_by = ["started_at", "run_id"]
    new_value = F.col("offered")
    old_value = F.col("old_watermark_value")
    scanned = ordered_scan(
        events,
        REGION_KEY,
        order_by,
        hot_keys,
        old_watermark_value=prefix_max(new_value),
    )
    changes = scanned.filter(F.col("watermark_created") | (new_value > old_value))
    return ordered_scan(
        changes, REGION_KEY, order_by, hot_keys, earlier=prefix_count()
    ).select(
        *REGION_KEY,
        (F.col("earlier") + 1).cast("int").alias("change_no"),
        old_value,
        new_value.alias("new_watermark_value"),
        F.col("run_id").alias("changed_by_run_id"),
        F.when(old_value.isNull(), WATERMARK_CREATED)
        .otherwise(WATERMARK_ADVANCED)
        .alias("change_source"),
        F.lit(VACANCIES_ENTITY).alias("entity_name"),
        "changed_at",
    )


def get_final_watermarks(changes: DataFrame) -> DataFrame:
    """Return the final watermark table row for each region that changed."""
    is_created = F.col("change_source") == WATERMARK_CREATED
    return latest_per_key(changes, REGION_KEY, ["change_no"]).select(
        *REGION_KEY,
        "entity_name",
        F.col("new_watermark_value").alias("watermark_value"),
        F.col("changed_at").alias("updated_at"),
        F.col("changed_by_run_id").alias("updated_by_run_id"),
        F.when(is_created, "created by default")
        .otherwise("advanced by ingest")
        .alias("notes"),
    )
