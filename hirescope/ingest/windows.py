"""Resolve each ingest run's modification-time window and detect gaps between windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import non_empty
from hirescope.functions.times import (
    parse_setting_time,
    seconds_between,
    format_utc_timestamp,
)
from hirescope.monitoring.runs import (
    FAILED,
    INGEST_DAG,
    REGION_SUFFIX,
    normalize_run_type,
    sanitize_run_id,
)
from hirescope.operators.ordered import prefix_max, ordered_scan


def resolve_ingest_windows(scheduler_runs: DataFrame) -> DataFrame:
    """Return ingest runs with their window bounds, window source and formatted request timestamps.

    A window in the run's config is used only if both bounds are set; otherwise the run uses
    its data interval. If a configured bound cannot be parsed, the window is null.
    """
    conf_from = F.col("conf.window_from")
    conf_to = F.col("conf.window_to")
    start = F.col("window_from")
    end = F.col("window_to")
    source = F.col("window_source")
    has_conf_window = non_empty(conf_from).isNotNull() & non_empty(conf_to).isNotNull()
    resolved_source = (
        F.when(~has_conf_window, "interval")
        .when(start.isNotNull() & end.isNotNull(), "conf")
        .otherwise("invalid")
    )

    def resolve_bound(conf_bound: Column, interval_column: str) -> Column:
        interval_bound = F.coalesce(interval_column, "started_at")
        return F.when(source == "conf", conf_bound).when(
            source == "interval", interval_bound
        )

    return (
        scheduler_runs.filter(F.col("dag_id") == INGEST_DAG)
        .withColumns(
            {
                "safe_run_id": sanitize_run_id(F.col("run_id")),
                "run_type": normalize_run_type(F.col("run_type")),
                "window_from": parse_setting_time(conf_from),
                "window_to": parse_setting_time(conf_to),
            }
        )
        .withColumn("window_source", resolved_source)
        .withColumns(
            {
                "window_from": resolve_bound(start, "data_interval_start"),
                "window_to": resolve_bound(end, "data_interval_end"),
            }
        )
        .withColumns(
            {
                "modified_from": format_utc_timestamp(start),
                "modified_to": format_utc_timestamp(end),
            }
        )
    )


def find_window_gaps(runs: DataFrame) -> DataFrame:
    """Find gaps between ingest windows per source and region, ignoring failed runs."""
    start = F.col("window_from")
    end = F.col("window_to")
    region_code = F.regexp_extract("run_id", rf"{REGION_SUFFIX}([0-9]+)\z", 1)
    covered_windows = (
        runs.filter((F.col("dag_id") == INGEST_DAG) & (F.col("run_status") != FAILED))
        .select("source_system", region_code.alias("region_code"), "run_id", start, end)
        .filter((F.col("region_code") != "") & (end > start))
    )
    partition_by = ["source_system", "region_code"]
    order_by = ["window_from", "window_to", "run_id"]
    return (
        ordered_scan(covered_windows, partition_by, order_by, gap_from=prefix_max(end))
        .filter(start > F.col("gap_from"))
        .select(
            *partition_by,
            "gap_from",
            start.alias("gap_to"),
            seconds_between(F.col("gap_from"), start).alias("gap_sec"),
        )
    )
