"""Per-run request counters and pagination stop reasons derived from the fetch log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import percent
from hirescope.sources.schemas import FETCH_LOG

# The feed client's retry policy and its default safety limits.
RETRYABLE_SERVER_STATUSES = (500, 502, 503, 504)
TOO_MANY_REQUESTS = 429
MAX_ATTEMPTS = 5
DEFAULT_MAX_PAGES = 500
DEFAULT_MAX_ITEMS = 50_000

MAX_PAGES_REACHED = "max_pages_reached"
MAX_ITEMS_REACHED = "max_items_reached"
# The source returns HTTP 500 past its pagination limit. This is a normal stop if data was fetched.
PAGING_BOUNDARY = "http_500_boundary_after_data"


def aggregate_fetch_counters(fetch_log: DataFrame) -> DataFrame:
    """Aggregate request, page, item, retry and error counts per run, along with its `last_line`."""
    status = F.col("http_status")
    error_kind = F.col("error_kind")
    is_terminal = (status >= 400) & ~status.isin(
        TOO_MANY_REQUESTS, *RETRYABLE_SERVER_STATUSES
    )
    log_entry = F.struct(
        "page_offset", "page_limit", "attempt", "http_status", "item_count"
    )
    return (
        _deduplicate_fetch_log(fetch_log)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("requests_total"),
            F.count_if(status < 400).alias("requests_success"),
            F.count("item_count").alias("pages_fetched"),
            F.zeroifnull(F.sum("item_count")).alias("items_extracted"),
            F.count_if(F.col("attempt") > 1).alias("retry_count"),
            *_count_retryable_errors(),
            F.count_if(is_terminal).alias("terminal_http_error_count"),
            F.count_if(error_kind == "timeout").alias("timeout_count"),
            F.count_if(error_kind == "connection").alias("connection_error_count"),
            F.count_if(error_kind == "parse").alias("parse_error_count"),
            F.max_by(log_entry, "seq").alias("last_line"),
        )
    )


def with_stop_reason(runs: DataFrame) -> DataFrame:
    """Add the pagination `stop_reason` to `aggregate_fetch_counters` rows that include `conf`.

    The reason is null if the fetch ended unexpectedly.
    """
    last_item_count = F.col("last_line.item_count")
    pages = F.col("pages_fetched")
    items = F.col("items_extracted")
    last_page_reason = (
        F.when(last_item_count == 0, "empty_page")
        .when(last_item_count < F.col("last_line.page_limit"), "short_page")
        .when(
            pages >= F.coalesce("conf.max_pages", F.lit(DEFAULT_MAX_PAGES)),
            MAX_PAGES_REACHED,
        )
        .when(
            items >= F.coalesce("conf.max_items", F.lit(DEFAULT_MAX_ITEMS)),
            MAX_ITEMS_REACHED,
        )
    )
    retries_exhausted = (F.col("last_line.http_status") == 500) & (
        F.col("last_line.attempt") >= MAX_ATTEMPTS
    )
    return runs.withColumn(
        "stop_reason",
        F.when(last_item_count.isNotNull(), last_page_reason).when(
            retries_exhausted & (items > 0), PAGING_BOUNDARY
        ),
    )


def get_stop_reasons(fetch_log: DataFrame, scheduler_runs: DataFrame) -> DataFrame:
    """Return each logged run's progress and stop reason, using its configured safety limits."""
    runs = aggregate_fetch_counters(fetch_log).join(
        scheduler_runs.select("run_id", "conf"), "run_id", "left"
    )
    return with_stop_reason(runs).select(
        "run_id",
        "pages_fetched",
        "items_extracted",
        F.col("last_line.page_offset").alias("last_offset"),
        "stop_reason",
    )


def count_errors_by_window(
    fetch_log: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count requests and failures per sliding window of request time, in batch or streaming."""
    has_failed = (F.col("http_status") >= 400) | F.col("error_kind").isNotNull()
    return (
        _deduplicate_fetch_log(fetch_log)
        .groupBy(F.window("requested_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("request_count"),
            *_count_retryable_errors(),
            F.count_if(F.col("error_kind") == "timeout").alias("timeout_count"),
            F.count_if(has_failed).alias("failed_count"),
            percent(F.count_if(has_failed), F.count("*")).alias("failed_pct"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .selectExpr("window.start as window_start", "window.end as window_end", "*")
        .drop("window")
    )


def _deduplicate_fetch_log(fetch_log: DataFrame) -> DataFrame:
    return fetch_log.dropDuplicates(list(FETCH_LOG.key))


def _count_retryable_errors() -> list[Column]:
    status = F.col("http_status")
    return [
        F.count_if(status == TOO_MANY_REQUESTS).alias("http_429_count"),
        F.count_if(status.isin(*RETRYABLE_SERVER_STATUSES)).alias("http_5xx_count"),
    ]
