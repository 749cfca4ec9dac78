"""DuckDB SQL queries that compute the expected streaming results from the full input tables."""

from hirescope.plans.analytics_sql import HISTORY
from hirescope.plans.ingest_sql import RECORDS
from hirescope.plans.inputs_sql import (
    MARKET,
    SNAPSHOT,
    STATE,
    VERSIONS,
    percent_sql,
    region,
)
from hirescope.plans.state_sql import LOADED_COLUMNS

# A stream may ingest a new version from any page that contains a valid record for it.
PAGES_OF_NEW_VERSIONS = f"""
with {RECORDS}
select distinct source_system, vacancy_id, source_modified_at_raw,
    epoch_us(source_modified_at) as modified_micros, page_id
from records anti join vacancy_journal using (source_system, vacancy_id, source_modified_at_raw)
where is_valid"""

STREAM_LATEST_STATE = f"""
with {VERSIONS}, {STATE} select vacancy_id, raw_id, {LOADED_COLUMNS} from state"""

STREAM_MARKET_KPIS = f"""
with {VERSIONS}, {SNAPSHOT}, {MARKET} select * exclude (timezone_name) from market"""

STREAM_VACANCY_CLOSURES = f"""
with {VERSIONS},
steps as (
    select *, is_active is true as active, lag(is_active is true) over history as was_active,
        row_number() over history as place
    from versions {HISTORY}
),
marked as (
    select *, was_active and not active as closes,
        bool_or(was_active and not active) over history as has_closed
    from steps {HISTORY}
)
select vacancy_id, count(*) as version_count, count(*) filter (closes) as closure_count,
    count(*) filter (active and not was_active and has_closed) as reopen_count,
    max(event_at) filter (closes) as last_closed_at, arg_max(active, place) as active_now
from marked group by vacancy_id"""

STREAM_REGION_HOURLY_VOLUMES = f"""
with {RECORDS}
select timezone('UTC', date_trunc('hour', timezone('UTC', source_modified_at))) as hour_start,
    {region("region_code_raw")} as region_norm, count(*) as record_count,
    count(distinct (source_system, vacancy_id, source_modified_at_raw)) as version_count
from records where is_valid and source_modified_at is not null group by all"""

STREAM_FETCH_ERROR_WINDOWS = f"""
with placed as (
    select *, (epoch_us(requested_at) // 900000000 - unnest(range(4))) * 900 as start_second
    from (select distinct * from fetch_log)
)
select to_timestamp(start_second) as window_start, to_timestamp(start_second + 3600) as window_end,
    count(*) as request_count, count(*) filter (http_status = 429) as http_429_count,
    count(*) filter (http_status in (500, 502, 503, 504)) as http_5xx_count,
    count(*) filter (error_kind = 'timeout') as timeout_count,
    count(*) filter (http_status >= 400 or error_kind is not null) as failed_count,
    {percent_sql("failed_count", "request_count")} as failed_pct, max(latency_ms) as max_latency_ms
from placed group by start_second"""
