"""DuckDB SQL queries for the pipeline run datasets."""

from hirescope.plans import clock
from hirescope.plans.ingest_sql import OUTCOMES, RECORDS, WRITTEN
from hirescope.plans.inputs_sql import RUNS, business_day_sql, seconds_between_sql


def _parse_timestamp_sql(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    offset_pattern = r"(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)"
    return f"""case
        when regexp_full_match({text}, '{date_pattern}{time_pattern}{offset_pattern}') then try_cast({text} as timestamptz)
        when regexp_full_match({text}, '{date_pattern}({time_pattern})?')
            then timezone('UTC', try_cast({text} as timestamp)) end"""


def _parse_date_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} as date), null)"


def _format_utc_sql(timestamp_expr: str) -> str:
    return f"strftime(timezone('UTC', {timestamp_expr}), '%Y-%m-%dT%H:%M:%SZ')"


def _normalize_timestamp_sql(text: str) -> str:
    has_offset = f"regexp_matches(trim({text}, ' '), 'T.*(Z|[+-][0-9:]+)$')"
    timestamp_expr = _parse_timestamp_sql(f"trim({text}, ' ')")
    return f"ifnull(if({has_offset}, {_format_utc_sql(timestamp_expr)}, null), {text})"


_FETCHES = """
fetches as (
    select run_id, count(*) as requests_total,
        count(*) filter (http_status < 400) as requests_success,
        count(item_count) as pages_fetched, ifnull(sum(item_count), 0)::bigint as items_extracted,
        count(*) filter (attempt > 1) as retry_count,
        count(*) filter (http_status = 429) as http_429_count,
        count(*) filter (http_status in (500, 502, 503, 504)) as http_5xx_count,
        count(*) filter (http_status >= 400) - http_429_count - http_5xx_count
            as terminal_http_error_count,
        count(*) filter (error_kind = 'timeout') as timeout_count,
        count(*) filter (error_kind = 'connection') as connection_error_count,
        count(*) filter (error_kind = 'parse') as parse_error_count
    from (select distinct * from fetch_log) group by run_id
)"""

_STOPS = """
stops as (
    select run_id, pages_fetched, items_extracted, page_offset as last_offset, case
        when item_count is null then if(http_status = 500 and attempt >= 5 and items_extracted > 0,
            'http_500_boundary_after_data', null)
        when item_count = 0 then 'empty_page'
        when item_count < page_limit then 'short_page'
        when pages_fetched >= ifnull(conf.max_pages, 500) then 'max_pages_reached'
        when items_extracted >= ifnull(conf.max_items, 50000) then 'max_items_reached'
        end as stop_reason
    from fetches
    join (select distinct on (run_id) * from fetch_log order by seq desc) using (run_id)
    left join scheduler_runs using (run_id)
)"""

_WINDOWS = rf"""
windows as (
    select *, case
        when ifnull(conf.window_from, '') = '' or ifnull(conf.window_to, '') = '' then 'interval'
        when typed_from is null or typed_to is null then 'invalid'
        else 'conf' end as window_source,
        case window_source when 'conf' then typed_from
            when 'interval' then ifnull(data_interval_start, started_at) end as window_from,
        case window_source when 'conf' then typed_to
            when 'interval' then ifnull(data_interval_end, started_at) end as window_to
    from (
        select * replace (
                if(lower(run_type) in ('manual', 'backfill'), lower(run_type), 'scheduled')
                as run_type),
            {_parse_timestamp_sql("conf.window_from")} as typed_from,
            {_parse_timestamp_sql("conf.window_to")} as typed_to
        from scheduler_runs where dag_id = 'raw_ingest_vacancies'
    )
)"""

_TRIES = """
tries as (select distinct on (run_id, task_id) * from task_attempts order by try_number desc),
failures as (
    select run_id, list(task_id) as failed from tries
    where task_state in ('failed', 'upstream_failed') group by run_id
)"""

_INGEST_RUNS = f"""
{RECORDS}, {OUTCOMES}, {_FETCHES}, {_STOPS}, {_WINDOWS}, {_TRIES},
written as (select run_id, {WRITTEN} from outcomes group by all),
measured as (
    select windows.*, fetches.* exclude (run_id, items_extracted), stop_reason,
        ifnull(fetches.items_extracted, 0) as items_extracted,
        ifnull(raw_rows_inserted, 0) as raw_rows_inserted,
        ifnull(raw_rows_skipped_conflict, 0) as raw_rows_skipped_conflict,
        ifnull(quarantine_rows, 0) as quarantine_rows, max_source_modified_at, max_ingested_at,
        [task for task in ['compute_window', 'fetch_pages', 'extract_items', 'write_raw']
            if list_contains(failed, task)] as failed_tasks,
        stop_reason is not distinct from 'http_500_boundary_after_data' as at_boundary,
        ifnull(stop_reason in ('max_pages_reached', 'max_items_reached'), false) as at_limit
    from windows left join fetches using (run_id) left join stops using (run_id)
    left join failures using (run_id)
    left join written using (run_id)
),
ingest_runs as (
    select *, len(failed_tasks) > 0 as has_critical_error,
        ifnull(http_429_count + if(at_boundary, 0, http_5xx_count) + terminal_http_error_count
            + timeout_count + connection_error_count + parse_error_count, 0) > 0 as had_errors,
        case when has_critical_error or had_errors and items_extracted <= 0
                and raw_rows_inserted <= 0 then 'failed'
            when had_errors or quarantine_rows > 0 or at_limit then 'partial'
            else 'success' end as run_status,
        greatest(0, {seconds_between_sql("started_at", f"ifnull(finished_at, '{clock.PENDING_END}')")})
            as duration_sec,
        nullif(left(concat_ws('; ',
            if(has_critical_error, 'critical_error', null),
            'http_429=' || nullif(http_429_count, 0),
            'http_5xx=' || nullif(http_5xx_count, 0),
            if(at_boundary, 'stop_reason=' || stop_reason, null),
            'timeouts=' || nullif(timeout_count, 0),
            'connection_errors=' || nullif(connection_error_count, 0),
            'parse_errors=' || nullif(parse_error_count, 0),
            'quarantine_rows=' || nullif(quarantine_rows, 0),
            nullif(array_to_string((if(at_limit, ['safety stop reached: ' || stop_reason], [])
                || ['upstream task failed: ' || task for task in failed_tasks])[1:3], '; '), '')
        ), 1000), '') as error_summary
    from measured
)"""

# Derive the three quality gate columns from the run metrics and `was_checked`.
QUALITY_GATE = """
    [issue for issue in [
        if(snapshot_rows > 0, null, 'error_code=DQ_CRITICAL_SNAPSHOT_EMPTY'),
        if(market_rows > 0, null, 'error_code=DQ_CRITICAL_MARKET_EMPTY'),
        if(employer_rows > 0, null, 'error_code=DQ_CRITICAL_EMPLOYER_EMPTY')
    ] if was_checked and issue is not null] as critical_issues,
    [warning for warning in [
        if(unknown_bucket_rows >= 1,
            'warning_code=DQ_UNKNOWN_BUCKET_PRESENT rows=' || unknown_bucket_rows, null),
        if(avg_salary_coverage_pct >= 20, null,
            'warning_code=DQ_LOW_SALARY_COVERAGE avg_salary_coverage_pct='
            || ifnull(avg_salary_coverage_pct::varchar, '0.00'))
    ] if was_checked and warning is not null] as warnings,
    case when not was_checked or len(critical_issues) > 0 then 'failed'
        when len(warnings) > 0 then 'warning' else 'ok' end as quality_label"""

_MART_RUNS = f"""
{_TRIES},
reported as (
    select run_id,
        max(outputs) filter (task_id = 'refresh_marts') as refresh,
        max(outputs) filter (task_id = 'run_quality_checks') as checks,
        max(outputs.file_path) filter (task_id = 'emit_report_quality_marker') as marker_path,
        max(outputs.file_path) filter (task_id = 'generate_excel_report') as report_path
    from scheduler_runs left join tries using (run_id) where dag_id = 'stg_marts' group by run_id
),
mart_runs as (
    select *, {QUALITY_GATE} from (
        select *, refresh.snapshot_rows, refresh.market_rows, refresh.employer_rows,
            checks.unknown_bucket_rows, checks.avg_salary_coverage_pct,
            checks is not null as was_checked
        from reported left join failures using (run_id)
    )
)"""

FETCH_LOG_ROLLUP = f"with {_FETCHES} from fetches"

FETCH_STOP_REASON = f"with {_FETCHES}, {_STOPS} from stops"

INGEST_WINDOW_RESOLVE = rf"""
with {_WINDOWS}
select run_id, regexp_replace(run_id, '[^\pL\pN_-]', '_', 'g') as safe_run_id, run_type,
    window_source, window_from, window_to,
    {_format_utc_sql("window_from")} as modified_from,
    {_format_utc_sql("window_to")} as modified_to
from windows"""

NORMALIZE_ISO_TO_UTC_Z = f"""
select run_id, {_normalize_timestamp_sql("conf.window_from")} as modified_from,
    {_normalize_timestamp_sql("conf.window_to")} as modified_to
from scheduler_runs"""

INGEST_RUN_RECORD = f"""
with {_INGEST_RUNS}
select run_id, dag_id, run_type, run_status, started_at, finished_at, duration_sec, window_from,
    window_to, source_system, ifnull(requests_total, 0) as requests_total,
    ifnull(requests_success, 0) as requests_success, ifnull(http_429_count, 0) as http_429_count,
    ifnull(http_5xx_count, 0) as http_5xx_count, ifnull(parse_error_count, 0) as parse_error_count,
    items_extracted, raw_rows_inserted, raw_rows_skipped_conflict, quarantine_rows,
    max_source_modified_at, max_ingested_at, error_summary
from ingest_runs"""

INGEST_RUN_STATUS = f"""
with {_INGEST_RUNS}
select run_id, items_extracted, raw_rows_inserted, raw_rows_skipped_conflict, quarantine_rows,
    stop_reason, has_critical_error, had_errors, run_status, duration_sec
from ingest_runs"""

INGEST_ERROR_SUMMARY = (
    f"with {_INGEST_RUNS} select run_id, error_summary from ingest_runs"
)

MART_RUN_DATES = f"""
with ruled as (
    select *, case when conf.date_from <> '' and conf.date_to <> '' then 'explicit'
        when conf.raw_window_to <> '' then 'raw_window'
        when data_interval_start is not null then 'interval' else 'today' end as source,
        if(source = 'raw_window', {_parse_timestamp_sql("conf.raw_window_to")},
            ifnull(data_interval_start, started_at)) as instant,
        if(source = 'explicit', {_parse_date_sql("conf.date_from")}, {business_day_sql("instant")}) as first_day,
        if(source = 'explicit', {_parse_date_sql("conf.date_to")}, {business_day_sql("instant")}) as final_day,
        first_day is not null and final_day is not null as is_readable
    from scheduler_runs where dag_id = 'stg_marts'
)
select run_id, if(is_readable, source, 'invalid') as date_source,
    if(is_readable, first_day, null) as date_from, if(is_readable, final_day, null) as date_to,
    timezone('Europe/Moscow', date_from::timestamp) as window_from,
    timezone('Europe/Moscow', date_to + time '23:59:59.999999') as window_to
from ruled"""

MART_RUN_QUALITY = f"""
with {_MART_RUNS} select run_id, critical_issues, warnings, quality_label from mart_runs"""

MART_RUN_STATUS = f"""
with {_MART_RUNS},
judged as (
    select *, ifnull(list_contains(failed, 'generate_excel_report'), false) as report_failed,
        [task for task in ['prepare_run_context', 'refresh_marts', 'run_quality_checks',
            'emit_report_quality_marker'] if list_contains(failed, task)] as critical_failed_tasks
    from mart_runs
)
select run_id, critical_failed_tasks, report_failed,
    case when len(critical_failed_tasks) > 0 then 'failed'
        when report_failed or quality_label = 'warning' then 'partial'
        else 'success' end as run_status,
    nullif(array_to_string(
        ['upstream_failed_tasks=' || nullif(array_to_string(critical_failed_tasks, ','), ''),
            if(report_failed, 'warning_code=EXCEL_BUILD_FAILED', null)]
        || critical_issues || warnings
        || ['quality_marker=' || nullif(marker_path, ''),
            'excel_report=' || nullif(report_path, '')],
        '; '), '') as error_summary
from judged"""

RUN_RECORD_UPSERT = f"with {RUNS} from runs"

LAST_RUNS = f"""
with {RUNS}
select run_id, dag_id, run_status,
    map {{'success': 'ok', 'partial': 'warning', 'failed': 'failed'}}[run_status] as quality_label,
    started_at, finished_at, duration_sec, window_from, window_to, items_extracted as snapshot_rows,
    raw_rows_inserted as market_rows, quarantine_rows as employer_rows, error_summary
from runs where dag_id in ('raw_master_regions', 'stg_marts')"""

DAG_RUNS_DAILY = f"""
with {RUNS}
select {business_day_sql("started_at")} as dt, dag_id, run_status, count(*) as runs from runs group by all"""

WATERMARK_HISTORY = f"""
with {_WINDOWS}, {_TRIES},
regional as (
    select windows.*, conf.region_code, watermark_value as stored,
        ifnull(stored, timestamptz '2025-01-01 00:00:00Z') as opening
    from windows left join region_watermarks marks on entity_name = 'vacancies'
        and marks.source_system = windows.source_system and marks.region_code = conf.region_code
    where conf.region_code <> ''
),
offers as (
    select *, greatest(opening, max(window_to) over (
        partition by source_system, region_code order by started_at, run_id
        rows between unbounded preceding and 1 preceding)) as standing
    from regional where window_source = 'conf'
        and run_id in (
            select run_id from tries where task_id = 'write_raw' and task_state = 'success')
),
changes as (
    select source_system, region_code, standing as old_watermark_value,
        window_to as new_watermark_value, run_id as changed_by_run_id,
        'watermarks_trigger_update' as change_source
    from offers where window_to > standing
    union
    select source_system, region_code, null, opening, null, 'watermarks_trigger_insert'
    from regional where stored is null
)
select source_system, region_code,
    row_number() over (partition by source_system, region_code order by new_watermark_value)::int
        as change_no,
    * exclude (source_system, region_code)
from changes"""

WATERMARK_ADVANCE = f"""
select distinct on (source_system, entity_name, region_code)
    source_system, entity_name, region_code, watermark_value, updated_by_run_id
from (
    from region_watermarks
    union all by name
    select *, 'vacancies' as entity_name, new_watermark_value as watermark_value,
        changed_by_run_id as updated_by_run_id
    from ({WATERMARK_HISTORY})
) order by watermark_value desc"""

INGEST_WINDOW_GAPS = f"""
with {RUNS},
covered as (
    select source_system, regexp_extract(run_id, '__region_([0-9]+)$', 1) as region_code,
        window_from, window_to
    from runs where dag_id = 'raw_ingest_vacancies' and run_status in ('success', 'partial')
        and region_code <> '' and window_to > window_from
)
select source_system, region_code, max(earlier.window_to) as gap_from, later.window_from as gap_to,
    {seconds_between_sql("gap_from", "gap_to")} as gap_sec
from covered later join covered earlier using (source_system, region_code)
where earlier.window_from < later.window_from
group by source_system, region_code, later.window_from having gap_from < gap_to"""

RUN_JOURNAL_RECONCILIATION = f"""
with {RUNS}
select run_id, run_status, raw_rows_inserted::bigint as recorded_rows,
    ifnull(stored, 0) as journal_rows, last_ingested_at,
    case sign(journal_rows - recorded_rows) when 0 then 'match' when 1 then 'journal_has_more'
        when -1 then 'journal_has_fewer' else 'no_record' end as verdict
from (from runs where dag_id = 'raw_ingest_vacancies')
full join (
    select run_id, count(*) as stored, max(ingested_at) as last_ingested_at
    from vacancy_journal group by all
) using (run_id)"""

INGEST_SHORTFALL_AUDIT = f"""
with {RECORDS}, {_FETCHES}, {_STOPS}, {_WINDOWS},
totals as (
    select run_id, max(total) filter (total between 0 and 999999999999999999) as announced_total
    from (
        select run_id, try_cast(json_extract_string(doc, '$.meta.total') as bigint) as total
        from landed where json_type(doc, '$.meta.total') in ('BIGINT', 'UBIGINT')
    ) group by run_id
)
select run_id, source_system, conf.region_code, window_from, window_to, stop_reason,
    announced_total, ifnull(found, 0) as landed_records,
    if(announced_total < landed_records, 0, announced_total - landed_records) as missing_records,
    case when announced_total is null then 'unknown' when missing_records = 0 then 'complete'
        when run_id in (select changed_by_run_id from ({WATERMARK_HISTORY}))
            then 'watermark_passed'
        else 'short' end as verdict
from windows left join stops using (run_id) left join totals using (run_id)
left join (select run_id, count(*) as found from records group by all) using (run_id)"""
