"""DuckDB SQL equivalents of the page and ingest datasets."""

from hirescope.plans import clock
from hirescope.plans.inputs_sql import (
    business_day_sql,
    json_field_sql,
    try_parse_json_sql,
    region,
)

_VISIBLE = r"'[^\t-\r\x{85}\p{Z}]'"
_EXACT_TIME = (
    r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)'"
)
_VERSION_KEY = "source_system, vacancy_id, source_modified_at_raw"

RECORDS = f"""
landed as materialized (
    select * exclude (body), {try_parse_json_sql("body")} as doc from (select distinct * from api_pages)
),
elements as (
    select * exclude (items), unnest(items) as element,
        (generate_subscripts(items, 1) - 1)::int as position
    from (
        select * exclude (doc), json_extract(doc, '$.results.vacancies[*]') as items,
            if(json_type(doc, '$.meta.total') in ('BIGINT', 'UBIGINT'),
                try_cast({json_field_sql("doc", "meta.total")} as bigint), null) as meta_total
        from landed where json_type(doc, '$.results.vacancies') = 'ARRAY'
    )
),
extracted as materialized (
    select * exclude (element),
        if(json_type(element, '$.vacancy') = 'OBJECT', json_extract(element, '$.vacancy'), element)
            as payload,
        {json_field_sql("payload", "id")} as record_id,
        {json_field_sql("payload", "date_modify")} as date_modify,
        {json_field_sql("payload", "region.region_code")} as record_region
    from elements where json_type(element) = 'OBJECT'
),
records as materialized (
    select *,
        if(regexp_matches(record_id, {_VISIBLE}), record_id, null) as vacancy_id,
        if(regexp_matches(date_modify, {_VISIBLE}), date_modify, null) as source_modified_at_raw,
        if(regexp_matches(record_region, {_VISIBLE}), record_region, null) as region_code_raw,
        if(regexp_full_match(date_modify, {_EXACT_TIME}),
            try_cast(date_modify as timestamptz), null) as source_modified_at,
        concat_ws(', ', if(vacancy_id is null, 'id', null),
            if(source_modified_at_raw is null, 'date_modify', null),
            if(region_code_raw is null, 'region.region_code', null)) as missing,
        missing = '' as is_valid,
        if(is_valid, null, 'MISSING_REQUIRED_FIELD') as error_type,
        if(is_valid, null, 'missing required fields: ' || missing) as error_reason
    from extracted
)"""


def outcomes_cte(records: str, order: str = "page_id, position") -> str:
    """Build the `outcomes` CTE: each record's outcome when only `records` are ingested."""
    return f"""
outcomes as materialized (
    select *, case
        when not is_valid then 'quarantined'
        when is_stored or row_number() over (
            partition by is_valid, {_VERSION_KEY} order by {order}) > 1 then 'skipped'
        else 'inserted' end as outcome
    from {records}
    left join (select distinct {_VERSION_KEY}, true as is_stored from vacancy_journal)
        using ({_VERSION_KEY})
)"""


OUTCOMES = outcomes_cte("records")

# Write metrics aggregated from the `outcomes` CTE.
WRITTEN = """
    count(*) filter (outcome = 'inserted') as raw_rows_inserted,
    count(*) filter (outcome = 'skipped') as raw_rows_skipped_conflict,
    count(*) filter (outcome = 'quarantined') as quarantine_rows,
    max(source_modified_at) filter (is_valid) as max_source_modified_at,
    max(outcomes.fetched_at) filter (outcome <> 'skipped') as max_ingested_at"""

PAGE_RECORDS_VALIDATE = f"""
with {RECORDS}
select page_id, position, vacancy_id, source_modified_at_raw, source_modified_at, region_code_raw,
    is_valid, error_type, error_reason
from records"""

APPEND_QUARANTINE = f"""
with {RECORDS}
select page_id, position, run_id, fetched_at as ingested_at, source_system, endpoint,
    request_params, request_url, http_status, error_type, error_reason, vacancy_id as vacancy_id_raw
from records where not is_valid"""

IDEMPOTENT_REPLAY = f"""
with {RECORDS}
select run_id, count(*) as items_extracted, 0::bigint as raw_rows_inserted,
    count(*) filter (is_valid) as raw_rows_skipped_conflict
from records group by run_id"""

JOURNAL_APPEND_VERSIONS = f"""
with {RECORDS}, {OUTCOMES}
select {_VERSION_KEY}, source_modified_at, region_code_raw, run_id, fetched_at as ingested_at,
    page_id, position
from outcomes where outcome = 'inserted'"""

PAGE_WRITE_SUMMARY = f"""
with {RECORDS}, {OUTCOMES}
select page_id, landed.run_id, count(outcome) as items_total,
    count(*) filter (is_valid) as raw_candidates, {WRITTEN}
from landed left join outcomes using (page_id) group by all"""

INGEST_VACANCY_PAGES = f"""
with {RECORDS}, {OUTCOMES}
select landed.run_id, count(distinct page_id) as page_count,
    count(distinct page_id) filter (is_broken) as parse_error_count,
    count(outcome) as items_extracted, {WRITTEN}
from (select *, json_type(doc) is distinct from 'OBJECT' as is_broken from landed) landed
left join outcomes using (page_id) group by all"""

REGIONAL_INCREMENTAL_INGEST = f"""
with {RECORDS},
placed as (select *, {region("region_code_raw")} as region_code from records where is_valid),
windows as (
    select source_system, region_code, watermark_value is null as watermark_created,
        coalesce(watermark_value, timestamptz '2025-01-01 00:00:00Z') as window_from,
        greatest(window_from, timestamptz '{clock.PENDING_NOW}' - interval 300 second) as window_to
    from (select distinct source_system, region_code from placed)
    full join (from region_watermarks where entity_name = 'vacancies')
        using (source_system, region_code)
),
selected as (
    select placed.* from placed join windows using (source_system, region_code)
    where source_modified_at between window_from and window_to
),
{outcomes_cte("selected")}
select windows.*, count(outcome) as items_extracted,
    count(*) filter (outcome = 'inserted') as raw_rows_inserted,
    count(*) filter (outcome = 'skipped') as raw_rows_skipped_conflict
from windows left join outcomes using (source_system, region_code) group by all"""

BACKFILL_WINDOW = f"""
with {RECORDS},
selected as (
    from records where source_modified_at
        between timestamptz '{clock.BACKFILL_FROM}' and timestamptz '{clock.BACKFILL_TO}'
),
{outcomes_cte("selected")}
select page_id, position, vacancy_id, source_modified_at, outcome from outcomes"""

QUARANTINE_TRIAGE = f"""
with {RECORDS}, {OUTCOMES},
journal as materialized (
    select {_VERSION_KEY}, ifnull(source_modified_at, ingested_at) as event_at from vacancy_journal
    union all
    select {_VERSION_KEY}, ifnull(source_modified_at, fetched_at)
    from outcomes where outcome = 'inserted'
)
select page_id, position, run_id, vacancy_id, error_reason,
    ifnull(source_modified_at, fetched_at) as record_at, latest_event_at,
    case when vacancy_id is null then 'unidentified' when is_held then 'stored'
        when latest_event_at is null then 'missing'
        when latest_event_at >= record_at then 'superseded' else 'stale' end as verdict
from records
left join (select distinct {_VERSION_KEY}, true as is_held from journal) using ({_VERSION_KEY})
left join (select vacancy_id, max(event_at) as latest_event_at from journal group by all)
    using (vacancy_id)
where not is_valid"""

JOURNAL_LOOKUP = f"""
with {RECORDS}
select lookup_kind, raw_id, run_id, ingested_at, {_VERSION_KEY}, source_modified_at,
    region_code_raw, payload
from (
    select 'run' as lookup_kind, * from vacancy_journal
    where run_id = (select arg_max(run_id, raw_id) from vacancy_journal)
    union all select 'ingested', * from vacancy_journal
    where {business_day_sql("ingested_at")} in ('2026-02-19', '2026-02-20')
    union all select 'modified', * from vacancy_journal
    where source_modified_at >= '2026-02-15 00:00:00Z'
        and source_modified_at < '2026-02-15 12:00:00Z'
    union all select 'region', * from vacancy_journal where region_code_raw = '6600000000000'
    union all select 'version_key', * from vacancy_journal
    semi join (from records where is_valid) using ({_VERSION_KEY})
)"""
