"""DuckDB SQL equivalents of the health and audit datasets."""

from hirescope.plans.inputs_sql import (
    EMPLOYERS,
    MARKET,
    NOW,
    RUNS,
    SNAPSHOT,
    STATE,
    TODAY,
    VERSIONS,
    business_day_sql,
    percent_sql,
    try_parse_json_sql,
    seconds_between_sql,
)
from hirescope.plans.marts_sql import QUALITY_MEASURES
from hirescope.plans.runs_sql import QUALITY_GATE

_IS_FUTURE = f"source_modified_at > {NOW} + interval 24 hour"
_BAD_STATUS = "status_norm not in ('ACTIVE', 'INACTIVE', 'UNKNOWN')"


def _pct_change_sql(column: str) -> str:
    return percent_sql(f"{column} - {column}_prev", f"{column}_prev", 18)


def _key_audit_sql(dataset: str, rows: str, key: str) -> str:
    return f"""
select '{dataset}' as dataset, ifnull(sum(copies), 0)::bigint as total_rows,
    count(*) as distinct_keys, count(*) filter (copies > 1) as repeated_keys,
    ifnull(max(copies), 0) as max_rows_per_key
from (select count(*) as copies from {rows} group by {key})"""


def _violations_sql(table: str, key: str, rule_name: str, condition: str) -> str:
    return f"""
select '{table}' as table_name, {key}::varchar as row_key, '{rule_name}' as rule_name
from {table} where {condition}"""


_VOLUMES = f"""
layers as (
    select {business_day_sql("ingested_at")} as dt, 'raw' as layer from vacancy_journal
    union all select dt, 'stg' from snapshot
    union all select dt, 'mart' from market
),
layer_days as (
    select dt, count(*) filter (layer = 'raw') as raw_rows,
        count(*) filter (layer = 'stg') as stg_rows, count(*) filter (layer = 'mart') as mart_rows
    from (select min(dt) + unnest(range(max(dt) - min(dt) + 1))::int as dt from layers)
    left join layers using (dt) group by dt
),
volumes as (
    select *, {_pct_change_sql("raw_rows")} as raw_rows_diff_pct,
        {_pct_change_sql("stg_rows")} as stg_rows_diff_pct,
        {_pct_change_sql("mart_rows")} as mart_rows_diff_pct
    from layer_days left join (
        select dt + 1 as dt, raw_rows as raw_rows_prev, stg_rows as stg_rows_prev,
            mart_rows as mart_rows_prev
        from layer_days
    ) using (dt)
)"""

_DAILY_QUALITY = f"""
daily_quality as (
    select dt, count(*) as total_rows,
        count(*) filter (region_norm = 'UNKNOWN') as unknown_region_rows,
        count(*) filter (profession_norm = 'UNKNOWN') as unknown_profession_rows,
        count(*) filter (is_active) as active_rows,
        active_rows - count(salary_mid) filter (is_active) as active_without_salary_rows,
        {percent_sql("unknown_region_rows", "total_rows")} as unknown_region_pct,
        {percent_sql("unknown_profession_rows", "total_rows")} as unknown_profession_pct,
        {percent_sql("active_without_salary_rows", "active_rows")} as active_without_salary_pct,
        false as critical_emptiness
    from snapshot group by dt
)"""

_CURRENT_QUALITY = f"""
current_quality as (
    select dt, ifnull(total_rows, 0) as total_rows,
        ifnull(unknown_region_pct, 0)::decimal(8,2) as unknown_region_pct,
        ifnull(unknown_profession_pct, 0)::decimal(8,2) as unknown_profession_pct,
        ifnull(active_without_salary_pct, 0)::decimal(8,2) as active_without_salary_pct,
        ifnull(critical_emptiness, true) as critical_emptiness, violations.* exclude (dt)
    from (
        select {TODAY} as dt, count(*) filter ({_IS_FUTURE}) as source_modified_at_future_rows,
            count(*) - count(source_modified_at) as source_modified_at_null_rows,
            count(*) filter (salary_from > salary_to) as salary_range_invalid_rows
        from state
    ) violations left join daily_quality using (dt)
)"""

_FRESHNESS = f"""
freshness as (
    select ifnull(run.run_id, 'n/a') as latest_run_id,
        ifnull(run.run_status, 'failed') as latest_run_status,
        map {{'success': 'ok', 'partial': 'warning', 'failed': 'failed'}}[latest_run_status]
            as quality_label,
        run.finished_at as last_run_time, max_raw_ingested_at, max_stg_source_modified_at,
        floor({seconds_between_sql("max_raw_ingested_at", NOW)} / 60)::bigint as freshness_delay_min,
        if(freshness_delay_min <= 360, 'ok', if(freshness_delay_min <= 720, 'warning', 'error'))
            as freshness_severity
    from (
        select max(ingested_at) as max_raw_ingested_at,
            max(ifnull(source_modified_at, ingested_at)) as max_stg_source_modified_at,
            (select arg_max(runs, (started_at, run_id)) from runs where dag_id = 'stg_marts') as run
        from vacancy_journal
    )
)"""

_STATE_VIOLATIONS = f"""
    count(*) as total_rows, count(*) - count(vacancy_id) as null_vacancy_id_rows,
    count(*) - count(nullif(trim(employer_key, ' '), '')) as null_or_empty_employer_key_rows,
    count(*) filter (salary_from < 0) as salary_from_negative_rows,
    count(*) filter (salary_to < 0) as salary_to_negative_rows,
    count(*) filter (salary_from > salary_to) as salary_range_invalid_rows,
    count(*) - count(source_modified_at) as source_modified_at_null_rows,
    count(*) filter ({_IS_FUTURE}) as source_modified_at_future_rows,
    count(*) filter ({_BAD_STATUS}) as status_norm_invalid_rows"""

LAYER_VOLUMES_DAILY = f"with {VERSIONS}, {SNAPSHOT}, {MARKET}, {_VOLUMES} from volumes"

DQ_DAILY = f"with {VERSIONS}, {SNAPSHOT}, {_DAILY_QUALITY} from daily_quality"

MART_QUALITY_DAILY = f"""
with {VERSIONS}, {SNAPSHOT}, {MARKET}, {EMPLOYERS}
select * exclude (was_checked), {QUALITY_GATE}
from (select dt, count(*) as snapshot_rows, true as was_checked from snapshot group by dt)
join (select dt, count(*) as market_rows, {QUALITY_MEASURES} from market group by dt) using (dt)
join (select dt, count(*) as employer_rows from employers group by dt) using (dt)"""

STATE_DQ_SUMMARY = f"""
with {VERSIONS}, {STATE}
select 'loaded' as state_name, {_STATE_VIOLATIONS} from state
union all select 'legacy', {_STATE_VIOLATIONS} from legacy_vacancies"""

DQ_CURRENT = f"""
with {VERSIONS}, {SNAPSHOT}, {STATE}, {_DAILY_QUALITY}, {_CURRENT_QUALITY} from current_quality"""

FRESHNESS_CURRENT = f"with {RUNS}, {_FRESHNESS} from freshness"

STATUS_CARDS = f"""
with {VERSIONS}, {SNAPSHOT}, {STATE}, {MARKET}, {RUNS}, {_VOLUMES}, {_DAILY_QUALITY},
{_CURRENT_QUALITY}, {_FRESHNESS},
card as (
    select dt, latest_run_id, latest_run_status, quality_label, freshness_delay_min,
        freshness_severity, ifnull(raw_rows, 0) as raw_rows_today,
        ifnull(stg_rows, 0) as stg_rows_today, ifnull(mart_rows, 0) as mart_rows_today,
        ifnull(raw_rows_diff_pct, 0) as raw_rows_diff_pct,
        ifnull(stg_rows_diff_pct, 0) as stg_rows_diff_pct,
        ifnull(mart_rows_diff_pct, 0) as mart_rows_diff_pct,
        greatest(unknown_region_pct, unknown_profession_pct) as dq_unknown_pct,
        active_without_salary_pct as dq_without_salary_pct, source_modified_at_future_rows,
        critical_emptiness,
        least(raw_rows_diff_pct, stg_rows_diff_pct, mart_rows_diff_pct, 0) as worst
    from current_quality positional join freshness left join volumes using (dt)
)
select * exclude (critical_emptiness, worst),
    (freshness_severity = 'error')::int + (worst <= -70 or dq_unknown_pct > 40
        or critical_emptiness or source_modified_at_future_rows > 0)::int as dq_error_count,
    (freshness_severity = 'warning')::int + ((worst > -70 and worst <= -40)
        or (dq_unknown_pct > 20 and dq_unknown_pct <= 40))::int as dq_warning_count
from card"""

CONSTRAINT_VIOLATIONS = " union all ".join(
    [
        _violations_sql(
            "legacy_vacancies", "vacancy_id", "status_norm_domain", _BAD_STATUS
        ),
        _violations_sql(
            "legacy_vacancies",
            "vacancy_id",
            "salary_non_negative",
            "least(salary_from, salary_to) < 0",
        ),
        _violations_sql(
            "legacy_vacancies",
            "vacancy_id",
            "salary_from_lte_to",
            "salary_from > salary_to",
        ),
        _violations_sql(
            "legacy_vacancies", "vacancy_id", "modified_not_future", _IS_FUTURE
        ),
        _violations_sql(
            "run_writes",
            "write_id",
            "run_status_domain",
            "run_status not in ('success', 'partial', 'failed')",
        ),
        _violations_sql(
            "run_writes",
            "write_id",
            "run_type_domain",
            "run_type not in ('scheduled', 'manual', 'backfill')",
        ),
        _violations_sql(
            "status_map_edits", "edit_id", "status_norm_domain", _BAD_STATUS
        ),
    ]
)

DUPLICATE_KEY_AUDIT = (
    f"with {VERSIONS}, {SNAPSHOT}, {MARKET}, {EMPLOYERS}"
    + " union all ".join(
        [
            _key_audit_sql(
                "vacancy_journal",
                "vacancy_journal",
                "source_system, vacancy_id, source_modified_at_raw",
            ),
            _key_audit_sql(
                "region_watermarks",
                "region_watermarks",
                "source_system, entity_name, region_code",
            ),
            _key_audit_sql("api_pages", "api_pages", "page_id"),
            _key_audit_sql("fetch_log", "fetch_log", "run_id, seq"),
            _key_audit_sql("run_writes", "run_writes", "run_id"),
            _key_audit_sql("vacancy_daily_snapshot", "snapshot", "dt, vacancy_id"),
            _key_audit_sql(
                "market_daily_kpis", "market", "dt, region_norm, profession_norm"
            ),
            _key_audit_sql(
                "employer_activity", "employers", "dt, employer_key, region_norm"
            ),
        ]
    )
)

_DIFFERING_FIELDS = ", ".join(
    f"if(state.{column} is distinct from shown.{column}, '{column}', null)"
    for column in (
        "source_modified_at",
        "employer_key",
        "region_norm",
        "profession_norm",
        "is_active",
        "salary_mid",
        "currency",
    )
)

STATE_SNAPSHOT_MISMATCHES = f"""
with {VERSIONS}, {SNAPSHOT}, {STATE}
select vacancy_id, if(dt is null, 'missing_in_snapshot', 'different') as mismatch_kind,
    [name for name in [{_DIFFERING_FIELDS}] if name is not null and dt is not null]
        as differing_fields,
    state.source_modified_at as state_modified_at, shown.source_modified_at as snapshot_modified_at,
    state.profession_norm as state_profession, shown.profession_norm as snapshot_profession
from state left join (from snapshot where dt = {TODAY}) shown using (vacancy_id)
where dt is null or len(differing_fields) > 0"""

INGEST_LAG_DAILY = f"""
with arrivals as (
    select *, ifnull(source_modified_at, ingested_at) as event_at,
        (epoch_us(ingested_at) - epoch_us(source_modified_at)) / 1e6 as delay
    from vacancy_journal
)
select {business_day_sql("ingested_at")} as dt, source_system, count(*) as version_count,
    count(*) - count(delay) as unparsed_count, count(*) filter (delay < 0) as future_count,
    count(*) filter (delay > 86400) as late_count,
    count(*) filter (exists (
        from arrivals other where other.vacancy_id = own.vacancy_id
            and other.ingested_at < own.ingested_at and other.event_at > own.event_at
    )) as out_of_order_count,
    quantile_cont(delay, 0.5) filter (delay >= 0) as median_lag_sec,
    quantile_cont(delay, 0.95) filter (delay >= 0) as p95_lag_sec
from arrivals own group by 1, 2"""

PAYLOAD_FIELD_PROFILE = f"""
with recursive weekly as (
    select raw_id, date_trunc('week', {business_day_sql("ingested_at")})::date as week_start,
        {try_parse_json_sql("payload")} as doc
    from vacancy_journal
),
members as (
    select raw_id, null::varchar as field_path, doc from weekly
    union all
    select raw_id, concat_ws('.', field_path, member.key), ifnull(member.value, 'null'::json)
    from (
        select raw_id, field_path,
            unnest(map_entries(json_transform(doc, '"MAP(VARCHAR, JSON)"'))) as member
        from members where json_type(doc) = 'OBJECT'
    )
)
select week_start, field_path, case json_type(members.doc)
        when 'VARCHAR' then 'string' when 'BIGINT' then 'number' when 'UBIGINT' then 'number'
        when 'DOUBLE' then 'number' else lower(json_type(members.doc)) end as json_type,
    count(distinct raw_id) as row_count, {percent_sql("row_count", "any_value(week_rows)")} as row_pct
from members
join (select *, count(*) over (partition by week_start) as week_rows from weekly) using (raw_id)
where field_path is not null group by 1, 2, 3"""
