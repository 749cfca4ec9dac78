"""DuckDB SQL for the mart datasets."""

from hirescope.plans import clock
from hirescope.plans.ingest_sql import RECORDS, outcomes_cte
from hirescope.plans.inputs_sql import (
    ACTIVE_SALARY,
    EMPLOYERS,
    MARKET,
    SNAPSHOT,
    STATE,
    TODAY,
    VACANCY_COUNTS,
    VERSIONS,
    business_day_sql,
    json_field_sql,
    money_percentile_sql,
    percent_sql,
    snapshot_cte,
    versions_cte,
)
from hirescope.plans.runs_sql import QUALITY_GATE
from hirescope.plans.state_sql import STATUS_MAP_UPSERT

_LAST_REFRESH_DAY = f"date '{clock.LAST_REFRESH_DAY}'"
_REFRESH_FROM = f"date '{clock.REFRESH_FROM}'"
_PENDING_DAY = f"date '{clock.PENDING_DAY}'"

_OLD_SNAPSHOT = f"""
old_versions as (from versions where ingested_at < timestamptz '{clock.LAST_REFRESH_AT}'),
{snapshot_cte("old_versions", _LAST_REFRESH_DAY, "old_snapshot")}"""


def _snapshot_after_ingest_sql(order: str) -> str:
    """Build the CTEs for `snapshot` after the landed records are ingested in the given order."""
    return f"""
{RECORDS}, {outcomes_cte("records", order)},
enlarged as (
    from vacancy_journal
    union all by name
    select (select ifnull(max(raw_id), 0) from vacancy_journal)
            + row_number() over (order by {order}) as raw_id,
        run_id, fetched_at as ingested_at, source_system, payload::varchar as payload, vacancy_id,
        source_modified_at, region_code_raw
    from outcomes where outcome = 'inserted'
),
{versions_cte("enlarged")}, {snapshot_cte("versions", _PENDING_DAY)}"""


def _latest_company_field_sql(field: str, json_types: str) -> str:
    """Return SQL for the latest non-empty value of a company field, as a trimmed string.

    Only values whose type is in `json_types` are considered.
    """
    value = f"trim({json_field_sql('doc', f'company.{field}')}, ' ')"
    return f"""last({value} order by event_at, ingested_at, raw_id)
        filter (json_type(doc, '$.company.{field}') in ({json_types}) and {value} <> '')"""


_TEXT_KINDS = "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'"
_FETCHED_TODAY = f"{business_day_sql('fetched_at')} >= {_PENDING_DAY}"

# Aggregates over market rows.
QUALITY_MEASURES = f"""
    count(*) filter ('UNKNOWN' in (region_norm, profession_norm)) as unknown_bucket_rows,
    ifnull({percent_sql("(100 * sum(salary_coverage_pct))::bigint", "10000 * count(*)")}, 0)
        ::decimal(5,2) as avg_salary_coverage_pct"""

VACANCY_DAILY_SNAPSHOT = f"""
with {VERSIONS}, {SNAPSHOT} select * exclude (was_active, region_before) from snapshot"""

MARKET_DAILY_KPIS = f"with {VERSIONS}, {SNAPSHOT}, {MARKET} from market"

EMPLOYER_ACTIVITY = f"with {VERSIONS}, {SNAPSHOT}, {EMPLOYERS} from employers"

VACANCIES_DAILY = f"""
with {VERSIONS}, {SNAPSHOT}
select dt, region_norm, count(*) as vacancies_count from snapshot group by all"""

REFRESH_ALL_MARTS = f"""
with {VERSIONS}, {SNAPSHOT}, {_OLD_SNAPSHOT},
stored as (
    from old_snapshot where dt < {_REFRESH_FROM}
    union all
    select * replace (dt > {_REFRESH_FROM} and was_active as was_active)
    from snapshot where dt >= {_REFRESH_FROM}
)
select * exclude (vacancies_total) from (
    select dt, dt >= {_REFRESH_FROM} as refreshed, count(*) as snapshot_rows,
        count(distinct (region_norm, profession_norm)) as market_rows,
        count(distinct (employer_key, region_norm)) as employer_rows, {VACANCY_COUNTS}
    from stored group by dt
)"""

MARTS_SCHEDULED_RUN = f"""
with {VERSIONS}, {SNAPSHOT}, {MARKET}, {EMPLOYERS},
measured as (
    select {TODAY} as date_from, {TODAY} as date_to,
        (select count(*) from snapshot where dt = {TODAY}) as snapshot_rows,
        count(*) as market_rows,
        (select count(*) from employers where dt = {TODAY}) as employer_rows,
        {QUALITY_MEASURES},
        true as was_checked
    from market where dt = {TODAY}
)
select * exclude (was_checked), {QUALITY_GATE},
    map {{'ok': 'success', 'warning': 'partial', 'failed': 'failed'}}[quality_label] as run_status
from measured"""

PAGES_TO_MARTS_CYCLE = f"""
with {_snapshot_after_ingest_sql("page_id, position")}
select dt, region_norm, {VACANCY_COUNTS}, count(distinct employer_key) as employer_count,
    {money_percentile_sql(ACTIVE_SALARY, "0.50")} as salary_median
from snapshot group by dt, region_norm"""

LATE_VERSION_RESTATEMENT = f"""
with {VERSIONS}, {snapshot_cte("versions", _LAST_REFRESH_DAY)}, {_OLD_SNAPSHOT},
restated as (
    select * exclude (was_active, region_before) from snapshot
    except select * exclude (was_active, region_before) from old_snapshot
)
select dt, vacancy_id, if(was.first_seen_dt is null, 'added', 'changed') as change_kind,
    was.source_modified_at as old_source_modified_at,
    restated.source_modified_at as new_source_modified_at,
    was.is_active as old_is_active, restated.is_active as new_is_active,
    was.salary_mid as old_salary_mid, restated.salary_mid as new_salary_mid,
    was.first_seen_dt as old_first_seen_dt, restated.first_seen_dt as new_first_seen_dt
from restated left join old_snapshot was using (dt, vacancy_id)"""

CYCLE_CHANGED_DAYS = f"""
with {_snapshot_after_ingest_sql(f"{_FETCHED_TODAY}, page_id, position")}, {MARKET}
select dt, region_norm, profession_norm, dt >= (
        select least(min({business_day_sql("ifnull(source_modified_at, fetched_at)")}), {_PENDING_DAY})
        from outcomes where outcome = 'inserted' and {_FETCHED_TODAY}
    ) as refreshed,
    * exclude (dt, region_norm, profession_norm, timezone_name)
from market"""

STATUS_MAP_RESTATEMENT = f"""
with published as materialized ({MARKET_DAILY_KPIS}),
edited as materialized ({STATUS_MAP_UPSERT}),
restated as (
    with status_map as (select status_raw_norm, status_norm, is_active from edited),
    {VERSIONS}, {SNAPSHOT}, {MARKET}
    from market except from published
)
select dt, region_norm, profession_norm, published.active_vacancies as old_active_vacancies,
    published.closed_vacancies as old_closed_vacancies,
    published.salary_median as old_salary_median,
    restated.* exclude (
        dt, region_norm, profession_norm, vacancies_total, new_vacancies, timezone_name)
from restated join published using (dt, region_norm, profession_norm)"""

EMPLOYER_DIRECTORY = f"""
with {VERSIONS}, {STATE}
select employer_key, {_latest_company_field_sql("name", _TEXT_KINDS)} as employer_name,
    {_latest_company_field_sql("ogrn", _TEXT_KINDS)} as ogrn, {_latest_company_field_sql("kpp", _TEXT_KINDS)} as kpp,
    {_latest_company_field_sql("url", _TEXT_KINDS)} as url,
    ({_latest_company_field_sql("hr-agency", "'BOOLEAN'")})::boolean as is_agency,
    min(event_at) as first_seen_at, max(event_at) as last_seen_at,
    count(distinct vacancy_id) as vacancy_count, count(distinct region_norm) as region_count,
    count(*) filter (raw_id in (select raw_id from state where is_active)) as active_vacancies
from versions where not starts_with(employer_key, 'UNKNOWN_EMPLOYER:') group by employer_key"""
