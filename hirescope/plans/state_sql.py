"""DuckDB SQL queries for the version and state datasets."""

from hirescope.plans.inputs_sql import (
    SALARY_RANGE,
    STATE,
    VERSIONS,
    parse_amount_sql,
    normalize_currency_sql,
    json_field_sql,
    try_parse_json_sql,
    region,
)

_ORIGIN = "source_system, run_id, source_modified_at, last_raw_ingested_at, title"
_ATTRIBUTES = "region_norm, profession_norm, employer_key, status_norm, is_active"
_SALARY = "salary_from, salary_to, salary_mid, currency"
LOADED_COLUMNS = f"{_ORIGIN}, {_ATTRIBUTES}, {_SALARY}"


def _coalesce_fields_sql(*field_names: str) -> str:
    return (
        "coalesce("
        + ", ".join(json_field_sql("doc", name) for name in field_names)
        + ")"
    )


def _integer_amount_sql(text: str) -> str:
    has_fraction = f"contains(regexp_extract({text}, '-?[0-9]+([.][0-9]+)?'), '.')"
    return f"if({has_fraction}, null, {parse_amount_sql(text)})"


_MIGRATED = f"""
filled as (
    select * replace (
        ifnull(source_system, 'job_portal') as source_system,
        ifnull(run_id, 'legacy_bootstrap') as run_id,
        ifnull(source_modified_at, loaded_at) as source_modified_at,
        ifnull(last_raw_ingested_at, loaded_at) as last_raw_ingested_at,
        [text for text in [region_raw, region_label, 'UNKNOWN'] if text <> ''][1] as region_raw,
        if(status_raw <> '', status_raw, 'UNKNOWN') as status_raw,
        [text for text in [employer_key, employer, 'UNKNOWN_EMPLOYER:' || vacancy_id]
            if text <> ''][1] as employer_key)
    from legacy_vacancies
),
migrated as (
    select vacancy_id, {_ORIGIN}, region_raw, status_raw, employer_key,
        ifnull(status_map.status_norm,
            if(filled.status_norm in ('ACTIVE', 'INACTIVE'), filled.status_norm, 'UNKNOWN'))
            as status_norm,
        is_active, {region("region_raw")} as region_norm,
        if(trim(profession_raw, ' ') <> '', trim(profession_raw, ' '), 'UNKNOWN') as profession_norm
    from filled left join status_map on lower(trim(status_raw, ' ')) = status_raw_norm
)"""

VERSION_ATTRIBUTES = f"""
with {VERSIONS}
select raw_id, vacancy_id, event_at, event_dt, region_norm, title, profession_norm, employer_key,
    status_key, status_norm, is_active
from versions"""

VERSION_SALARIES = f"with {VERSIONS} select raw_id, vacancy_id, {_SALARY} from versions"

PACK_SALARY_JSON = f"""
with {VERSIONS}, {STATE}
select vacancy_id, '{{' || concat_ws(',',
    '"salary_min":' || to_json({json_field_sql("doc", "salary_min")}),
    '"salary_max":' || to_json({json_field_sql("doc", "salary_max")}),
    '"salary_text":' || to_json({json_field_sql("doc", "salary")}),
    '"currency":' || to_json({_coalesce_fields_sql("currency", "currencyCode")})
) || '}}' as salary_raw, salary_mid
from state"""

LOAD_VACANCY_STATE = (
    f"with {VERSIONS}, {STATE} select vacancy_id, {LOADED_COLUMNS} from state"
)

MIGRATE_LEGACY_STATE = f"with {_MIGRATED} from migrated"

MERGE_VACANCY_STATE = f"""
with {VERSIONS}, {STATE}, {_MIGRATED},
sides as (
    select *, count(*) over (partition by vacancy_id) = 2 as on_both from (
        select vacancy_id, {_ORIGIN}, {_ATTRIBUTES}, true as is_incoming from state
        union all
        select vacancy_id, {_ORIGIN}, {_ATTRIBUTES}, false from migrated
    )
)
select distinct on (vacancy_id) vacancy_id,
    if(is_incoming, if(on_both, 'updated', 'inserted'), if(on_both, 'kept', 'untouched'))
        as merge_action,
    {_ORIGIN}, {_ATTRIBUTES}
from sides order by source_modified_at desc, last_raw_ingested_at desc, run_id desc, is_incoming"""

STATE_LOAD_COUNTS_BY_RUN = """
with offers as (
    select vacancy_id, run_id, any_value(turn) as turn,
        max((ifnull(source_modified_at, ingested_at), ingested_at, run_id)) as offer
    from (select *, (min(ingested_at) over (partition by run_id), run_id) as turn
        from vacancy_journal)
    group by all
),
judged as (
    select own.run_id, count(earlier.run_id) as rivals, bool_and(own.offer > earlier.offer) as wins
    from offers own
    left join offers earlier on own.vacancy_id = earlier.vacancy_id and earlier.turn < own.turn
    group by own.run_id, own.vacancy_id
)
select run_id, count(*) as processed_count, count(*) filter (rivals = 0) as inserted_count,
    count(*) filter (rivals > 0 and wins) as updated_count,
    count(*) filter (rivals > 0 and not wins) as stale_count
from judged group by run_id"""

LEGACY_SALARY_REPAIR = f"""
with bounds as (
    select vacancy_id,
        {_integer_amount_sql(_coalesce_fields_sql("salary_min", "from", "min"))} as low,
        {_integer_amount_sql(_coalesce_fields_sql("salary_max", "to", "max"))} as high,
        {normalize_currency_sql(_coalesce_fields_sql("currency", "currency_code", "currency_full"))} as currency
    from (select vacancy_id, {try_parse_json_sql("salary_raw")} as doc from legacy_vacancies)
)
from (
    select vacancy_id, {SALARY_RANGE}, currency from bounds
    except select vacancy_id, {_SALARY} from legacy_vacancies
) join (select vacancy_id, salary_mid as old_salary_mid from legacy_vacancies) using (vacancy_id)"""

STATUS_MAP_UPSERT = f"""
with {VERSIONS}, {STATE},
entries as (
    select distinct on (status_raw_norm) status_raw_norm, status_norm, is_active
    from (
        from status_map union all by name
        from status_map_edits where status_norm in ('ACTIVE', 'INACTIVE', 'UNKNOWN')
    ) order by edit_id desc nulls last
)
select entries.*, case when stored.status_raw_norm is null then 'inserted'
    when stored.status_norm = entries.status_norm
        and stored.is_active is not distinct from entries.is_active then 'unchanged'
    else 'updated' end as change_kind,
    (select count(*) from state where status_key = entries.status_raw_norm) as vacancy_count
from entries left join status_map stored on stored.status_raw_norm = entries.status_raw_norm"""

UNMAPPED_STATUS_AUDIT = f"""
with {VERSIONS}, {STATE}
select status_key, count(*) as version_count, count(distinct vacancy_id) as vacancy_count,
    count(*) filter (raw_id in (select raw_id from state)) as current_vacancy_count,
    min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from versions where status_key not in (select status_raw_norm from status_map)
    group by status_key"""
