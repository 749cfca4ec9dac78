"""DuckDB SQL for the deterministic columns of the model datasets, excluding predictions."""

from hirescope.plans import clock
from hirescope.plans.inputs_sql import SNAPSHOT, STATE, VERSIONS, json_field_sql

_LAST_KNOWN_DATE = f"date '{clock.LAST_REFRESH_DAY}'"


def _labelled_vacancies_sql(label_col: str, label_expr: str) -> str:
    return f"""
with {VERSIONS}, {STATE}
select vacancy_id,
    case when {label_col} is null then 'score'
        when first_day < '{clock.HOLD_OUT_FROM}' then 'train' else 'test' end as data_split,
    {label_col}
from (select vacancy_id, {label_expr} as {label_col} from state)
join (select vacancy_id, min(event_dt) as first_day from versions group by all) using (vacancy_id)
"""


STATED_SALARIES = _labelled_vacancies_sql(
    "actual_salary",
    "if(currency = 'RUB' and salary_mid between 5000 and 1e6, salary_mid, null)",
)

STATED_PROFESSIONS = _labelled_vacancies_sql(
    "actual_profession",
    f"nullif(lower(trim({json_field_sql('doc', 'category.specialisation')}, ' ')), '')",
)

EARLY_CLOSURES = f"""
with {VERSIONS}
select vacancy_id, event_dt as first_seen_dt,
    case when event_dt < '{clock.CLOSURE_HOLD_OUT_FROM}' then 'train'
        when event_dt < '{clock.CLOSURE_UNKNOWN_FROM}' then 'test' else 'score' end as data_split,
    if(data_split = 'score', null, exists (
        from versions later where later.vacancy_id = earliest.vacancy_id and not later.is_active
            and later.event_at <= earliest.event_at + interval 336 hour
    )) as closed_in_14_days
from (
    select distinct on (vacancy_id) * from versions order by event_at, ingested_at, raw_id
) earliest where is_active"""

NEW_VACANCY_BASELINES = f"""
with {VERSIONS}, {SNAPSHOT}
select region_norm, target as dt, count(*) filter (first_seen_dt = target) as actual_new,
    count(*) filter ({_LAST_KNOWN_DATE} - first_seen_dt between 0 and 27) / 28 as baseline_new
from (
    select region_norm, first_seen_dt, {_LAST_KNOWN_DATE} + unnest(range(1, 8))::int as target
    from snapshot where dt = first_seen_dt
) group by 1, 2 having min(first_seen_dt) <= {_LAST_KNOWN_DATE}"""

EMPLOYER_PROFILES = f"""
with {VERSIONS}, {STATE}
select employer_key, count(*) as vacancy_count, avg((is_active is true)::int) as active_share,
    count(salary_mid) / count(*) as salary_share
from state where not starts_with(employer_key, 'UNKNOWN_EMPLOYER:') group by all"""

PLAUSIBLE_OFFERS = f"""
with {VERSIONS}, {STATE}
select region_norm as region, profession_norm as profession, salary_mid::double as salary
from state where is_active and currency = 'RUB' and salary_mid between 5000 and 1e6"""
