"""DuckDB reference queries that compute exact results for the analytics datasets."""

from hirescope.plans.inputs_sql import (
    NOW,
    SNAPSHOT,
    STATE,
    TODAY,
    VERSIONS,
    money_percentile_sql,
    percent_sql,
    seconds_between_sql,
)

HISTORY = (
    "window history as (partition by vacancy_id order by event_at, ingested_at, raw_id)"
)

_SPELLS = f"""
stretches as (
    select *, count(*) filter (is_active is not true) over history as breaks,
        row_number() over history as place, lead(event_at) over history as next_at
    from versions where event_at <= {NOW} {HISTORY}
),
spells as (
    select vacancy_id, row_number() over (partition by vacancy_id order by breaks)::int as spell_no,
        first(region_norm order by place) as region_norm,
        first(profession_norm order by place) as profession_norm,
        min(event_at) as started_at, last(next_at order by place) as ended_at,
        count(*) as version_count,
        {seconds_between_sql("started_at", f"ifnull(ended_at, {NOW})")} as duration_sec
    from stretches where is_active group by vacancy_id, breaks
)"""

_REPOSTS = """
postings as (
    select vacancy_id, employer_key, region_norm, nullif(lower(trim(title, ' ')), '') as title,
        first_seen_at, if(not is_active, source_modified_at, null) as closed_at
    from state
    join (select vacancy_id, min(event_at) as first_seen_at from versions group by all)
        using (vacancy_id)
),
reposts as materialized (
    select distinct on (later.vacancy_id) later.vacancy_id, employer_key, later.first_seen_at,
        earlier.vacancy_id as previous_vacancy_id, earlier.closed_at as previous_closed_at
    from postings later join postings earlier using (employer_key, region_norm, title)
    where later.first_seen_at > earlier.closed_at
        and later.first_seen_at <= earlier.closed_at + interval 336 hour
    order by earlier.closed_at desc, earlier.vacancy_id
)"""

VACANCY_VERSION_INTERVALS = f"""
with {VERSIONS}
select raw_id, vacancy_id, (row_number() over history)::int as version_no, event_at as valid_from,
    lead(event_at) over history as valid_to, valid_to is null as is_current,
    region_norm, employer_key, is_active, salary_mid
from versions {HISTORY}"""

VACANCY_FIELD_CHANGES = f"""
with {VERSIONS},
cells as (
    select raw_id, vacancy_id, event_at, ingested_at,
        unnest(['employer_key', 'region_norm', 'profession_norm', 'status_norm', 'salary_mid',
            'currency']) as field_name,
        unnest([employer_key, region_norm, profession_norm, status_norm, salary_mid::varchar,
            currency]) as new_value
    from versions
)
select raw_id, field_name, vacancy_id, event_at as changed_at,
    lag(new_value) over history as old_value, new_value
from cells
window history as (partition by vacancy_id, field_name order by event_at, ingested_at, raw_id)
qualify row_number() over history > 1 and old_value is distinct from new_value"""

VACANCY_ACTIVE_SPELLS = f"with {VERSIONS}, {_SPELLS} from spells"

VACANCY_SURVIVAL_CURVE = f"""
with {VERSIONS}, {_SPELLS},
aged as (select *, (duration_sec // 86400)::int as age_days from spells where spell_no = 1),
steps as (
    select profession_norm, age_days, (
        select count(*) from aged other
        where other.profession_norm = own.profession_norm and other.age_days >= own.age_days
    ) as at_risk, count(*) as closed_count
    from aged own where ended_at is not null group by profession_norm, age_days
)
select *, product(1 - closed_count / at_risk) over (partition by profession_norm order by age_days)
    as survival
from steps"""

VACANCY_REPOSTS = f"with {VERSIONS}, {STATE}, {_REPOSTS} from reposts"

REPOST_CHAINS = f"""
with recursive {VERSIONS}, {STATE}, {_REPOSTS},
family as (
    select vacancy_id, vacancy_id as root_vacancy_id, 0 as depth,
        first_seen_at as root_first_seen_at
    from postings where vacancy_id in (select previous_vacancy_id from reposts)
        and vacancy_id not in (select vacancy_id from reposts)
    union all
    select reposts.vacancy_id, root_vacancy_id, depth + 1, root_first_seen_at
    from family join reposts on previous_vacancy_id = family.vacancy_id
)
select vacancy_id, root_vacancy_id, depth,
    count(*) over (partition by root_vacancy_id) as family_size, root_first_seen_at
from family"""

MARKET_FLOW_BALANCE = f"""
with {VERSIONS}, {SNAPSHOT},
sides as (
    select *, region_norm as counted_in, true as at_end from snapshot where is_active
    union all select *, region_before, false from snapshot where was_active
)
select dt, counted_in as region_norm, count(*) filter (not at_end) as active_start,
    count(*) filter (at_end and dt = first_seen_dt) as opened,
    count(*) filter (at_end and dt > first_seen_dt and was_active is not true) as reactivated,
    count(*) filter (at_end and was_active and region_before <> counted_in) as moved_in,
    count(*) filter (not at_end and is_active is not true) as deactivated,
    count(*) filter (not at_end and is_active and sides.region_norm <> counted_in) as moved_out,
    count(*) filter (at_end) as active_end
from sides group by dt, counted_in"""

MARKET_ROLLUP = f"""
with {VERSIONS}, {SNAPSHOT}
select dt,
    ['region_profession', 'region', 'profession', 'total']
        [grouping(region_norm, profession_norm) + 1] as group_level,
    region_norm, profession_norm, count(*) as active_vacancies,
    count(distinct employer_key) as employer_count,
    {money_percentile_sql("salary_mid", "0.50")} as salary_median
from snapshot where is_active group by dt, cube (region_norm, profession_norm)"""

SKILL_DEMAND = f"""
with {VERSIONS}, {STATE},
active as (
    select *, count(*) over (partition by profession_norm) as colleagues,
        if(currency = 'RUB', salary_mid, null) as roubles
    from state where is_active
),
requests as (
    select distinct vacancy_id, profession_norm, colleagues, roubles,
        lower(trim(json_extract_string(element, '$'), ' ')) as skill
    from (select *, unnest(json_extract(doc, '$.skills[*]')) as element from active)
    where json_type(element) = 'VARCHAR' and skill <> ''
)
select profession_norm,
    row_number() over (partition by profession_norm order by count(*) desc, skill)::int as rank_no,
    skill, count(*) as vacancy_count, {percent_sql("count(*)", "colleagues")} as share_pct,
    {money_percentile_sql("roubles", "0.50")} as median_salary_rub
from requests group by profession_norm, skill, colleagues qualify rank_no <= 10"""

EMPLOYER_CONCENTRATION = f"""
with {VERSIONS}, {SNAPSHOT},
shares as (
    select region_norm, profession_norm, employer_key, count(*) as own,
        own / sum(own) over (partition by region_norm, profession_norm) as part
    from snapshot where dt = {TODAY} and is_active group by 1, 2, 3
)
select region_norm, profession_norm, sum(own)::bigint as active_vacancies,
    count(*) as employer_count, first(employer_key order by own desc, employer_key)
        as top_employer_key,
    max(part) as top_share, sum(part * part) as hhi
from shares group by all"""

EMPLOYER_PAY_POSITION = f"""
with {VERSIONS}, {STATE},
offers as (
    select *, median(salary_mid::decimal(18,4)) over (partition by region_norm, profession_norm)
        as market_median
    from state where is_active and currency = 'RUB' and salary_mid > 0
)
select employer_key, count(*) as vacancy_count,
    count(distinct (region_norm, profession_norm)) as market_count,
    count(*) filter (salary_mid > market_median) as above_market_count,
    median(salary_mid / market_median) as median_pay_ratio
from offers group by all"""

SALARY_OUTLIERS = f"""
with {VERSIONS}, {STATE},
peers as (
    select profession_norm, currency, count(salary_mid) as peer_count,
        {money_percentile_sql("salary_mid", "0.50")} as peer_median
    from state group by profession_norm, currency having peer_count >= 20
)
select vacancy_id, profession_norm, currency, salary_mid, peer_count, peer_median,
    case when salary_mid > 5 * peer_median then 'high'
        when salary_mid < 0.2 * peer_median then 'low' end as direction
from state join peers using (profession_norm, currency) where direction is not null"""

EMPLOYER_IDENTITY_GROUPS = f"""
with recursive {VERSIONS},
mentions as materialized (
    select raw_id, vacancy_id, prefix || trim(id, ' ') as identifier
    from (select *, unnest(['inn:', 'code:', 'id:']) as prefix, unnest(company_ids) as id
        from versions)
    where trim(id, ' ') <> ''
),
links as materialized (
    select distinct a.identifier as a, b.identifier as b
    from mentions a join mentions b using (raw_id)
),
reach as (from links union select reach.a, links.b from reach join links on reach.b = links.a),
members as (
    select a as identifier, min(b) as group_id, count(*) as group_size from reach group by a
)
from members join (
    select group_id, count(distinct vacancy_id) as group_vacancies
    from mentions join members using (identifier) group by all
) using (group_id)"""

# Exact reference values for the sketch-based estimates.

SORTED_DAILY_SALARIES = f"""
with {VERSIONS}, {SNAPSHOT}
select dt, if(region_norm is null, 'total', 'region') as group_level,
    ifnull(region_norm, 'ALL') as region, list_sort(list(salary_mid)) as salaries
from snapshot where is_active and salary_mid is not null group by dt, rollup (region_norm)"""

TRAILING_WEEK_COUNTS = f"""
with {VERSIONS}
select dt, region_norm, count(*) as version_count, count(distinct employer_key) as employers,
    count(distinct vacancy_id) as vacancies
from (select *, event_dt + unnest(range(7))::int as dt from versions)
where dt <= {TODAY} group by all"""

TITLE_COUNTS = f"""
with {VERSIONS}
select lower(trim(title, ' ')) as folded, count(*) as version_count
from versions where folded <> '' group by all"""
