"""DuckDB SQL equivalents of the business datasets."""

from hirescope.marts.report import REPORT_OK, SIGNAL_COMMENTS, STATUS_REASONS
from hirescope.plans.inputs_sql import (
    EMPLOYERS,
    SNAPSHOT,
    TODAY,
    VACANCY_COUNTS,
    VERSIONS,
    money_percentile_sql,
    percent_sql,
)

_TRENDS = f"""
{VERSIONS}, {SNAPSHOT},
days as (select dt, {VACANCY_COUNTS} from snapshot group by dt),
dynamics as (
    select days.dt, days.active_vacancies as active_cnt, days.new_vacancies as new_cnt,
        days.closed_vacancies as closed_cnt, new_cnt - closed_cnt as net_change,
        eve.active_vacancies as active_cnt_prev,
        {percent_sql("active_cnt - active_cnt_prev", "active_cnt_prev", 18)} as active_change_pct,
        case when active_change_pct > -25 then 'ok' when active_change_pct > -40 then 'warning'
            when active_change_pct is not null then 'error' else 'n/a' end as active_drop_severity
    from days left join days eve on eve.dt + 1 = days.dt
),
salaries as (
    select dt, count(*) as active_cnt, count(salary_mid) as active_with_salary_cnt,
        {percent_sql("count(salary_mid)", "count(*)")} as salary_coverage_pct,
        {money_percentile_sql("salary_mid", "0.25")} as p25_salary_mid,
        {money_percentile_sql("salary_mid", "0.50")} as median_salary_mid,
        {money_percentile_sql("salary_mid", "0.75")} as p75_salary_mid
    from snapshot where is_active group by dt
)"""

_SHARE = percent_sql("active_vacancies", "sum(active_vacancies) over ()")


def _top_groups_sql(group_column: str) -> str:
    return f"""
with {VERSIONS}, {SNAPSHOT},
totals as (select dt, {group_column}, {VACANCY_COUNTS} from snapshot where dt = {TODAY} group by all)
select dt, row_number() over (order by -active_vacancies, {group_column})::int as rank_no, {group_column},
    active_vacancies, {_SHARE} as active_share_pct
from totals qualify rank_no <= 10"""


MARKET_DYNAMICS_DAILY = f"with {_TRENDS} from dynamics"

SALARY_DAILY = f"with {_TRENDS} from salaries"

KPI_CARDS = f"""
with {_TRENDS}
select dt, ifnull(dynamics.active_cnt, 0) as active_vacancies_today,
    ifnull(new_cnt, 0) as new_vacancies_today, ifnull(closed_cnt, 0) as closed_vacancies_today,
    ifnull(net_change, 0) as net_change_today,
    ifnull(salary_coverage_pct, 0)::decimal(8,2) as salary_coverage_pct_today,
    median_salary_mid as median_salary_mid_today, p25_salary_mid as p25_salary_mid_today,
    p75_salary_mid as p75_salary_mid_today, active_change_pct as active_change_pct_dod,
    ifnull(active_drop_severity, 'n/a') as active_drop_severity
from (select ifnull(max(dt), {TODAY}) as dt from dynamics)
left join dynamics using (dt) left join salaries using (dt)"""

DASHBOARD_PERIOD_VIEW = f"""
with {_TRENDS}
from (
    select unnest([14, 30, 90]) as period_days, dt, dynamics.active_cnt, new_cnt, closed_cnt,
        active_change_pct, active_drop_severity, salary_coverage_pct, median_salary_mid
    from dynamics left join salaries using (dt)
) where dt > {TODAY} - period_days"""

TOP_REGIONS = _top_groups_sql("region_norm")

TOP_PROFESSIONS = _top_groups_sql("profession_norm")

TOP_EMPLOYERS = f"""
with {VERSIONS}, {SNAPSHOT}, {EMPLOYERS}
select dt, row_number() over (order by -active_vacancies, employer_key, region_norm)::int
    as rank_no,
    employer_key, region_norm, unknown_employer_flag, active_vacancies, new_vacancies,
    closed_vacancies, {_SHARE} as active_share_pct
from employers where dt = {TODAY} qualify rank_no <= 10"""

REPORT_EXCEPTIONS = f"""
with {_TRENDS}
select row_number() over (order by dt desc)::int as row_no, dt, active_cnt, active_cnt_prev,
    active_change_pct, active_drop_severity as signal,
    ifnull(map {SIGNAL_COMMENTS}[signal], 'OK') as comment
from dynamics qualify row_no <= 7
union all by name
select 0 as row_no, 'ok' as signal, '{STATUS_REASONS[REPORT_OK]}' as comment"""

BUSINESS_REPORT_EXPORT = f"""
select 'top_employers' as sheet, rank_no as row_no, dt, employer_key as label,
    region_norm as employer_region, active_vacancies
from ({TOP_EMPLOYERS})
union all
select 'top_regions', rank_no, dt, region_norm, null, active_vacancies from ({TOP_REGIONS})
union all
select 'top_professions', rank_no, dt, profession_norm, null, active_vacancies
from ({TOP_PROFESSIONS})
union all
select 'summary', 1, dt, active_drop_severity, null, active_vacancies_today from ({KPI_CARDS})
union all
select 'exceptions', row_no, dt, signal, null, active_cnt from ({REPORT_EXCEPTIONS})"""
