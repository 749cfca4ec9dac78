"""DuckDB expressions and CTEs shared by the other `*_sql` modules."""

from hirescope.functions.salary import CURRENCY_ALIASES
from hirescope.plans import clock

NOW = f"timestamptz '{clock.NOW}'"
TODAY = f"date '{clock.TODAY}'"


def business_day_sql(timestamp: str) -> str:
    """Return SQL for the business day of a timestamp, in Moscow time."""
    return f"timezone('Europe/Moscow', {timestamp})::date"


def seconds_between_sql(start: str, end: str) -> str:
    """Return SQL for the number of whole seconds between two timestamps."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::bigint"


def percent_sql(numerator: str, denominator: str, precision: int = 8) -> str:
    """Return SQL for a percentage, or null if the denominator is 0.

    The result is rounded to two decimal places, with ties rounded away from zero.
    """
    basis_points = f"(abs({numerator}) * 20000 + ({denominator})) // (2 * nullif({denominator}, 0))"
    return f"((sign({numerator}) * ({basis_points}))::decimal(20,0) * 0.01)::decimal({precision},2)"


def money_percentile_sql(amount: str, quantile: str) -> str:
    """Return SQL for the exact percentile of a group's amounts, using linear interpolation."""
    sorted_amounts = f"list_sort(list({amount}) filter (where {amount} is not null))"
    position = f"({quantile} * (count({amount}) - 1))"
    lower = f"{sorted_amounts}[floor({position})::bigint + 1]"
    upper = f"{sorted_amounts}[ceil({position})::bigint + 1]"
    fraction = f"({position} - floor({position}))::decimal(3,2)"
    return f"round({lower} + ({upper} - {lower})::decimal(30,2) * {fraction}, 2)::decimal(14,2)"


def json_field_sql(document: str, path: str) -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({document}, '$.{path}')"


def try_parse_json_sql(text: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is invalid."""
    return f"(case when json_valid({text}) then {text} end)::json"


def region(text: str) -> str:
    """Return SQL that normalises a region code or name."""
    return f"""case
        when coalesce(trim({text}, ' '), '') = '' then 'UNKNOWN'
        when regexp_full_match(trim({text}, ' '), '[0-9][0-9]+') then trim({text}, ' ')[1:2]
        else upper(trim({text}, ' ')) end"""


def parse_amount_sql(text: str) -> str:
    """Return SQL that parses a string's first number as an amount, yielding null if negative."""
    number = (
        f"try_cast(regexp_extract({text}, '-?[0-9]+([.][0-9]+)?') as decimal(14,2))"
    )
    return f"case when {number} >= 0 then {number} end"


def normalize_currency_sql(text: str) -> str:
    """Return SQL that normalises a currency code and resolves known aliases."""
    code = rf"upper(regexp_replace(coalesce({text}, ''), '[^\p{{L}}\p{{N}}]', '', 'g'))"
    alias_entries = ", ".join(
        f"'{alias}': '{currency}'"
        for currency, aliases in CURRENCY_ALIASES.items()
        for alias in aliases
    )
    return f"coalesce(map {{'': 'UNKNOWN', {alias_entries}}}[{code}], {code})"


# Salary columns derived from the parsed bounds `low` and `high`.
SALARY_RANGE = """
    if(low > high, high, low) as salary_from,
    if(low > high, low, high) as salary_to,
    coalesce(round((low + high) * 0.5, 2), low, high)::decimal(14,2) as salary_mid"""


def versions_cte(journal: str) -> str:
    """Build the CTEs that normalise every journal row into `versions`."""
    return f"""
documents as (
    select * exclude (payload), {try_parse_json_sql("payload")} as doc,
        coalesce(source_modified_at, ingested_at) as event_at
    from {journal}
),
fields as materialized (
    select *,
        coalesce(region_code_raw, {json_field_sql("doc", "region.region_code")},
            {json_field_sql("doc", "region.name")}) as region_text,
        {json_field_sql("doc", "job-name")} as job_name,
        {json_field_sql("doc", "category.specialisation")} as specialisation,
        [{json_field_sql("doc", "company.inn")}, {json_field_sql("doc", "company.companycode")},
            {json_field_sql("doc", "company.id")}] as company_ids,
        lower(trim(coalesce(nullif({json_field_sql("doc", "status")}, ''), 'UNKNOWN'), ' ')) as status_key,
        {parse_amount_sql(json_field_sql("doc", "salary_min"))} as low,
        {parse_amount_sql(json_field_sql("doc", "salary_max"))} as high,
        coalesce({json_field_sql("doc", "currency")}, {json_field_sql("doc", "currencyCode")}) as currency_text
    from documents
),
versions as materialized (
    select raw_id, vacancy_id, run_id, source_system, ingested_at, event_at, doc, company_ids,
        {business_day_sql("event_at")} as event_dt,
        {region("region_text")} as region_norm,
        nullif(job_name, '') as title,
        coalesce(nullif(trim(if(specialisation <> '', specialisation, job_name), ' '), ''),
            'UNKNOWN') as profession_norm,
        coalesce(nullif(trim(ifnull(specialisation, job_name), ' '), ''),
            'UNKNOWN') as snapshot_profession,
        coalesce([id for id in company_ids if id <> ''][1],
            'UNKNOWN_EMPLOYER:' || vacancy_id) as employer_key,
        status_key, coalesce(status_norm, 'UNKNOWN') as status_norm, is_active,
        {SALARY_RANGE},
        {normalize_currency_sql("currency_text")} as currency
    from fields left join status_map on status_key = status_raw_norm
)"""


def snapshot_cte(versions: str, date_to: str, cte_name: str = "snapshot") -> str:
    """Build a snapshot CTE with one row per vacancy and day, using an as-of join to `versions`."""
    return f"""
{cte_name} as materialized (
    select dt, calendar.vacancy_id, employer_key, region_norm,
        snapshot_profession as profession_norm, is_active, salary_mid, currency,
        event_at as source_modified_at, first_seen_dt,
        lag(is_active) over days as was_active, lag(region_norm) over days as region_before
    from (
        select vacancy_id, first_seen_dt,
            first_seen_dt + unnest(range({date_to} - first_seen_dt + 1))::int as dt
        from (select vacancy_id, min(event_dt) as first_seen_dt from {versions} group by all)
    ) calendar
    asof join (
        select distinct on (vacancy_id, event_dt) * exclude (doc) from {versions}
        order by event_at desc, raw_id desc
    ) known on calendar.vacancy_id = known.vacancy_id and dt >= event_dt
    window days as (partition by calendar.vacancy_id order by dt)
)"""


VERSIONS = versions_cte("vacancy_journal")
SNAPSHOT = snapshot_cte("versions", TODAY)

STATE = """
state as materialized (
    select distinct on (vacancy_id) *,
        event_at as source_modified_at, ingested_at as last_raw_ingested_at
    from versions order by event_at desc, ingested_at desc, raw_id desc
)"""

# Aggregates over snapshot rows.
ACTIVE_SALARY = "if(is_active, salary_mid, null)"
VACANCY_COUNTS = """
    count(*) as vacancies_total,
    count(*) filter (is_active) as active_vacancies,
    count(*) filter (dt = first_seen_dt) as new_vacancies,
    count(*) filter (was_active and is_active is not true) as closed_vacancies"""

MARKET = f"""
market as materialized (
    select dt, region_norm, profession_norm, {VACANCY_COUNTS},
        ifnull({percent_sql(f"count({ACTIVE_SALARY})", "active_vacancies")}, 0)::decimal(5,2)
            as salary_coverage_pct,
        {money_percentile_sql(ACTIVE_SALARY, "0.50")} as salary_median,
        {money_percentile_sql(ACTIVE_SALARY, "0.75")} as salary_p75,
        {money_percentile_sql(ACTIVE_SALARY, "0.90")} as salary_p90,
        'Europe/Moscow' as timezone_name
    from snapshot group by dt, region_norm, profession_norm
)"""

EMPLOYERS = f"""
employers as materialized (
    select dt, employer_key, region_norm,
        starts_with(employer_key, 'UNKNOWN_EMPLOYER:') as unknown_employer_flag,
        {VACANCY_COUNTS}, 'Europe/Moscow' as timezone_name
    from snapshot group by dt, employer_key, region_norm
)"""

RUNS = """
accepted as (
    select *, row_number() over (partition by run_id order by write_id) as write_count
    from run_writes
    where run_status in ('success', 'partial', 'failed')
        and run_type in ('scheduled', 'manual', 'backfill')
),
runs as materialized (
    select run_id, whole.dag_id, whole.run_type, newest.run_status, whole.started_at,
        newest.finished_at, newest.duration_sec, newest.window_from, newest.window_to,
        whole.source_system, whole.requests_total, whole.requests_success, whole.http_429_count,
        whole.http_5xx_count, whole.parse_error_count, newest.items_extracted,
        newest.raw_rows_inserted, whole.raw_rows_skipped_conflict, newest.quarantine_rows,
        whole.max_source_modified_at, newest.max_ingested_at, newest.error_summary,
        newest.write_count
    from (select distinct on (run_id) * from accepted order by write_id desc) newest
    join (
        select distinct on (run_id) * from accepted
        where write_count = 1 or dag_id <> 'stg_marts' order by write_id desc
    ) whole using (run_id)
)"""
