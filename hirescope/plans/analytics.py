"""Analytics datasets for vacancy history, employers, salaries and market structure."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirescope.analytics import employers, history, market, pay, reposts, sketches
from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.sources.schemas import JOURNAL, VERSION_INTERVALS
from hirescope.state.attributes import (
    EMPLOYER,
    PROFESSION,
    REGION,
    SALARY,
    SKILLS,
    STANDARD_ATTRIBUTES,
    STATUS,
)
from hirescope.state.versions import get_first_seen
from hirescope.state.versions import get_all_versions


def vacancy_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history table: each version with its validity interval."""
    inputs = Inputs(spark, data_dir)
    hot = history.find_hot_vacancies(inputs.read(JOURNAL))
    intervals = history.build_version_intervals(
        inputs.versions(REGION, EMPLOYER, STATUS, SALARY), hot
    )
    return inputs.working_copy().replace(VERSION_INTERVALS, intervals)


def vacancy_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised fields that changed in each version, with old and new values."""
    inputs = Inputs(spark, data_dir)
    hot = history.find_hot_vacancies(inputs.read(JOURNAL))
    return history.detect_field_changes(inputs.versions(*STANDARD_ATTRIBUTES), hot)


def vacancy_active_spells(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Return each vacancy's continuous active periods."""
    inputs = Inputs(spark, data_dir)
    hot = history.find_hot_vacancies(inputs.read(JOURNAL))
    return history.build_active_spells(
        inputs.versions(REGION, PROFESSION, STATUS), now, hot
    )


def vacancy_survival_curve(
    spark: SparkSession, data_dir: str, *, now: datetime = clock.NOW
) -> DataFrame:
    """Estimate vacancy survival per profession, treating open vacancies as right-censored."""
    return history.estimate_survival_curve(
        vacancy_active_spells(spark, data_dir, now=now)
    )


def vacancy_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reposts of recently closed vacancies, which inflate the count of new vacancies."""
    inputs = Inputs(spark, data_dir)
    state = inputs.state(REGION, PROFESSION, EMPLOYER, STATUS)
    return reposts.find_repost_links(state, get_first_seen(inputs.read(JOURNAL)))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every vacancy in a repost chain to its original posting."""
    journal = Inputs(spark, data_dir).read(JOURNAL)
    return reposts.resolve_repost_chains(
        vacancy_reposts(spark, data_dir), get_first_seen(journal)
    )


def market_flow_balance(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Break down each region's daily change in active vacancies into inflows and outflows."""
    return market.compute_flow_balance(
        Inputs(spark, data_dir).spans(today, REGION, STATUS), today
    )


def market_rollup(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Compute daily active vacancies, distinct employers and median salary, with subtotals."""
    return market.build_market_rollup(
        Inputs(spark, data_dir).spans(today, *STANDARD_ATTRIBUTES), today
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills for each profession."""
    return pay.get_top_skills(
        Inputs(spark, data_dir).state(PROFESSION, STATUS, SALARY, SKILLS)
    )


def employer_concentration(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Compute employer concentration per region and profession as of `today`."""
    vacancies = Inputs(spark, data_dir).snapshot_day(
        today, REGION, PROFESSION, EMPLOYER, STATUS
    )
    return employers.compute_employer_concentration(vacancies)


def employer_pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's salaries with the median for the same region and profession."""
    return pay.compare_salaries_to_market(
        Inputs(spark, data_dir).state(*STANDARD_ATTRIBUTES)
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current salaries that are outliers in their peer group and likely to be data errors."""
    return pay.find_salary_outliers(Inputs(spark, data_dir).state(PROFESSION, SALARY))


def employer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tax numbers, company codes and IDs that belong to the same company."""
    journal = Inputs(spark, data_dir).read(JOURNAL)
    return employers.group_company_identifiers(get_all_versions(journal, [EMPLOYER]))


def approx_salary_percentiles(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Estimate daily salary percentiles per region and overall, within 1% rank error."""
    spans = Inputs(spark, data_dir).spans(today, REGION, STATUS, SALARY)
    return sketches.estimate_salary_percentiles(spans, today)


def approx_distinct_employers(
    spark: SparkSession, data_dir: str, *, today: date = clock.TODAY
) -> DataFrame:
    """Estimate distinct employers and vacancies updated in the trailing week, per region."""
    return sketches.estimate_rolling_activity(
        Inputs(spark, data_dir).versions(REGION, EMPLOYER), today
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent job titles in the journal, with approximate counts."""
    return sketches.estimate_frequent_titles(
        Inputs(spark, data_dir).versions(PROFESSION)
    )
