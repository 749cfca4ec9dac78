"""Datasets that train a model on the journal and return its predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import folded, non_empty
from hirescope.models.closure import predict_closure_risks
from hirescope.models.forecast import forecast_new_vacancies, count_new_vacancies
from hirescope.models.pay_index import compute_pay_indices
from hirescope.models.profession import classify_professions
from hirescope.models.salary import estimate_salaries
from hirescope.models.segments import segment_employers
from hirescope.models.taxonomy import learn_taxonomy, rank_occupations
from hirescope.plans import clock
from hirescope.plans.inputs import Inputs
from hirescope.sources.schemas import JOURNAL, STATUS_MAP
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import (
    DESCRIPTION,
    EMPLOYER,
    PROFESSION,
    REGION,
    SALARY,
    STATUS,
)


def salary_region_profession_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay indices by region and by profession, each controlling for the other."""
    return compute_pay_indices(
        Inputs(spark, data_dir).state(REGION, PROFESSION, STATUS, SALARY)
    )


def salary_imputation_model(
    spark: SparkSession, data_dir: str, *, test_from: date = clock.HOLD_OUT_FROM
) -> DataFrame:
    """Estimate a salary in roubles for every vacancy, including those with no stated salary."""
    return estimate_salaries(Inputs(spark, data_dir).read(JOURNAL), test_from)


def profession_classifier(
    spark: SparkSession, data_dir: str, *, test_from: date = clock.HOLD_OUT_FROM
) -> DataFrame:
    """Predict each vacancy's profession from its text, including for unlabelled vacancies."""
    return classify_professions(Inputs(spark, data_dir).read(JOURNAL), test_from)


def closure_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = clock.CLOSURE_HOLD_OUT_FROM,
    score_from: date = clock.CLOSURE_UNKNOWN_FROM,
) -> DataFrame:
    """Predict the probability that each newly posted vacancy closes within two weeks."""
    inputs = Inputs(spark, data_dir)
    return predict_closure_risks(
        inputs.read(JOURNAL), inputs.read(STATUS_MAP), test_from, score_from
    )


def new_vacancy_forecast(
    spark: SparkSession, data_dir: str, *, last_known: date = clock.LAST_REFRESH_DAY
) -> DataFrame:
    """Return a 7-day forecast of new vacancies per region, with a constant baseline and actuals."""
    counts = count_new_vacancies(Inputs(spark, data_dir).read(JOURNAL))
    return forecast_new_vacancies(counts, last_known)


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employers into five segments by size, active vacancy share and salary coverage."""
    return segment_employers(Inputs(spark, data_dir).state(EMPLOYER, STATUS, SALARY))


def job_title_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct title in the current vacancies to an occupation."""
    state = Inputs(spark, data_dir).state(PROFESSION, DESCRIPTION)
    return learn_taxonomy(
        materialize(state.select("title", "duty", _specialisation_field()))
    )


def top_occupations(spark: SparkSession, data_dir: str, *, size: int = 30) -> DataFrame:
    """Return the learned occupations with the most active vacancies.

    Occupations are more granular than professions.
    """
    state = Inputs(spark, data_dir).state(PROFESSION, DESCRIPTION, STATUS)
    vacancies = materialize(
        state.select("title", "duty", _specialisation_field(), "is_active")
    )
    return rank_occupations(vacancies, learn_taxonomy(vacancies), size)


def _specialisation_field() -> Column:
    return non_empty(folded(F.col("specialisation"))).alias("field")
