"""Rouble salary estimation from a vacancy's non-salary features."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.salary import (
    PLAUSIBLE_ROUBLE_RANGE,
    has_plausible_rouble_salary,
)
from hirescope.models import features
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import PROFESSION, REGION, SALARY, EMPLOYMENT_TERMS
from hirescope.state.versions import get_latest_versions

# Ridge penalty as a pseudo-count: roughly the number of zero-effect vacancies assumed per weight.
_PRIOR_STRENGTH = 0.5


def estimate_salaries(journal: DataFrame, test_from: date) -> DataFrame:
    """Return actual and predicted salaries, training on vacancies first seen before `test_from`.

    Region, occupation and grade have multiplicative effects on pay, so the model is a ridge
    regression on log salary.
    """
    latest = get_latest_versions(
        journal, [REGION, PROFESSION, SALARY, EMPLOYMENT_TERMS]
    ).withColumn(
        "actual_salary", F.when(has_plausible_rouble_salary(), F.col("salary_mid"))
    )
    output_cols = ["vacancy_id", "data_split", "actual_salary"]
    vacancies = materialize(
        features.with_time_split(latest, journal, "actual_salary", test_from).select(
            *output_cols, features.job_features().alias("traits")
        )
    )
    train = features.filter_training_rows(vacancies).withColumn(
        "label", F.log("actual_salary")
    )
    train_count, label_stddev = train.agg(F.count("*"), F.stddev_pop("label")).first()
    if not train_count:
        return vacancies.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_salary")
        )
    # Spark divides the penalty by the standard deviation of the labels.
    reg_param = _PRIOR_STRENGTH * label_stddev / train_count
    hash_features = features.build_feature_hasher(train, "traits")
    regression = LinearRegression(
        regParam=reg_param, standardization=False, solver="l-bfgs"
    )
    model = regression.fit(hash_features(train))
    min_salary, max_salary = map(F.lit, PLAUSIBLE_ROUBLE_RANGE)
    estimate = F.greatest(min_salary, F.least(max_salary, F.exp("prediction")))
    return model.transform(hash_features(vacancies)).select(
        *output_cols, estimate.alias("predicted_salary")
    )
