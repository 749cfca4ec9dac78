"""Predict the probability that a newly posted vacancy closes within two weeks."""

from datetime import date
from functools import partial
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import prefix_with_label
from hirescope.functions.times import within_hours
from hirescope.models import features
from hirescope.models.features import SCORE, TEST, TRAIN
from hirescope.session import run_in_parallel
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import (
    PROFESSION,
    REGION,
    SALARY,
    STATUS,
    EMPLOYMENT_TERMS,
)
from hirescope.state.versions import (
    VERSION_ORDER,
    with_derived_columns,
    with_event_time,
    with_payload_fields,
    with_status,
)

HORIZON_HOURS = 336

# Hyperparameter grid, tuned on a validation split of the training set: the L2 penalty (in units
# of vacancies) and the profession weight, which relaxes its penalty relative to other features.
_PRIOR_STRENGTHS = (4.0, 40.0, 400.0)
_PROFESSION_WEIGHTS = (1, 5)
_VALIDATION_SLICES = 4


def predict_closure_risks(
    journal_df: DataFrame, status_map_df: DataFrame, test_from: date, score_from: date
) -> DataFrame:
    """Predict the two-week `closure_probability` of each initially active vacancy.

    Fits a logistic regression on the first versions of vacancies first seen before `test_from`.
    Hyperparameters are tuned on a quarter of those, so later vacancies do not leak into the model.
    From `score_from` onwards the two-week horizon is not fully observed, so the label is null.
    """
    first_seen_dt = F.col("event_dt")
    split = (
        F.when(first_seen_dt < test_from, TRAIN)
        .when(first_seen_dt < score_from, TEST)
        .otherwise(SCORE)
    )
    closed_in_horizon = within_hours(
        F.col("event_at"), F.col("closed_at"), HORIZON_HOURS
    ).eqNullSafe(True)
    salary_bucket = prefix_with_label("pay:", F.floor(2 * F.log1p("salary_mid")))
    vacancies_df = materialize(
        _get_first_versions(journal_df, status_map_df)
        .filter("is_active")
        .select(
            "vacancy_id",
            first_seen_dt.alias("first_seen_dt"),
            split.alias("data_split"),
            F.when(first_seen_dt < score_from, closed_in_horizon).alias(
                "closed_in_14_days"
            ),
            *(
                features.job_features(salary_bucket, profession_weight=weight).alias(
                    f"traits_{weight}"
                )
                for weight in _PROFESSION_WEIGHTS
            ),
        )
    ).withColumn("label", F.col("closed_in_14_days").cast("double"))
    train_df = features.filter_training_rows(vacancies_df)
    is_validation = F.pmod(F.xxhash64("vacancy_id"), F.lit(_VALIDATION_SLICES)) == 0

    def compute_log_loss(params: tuple[float, int]) -> float:
        predictions_df = _predict(
            train_df.filter(is_validation), train_df.filter(~is_validation), *params
        )
        abs_error = F.abs(F.col("label") - F.col("closure_probability"))
        return predictions_df.agg(
            F.zeroifnull(F.sum(-F.log(1 + 1e-12 - abs_error)))
        ).first()[0]

    param_grid = list(product(_PRIOR_STRENGTHS, _PROFESSION_WEIGHTS))
    losses = run_in_parallel(
        journal_df.sparkSession,
        *(partial(compute_log_loss, params) for params in param_grid),
    )
    return _predict(
        vacancies_df, train_df, *param_grid[losses.index(min(losses))]
    ).select(
        "vacancy_id",
        "first_seen_dt",
        "data_split",
        "closed_in_14_days",
        "closure_probability",
    )


def _predict(
    df: DataFrame, train_df: DataFrame, prior_strength: float, profession_weight: int
) -> DataFrame:
    """Fit a model on `train_df` and add its predicted `closure_probability` to `df`."""
    train_count, closed_count = train_df.agg(
        F.count("*"), F.count_if("closed_in_14_days")
    ).first()
    if closed_count in (0, train_count):
        return df.withColumn(
            "closure_probability", F.lit((closed_count + 1) / (train_count + 2))
        )
    hash_features = features.build_feature_hasher(
        train_df, f"traits_{profession_weight}"
    )
    estimator = LogisticRegression(
        regParam=prior_strength / train_count, standardization=False, tol=1e-4
    )
    predictions_df = estimator.fit(hash_features(train_df)).transform(hash_features(df))
    return predictions_df.withColumn(
        "closure_probability", vector_to_array(F.col("probability"))[1]
    )


def _get_first_versions(journal_df: DataFrame, status_map_df: DataFrame) -> DataFrame:
    """Return each vacancy's first version, with its earliest closure time as `closed_at`."""
    attributes = (REGION, PROFESSION, SALARY, EMPLOYMENT_TERMS)
    versions_df = with_derived_columns(
        with_payload_fields(with_event_time(journal_df), [*attributes, STATUS]),
        [STATUS],
    )
    fields = [name for attribute in attributes for name in attribute.fields]
    version = F.struct("event_at", "event_dt", "is_active", "region_code_raw", *fields)
    first_versions_df = (
        with_status(versions_df, status_map_df)
        .groupBy("vacancy_id")
        .agg(
            F.min_by(version, F.struct(*VERSION_ORDER)).alias("first"),
            F.min(F.when(~F.col("is_active"), F.col("event_at"))).alias("closed_at"),
        )
    )
    return with_derived_columns(
        first_versions_df.select("vacancy_id", "closed_at", "first.*"), attributes
    )
