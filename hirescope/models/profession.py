"""Profession classification from vacancy text."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.json_fields import extract_string_elements
from hirescope.functions.text import folded, non_empty, tokenize_words
from hirescope.models import features
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import DESCRIPTION, PROFESSION, SKILLS
from hirescope.state.versions import get_latest_versions

# Title terms predict the profession better than terms from other fields.
_TITLE_WEIGHT = 3
_SMOOTHING = 0.3


def classify_professions(journal: DataFrame, test_from: date) -> DataFrame:
    """Return the actual and predicted profession for each vacancy.

    Trains multinomial naive Bayes on the title, duties, requirements and skills of vacancies seen
    before `test_from`. The weights are stored in a table covering the full training vocabulary,
    and vacancies are scored by joining to it. Vacancies with no in-vocabulary terms fall back to
    the most frequent profession.
    """
    latest = get_latest_versions(journal, [PROFESSION, DESCRIPTION, SKILLS]).withColumn(
        "actual_profession", non_empty(folded(F.col("specialisation")))
    )
    output_cols = ["vacancy_id", "data_split", "actual_profession"]
    vacancies = materialize(
        features.with_time_split(
            latest, journal, "actual_profession", test_from
        ).select(*output_cols, _extract_terms().alias("terms"))
    )
    train = features.filter_training_rows(vacancies)
    class_counts = materialize(
        train.groupBy(F.col("actual_profession").alias("profession")).agg(
            F.count("*").alias("vacancies"), F.sum(F.size("terms")).alias("all_uses")
        )
    )
    majority_class = class_counts.select(
        F.max(F.struct("vacancies", "profession"))["profession"]
    ).scalar()
    predictions = _predict_professions(
        vacancies, _fit_term_weights(train, class_counts)
    )
    return vacancies.join(predictions, "vacancy_id", "left").select(
        *output_cols,
        F.coalesce("profession", majority_class).alias("predicted_profession")
    )


def _fit_term_weights(train: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Compute the `weights` of each `term` for the professions it occurs in.

    A profession's log-probability is its `prior`, plus `base` for each in-vocabulary term of the
    vacancy, plus `gain` for each term seen with that profession in training.
    """
    term_counts = materialize(
        train.selectExpr("explode(terms) as term", "actual_profession as profession")
        .groupBy("term", "profession")
        .count()
    )
    vocab_size = term_counts.select("term").distinct().count()
    log_weights = {
        "prior": F.log("vacancies"),
        "base": -F.log(F.col("all_uses") / _SMOOTHING + vocab_size),
        "gain": F.log1p(F.col("count") / _SMOOTHING),
    }
    # Fixed-point sums are order-independent, so identical texts get identical predictions.
    fixed_point_cols = (
        (value * 1e6).cast("bigint").alias(name) for name, value in log_weights.items()
    )
    weights = F.collect_list(F.struct("profession", *fixed_point_cols)).alias("weights")
    return materialize(
        term_counts.join(broadcast_if_small(class_counts), "profession")
        .groupBy("term")
        .agg(weights)
    )


def _predict_professions(vacancies: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each vacancy's highest-scoring `profession` among those sharing a term with it."""
    score = F.max(F.col("prior") + F.col("base") * F.col("known_terms")) + F.sum("gain")
    return (
        vacancies.select("vacancy_id", F.explode("terms").alias("term"))
        .join(broadcast_if_small(weights), "term")
        .withColumn("known_terms", F.count("*").over(Window.partitionBy("vacancy_id")))
        .select("vacancy_id", "known_terms", F.inline("weights"))
        .groupBy("vacancy_id", "profession")
        .agg(score.alias("score"))
        .groupBy("vacancy_id")
        .agg(F.max(F.struct("score", "profession"))["profession"].alias("profession"))
    )


def _extract_terms() -> Column:
    title_terms = features.prefixed_words("title", F.col("job_name"))
    body = F.concat_ws(
        " ", "duty", "requirements", extract_string_elements(F.col("skills"))
    )
    return F.concat(
        F.flatten(F.array_repeat(title_terms, _TITLE_WEIGHT)),
        F.array_distinct(tokenize_words(body)),
    )
