"""Tests for the models on held-out data, against closed-form solutions and on degenerate input."""

import math
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from hirescope.models.forecast import forecast_new_vacancies
from hirescope.models.pay_index import DIMENSIONS, RIDGE_PENALTY, compute_pay_indices
from hirescope.models.profession import classify_professions
from hirescope.models.salary import estimate_salaries
from hirescope.models.segments import segment_employers
from hirescope.models.taxonomy import learn_taxonomy, rank_occupations
from hirescope.plans import models, models_sql
from hirescope.sources.schemas import JOURNAL, STATUS_MAP
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    STATUS_ENTRIES,
    utc_time,
    day,
    make_df,
    collect_sorted_rows,
    version,
    write_tables,
)
from tests.comparison import assert_same_rows, connect, run_query

PREDICTIONS = {
    models.salary_imputation_model: "predicted_salary",
    models.profession_classifier: "predicted_profession",
    models.closure_risk_model: "closure_probability",
    models.new_vacancy_forecast: "forecast_new",
    models.employer_segments: "segment",
    models.salary_region_profession_index: "pay_index",
    models.job_title_taxonomy: "occupation",
}


@pytest.fixture
def predict(spark, sample_tables):
    """Return a model runner that validates non-prediction columns against SQL and returns the rows."""

    def run_model(model, sql: str) -> pd.DataFrame:
        data_dir = sample_tables / "sf0.1"
        result = model(spark, str(data_dir)).toArrow()
        expected = run_query(connect(data_dir), sql)
        assert_same_rows(result.drop_columns(PREDICTIONS[model]), expected)
        assert result[PREDICTIONS[model]].null_count == 0
        return result.to_pandas()

    return run_model


def test_salary_estimates_outperform_median_baseline(predict):
    result_pdf = predict(models.salary_imputation_model, models_sql.STATED_SALARIES)
    result_pdf = result_pdf.astype({"actual_salary": float})
    train = result_pdf.query("data_split == 'train'")
    test = result_pdf.query("data_split == 'test'")
    mae = (test.actual_salary - test.predicted_salary).abs().mean()
    assert mae <= 0.6 * (test.actual_salary - train.actual_salary.median()).abs().mean()


def test_profession_classifier_meets_accuracy_threshold(predict):
    result_pdf = predict(models.profession_classifier, models_sql.STATED_PROFESSIONS)
    train = result_pdf.query("data_split == 'train'")
    test = result_pdf.query("data_split == 'test'")
    assert set(result_pdf.predicted_profession) <= set(train.actual_profession)
    assert (test.predicted_profession == test.actual_profession).mean() >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark):
    def make_journal(salary, profession):
        train_rows = [
            version(n, f"old {n}", utc_time(1), salary_min=30000 + 5000 * n)
            for n in range(4)
        ]
        test_row = version(
            9,
            "new",
            utc_time(15),
            salary_min=salary,
            category={"specialisation": profession},
        )
        return make_df(spark, JOURNAL, [*train_rows, test_row])

    low_df, high_df = (
        estimate_salaries(make_journal(salary, "Food"), day(10))
        for salary in (9000, 900000)
    )
    assert collect_sorted_rows(low_df, "predicted_salary") == collect_sorted_rows(
        high_df, "predicted_salary"
    )
    classified_df = classify_professions(make_journal(9000, "Unheard of"), day(10))
    assert collect_sorted_rows(
        classified_df.select("predicted_profession").distinct()
    ) == [("food",)]


def test_predictions_are_accurate_for_rare_and_common_titles(spark):
    def make_vacancy(n, title, first_seen_day):
        fields = {
            "job-name": f"title{title}",
            "category": {"specialisation": f"p{title % 900}"},
        }
        return version(
            n,
            str(n),
            utc_time(first_seen_day),
            salary_min=20_000 + title * 37 % 60_000,
            **fields,
        )

    train_titles = [*range(6000), *range(6000), *[n % 100 for n in range(2000)]]
    train_rows = [make_vacancy(n, title, 1) for n, title in enumerate(train_titles)]
    journal_df = make_df(
        spark,
        JOURNAL,
        train_rows + [make_vacancy(20_000 + n, n, 15) for n in range(6000)],
    )
    salaries_pdf = (
        estimate_salaries(journal_df, day(10)).where("data_split = 'test'").toPandas()
    )
    ratios = salaries_pdf.predicted_salary / salaries_pdf.actual_salary.astype(float)
    assert ratios.between(0.8, 1.25).all()
    classified_df = classify_professions(journal_df, day(10))
    assert classified_df.where("predicted_profession != actual_profession").isEmpty()


def test_closure_risk_meets_auc_threshold(predict):
    result_pdf = predict(models.closure_risk_model, models_sql.EARLY_CLOSURES)
    assert result_pdf.closure_probability.between(0, 1).all()
    test = result_pdf.query("data_split == 'test'")
    is_closed = test.closed_in_14_days.astype(bool)
    mean_negatives_outranked = (
        test.closure_probability.rank()[is_closed].mean() - (is_closed.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~is_closed).sum() >= 0.68


def test_forecast_outperforms_flat_baseline(predict):
    result_pdf = predict(models.new_vacancy_forecast, models_sql.NEW_VACANCY_BASELINES)

    def sum_absolute_errors(pdf):
        prediction_columns = ("forecast_new", "baseline_new")
        return [
            (pdf[column] - pdf.actual_new).abs().sum() for column in prediction_columns
        ]

    forecast_error, baseline_error = sum_absolute_errors(
        result_pdf.groupby("dt").sum(numeric_only=True)
    )
    assert forecast_error <= 0.5 * baseline_error
    forecast_error, baseline_error = sum_absolute_errors(result_pdf)
    assert forecast_error < baseline_error


def test_stable_weekly_seasonality_is_forecast_exactly(spark):
    counts = [
        (region, day(n), scale * day(n).weekday())
        for region, scale in (("66", 1), ("77", 3))
        for n in range(-11, 21)
        if day(n).weekday()
    ]
    history_df = make_df(spark, "region_norm string, dt date, new bigint", counts)
    forecast = collect_sorted_rows(
        forecast_new_vacancies(history_df, day(13)), "actual_new", "forecast_new"
    )
    assert len(forecast) == 14
    assert all(predicted == pytest.approx(actual) for actual, predicted in forecast)


def test_segments_explain_most_variance(predict):
    result_pdf = predict(models.employer_segments, models_sql.EMPLOYER_PROFILES)
    features = result_pdf[["active_share", "salary_share"]].assign(
        size=np.log(result_pdf.vacancy_count)
    )
    assert (
        result_pdf.groupby([features[column] for column in features])
        .segment.nunique()
        .max()
        == 1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(result_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(result_pdf.segment) == set(range(5))
    assert within_cluster_sse <= 0.35 * (features**2).to_numpy().sum()


def test_fewer_distinct_employers_than_segments(spark):
    rows = [("a", True, 1), ("b", True, 1), ("c", True, 1), ("c", True, 1)]
    state_df = make_df(
        spark, "employer_key string, is_active boolean, salary_mid int", rows
    )
    segments = collect_sorted_rows(
        segment_employers(state_df), "employer_key", "segment"
    )
    assert segments == [("a", 0), ("b", 0), ("c", 1)]


def test_pay_indices_match_closed_form_ridge_solution(spark):
    rng = Random(5)
    choice = rng.choice
    offers = [(choice("ABC"), choice("xyz"), rng.randint(20, 90)) for _ in range(60)]
    offers += [("island", "only there", 300), ("A", "rare", 10)]
    schema = (
        "region_norm string, profession_norm string, salary_mid decimal(14,2),"
        " is_active boolean, currency string"
    )
    state_df = make_df(
        spark,
        schema,
        [(r, p, Decimal(salary * 1000), True, "RUB") for r, p, salary in offers],
    )
    index_rows = collect_sorted_rows(
        compute_pay_indices(state_df), "member", "vacancy_count", "pay_index"
    )

    design_matrix = np.array(
        [[member in offer[:2] for member, _, _ in index_rows] for offer in offers],
        float,
    )
    log_salaries = np.log([offer[2] for offer in offers])
    normal_matrix = design_matrix.T @ design_matrix + RIDGE_PENALTY * np.diag(
        design_matrix.sum(axis=0)
    )
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (log_salaries - log_salaries.mean())
    )
    assert [count for _, count, _ in index_rows] == list(design_matrix.sum(axis=0))
    assert [index for _, _, index in index_rows] == pytest.approx(
        np.exp(effects), rel=1e-9
    )


def test_sample_pay_indices_have_zero_ridge_loss_gradient(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    indices = models.salary_region_profession_index(spark, str(data_dir)).toPandas()
    indices = indices.set_index(["dimension", "member"]).sort_index()
    offers = connect(data_dir).sql(models_sql.PLAUSIBLE_OFFERS).df()
    effects = {
        dimension: np.log(offers[dimension].map(indices.pay_index[dimension]))
        for dimension in DIMENSIONS
    }
    residual = (
        np.log(offers.salary) - np.log(offers.salary).mean() - sum(effects.values())
    )
    for dimension, effect in effects.items():
        by_member = (residual - RIDGE_PENALTY * effect).groupby(offers[dimension])
        assert by_member.size().to_dict() == indices.vacancy_count[dimension].to_dict()
        assert by_member.mean().abs().max() < 1e-11


@pytest.mark.parametrize("repeats", [1, 100])
def test_taxonomy_merges_variants_and_synonyms_but_not_related_occupations(
    spark, repeats
):
    kitchen_titles = ("повар", "кондитер", "пекарь", "официант", "мойщик посуды")
    driver_titles = ("водитель", "шофер", "возница", "дальнобойщик")
    duties = {
        **dict.fromkeys(kitchen_titles, ("готовить блюда, убирать кухню", "food")),
        **dict.fromkeys(driver_titles, ("возить грузы, чинить машину", "transport")),
        "оператор": ("принимать звонки, записывать заказы", "transport"),
        "оператор погрузчика": ("поднимать паллеты", "transport"),
        "сварщик": ("варить швы на трубах", "industry"),
        "варщик": ("варить сахарный сироп", "industry"),
    }
    expected = {title: title for title in duties} | dict.fromkeys(
        driver_titles, "водитель"
    )
    title_counts = {"оператор": 200, "оператор погрузчика": 3, "варщик": 2}
    vacancies = [
        (title, *duties[title])
        for title in duties
        for _ in range(title_counts.get(title, 25))
    ]
    variants = {
        **{
            f"Старший {title}": title
            for title in (*kitchen_titles, "водитель", "оператор погрузчика")
        },
        **{f"Младший {title}": title for title in kitchen_titles[2:]},
        **{f"{title} 3 разряда (Тверь)": title for title in kitchen_titles},
        "ПОВАР 🔥": "повар",
        "Вoдитель": "водитель",
        "офицант": "официант",
        "Младший кондитре": "кондитер",
        "Шофёр": "водитель",
        **{f"Стажер {title}": title for title in kitchen_titles[:3]},
        "Оператор в ночь": "оператор",
    }
    vacancies += [
        (title, *duties[occupation]) for title, occupation in variants.items()
    ] * 2
    vacancies += [
        (title, None, None) for title in ("Трубочист", "Стажер", "№ 5", " ", None)
    ]
    schema = "title string, duty string, field string, is_active boolean"
    vacancies_df = make_df(
        spark, schema, [(*fields, True) for fields in vacancies] * repeats
    )
    taxonomy_df = learn_taxonomy(vacancies_df)
    edge_cases = {"Трубочист": "трубочист", "Стажер": "стажер", "№ 5": "UNKNOWN"}
    assert (
        dict(collect_sorted_rows(taxonomy_df, "title", "occupation"))
        == expected | variants | edge_cases
    )
    families = dict(collect_sorted_rows(taxonomy_df, "title", "duty_family"))
    assert len({families[title] for title in kitchen_titles}) == 1
    assert collect_sorted_rows(rank_occupations(vacancies_df, taxonomy_df, 2))[1][
        :4
    ] == (2, "водитель", 106 * repeats, 7)


def test_sample_occupation_granularity_is_between_professions_and_titles(
    spark, sample_tables
):
    titles = models.job_title_taxonomy(spark, str(sample_tables / "sf0.1")).toPandas()
    assert titles.title.is_unique
    assert 60 < titles.occupation.nunique() < len(titles) / 10
    assert not titles.occupation.str.contains(
        "старший|младший|ведущий|разряда|участок"
    ).any()
    specific_titles = titles[titles.title.str.fullmatch("(Оператор|Помощник) [а-я]+")]
    assert (
        len(specific_titles) == 6
        and (specific_titles.occupation == specific_titles.title.str.lower()).all()
    )


def test_top_occupations_count_active_vacancies_across_title_variants(spark, tmp_path):
    titles = ["Cook", "COOK", "Cook (Tver)", "Baker", "Baker", "Baker", "Porter"]
    rows = [
        version(n, str(n), utc_time(1), **{"job-name": title})
        for n, title in enumerate(titles)
    ]
    rows.append(version(9, "5", utc_time(2), status="closed", **{"job-name": "Baker"}))
    data_dir = write_tables(tmp_path, {JOURNAL: rows, STATUS_MAP: STATUS_ENTRIES})
    assert collect_sorted_rows(
        models.top_occupations(spark, str(data_dir), size=2)
    ) == [
        (1, "cook", 3, 3, Decimal("50.00")),
        (2, "baker", 2, 1, Decimal("33.33")),
    ]


def test_very_long_titles_are_not_truncated(spark):
    hyphenated_title = "-".join(["ab"] * 20_000)
    multiword_title = "очень " * 10_000 + "повар"
    rows = [
        (hyphenated_title, hyphenated_title),
        (multiword_title, None),
        *[("повар", None)] * 30,
    ]
    taxonomy_df = learn_taxonomy(make_df(spark, "title string, duty string", rows))
    assert collect_sorted_rows(taxonomy_df, "occupation") == [
        (hyphenated_title,),
        ("повар",),
        ("повар",),
    ]


@pytest.mark.parametrize("model", PREDICTIONS)
def test_edge_case_rows_get_valid_predictions(spark, tmp_path, model):
    result_df = model(
        spark, str(write_tables(tmp_path, generate_edge_case_tables(seed=4)))
    )
    predictions = [
        value for (value,) in collect_sorted_rows(result_df, PREDICTIONS[model])
    ]
    assert predictions and None not in predictions
    assert all(
        math.isfinite(value) for value in predictions if isinstance(value, float)
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (models.salary_imputation_model, [None]),
        (models.profession_classifier, [None]),
        (models.closure_risk_model, [0.5]),
        (models.new_vacancy_forecast, []),
        (models.employer_segments, []),
        (models.salary_region_profession_index, []),
        (models.job_title_taxonomy, []),
    ],
)
def test_models_handle_empty_training_set(spark, tmp_path, model, expected):
    minimal_row = version(1, "a", utc_time(15), payload='{"status": "open"}')
    data_dir = write_tables(
        tmp_path, {JOURNAL: [minimal_row], STATUS_MAP: STATUS_ENTRIES}
    )
    result_df = model(spark, str(data_dir))
    assert [
        value for (value,) in collect_sorted_rows(result_df, PREDICTIONS[model])
    ] == expected
