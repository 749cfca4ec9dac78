"""Column display labels for the dashboard and the report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Maps each column name to its display label in the report.
REPORT_LABELS = {
    "dt": "Дата",
    "period_days": "Период (дней)",
    "row_no": "Номер строки",
    "rank_no": "Место",
    "region_norm": "Регион",
    "profession_norm": "Профессия",
    "employer_key": "Работодатель",
    "unknown_employer_flag": "Неизвестный работодатель",
    "active_cnt": "Активные вакансии",
    "active_vacancies": "Активные вакансии",
    "active_vacancies_today": "Активные вакансии",
    "active_cnt_prev": "Активные вакансии (предыдущий день)",
    "active_share_pct": "Доля активных (%)",
    "new_cnt": "Новые вакансии",
    "new_vacancies": "Новые вакансии",
    "new_vacancies_today": "Новые вакансии",
    "closed_cnt": "Закрытые вакансии",
    "closed_vacancies": "Закрытые вакансии",
    "closed_vacancies_today": "Закрытые вакансии",
    "net_change": "Чистое изменение",
    "net_change_today": "Чистое изменение",
    "active_with_salary_cnt": "Активные с указанной зарплатой",
    "salary_coverage_pct": "Доля вакансий с зарплатой (%)",
    "salary_coverage_pct_today": "Доля вакансий с зарплатой (%)",
    "median_salary_mid": "Медианная зарплата",
    "median_salary_mid_today": "Медианная зарплата",
    "p25_salary_mid": "Зарплата p25",
    "p25_salary_mid_today": "Зарплата p25",
    "p75_salary_mid": "Зарплата p75",
    "p75_salary_mid_today": "Зарплата p75",
    "active_change_pct": "Изменение активных DoD (%)",
    "active_change_pct_dod": "Изменение активных DoD (%)",
    "active_drop_severity": "Сигнал падения активности",
    "checked_at": "Время расчета",
    "signal": "Сигнал",
    "comment": "Комментарий",
    "parameter": "Параметр",
    "value": "Значение",
}


def with_display_labels(
    df: DataFrame, labels: Mapping[str, str] = REPORT_LABELS
) -> DataFrame:
    """Rename columns to their display labels, leaving unmapped columns unchanged."""
    return df.toDF(*(labels.get(name, name) for name in df.columns))
