"""Configuration and sheet builders for the business report."""

import json
from dataclasses import dataclass, field
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.times import BUSINESS_ZONE
from hirescope.operators.cards import create_single_row_df, union_by_name

SHEETS = (
    "legend",
    "summary",
    "top_regions",
    "top_professions",
    "top_employers",
    "exceptions",
)
EXCEPTION_DAYS = 7
REPORT_OK, REPORT_NO_DATA = "ok", "no_data"

# User-facing report text: status reasons, signal comments and sheet notes.
STATUS_REASONS = {
    REPORT_OK: "Отчет сформирован на основе актуальных данных.",
    REPORT_NO_DATA: "В витринах нет данных: проверьте их обновление и источники.",
}
SIGNAL_COMMENTS = {
    "error": "Критическое падение активных вакансий",
    "warning": "Предупреждение: заметное падение активных вакансий",
}
SHEET_NOTES = {
    "summary": "Главные показатели за последний день витрин",
    "top_regions": "Десять регионов с наибольшим числом активных вакансий",
    "top_professions": "Десять профессий с наибольшим числом активных вакансий",
    "top_employers": "Десять пар «работодатель и регион» с наибольшим числом активных вакансий",
    "exceptions": "Статус отчета и сигналы падения за последние семь дней",
}


@dataclass(frozen=True)
class ReportConfig:
    """Report settings: title, contact details and sheet name overrides.

    Empty marts produce a normal, zero-filled report for today unless `flag_empty_marts` is set.
    """

    title: str = "Состояние рынка труда"
    sheet_names: dict[str, str] = field(default_factory=dict)
    contact: dict[str, str] = field(default_factory=dict)
    flag_empty_marts: bool = False

    def __post_init__(self) -> None:
        names = [self.sheet_name(sheet) for sheet in SHEETS]
        if len(set(names)) < len(names):
            raise ValueError("every sheet needs a name of its own")
        for name in names:
            if not name or name[0] in "._" or set(name) & set("/\\:=*?[]{}"):
                raise ValueError(
                    f"{name!r} cannot serve as the name of a sheet's folder"
                )

    @classmethod
    def from_json(cls, text: str) -> "ReportConfig":
        """Parse the "report" settings and "contact" details (team, email, note) from JSON."""
        settings = json.loads(text)
        report_settings = settings.get("report", {})
        return cls(
            title=report_settings.get("title", cls.title),
            sheet_names=report_settings.get("sheet_names", {}),
            contact=settings.get("contact", {}),
            flag_empty_marts=report_settings.get("flag_empty_marts", False),
        )

    def sheet_name(self, sheet: str) -> str:
        """Return the name used to display and store a sheet."""
        return self.sheet_names.get(sheet, sheet)


def build_exceptions_sheet(
    dynamics_df: DataFrame, status: str = REPORT_OK
) -> DataFrame:
    """Return the report status as row 0, then the latest days with drop severity and a comment."""
    severity = F.col("active_drop_severity")
    comment = F.coalesce(
        *(F.when(severity == s, c) for s, c in SIGNAL_COMMENTS.items()), F.lit("OK")
    )
    recent_days_df = (
        dynamics_df.orderBy(F.desc("dt"))
        .limit(EXCEPTION_DAYS)
        .select(
            F.row_number().over(Window.orderBy(F.desc("dt"))).alias("row_no"),
            "dt",
            "active_cnt",
            "active_cnt_prev",
            "active_change_pct",
            severity.alias("signal"),
            comment.alias("comment"),
        )
    )
    status_df = create_single_row_df(
        recent_days_df.sparkSession,
        row_no=0,
        signal=status,
        comment=STATUS_REASONS[status],
    )
    return union_by_name(status_df, recent_days_df).select(recent_days_df.columns)


def build_legend_sheet(
    spark: SparkSession,
    config: ReportConfig,
    status: str,
    data_date: date | None,
    now: datetime,
) -> DataFrame:
    """Return report metadata, such as generation time and data date, as parameter/value rows."""
    local_time = now.astimezone(ZoneInfo(BUSINESS_ZONE))
    # Legend entries, keyed by display label.
    entries = {
        "Название отчета": config.title,
        "Дата/время формирования": f"{local_time:%Y-%m-%d %H:%M:%S %Z}",
        "Таймзона": BUSINESS_ZONE,
        "Статус отчета": status,
        "Причина статуса": STATUS_REASONS[status],
        "Дата данных": str(data_date or "n/a"),
        **{
            f"Лист {config.sheet_name(sheet)}": note
            for sheet, note in SHEET_NOTES.items()
        },
        "Контактная команда": config.contact.get("team", ""),
        "Email": config.contact.get("email", ""),
        "Примечание": config.contact.get("note", ""),
    }
    arrays_df = create_single_row_df(
        spark, parameter=list(entries), value=list(entries.values())
    )
    return arrays_df.select(F.inline(F.arrays_zip("parameter", "value")))
