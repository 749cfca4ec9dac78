"""Report job: export six labelled datasets from a single release of the marts."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hirescope.marts.labels import REPORT_LABELS, with_display_labels
from hirescope.marts.report import (
    REPORT_NO_DATA,
    REPORT_OK,
    STATUS_REASONS,
    ReportConfig,
    build_exceptions_sheet,
    build_legend_sheet,
)
from hirescope.session import run_in_parallel
from hirescope.sources.warehouse import Release
from hirescope.views import Views

# Spreadsheet-compatible CSV that preserves leading and trailing spaces, quotes and line breaks.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {},
}
REPORT_FORMATS = tuple(_FORMAT_OPTIONS)

_DASHBOARD_ONLY_COLUMNS = (
    "active_share_pct",
    "unknown_employer_flag",
    "new_vacancies",
    "closed_vacancies",
)


@dataclass(frozen=True)
class ReportResult:
    """The status, data date and sheet locations of an exported report."""

    status: str
    reason: str
    data_day: date | None
    output_path: str
    file_format: str
    folders: dict[str, str]
    schemas: dict[str, StructType]

    def read(self, spark: SparkSession, sheet: str) -> DataFrame:
        """Read an exported sheet, mapping its display labels back to column names."""
        schema = self.schemas[sheet]
        labelled_schema = StructType(
            [StructField(REPORT_LABELS[f.name], f.dataType) for f in schema]
        )
        reader = spark.read.options(**_FORMAT_OPTIONS[self.file_format])
        return reader.load(self.folders[sheet], self.file_format, labelled_schema).toDF(
            *schema.names
        )


def export_report(
    release: Release,
    output_dir: str,
    now: datetime,
    config: ReportConfig = ReportConfig(),
    file_format: str = "csv",
) -> ReportResult:
    """Write each sheet as a separate dataset in a new directory under `output_dir`."""
    views = Views(release, now)
    data_day = views.data_day or (None if config.flag_empty_marts else views.today)
    status = REPORT_OK if data_day else REPORT_NO_DATA
    sheet_builders = {
        "legend": lambda: build_legend_sheet(
            release.spark, config, status, data_day, now
        ),
        "summary": lambda: views.kpi_cards().withColumn("checked_at", F.lit(now)),
        "top_regions": lambda: views.top_regions().drop(*_DASHBOARD_ONLY_COLUMNS),
        "top_professions": lambda: views.top_professions().drop(
            *_DASHBOARD_ONLY_COLUMNS
        ),
        "top_employers": lambda: views.top_employers().drop(*_DASHBOARD_ONLY_COLUMNS),
        "exceptions": lambda: build_exceptions_sheet(
            views.market_dynamics_daily(), status
        ),
    }
    path = f"{output_dir}/market_report_{now:%Y-%m-%d_%H-%M-%S}_{uuid4().hex[:8]}"
    folders = {sheet: f"{path}/{config.sheet_name(sheet)}" for sheet in sheet_builders}

    def write_sheet(sheet: str) -> StructType:
        # Use one partition: sheets have only a few rows, and users expect a single sorted file.
        sheet_df = sheet_builders[sheet]().repartition(1)
        if sort_columns := [
            name for name in ("row_no", "rank_no") if name in sheet_df.columns
        ]:
            sheet_df = sheet_df.sortWithinPartitions(*sort_columns)
        options = _FORMAT_OPTIONS[file_format]
        with_display_labels(sheet_df).write.save(folders[sheet], file_format, **options)
        return sheet_df.schema

    written_schemas = run_in_parallel(
        release.spark, *(partial(write_sheet, sheet) for sheet in sheet_builders)
    )
    schemas = dict(zip(sheet_builders, written_schemas))
    reason = STATUS_REASONS[status]
    return ReportResult(status, reason, data_day, path, file_format, folders, schemas)
