"""Upgrade the partially migrated legacy state table to the current schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import vacancy
from hirescope.functions.json_fields import with_json_fields
from hirescope.functions.salary import SALARY_COLUMNS, with_salary
from hirescope.functions.text import UNKNOWN, first_non_empty, or_unknown
from hirescope.monitoring.runs import DEFAULT_SOURCE
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.checks import Rules
from hirescope.sources.schemas import VACANCY_STATE

BOOTSTRAP_RUN_ID = "legacy_bootstrap"
MIGRATED = "migrated"

REQUIRED_COLUMNS = (
    "vacancy_id",
    "source_system",
    "run_id",
    "source_modified_at",
    "last_raw_ingested_at",
    "region_raw",
    "status_raw",
    "employer_key",
    "status_norm",
    "region_norm",
    "profession_norm",
)

# Field names in the legacy salary JSON, in order of precedence.
LOWER_BOUND_FIELDS = ("salary_min", "from", "min")
UPPER_BOUND_FIELDS = ("salary_max", "to", "max")
CURRENCY_FIELDS = ("currency", "currency_code", "currency_full")


def migrate(legacy_df: DataFrame, status_map_df: DataFrame) -> DataFrame:
    """Convert legacy rows to the state schema, filling defaults and adding normalised columns."""
    region = or_unknown(first_non_empty(F.col("region_raw"), F.col("region_label")))
    legacy_status = F.col("status_norm")
    fallback_status = F.when(
        legacy_status.isin(*vacancy.STATUSES), legacy_status
    ).otherwise(UNKNOWN)
    employer_cols = map(F.col, ("employer_key", "employer"))
    migrated_cols = {
        "source_system": F.coalesce("source_system", F.lit(DEFAULT_SOURCE)),
        "run_id": F.coalesce("run_id", F.lit(BOOTSTRAP_RUN_ID)),
        "source_modified_at": F.coalesce("source_modified_at", "loaded_at"),
        "last_raw_ingested_at": F.coalesce("last_raw_ingested_at", "loaded_at"),
        "region_raw": region,
        "region_norm": vacancy.region_norm(region),
        "status_raw": or_unknown(F.col("status_raw")),
        "status_norm": F.coalesce("mapped.status_norm", fallback_status),
        "is_active": F.col("mapped.is_active"),
        "employer_key": vacancy.employer_key(F.col("vacancy_id"), *employer_cols),
        "profession_norm": or_unknown(F.trim("profession_raw")),
        "raw_id": F.lit(None),
        "last_change": F.lit(MIGRATED),
    }
    mapped_status = F.struct("status_norm", "is_active").alias("mapped")
    lookup_df = broadcast_if_small(status_map_df).select(
        "status_raw_norm", mapped_status
    )
    join_condition = vacancy.status_key(F.col("status_raw")) == F.col("status_raw_norm")
    return VACANCY_STATE.conform(
        legacy_df.join(lookup_df, join_condition, "left").withColumns(migrated_cols)
    )


def required_column_rules() -> Rules:
    """Return a not-null rule for each column required after the migration."""
    return {f"{name}_not_null": F.col(name).isNull() for name in REQUIRED_COLUMNS}


def compute_salary_corrections(
    legacy_df: DataFrame, *, whole_only: bool = True
) -> DataFrame:
    """Return legacy rows whose salary columns differ from their raw JSON, with corrected values.

    The previous midpoint is kept as `old_salary_mid`. The default is the legacy parsing rule,
    which rejects bounds with a fractional part; `whole_only=False` applies the current rule.
    """
    field_groups = (LOWER_BOUND_FIELDS, UPPER_BOUND_FIELDS, CURRENCY_FIELDS)
    json_paths = {f"_{field}": field for fields in field_groups for field in fields}
    raw_values = (
        F.coalesce(*(f"_{field}" for field in fields)) for fields in field_groups
    )
    salary = F.struct(*SALARY_COLUMNS)
    parsed_df = with_json_fields(
        legacy_df.withColumn("_stored", salary), "salary_raw", json_paths
    )
    return (
        with_salary(parsed_df, *raw_values, whole_only=whole_only)
        .filter(salary != F.col("_stored"))
        .select(*legacy_df.columns, F.col("_stored.salary_mid").alias("old_salary_mid"))
    )
