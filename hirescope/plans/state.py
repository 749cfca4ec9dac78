"""Datasets for normalized versions, the vacancy state table and the status lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.salary import SALARY_COLUMNS
from hirescope.jobs.state import (
    edit_status_map,
    load_state,
    migrate_state,
    repair_legacy_salaries,
)
from hirescope.operators.merge import KEPT, UNTOUCHED
from hirescope.plans.inputs import Inputs
from hirescope.sources.schemas import (
    JOURNAL,
    LEGACY_STATE,
    VACANCY_STATE,
    STATUS_MAP,
    STATUS_MAP_EDITS,
)
from hirescope.state.attributes import EMPLOYER, PROFESSION, REGION, SALARY, STATUS
from hirescope.state.current import load_counts_by_run
from hirescope.state.legacy import MIGRATED
from hirescope.state.status_map import find_unmapped_statuses, count_vacancies_by_status
from hirescope.state.versions import get_latest_versions

_ORIGIN = (
    "source_system",
    "run_id",
    "source_modified_at",
    "last_raw_ingested_at",
    "title",
)
_ATTRIBUTES = (
    "region_norm",
    "profession_norm",
    "employer_key",
    "status_norm",
    "is_active",
)
LOADED_COLUMNS = (*_ORIGIN, *_ATTRIBUTES, *SALARY_COLUMNS)


def version_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's event time, business day, region, profession, employer and status."""
    return (
        Inputs(spark, data_dir)
        .versions(REGION, PROFESSION, EMPLOYER, STATUS)
        .select(
            "raw_id",
            "vacancy_id",
            "event_at",
            "event_dt",
            "region_norm",
            "title",
            "profession_norm",
            "employer_key",
            "status_key",
            "status_norm",
            "is_active",
        )
    )


def version_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's salary bounds, midpoint and currency."""
    return (
        Inputs(spark, data_dir)
        .versions(SALARY)
        .select("raw_id", "vacancy_id", *SALARY_COLUMNS)
    )


def pack_salary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vacancy's raw salary fields, serialized as JSON for the state table."""
    return (
        Inputs(spark, data_dir)
        .state(SALARY)
        .select("vacancy_id", "salary_raw", "salary_mid")
    )


def load_vacancy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full journal into an empty state table and return the result."""
    warehouse = Inputs(spark, data_dir).working_copy(JOURNAL, STATUS_MAP)
    load_state(warehouse)
    return warehouse.read(VACANCY_STATE).select("vacancy_id", *LOADED_COLUMNS)


def migrate_legacy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy table into the state table and return the backfilled columns."""
    migrated_df = migrate_state(
        Inputs(spark, data_dir).working_copy(LEGACY_STATE, STATUS_MAP)
    )
    return migrated_df.select(
        "vacancy_id",
        *_ORIGIN,
        "region_raw",
        "status_raw",
        "employer_key",
        "status_norm",
        "is_active",
        "region_norm",
        "profession_norm",
    )


def merge_vacancy_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the journal into the migrated legacy state and return each vacancy's merge action."""
    warehouse = Inputs(spark, data_dir).working_copy(JOURNAL, LEGACY_STATE, STATUS_MAP)
    migrate_state(warehouse)
    load_state(warehouse)
    source_keys_df = warehouse.read(JOURNAL).select(
        "vacancy_id", F.lit(True).alias("was_offered")
    )
    last_change = F.col("last_change")
    unchanged_action = F.when(F.col("was_offered"), KEPT).otherwise(UNTOUCHED)
    merge_action = F.when(last_change != MIGRATED, last_change).otherwise(
        unchanged_action
    )
    return (
        warehouse.read(VACANCY_STATE)
        .join(source_keys_df.distinct(), "vacancy_id", "left")
        .select(
            "vacancy_id", merge_action.alias("merge_action"), *_ORIGIN, *_ATTRIBUTES
        )
    )


def state_load_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each run would insert, update or skip as stale in a run-by-run state load."""
    return load_counts_by_run(Inputs(spark, data_dir).read(JOURNAL))


def legacy_salary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the legacy salaries from their raw JSON and return the rows that changed."""
    repaired_df = repair_legacy_salaries(
        Inputs(spark, data_dir).working_copy(LEGACY_STATE)
    )
    return repaired_df.select("vacancy_id", *SALARY_COLUMNS, "old_salary_mid")


def status_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending edits into the status lookup and count the vacancies per entry."""
    inputs = Inputs(spark, data_dir)
    lookup_df = edit_status_map(
        inputs.working_copy(STATUS_MAP), inputs.read(STATUS_MAP_EDITS)
    )
    counts_df = count_vacancies_by_status(
        get_latest_versions(inputs.read(JOURNAL), [STATUS])
    )
    return lookup_df.join(
        counts_df, F.col("status_raw_norm") == F.col("status_key"), "left"
    ).select(
        *lookup_df.columns, F.zeroifnull("current_vacancy_count").alias("vacancy_count")
    )


def unmapped_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses missing from the lookup, which are treated as not active downstream."""
    inputs = Inputs(spark, data_dir)
    return find_unmapped_statuses(inputs.versions(STATUS), inputs.read(STATUS_MAP))
