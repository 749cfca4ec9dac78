"""Maintain the lookup table that maps raw status texts to normalised statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import UNKNOWN
from hirescope.functions.vacancy import STATUSES
from hirescope.operators.broadcasts import broadcast_if_small
from hirescope.operators.checks import Rules, filter_valid_rows
from hirescope.operators.latest import latest_per_key
from hirescope.sources.schemas import STATUS_MAP_EDITS
from hirescope.sources.scratch import materialize
from hirescope.state.versions import VERSION_ORDER

# Status texts used to seed a new status map, keyed by (`status_norm`, `is_active`).
DEFAULT_STATUS_TEXTS = {
    ("ACTIVE", True): (
        "active",
        "активна",
        "актуальна",
        "опубликована",
        "размещена",
        "открыта",
    ),
    ("INACTIVE", False): (
        "inactive",
        "закрыта",
        "снята",
        "в архиве",
        "архив",
        "приостановлена",
    ),
    ("UNKNOWN", None): ("unknown",),
}


def build_default_edits(spark: SparkSession) -> DataFrame:
    """Build the edits that seed a status map with `DEFAULT_STATUS_TEXTS`."""
    entries = [
        (text, *status)
        for status, texts in DEFAULT_STATUS_TEXTS.items()
        for text in texts
    ]
    rows = [(edit_id, *entry) for edit_id, entry in enumerate(entries)]
    return spark.createDataFrame(rows, STATUS_MAP_EDITS.ddl)


def status_map_rules() -> Rules:
    """Return the validation rules for status map entries."""
    return {"status_norm_domain": ~F.col("status_norm").isin(*STATUSES)}


def apply_edits(status_map: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest valid edit per key into the status map and add `change_kind`."""
    key = "status_raw_norm"
    mapping = F.struct("status_norm", "is_active")
    latest_edits = latest_per_key(
        filter_valid_rows(edits, status_map_rules()), [key], ["edit_id"]
    )
    stored, edited = F.col("stored"), F.col("edited")
    change_kind = (
        F.when(stored.isNull(), "inserted")
        .when(edited != stored, "updated")
        .otherwise("unchanged")
    )
    return (
        status_map.select(key, mapping.alias("stored"))
        .join(latest_edits.select(key, mapping.alias("edited")), key, "full")
        .select(
            key,
            F.coalesce(edited, stored).alias("meaning"),
            change_kind.alias("change_kind"),
        )
        .select(key, "meaning.*", "change_kind")
    )


def find_changed_mappings(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return each `status_key` whose mapping changed, with its new values and `activity_changed`.

    Unmapped keys default to unknown, so explicitly mapping one to unknown is not a change.
    """
    previous = old_map.toDF("status_raw_norm", "old_norm", "was_active")
    activity_changed = ~F.col("is_active").eqNullSafe(F.col("was_active"))
    return (
        new_map.join(previous, "status_raw_norm", "left")
        .filter(
            activity_changed
            | (F.col("status_norm") != F.coalesce("old_norm", F.lit(UNKNOWN)))
        )
        .withColumns(
            {
                "status_key": F.col("status_raw_norm"),
                "activity_changed": activity_changed,
            }
        )
        .select("status_key", "status_norm", "is_active", "activity_changed")
    )


def count_vacancies_by_status(latest_versions: DataFrame) -> DataFrame:
    """Count the latest vacancy versions per `status_key`."""
    return latest_versions.groupBy("status_key").agg(
        F.count("*").alias("current_vacancy_count")
    )


def find_unmapped_statuses(versions: DataFrame, status_map: DataFrame) -> DataFrame:
    """Return unmapped status keys with their occurrence counts and first and last ingest times."""
    statuses = materialize(versions.select("vacancy_id", *VERSION_ORDER, "status_key"))
    current_counts = count_vacancies_by_status(
        latest_per_key(statuses, ["vacancy_id"], VERSION_ORDER)
    )
    join_condition = F.col("status_key") == F.col("status_raw_norm")
    occurrences = (
        statuses.join(broadcast_if_small(status_map), join_condition, "left_anti")
        .groupBy("status_key")
        .agg(
            F.count("*").alias("version_count"),
            F.count_distinct("vacancy_id").alias("vacancy_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return occurrences.join(current_counts, "status_key", "left").select(
        "status_key",
        "version_count",
        "vacancy_count",
        F.zeroifnull("current_vacancy_count").alias("current_vacancy_count"),
        "first_ingested_at",
        "last_ingested_at",
    )
