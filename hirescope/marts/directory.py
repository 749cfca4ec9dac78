"""Employer directory: a dimension table for the employer keys used in the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_fields import plain_digits
from hirescope.functions.text import non_empty
from hirescope.functions.vacancy import is_unknown_employer
from hirescope.operators.latest import latest_per_key
from hirescope.sources.schemas import EMPLOYER_DIRECTORY
from hirescope.sources.scratch import materialize
from hirescope.state.attributes import EMPLOYER, REGION, STATUS, Attribute
from hirescope.state.versions import VERSION_ORDER, get_all_versions, with_status

_TEXT_FIELD_PATHS = {
    "employer_name": "company.name",
    "ogrn": "company.ogrn",
    "kpp": "company.kpp",
    "url": "company.url",
}
_DETAIL_FIELD_PATHS = {**_TEXT_FIELD_PATHS, "is_agency": "company.hr-agency"}


def build_employer_directory(
    journal_df: DataFrame, status_map_df: DataFrame
) -> DataFrame:
    """Return each known employer's details, first/last seen times, and vacancy and region counts.

    Each detail takes its latest non-null value, so a null never overwrites a known value.
    Rows are partially aggregated before each shuffle to handle employers with many versions.
    """
    details = Attribute(
        _DETAIL_FIELD_PATHS, types=dict.fromkeys(_DETAIL_FIELD_PATHS, "variant")
    )
    parsed_df = with_status(
        get_all_versions(journal_df, [REGION, EMPLOYER, STATUS, details]), status_map_df
    )
    is_agency = F.when(
        F.schema_of_variant("is_agency") == "BOOLEAN", F.col("is_agency")
    )
    versions_df = materialize(
        parsed_df.select(
            *("employer_key", "vacancy_id", "region_norm", "is_active", *VERSION_ORDER),
            *(_json_scalar_text(F.col(name)).alias(name) for name in _TEXT_FIELD_PATHS),
            is_agency.cast("boolean").alias("is_agency"),
        )
    )
    latest_df = latest_per_key(versions_df, ["vacancy_id"], VERSION_ORDER)
    by_employer = versions_df.filter(
        ~is_unknown_employer(F.col("employer_key"))
    ).groupBy("employer_key")
    sort_key = F.struct(*VERSION_ORDER)
    count_dfs = (
        by_employer.agg(F.count_distinct("vacancy_id").alias("vacancy_count")),
        by_employer.agg(F.count_distinct("region_norm").alias("region_count")),
        latest_df.groupBy("employer_key").agg(
            F.count_if("is_active").alias("active_vacancies")
        ),
    )
    directory_df = by_employer.agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in _DETAIL_FIELD_PATHS
        ),
        F.min("event_at").alias("first_seen_at"),
        F.max("event_at").alias("last_seen_at"),
    )
    for count_df in count_dfs:
        directory_df = directory_df.join(count_df, "employer_key", "left")
    return EMPLOYER_DIRECTORY.conform(directory_df.fillna(0, "active_vacancies"))


def _json_scalar_text(value: Column) -> Column:
    """Convert a JSON string or number to trimmed text; return null if empty or of another type."""
    variant_type = F.schema_of_variant(value)
    text = value.cast("string")
    is_number = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(variant_type == "STRING", non_empty(F.trim(text))).when(
        is_number, plain_digits(text)
    )
