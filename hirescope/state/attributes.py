"""Vacancy version attributes: the payload fields each one reads and the columns it derives.

Payload parsing dominates the cost of most jobs, and Catalyst cannot prune a JSON schema
through the downstream transformations, so each job declares the attributes it needs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions import vacancy
from hirescope.functions.salary import pack_salary, with_salary
from hirescope.functions.text import UNKNOWN, first_non_empty, non_empty, or_unknown


@dataclass(frozen=True, eq=False)
class Attribute:
    """A mapping of column names to payload paths, plus a transform that adds derived columns.

    Fields are parsed as strings unless overridden in `types`.
    """

    fields: Mapping[str, str]
    derive: Callable[[DataFrame], DataFrame] = lambda versions: versions
    types: Mapping[str, str] = field(default_factory=dict)


def _with_region(versions: DataFrame) -> DataFrame:
    region_raw = F.coalesce(
        "region_code_raw", "region_code", "region_name", F.lit(UNKNOWN)
    )
    return versions.withColumns(
        {"region_raw": region_raw, "region_norm": vacancy.region_norm(region_raw)}
    )


def _with_profession(versions: DataFrame) -> DataFrame:
    specialisation = F.col("specialisation")
    title = F.col("job_name")
    return versions.withColumns(
        {
            "title": non_empty(title),
            "profession_raw": or_unknown(first_non_empty(specialisation, title)),
            "profession_norm": vacancy.state_profession(specialisation, title),
            "snapshot_profession": vacancy.snapshot_profession(specialisation, title),
        }
    )


def _with_employer(versions: DataFrame) -> DataFrame:
    key = vacancy.employer_key(F.col("vacancy_id"), *map(F.col, EMPLOYER.fields))
    return versions.withColumn("employer_key", key)


def _with_status_key(versions: DataFrame) -> DataFrame:
    status_raw = F.col("status_raw")
    return versions.withColumns(
        {
            "status_raw": or_unknown(status_raw),
            "status_key": vacancy.status_key(status_raw),
        }
    )


def _with_salary(versions: DataFrame) -> DataFrame:
    lower = F.col("salary_min")
    upper = F.col("salary_max")
    currency = F.coalesce("currency_text", "currency_code")
    salary_raw = pack_salary(lower, upper, F.col("salary_text"), currency)
    return with_salary(
        versions.withColumn("salary_raw", salary_raw), lower, upper, currency
    )


REGION = Attribute(
    {"region_code": "region.region_code", "region_name": "region.name"}, _with_region
)
PROFESSION = Attribute(
    {"job_name": "job-name", "specialisation": "category.specialisation"},
    _with_profession,
)
# Identifiers are listed in order of precedence.
EMPLOYER = Attribute(
    {
        "company_inn": "company.inn",
        "company_code": "company.companycode",
        "company_id": "company.id",
    },
    _with_employer,
)
STATUS = Attribute({"status_raw": "status"}, _with_status_key)
SALARY = Attribute(
    {
        "salary_min": "salary_min",
        "salary_max": "salary_max",
        "salary_text": "salary",
        "currency_text": "currency",
        "currency_code": "currencyCode",
    },
    _with_salary,
)
# All attributes stored in the state table and the marts.
STANDARD_ATTRIBUTES = (REGION, PROFESSION, EMPLOYER, STATUS, SALARY)

SKILLS = Attribute({"skills": "skills"}, types={"skills": "variant"})
DESCRIPTION = Attribute({"duty": "duty", "requirements": "requirements"})
EMPLOYMENT_TERMS = Attribute(
    {
        "schedule": "schedule",
        "employment": "employment",
        "education": "requirement.education",
        "experience": "requirement.experience",
        "agency": "company.hr-agency",
    }
)
