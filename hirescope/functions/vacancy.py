"""Normalisation of a vacancy's region, profession, employer and status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import first_non_empty, folded, or_unknown

UNKNOWN_EMPLOYER_PREFIX = "UNKNOWN_EMPLOYER:"
STATUSES = ("ACTIVE", "INACTIVE", "UNKNOWN")


def region_norm(text: Column) -> Column:
    """Return a numeric code's first two digits, other text uppercased, or 'UNKNOWN' if missing."""
    trimmed = F.trim(text)
    is_numeric_code = trimmed.rlike(r"\A[0-9]{2,}\z")
    return F.when(is_numeric_code, F.substring(trimmed, 1, 2)).otherwise(
        F.upper(or_unknown(trimmed))
    )


def state_profession(specialisation: Column, title: Column) -> Column:
    """Derive the state table profession, using `title` if `specialisation` is null or empty."""
    return or_unknown(F.trim(first_non_empty(specialisation, title)))


def snapshot_profession(specialisation: Column, title: Column) -> Column:
    """Derive the mart profession, using `title` only if `specialisation` is null."""
    return or_unknown(F.trim(F.coalesce(specialisation, title)))


def employer_key(vacancy_id: Column, *identifiers: Column) -> Column:
    """Return the first non-empty identifier, falling back to a per-vacancy placeholder key."""
    return F.coalesce(
        first_non_empty(*identifiers),
        F.concat(F.lit(UNKNOWN_EMPLOYER_PREFIX), vacancy_id),
    )


def is_unknown_employer(key: Column) -> Column:
    """Check whether the key is a placeholder for a vacancy with no employer identifier."""
    return key.startswith(UNKNOWN_EMPLOYER_PREFIX)


def status_key(status: Column) -> Column:
    """Normalise a status string to its lookup key in the status map."""
    return folded(or_unknown(status))


def is_active() -> Column:
    """Check whether `is_active` is true, treating null (unknown status) as false."""
    return F.col("is_active").eqNullSafe(True)
