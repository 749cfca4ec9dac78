"""Helpers for normalising null, blank and inconsistently formatted strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace-only strings."""
    return F.when(text != "", text)


def non_blank(text: Column) -> Column:
    """Return the untrimmed string, or null if it is empty or contains only Unicode whitespace."""
    return F.when(text.rlike(r"\P{IsWhite_Space}"), text)


def first_non_empty(*cols: Column) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*map(non_empty, cols))


def or_unknown(text: Column) -> Column:
    """Replace null or empty strings with 'UNKNOWN'."""
    return F.when(text != "", text).otherwise(UNKNOWN)


def folded(text: Column) -> Column:
    """Trim and lowercase a string for use as a lookup key."""
    return F.lower(F.trim(text))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens; return an empty array for null."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercase_text, F.lit(r"[\p{L}\p{N}]+"), 0)


def non_null_array(*cols: Column) -> Column:
    """Build an array of the non-null values, preserving their order."""
    return F.array_compact(F.array(*cols))


def format_summary_line(*cols: Column) -> Column:
    """Join strings and string arrays with '; ', skipping nulls; return null for an empty result."""
    return F.nullif(F.concat_ws("; ", *cols), F.lit(""))


def prefix_with_label(label: str, value: Column) -> Column:
    """Cast the value to a string and prepend the label; return null if the value is null."""
    return F.concat(F.lit(label), value.cast("string"))
