"""Value constraints and key uniqueness checks, which file-based tables do not enforce.

A rule set maps each rule name to a condition that is true for violating rows. As in SQL, a
condition that evaluates to null is not a violation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirescope.functions.text import non_null_array

Rules = Mapping[str, Column]


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a rule."""


def violated_rules(rules: Rules) -> Column:
    """Return an array column with the names of the rules each row violates."""
    return non_null_array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate no rules."""
    for is_violated in rules.values():
        df = df.filter(~is_violated.eqNullSafe(True))
    return df


def find_violations(df: DataFrame, key: str, rules: Rules) -> DataFrame:
    """Return one (`row_key`, `rule_name`) row per violation."""
    return df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(violated_rules(rules)).alias("rule_name"),
    )


def count_violations(df: DataFrame, rules: Rules, *extra_aggs: Column) -> DataFrame:
    """Return a single row with `total_rows`, a violation count per rule and any `extra_aggs`."""
    counts = (
        F.count_if(is_violated).alias(name) for name, is_violated in rules.items()
    )
    return df.agg(F.count("*").alias("total_rows"), *counts, *extra_aggs)


def enforce_rules(df: DataFrame, rules: Rules, *extra_aggs: Column) -> Row:
    """Raise `ConstraintError` on any violation; otherwise return the `count_violations` row."""
    counts = count_violations(df, rules, *extra_aggs).first()
    if violations := [
        f"{name} ({counts[name]} rows)" for name in rules if counts[name]
    ]:
        raise ConstraintError("broken rules: " + ", ".join(violations))
    return counts


def audit_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row of exact duplicate-key statistics."""
    rows_per_key = F.col("count")
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.zeroifnull(F.sum(rows_per_key)).alias("total_rows"),
            F.count("*").alias("distinct_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.zeroifnull(F.max(rows_per_key)).alias("max_rows_per_key"),
        )
    )
