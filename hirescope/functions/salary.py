"""Parse salary bounds and currencies from free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import MONEY_TYPE
from hirescope.functions.text import or_unknown

SALARY_COLUMNS = ("salary_from", "salary_to", "salary_mid", "currency")
ROUBLE = "RUB"

# Currency aliases used in the feed, uppercased and stripped of non-alphanumeric characters.
CURRENCY_ALIASES = {
    "RUB": ("RUB", "RUR", "РУБ", "РУБЛЬ", "РУБЛЕЙ"),
    "USD": ("USD", "ДОЛЛАР", "ДОЛЛАРОВ"),
    "EUR": ("EUR", "ЕВРО"),
}

# Monthly rouble amounts outside this range are treated as data entry or parsing errors.
PLAUSIBLE_ROUBLE_RANGE = (5_000, 1_000_000)

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_salary_bound(text: Column, *, whole_only: bool = False) -> Column:
    """Parse the first number in the text, keeping its sign; return null if missing or on overflow.

    With `whole_only`, a number with a fractional part also yields null.
    """
    number = F.regexp_extract(text, _NUMBER_PATTERN, 0)
    if whole_only:
        number = F.when(~number.contains("."), number)
    return number.try_cast(MONEY_TYPE)


def with_salary(
    df: DataFrame,
    raw_min: Column,
    raw_max: Column,
    currency: Column,
    *,
    whole_only: bool = False,
) -> DataFrame:
    """Derive the four salary columns from the raw bound and currency strings.

    Negative bounds become null and reversed bounds are swapped. If only one bound is present, it
    stays in its column and is used as the midpoint. No currency conversion is applied.
    """
    low = F.col("salary_from")
    high = F.col("salary_to")
    currency_alias = F.col("currency")
    currency_code = or_unknown(currency_alias)
    for iso_code, aliases in CURRENCY_ALIASES.items():
        currency_code = F.when(currency_alias.isin(*aliases), iso_code).otherwise(
            currency_code
        )
    parsed_cols = {
        "salary_from": parse_salary_bound(raw_min, whole_only=whole_only),
        "salary_to": parse_salary_bound(raw_max, whole_only=whole_only),
        "currency": F.upper(F.regexp_replace(currency, r"[^\p{L}\p{N}]", "")),
    }
    non_negative_cols = {
        "salary_from": F.when(low >= 0, low),
        "salary_to": F.when(high >= 0, high),
    }
    normalised_cols = {
        "salary_from": F.when(low > high, high).otherwise(low),
        "salary_to": F.when(low > high, low).otherwise(high),
        "salary_mid": F.coalesce(((low + high) / 2).cast(MONEY_TYPE), low, high),
        "currency": currency_code,
    }
    return (
        df.withColumns(parsed_cols)
        .withColumns(non_negative_cols)
        .withColumns(normalised_cols)
    )


def pack_salary(
    raw_min: Column, raw_max: Column, salary_text: Column, currency: Column
) -> Column:
    """Serialise the raw salary strings to a JSON object, omitting null fields."""
    salary_struct = F.struct(
        raw_min.alias("salary_min"),
        raw_max.alias("salary_max"),
        salary_text.alias("salary_text"),
        currency.alias("currency"),
    )
    return F.to_json(salary_struct, {"ignoreNullFields": "true"})


def has_plausible_rouble_salary() -> Column:
    """Check whether `salary_mid` is a rouble amount in the range accepted for model training."""
    return (F.col("currency") == ROUBLE) & F.col("salary_mid").between(
        *PLAUSIBLE_ROUBLE_RANGE
    )
