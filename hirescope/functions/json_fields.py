"""Extract fields from untrusted JSON strings with one parse per document."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce
from operator import getitem
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubt",
}
# Random, so that input documents cannot forge the marker.
_NUMBER_MARKER = token_hex(12)

_SCIENTIFIC_PATTERN = r"\A-?[0-9]\.[0-9]+E-?[0-9]+\z"
_FORMATTED_DOUBLE_PATTERN = r'\A(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z'
# Matches a complete JSON number with too many digits, or too large an exponent, to fit a double safely.
_LOSSY_NUMBER_PATTERN = (
    r"(?=-?[0-9.]{17}|-?[0-9.]++[eE][+-]?[0-9]{3})"
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)
_UP_TO_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LOSSY_NUMBER_PATTERN})[0-9-][0-9.eE+-]*+)*+)'
    rf"({_LOSSY_NUMBER_PATTERN})"
)
_MAX_EXPANDED_EXPONENT = 9999


def with_json_fields(
    df: DataFrame,
    json_col: str,
    paths: Mapping[str, str],
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one column per entry in `paths` (column name to dotted path) from a JSON column.

    Fields are strings unless overridden in `types`. JSON nulls, missing paths, paths through
    a non-object and malformed JSON all yield null.
    """
    fields = tuple(
        (name, path, (types or {}).get(name)) for name, path in paths.items()
    )
    string_cols = [name for name, _, data_type in fields if not data_type]
    return with_struct_fields(df, _parse_fields(json_col, fields), string_cols)


def parse_json_object(
    text: Column,
    fields_ddl: str,
    project: Callable[[Column], Column] = lambda parsed: parsed,
) -> Column:
    """Parse a JSON object into a struct with schema `fields_ddl` and apply `project` to it.

    A field with a mismatched type becomes null without affecting other fields. Return null
    unless the entire input is one well-formed object; malformed JSON yields no partial results.
    """
    # Spark stops parsing after the first value, so wrap the input between two sentinels. Trailing
    # content, or input that closes the wrapper early, displaces a sentinel and can be detected.
    sentinel = f'{{"frame_mark":"{_NUMBER_MARKER}"}}'
    wrapped_json = F.concat(
        F.lit(f'{{"value":[{sentinel},'), text, F.lit(f",{sentinel}]}}")
    )
    schema = f"value array<struct<{fields_ddl}, frame_mark: string>>, doubt string"

    def unwrap_if_valid(wrapper: Column) -> Column:
        # Spark flags both type mismatches and syntax errors as corrupt; reparse just those to tell which.
        corrupt_record = wrapper["doubt"]
        values = wrapper["value"]
        reparsed = F.from_json(
            corrupt_record,
            "doubt string, value array<struct<frame_mark: string>>",
            _STRICT_JSON_OPTIONS,
        )
        markers = F.when(corrupt_record.isNull(), values["frame_mark"]).otherwise(
            reparsed["value"]["frame_mark"]
        )
        is_well_formed = evaluate_once(
            markers,
            lambda m: (F.size(m) == 3)
            & (m[0] == _NUMBER_MARKER)
            & (m[2] == _NUMBER_MARKER),
        )
        parsed = F.get(values, 1)
        return F.when(is_well_formed & parsed.isNotNull(), project(parsed))

    return evaluate_once(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def escape_lossy_numbers(document: Column) -> Column:
    """Escape JSON numbers that could lose precision as doubles into marker-delimited strings."""
    escaped = F.regexp_replace(
        document,
        _UP_TO_LOSSY_NUMBER_PATTERN,
        f'$1"<{_NUMBER_MARKER}$2>{_NUMBER_MARKER}"',
    )
    return F.when(
        document.rlike(rf"[:\[,]\s*+{_LOSSY_NUMBER_PATTERN}"), escaped
    ).otherwise(document)


def unescape_lossy_numbers(document: Column) -> Column:
    """Restore the original number literals in JSON escaped by `escape_lossy_numbers`."""
    return F.replace(
        F.replace(document, F.lit(f'"<{_NUMBER_MARKER}')), F.lit(f'>{_NUMBER_MARKER}"')
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def to_text_array(fields: Sequence[tuple[str, Column]], json_col: str) -> Column:
    """Build a `texts` array from parsed (name, value) fields, with numbers in plain notation.

    Spark parses fractional numbers as doubles, which loses precision and formats 12345678.5 as
    1.23456785E7. Such numbers are recovered from `json_col` and expanded to plain notation,
    unless the document contains the same text as a string literal.
    """

    def restore_precision(value: Column, field_pattern: Column) -> Column:
        quoted = F.concat(F.lit('"'), value, F.lit('"'))
        is_number = value.rlike(_FORMATTED_DOUBLE_PATTERN) & (
            ~value.rlike(_SCIENTIFIC_PATTERN) | ~F.contains(json_col, quoted)
        )
        double_value = F.btrim(value, F.lit('"')).try_cast("double")
        source_literals = F.filter(
            F.regexp_extract_all(json_col, field_pattern),
            lambda text: text.try_cast("double") == double_value,
        )
        number = evaluate_once(
            F.coalesce(F.get(source_literals, 0), value), plain_digits
        )
        return F.when(is_number, number).otherwise(value)

    if not fields:
        return F.array().alias("texts")
    patterns = "\n".join(
        rf'"\Q{name}\E"\s*+:\s*+({_LOSSY_NUMBER_PATTERN})' for name, _ in fields
    )
    values = F.array(*(value for _, value in fields))
    return F.zip_with(values, F.split(F.lit(patterns), "\n"), restore_precision).alias(
        "texts"
    )


def plain_digits(number: Column) -> Column:
    """Convert a JSON number string to plain notation, unless its exponent is too large to expand."""
    expand_exponent_sql = f"""parts -> if(
        abs(try_cast(get(parts, 1) as double)) <= {_MAX_EXPANDED_EXPONENT},
        if(parts[0] like '-%', '-', '') || regexp_replace(
            overlay(
                repeat('0', 1 - int(parts[1])) || translate(parts[0], '-.', '')
                    || repeat('0', 1 + int(parts[1])),
                '.',
                1 + length(replace(substring_index(parts[0], '.', 1), '-'))
                    + greatest(int(parts[1]), 1),
                0),
            '^0+(?=[0-9])|(?<=[1-9]|[.]0)0++$', ''),
        null)"""
    expanded = F.call_function(
        "transform", F.array(F.split(number, "[eE]")), F.expr(expand_exponent_sql)
    )
    return F.coalesce(expanded[0], number)


def with_struct_fields(
    df: DataFrame, struct: Column, string_cols: Iterable[str]
) -> DataFrame:
    """Flatten an expensive struct expression, unpacking its `texts` array into `string_cols`.

    Catalyst inlines a projected expression into every downstream filter on it, which would
    reparse the JSON each time. A single-row generator acts as an optimisation barrier.
    """
    string_exprs = {
        name: F.get("texts", index) for index, name in enumerate(string_cols)
    }
    return (
        df.select("*", F.inline(F.array(struct)))
        .withColumns(string_exprs)
        .drop("texts")
    )


def extract_string_elements(variant: Column) -> Column:
    """Return the string elements of a variant array, or an empty array for any other value."""
    elements = F.try_variant_get(variant, "$", "array<variant>")
    string_variants = F.filter(
        elements, lambda element: F.schema_of_variant(element) == "STRING"
    )
    strings = F.transform(string_variants, lambda element: element.cast("string"))
    return F.coalesce(strings, F.array().cast("array<string>"))


# Cached: building the expression takes hundreds of JVM calls, and streams need it every micro-batch.
@cache
def _parse_fields(
    json_col: str, fields: tuple[tuple[str, str, str | None], ...]
) -> Column:
    schema_tree: dict = {}
    for _, path, data_type in fields:
        *parents, leaf = path.split(".")
        node = reduce(
            lambda subtree, parent: subtree.setdefault(parent, {}), parents, schema_tree
        )
        node[leaf] = data_type or "string"

    def project_fields(parsed: Column) -> Column:
        string_fields, typed_fields = [], []
        for name, path, data_type in fields:
            value = reduce(getitem, path.split("."), parsed)
            if data_type:
                typed_fields.append(value.alias(name))
            else:
                string_fields.append((path.rpartition(".")[2], value))
        return F.struct(to_text_array(string_fields, json_col), *typed_fields)

    return parse_json_object(
        F.col(json_col), _build_fields_ddl(schema_tree), project_fields
    )


def _build_fields_ddl(schema_tree: Mapping) -> str:
    return ", ".join(
        f"`{name}`: {node if isinstance(node, str) else f'struct<{_build_fields_ddl(node)}>'}"
        for name, node in schema_tree.items()
    )
