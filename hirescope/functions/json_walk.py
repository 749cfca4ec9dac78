"""Arrow-batched Python functions for hashing and profiling entire JSON documents.

Built-in functions can only access paths of a known depth, and Spark's variant type serialises
1.0 as 1, which would change digests.
"""

import hashlib
import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Without this limit, a few bytes of input could expand to an unbounded number of zeros.
_MAX_EXPANDED_EXPONENT = 9999
# With traps disabled, an exponent outside Decimal's range yields NaN instead of raising.
_LENIENT_DECIMAL_CONTEXT = Context(traps=[])


def payload_digest(payload: Column) -> Column:
    """Return the hex SHA-256 of the canonical JSON, independent of key order and formatting."""
    return F.pandas_udf(_hash_payloads, "string")(payload)


def count_field_types(df: DataFrame, group_col: str, json_col: str) -> DataFrame:
    """Count documents by group, `field_path` and `json_type`.

    Nested objects are traversed to any depth; arrays are not traversed. Every document, valid
    or malformed, also counts towards a group total row with a null path and type.
    """

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            decode_schema = _make_schema_decoder()
            field_counts = Counter()
            schema_counts = Counter(
                zip(batch[group_col], map(decode_schema, batch[json_col]))
            )
            for (group_key, doc_schema), count in schema_counts.items():
                for path, json_type in {(None, None), *_iter_field_types(doc_schema)}:
                    field_counts[group_key, path, json_type] += count
            yield pd.DataFrame(
                [(*field_key, count) for field_key, count in field_counts.items()]
            )

    group_type = df.schema[group_col].dataType.simpleString()
    output_schema = f"{group_col} {group_type}, field_path string, json_type string, row_count bigint"
    return (
        df.select(group_col, json_col)
        .mapInPandas(count_batches, output_schema)
        .groupBy(group_col, "field_path", "json_type")
        .agg(F.sum("row_count").alias("row_count"))
    )


def canonicalise_json(text: str) -> str:
    """Return compact JSON with sorted keys, minimal escaping and decimals in plain notation."""
    return _encode(json.loads(text, parse_float=_parse_float_lossless))


def _hash_payloads(payloads: pd.Series) -> pd.Series:
    def hash_payload(text: str) -> str:
        return hashlib.sha256(
            canonicalise_json(text).encode("utf-8", "surrogatepass")
        ).hexdigest()

    return payloads.map(hash_payload, na_action="ignore")


def _parse_float_lossless(token: str) -> float | Decimal:
    """Parse the token as a float if it round-trips in plain notation, otherwise as a Decimal."""
    value = float(token)
    return (
        value
        if repr(value) == token and "e" not in token
        else Decimal(token, _LENIENT_DECIMAL_CONTEXT)
    )


def _encode(value: object) -> str:
    try:
        return json.dumps(
            value, sort_keys=True, ensure_ascii=False, separators=(",", ":")
        )
    except TypeError:
        # json.dumps cannot serialise Decimals, so encode them and their containers manually.
        if isinstance(value, dict):
            members = (f"{_encode(key)}:{_encode(value[key])}" for key in sorted(value))
            return "{" + ",".join(members) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(_encode, value)) + "]"
        if abs(value.adjusted()) > _MAX_EXPANDED_EXPONENT:
            return str(value)
        integer_part, _, fractional_part = f"{value:f}".partition(".")
        return f"{integer_part}.{fractional_part.rstrip('0') or '0'}"


_JSON_TYPES = {
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _make_schema_decoder() -> Callable[[str | None], tuple]:
    """Return a function that infers a JSON string's schema as nested (name, type or schema) pairs.

    Most documents share a schema, so paths are enumerated once per schema, not once per document.
    """

    def infer_schema(pairs: list) -> tuple:
        return tuple(
            [(name, _JSON_TYPES.get(type(value), value)) for name, value in pairs]
        )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(
        object_pairs_hook=infer_schema, parse_constant=reject_constant
    )

    def decode_schema(text: str | None) -> tuple:
        try:
            schema = decoder.decode(text or "")
        except (ValueError, RecursionError):
            return ()
        return schema if isinstance(schema, tuple) else ()

    return decode_schema


def _iter_field_types(schema: tuple) -> Iterator[tuple[str, str]]:
    stack = [("", schema)]
    while stack:
        prefix, fields = stack.pop()
        for name, field_type in dict(fields).items():
            if isinstance(field_type, tuple):
                stack.append((f"{prefix}{name}.", field_type))
            yield prefix + name, (
                "object" if isinstance(field_type, tuple) else field_type
            )
