"""Parse response pages into records and validate their required fields."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_fields import (
    to_text_array,
    parse_json_object,
    evaluate_once,
    with_struct_fields,
    unescape_lossy_numbers,
    escape_lossy_numbers,
)
from hirescope.functions.text import prefix_with_label, non_blank, non_empty
from hirescope.functions.times import parse_modified_at
from hirescope.functions.vacancy import region_norm
from hirescope.sources.schemas import RECORD_KEY

MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"

_RESULTS_SCHEMA = "results: struct<vacancies: array<string>>"
_ENVELOPE_SCHEMA = f"meta: map<string, variant>, {_RESULTS_SCHEMA}"
_WRAPPER_PREFIX = '{"vacancy":'
_RECORD_SCHEMA = "id: string, date_modify: string, region: struct<region_code: string>"
_PLAIN_OR_WRAPPED_SCHEMA = (
    f"struct<{_RECORD_SCHEMA}, vacancy: struct<{_RECORD_SCHEMA}>>"
)

# Maps required feed fields to validated columns, in the order they appear in `error_reason`.
_REQUIRED_FIELDS = {
    "id": "vacancy_id",
    "date_modify": "source_modified_at_raw",
    "region.region_code": "region_code_raw",
}


def extract_records(pages: DataFrame, *, keep_empty_pages: bool = False) -> DataFrame:
    """Deduplicate pages by run and page ID, then extract their records."""
    deduplicated = pages.dropDuplicates(["run_id", "page_id"])
    return unpack_pages(deduplicated, keep_empty_pages=keep_empty_pages)


def unpack_pages(pages: DataFrame, *, keep_empty_pages: bool = False) -> DataFrame:
    """Explode pages into one row per record, with the page's columns and the record's `position`.

    A record is an object in `results.vacancies`, optionally nested under a `vacancy` key.
    Non-object elements are skipped but still count towards positions. With `keep_empty_pages`,
    a page without records produces one row with a null position.
    """
    page_columns = [name for name in pages.columns if name != "body"]
    parsed = pages.withColumn(
        "page", parse_json_object(escape_lossy_numbers(F.col("body")), _ENVELOPE_SCHEMA)
    )
    total = F.try_element_at("page.meta", F.lit("total"))
    inline_fn = F.inline_outer if keep_empty_pages else F.inline
    elements = parsed.withColumns(
        {
            "page_readable": F.col("page").isNotNull(),
            "response_meta": unescape_lossy_numbers(F.to_json("page.meta")),
            "meta_total": F.when(
                F.schema_of_variant(total) == "BIGINT", total.try_cast("bigint")
            ),
        }
    ).select(
        *page_columns,
        F.col("run_id").alias("fetched_by"),
        "page_readable",
        "response_meta",
        "meta_total",
        inline_fn(
            _extract_object_elements(F.col("page.results.vacancies"), F.col("body"))
        ),
    )
    return _unwrap_records(elements)


def validate_records(records: DataFrame) -> DataFrame:
    """Add the version key, parsed timestamp, `is_valid` and rejection reason to extracted records.

    A missing modification time makes a record invalid, but an unparseable one does not.
    `is_valid` is null for the placeholder rows of empty pages.
    """
    missing_fields = (
        F.when(F.col(column).isNull(), name)
        for name, column in _REQUIRED_FIELDS.items()
    )
    reason = prefix_with_label(
        "missing required fields: ", non_empty(F.concat_ws(", ", *missing_fields))
    )
    is_record = F.col("position").isNotNull()
    is_rejected = F.col("error_reason").isNotNull()
    required_columns = {
        "vacancy_id": non_blank(F.col("record_id")),
        "source_modified_at_raw": non_blank(F.col("date_modify")),
        "source_modified_at": parse_modified_at(F.col("date_modify")),
        "region_code_raw": non_blank(F.col("record_region")),
    }
    validation_columns = {
        "is_valid": F.when(is_record, ~is_rejected),
        "error_type": F.when(is_rejected, MISSING_REQUIRED_FIELD),
    }
    return (
        records.withColumns(required_columns)
        .withColumn("error_reason", F.when(is_record, reason))
        .withColumns(validation_columns)
        .drop("record_id", "date_modify", "record_region")
    )


def parse_page_records(
    pages: DataFrame, *, keep_empty_pages: bool = False
) -> DataFrame:
    """Extract and validate the records in each page."""
    return validate_records(extract_records(pages, keep_empty_pages=keep_empty_pages))


def extract_record_metadata(pages: DataFrame, *columns: str) -> DataFrame:
    """Return selected `parse_page_records` columns, including empty pages, for payload-free counts.

    Deduplication runs after the projection so that page bodies are never shuffled.
    """
    records = validate_records(unpack_pages(pages, keep_empty_pages=True))
    return records.select(*RECORD_KEY, *columns).distinct()


def filter_source_window(
    records: DataFrame,
    window_from: datetime,
    window_to: datetime,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Filter to records modified within the inclusive window and, if given, to `regions`."""
    in_window = records.filter(
        F.col("source_modified_at").between(window_from, window_to)
    )
    if not regions:
        return in_window
    region_codes = [region_norm(F.lit(code)) for code in regions]
    return in_window.filter(region_norm(F.col("region_code_raw")).isin(region_codes))


def _extract_object_elements(elements: Column, body: Column) -> Column:
    """Return (`position`, `element`) structs for the array elements that are JSON objects.

    Objects are detected by their leading brace, but a string can also start with one. In that
    rare case, element types are read from a copy of the body with those strings' braces masked.
    """
    masked_body = F.regexp_replace(body, r'"(?:\{|\\u007[bB])', '"_')
    masked = F.from_json(masked_body, f"struct<{_RESULTS_SCHEMA}>")["results"][
        "vacancies"
    ]
    type_probes = F.when(
        body.contains('"{') | body.contains('"\\u007'), masked
    ).otherwise(elements)
    objects = F.zip_with(
        elements,
        type_probes,
        lambda text, probe: F.when(probe.like("{%"), unescape_lossy_numbers(text)),
    )
    indexed = F.transform(
        objects,
        lambda text, index: F.struct(index.alias("position"), text.alias("element")),
    )
    return F.filter(indexed, lambda pair: pair["element"].isNotNull())


def _unwrap_records(elements: DataFrame) -> DataFrame:
    """Replace each `element` with its record's required fields and full JSON `payload`.

    Elements are compact JSON, so a record in a simple wrapper is extracted as a substring to
    avoid reserialising it. Only the remaining elements are parsed as both plain and wrapped.
    """
    element, form = F.col("element"), F.col("form")
    start = len(_WRAPPER_PREFIX) + 1
    inner_bytes = element.cast("binary").substr(
        F.lit(start), F.octet_length(element) - start
    )
    inner_json = F.when(element.startswith(_WRAPPER_PREFIX), inner_bytes.cast("string"))

    def extract_fields(record: Column, record_form: Column) -> Column:
        parents = {"id": record, "date_modify": record, "region_code": record["region"]}
        fields = [(name, parent[name]) for name, parent in parents.items()]
        return F.struct(to_text_array(fields, "element"), record_form.alias("form"))

    def extract_plain_or_wrapped(parsed: Column) -> Column:
        record_form = F.when(parsed["vacancy"].isNotNull(), "member").otherwise("bare")
        return extract_fields(
            F.coalesce(parsed["vacancy"], parsed.dropFields("vacancy")), record_form
        )

    record = F.coalesce(
        parse_json_object(
            inner_json,
            _RECORD_SCHEMA,
            lambda parsed: extract_fields(parsed, F.lit("cut out")),
        ),
        evaluate_once(
            F.from_json(element, _PLAIN_OR_WRAPPED_SCHEMA), extract_plain_or_wrapped
        ),
    )
    vacancy_json = F.from_json(element, "vacancy string")["vacancy"]
    payload = (
        F.when(form == "cut out", inner_json)
        .when(form == "member", vacancy_json)
        .otherwise(element)
    )
    return (
        with_struct_fields(
            elements, record, ["record_id", "date_modify", "record_region"]
        )
        .withColumn("payload", payload)
        .drop("element", "form")
    )
