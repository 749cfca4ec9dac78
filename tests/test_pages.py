"""Test record extraction and payload hashing against Python's built-in JSON parser."""

import hashlib
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from hirescope.ingest.journal import compute_fingerprints
from hirescope.ingest.pages import parse_page_records
from hirescope.plans.ingest import page_records_extract, payload_fingerprints
from hirescope.sources.schemas import API_PAGES
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    utc_time,
    make_df,
    make_page,
    make_record,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, sample_tables, tmp_path):
    if request.param == "sample":
        return sample_tables / "sf0.01"
    return write_tables(tmp_path, generate_edge_case_tables(seed=2))


def get_nested_field(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def text(value):
    return None if value is None else str(value)


def reference_page_records(
    data_dir,
) -> dict[tuple[int, int], tuple[dict, int | None, dict]]:
    """Map each (page_id, position) to its page row, the page's reported total and the record."""
    records = {}
    for page in pq.read_table(data_dir / "api_pages.parquet").to_pylist():
        try:
            body = json.loads(page["body"] or "")
        except ValueError:
            continue
        elements = get_nested_field(body, "results", "vacancies")
        total = get_nested_field(body, "meta", "total")
        for position, element in enumerate(
            elements if isinstance(elements, list) else []
        ):
            if isinstance(element, dict):
                nested_record = element.get("vacancy")
                records[page["page_id"], position] = (
                    page,
                    total if type(total) is int else None,
                    nested_record if isinstance(nested_record, dict) else element,
                )
    return records


def test_extracts_every_record_with_full_payload(spark, folder):
    extracted = collect_sorted_rows(page_records_extract(spark, str(folder)))
    expected = [
        (
            *key,
            *(page[name] for name in ("run_id", "fetched_at", "source_system")),
            total,
            text(record.get("id")),
            text(record.get("date_modify")),
            record,
        )
        for key, (page, total, record) in sorted(reference_page_records(folder).items())
    ]
    assert [(*row[:-1], json.loads(row[-1])) for row in extracted] == expected


def test_fingerprints(spark, folder):
    valid_rows = []
    digests_by_version = defaultdict(set)
    for key, (page, _, record) in sorted(reference_page_records(folder).items()):
        required_paths = (["id"], ["date_modify"], ["region", "region_code"])
        required_values = [
            text(get_nested_field(record, *path)) for path in required_paths
        ]
        if all(value and value.strip() for value in required_values):
            canonical_json = json.dumps(
                record, sort_keys=True, ensure_ascii=False, separators=",:"
            )
            digest = hashlib.sha256(canonical_json.encode()).hexdigest()
            version_key = (page["source_system"], *required_values[:2])
            digests_by_version[version_key].add(digest)
            valid_rows.append(((*key, required_values[0], digest), version_key))
    expected = [
        (*row, len(digests_by_version[version_key])) for row, version_key in valid_rows
    ]
    assert max(map(len, digests_by_version.values())) > 1
    assert collect_sorted_rows(payload_fingerprints(spark, str(folder))) == expected


def test_rejected_records_report_missing_fields(spark):
    page = make_page(
        1,
        make_record("a", utc_time(1)),
        make_record("b", utc_time(1), date_modify="yesterday"),
        make_record("c", utc_time(1), region=None),
        {"id": " "},
    )
    records_df = parse_page_records(make_df(spark, API_PAGES, [page]))
    assert collect_sorted_rows(
        records_df, "position", "is_valid", "source_modified_at", "error_reason"
    ) == [
        (0, True, utc_time(1), None),
        (1, True, None, None),
        (2, False, utc_time(1), "missing required fields: region.region_code"),
        (
            3,
            False,
            None,
            "missing required fields: id, date_modify, region.region_code",
        ),
    ]


def test_preserves_numeric_precision(spark):
    canonical_numbers = {
        "0.12345678901234567891": "0.12345678901234567891",
        "0.12345678901234567892000": "0.12345678901234567892",
        "1e400": "1" + "0" * 400 + ".0",
        "-1.5E-400": "-0." + "0" * 399 + "15",
        "2.50": "2.5",
    }
    record = make_record(
        "a", utc_time(1), x="NUMBER", y=["NUMBER"], z='"[1.23456789012345678901]'
    )
    json_template = json.dumps(record, sort_keys=True, separators=",:")
    page = make_page(1, *[record] * len(canonical_numbers))
    for number in canonical_numbers:
        page["body"] = page["body"].replace('"NUMBER"', number, 2)
    records_df = parse_page_records(make_df(spark, API_PAGES, [page]))
    payloads = collect_sorted_rows(records_df, "position", "payload")
    for (_, payload), number in zip(payloads, canonical_numbers, strict=True):
        source_json = json_template.replace('"NUMBER"', number)
        assert json.loads(payload, parse_float=Decimal) == json.loads(
            source_json, parse_float=Decimal
        )
    canonical_docs = (
        json_template.replace('"NUMBER"', digits)
        for digits in canonical_numbers.values()
    )
    expected = [
        (n, hashlib.sha256(doc.encode()).hexdigest(), 5)
        for n, doc in enumerate(canonical_docs)
    ]
    actual = collect_sorted_rows(
        compute_fingerprints(records_df),
        "position",
        "payload_sha256",
        "content_variants",
    )
    assert actual == expected


def test_malformed_body_cannot_escape_json_wrapper(spark):
    # Synthetic JSON injection suffixes that try to close the parser's wrapper early.
    valid_body = make_page(1, make_record("a", utc_time(1)))["body"]
    suffixes = (
        '],"complete":true} <html>junk',
        ',{}],"x":[1',
        f'],"value":[{{}},{valid_body}',
        ",{}]}",
    )
    pages = [
        make_page(n, body=valid_body + suffix)
        for n, suffix in enumerate(("", *suffixes))
    ]
    assert collect_sorted_rows(
        parse_page_records(make_df(spark, API_PAGES, pages)), "page_id"
    ) == [(0,)]
