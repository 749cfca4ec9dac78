"""Edge-case tests for column functions. The malformed JSON samples are synthetic."""

import hashlib
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirescope.functions import times, vacancy
from hirescope.functions.json_fields import extract_string_elements, with_json_fields
from hirescope.functions.json_walk import (
    canonicalise_json,
    count_field_types,
    payload_digest,
)
from hirescope.functions.numbers import percent, percent_change
from hirescope.functions.salary import SALARY_COLUMNS, with_salary
from hirescope.functions.text import non_blank
from hirescope.session import session_settings
from tests.builders import make_df, collect_sorted_rows


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def assert_function_outputs(spark, func, cases: dict, input_types=("string",)):
    """Assert that `func` maps each key in `cases` (a scalar or argument tuple) to its value."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    schema = "place int, " + ", ".join(
        f"x{i} {dtype}" for i, dtype in enumerate(input_types)
    )
    df = make_df(spark, schema, [(index, *args) for index, args in enumerate(inputs)])
    results = collect_sorted_rows(df.select("place", func(*map(F.col, df.columns[1:]))))
    assert dict(zip(cases, (result for _, result in results))) == cases


@pytest.fixture(params=["UTC", "America/St_Johns"])
def any_session_zone(spark, request):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_modified_at_requires_whole_seconds_and_offset(spark, any_session_zone):
    cases = {
        "2026-02-20T13:34:06+0300": utc(2026, 2, 20, 10, 34, 6),
        "2026-02-20T13:34:06+03:00": utc(2026, 2, 20, 10, 34, 6),
        "2026-02-20T13:34:06Z": utc(2026, 2, 20, 13, 34, 6),
        "2026-02-20T13:34:06-0030": utc(2026, 2, 20, 14, 4, 6),
        "2026-02-20T23:00:00+2300": utc(2026, 2, 20),
        "2026-03-08T02:30:00Z": utc(2026, 3, 8, 2, 30),
        "2026-02-20T13:34:06": None,
        "2026-02-20T13:34:06.5Z": None,
        "2026-02-30T13:34:06Z": None,
        "2026-02-20T24:00:00Z": None,
        "2026-02-20T13:34:60Z": None,
        " 2026-02-20T13:34:06Z": None,
        "2026-02-20T13:34:06Z\n": None,
        "вчера": None,
        None: None,
    }
    assert_function_outputs(spark, times.parse_modified_at, cases)


def test_parse_setting_time_defaults_to_midnight_and_utc(spark, any_session_zone):
    cases = {
        "2026-02-20": utc(2026, 2, 20),
        "2026-02-20T01:02:03": utc(2026, 2, 20, 1, 2, 3),
        "2026-02-20T01:02:03.1234567891+01:00": utc(2026, 2, 20, 0, 2, 3, 123456),
        "2026-02-20Z": None,
        "2026-2-20": None,
        "21.02.2026": None,
        "": None,
    }
    assert_function_outputs(spark, times.parse_setting_time, cases)


def test_request_time_text_normalises_only_timestamps_with_offset(
    spark, any_session_zone
):
    cases = {
        "2026-02-20T00:00:00+00:00": "2026-02-20T00:00:00Z",
        "2026-03-08T05:30:00.9+0300": "2026-03-08T02:30:00Z",
        "2026-02-20T00:00:00": "2026-02-20T00:00:00",
        "2026-02-20": "2026-02-20",
        "soon": "soon",
        " ": " ",
    }
    assert_function_outputs(spark, times.request_time_text, cases)


def test_business_day_changes_at_moscow_midnight(spark, any_session_zone):
    last_instant = utc(2026, 2, 20, 20, 59, 59, 999999)
    first_instant = utc(2026, 2, 20, 21)
    expected_dates = {last_instant: date(2026, 2, 20), first_instant: date(2026, 2, 21)}
    assert_function_outputs(spark, times.business_day, expected_dates, ["timestamp"])
    assert_function_outputs(
        spark, times.day_start, {date(2026, 2, 21): first_instant}, ["date"]
    )
    assert_function_outputs(
        spark, times.day_end, {date(2026, 2, 20): last_instant}, ["date"]
    )
    assert_function_outputs(
        spark, times.hour_start, {last_instant: utc(2026, 2, 20, 20)}, ["timestamp"]
    )
    assert {
        instant: times.business_date(instant) for instant in expected_dates
    } == expected_dates


def test_percentages_round_half_away_from_zero(spark):
    percent_cases = {
        (1, 32): Decimal("3.13"),
        (2, 3): Decimal("66.67"),
        (10**9 - 1, 2 * 10**13): Decimal("0.00"),
        (10**9, 2 * 10**13): Decimal("0.01"),
        (1, 0): None,
        (None, 5): None,
    }
    assert_function_outputs(spark, percent, percent_cases, ["bigint", "bigint"])
    change_cases = {(31, 32): Decimal("-3.13"), (5, 0): None, (5, None): None}
    assert_function_outputs(spark, percent_change, change_cases, ["bigint", "bigint"])


def test_non_blank_treats_unicode_whitespace_as_blank(spark):
    assert_function_outputs(
        spark, non_blank, {"": None, " \t\n": None, "  ": None, " a ": " a "}
    )


def test_region_normalisation(spark):
    cases = {
        "6600000000000": "66",
        " 77 ": "77",
        "7": "7",
        "66a": "66A",
        "Москва ": "МОСКВА",
        "77\n": "77\n",
        "  ": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert_function_outputs(spark, vacancy.region_norm, cases)


def test_empty_specialisation_falls_back_to_title_only_in_state(spark):
    common_cases = {
        (None, "cook"): "cook",
        ("  ", "cook"): "UNKNOWN",
        (" IT ", "dev"): "IT",
    }
    input_types = ["string", "string"]
    assert_function_outputs(
        spark,
        vacancy.state_profession,
        {**common_cases, ("", "cook"): "cook"},
        input_types,
    )
    assert_function_outputs(
        spark,
        vacancy.snapshot_profession,
        {**common_cases, ("", "cook"): "UNKNOWN"},
        input_types,
    )


def test_employer_key(spark):
    cases = {
        ("v", "1", "2"): "1",
        ("v", "", " 2"): " 2",
        ("v", None, ""): "UNKNOWN_EMPLOYER:v",
    }
    assert_function_outputs(spark, vacancy.employer_key, cases, ["string"] * 3)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (("от 31157.505", None, "«руб.»"), ("31157.51", None, "31157.51", "RUB")),
        ((None, "45 000", "ДОЛЛАРОВ"), (None, "45.00", "45.00", "USD")),
        (("0.02", "0.01", "евро"), ("0.01", "0.02", "0.02", "EUR")),
        (("-5", "-0.004", "k-zt"), (None, "0.00", "0.00", "KZT")),
        (("999999999999.995", "9" * 60, "₽"), (None, None, None, "UNKNOWN")),
        (("no digits", "", None), (None, None, None, "UNKNOWN")),
    ],
)
def test_salary_parsing(spark, texts, expected):
    df = make_df(spark, "low string, high string, unit string", [texts])
    parsed_df = with_salary(df, *map(F.col, df.columns))
    assert collect_sorted_rows(
        parsed_df.select(*(F.col(c).cast("string") for c in SALARY_COLUMNS))
    ) == [expected]


def test_json_fields_parse_as_strings_and_malformed_json_as_null(spark):
    cases = {
        '{"a": "x", "b": {"c": 7}}': ("x", "7"),
        ' {"b": {"c": true}, "a": 12345678.5}\n': ("12345678.5", "true"),
        '{"a": "1.5E7", "b": {"c": 0.00001}}': ("1.5E7", "0.00001"),
        '{"a": 45000.00, "b": "text"}': ("45000.0", None),
        '{"b": [{"c": 1}], "a": ""}': ("", None),
        '{"a": 1, "a": 2, "b": null}': ("2", None),
        '{"a": "x", "b": {"c": 1}': (None, None),
        '{"a": "x", "b": {"c": tru}}': (None, None),
        '{"a": "x"} and more': (None, None),
        '{"a": "x"}}': (None, None),
        "{'a': 'x'}": (None, None),
        '[{"a": "x"}]': (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = make_df(spark, "text string", [(text,) for text in cases])
    parsed_rows = collect_sorted_rows(
        with_json_fields(df, "text", {"a": "a", "c": "b.c"})
    )
    assert {text: (a, c) for text, a, c in parsed_rows} == cases


def test_extract_string_elements_ignores_non_strings_and_non_arrays(spark):
    cases = {
        '["a", 1, null, ["b"], "c"]': ["a", "c"],
        '"[\\"a\\"]"': [],
        "null": [],
        None: [],
    }
    assert_function_outputs(
        spark, lambda text: extract_string_elements(F.parse_json(text)), cases
    )


@pytest.mark.parametrize(
    ("text", "canonical"),
    [
        (
            '{"b": [2.50, 1.0, null], "a": {"y": 1, "x": 2}}',
            '{"a":{"x":2,"y":1},"b":[2.5,1.0,null]}',
        ),
        (r'["я\/\u001F\n🔥"]', r'["я/\u001f\n🔥"]'),
        ('{"🔥": 1, "￿": 2}', '{"￿":2,"🔥":1}'),
        (
            '{"b": [1.0E-5, 1.5E7], "a": 1E17}',
            '{"a":100000000000000000.0,"b":[0.00001,15000000.0]}',
        ),
    ],
)
def test_payload_digest_hashes_canonical_json(spark, text, canonical):
    assert canonicalise_json(text) == canonical
    digest = hashlib.sha256(canonical.encode()).hexdigest()
    assert_function_outputs(spark, payload_digest, {text: digest, None: None})


def test_json_fields_are_counted_at_any_depth(spark):
    nested_json = '{"k":' * 60 + "[]" + "}" * 60
    texts = [nested_json, '{"x": 1, "x": "last"}', '{"x": NaN}', "[]"]
    df = make_df(spark, "batch int, text string", [(1, text) for text in texts])
    counts = collect_sorted_rows(count_field_types(df, "batch", "text").drop("batch"))
    assert len(counts) == 62
    assert counts[-3:] == [
        (".".join("k" * 60), "array", 1),
        ("x", "string", 1),
        (None, None, 4),
    ]


def test_json_numbers_preserve_full_precision(spark):
    cases = {
        '{"other": 100.005, "n": 100.004999999999999999}': "100.004999999999999999",
        '{"other": 100.004999999999999999, "n": 100.005}': "100.005",
        '{"n": -1.00004999999999999999e2}': "-100.004999999999999999",
        '{"n": 1e400}': "1" + "0" * 400 + ".0",
        '{"n": 0.00001}': "0.00001",
        '{"n": "Infinity"}': "Infinity",
        '{"n": 1}],"complete":true} <html>': None,
    }
    parsed_df = with_json_fields(
        make_df(spark, "text string", zip(cases)), "text", {"n": "n"}
    )
    assert dict(collect_sorted_rows(parsed_df)) == cases
    salaries_df = with_salary(
        parsed_df.filter("n like '100.%'"), F.col("n"), F.col("n"), F.lit("")
    )
    assert collect_sorted_rows(salaries_df, "salary_mid") == [
        (Decimal("100.00"),),
        (Decimal("100.01"),),
    ]
