"""Generate small input tables covering the edge cases that the schemas allow.

All data is synthetic, and the malformed JSON is intentional. Keys are skewed: one vacancy, one
version key, one run and one region each account for about a third of their table's rows.
Timestamps are drawn from a short list so that ties are common.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from hirescope.ingest.run_status import INGEST_TASKS
from hirescope.monitoring.mart_runs import MART_TASKS
from hirescope.sources import schemas
from tests import builders
from tests.builders import utc_time

# The business day rolls over at 21:00 UTC.
TIMESTAMPS = [
    utc_time(day, hour)
    for day in (2, 9, 10, 12, 13, 14, 19, 20)
    for hour in (3, 20.99, 21)
]
SOURCES = ["job_portal", "job_portal", "agency_feed"]
REGIONS = [
    "77",
    "7700000000000",
    "77",
    " 66 ",
    "7",
    "66a",
    "Москва ",
    "ALL",
    "",
    "  ",
    None,
]
STATUSES = [
    *["open"] * 2,
    " OPEN ",
    "Идёт набор",
    *["closed"] * 2,
    "\topen",
    " ",
    "",
    "x",
    None,
]
TITLES = ["Cook", "cook ", "COOK", 'Повар, "шеф"', "", " ", None, 7]
PROFESSIONS = [
    "Food",
    "Food",
    "Food",
    " Food ",
    "food",
    'Еда,\r\n"кухня"\\',
    "",
    "  ",
    None,
]
SALARY_BOUNDS = [
    *(40000, 41000, 52000.5, 60000, 0, -5, 12345678.5, 10**12, 999999999999.994),
    *("45 000", "от 31157.505", "1.5E7", "-0.004", "нет", "", None, True),
]
CURRENCIES = ["«руб.»", "rub", "RUR", "Рублей", "евро", "₽", "Ё1", "", None]
COMPANY_IDS = ["1", "1", "1", "2", "3", "4", "5 ", "5", " ", "", None, None, 6]
TIMESTAMP_STRINGS = [
    *(
        "2026-02-21T10:00:00Z",
        "2026-02-22T23:30:00.25+0300",
        "2026-02-23T01:00:00-05:30",
    ),
    *(
        "2026-02-24T21:00:00",
        "2026-02-25",
        "2024-01-01",
        "2026-02-30",
        "2026-02-21T24:00:00Z",
    ),
    *("2026-02-21 10:00:00", "2026-02-21T10:00:00Z\n", "вчера", "", None),
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "7",
    "<html>",
    '{"status": "open"',
    '{"status": "open"} x',
]


def generate_edge_case_tables(seed: int) -> dict[schemas.TableSpec, list[dict]]:
    """Generate all input tables deterministically from `seed`."""
    rng = Random(seed)
    run_ids = [f"run {i}/я__region_{(77, 77, 66)[i % 3]}" for i in range(40)]
    return {
        schemas.JOURNAL: _generate_journal(rng, run_ids)
        + _generate_same_job_vacancies(rng),
        schemas.API_PAGES: _with_duplicates(rng, _pages(rng, run_ids)),
        schemas.FETCH_LOG: _with_duplicates(rng, _generate_fetch_log(rng, run_ids)),
        schemas.SCHEDULER_RUNS: _generate_scheduler_runs(rng, run_ids),
        schemas.TASK_ATTEMPTS: _with_duplicates(
            rng, _generate_task_attempts(rng, run_ids)
        ),
        schemas.RUN_WRITES: _generate_run_writes(rng, run_ids),
        schemas.LEGACY_STATE: _generate_legacy_rows(rng, run_ids),
        schemas.WATERMARKS: _generate_watermarks(),
        schemas.STATUS_MAP: builders.STATUS_ENTRIES,
        schemas.STATUS_MAP_EDITS: _generate_status_edits(rng),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_payload(rng: Random) -> dict:
    choice = rng.choice
    company = {name: choice(COMPANY_IDS) for name in ("inn", "companycode", "id")}
    fields = {
        "status": choice(STATUSES),
        "job-name": choice(TITLES),
        "category": choice(
            [{"specialisation": choice(PROFESSIONS)}] * 5 + ["Food", [], None]
        ),
        "company": choice([company] * 6 + ["a firm", [company], None]),
        "region": choice(
            [{"region_code": choice([*REGIONS, 66]), "name": "Урал"}] * 5 + ["77"]
        ),
        "salary_min": choice(SALARY_BOUNDS),
        "salary_max": choice(SALARY_BOUNDS),
        "currency": choice(CURRENCIES),
        "currencyCode": choice(CURRENCIES),
        "skills": choice(
            [["Нож", " нож", "", 3, None, ["x"], "Wok"], ["wok"], [], '["wok"]', None]
        ),
        "a": {"b": {"c": {}}},
        "a.b": choice([1, {"c": {}}]),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.93}


def _generate_journal(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice
    return [
        builders.version(
            raw_id,
            choice(["hot", f"v{rng.randrange(90)}", f"v{rng.randrange(90)}"]),
            choice([*TIMESTAMPS, None, None, utc_time(300)]),
            ingested_at=choice(TIMESTAMPS[3:])
            + timedelta(microseconds=choice([0, 0, 1])),
            run_id=choice([run_ids[0], choice(run_ids), choice(run_ids)]),
            source_system=choice(SOURCES),
            region_code_raw=choice([*REGIONS, None]),
            payload=(
                choice(MALFORMED_JSON)
                if rng.random() < 0.06
                else json.dumps(_generate_payload(rng))
            ),
        )
        for raw_id in rng.sample(range(1, 2000), 330)
    ]


def _generate_same_job_vacancies(rng: Random) -> list[dict]:
    """Generate vacancies for the same job with tied open and close times and varying salaries."""
    choice = rng.choice
    return [
        builders.version(
            raw_id,
            f"p{rng.randrange(45)}",
            choice([*TIMESTAMPS, utc_time(-12, 3), utc_time(-12, 21)]),
            status=choice(["open", "closed", "closed", "x"]),
            salary_min=choice([40000] * 6 + [0, 7999.99, 8000, 200000, 200000.01]),
            **{"job-name": choice(TITLES[:3])},
        )
        for raw_id in range(2000, 2070)
    ]


def _pages(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice

    def generate_element() -> object:
        record = _generate_payload(rng) | {
            "id": choice([f"v{rng.randrange(120)}"] * 8 + [12, " v1", " \t", "", None]),
            "date_modify": choice(
                [
                    choice(TIMESTAMPS).isoformat(),
                    choice(TIMESTAMP_STRINGS),
                    utc_time(21).isoformat(),
                ]
            ),
        }
        if rng.random() < 1 / 3:
            record |= {"id": "hot", "date_modify": utc_time(22).isoformat()}
        malformed = [
            json.dumps(record),
            [record],
            5,
            None,
            {},
            {"vacancy": json.dumps(record)},
        ]
        return choice(
            [{"vacancy": record}] * 6
            + [record, {**record, "vacancy": None}, choice(malformed)]
        )

    def generate_body() -> str | None:
        elements = [generate_element() for _ in range(rng.randrange(12))]
        envelope = {
            "meta": choice(
                [{"total": choice([3, -1, "3", 3.0, None])}, "none", [], None]
            ),
            "results": choice(
                [{"vacancies": elements}] * 9 + [elements, {"vacancies": {}}]
            ),
        }
        text = json.dumps(
            envelope, indent=choice([None, 1]), ensure_ascii=choice([True, False])
        )
        return choice(
            [text] * 12
            + [text[:-1], text[:-40], text + "}", None, choice(MALFORMED_JSON)]
        )

    return [
        builders.make_page(
            page_id,
            body=generate_body(),
            run_id=choice(run_ids),
            source_system=choice(SOURCES),
            fetched_at=utc_time(rng.randint(21, 27), 8)
            + timedelta(microseconds=page_id),
        )
        for page_id in rng.sample(range(1, 500), 50)
    ]


def _generate_fetch_log(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice
    return [
        builders.make_fetch_log_entry(
            run_id,
            seq,
            requested_at=utc_time(21, rng.randrange(40) / 8),
            attempt=choice([1, 1, 2, 5]),
            http_status=choice([200] * 6 + [429, 500, 500, 501, 404, None]),
            error_kind=choice([None] * 9 + ["timeout", "connection", "parse", "other"]),
            item_count=choice([2, 2, 2, 1, 0, None, None]),
            latency_ms=choice([5, 80, None]),
        )
        for run_id in [*run_ids[3:], "not scheduled"]
        for seq in rng.sample(range(1, 9), rng.randint(1, 3))
    ]


def _generate_scheduler_runs(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice

    def generate_conf() -> dict:
        dates = ["2026-02-10", "2026-02-14", "2026-02-31", "10.02.2026", "", None, None]
        return {
            "region_code": choice(["77", "77", "77", "66", " 66", "", None]),
            "window_from": choice(TIMESTAMP_STRINGS[:6] * 4 + TIMESTAMP_STRINGS),
            "window_to": choice(TIMESTAMP_STRINGS[:6] * 4 + TIMESTAMP_STRINGS),
            "max_pages": choice([1, 2, None]),
            "max_items": choice([2, None]),
            "date_from": choice(dates),
            "date_to": choice(dates),
            "raw_window_to": choice([*TIMESTAMP_STRINGS, None, None, None]),
        }

    return [
        builders.make_scheduler_run(
            run_id,
            dag_id=choice(
                ["raw_ingest_vacancies"] * 7
                + ["stg_marts"] * 4
                + ["raw_master_regions"]
            ),
            source_system=choice(SOURCES),
            run_type=choice(["MANUAL", " manual", "backfill", "dataset", None]),
            started_at=choice(TIMESTAMPS),
            finished_at=choice([*TIMESTAMPS, None]),
            data_interval_start=choice([choice(TIMESTAMPS), None]),
            data_interval_end=choice([choice(TIMESTAMPS), None]),
            conf=choice([generate_conf()] * 9 + [None]),
        )
        for run_id in run_ids
    ]


def _generate_task_attempts(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice

    def generate_outputs() -> dict:
        count_fields = (
            "snapshot_rows",
            "market_rows",
            "employer_rows",
            "unknown_bucket_rows",
        )
        return {
            **{name: choice([5, 5, 5, 0, -1, None]) for name in count_fields},
            "avg_salary_coverage_pct": choice(
                [Decimal("20"), Decimal("19.9"), Decimal("0.5"), None]
            ),
            "file_path": choice(["out/a.json", "", None]),
        }

    states = ["success"] * 9 + ["failed", "upstream_failed", "skipped", None]
    return [
        builders.make_task_attempt(
            run_id,
            task,
            choice(states),
            try_number,
            **choice([generate_outputs()] * 4 + [{}]),
        )
        for run_id in run_ids[1:]
        for task in (*INGEST_TASKS, *MART_TASKS)
        for try_number in rng.sample(range(1, 4), choice([0, 1, 1, 1, 1, 2]))
    ]


def _generate_run_writes(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice
    return [
        builders.make_run_write(
            write_id,
            choice([run_ids[0], choice(run_ids), choice([*run_ids, "all regions"])]),
            dag_id=choice(
                ["raw_ingest_vacancies"] * 4
                + ["stg_marts"] * 3
                + ["raw_master_regions"]
            ),
            run_type=choice(["scheduled"] * 9 + ["Manual"]),
            run_status=choice(["success"] * 4 + ["partial", "partial", "failed", ""]),
            started_at=choice(TIMESTAMPS),
            finished_at=choice([*TIMESTAMPS, None]),
            window_from=(start := choice(TIMESTAMPS)),
            window_to=choice(
                [start + timedelta(hours=n) for n in (18, 18, 48, 0, -1)] + [None]
            ),
            error_summary=choice(["it broke", None]),
            **{name: rng.randrange(8) for name in schemas.RUN_COUNTERS},
        )
        for write_id in rng.sample(range(-50, 900), 110)
    ]


def _generate_legacy_rows(rng: Random, run_ids: list[str]) -> list[dict]:
    choice = rng.choice

    def generate_salary_json() -> str:
        bound_keys = rng.sample(
            ["salary_min", "from", "min", "salary_max", "to", "max"], 3
        )
        currency_keys = rng.sample(["currency", "currency_code", "currency_full"], 2)
        bounds = {name: choice([*SALARY_BOUNDS, 45000.0]) for name in bound_keys}
        return json.dumps(bounds | {name: choice(CURRENCIES) for name in currency_keys})

    amounts = [Decimal(40000), Decimal(-1), Decimal(0), None, None, None]
    return [
        {
            "vacancy_id": f"v{i}",
            "region_label": choice(REGIONS[:-1]),
            "employer": choice(["A firm", " ", "", None]),
            "title": choice(TITLES[:-1]),
            "loaded_at": choice(TIMESTAMPS),
            "source_system": choice([*SOURCES, "", None]),
            "run_id": choice([*run_ids[:2], "", None]),
            "source_modified_at": choice([*TIMESTAMPS[-6:], utc_time(300), None]),
            "last_raw_ingested_at": choice([*TIMESTAMPS, None]),
            "region_raw": choice(REGIONS),
            "status_raw": choice(STATUSES),
            "status_norm": choice(["ACTIVE", "INACTIVE", "active", "", None]),
            "profession_raw": choice(PROFESSIONS),
            "employer_key": choice(["1", " ", "", None]),
            "salary_raw": choice(
                [generate_salary_json()] * 4 + [choice(MALFORMED_JSON), None]
            ),
            **{
                name: choice(amounts)
                for name in ("salary_from", "salary_to", "salary_mid")
            },
            "currency": choice(["RUB", "UNKNOWN", "UNKNOWN", None]),
        }
        for i in range(40, 110)
    ]


def _generate_watermarks() -> list[dict]:
    watermarks = [
        ("job_portal", "vacancies", "77", utc_time(13, 21)),
        ("job_portal", "employers", "66", utc_time(25)),
        ("agency_feed", "vacancies", "77", utc_time(40)),
        ("job_portal", "vacancies", "99", utc_time(1)),
    ]
    return [
        dict(zip(schemas.WATERMARKS.columns, (*watermark, utc_time(1))))
        for watermark in watermarks
    ]


def _generate_status_edits(rng: Random) -> list[dict]:
    return [
        {
            "edit_id": edit_id,
            "status_raw_norm": rng.choice(
                ["open", "closed", "unknown", "Open", "x", ""]
            ),
            "status_norm": rng.choice(["ACTIVE", "INACTIVE", "UNKNOWN", "active"]),
            "is_active": rng.choice([True, False, None]),
        }
        for edit_id in rng.sample(range(99), 12)
    ]
