"""Compare every named dataset that has an exact result with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hirescope.cli import discover_datasets
from hirescope.plans import (
    analytics_sql,
    business_sql,
    health_sql,
    ingest_sql,
    marts_sql,
    runs_sql,
    state_sql,
    streams_sql,
)
from hirescope.session import session_settings
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import assert_same_rows, connect, run_query
from tests.conftest import LARGE_DATA_CONF

SQL_MODULES = (
    ingest_sql,
    runs_sql,
    state_sql,
    marts_sql,
    business_sql,
    health_sql,
    analytics_sql,
    streams_sql,
)
DATASETS = discover_datasets()
REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for name in DATASETS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}

# Run the edge-case tables through the large-data code paths, in a different session time zone.
SPARK_CONF_OVERRIDES = {
    "awkward": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/St_Johns"}
}

# Datasets that return rows or run data-dependent control flow even on empty input.
NEVER_EMPTY_DATASETS = (
    "kpi_cards",
    "top_regions",
    "report_exceptions",
    "business_report_export",
    "state_dq_summary",
    "status_cards",
    "duplicate_key_audit",
    "marts_scheduled_run",
    "ingest_vacancy_pages",
    "employer_identity_groups",
    "repost_chains",
    "stream_latest_state",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    input_dirs = {
        "sample": sample_tables / "sf0.01",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward tables"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare_and_count_rows(tables: str, name: str) -> int:
        session = spark.newSession()
        with session_settings(session, SPARK_CONF_OVERRIDES.get(tables, {})):
            actual = DATASETS[name](session, str(input_dirs[tables])).toArrow()
        assert_same_rows(
            actual, run_query(connect(input_dirs[tables]), REFERENCE_QUERIES[name])
        )
        return actual.num_rows

    selected_cases = [
        (test.callspec.params["tables"], test.callspec.params["name"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare_and_count_rows, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_dataset_matches_reference_sql(comparisons, tables, name):
    assert comparisons[tables, name].result() > 0


@pytest.mark.parametrize("name", NEVER_EMPTY_DATASETS)
@pytest.mark.parametrize("tables", ["empty"])
def test_dataset_matches_reference_sql_on_empty_input(comparisons, tables, name):
    comparisons[tables, name].result()
