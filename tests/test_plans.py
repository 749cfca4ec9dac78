"""Test the physical plan properties that determine how the datasets perform at scale."""

import re

import pytest

from hirescope.jobs.marts import refresh_marts
from hirescope.plans import analytics, business, health, ingest, runs, state
from hirescope.views import Views
from tests.builders import utc_time, version


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(dataset) -> str:
        dataset(spark, str(sample_tables / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> str:
    return " ".join(re.findall(r"\) Exchange\nInput.*", plan))


@pytest.mark.parametrize(
    "dataset",
    [
        business.top_regions,
        business.top_employers,
        health.dq_daily,
        health.state_dq_summary,
        analytics.approx_salary_percentiles,
        analytics.employer_concentration,
    ],
)
def test_payloads_are_parsed_once_in_jvm_and_never_shuffled(
    plan_of, as_if_large, dataset
):
    plan = plan_of(dataset)
    assert plan.count("from_json(StructField(value,") == 1
    assert "payload" not in get_shuffled_columns(plan)
    assert "row_number(), 1, Partial" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    (broadcast,) = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    assert "status_key" in broadcast and "vacancy_id" not in broadcast


def test_unused_payload_fields_are_pruned(plan_of):
    plan = plan_of(state.version_salaries)
    assert "salary_min" in plan and "companycode" not in plan


def test_pages_and_records_are_each_parsed_once(plan_of):
    plan = plan_of(ingest.page_records_extract)
    first_fields = re.findall(
        r"from_json\(StructField\(value,.*?StructField\((\w+)", plan
    )
    assert first_fields == ["meta", "id"]


@pytest.mark.parametrize(
    "dataset",
    [
        health.freshness_current,
        health.ingest_lag_daily,
        runs.run_journal_reconciliation,
        state.state_load_counts_by_run,
    ],
)
def test_metadata_only_datasets_do_not_read_payloads(plan_of, dataset):
    assert "payload" not in plan_of(dataset)


def test_single_day_view_prunes_to_one_partition(store, capsys):
    warehouse = store(version(1, "a", utc_time(1)), version(2, "a", utc_time(3)))
    refresh_marts(warehouse)
    Views(warehouse.release(), utc_time(3)).top_employers().explain("formatted")
    assert re.search(
        r"PartitionFilters: .*dt#\d+ = 2026-02-03", capsys.readouterr().out
    )
