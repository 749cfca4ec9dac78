"""Test that results are unchanged under repeated shuffle output loss (simulated executor loss)."""

import pytest

from tests.comparison import assert_same_rows, connect, run_query
from tests.test_datasets import DATASETS, REFERENCE_QUERIES


@pytest.mark.parametrize(
    "name", ["vacancy_version_intervals", "vacancy_daily_snapshot"]
)
def test_range_partitioning_tolerates_shuffle_output_loss(
    spark, sample_tables, as_if_large, losing_shuffle_outputs, name
):
    input_dir = sample_tables / "sf0.01"
    actual = DATASETS[name](spark, str(input_dir)).toArrow()
    assert_same_rows(actual, run_query(connect(input_dir), REFERENCE_QUERIES[name]))
