"""Test that the approximate datasets match the exact results within their error bounds."""

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirescope.analytics.sketches import (
    APPROXIMATE_PERCENTILES,
    estimate_frequent_titles,
    estimate_rolling_activity,
    estimate_salary_percentiles,
)
from hirescope.plans import analytics, analytics_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import day, make_df, collect_sorted_rows, write_tables
from tests.comparison import connect


@pytest.fixture(params=["sample", "awkward"])
def folder(request, spark, sample_tables, tmp_path):
    if request.param == "sample":
        return sample_tables / "sf0.1"
    return write_tables(tmp_path, generate_edge_case_tables(seed=3))


def assert_within_one_percent_in_rank(actual, sorted_values):
    count, *percentiles = actual
    assert count == len(sorted_values) and percentiles == sorted(percentiles)
    for value, quantile in zip(percentiles, APPROXIMATE_PERCENTILES.values()):
        lower_bound = sorted_values[math.floor((quantile - 0.01) * (count - 1))]
        assert (
            lower_bound
            <= value
            <= sorted_values[math.ceil((quantile + 0.01) * (count - 1))]
        )


def test_salary_percentiles(spark, folder):
    exact_rows = sorted(
        connect(folder).sql(analytics_sql.SORTED_DAILY_SALARIES).fetchall()
    )
    approx_rows = collect_sorted_rows(
        analytics.approx_salary_percentiles(spark, str(folder))
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for row, (*_, values) in zip(approx_rows, exact_rows):
        assert_within_one_percent_in_rank(row[3:], values)


def test_salary_percentiles_beyond_sketch_capacity(spark):
    row_count = 120_000
    spans_df = spark.range(row_count).select(
        F.lit("77").alias("region_norm"),
        F.lit(True).alias("is_active"),
        F.col("id").cast("decimal(14,2)").alias("salary_mid"),
        F.date_add(F.lit(day(1)), (F.col("id") % 3).cast("int")).alias("first_day"),
        F.lit(day(3)).alias("last_day"),
    )
    for dt, _, _, *actual in collect_sorted_rows(
        estimate_salary_percentiles(spans_df, day(9))
    ):
        values = [
            Decimal(value) for value in range(row_count) if day(1 + value % 3) <= dt
        ]
        assert_within_one_percent_in_rank(actual, values)


def test_distinct_employers(spark, folder):
    exact_rows = sorted(
        connect(folder).sql(analytics_sql.TRAILING_WEEK_COUNTS).fetchall()
    )
    approx_rows = collect_sorted_rows(
        analytics.approx_distinct_employers(spark, str(folder))
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for row, expected in zip(approx_rows, exact_rows):
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_counts_beyond_sketch_capacity(spark):
    versions_df = spark.range(300_000).selectExpr(
        "'77' as region_norm",
        "date_add(date'2026-02-01', int(id % 7)) as event_dt",
        "string(id % 50000) as employer_key",
        "string(id) as vacancy_id",
    )
    full_week_row = collect_sorted_rows(estimate_rolling_activity(versions_df, day(7)))[
        -1
    ]
    assert full_week_row[2:] == pytest.approx((300_000, 50_000, 300_000), rel=0.03)


def assert_frequent_titles(rows, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {title: estimate for title, estimate, _ in rows}
    assert len(estimates) == len(rows) and {row[2] for row in rows} == {total}
    assert {
        title for title in exact_counts if exact_counts[title] >= 0.005 * total
    } <= set(estimates)
    for title, estimate in estimates.items():
        assert exact_counts[title] >= 0.0025 * total
        assert abs(estimate - exact_counts[title]) <= 0.001 * total


def test_frequent_titles(spark, folder):
    exact_counts = Counter(
        dict(connect(folder).sql(analytics_sql.TITLE_COUNTS).fetchall())
    )
    assert_frequent_titles(
        collect_sorted_rows(analytics.approx_frequent_titles(spark, str(folder))),
        exact_counts,
    )


def test_frequent_titles_with_long_tail_distribution(spark):
    titles = [
        f"common {n % 1000 // 5}" if n % 1000 < 50 else f"rare {n}"
        for n in range(200_000)
    ]
    versions_df = make_df(spark, "title string", [(title,) for title in titles])
    assert_frequent_titles(
        collect_sorted_rows(estimate_frequent_titles(versions_df)), Counter(titles)
    )
    assert estimate_frequent_titles(versions_df.limit(0)).isEmpty()
