"""Test source mixing by Poisson resampling: quantiles, target weights and shuffle order."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hirescope.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from hirescope.session import session_settings
from tests.llm.corpus import collect_row_counts, make_documents_df, make_edge_case_rows


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(9999)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (u, m)
        for u in (1e-9, 0.2, 0.5, 0.9, 0.999999)
        for m in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    cases_df = spark.createDataFrame(cases, "u double, mean double")
    actual = cases_df.select(poisson_quantile(F.col("u"), F.col("mean"))).collect()
    assert [count for (count,) in actual] == [
        reference_quantile(u, m) if m else 0 for u, m in cases
    ]


def test_mix_matches_weights_and_order_is_independent_of_partitioning(spark):
    sizes = {"web": 6000, "books": 600, None: 30, "unlisted": 370}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(n, "same size", source) for n, source in enumerate(sources)]
    docs_df = make_documents_df(spark, rows)
    rates_df = compute_source_rates(
        docs_df, {"web": 2, "books": 1, None: 1, "absent": 5}
    )
    assert dict(rates_df.select("source", "rate").collect()) == pytest.approx(
        {"web": 3500 / 6000, "books": 1750 / 600, None: 1750 / 30, "unlisted": 0}
    )

    mixed_rows = mix_sources(docs_df, rates_df).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 3500, "books": 1750, None: 1750}, rel=0.08
    )
    assert Counter(row.source for row in mixed_rows[:700])["web"] == pytest.approx(
        350, rel=0.2
    )
    expected_copies = {
        (row.doc_id, copy) for row in mixed_rows for copy in range(row.n_copies)
    }
    assert sorted((row.doc_id, row.copy) for row in mixed_rows) == sorted(
        expected_copies
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            mix_sources(make_documents_df(spark, rows[::-1], 5), rates_df).collect()
            == mixed_rows
        )
    assert mix_sources(docs_df, rates_df, seed=1).collect() != mixed_rows


def test_temperature_upsamples_small_sources(spark):
    docs_df = make_documents_df(
        spark, [(n, "abc", "large" if n else "small") for n in range(10)]
    )
    rates_df = compute_source_rates(docs_df, temperature=2, epochs=2).select(
        "source", "weight", "rate"
    )
    assert sorted(rates_df.collect()) == [
        ("large", 0.75, pytest.approx(15 / 9)),
        ("small", 0.25, 5),
    ]


def test_preserves_edge_case_rows_and_rejects_negative_weights(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_sources(
        docs_df, compute_source_rates(docs_df, epochs=12), annotate=False
    )
    assert mixed_df.columns == docs_df.columns
    assert set(collect_row_counts(mixed_df)) == set(collect_row_counts(docs_df))
    empty_df = make_documents_df(spark, [])
    assert mix_sources(empty_df, compute_source_rates(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs_df, {"web": -1})
