"""Test length bucketing against brute-force search, and check that batches cover every token."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm.packing import (
    fill_sequences,
    find_optimal_buckets,
    pack_batches,
    pack_documents,
)
from hirescope.llm.token_store import read_segments, write_tokens
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def compute_total_padding(histogram, boundaries):
    return sum(
        n * (min(b for b in boundaries if b >= size) - size)
        for size, n in histogram.items()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(max_buckets - 1, len(shorter_lengths))
    )
    boundaries = find_optimal_buckets(histogram, max_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= max_buckets
    assert compute_total_padding(histogram, boundaries) == min(
        compute_total_padding(histogram, [*c, max_length]) for c in candidates
    )


def test_batches_fill_token_budget_and_cover_each_token_once(spark, as_if_large):
    rng = Random(2)
    rows = [(n, rng.randint(1, 150)) for n in range(500)]
    rows += [(7000, 64)] * 300 + [(None, 9), (7001, None), (7002, 0), (7003, 20_000)]
    lengths_df = spark.createDataFrame(rows, "doc_id bigint, n_tokens int")
    options = {"max_length": 64, "buckets": 4, "token_budget": 256}
    layout_df = pack_batches(lengths_df, **options)
    layout_rows = layout_df.collect()

    expected = [
        (doc_id, copy, start, min(64, length - start))
        for (doc_id, length), n_copies in Counter(rows).items()
        for copy in range(n_copies)
        for start in range(0, length or 0, 64)
    ]
    assert Counter(row[:4] for row in layout_rows) == Counter(expected)
    boundaries = find_optimal_buckets(Counter(row.n_tokens for row in layout_rows), 4)
    batches = defaultdict(list)
    for row in layout_rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.n_tokens)
        )
        batches[row.batch, row.padded_length].append(row.slot)
    assert sorted(batch for batch, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(
        len(slots) * padded_length <= 256
        for (_, padded_length), slots in batches.items()
    )
    assert (
        sum(
            len(slots) < 256 // padded_length
            for (_, padded_length), slots in batches.items()
        )
        <= 4
    )
    assert collect_row_counts(
        pack_batches(lengths_df.repartition(7), **options)
    ) == collect_row_counts(layout_df)


def test_preserves_token_counts_for_edge_case_rows(spark, encoder, plain_ids):
    layout_df = pack_documents(make_documents_df(spark, make_edge_case_rows()), encoder)
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len(plain_ids(text)) + 1
    assert dict(layout_df.groupBy("doc_id").sum("n_tokens").collect()) == expected


def test_fills_sequences_from_token_store(spark, tmp_path, encoder, plain_ids):
    texts = {n: generate_text(n, 9 * n) for n in range(12)}
    path = str(tmp_path / "store")
    write_tokens(make_documents_df(spark, texts.items()), path, encoder, end_id=2)
    mixed_df = make_documents_df(spark, [*texts.items(), (5, texts[5])])
    layout_df = pack_documents(
        mixed_df, encoder, max_length=100, buckets=3, token_budget=400
    )
    sequences = fill_sequences(
        layout_df, read_segments(spark, path), pad_id=-1
    ).collect()
    assert len(sequences) == layout_df.count()
    for row in sequences:
        expected_ids = [*plain_ids(texts[row.doc_id]), 2][row.token_start :][
            : row.n_tokens
        ]
        assert row.input_ids == expected_ids + [-1] * (row.padded_length - row.n_tokens)


def test_handles_empty_input(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).isEmpty()
