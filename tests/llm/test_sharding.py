"""Test the largest differencing method, shard balance and group co-location."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm.sharding import (
    assign_shards,
    partition_by_largest_differencing,
    write_shards,
)
from tests.llm.corpus import collect_row_counts, make_documents_df, make_edge_case_rows


def compute_shard_loads(sizes, n_shards):
    return np.bincount(
        partition_by_largest_differencing(np.array(sizes), n_shards), sizes, n_shards
    ).tolist()


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([8, 7, 6, 5, 4], [16, 14]),
        ([8, 7, 6, 5, 4], [11, 11, 8]),
        ([5], [5, 0]),
        ([1, 2], [3]),
    ],
)
def test_largest_differencing_matches_hand_computed_loads(sizes, expected):
    assert compute_shard_loads(sizes, len(expected)) == expected


def test_largest_differencing_balances_better_than_greedy_assignment():
    sizes = np.random.default_rng(4).integers(1, 10**9, 600).tolist()
    greedy_loads = [0] * 4
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    assert np.ptp(compute_shard_loads(sizes, 4)) * 10 < np.ptp(greedy_loads)


def test_balances_skewed_data_without_splitting_groups(spark, as_if_large):
    rng = Random(5)
    rows = [(n, f"{n} " + "x" * int(rng.lognormvariate(5, 1))) for n in range(6000)]
    rows += [
        (n, "a much copied text " * 3) for n in range(10_000, 13_000)
    ] + make_edge_case_rows()
    assignment_df = assign_shards(
        make_documents_df(spark, rows), 5, items_per_bundle=20
    )
    assigned_rows = assignment_df.collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert Counter(row[:3] for row in assigned_rows) == expected
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in assigned_rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(shard_sizes) == set(range(5)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())
    reassigned_df = assign_shards(
        make_documents_df(spark, rows[::-1], 2), 5, items_per_bundle=20
    )
    assert collect_row_counts(reassigned_df) == collect_row_counts(assignment_df)


def test_shards_with_custom_grouping_key_round_trip(spark, tmp_path):
    rows = [
        (*row, f"site {n % 2}" if n else None)
        for n, row in enumerate(make_edge_case_rows())
    ]
    docs_df = make_documents_df(spark, rows)
    assignment_df = assign_shards(docs_df, 24, group_by=F.col("source"))
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(stored_df, "doc_id", "text") == Counter(
        (n, text or "") for n, text, _ in rows
    )
    assert collect_row_counts(
        stored_df, "doc_id", "shard", "slot"
    ) == collect_row_counts(assignment_df, "doc_id", "shard", "slot")
    assert len(collect_row_counts(stored_df, "shard")) == 3


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 24).isEmpty()
