"""Test the cuckoo filter, and compare incremental line deduplication with a full recompute."""

import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from hirescope.llm.cuckoo import CuckooFilter
from hirescope.llm.documents import WHITESPACE
from hirescope.llm.line_dedup import LineIndex
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    id_order,
    make_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(WHITESPACE).translate(ASCII_LOWERCASE_MAP)

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(id_order(doc_id))
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or min(ids_by_line[normalize(x)]) == id_order(doc_id)
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def test_cuckoo_filter_supports_lookup_and_removal():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 250_000)
    # Force collisions by flipping a bit that affects neither the bucket nor the fingerprint.
    members = np.concatenate([hashes[:45_000], hashes[:500] ^ (1 << 31)])
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(members).to_bytes())
    assert cuckoo.may_contain(members).all()
    assert cuckoo.may_contain(hashes[45_000:]).mean() < 3e-4
    cuckoo.remove(members[:20_000])
    assert cuckoo.may_contain(members[20_000:]).all()
    assert cuckoo.may_contain(members[500:20_000]).mean() < 1e-3
    cuckoo.remove(members[20_000:])
    assert not cuckoo.slots.any()
    assert not cuckoo.add(hashes)


def test_keeps_shared_lines_only_in_document_with_smallest_id(spark):
    rows = [
        (
            1,
            "Ten chars!\nnine char\nTen chars!\nÉ is not folded"
            + "\nonly here, twice" * 2,
        ),
        (2, " \tTEN CHARS!\r\nnine char\né is not folded\n\nten chars!\n"),
        (3, "ten chars!"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = LineIndex.empty(spark).insert(docs_df).deduplicate(docs_df)
    actual = collect_row_counts(result_df, *RESULT_COLUMNS)
    assert actual == reference_line_dedup(rows)
    expected_subset = {
        (*rows[0], 6, 0),
        (2, "nine char\né is not folded\n\n", 6, 2),
        (3, "", 1, 1),
    }
    assert expected_subset <= set(actual)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert Counter((*row[:2], *row[-2:]) for row in result_df.collect()) == actual


def test_out_of_order_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    def make_text(n):
        return (
            "".join(f"shared line {n * k % 401}\n" for k in range(1, 9))
            + "the same footer"
        )

    def count_filter_entries(index):
        filters = [
            CuckooFilter.from_bytes(row.slots) for row in index.filters.collect()
        ]
        return sum(np.count_nonzero(cuckoo.slots) for cuckoo in filters)

    rows = [(n, make_text(n)) for n in range(150)]
    initial_index = LineIndex.empty(spark).insert(make_documents_df(spark, rows[140:]))
    # The initial filters are tiny, so this insert overflows them.
    index = initial_index.insert(make_documents_df(spark, rows[:145]))
    assert collect_row_counts(
        index.deduplicate(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)
    assert (
        count_filter_entries(index) == index.counts.filter("n_docs > 1").count() > 300
    )

    index.save(str(tmp_path / "index"))
    deleted_ids_df = spark.range(-5, 140).select(F.col("id").alias("doc_id"))
    reverted_index = LineIndex.load(spark, str(tmp_path / "index")).delete(
        deleted_ids_df
    )
    assert collect_row_counts(reverted_index.counts) == collect_row_counts(
        initial_index.counts
    )
    assert count_filter_entries(reverted_index) == count_filter_entries(initial_index)
    remaining_rows = rows[140:]
    assert collect_row_counts(
        reverted_index.deduplicate(make_documents_df(spark, remaining_rows)),
        *RESULT_COLUMNS,
    ) == reference_line_dedup(remaining_rows)


def test_shard_count_grows_with_index_size(spark):
    rows = [(n, f"a line for two, number {n // 2}") for n in range(200)]
    docs_df = make_documents_df(spark, rows)
    index = LineIndex.empty(spark, keys_per_shard=10).insert(docs_df)
    assert index.shards >= 10
    assert collect_row_counts(
        index.deduplicate(docs_df), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        LineIndex.empty(spark)
        .insert(docs_df)
        .delete(docs_df)
        .deduplicate(docs_df)
        .isEmpty()
    )
