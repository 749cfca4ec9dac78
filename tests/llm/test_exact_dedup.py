"""Test exact deduplication against a pure-Python reference, including hash collisions."""

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirescope.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    id_order,
    make_edge_case_rows,
    split_words,
)

ROWS = [
    (1, "ab c"),
    (3, "a\tb\nc"),
    (2, "a b c"),
    (4, "a bc"),
    (5, "Abc"),
    (6, "abd"),
    *((n, "the same notice" + " " * (n % 3)) for n in range(100, 400)),
    *make_edge_case_rows(),
]


def expected_rows():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups["".join(split_words(text))].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), id_order(row[0])))
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest, text


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, as_if_large):
    actual = collect_row_counts(
        find_exact_duplicates(make_documents_df(spark, ROWS, 5), salts=2)
    )
    assert actual == Counter(row[:5] for row in expected_rows())
    assert {row[:3] for row in actual} >= {
        (1, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (399, 101, 300),
    }


def test_hash_collisions_do_not_merge_distinct_documents(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), digest=lambda content: F.length(content) % 2
    )
    assert collect_row_counts(result_df.drop("digest")) == Counter(
        row[:4] for row in expected_rows()
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == {
        (r[0], r[5]): 1 for r in expected_rows() if r[3]
    }
    assert set(collect_row_counts(deduplicated_df)) <= set(collect_row_counts(docs_df))


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
