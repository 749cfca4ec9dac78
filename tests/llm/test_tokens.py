"""Tests for token encoding, counting and storage, compared with tokenizing the full text."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hirescope.llm.encoding import Encoder
from hirescope.llm.token_counts import count_tokens
from hirescope.llm.token_store import (
    StorageLayout,
    fetch_tokens,
    read_segments,
    build_token_manifest,
    write_tokens,
)
from hirescope.session import session_settings
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    id_order,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85   　'.,<|>!1٣aZéàß漢😀́",
    *("  ", "'s", "'ll", "the", " the", "<|endoftext|>", "endoftext", "|>"),
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    sliced = pa.array(["skipped", *texts]).slice(1)
    ids, offsets = encoder.encode(sliced)
    expected = [plain_ids(text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(sliced).tolist() == list(map(len, expected))


def test_counts_tokens_for_edge_case_rows(spark, encoder, plain_ids):
    counts_df = count_tokens(make_documents_df(spark, make_edge_case_rows()), encoder)
    expected = [
        (n, len((text or "").encode()), len(plain_ids(text)))
        for n, text in make_edge_case_rows()
    ]
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        expected
    )
    assert collect_row_counts(counts_df.filter("n_chunks > 1"), "doc_id") == {
        (9004,): 1
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_are_exact_across_chunk_boundaries(spark, tokenizer_folder, name):
    encoder = Encoder.load(spark, str(tokenizer_folder / name))
    rng = Random(1)
    texts = [
        generate_text(1, 400),
        generate_text(2, 400)[:570] + "x" * 70 + generate_text(3, 400)[:500],
        generate_text(4, 90) + "ab" * 1500 + generate_text(5, 200),
        "a" * 3000,
        " " * 3000 + "end",
        "<|endoftext|>" * 200,
        "'s" * 1001,
        *("".join(rng.choices(FRAGMENTS, k=900)) for _ in range(40)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    counts = sorted(
        count_tokens(docs_df, encoder, chunk_chars=600, overlap_chars=36).collect()
    )
    full_encodings = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.n_tokens for row in counts] == [
        len(encoding) for encoding in full_encodings
    ]
    # A long word spanning a chunk boundary needs a wider overlap; a one-word text needs one chunk.
    assert (counts[1].n_chunks, counts[3].n_chunks) == (2, 1)


def test_token_store_round_trip(spark, tmp_path, encoder, plain_ids):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(60, 0, -1)),
    ]
    path = str(tmp_path / "store")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout = StorageLayout(ids_per_segment=50)
        write_tokens(
            make_documents_df(spark, rows), path, encoder, end_id=2, layout=layout
        )
    manifest = build_token_manifest(spark, path).orderBy("start").collect()

    doc_tokens = [
        (doc_id, np.array([*plain_ids(text), 2], "<u4")) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in doc_tokens
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in manifest)
        == expected
    )
    assert [row.doc_id for row in manifest] == sorted(
        (n for n, _ in rows), key=id_order
    )
    end_offsets = np.cumsum([row.n_tokens for row in manifest])
    assert [row.start for row in manifest] == [0, *end_offsets[:-1]]
    fetched = dict(fetch_tokens(spark, path, [9001, 9004, 777]).collect())
    assert fetched == {9001: [2], 9004: dict(doc_tokens)[9004].tolist()}
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_documents_df(spark, rows), path, encoder, end_id=2)


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, tmp_path, encoder
):
    text = F.sha2(F.col("id").cast("string"), 256).alias("text")
    docs_df = spark.range(0, 60_000, 2).select(F.col("id").alias("doc_id"), text)
    path = str(tmp_path / "store")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            docs_df, path, encoder, end_id=2, layout=StorageLayout(stripe_bytes=200_000)
        )
    (orc_path,) = (tmp_path / "store").glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2
    assert orc.ORCFile(orc_path).file_version == "0.12"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        rows_per_partition = collect_row_counts(
            read_segments(spark, path).select(F.spark_partition_id())
        )
    assert len(rows_per_partition) > 2 and rows_per_partition.total() == 30_000

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = read_segments(spark, path).filter(F.col("doc_id") == doc_id)
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(31_000) <= 1000
    # Only the Bloom filter can rule out a missing ID within a row group's min/max range.
    assert count_scanned_rows(31_001) == 0


def test_handles_empty_input(spark, tmp_path, encoder):
    assert count_tokens(make_documents_df(spark, []), encoder).isEmpty()
    write_tokens(
        make_documents_df(spark, []), str(tmp_path / "store"), encoder, end_id=2
    )
    assert build_token_manifest(spark, str(tmp_path / "store")).isEmpty()
