"""Exact token counts, with large texts tokenized in parallel as overlapping chunks.

A large text is split at fixed boundaries, and each chunk is encoded with some overlap on each side.
Tokens near a chunk's edges may be wrong, so adjacent chunks are spliced at an anchor: a tokenizer
word boundary that both chunks place at the same offset, with matching ids for two full words on
each side, and far enough from their edges that no special token can be truncated.

Anchors are safe splice points. The left chunk matches the full-text encoding from its own left
anchor onward and has two words of lookahead, so the word boundary is real. The tokenizer splits
words left to right without lookbehind and encodes each independently, so the right chunk is also
correct from that point on.

If adjacent chunks share no anchor, e.g. inside a very long word, their overlap is widened and only
those chunks are re-encoded. If the overlap would exceed half a chunk, they are merged instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from hirescope.llm.batches import find_run_starts, slice_batches_by_text_size
from hirescope.llm.documents import document_id, document_text
from hirescope.llm.encoding import Encoder
from hirescope.llm.spreading import (
    materialize_with_row_ids,
    salted_join,
    get_shuffle_partitions,
)
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize

OVERLAP_GROWTH_FACTOR = 8
_ANCHOR_CONTEXT_WORDS = 2

# A chunk owns the character range [first, end) and also reads the overlap on each side.
_CHUNK_BOUND_COLUMNS = ("first", "end", "left_overlap", "right_overlap")
_CHUNK_SCHEMA = (
    "digest string, first bigint, end bigint, left_overlap bigint, right_overlap bigint"
)
# Maps each anchor in an overlap to the number of tokens that precede it in the chunk.
_ANCHOR_MAP_TYPE = "map<string, bigint>"


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and number of encoded chunks, `n_chunks`.

    Counts match encoding the full text without added special tokens, regardless of chunk and
    overlap size. Null and empty texts have zero tokens. Duplicate rows and null ids each get an
    output row, but identical large texts are encoded only once. Empty input returns no rows, and
    other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise ValueError("the overlap must be positive and at most half a chunk")

    def count_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            counts = pa.array(encoder.count(batch["text"]))
            yield batch.select(["doc_id", "n_bytes"]).append_column("n_tokens", counts)

    texts = docs.select(document_id(), document_text()).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    is_large = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)
    with workspace(docs.sparkSession) as save_result:
        counts = (
            texts.filter(~is_large)
            .mapInArrow(
                count_unchunked, "doc_id bigint, n_bytes bigint, n_tokens bigint"
            )
            .withColumn("n_chunks", F.lit(1).cast("bigint"))
        )
        large_docs = materialize_with_row_ids(
            texts.filter(is_large).withColumn("digest", F.sha2("text", 256))
        )
        if not large_docs.isEmpty():
            distinct_texts = large_docs.select("digest", "text").dropDuplicates(
                ["digest"]
            )
            counts_by_digest = _count_in_chunks(
                distinct_texts, encoder, chunk_chars, overlap_chars
            )
            large_doc_counts = salted_join(
                large_docs.drop("text"), counts_by_digest, ["digest"], spread_by="row"
            )
            counts = counts.unionByName(large_doc_counts.drop("digest", "row"))
        return save_result(counts)


def _count_in_chunks(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    def build_chunk_bounds(start: Column) -> Column:
        end = F.least(start + chunk_chars, "n_chars")
        left = F.when(start > 0, overlap_chars).otherwise(0)
        right = F.when(end < F.col("n_chars"), overlap_chars).otherwise(0)
        return F.struct(
            *(
                v.alias(name)
                for v, name in zip((start, end, left, right), _CHUNK_BOUND_COLUMNS)
            )
        )

    chunk_starts = F.sequence(F.lit(0), F.col("n_chars") - 1, F.lit(chunk_chars))
    texts_with_bounds = texts.withColumn(
        "n_chars", F.length("text").cast("bigint")
    ).withColumn("places", F.transform(chunk_starts, build_chunk_bounds))
    chunks = materialize(_align_chunks(_encode_chunks(texts_with_bounds, encoder)))
    while not (failed := chunks.filter("left_failed or right_failed")).isEmpty():
        reencoded = _encode_chunks(
            texts.join(_widen_failed_chunks(failed, chunk_chars // 2), "digest"),
            encoder,
        )
        aligned = chunks.filter("not (left_failed or right_failed)").select(
            *reencoded.columns
        )
        chunks = materialize(_align_chunks(aligned.unionByName(reencoded)))
    return chunks.groupBy("digest").agg(
        F.sum("contribution").alias("n_tokens"), F.count("*").alias("n_chunks")
    )


def _align_chunks(chunks: DataFrame) -> DataFrame:
    """Align each chunk with the next, and flag boundaries that have no common anchor."""
    window = Window.partitionBy("digest").orderBy("first")
    common_anchor = F.get(
        F.array_intersect(F.map_keys("right_anchors"), F.map_keys("next_anchors")), 0
    )
    # Count tokens up to the anchor, minus those the next chunk will count before it.
    contribution = (
        F.col("right_anchors")[common_anchor] - F.col("next_anchors")[common_anchor]
    )
    is_last = F.col("right_overlap") == 0
    return (
        chunks.withColumn("next_anchors", F.lead("left_anchors").over(window))
        .withColumn(
            "contribution", F.when(is_last, F.col("n_tokens")).otherwise(contribution)
        )
        .withColumn("right_failed", F.col("contribution").isNull())
        .withColumn("left_failed", F.lag("right_failed", default=False).over(window))
        .drop("next_anchors")
    )


def _widen_failed_chunks(failed: DataFrame, max_overlap: int) -> DataFrame:
    """Return each text's replacement bounds (`places`) for the chunks that failed to align."""
    for side in ("left", "right"):
        factor = F.when(F.col(f"{side}_failed"), OVERLAP_GROWTH_FACTOR).otherwise(1)
        failed = failed.withColumn(f"{side}_overlap", F.col(f"{side}_overlap") * factor)
    window = Window.partitionBy("digest").orderBy("first")
    return (
        failed.withColumn(
            "merged", F.count_if(F.col("left_overlap") <= max_overlap).over(window)
        )
        .groupBy("digest", "merged")
        .agg(
            F.min("first").alias("first"),
            F.max("end").alias("end"),
            F.min_by("left_overlap", "first").alias("left_overlap"),
            F.max_by("right_overlap", "first").alias("right_overlap"),
        )
        .groupBy("digest")
        .agg(F.collect_list(F.struct(*_CHUNK_BOUND_COLUMNS)).alias("places"))
    )


def _encode_chunks(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Slice each text by the bounds in `places`, repartition the chunks, and encode them."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder.tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        margin = max((len(token.content) for token in added_tokens), default=1)
        anchors_type = pa.map_(pa.string(), pa.int64())
        for batch in slice_batches_by_text_size(batches):
            counts, left_anchors, right_anchors = [], [], []
            for chunk in batch.to_pylist():
                encoding = tokenizer.encode(chunk["text"], add_special_tokens=False)
                counts.append(len(encoding))
                for side, anchors in zip(
                    (left_anchors, right_anchors),
                    _find_anchors(encoding, chunk, margin),
                ):
                    side.append(anchors)
            yield (
                batch.drop_columns("text")
                .append_column("n_tokens", pa.array(counts, pa.int64()))
                .append_column("left_anchors", pa.array(left_anchors, anchors_type))
                .append_column("right_anchors", pa.array(right_anchors, anchors_type))
            )

    schema = f"{_CHUNK_SCHEMA}, n_tokens bigint, left_anchors {_ANCHOR_MAP_TYPE}, right_anchors {_ANCHOR_MAP_TYPE}"
    return (
        texts.select("digest", "text", "places")
        .mapInArrow(_slice_chunks, f"{_CHUNK_SCHEMA}, text string")
        .repartition(get_shuffle_partitions(texts.sparkSession), "digest", "first")
        .mapInArrow(encode_batches, schema)
    )


def _slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Slice in Python, since Spark's substring would rescan the text from the start for each chunk.
    for batch in slice_batches_by_text_size(batches):
        chunks = []
        for row in batch.to_pylist():
            for bounds in row["places"]:
                start = bounds["first"] - bounds["left_overlap"]
                text = row["text"][start : bounds["end"] + bounds["right_overlap"]]
                chunks.append({"digest": row["digest"], **bounds, "text": text})
        yield from slice_batches_by_text_size([pa.RecordBatch.from_pylist(chunks)])


def _find_anchors(
    encoding: Encoding, chunk: dict, margin: int
) -> Iterator[list[tuple[str, int]]]:
    """Yield the anchors at the chunk's left boundary, then those at its right boundary.

    Each anchor is a (key, token index) pair, keyed by the surrounding word offsets and token ids.
    """
    base_offset = chunk["first"] - chunk["left_overlap"]
    ids = encoding.ids
    word_starts = find_run_starts(np.array(encoding.word_ids, np.int64)).tolist()
    spans = encoding.offsets
    offsets = [base_offset + spans[token][0] for token in word_starts]
    context_words = _ANCHOR_CONTEXT_WORDS
    for boundary_col, overlap_col in (
        ("first", "left_overlap"),
        ("end", "right_overlap"),
    ):
        radius = chunk[overlap_col] - margin
        low, high = np.searchsorted(
            offsets, [chunk[boundary_col] - radius, chunk[boundary_col] + radius]
        )
        anchors = {}
        for word in range(low + context_words, high - context_words):
            start = word - context_words
            end = word + context_words
            anchor_key = (
                offsets[start : end + 1],
                ids[word_starts[start] : word_starts[end]],
            )
            anchors[repr(anchor_key)] = word_starts[word]
        yield list(anchors.items())
