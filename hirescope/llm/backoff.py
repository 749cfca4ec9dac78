"""Stupid-backoff language model scoring (Brants et al., 2007) using joins with count tables.

A word's score is count(n-gram) / count(context) for the longest known n-gram ending at that word,
multiplied by the backoff factor for each dropped context word. Unigram counts are divided by the
total word count, and an out-of-vocabulary word gets a count of 1 after one more backoff step.

1. Texts are split into blocks of a few megabytes and exploded into hashed n-grams. Each block
   emits each distinct n-gram once, so frequent words do not cause skew.
2. The n-grams are aggregated into count tables, which are partitioned into shards by hash.
3. For scoring, the exploded n-grams are joined with their shard's count table. The counts are
   then regrouped by block, where scores are aggregated per document.

Count tables are never broadcast or truncated. A corpus has several n-grams per word, so one row
per n-gram would be many times the corpus size. Instead, the n-grams of each block and shard are
shuffled as one row of arrays. Shards are processed in a few waves to limit shuffle disk usage.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    find_run_starts,
    stable_argsort,
    slice_batches_by_text_size,
)
from hirescope.llm.documents import document_id, document_text
from hirescope.llm.spreading import get_shuffle_partitions
from hirescope.llm.words import Words
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize

DEFAULT_BACKOFF = 0.4

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, places binary"
)
_COUNTS_SCHEMA = "shard bigint, grams array<bigint>, counts array<bigint>"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log_score double, n_backed_off bigint, n_unknown bigint"
_SETTINGS_SCHEMA = "order int, shards bigint, n_words bigint"


@dataclass(frozen=True)
class PartitionSettings:
    """Settings that control how the work is partitioned. They do not affect scores."""

    block_bytes: int = 4 << 20
    grams_per_shard: int = 1_000_000
    waves: int = 4

    def shard_ranges(self, num_shards: int) -> list[range]:
        """Return the range of shards processed in each wave."""
        step = -(-num_shards // self.waves)
        return [
            range(start, min(start + step, num_shards))
            for start in range(0, num_shards, step)
        ]


@dataclass(frozen=True)
class ModelMetadata:
    """A model's maximum n-gram order, shard count and training word count."""

    order: int
    shards: int
    n_words: int


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as sorted n-gram hashes (`grams`) and their `counts` per `shard`."""

    counts: DataFrame
    shape: ModelMetadata

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model written by `save`."""
        settings = spark.read.parquet(f"{path}/settings").first()
        return cls(
            spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts"),
            ModelMetadata(*settings),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. It cannot be loaded until the write completes."""
        spark = self.counts.sparkSession
        with workspace(spark):
            self.counts.write.parquet(f"{path}/counts")
        settings = spark.createDataFrame([astuple(self.shape)], _SETTINGS_SCHEMA)
        settings.coalesce(1).write.parquet(f"{path}/settings")


def train(
    corpus: DataFrame,
    *,
    order: int = 3,
    sizing: PartitionSettings = PartitionSettings(),
) -> NgramModel:
    """Count the n-grams in all rows, including duplicates. N-grams never span documents."""
    with workspace(corpus.sparkSession) as persist_result:
        blocks = _tokenize_into_blocks(corpus, sizing)
        metadata = _compute_model_metadata(blocks, order, sizing)
        count_tables = [
            persist_result(
                _build_count_tables(_explode_ngrams(blocks, metadata, shard_range))
            )
            for shard_range in sizing.shard_ranges(metadata.shards)
        ]
        return NgramModel(reduce(DataFrame.unionByName, count_tables), metadata)


def score(
    docs: DataFrame,
    model: NgramModel,
    *,
    backoff: float = DEFAULT_BACKOFF,
    sizing: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `log_score` (natural log) and per-word `perplexity`.

    `n_backed_off` counts words not matched with their full context, and `n_unknown` counts
    out-of-vocabulary words. Null or empty text scores 0 with null perplexity. Duplicate rows and
    null ids are preserved, empty input gives empty output, and extra columns are ignored.
    """
    with workspace(docs.sparkSession) as persist_result:
        blocks = _tokenize_into_blocks(docs, sizing)
        wave_counts = []
        for shard_range in sizing.shard_ranges(model.shape.shards):
            count_tables = model.counts.filter(
                F.col("shard").between(shard_range[0], shard_range[-1])
            )
            wave_counts.append(
                _join_ngram_counts(
                    _explode_ngrams(blocks, model.shape, shard_range).drop("counts"),
                    count_tables,
                )
            )
        return persist_result(
            _aggregate_scores(
                blocks, wave_counts, model.shape, backoff, leave_out=False
            )
        )


def score_leave_one_out(
    docs: DataFrame,
    *,
    order: int = 3,
    backoff: float = DEFAULT_BACKOFF,
    sizing: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Score each row like `score`, using a model trained on all other rows.

    A row's own n-grams are subtracted from the counts so it cannot predict itself; its duplicates
    still count. N-grams that occur only once therefore cannot affect a score and are pruned.
    """
    with workspace(docs.sparkSession) as persist_result:
        blocks = _tokenize_into_blocks(docs, sizing)
        wave_counts = []
        metadata = _compute_model_metadata(blocks, order, sizing)
        for shard_range in sizing.shard_ranges(metadata.shards):
            # Both sides of the join read the same shuffle, so the texts are exploded only once.
            ngrams = _explode_ngrams(blocks, metadata, shard_range)
            wave_counts.append(
                _join_ngram_counts(ngrams, _build_count_tables(ngrams, min_count=2))
            )
        return persist_result(
            _aggregate_scores(blocks, wave_counts, metadata, backoff, leave_out=True)
        )


def _tokenize_into_blocks(docs: DataFrame, sizing: PartitionSettings) -> DataFrame:
    """Tokenize all texts once and materialize the result with one row per `block`."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches, sizing.block_bytes):
            words = Words.of(batch["text"])
            offsets = np.array([0, batch.num_rows])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_ids": to_list_array(batch["doc_id"], offsets),
                    "lengths": to_list_array(words.lengths, offsets),
                    "vocabulary": [words.vocabulary.tobytes()],
                    "places": [_compress_integers(words.places.astype(np.int32))],
                }
            )

    blocks = docs.select(document_id(), document_text()).mapInArrow(
        tokenize_batches, _BLOCK_SCHEMA
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _compute_model_metadata(
    blocks: DataFrame, order: int, sizing: PartitionSettings
) -> ModelMetadata:
    if order < 1:
        raise ValueError("the order must be at least 1")
    n_words = (
        blocks.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    )
    min_shards = sizing.waves * get_shuffle_partitions(blocks.sparkSession)
    return ModelMetadata(
        order, max(order * n_words // sizing.grams_per_shard, min_shards), n_words
    )


def _build_count_tables(ngrams: DataFrame, min_count: int = 1) -> DataFrame:
    def sum_shard_counts(shard: pa.Table) -> pa.Table:
        hashes = flatten_list_array(shard["grams"])[0]
        counts = flatten_list_array(shard["counts"])[0]
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        starts = find_run_starts(hashes)
        totals = np.add.reduceat(counts[sort_indices].astype(np.int64), starts)
        meets_min_count = totals >= min_count
        row = {
            "grams": [hashes[starts][meets_min_count]],
            "counts": [totals[meets_min_count]],
        }
        return pa.table({"shard": shard["shard"][:1], **row})

    return ngrams.groupBy("shard").applyInArrow(sum_shard_counts, _COUNTS_SCHEMA)


def _join_ngram_counts(ngrams: DataFrame, count_tables: DataFrame) -> DataFrame:
    """Join n-grams with the count tables and materialize the resulting `counts` per `block`."""
    return materialize(
        ngrams.groupBy("shard")
        .cogroup(count_tables.groupBy("shard"))
        .applyInArrow(
            _lookup_shard_counts, "block bigint, shard bigint, counts array<bigint>"
        )
        .groupBy("block")
        .applyInArrow(_merge_block_counts, "block bigint, shard bigint, counts binary")
    )


def _aggregate_scores(
    blocks: DataFrame,
    wave_counts: list[DataFrame],
    metadata: ModelMetadata,
    backoff: float,
    *,
    leave_out: bool,
) -> DataFrame:
    def score_documents(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        count_arrays = (
            _decompress_integers(blob.as_py(), np.int64)
            for blob in block_counts.sort_by("shard")["counts"]
        )
        counts = np.concatenate([np.zeros(0, np.int64), *count_arrays])
        scores = _score_block(
            _decode_block_words(block, 0), counts, metadata, backoff, leave_out
        )
        return pa.table({"doc_id": block["doc_ids"][0].values, **scores})

    if not 0 < backoff <= 1:
        raise ValueError("the back-off factor must lie in (0, 1]")
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.unionByName, wave_counts).groupBy("block"))
        .applyInArrow(score_documents, _SCORES_SCHEMA)
        .withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))
    )


def _explode_ngrams(
    blocks: DataFrame, metadata: ModelMetadata, shard_range: range
) -> DataFrame:
    """Return sorted distinct `grams` and their `counts` per `block` and `shard` in the range."""
    # Each shard covers an equal-width range of the 63-bit hash space.
    shard_width = -(-(1 << 63) // metadata.shards)
    min_hash = shard_range.start * shard_width
    max_hash = min(shard_range.stop * shard_width, 1 << 63) - 1

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                hashes = _hash_ngrams(
                    _decode_block_words(batch, row_index), metadata.order
                ).ravel()
                hashes_in_range = hashes.take(
                    np.flatnonzero((hashes >= min_hash) & (hashes <= max_hash))
                )
                hashes, counts = np.unique(hashes_in_range, return_counts=True)
                shard_ids = (hashes.view(np.uint64) // np.uint64(shard_width)).view(
                    np.int64
                )
                offsets = np.append(find_run_starts(shard_ids), len(hashes))
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.repeat(batch["block"][row_index], len(offsets) - 1),
                        "shard": shard_ids[offsets[:-1]],
                        "grams": to_list_array(hashes, offsets),
                        "counts": to_list_array(counts.astype(np.int32), offsets),
                    }
                )

    schema = "block bigint, shard bigint, grams array<bigint>, counts array<int>"
    return blocks.drop("doc_ids").mapInArrow(explode_batches, schema)


def _lookup_shard_counts(queries: pa.Table, table: pa.Table) -> pa.Table:
    """Look up each n-gram in one shard's count table, defaulting to 0."""
    query_hashes, offsets = flatten_list_array(queries["grams"])
    table_hashes = np.append(flatten_list_array(table["grams"])[0], -1)
    table_counts = np.append(flatten_list_array(table["counts"])[0], 0)
    indices = np.searchsorted(table_hashes[:-1], query_hashes)
    query_counts = np.where(
        table_hashes[indices] == query_hashes, table_counts[indices], 0
    )
    return queries.select(["block", "shard"]).append_column(
        "counts", to_list_array(query_counts, offsets)
    )


def _merge_block_counts(block: pa.Table) -> pa.Table:
    """Merge a block's counts from one wave into a single row, ordered by n-gram hash."""
    block = block.sort_by("shard")
    counts = pa.array([_compress_integers(flatten_list_array(block["counts"])[0])])
    return block.select(["block", "shard"]).slice(0, 1).append_column("counts", counts)


def _score_block(
    words: Words,
    counts: np.ndarray,
    metadata: ModelMetadata,
    backoff: float,
    leave_out: bool,
) -> dict[str, np.ndarray]:
    """Compute a block's score columns from the counts of its distinct n-grams, ordered by hash."""
    num_docs = len(words.lengths)
    order = metadata.order
    doc_indices = np.repeat(np.arange(num_docs, dtype=np.int32), words.lengths)
    context_counts = np.maximum(metadata.n_words - leave_out * words.lengths, 1)[
        doc_indices
    ]
    numerator = np.ones_like(context_counts)
    denominator = context_counts
    matched_order = np.zeros_like(doc_indices)
    for n, ngram_counts in enumerate(
        _get_counts_by_word(words, counts, order, doc_indices, leave_out), 1
    ):
        is_known = ngram_counts > 0
        numerator = np.where(is_known, ngram_counts, numerator)
        denominator = np.where(is_known, context_counts, denominator)
        matched_order = np.where(is_known, n, matched_order)
        context_counts = np.roll(ngram_counts, 1)
    ratio = numerator / np.maximum(denominator, numerator)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, num_docs).astype(np.float64)

    backoff_steps = np.minimum(words.positions() + 1, order) - matched_order
    return {
        "n_words": words.lengths,
        "log_score": sum_by_document(np.log(ratio) + backoff_steps * math.log(backoff)),
        "n_backed_off": sum_by_document(backoff_steps > 0).astype(np.int64),
        "n_unknown": sum_by_document(matched_order == 0).astype(np.int64),
    }


def _get_counts_by_word(
    words: Words,
    counts: np.ndarray,
    order: int,
    doc_indices: np.ndarray,
    leave_out: bool,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word for each order, or 0 if there is none."""
    hashes = _hash_ngrams(words, order).ravel()
    sort_indices = stable_argsort(hashes)
    hashes = hashes[sort_indices]
    first_valid = np.searchsorted(hashes, 0)
    sort_indices = sort_indices[first_valid:]
    hashes = hashes[first_valid:]
    ngram_counts = np.repeat(
        counts, np.diff(find_run_starts(hashes), append=len(hashes))
    )
    if leave_out:
        # The stable sort keeps equal n-grams in text order, so those of a document are contiguous.
        in_doc_counts = np.diff(
            find_run_starts(hashes, np.tile(doc_indices, order)[sort_indices]),
            append=len(hashes),
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts_by_word = np.zeros(order * len(doc_indices), np.int64)
    counts_by_word[sort_indices] = ngram_counts
    return counts_by_word.reshape(order, -1)


def _hash_ngrams(words: Words, order: int) -> np.ndarray:
    """Return the 63-bit hash of the n-gram ending at each word for each order, or -1 if none."""
    hashes = words.grams(order).view(np.int64)
    hashes &= (1 << 63) - 1
    doc_starts = lengths_to_offsets(words.lengths)[:-1]
    for position in range(order - 1):
        hashes[position + 1 :, doc_starts[words.lengths > position] + position] = -1
    return hashes


def _decode_block_words(blocks: pa.RecordBatch | pa.Table, row_index: int) -> Words:
    return Words(
        np.frombuffer(blocks["vocabulary"][row_index].as_py(), np.uint64),
        _decompress_integers(blocks["places"][row_index].as_py(), np.int32),
        blocks["lengths"][row_index].values.to_numpy(),
    )


def _compress_integers(integers: np.ndarray) -> bytes:
    """Compress mostly small integers with Zstandard after grouping their bytes by significance."""
    return zstandard.compress(
        integers.view(np.uint8).reshape(-1, integers.itemsize).T.tobytes(), 1
    )


def _decompress_integers(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.frombuffer(
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )
