"""Store token ids in ORC files that support stripe-level reads and lookups by document id.

Each file holds a sorted range of document ids. Token ids are stored as an integer column, which ORC
compresses with run-length encoding and bit packing. File, stripe and row group statistics and a
Bloom filter on `doc_id` let lookups skip most of the data, and each stripe can be read by a
separate task.

Each row is one segment of a document, which keeps read batches small regardless of text length:

| part, ordinal | The file's partition index, and the document's index within that file.  |
| doc_id        | The document id.                                                        |
| n_tokens      | The document's total token count, including the end token.              |
| offset, ids   | The segment's token offset within the document, and its token ids.      |
"""

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    slice_batches_by_text_size,
)
from hirescope.llm.documents import document_id, document_text
from hirescope.llm.encoding import Encoder
from hirescope.llm.spreading import with_prefix_sum
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize

_ENCODED_SCHEMA = (
    "doc_id bigint, ordinal bigint, n_tokens bigint, offset bigint, ids array<int>"
)
SEGMENT_SCHEMA = f"{_ENCODED_SCHEMA}, part int"

# The CRC-32 generator polynomial in reflected form: the highest bit is the constant term.
_CRC_POLYNOMIAL = 0xEDB88320


@dataclass(frozen=True)
class StorageLayout:
    """ORC layout settings. Smaller units improve pruning at the cost of compression."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    ids_per_segment: int = 4096
    bloom_false_positive_rate: float = 0.01

    def writer_options(self) -> dict[str, str]:
        """Return the ORC writer options for this layout."""
        return {
            "compression": "zstd",
            # Format version 0.12 enables RLEv2 encoding for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.rows_per_index_entry, 5000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positive_rate),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Encode each full text, append `end_id`, and write the token ids to a new directory.

    All rows are written, including duplicates. A null or empty text is stored as just `end_id`.
    Rows are sorted by `doc_id` (nulls first), then by text hash. Empty input produces an empty
    store. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_written = 0
        for batch in slice_batches_by_text_size(batches):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            lengths = np.diff(bounds) + 1
            segment_counts = -(-lengths // layout.ids_per_segment)
            doc_indices = np.repeat(np.arange(batch.num_rows), segment_counts)
            segment_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(segment_counts)[doc_indices]
            )
            offsets = segment_indices * layout.ids_per_segment
            segment_bounds = np.append(
                lengths_to_offsets(lengths)[doc_indices] + offsets, len(ids)
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "ordinal": docs_written + doc_indices,
                    "n_tokens": lengths[doc_indices],
                    "offset": offsets,
                    "ids": to_list_array(ids, segment_bounds),
                }
            )
            docs_written += batch.num_rows

    # Sort before encoding so that sampling for range partitioning does not run the tokenizer.
    sort_keys = ("doc_id", F.xxhash64("text"))
    with workspace(docs.sparkSession):
        (
            docs.select(document_id(), document_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_batches, _ENCODED_SCHEMA)
            .withColumn("part", F.spark_partition_id())
            .write.options(**layout.writer_options())
            .orc(path, mode="errorifexists")
        )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read all segments. `doc_id` predicates are pushed down to ORC statistics and Bloom filters."""
    return spark.read.schema(SEGMENT_SCHEMA).orc(path)


def fetch_tokens(spark: SparkSession, path: str, doc_ids: Collection[int]) -> DataFrame:
    """Return the token `ids` of the given documents, reading only row groups that may match."""
    sorted_segments = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        read_segments(spark, path)
        .filter(F.col("doc_id").isin(*doc_ids))
        .groupBy("doc_id", "part", "ordinal")
        .agg(F.flatten(sorted_segments["ids"]).alias("ids"))
        .select("doc_id", "ids")
    )


def build_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Scan all token ids and return each document's `start`, `n_tokens` and `ids_crc32`.

    `start` is the token count of all preceding documents. The checksum covers the ids as
    little-endian 32-bit integers. CRCs are linear, so segments are checksummed independently and
    combined with XOR.
    """
    checksum_schema = (
        "doc_id bigint, part int, ordinal bigint, n_ids bigint, crc bigint"
    )
    with workspace(spark) as save_result:
        doc_stats = materialize(
            read_segments(spark, path)
            .mapInArrow(_compute_partial_checksums, checksum_schema)
            .groupBy("part", "ordinal", "doc_id")
            .agg(F.sum("n_ids").alias("n_tokens"), F.bit_xor("crc").alias("ids_crc32"))
        )
        manifest = with_prefix_sum(
            doc_stats, "start", F.col("n_tokens"), cell=F.col("part"), order=["ordinal"]
        )
        return save_result(manifest.select("doc_id", "start", "n_tokens", "ids_crc32"))


def _compute_partial_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, bounds = flatten_list_array(batch["ids"])
        ids = ids.astype("<u4")
        checksums = np.array(
            [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64
        )
        lengths = np.diff(bounds)
        suffix_lengths = (
            batch["n_tokens"].to_numpy() - batch["offset"].to_numpy() - lengths
        )
        key_cols = {name: batch[name] for name in ("doc_id", "part", "ordinal")}
        yield pa.RecordBatch.from_pydict(
            {
                **key_cols,
                "n_ids": lengths,
                "crc": _shift_checksums(checksums, suffix_lengths),
            }
        )


def _shift_checksums(checksums: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Multiply each checksum by x^32 per subsequent token id, using exponentiation by squaring."""
    power = np.array([_CRC_POLYNOMIAL])
    while (suffix_lengths > 0).any():
        checksums = np.where(
            suffix_lengths & 1, _gf2_multiply(checksums, power), checksums
        )
        power = _gf2_multiply(power, power)
        suffix_lengths = suffix_lengths >> 1
    return checksums


def _gf2_multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply polynomials over GF(2), modulo the CRC-32 generator polynomial."""
    product = np.zeros_like(left)
    for bit in range(31, -1, -1):
        product ^= (left >> bit & 1) * right
        right = right >> 1 ^ (right & 1) * _CRC_POLYNOMIAL
    return product
