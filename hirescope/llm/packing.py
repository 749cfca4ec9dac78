"""Pack sequences into batches with a fixed token budget, bucketed by length to minimize padding.

Every sequence is padded to its bucket length. Bucket lengths are chosen by dynamic programming
over the sequence length histogram, which has at most `max_length` entries regardless of corpus
size.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.documents import document_id
from hirescope.llm.encoding import Encoder
from hirescope.llm.spreading import salted_join, replicate_rows, with_random_rank
from hirescope.llm.token_counts import count_tokens
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize

_COPIES_PER_TASK = 10_000
# Chunking costs several times more per byte, so only split texts that would cause straggler tasks.
_CHARS_PER_TASK = 1 << 18


def pack_documents(docs: DataFrame, encoder: Encoder, **options: int) -> DataFrame:
    """Run `pack_batches` on texts, counting each one's tokens plus EOS, as in a token store.

    A null or empty text becomes a sequence containing only the EOS token.
    """
    counts = count_tokens(docs, encoder, chunk_chars=_CHARS_PER_TASK)
    return pack_batches(counts.withColumn("n_tokens", F.col("n_tokens") + 1), **options)


def pack_batches(
    lengths: DataFrame,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Build a batch layout with one row per sequence from each document's `doc_id` and `n_tokens`.

    Documents are split into sequences of `max_length` plus a remainder, so no tokens are lost. A
    sequence spans `n_tokens` tokens from `token_start`. It is assigned a `bucket`, `padded_length`,
    `batch` and `slot`; the last two are consecutive from 0. A batch holds as many padded sequences
    from one bucket as fit in `token_budget`, assigned by hash; only a bucket's last batch may be
    partial.

    Duplicate rows, such as those produced by mixing, are all packed and distinguished by `copy`.
    Null is treated as a regular id. A null or zero length produces no sequence, empty input returns
    no rows, and other columns are ignored.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "need at least one bucket, and a budget that holds the longest sequence"
        )
    with workspace(lengths.sparkSession) as persist:
        sequences = materialize(_split_into_sequences(lengths, max_length))
        histogram = dict(sequences.groupBy("n_tokens").count().collect())
        padded_lengths = find_optimal_buckets(histogram, buckets) or [max_length]

        plans, first_batch = [], 0
        for lower, upper in zip([0, *padded_lengths], padded_lengths):
            capacity = token_budget // upper
            plan = {
                "padded_length": upper,
                "capacity": capacity,
                "first_batch": first_batch,
            }
            plans.append(
                F.struct(*(F.lit(v).cast("bigint").alias(k) for k, v in plan.items()))
            )
            n_sequences = sum(
                count for length, count in histogram.items() if lower < length <= upper
            )
            first_batch += -(-n_sequences // capacity)

        bucket = F.size(
            F.filter(F.lit(padded_lengths), lambda upper: upper < F.col("n_tokens"))
        )
        ranked = with_random_rank(
            sequences.withColumn("bucket", bucket),
            "rank",
            group="bucket",
            drawn_from=sequences.columns,
            seed=seed,
        )
        return persist(
            ranked.withColumn("plan", F.get(F.array(*plans), "bucket")).select(
                *sequences.columns,
                "bucket",
                F.col("plan.padded_length").cast("int").alias("padded_length"),
                F.expr("plan.first_batch + rank div plan.capacity").alias("batch"),
                F.expr("cast(rank % plan.capacity as int)").alias("slot"),
            )
        )


def fill_sequences(layout: DataFrame, segments: DataFrame, *, pad_id: int) -> DataFrame:
    """Add padded `input_ids` to each sequence in a layout, using a token store's segments.

    The store must contain each document in the layout exactly once. Each distinct sequence is
    assembled once, regardless of how many copies the layout has.
    """
    key_columns = ["doc_id", "token_start"]
    # Sequences start at multiples of the longest length, so overlaps can be computed per segment.
    stride = layout.agg(F.max("n_tokens")).first()[0] or 1
    last_offset = F.col("offset") + F.size("ids") - 1
    starts = F.sequence(
        F.col("offset") - F.col("offset") % stride, last_offset, F.lit(stride)
    )
    slice_start = F.greatest(F.col("token_start") - F.col("offset"), F.lit(0))
    slice_length = F.col("token_start") + stride - F.col("offset") - slice_start
    slice_ids = F.slice("ids", (slice_start + 1).cast("int"), slice_length.cast("int"))
    sorted_slices = F.array_sort(
        F.collect_list(F.struct("offset", slice_ids.alias("ids")))
    )
    sequences = (
        segments.select(
            "doc_id", "offset", "ids", F.explode(starts).alias("token_start")
        )
        .groupBy(F.struct(*key_columns).alias("piece"))
        .agg(F.flatten(sorted_slices["ids"]).alias("input_ids"))
    )
    padding = F.array_repeat(
        F.lit(pad_id), F.col("padded_length") - F.size("input_ids")
    )
    keyed = layout.withColumn("piece", F.struct(*key_columns))
    return (
        salted_join(keyed, sequences, ["piece"], spread_by="copy")
        .withColumn("input_ids", F.concat("input_ids", padding))
        .drop("piece")
    )


def find_optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` bucket lengths, in ascending order, that minimize total padding.

    A bucket's optimal start is non-decreasing in its end, so each layer of the recurrence is solved
    with divide-and-conquer optimization. Ties are broken by the earliest start.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    # cost[i] is the padded token count for the i shortest lengths, initially using one bucket.
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low > high:
                continue
            end = (low + high) // 2
            candidates = slice(min_start, min(max_start, end - 1) + 1)
            costs = (
                cost[candidates]
                + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
            )
            start = min_start + int(costs.argmin())
            next_cost[end], starts[end] = costs.min(), start
            stack += [
                (low, end - 1, min_start, start),
                (end + 1, high, start, max_start),
            ]
        cost = next_cost
        backpointers.append(starts)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bucket_lengths[::-1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    copy_counts = (
        lengths.select(document_id(), F.col("n_tokens").cast("bigint").alias("length"))
        .filter("length > 0")
        .groupBy("doc_id", "length")
        .count()
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))
    sequence_length = F.least(F.col("length") - F.col("token_start"), F.lit(max_length))
    return (
        replicate_rows(copy_counts, "count", run_length=_COPIES_PER_TASK)
        .withColumn("token_start", F.explode(starts))
        .select("doc_id", "copy", "token_start", sequence_length.alias("n_tokens"))
    )
