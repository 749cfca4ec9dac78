"""Link large groups of near-duplicates without pairwise comparisons.

Jaccard distance is a metric, so sets within half the distance threshold of a common centre are
all similar to each other. They form a core, whose link counts follow from its size, at the cost of
one exact comparison per member. A centre need not be a document: it consists of the shingles found
in the majority of a small sample. A poor centre shrinks the core but never causes false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.batches import slice_batches_by_text_size
from hirescope.llm.chosen_path import JoinSettings
from hirescope.llm.documents import DOCUMENT_KEY_TYPE
from hirescope.llm.spreading import salted_join
from hirescope.llm.words import shingle_sets
from hirescope.sources.scratch import materialize

_MEMBER_SCHEMA = f"node {DOCUMENT_KEY_TYPE}, copies bigint, core bigint"
_CENTRE_SAMPLE_SIZE = 15
# Prevents floating-point error from including a set just outside the radius.
_EPSILON = 1e-9


def find_cores(
    leaves: DataFrame, sets: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find core members in dense leaves and materialize their `node`, `copies` and `core`."""
    dense_leaves = leaves.filter("parts > 1")
    if dense_leaves.isEmpty():
        return leaves.sparkSession.createDataFrame([], _MEMBER_SCHEMA).limit(0)
    candidates = materialize(
        _assign_core_candidates(dense_leaves).join(
            sets.select("node", "copies"), "node"
        )
    )
    candidate_texts = materialize(
        texts.join(candidates, "node").dropDuplicates(["node"])
    )
    centres = materialize(_compute_centres(candidate_texts, settings))
    return materialize(
        _filter_core_candidates(
            salted_join(candidate_texts, centres, ["core"], spread_by="node"), settings
        )
    )


def build_core_links(cores: DataFrame) -> DataFrame:
    """Return each `node` with its core's minimum node (`anchor`) and its in-core `n_links`."""
    core_stats = cores.groupBy("core").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("rows")
    )
    return salted_join(cores, core_stats, ["core"], spread_by="node").select(
        "node", "anchor", (F.col("rows") - F.col("copies")).alias("n_links")
    )


def partition_leaves(leaves: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each (`node`, `bucket`) a `part`, to be compared with parts numbered below `rivals`.

    A dense bucket's largest core occupies the last parts, which are not compared with each other.
    """
    dense_leaves = materialize(
        leaves.filter("parts > 1").join(cores.drop("copies"), "node", "left")
    )
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("count", "core")))
    bucket_stats = (
        dense_leaves.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("sets"), largest_core.alias("largest"))
    )
    core_fraction = F.zeroifnull("largest.count") / F.col("sets")
    core_parts = F.ceil(F.col("parts") * core_fraction)
    other_parts = F.ceil(F.col("parts") * (1 - core_fraction))
    in_largest_core = F.col("core") == F.col("largest.core")
    row_hash = F.xxhash64("node", "bucket")
    part = F.when(
        in_largest_core, other_parts + F.pmod(row_hash, core_parts)
    ).otherwise(F.pmod(row_hash, other_parts))
    parts_to_compare = F.when(in_largest_core, other_parts).otherwise(
        other_parts + core_parts
    )
    single_part_leaves = leaves.filter("parts = 1").selectExpr(
        "node", "bucket", "0 as part", "1 as rivals"
    )
    return (
        salted_join(dense_leaves, bucket_stats, ["bucket"], spread_by="node")
        .select("node", "bucket", part.alias("part"), parts_to_compare.alias("rivals"))
        .filter("rivals > 0")
        .unionByName(single_part_leaves)
    )


def _assign_core_candidates(dense_leaves: DataFrame) -> DataFrame:
    """Assign each `node` a single candidate `core`.

    A group spans overlapping leaves across runs. To converge on one core, each leaf is labelled
    with the largest leaf of any of its nodes, and each node takes the largest label of its leaves.
    """
    bucket_labels = (
        dense_leaves.groupBy("node")
        .agg(F.collect_list(F.struct("parts", "bucket")).alias("leaves"))
        .select(
            F.array_max("leaves").alias("leader"),
            F.explode("leaves.bucket").alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.max("leader").alias("leader"))
    )
    return (
        salted_join(dense_leaves, bucket_labels, ["bucket"], spread_by="node")
        .groupBy("node")
        .agg(F.xxhash64(F.max("leader")).alias("core"))
    )


def _compute_centres(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the `centre` of each `core` as the sorted shingles found in most sampled texts."""

    def find_majority_shingles(sample: pa.Table) -> pa.Table:
        sets = [
            shingles
            for batch in slice_batches_by_text_size(sample.to_batches())
            for shingles in shingle_sets(batch["text"], settings.words_per_shingle)
        ]
        shingles, doc_frequencies = np.unique(np.concatenate(sets), return_counts=True)
        centre = shingles[2 * doc_frequencies > len(sets)].tobytes()
        return pa.table(
            {"core": sample["core"][:1], "centre": pa.array([centre], pa.binary())}
        )

    sample_rank = F.row_number().over(
        Window.partitionBy("core").orderBy(F.xxhash64("node"), "node")
    )
    return (
        candidates.select("core", "text", sample_rank.alias("seat"))
        .filter(F.col("seat") <= _CENTRE_SAMPLE_SIZE)
        .groupBy("core")
        .applyInArrow(find_majority_shingles, "core bigint, centre binary")
    )


def _filter_core_candidates(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep candidates whose `text` is within half the distance threshold of their `centre`."""
    min_similarity = (1 + settings.threshold) / 2 + _EPSILON

    def is_near_centre(shingles: np.ndarray, centre_bytes: pa.BinaryScalar) -> bool:
        centre = np.frombuffer(centre_bytes.as_py(), np.uint64)
        intersection_size = len(np.intersect1d(shingles, centre, assume_unique=True))
        return intersection_size >= min_similarity * (
            len(shingles) + len(centre) - intersection_size
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            sets = shingle_sets(batch["text"], settings.words_per_shingle)
            is_member = pa.array(map(is_near_centre, sets, batch["centre"]), pa.bool_())
            yield batch.select(["node", "copies", "core"]).filter(is_member)

    return candidates.mapInArrow(filter_batches, _MEMBER_SCHEMA)
