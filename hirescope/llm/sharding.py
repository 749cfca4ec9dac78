"""Assign indivisible groups to size-balanced shards using Karmarkar-Karp differencing.

The algorithm is sequential, so it is applied hierarchically. Groups are hash-partitioned into
cells, and each cell is split into as many bundles as there are shards; an oversized group gets its
own bundle. Bundles become the items of the next level until they all fit in one cell. One cell per
level is reserved for the final pass, so that it has small items to balance out the large ones.
"""

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.documents import document_id, document_text
from hirescope.llm.spreading import (
    materialize_with_row_ids,
    salted_join,
    replicate_rows,
    with_random_rank,
)
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize

ID_BYTES = 8
_COPIES_PER_TASK = 10_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group_by: Column | None = None,
    items_per_bundle: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    `size` is the UTF-8 byte length of the text plus 8 bytes for the id. `slot` is the row's
    position in its shard, numbered consecutively from 0 in hash order. Rows with the same
    `group_by` value (the text by default) share a shard. No task processes more than a small
    multiple of `num_shards * items_per_bundle` items. The result is independent of partitioning.

    Null and empty texts form one group. Duplicate rows and null ids each get their own slot. Ties
    in group size are broken by digest. Some shards stay empty if there are fewer groups than
    shards. Empty input returns no rows, and other columns are ignored.
    """
    if num_shards < 1 or items_per_bundle < 2:
        raise ValueError("need at least one shard, and at least two items per bundle")
    text = document_text()
    group_key = (
        text if group_by is None else F.coalesce(group_by.cast("string"), F.lit(""))
    )
    metadata_cols = ["doc_id", "size", "text_crc32"]
    with workspace(docs.sparkSession) as save_result:
        members = materialize_with_row_ids(
            docs.select(
                *_build_metadata_columns(text),
                F.unhex(F.sha2(group_key, 256)).alias("item"),
            )
            .groupBy(*metadata_cols, "item")
            .count()
        )
        group_sizes = materialize(
            members.groupBy("item").agg(F.expr("sum(size * count) as size"))
        )
        group_shards = _balance_shards(
            group_sizes, num_shards, num_shards * items_per_bundle
        )
        assigned = salted_join(members, group_shards, ["item"], spread_by="row").drop(
            "item", "row"
        )
        # Hash each duplicate separately so that a single task does not have to rank them all.
        replicated = materialize(
            replicate_rows(assigned, "count", run_length=_COPIES_PER_TASK)
        )
        ranked = with_random_rank(
            replicated,
            "slot",
            group="shard",
            drawn_from=[*metadata_cols, "copy"],
            seed=seed,
        )
        return save_result(ranked.select(*metadata_cols, "shard", "slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write `doc_id`, `text` and `slot` as Parquet to a new directory, partitioned by shard.

    A large shard is written by multiple tasks, each covering a contiguous range of slots.
    """
    text = document_text()
    texts = docs.select(
        F.struct(*_build_metadata_columns(text)).alias("key"), text
    ).dropDuplicates(["key"])
    (
        assignment.withColumn("key", F.struct("doc_id", "size", "text_crc32"))
        .join(texts, "key")
        .select("doc_id", "text", "shard", "slot")
        .orderBy("shard", "slot")
        .write.parquet(path, mode="errorifexists", partitionBy="shard")
    )


def partition_by_largest_differencing(sizes: np.ndarray, num_parts: int) -> np.ndarray:
    """Return each item's part under the largest differencing method. Part 0 has the largest sum.

    Each item starts as its own partial partition. The two partitions with the largest spread are
    merged, pairing the largest subset of one with the smallest of the other, until one remains.
    """
    # A subset is identified by a representative item, or -1 while it is empty.
    parents = np.arange(len(sizes))
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums = np.zeros(num_parts, np.int64)
        subsets = np.full(num_parts, -1)
        sums[0], subsets[0] = size, item
        heap.append((int(sums[-1] - sums[0]), item, sums, subsets))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_break, sums, subsets = heapq.heappop(heap)
        _, _, other_sums, other_subsets = heapq.heappop(heap)
        sums = sums + other_sums[::-1]
        paired_subsets = other_subsets[::-1]
        subsets = np.where(subsets < 0, paired_subsets, subsets)
        parents[paired_subsets[paired_subsets >= 0]] = subsets[paired_subsets >= 0]
        order = np.argsort(-sums, kind="stable")
        sums, subsets = sums[order], subsets[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), tie_break, sums, subsets))

    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    part_by_root = np.zeros(len(sizes), np.int32)
    for *_, subsets in heap:
        part_by_root[subsets[subsets >= 0]] = np.flatnonzero(subsets >= 0)
    return part_by_root[parents]


def _build_metadata_columns(text: Column) -> list[Column]:
    size = F.octet_length(text).cast("bigint") + ID_BYTES
    return [
        document_id(),
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ]


def _balance_shards(
    group_sizes: DataFrame, num_shards: int, cell_size: int
) -> DataFrame:
    """Assign each `item` a `shard` based on its `size`. The result also includes some bundles."""
    items = group_sizes
    levels = []
    reserved_cells = []
    while (num_items := items.count()) > cell_size:
        cell = F.pmod(F.xxhash64("item"), F.lit(-(-num_items // cell_size)))
        reserved_cells.append(items.filter(cell == 0))
        bundle_id = F.concat_ws(":", F.lit(len(levels)), "cell", "part").cast("binary")
        bundled = _partition_cells(
            items.withColumn("cell", cell).filter("cell > 0"), num_shards
        )
        levels.append(
            materialize(bundled.select("item", "size", bundle_id.alias("bundle")))
        )
        items = (
            levels[-1]
            .groupBy(F.col("bundle").alias("item"))
            .agg(F.sum("size").alias("size"))
        )

    root_cell = reduce(DataFrame.unionByName, reserved_cells, items).withColumn(
        "cell", F.lit(0)
    )
    root_assignment = materialize(
        _partition_cells(root_cell, num_shards).select(
            "item", F.col("part").alias("shard")
        )
    )
    assignment = root_assignment
    for level in reversed(levels):
        unbundled = level.join(assignment.withColumnRenamed("item", "bundle"), "bundle")
        assignment = unbundled.select("item", "shard").unionByName(root_assignment)
    return assignment


def _partition_cells(items: DataFrame, num_parts: int) -> DataFrame:
    def partition_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("item")
        return cell.append_column(
            "part",
            pa.array(
                partition_by_largest_differencing(cell["size"].to_numpy(), num_parts)
            ),
        )

    cells = items.select("item", "size", F.col("cell").cast("bigint")).groupBy("cell")
    return cells.applyInArrow(
        partition_cell, "item binary, size bigint, cell bigint, part int"
    )
