"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets collapse into one node. `chosen_path` assigns the nodes to
buckets, and all pairs in a bucket are compared: first on MinHash sketches, then exactly on the
shingles of the remaining candidates, so no link falls below the threshold. A pair that shares
several buckets is handled by the one with the lowest id, so it is verified and counted once.

Large, dense buckets are split into bounded-size tiles that run in separate tasks. A tile emits one
row per node, with its link count and a single link that preserves connectivity; pairs are never
materialized as rows. Close variants of one text skip pairwise comparison with each other, since
`cores` links them in linear time. Only non-core members are still compared with all the others.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.batches import (
    flatten_list_array,
    find_run_starts,
    slice_batches_by_text_size,
    rebatch_by_group,
)
from hirescope.llm.chosen_path import (
    SKETCH_SIZE,
    JoinSettings,
    assign_leaf_buckets,
    generate_permutations,
    compute_minhash,
)
from hirescope.llm.cores import build_core_links, find_cores, partition_leaves
from hirescope.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_text,
    document_key,
    filter_documents_by_key,
)
from hirescope.llm.spreading import (
    materialize_with_row_ids,
    salted_join,
    get_shuffle_partitions,
)
from hirescope.llm.words import shingle_sets
from hirescope.llm.workspace import workspace
from hirescope.operators.graph import find_connected_components
from hirescope.sources.scratch import materialize

_TILE = ["bucket", "tile"]
_TOKENS_PER_PRODUCT = 4096
_PAIRS_PER_COMPARISON = 32_768


def assign_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` and number of links to other rows, `n_links`.

    A class is a connected component, identified by its smallest id (nulls first). Words are
    compared in lowercase, and the similarity threshold is inclusive. A text shorter than one
    shingle only matches texts with the same words, so null and empty texts form one class.
    Duplicate rows count as copies and each get an output row. Empty input returns no rows, and
    other columns are ignored.
    """
    with workspace(docs.sparkSession) as save_result:
        members, nodes = _run_similarity_join(docs, settings)
        return save_result(
            salted_join(members, nodes, ["digest"], spread_by="row").select(
                "identity.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep each class's representative row, with all columns. See `assign_similarity_classes`."""
    with workspace(docs.sparkSession) as save_result:
        _, nodes = _run_similarity_join(docs, settings)
        representatives = save_result(
            nodes.filter("node = first").select(F.col("node").alias("identity"))
        )
    return filter_documents_by_key(docs, representatives)


def _run_similarity_join(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle `digest`, and each digest's `node`, `first` and `n_links`."""
    texts = docs.select(document_key(), document_text())
    members = materialize_with_row_ids(_compute_signatures(texts, settings))
    sets = materialize(
        members.groupBy("digest").agg(
            F.min("identity").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "sketch", "brief")),
        )
    )
    texts = texts.withColumnRenamed("identity", "node")
    leaves = assign_leaf_buckets(sets, settings)
    cores = find_cores(leaves, sets, texts, settings)
    candidates = materialize(_screen(_assign_tiles(leaves, sets, cores), settings))
    candidate_texts = texts.join(candidates, "node", "left_semi").dropDuplicates(
        ["node"]
    )
    verified = _verify_candidates(candidates.join(candidate_texts, "node"), settings)
    links = materialize(verified.unionByName(build_core_links(cores)))
    components = find_connected_components(
        links.select(F.col("node").alias("a"), F.col("anchor").alias("b"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = (
        sets.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            "node",
            F.coalesce("group", "node").alias("first"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    return members.select("row", "identity", "digest"), nodes


def _compute_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's shingle digest and MinHash sketch. `brief` holds each value's low byte."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = generate_permutations(settings.seed)
        for batch in slice_batches_by_text_size(batches):
            sets = shingle_sets(batch["text"], settings.words_per_shingle)
            sketches = [compute_minhash(shingles, multipliers) for shingles in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "identity": batch["identity"],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "sketch": [sketch.view(np.int32) for sketch in sketches],
                    "brief": [sketch.astype(np.uint8).tobytes() for sketch in sketches],
                }
            )

    signature_schema = (
        "digest binary, n_shingles bigint, sketch array<int>, brief binary"
    )
    return texts.mapInArrow(
        sketch_batches, f"identity {DOCUMENT_KEY_TYPE}, {signature_schema}"
    )


def _assign_tiles(leaves: DataFrame, sets: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each node to the tiles of its leaf buckets.

    A tile compares one part of a bucket with another (`side` -1 and 1) or with itself. `elsewhere`
    lists the node's core and lower-id buckets; the tile skips pairs that share any of these.
    """
    part, other_part = F.col("part"), F.col("other")
    lower_buckets = F.filter("buckets", lambda bucket: bucket < F.col("bucket"))
    return (
        partition_leaves(leaves, cores)
        .groupBy("node")
        .agg(F.collect_list(F.struct("bucket", "part", "rivals")).alias("leaves"))
        .join(sets.select("node", "copies", "brief"), "node")
        .join(cores.select("node", "core"), "node", "left")
        .select("*", F.col("leaves.bucket").alias("buckets"), F.inline("leaves"))
        .withColumn(
            "elsewhere", F.array_compact(F.array_append(lower_buckets, F.col("core")))
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("rivals") - 1)))
        .select(
            "bucket",
            (
                F.shiftleft(F.least(part, other_part), 32)
                + F.greatest(part, other_part)
            ).alias("tile"),
            F.signum(part - other_part).cast("int").alias("side"),
            "node",
            "copies",
            "brief",
            "elsewhere",
        )
    )


def _screen(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each tile's nodes that have candidate matches, encoded as a `partners` bitmap."""
    min_agreement = settings.min_agreement

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, _TILE):
            sides = batch["side"].to_numpy()
            byte_sketches = np.frombuffer(
                b"".join(batch["brief"].to_pylist()), np.uint8
            )
            byte_sketches = byte_sketches.reshape(-1, SKETCH_SIZE)
            flat_ids, offsets = flatten_list_array(batch["elsewhere"])
            exclusion_ids = np.split(flat_ids, offsets[1:-1])
            row_indices, bitmaps = [], []
            for tile in map(slice, bounds, bounds[1:]):
                pair_mask = _candidate_pair_mask(
                    sides[tile], exclusion_ids[tile], byte_sketches[tile], min_agreement
                )
                matched = np.flatnonzero(pair_mask.any(axis=0))
                row_indices.extend(tile.start + matched)
                bitmaps.extend(
                    map(bytes, np.packbits(pair_mask[matched][:, matched], axis=1))
                )
            if row_indices:
                candidates = batch.select([*_TILE, "node", "copies"]).take(row_indices)
                yield candidates.append_column("partners", pa.array(bitmaps))

    schema = f"bucket bigint, tile bigint, node {DOCUMENT_KEY_TYPE}, copies bigint, partners binary"
    return _repartition_by_tile(tiles).mapInArrow(screen_batches, schema)


def _verify_candidates(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    For each tile and linked node, return the number of linked rows and the smallest reachable node.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, _TILE):
            sets = [
                shingles
                for sub_batch in slice_batches_by_text_size([batch])
                for shingles in shingle_sets(
                    sub_batch["text"], settings.words_per_shingle
                )
            ]
            copies = batch["copies"].to_numpy()
            bitmaps = batch["partners"].to_pylist()
            tile_degrees, tile_anchors = [], []
            for tile in map(slice, bounds, bounds[1:]):
                size = tile.stop - tile.start
                packed = np.frombuffer(b"".join(bitmaps[tile]), np.uint8).reshape(
                    size, -1
                )
                adjacency = np.unpackbits(packed, axis=1, count=size).astype(bool)
                adjacency &= _jaccard_matrix(sets[tile]) >= settings.threshold
                tile_degrees.append(adjacency @ copies[tile])
                tile_anchors.append(tile.start + _label_components(adjacency))
            degrees = np.concatenate(tile_degrees)
            anchors = batch["node"].take(np.concatenate(tile_anchors))
            columns = {"node": batch["node"], "anchor": anchors, "n_links": degrees}
            yield pa.RecordBatch.from_pydict(columns).filter(degrees > 0)

    schema = f"node {DOCUMENT_KEY_TYPE}, anchor {DOCUMENT_KEY_TYPE}, n_links bigint"
    return _repartition_by_tile(candidates).mapInArrow(verify_batches, schema)


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartition(num_partitions, *_TILE).sortWithinPartitions(*_TILE, "node")


def _candidate_pair_mask(
    sides: np.ndarray,
    exclusion_ids: Sequence[np.ndarray],
    byte_sketches: np.ndarray,
    min_agreement: int,
) -> np.ndarray:
    """Return a symmetric mask of the pairs that belong to this tile and have similar sketches."""
    in_tile = (np.outer(sides, sides) <= 0) & (_intersection_counts(exclusion_ids) == 0)
    left, right = np.nonzero(in_tile)
    left, right = left[left < right], right[left < right]
    pair_mask = np.zeros_like(in_tile)
    for start in range(0, len(left), _PAIRS_PER_COMPARISON):
        a = left[start : start + _PAIRS_PER_COMPARISON]
        b = right[start : start + _PAIRS_PER_COMPARISON]
        pair_mask[a, b] = (byte_sketches[a] == byte_sketches[b]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement
    return pair_mask | pair_mask.T


def _jaccard_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities. Only off-diagonal entries are valid."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_counts(sets)
    return intersections / (sizes[:, None] + sizes - intersections)


def _intersection_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the tokens shared by each pair of different sets using incidence matrix products."""
    intersections = np.zeros((len(sets), len(sets)))
    tokens = np.concatenate(sets)
    if not len(tokens):
        return intersections
    order = np.argsort(tokens)
    frequencies = np.diff(find_run_starts(tokens[order]), append=len(tokens))
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    # A token that occurs in only one set cannot be shared, so it needs no column.
    rows = set_indices[np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    for start in range(0, len(frequencies), _TOKENS_PER_PRODUCT):
        width = min(_TOKENS_PER_PRODUCT, len(frequencies) - start)
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
