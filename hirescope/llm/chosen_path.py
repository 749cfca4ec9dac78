"""Recursive bucketing for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set has a MinHash sketch, and two sketches match at a given position with probability equal
to the Jaccard similarity of their sets. A bucket picks 1 / threshold positions on average and
splits on the value at each, so a similar pair is expected to share a child bucket while dissimilar
pairs are separated. Recursion stops when a bucket is small, or when its sets are so similar that
further splits would separate few of them.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.spreading import with_group_sums
from hirescope.sources.scratch import materialize

SKETCH_SIZE = 128

# Recursion depth assumed when planning the initial runs. Deeper recursion triggers more runs.
_EXPECTED_DEPTH = 6
# Stop splitting a bucket once its mean pairwise similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.75
_DENSITY_BITS = 32


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, target recall and per-task size limits for the join."""

    threshold: float = 0.8
    words_per_shingle: int = 5
    # Probability of finding a pair exactly at the threshold. It is higher for more similar pairs.
    recall: float = 0.999
    bucket_sets: int = 512
    bucket_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must lie in [0.2, 1] and the recall in (0, 1)"
            )
        if min(self.words_per_shingle, self.bucket_sets, self.bucket_shingles) < 1:
            raise ValueError("shingles and buckets cannot be empty")

    @cached_property
    def min_agreement(self) -> int:
        """Minimum sketch matches for a candidate pair. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 100)
        )

    def recall_after(self, num_runs: int, depth: int) -> float:
        """Return the minimum probability that a pair at the threshold shares a leaf unpruned."""
        match_prob = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        survival_prob = np.ones_like(match_prob)
        for _ in range(depth - 1):
            miss_prob = 1 - match_prob * survival_prob
            survival_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        collision_prob = 1 - (1 - match_prob * survival_prob) ** num_runs
        return float((self._agreements() * collision_prob)[self.min_agreement :].sum())

    def runs_for(self, depth: int) -> int:
        """Return the fewest runs that reach the target recall if no path exceeds `depth`."""
        return next(
            num_runs
            for num_runs in count(1)
            if self.recall_after(num_runs, depth) >= self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial distribution of sketch match counts for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a set's minimum hash under each of `SKETCH_SIZE` permutations."""
    hashes32 = shingles.astype(np.uint32)[:, None]
    chunk_starts = range(0, len(hashes32), 1024)
    return np.min(
        [
            (hashes32[start : start + 1024] * multipliers).min(axis=0)
            for start in chunk_starts
        ],
        axis=0,
    )


def generate_permutations(seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which permutes the 32-bit integers."""
    return (
        np.random.default_rng(seed).integers(1 << 32, size=SKETCH_SIZE, dtype=np.uint32)
        | 1
    )


def assign_leaf_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign materialized (`node`, `n_shingles`, `sketch`) rows to non-singleton leaf buckets.

    Each leaf has a `bucket` id and the number of `parts` it must be split into for comparison;
    only dense leaves have more than one. Runs are processed together, and more are added until
    the target recall holds at the maximum depth reached.
    """
    levels, num_runs, depth = [], 0, _EXPECTED_DEPTH
    while num_runs < (required_runs := settings.runs_for(depth)):
        new_levels = _expand_to_leaves(sets, range(num_runs, required_runs), settings)
        levels = levels + new_levels
        num_runs = required_runs
        depth = max(depth, len(new_levels))
    return reduce(DataFrame.unionByName, levels)


def _expand_to_leaves(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> list[DataFrame]:
    """Split buckets for the given runs and return one DataFrame of leaves per level."""
    root_buckets = [
        F.xxhash64(F.lit(run), F.col("sketch")[run % SKETCH_SIZE]) for run in runs
    ]
    # The first split leaves most sets in singleton buckets, so join sketches later for the rest.
    members = sets.select(
        "node", "n_shingles", F.explode(F.array(*root_buckets)).alias("bucket")
    )
    leaves = []
    while True:
        level = materialize(_with_bucket_stats(members, settings))
        leaves.append(level.filter("is_leaf").select("node", "bucket", "parts"))
        non_leaves = level.filter("not is_leaf").drop("parts", "is_leaf")
        if non_leaves.isEmpty():
            return leaves
        if "sketch" not in non_leaves.columns:
            non_leaves = non_leaves.join(sets.select("node", "sketch"), "node")
        members = non_leaves.withColumn(
            "bucket", F.explode(_get_child_buckets(settings.threshold))
        )


def _get_child_buckets(threshold: float) -> Column:
    """Return a set's child bucket ids. All sets in a bucket use the same sketch positions."""

    def hash_child_bucket(branch: Column) -> Column:
        position = F.pmod(F.xxhash64("bucket", branch), F.lit(SKETCH_SIZE)).cast("int")
        return F.xxhash64("bucket", branch, F.get("sketch", position))

    uniform_sample = F.pmod(F.xxhash64("bucket"), F.lit(1 << 20)) / (1 << 20)
    return F.transform(
        F.sequence(F.lit(1), F.floor(1 / threshold + uniform_sample)), hash_child_bucket
    )


def _with_bucket_stats(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Drop singleton buckets and add the per-bucket `parts` and `is_leaf` columns."""
    # With the lowest bits mapped to +/-1, the mean product of two sketches estimates similarity.
    positions = range(_DENSITY_BITS if "sketch" in members.columns else 0)
    signs = {f"sign_{i}": F.col("sketch")[i].bitwiseAND(1) * 2 - 1 for i in positions}
    with_stats = with_group_sums(
        members,
        "bucket",
        spread_by="node",
        sets=F.lit(1),
        shingles=F.col("n_shingles"),
        **signs,
    ).filter("sets > 1")

    num_sets = F.col("sets").cast("double")
    load_factor = F.greatest(
        num_sets / settings.bucket_sets, F.col("shingles") / settings.bucket_shingles
    )
    num_parts = F.ceil(F.least(load_factor, num_sets))
    is_leaf = num_parts == 1
    if signs:
        sum_of_squares = F.expr(" + ".join(f"pow({name}, 2)" for name in signs))
        mean_similarity = (sum_of_squares / len(signs) - num_sets) / (
            num_sets * (num_sets - 1)
        )
        is_leaf |= mean_similarity >= _DENSITY_THRESHOLD * settings.threshold
    return with_stats.select(
        *members.columns, num_parts.alias("parts"), is_leaf.alias("is_leaf")
    )
