"""Chosen Path candidate generation for Jaccard joins (Christiani, Pagh and Sivertsen, 2018).

A bucket of sets is split by sampling a few sketch positions: sets with the same token at a position
go to the same child bucket. Similar sets are likely to collide at every depth, while others
separate early. Small buckets are compared by brute force, and runs are repeated to reach the target
recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.components import spanning_stars
from rowmill.llm.corpus import deterministic_uniform
from rowmill.llm.joins import with_group_aggregates
from rowmill.llm.shingles import SKETCH_SIZE, SKETCH_DTYPE
from rowmill.llm.words import to_byte_buffer, lengths_to_offsets
from rowmill.plans.reuse import materialise


@dataclass(frozen=True)
class JoinOptions:
    """Similarity threshold, target recall and bucketing settings for the join.

    Two documents match if the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold``. A pair exactly at the threshold is found with probability at least ``recall``,
    and more similar pairs are far less likely to be missed. Buckets of up to ``bucket_size`` sets
    count as small. Bucket sizes are computed at each of the ``depths``, costing a shuffle each time.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    bucket_size: int = 128
    depths: tuple[int, ...] = (3, 7)
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch positions. Uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 10)
        )

    @property
    def runs(self) -> int:
        """Number of repetitions needed to reach ``recall`` at the maximum recursion depth."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        collision_probs = np.ones(SKETCH_SIZE + 1)
        for _ in range(self.depths[-1]):
            miss_probs = 1 - collision_probs * np.linspace(0, 1, SKETCH_SIZE + 1)
            collision_probs = 1 - miss_probs**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_probs
            )
        accepted_range = slice(max(self.least_agreement, 1), None)
        match_probs = self._agreements()[accepted_range]
        num_runs = 1
        while match_probs @ (1 - collision_probs[accepted_range]) ** num_runs > 0.9 * (
            1 - self.recall
        ):
            num_runs += 1
        return num_runs

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the sketch match count for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_edges(sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Return edges (``a``, ``b``) connecting potentially similar sets (``set_id``, ``sketch``).

    Each bucket emits at most one edge per set rather than all pairs. A bucket that is still large
    at the maximum depth holds near-duplicates, which are all linked to its minimum ``set_id``.
    """
    sets = sets.select("set_id", "sketch")
    runs_df = sets.withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.lit(options.runs)))
    )
    bucketed_df = runs_df.select(
        *sets.columns, F.xxhash64("run", F.lit(options.seed)).alias("bucket")
    )
    aggregates = {"members": F.count("*"), "least": F.min("set_id")}
    small_bucket_dfs, current_depth = [], 0
    for depth in options.depths:
        for _ in range(depth - current_depth):
            bucketed_df = _split_buckets(bucketed_df, options.threshold)
        has_collision = F.col("members") > 1
        counted_df = with_group_aggregates(
            bucketed_df.drop("sketch"), ["bucket"], aggregates, "set_id", has_collision
        )
        counted_df = materialise(counted_df, "buckets")
        current_depth = depth
        small_bucket_dfs.append(
            counted_df.filter(F.col("members") <= options.bucket_size)
        )
        large_buckets = counted_df.filter(F.col("members") > options.bucket_size)
        if large_buckets.isEmpty():
            break
        bucketed_df = large_buckets.select("set_id", "bucket").join(sets, "set_id")

    min_matches = options.least_agreement
    small_bucket_edges = _group_small_buckets(
        reduce(DataFrame.union, small_bucket_dfs), sets
    ).mapInArrow(
        lambda batches: _compare_all_pairs(batches, min_matches), "a long, b long"
    )
    return small_bucket_edges.union(large_buckets.select("set_id", "least"))


def _split_buckets(df: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets by hashing its tokens at the bucket's sampled positions.

    A bucket samples ``1 / threshold`` positions on average, so a pair at the threshold shares
    one child bucket in expectation.
    """
    num_branches = F.floor(1 / threshold + deterministic_uniform("bucket")).cast("int")
    position = F.pmod(F.xxhash64("bucket", "branch"), F.lit(SKETCH_SIZE)).cast("int")
    token = F.substr(
        "sketch", position * SKETCH_DTYPE.itemsize + 1, F.lit(SKETCH_DTYPE.itemsize)
    )
    branched_df = df.withColumn("branch", F.explode(F.sequence(F.lit(1), num_branches)))
    return branched_df.withColumn("bucket", F.xxhash64("bucket", "branch", token)).drop(
        "branch"
    )


def _group_small_buckets(small_buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Collect each small bucket's sketches into one row, deduplicating buckets by membership."""
    bucket_members = small_buckets.groupBy("bucket").agg(
        F.sort_array(F.collect_list("set_id")).alias("ids")
    )
    return (
        bucket_members.select("ids")
        .distinct()
        .select(F.xxhash64("ids").alias("bucket"), F.explode("ids").alias("set_id"))
        .join(sets, "set_id")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("set_id", "sketch")).alias("sets"))
    )


def _compare_all_pairs(
    batches: Iterator[pa.RecordBatch], min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Compare the sketch pairs in each bucket by increasing offset, vectorised across buckets."""
    for batch in batches:
        bucket_sizes = batch["sets"].value_lengths().to_numpy()
        sets = batch["sets"].flatten()
        sketches = (
            to_byte_buffer(sets.field("sketch"))[0]
            .view(SKETCH_DTYPE)
            .reshape(-1, SKETCH_SIZE)
        )
        remaining_in_bucket = (
            np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
            - np.arange(len(sets))
            - 1
        )
        roots = np.arange(len(sets))
        for offset in range(1, bucket_sizes.max(initial=0)):
            indices = np.flatnonzero(remaining_in_bucket >= offset)
            indices = indices[roots[indices] != roots[indices + offset]]
            indices = indices[
                (sketches[indices] == sketches[indices + offset]).sum(1) >= min_matches
            ]
            old_roots, new_roots = spanning_stars(
                roots[indices], roots[indices + offset]
            )
            roots[old_roots] = new_roots
            roots = roots[roots]
        ids = sets.field("set_id").to_numpy()
        yield pa.record_batch([*spanning_stars(ids, ids[roots])], names=["a", "b"])
