"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Each component is a term, and its postings are the vectors in which it is non-zero. Once k results
are known, terms whose combined upper bounds cannot exceed the k-th score are non-essential. Only
the postings of essential terms are traversed. The others are probed in descending order of upper
bound until the candidate is pruned. Shards are searched independently and their results merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.vectors import (
    as_matrix,
    merge_top_k_hits,
    filter_finite_vectors,
    build_hit_table,
    deduplicate_by_id,
    search_shards,
)

# Segments grow geometrically because the threshold rises more slowly as the search progresses.
_FIRST_SEGMENT, _SEGMENT_GROWTH = 256, 8


@dataclass(frozen=True)
class Segment:
    """Postings for a range of ids, with each term's minimum and maximum weight in that range.

    Embeddings are dense, so a posting list is stored as a row of weights, with 0 where the term is
    absent. This makes each probe a single lookup.
    """

    ids: np.ndarray
    postings: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def quantise(vectors: DataFrame, scale: float) -> DataFrame:
    """Keep finite vectors and quantise each component x to the integer ``floor(scale * x)``."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return filter_finite_vectors(vectors).withColumn("embedding", quantised)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` products.

    Both inputs hold integer vectors, whose components may be negative. Self-matches are excluded,
    and ties are broken by the smaller id. Rows with a null id, vector or component are ignored,
    rows are deduplicated by id, and short or empty vectors are zero-padded. The result is empty
    if either input is empty. Scores beyond 62 bits raise ``OverflowError``.

    Vectors are hash-partitioned by id into shards of about ``shard_size``, so duplicate vectors
    are distributed evenly. Each shard processes queries in blocks of about ``block_size``.
    """
    valid_vectors = deduplicate_by_id(filter_finite_vectors(vectors))
    valid_queries = deduplicate_by_id(filter_finite_vectors(queries)).toDF(
        "query_id", "query"
    )
    num_shards = math.ceil(max(vectors.count(), 1) / shard_size)
    num_blocks = F.lit(math.ceil(max(queries.count(), 1) / block_size))
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    entries = valid_vectors.withColumns({"shard": shard_id, "blocks": num_blocks})
    probes = valid_queries.withColumns({"shard": all_shard_ids, "blocks": num_blocks})

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return build_hit_table(
            _search_shard(shard.sort_by("vec_id"), block, k), np.int64
        )

    return merge_top_k_hits(
        search_shards(entries, probes, search, "long"), k, F.desc("score")
    )


def search_segment(
    segment: Segment, query: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment's ids scoring above ``threshold``, in id order, and their scores."""
    terms = np.flatnonzero(query)
    bounds = np.maximum(query * segment.least, query * segment.greatest)
    terms = terms[np.argsort(bounds[terms])]
    # Entry i is an upper bound on the score contribution of the first i terms.
    prefix_bounds = np.append(bounds.dtype.type(0), np.cumsum(bounds[terms]))
    num_non_essential = np.searchsorted(prefix_bounds[1:], threshold, "right")

    essential_terms = terms[num_non_essential:]
    scores = query[essential_terms] @ segment.postings[essential_terms]
    candidates = np.flatnonzero(scores > threshold - prefix_bounds[num_non_essential])
    scores = scores[candidates]
    for i in reversed(range(num_non_essential)):
        if not len(candidates):
            break
        scores += query[terms[i]] * segment.postings[terms[i]].take(candidates)
        keep_indices = (scores > threshold - prefix_bounds[i]).nonzero()[0]
        candidates = candidates.take(keep_indices)
        scores = scores.take(keep_indices)
    return segment.ids[candidates], scores


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    weights = as_matrix(shard["embedding"], 0, np.int64)
    dim = weights.shape[1]
    queries = as_matrix(block["query"], dim, np.int64)[:, :dim]
    dtype = _select_exact_dtype(weights, queries)
    segments = list(_build_segments(shard["vec_id"].to_numpy(), weights.astype(dtype)))

    for query_id, query in zip(
        block["query_id"].to_pylist(), queries.astype(dtype), strict=True
    ):
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, dtype)
        for segment in segments:
            # Ids are ascending, so later candidates lose ties and must exceed the k-th score.
            hit_ids, hit_scores = search_segment(
                segment, query, scores[-1] if len(ids) == k else -np.inf
            )
            ids = np.concatenate([ids, hit_ids[hit_ids != query_id]])
            scores = np.concatenate([scores, hit_scores[hit_ids != query_id]])
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        yield query_id, ids, scores


def _build_segments(ids: np.ndarray, weights: np.ndarray) -> Iterator[Segment]:
    start, end = 0, _FIRST_SEGMENT
    while start < len(ids):
        postings = np.ascontiguousarray(weights[start:end].T)
        min_weights = postings.min(axis=1, initial=0)
        max_weights = postings.max(axis=1, initial=0)
        yield Segment(ids[start:end], postings, min_weights, max_weights)
        start, end = end, end * _SEGMENT_GROWTH


def _select_exact_dtype(weights: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents all scores, bounds and their differences exactly."""
    max_abs = [
        np.abs(matrix.astype(float)).max(axis=0, initial=0)
        for matrix in (weights, queries)
    ]
    max_magnitude = 2 * max_abs[0] @ max_abs[1]
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if max_magnitude < 2**bits:
            return dtype
    raise OverflowError("inner products of these vectors may not fit 64 bits")
