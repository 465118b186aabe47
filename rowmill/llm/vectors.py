"""Shared vector search helpers: row filtering, matrix conversion and sharded query execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` of rows with a non-null id and only finite components."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the lexicographically smallest embedding."""
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Return one row per vector, zero-padded to the larger of ``width`` and the longest vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def search_shards(
    entries: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Call ``search_fn`` with the entries of each ``shard`` and one block of its probes at a time.

    In both inputs, ``blocks`` is the shard's number of probe blocks. Shard and block sizes are
    bounded, so no query is broadcast and no task is overloaded, regardless of the query count.
    """

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        # Re-alias the columns, because a cogroup cannot disambiguate columns with shared lineage.
        df = df.withColumn("block", block).drop("blocks")
        return df.toDF(*df.columns).groupBy("shard", "block")

    left = group_by_block(
        entries, F.explode(F.sequence(F.lit(0), F.col("blocks").cast("long") - 1))
    )
    right = group_by_block(probes, F.pmod(F.xxhash64("query_id"), "blocks"))
    return left.cogroup(right).applyInArrow(search_fn, hit_schema(score_type))


def hit_schema(score_type: str) -> str:
    return f"query_id long, vec_id long, score {score_type}"


def build_hit_table(
    hits: Iterable[tuple[int, np.ndarray, np.ndarray]], dtype: type
) -> pa.Table:
    """Build a ``hit_schema`` table from one ``(query_id, vec_ids, scores)`` tuple per query."""
    query_ids, vec_ids, scores = zip(
        (0, np.zeros(0, np.int64), np.zeros(0, dtype)), *hits, strict=True
    )
    return pa.table(
        {
            "query_id": np.repeat(
                np.array(query_ids, np.int64), list(map(len, vec_ids))
            ),
            "vec_id": np.concatenate(vec_ids),
            "score": np.concatenate(
                [query_scores.astype(dtype) for query_scores in scores]
            ),
        }
    )


def merge_top_k_hits(hits: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Merge shard hits into the top ``k`` per query. ``order_by`` must sort the best hits first.

    Spark limits each task's output to ``k`` rows per query before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
