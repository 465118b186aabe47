"""Approximate log aggregations that avoid large shuffles. Each has a stated error margin."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions import trees
from rowmill.functions.batches import map_documents
from rowmill.operators.aggregates import explode_tokens
from rowmill.operators.framing import framed_lines

_SCALARS_SCHEMA = "array<struct<path: string, kind: string, text: string>>"
_HASH_RANGE = 2**32
# 2**14 registers give a standard error of 0.8%, using 16 KB per path.
_HLL_PRECISION = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_path_counts(
    lines_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate how many records have each payload path, from a sample of the lines.

    Lines are sampled before parsing, by hashing ``line_id`` with the seed. The sample is therefore
    deterministic regardless of row order or task retries.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "line_id"), F.lit(_HASH_RANGE))
    sample_df = framed_lines(lines_df.filter(hash_bucket < fraction * _HASH_RANGE))
    paths = F.explode(map_documents(trees.path_set, "array<string>")).alias("path")
    estimate = F.rint(F.count("*") / fraction).cast("bigint")
    return sample_df.select(paths).groupBy("path").agg(estimate.alias("est_records"))


def estimate_distinct_per_path(framed_df: DataFrame) -> DataFrame:
    """Count the scalar values at each path and estimate their cardinality with HyperLogLog.

    Numbers compare by value, and a string never equals a number or a boolean.
    """
    scalars_expr = map_documents(trees.scalars, _SCALARS_SCHEMA)
    sketch = F.hll_sketch_agg(F.xxhash64("kind", "text"), _HLL_PRECISION)
    return (
        framed_df.select(F.inline(scalars_expr))
        .groupBy("path")
        .agg(
            F.count("*").alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("est_distinct"),
        )
    )


def find_frequent_tokens(
    df: DataFrame, text_column: str, share: float = 0.002
) -> DataFrame:
    """Find tokens with at least ``share`` of all occurrences, using a frequent-items sketch.

    Tokens below half that share are never reported. The error is at most 3.5 / ``sketch_size`` of
    the total count, which for the size used here is less than a quarter of ``share``.
    """
    sketch_size = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    partial_sketches_df = (
        explode_tokens(df, text_column)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {sketch_size}) AS sketch"),
            F.expr("count(*) AS n"),
        )
    )
    # Group by a constant so that empty input produces no row: Spark cannot combine zero sketches.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.expr("sum(n) AS total_tokens"),
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (token, est_occurrences)",
        "total_tokens",
    ).filter(F.col("est_occurrences") >= 0.75 * share * F.col("total_tokens"))
