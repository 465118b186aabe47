"""Resolve the root of each node in parent-child chains of arbitrary length."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.plans.reuse import materialise

ROOTED = "rooted"
ORPHANED = "orphaned"
RING = "ring"

# Approximate per-task limit on nodes that share an ancestor.
NODES_PER_TASK = 50_000
# A hot key must exceed this fraction of all nodes, so the set stays small enough to broadcast.
_HOT_KEY_FRACTION = 1e-4


def resolve_chain_roots(
    edges_df: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Find each node's root, given one row per ``node`` with a nullable ``parent``.

    Returns each node's ``root``, its ``depth`` from that root, the root's ``tree_size`` and a
    ``state``: rooted, orphaned if the root references a missing parent, or ring if the chain leads
    into a cycle.

    Uses pointer jumping: each iteration replaces a node's known ancestor with that ancestor's,
    doubling the distance covered, so a chain of n nodes takes about log2(n) iterations. Resolved
    nodes are not rewritten. If an iteration resolves no nodes, the rest must lead into cycles.
    """
    edges_df = materialise(edges_df, "links")
    skew_join = partial(
        _skew_join, nodes=edges_df.count(), nodes_per_task=nodes_per_task
    )
    parents_df = edges_df.selectExpr("node AS parent", "true AS has_parent")
    pending_df = skew_join(edges_df, parents_df, "parent").selectExpr(
        "node",
        "IF(has_parent, parent, node) AS root",
        "IF(has_parent, 1L, 0L) AS depth",
        f"CASE WHEN parent IS NULL THEN '{ROOTED}' WHEN has_parent IS NULL THEN '{ORPHANED}' END "
        "AS state",
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        current_df = materialise(pending_df, "chains")
        resolved_dfs.append(current_df.filter("state IS NOT NULL"))
        pending_df = current_df.filter("state IS NULL")
        resolved_count, total_count = current_df.selectExpr(
            "count(state)", "count(*)"
        ).first()
        if resolved_count in (0, total_count):
            break
        ancestors_df = reduce(DataFrame.union, resolved_dfs, pending_df).toDF(
            "root", "next", "more", "state"
        )
        pending_df = skew_join(
            pending_df.drop("state"), ancestors_df, "root"
        ).selectExpr("node", "next AS root", "depth + more AS depth", "state")

    all_resolved_df = reduce(DataFrame.union, resolved_dfs)
    tree_sizes_df = all_resolved_df.groupBy("root").agg(F.count("*").alias("tree_size"))
    cyclic_df = pending_df.select("node", F.lit(RING).alias("state"))
    return (
        skew_join(all_resolved_df, tree_sizes_df, "root")
        .unionByName(cyclic_df, allowMissingColumns=True)
        .selectExpr("node", "state", "root", "int(depth) AS depth", "tree_size")
    )


def _skew_join(
    rows: DataFrame, table: DataFrame, key: str, nodes: int, nodes_per_task: int
) -> DataFrame:
    """Left-join ``rows`` to ``table``, which is unique on ``key``, salting hot keys to handle skew.

    The rows of a hot key are split into buckets of about ``nodes_per_task``, and the matching
    lookup row is replicated for each bucket. All other keys use a single bucket.
    """
    if nodes <= nodes_per_task:
        return rows.join(table, key, "left")
    is_hot_key = F.col("count") > max(nodes_per_task, nodes * _HOT_KEY_FRACTION)
    num_buckets = F.ceil(F.col("count") / nodes_per_task).alias("_groups")
    hot_keys_df = F.broadcast(
        rows.groupBy(key).count().filter(is_hot_key).select(key, num_buckets)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key, "left").fillna(1, "_groups")
        return joined_df.withColumn("_salt", salt).drop("_groups")

    salted_df = add_salt(rows, F.pmod(F.xxhash64("node"), "_groups"))
    replicated_df = add_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
