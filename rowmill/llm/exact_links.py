"""Exact comparison of the shingle sets in each candidate group, using tiles of bounded size.

Each tile emits match counts and one edge per set, so pairs are never materialised as rows. Nearly
every group fits in a single tile. Larger groups are reduced first by two lossless optimisations.

Equivalent sets have the same size and differ only in shingles that occur in no other set of the
group. They have the same similarity to every other set, so a million pages from one template, each
with a unique number, are compared through a single representative.

The centre of a group consists of the shingles found in a majority of its sets. Inner sets are so
close to it that any two are guaranteed to be similar. Their edges are derived by aggregation, so a
million lightly edited copies of a text only need to be compared with the outer sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.chosen_path import JoinOptions
from rowmill.llm.components import spanning_stars
from rowmill.llm.joins import join_lookup, salted_join, with_group_aggregates
from rowmill.llm.shingles import count_overlaps, build_shingle_sets
from rowmill.llm.words import map_texts
from rowmill.plans.reuse import materialise

# Approximate maximum number of shingles per block. Each tile compares two blocks.
_BLOCK_SHINGLES = 2**20


def find_exact_edges(
    groups: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    options: JoinOptions,
    block_size: int,
) -> DataFrame:
    """Return ``set_id``, ``linked_to`` and ``partners`` for sets that are similar to another set.

    The edges form the same connected components as the similar pairs. A set's ``partners`` sum to
    the number of documents in other sets that are similar to it. ``groups`` holds the connected
    components of the candidate edges.
    """
    members = _assign_blocks(
        groups.select(F.explode(F.array("node", "root")).alias("set_id"), "root")
        .distinct()
        .join(
            sets.select("set_id", "first_copy.key", "size", "checksum", "copies"),
            "set_id",
        )
        .withColumn("is_inner", F.lit(False)),
        block_size,
    )
    if members.filter("blocks > 1").isEmpty():
        return _compare_tiles(members, texts, options)

    shingle_counts = _find_unique_and_majority_shingles(
        members.filter("blocks > 1"), texts, options.width
    )
    equivalent_sets = _group_equivalent_sets(
        members, shingle_counts.filter("holders = 1")
    )
    representatives = equivalent_sets.filter("set_id = twin").withColumn(
        "copies", F.col("twin_copies")
    )
    representatives = _flag_inner_sets(
        representatives, shingle_counts.filter("holders > 1"), texts, options
    )
    representatives = _assign_blocks(representatives, block_size)
    edges = _compare_tiles(representatives, texts, options).union(
        _link_inner_sets(representatives)
    )
    edges = materialise(edges, "tiles")
    return edges.union(_link_equivalent_sets(equivalent_sets, edges, options.threshold))


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add each group's ``n_sets``, ``blocks`` and ``outer_blocks``. Outer blocks come first."""

    def count_blocks(condition: Column) -> Column:
        num_shingles = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / block_size, num_shingles / _BLOCK_SHINGLES
            )
        )

    outer = count_blocks(~F.col("is_inner"))
    inner = count_blocks(F.col("is_inner"))
    aggregates = {
        "n_sets": F.count("*"),
        "outer_blocks": outer,
        "blocks": outer + inner,
    }
    with_counts = with_group_aggregates(
        members.drop(*aggregates), ["root"], aggregates, "set_id"
    )
    return materialise(with_counts, "candidates")


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return join_lookup(texts, members, ["key"]).dropDuplicates(["key"])


def _shingle_hashes(width: int) -> Column:
    def compute_signed_hashes(texts: pa.Array) -> pa.Array:
        sets = [hashes.view(np.int64) for hashes in build_shingle_sets(texts, width)]
        return pa.array(sets, pa.list_(pa.int64()))

    return map_texts(compute_signed_hashes, "array<long>", F.col("text"))


def _find_unique_and_majority_shingles(
    members: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return the shingles that occur in exactly one set of a group or in a majority of its sets."""
    shingle_counts = (
        _join_texts(members.select("key", "set_id", "root", "n_sets"), texts)
        .withColumn("shingle", F.explode(_shingle_hashes(width)))
        .groupBy("root", "n_sets", "shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
    )
    return materialise(
        shingle_counts.filter("holders = 1 OR 2 * holders > n_sets"), "shingles"
    )


def _group_equivalent_sets(members: DataFrame, unique_shingles: DataFrame) -> DataFrame:
    """Group sets into equivalence classes.

    Adds the smallest set id in the class (``twin``), the class's document count (``twin_copies``)
    and the number of non-unique shingles (``shared``).
    """
    unique_stats = unique_shingles.groupBy("set_id").agg(
        F.count("*").alias("n_private"), F.bit_xor("shingle").alias("private")
    )
    shared_cols = {
        "shared": F.col("size") - F.col("n_private"),
        "checksum": F.col("checksum").bitwiseXOR(F.col("private")),
    }
    signatures = (
        members.join(unique_stats, "set_id", "left").fillna(0).withColumns(shared_cols)
    )
    aggregates = {"twin": F.min("set_id"), "twin_copies": F.sum("copies")}
    group_keys = ["root", "size", "shared", "checksum"]
    return materialise(
        with_group_aggregates(signatures, group_keys, aggregates, "set_id"), "twins"
    )


def _link_equivalent_sets(
    equivalent_sets: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Propagate each representative's match count to its class, adding any within-class matches."""
    external_matches = edges.groupBy(F.col("set_id").alias("twin")).agg(
        F.sum("partners").alias("outside")
    )
    are_similar = F.col("shared") / (2 * F.col("size") - F.col("shared")) >= threshold
    internal_count = F.when(
        are_similar, F.col("twin_copies") - F.col("copies")
    ).otherwise(0)
    inherited_count = F.when(
        F.col("set_id") != F.col("twin"), F.col("outside")
    ).otherwise(0)
    return (
        salted_join(
            equivalent_sets.filter("twin_copies > copies"),
            external_matches,
            ["twin"],
            "set_id",
            "left",
        )
        .fillna(0, "outside")
        .filter(internal_count + inherited_count > 0)
        .select("set_id", "twin", internal_count + inherited_count)
    )


def _flag_inner_sets(
    members: DataFrame,
    majority_shingles: DataFrame,
    texts: DataFrame,
    options: JoinOptions,
) -> DataFrame:
    """Set ``is_inner`` for sets whose worst-case Jaccard similarity meets the threshold.

    The worst case is another set that deviates equally from the centre, but in different shingles.
    The intersection of two sets is at least the centre minus their missing shingles, and the union
    is at most the centre plus their extra shingles. That ratio lies between the two sets' own worst
    cases. A centre is less than twice its group's average set size, regardless of group size.
    """
    centres = majority_shingles.groupBy("root").agg(
        F.collect_list("shingle").alias("centre")
    )
    large_groups = _join_texts(
        members.filter("blocks > 1").select("key", "set_id", "root"), texts
    )
    with_centres = join_lookup(
        large_groups, materialise(centres, "centres"), ["root"], spread_by="set_id"
    )
    overlaps = with_centres.select(
        "set_id",
        F.size("centre").alias("n_central"),
        F.size(F.array_intersect(_shingle_hashes(options.width), "centre")).alias(
            "n_held"
        ),
    )
    num_missing = F.col("n_central") - F.col("n_held")
    num_extra = F.col("size") - F.col("n_held")
    min_similarity = (F.col("n_central") - 2 * num_missing) / (
        F.col("n_central") + 2 * num_extra
    )
    is_inner = F.coalesce(min_similarity >= options.threshold, F.lit(False))
    flagged = members.join(overlaps, "set_id", "left").withColumn("is_inner", is_inner)
    return materialise(flagged, "inner-sets")


def _link_inner_sets(members: DataFrame) -> DataFrame:
    """Link inner sets to their group's smallest inner id, counting all the others as matches."""
    aggregates = {"least": F.min("set_id"), "inner_copies": F.sum("copies")}
    inner_sets = with_group_aggregates(
        members.filter("is_inner"), ["root"], aggregates, "set_id"
    )
    match_count = F.col("inner_copies") - F.col("copies")
    return inner_sets.filter(match_count > 0).select("set_id", "least", match_count)


def _compare_tiles(
    members: DataFrame, texts: DataFrame, options: JoinOptions
) -> DataFrame:
    """Compare each outer block with every block in its group."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, options)

    is_inner = F.col("is_inner")
    outer = F.col("outer_blocks")
    blocks = F.col("blocks")
    id_hash = F.xxhash64("set_id")
    block = F.when(is_inner, outer + F.pmod(id_hash, blocks - outer)).otherwise(
        F.pmod(id_hash, outer)
    )
    num_tiles = F.when(is_inner, outer).otherwise(blocks)
    with_blocks = members.filter(outer > 0).withColumns(
        {"block": block, "meets": num_tiles}
    )
    return (
        _join_texts(
            with_blocks.select("key", "set_id", "root", "copies", "block", "meets"),
            texts,
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .select("root", "row", "column", "block", "set_id", "copies", "text")
        .groupBy("root", "row", "column")
        .applyInArrow(compare, "set_id long, linked_to long, partners long")
    )


def _compare_tile(tile: pa.Table, options: JoinOptions) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = build_shingle_sets(tile["text"].combine_chunks(), options.width)
    sizes = np.array(list(map(len, sets)))
    left = np.flatnonzero(pc.equal(tile["block"], tile["row"]))
    right = np.flatnonzero(pc.equal(tile["block"], tile["column"]))
    on_diagonal = tile["row"][0] == tile["column"][0]

    is_similar = np.zeros((len(left), len(right)), bool)
    if is_similar.size:
        left_sets = [sets[i] for i in left]
        overlaps = count_overlaps(
            left_sets, left_sets if on_diagonal else [sets[i] for i in right]
        )
        is_similar = (
            overlaps / (sizes[left, None] + sizes[right] - overlaps)
            >= options.threshold
        )
    rows, columns = np.nonzero(np.triu(is_similar, 1) if on_diagonal else is_similar)
    src, dst = left[rows], right[columns]

    match_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    linked_ids, roots = spanning_stars(ids[src], ids[dst])
    counts_by_id = match_counts[np.argsort(ids)].astype(np.int64)
    return pa.table(
        {
            "set_id": linked_ids,
            "linked_to": roots,
            "partners": counts_by_id[counts_by_id > 0],
        }
    )
