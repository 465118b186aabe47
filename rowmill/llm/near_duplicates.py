"""Near-duplicate clustering with an n-gram Jaccard self-join.

Documents with identical shingles are first deduplicated into one set. The Chosen Path algorithm
groups candidate sets, and exact similarity edges are then computed within each group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.chosen_path import JoinOptions, find_candidate_edges
from rowmill.llm.components import connected_components
from rowmill.llm.corpus import row_key, unwrap_documents, join_results
from rowmill.llm.exact_links import find_exact_edges
from rowmill.llm.joins import salted_join, with_group_aggregates
from rowmill.llm.shingles import build_shingle_sets, compute_minhash_sketches
from rowmill.llm.words import map_texts
from rowmill.plans.reuse import materialise


def find_near_duplicate_clusters(
    documents: DataFrame, options: JoinOptions = JoinOptions(), block_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each row.

    ``n_links`` counts the other rows similar to it, by exact Jaccard similarity of the full texts.
    A cluster is a connected component of the similarity graph, and ``class_id`` is its minimum id.
    ``copy_of`` is the minimum id with identical shingles. Each side of a comparison tile has about
    ``block_size`` sets.

    A text too short for a shingle matches only its exact duplicates, and all null, empty and blank
    texts are duplicates of each other. Repeated rows also count as duplicates. Rows with a
    duplicate or null id are compared by their own text; a cluster with only null ids has a null
    ``class_id``. Other columns are ignored. Empty input produces empty output.
    """
    clustered = _cluster_documents(documents, options, block_size)
    return clustered.select(
        "key.doc_id",
        F.col("first.key.doc_id").alias("class_id"),
        "n_links",
        F.col("first_copy.key.doc_id").alias("copy_of"),
    )


def drop_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions(), block_size: int = 1024
) -> DataFrame:
    """Keep each cluster's minimum-id row, unchanged. See ``find_near_duplicate_clusters``."""
    keep_flags = (
        _cluster_documents(documents, options, block_size)
        .groupBy("key", (F.col("key") == F.col("first.key")).alias("stays"))
        .count()
    )
    duplicates = materialise(keep_flags.filter("NOT stays OR count > 1"), "duplicates")
    joined = join_results(documents, duplicates)
    deduplicated = joined.filter(F.col("stays").isNull())
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("stays").dropDuplicates(["key"])
        )
    return unwrap_documents(deduplicated, {})


def _cluster_documents(
    documents: DataFrame, options: JoinOptions, block_size: int
) -> DataFrame:
    """Return each row's ``key``, ``n_links``, ``first_copy`` and its cluster's ``first`` row."""
    texts = documents.select(row_key(), F.col("text").cast("string"))
    signature = map_texts(
        lambda batch: _compute_signatures(batch, options.width),
        "struct<digest: binary, size: long, checksum: long, sketch: binary>",
        F.col("text"),
    )
    signatures = materialise(
        texts.select("key", signature.alias("of")).select("key", "of.*"), "sketches"
    )
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    sets = materialise(
        signatures.groupBy("digest", "size", "checksum", "sketch")
        .agg(F.count("*").alias("copies"), F.min(nulls_last).alias("first_copy"))
        .withColumn("set_id", F.monotonically_increasing_id()),
        "sets",
    )

    candidate_groups = connected_components(find_candidate_edges(sets, options))
    edges = materialise(
        find_exact_edges(candidate_groups, sets, texts, options, block_size), "links"
    )
    clusters = connected_components(edges.select("set_id", "linked_to")).toDF(
        "set_id", "root"
    )
    matched_sets = (
        edges.groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
        .join(sets.select("set_id", "first_copy"), "set_id")
        .join(clusters, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    matched_sets = with_group_aggregates(
        matched_sets, ["root"], {"first": F.min("first_copy")}, "set_id"
    )
    results = sets.join(matched_sets.drop("first_copy"), "set_id", "left").select(
        "digest",
        "first_copy",
        F.coalesce("first", "first_copy").alias("first"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
    )
    # Duplicate rows share a key, so salt the join with their row index in the materialised table.
    members = signatures.select(
        "key", "digest", F.col("_metadata.row_index").alias("place")
    )
    return salted_join(members, results, ["digest"], spread_by="place")


def _compute_signatures(texts: pa.Array, width: int) -> pa.Array:
    sets = build_shingle_sets(texts, width)
    fields = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "size": pa.array(map(len, sets), pa.int64()),
        "checksum": pa.array(
            [np.bitwise_xor.reduce(shingles.view(np.int64)) for shingles in sets]
        ),
        "sketch": pa.array(
            [row.tobytes() for row in compute_minhash_sketches(sets)], pa.binary()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
