"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised separately, so two small codebooks define a large number of
cells. A query uses a heap to lazily probe cells in order of their summed half distances until it
has enough candidates. The candidates are then reranked by exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.corpus import bounded_sample
from rowmill.llm.joins import join_lookup
from rowmill.llm.vectors import (
    as_matrix,
    merge_top_k_hits,
    filter_finite_vectors,
    hit_schema,
    build_hit_table,
    deduplicate_by_id,
    search_shards,
)
from rowmill.llm.words import lengths_to_offsets, concat_ranges
from rowmill.plans.reuse import materialise

_ENTRIES_PER_CELL = 8
_KMEANS_STEPS = 10
_ROWS_PER_STEP = 2048
_QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Cell ``i * len(second) + j`` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        split = self.first.shape[1]
        return [
            (vectors[:, :split], self.first),
            (vectors[:, split : self.width], self.second),
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        rows, columns = (_nearest_centroids(*half) for half in self.halves(vectors))
        return rows * len(self.second) + columns

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending distance. The heap holds each active row's next cell."""
        distances = [_squared_distances(*half)[0] for half in self.halves(query[None])]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, col_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Materialised ``entries`` (``vec_id``, ``embedding``, ``cell``) and the size of each cell."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """Number of candidates to rerank per query, and the recall measured against brute force."""

    candidates: int
    recall: float


def build_multi_index(
    vectors: DataFrame, max_centroids: int = 1024, max_sample: int = 32_768
) -> MultiIndex:
    """Index all valid rows, training the codebooks on at most ``max_sample`` of them.

    A row is invalid if its id is null, or its vector is null, empty or zero or has a null or
    non-finite component. Rows are deduplicated by id, and short vectors are zero-padded. Each
    codebook has at most ``max_centroids`` centroids, so at most ``max_centroids ** 2`` cell sizes
    are collected to the driver and sent to tasks.
    """
    valid_df = _filter_valid_vectors(vectors)
    total, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = bounded_sample(valid_df, max_sample, "vec_id", total).toArrow()[
        "embedding"
    ]
    points = as_matrix(sample, max(width or 0, 2))
    n_centroids = min(max(math.isqrt(total // _ENTRIES_PER_CELL), 1), max_centroids)
    codebooks = Codebooks(
        *(_kmeans(half, n_centroids) for half in np.array_split(points, 2, axis=1))
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(as_matrix(embeddings, codebooks.width)))

    assigned = valid_df.withColumn(
        "cell", F.arrow_udf(assign_cells, "long")("embedding")
    )
    entries = materialise(assigned, "multi-index")
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, sizes)


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    max_sample: int = 256,
) -> Calibration:
    """Find the smallest candidate count that reaches ``recall`` on up to ``max_sample`` queries.

    Runs a brute-force search for the sampled queries and measures the traversal depth of each true
    neighbour. Clustered vectors need few candidates; uniformly distributed vectors need many.
    """
    codebooks = index.codebooks
    sample = bounded_sample(
        _filter_valid_vectors(queries), max_sample, "vec_id"
    ).toArrow()
    points = as_matrix(sample["embedding"], codebooks.width)
    queries_by_id = dict(zip(sample["vec_id"].to_pylist(), points, strict=True))

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), as_matrix(
                batch["embedding"], points.shape[1]
            )
            hits = (
                _rerank(query_id, query, ids, vectors, k)
                for query_id, query in queries_by_id.items()
            )
            yield from build_hit_table(hits, float).to_batches()

    exact_hits = index.entries.mapInArrow(search_brute_force, hit_schema("double"))
    ground_truth = merge_top_k_hits(exact_hits, k, F.asc("score")).join(
        index.entries, "vec_id"
    )
    depths = []
    for query_id, cells in (
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    ):
        depths += _count_entries_before(
            cells, codebooks.traverse(queries_by_id[query_id]), index.sizes
        )
    if not depths:
        return Calibration(k + 1, 1.0)
    candidates = max(sorted(depths)[math.ceil(recall * len(depths)) - 1], k) + 1
    return Calibration(
        candidates, sum(depth < candidates for depth in depths) / len(depths)
    )


def search_multi_index(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    candidates: int,
    shard_size: int = 4096,
    block_size: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` hits: ``query_id``, ``rank``, ``vec_id`` and L2 distance (``score``).

    Each query probes whole cells until it has ``candidates`` entries, and at least enough for
    ``k`` results. Its own id is excluded, and ties are broken by the smaller id. Queries are
    validated in the same way as entries. The result is empty if there are no queries or entries.

    Cells are concatenated and split into shards of about ``shard_size`` entries, so a large cell
    spans several. Queries are routed only to their cells' shards, in blocks of ``block_size``.
    """
    codebooks = index.codebooks
    sizes = index.sizes
    cell_offsets = lengths_to_offsets(index.sizes)
    min_candidates = max(candidates, k + 1)

    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(
            (cell_offsets[cells] + hashes.to_numpy() % sizes[cells]) // shard_size
        )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_list = sizes.tolist()
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                chunk = batch.slice(start, _QUERIES_PER_STEP)
                traversals = map(
                    codebooks.traverse, as_matrix(chunk["query"], codebooks.width)
                )
                probe_cells = (
                    _select_probe_cells(t, size_list, min_candidates)
                    for t in traversals
                )
                routes = [
                    _group_cells_by_shard(cells, cell_offsets, shard_size)
                    for cells in probe_cells
                ]
                shards, cells = zip(*routes, strict=True)
                rows = chunk.take(
                    np.repeat(np.arange(len(chunk)), list(map(len, shards)))
                )
                rows = rows.append_column("shard", pa.array(np.concatenate(shards)))
                yield rows.append_column("cells", pa.concat_arrays(cells))

    def search_shard(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return build_hit_table(
            _rerank_cells(entries, probes, codebooks.width, k), float
        )

    valid_queries = _filter_valid_vectors(queries).select(
        "vec_id", F.col("embedding").cast("array<double>")
    )
    # Queries are small but traversals are CPU-intensive, so repartition to use every core.
    valid_queries = valid_queries.repartition(
        valid_queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
    )
    schema = "query_id long, query array<double>, shard long, cells array<int>"
    probes = materialise(
        valid_queries.toDF("query_id", "query").mapInArrow(build_probes, schema),
        "probes",
    )
    shard_blocks = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    shard_id = F.arrow_udf(assign_shards, "long")("cell", F.xxhash64("vec_id"))
    entries = join_lookup(
        index.entries.withColumn("shard", shard_id), shard_blocks, ["shard"]
    )
    probes = join_lookup(probes, shard_blocks, ["shard"], spread_by="query_id")
    return merge_top_k_hits(
        search_shards(entries, probes, search_shard, "double"), k, F.asc("score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        filter_finite_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0))
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus the points' squared norms, which do not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _ROWS_PER_STEP + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first points of a randomly ordered sample."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.unique(points[:n_centroids], axis=0)
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _select_probe_cells(
    traversal: Iterator[int], sizes: list[int], n_needed: int
) -> np.ndarray:
    """Select non-empty cells in traversal order until they contain ``n_needed`` entries."""
    selected = []
    for cell in traversal:
        if sizes[cell]:
            selected.append(cell)
            n_needed -= sizes[cell]
            if n_needed <= 0:
                break
    return np.array(sorted(selected), np.int32)


def _count_entries_before(
    cells: list[int], traversal: Iterator[int], sizes: np.ndarray
) -> list[int]:
    """Count the entries that precede each of ``cells`` in traversal order."""
    pending, depths, n_scanned = set(cells), {}, 0
    while pending:
        cell = next(traversal)
        depths[cell], n_scanned = n_scanned, n_scanned + int(sizes[cell])
        pending.discard(cell)
    return [depths[cell] for cell in cells]


def _group_cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_size: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the shards spanned by ``cells`` (sorted ascending) and the cells in each shard."""
    first_shards = cell_offsets[cells] // shard_size
    shards_per_cell = (cell_offsets[cells + 1] - 1) // shard_size - first_shards + 1
    shards, counts = np.unique(
        concat_ranges(first_shards, shards_per_cell), return_counts=True
    )
    offsets = lengths_to_offsets(counts).astype(np.int32)
    return shards, pa.ListArray.from_arrays(offsets, np.repeat(cells, shards_per_cell))


def _rerank_cells(
    entries: pa.Table, probes: pa.Table, width: int, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    entries = entries.sort_by("cell")
    queries = as_matrix(probes["query"], width)
    vectors = as_matrix(entries["embedding"], queries.shape[1])
    ids = entries["vec_id"].to_numpy()
    entry_cells = entries["cell"].to_numpy()
    probe_rows = zip(
        probes["query_id"].to_pylist(), queries, probes["cells"], strict=True
    )
    for query_id, query, cells in probe_rows:
        starts, ends = (
            np.searchsorted(entry_cells, cells.values, side)
            for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        yield _rerank(query_id, query, ids[rows], vectors[rows], k)


def _rerank(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[int, np.ndarray, np.ndarray]:
    differences = vectors - query
    distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        rows = rows[distances[rows] <= np.partition(distances[rows], k - 1)[k - 1]]
    rows = rows[np.lexsort((ids[rows], distances[rows]))[:k]]
    return query_id, ids[rows], distances[rows]
