import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from rowmill.llm.max_score import Segment, search_segment, quantise, top_inner_products
from rowmill.llm.multi_index import (
    Codebooks,
    build_multi_index,
    calibrate,
    search_multi_index,
)
from tests.llm.support import create_vector_df
from tests.support.compare import assert_rows, collect_tuples

INVALID_VECTORS = [
    (900, None),
    (901, [None, 1]),
    (902, [math.nan, 1]),
    (903, [-math.inf]),
    (None, [1]),
]


def brute_force_top_k(vectors, query_ids, k, score_fn, sign):
    """Return each query's top k neighbours by ascending ``sign * score_fn``, given vectors keyed by ID."""
    dimension = max(map(len, vectors.values()))
    padded = {
        i: np.pad(vector, (0, dimension - len(vector))) for i, vector in vectors.items()
    }
    return [
        (query_id, rank, i, sign * value)
        for query_id in query_ids
        for scored in [
            sorted(
                (sign * score_fn(padded[query_id], padded[i]), i)
                for i in padded
                if i != query_id
            )
        ]
        for rank, (value, i) in enumerate(scored[:k], 1)
    ]


def test_traverse_yields_every_cell_by_ascending_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = np.ones(5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    expected = np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    assert (
        list(codebooks.traverse(query)) == expected
        and codebooks.cells(query[None]) == expected[0]
    )


def test_calibrated_search_meets_recall_on_held_out_queries(spark):
    rng = np.random.default_rng(1)
    points = 3 * rng.normal(size=(30, 16))[np.arange(3000) % 30] + rng.normal(
        size=(3000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vector_df(spark, vectors.items())
    index = build_multi_index(vectors_df, max_sample=1000)
    calibration = calibrate(
        index, vectors_df.filter("vec_id >= 100"), k=10, max_sample=60
    )
    assert (
        index.sizes.sum() == 3000
        and calibration.recall >= 0.97
        and calibration.candidates < 600
    )

    result_df = search_multi_index(
        index, vectors_df.filter("vec_id < 60"), 10, calibration.candidates, 200
    )
    exact = brute_force_top_k(vectors, range(60), 10, math.dist, 1)
    assert (
        len(
            {row[::2] for row in collect_tuples(result_df)}
            & {row[::2] for row in exact}
        )
        >= 0.9 * 600
    )


def test_exhaustive_search_is_exact_with_duplicate_and_invalid_rows(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(100, 5)).tolist()))
    vectors |= dict.fromkeys(range(100, 160), vectors[0]) | {160: [1.0]}
    edge_case_rows = [(5, vectors[5]), (800, [0.0]), (801, []), *INVALID_VECTORS]
    vectors_df = create_vector_df(spark, [*vectors.items(), *edge_case_rows])
    queries_df = vectors_df.filter("vec_id % 20 = 0 OR vec_id > 800 OR vec_id IS NULL")
    index = build_multi_index(vectors_df)
    result_df = search_multi_index(
        index, queries_df, k=10, candidates=999, shard_size=16, block_size=4
    )
    assert_rows(
        result_df, *brute_force_top_k(vectors, range(0, 161, 20), 10, math.dist, 1)
    )


def test_returns_all_neighbours_when_fewer_than_k(spark):
    vectors_df = create_vector_df(spark, [(1, [1.0]), (2, [4.0])])
    nearest_df = search_multi_index(
        build_multi_index(vectors_df), vectors_df, k=10, candidates=1
    )
    assert_rows(nearest_df, (1, 1, 2, 3.0), (2, 1, 1, 3.0))
    quantised_df = quantise(vectors_df, scale=-1)
    assert_rows(
        top_inner_products(quantised_df, quantised_df, k=10), (1, 1, 2, 4), (2, 1, 1, 4)
    )


@pytest.mark.parametrize(
    "scale, density", [(2, 1.0), (64, 0.2), (2**14, 1.0), (2**26, 0.5)]
)
def test_inner_products_match_brute_force(spark, scale, density):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 12)) * (rng.random((1500, 12)) < density)
    vectors = dict(enumerate(points.tolist())) | {1500: [], 1600: [0.0], 1700: [-1.0]}
    vectors |= dict.fromkeys(range(1000, 1500), vectors[0])
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        *((i and i * 100, v) for i, v in INVALID_VECTORS),
    ]
    quantised_df = quantise(create_vector_df(spark, rows), scale)
    result_df = top_inner_products(
        quantised_df, quantised_df.filter("vec_id % 100 = 0"), 20, 800, block_size=10
    )

    quantised_vectors = {
        i: np.floor(scale * np.array(v)).astype(np.int64) for i, v in vectors.items()
    }
    assert_rows(
        result_df,
        *brute_force_top_k(
            quantised_vectors, range(0, 1701, 100), 20, lambda a, b: int(a @ b), -1
        )
    )


def test_non_essential_terms_are_probed_only_for_competitive_candidates():
    # Probing the non-essential term for the second or third vector would put it above the threshold.
    postings = np.array([[9, 2, 0], [1, math.inf, math.inf]])
    segment = Segment(
        np.array([10, 11, 12]), postings, np.zeros(2), greatest=np.array([9.0, 1.0])
    )
    ids, scores = search_segment(segment, np.ones(2), threshold=5)
    assert (ids.tolist(), scores.tolist()) == ([10], [10])


def test_score_overflow_raises(spark):
    vectors_df = create_vector_df(spark, [(1, [2**40]), (2, [2**40])], "bigint")
    with pytest.raises(PythonException, match="may not fit"):
        top_inner_products(vectors_df, vectors_df, k=1).collect()
