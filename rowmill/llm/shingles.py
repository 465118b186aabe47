"""Executor-side helpers for word shingle sets, MinHash sketches and exact overlap counts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowmill.llm.words import (
    lengths_to_offsets,
    offsets_to_run_ids,
    split_words,
    text_slices,
    word_hashes,
)

SKETCH_SIZE = 128
SKETCH_DTYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = (
    np.random.default_rng(0).integers(2**32, size=SKETCH_SIZE, dtype=np.uint32) | 1
)
_TOKENS_PER_STEP = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on whitespace and lowercased. A text with fewer than ``width`` words, including
    an empty one, produces a single shingle for the whole text.
    """
    shingle_sets = []
    for text_slice in text_slices(texts):
        words = split_words(texts[text_slice])
        # Zero-pad after each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(words.codes) + width * len(words.offsets), np.uint64)
        positions = np.arange(len(words.codes)) + width * offsets_to_run_ids(
            words.offsets
        )
        padded[positions] = word_hashes(pc.utf8_lower(words.vocabulary))[words.codes]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            hashes = (hashes + padded[shift : shift - width]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            shingles = np.sort(
                hashes[start + width * text_index :][: max(end - start - width + 1, 1)]
            )
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
    return shingle_sets


def compute_minhash_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row per set: the low 16 bits of its minimum under ``SKETCH_SIZE`` permutations.

    Two sketches match at a given position with probability equal to the sets' Jaccard similarity.
    """
    tokens = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(np.array(list(map(len, shingle_sets))))[:-1]
    min_hashes = [
        np.minimum.reduceat(tokens * multiplier, starts) for multiplier in _PERMUTATIONS
    ]
    return np.column_stack(min_hashes).astype(SKETCH_DTYPE)


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size of each set in ``left`` with each set in ``right``.

    Multiplies the two incidence matrices, restricted to shared tokens. If both arguments are the
    same list, the diagonal (each set's overlap with itself) is undefined.
    """
    postings = [_build_postings(shingle_sets) for shingle_sets in (left, right)]
    tokens = postings[0][0]
    if left is right:
        shared_tokens = np.unique(tokens[1:][tokens[1:] == tokens[:-1]])
    else:
        shared_tokens = np.intersect1d(tokens, postings[1][0])
    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_tokens), _TOKENS_PER_STEP):
        chunk = shared_tokens[start : start + _TOKENS_PER_STEP]
        counts += (
            _build_incidence_matrix(*postings[0], chunk, len(left))
            @ _build_incidence_matrix(*postings[1], chunk, len(right)).T
        )
    return counts


def _build_postings(shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.concatenate(shingle_sets)
    order = np.argsort(tokens)
    return (
        tokens[order],
        np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[order],
    )


def _build_incidence_matrix(
    tokens: np.ndarray, set_ids: np.ndarray, column_tokens: np.ndarray, n_sets: int
) -> np.ndarray:
    span = slice(
        np.searchsorted(tokens, column_tokens[0]),
        np.searchsorted(tokens, column_tokens[-1], "right"),
    )
    columns = np.searchsorted(column_tokens, tokens[span])
    is_match = column_tokens[columns] == tokens[span]
    matrix = np.zeros((n_sets, len(column_tokens)), np.float32)
    matrix[set_ids[span][is_match], columns[is_match]] = 1
    return matrix
