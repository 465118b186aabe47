"""Executor-side helpers for vectorised word operations on batches of texts.

Words repeat often, so they are dictionary-encoded: operators compute a result once per distinct
word and look it up for each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Matches separators between runs of letters. Combining marks stay with the preceding letter.
_NOT_LETTERS = r"^\PL+|[^\pL\pM]\PL*"
_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def bags(self) -> tuple[Words, np.ndarray]:
        """Return each text's bag of words: its distinct words and their counts."""
        pairs, counts = np.unique(
            offsets_to_run_ids(self.offsets) << 32 | self.codes, return_counts=True
        )
        offsets = np.searchsorted(pairs, np.arange(len(self.offsets)) << 32)
        return Words(self.vocabulary, pairs & 0xFFFFFFFF, offsets), counts

    def replaced_by(self, parts: Words) -> Words:
        """Replace each word with its parts. ``parts`` has one text per vocabulary entry."""
        expanded = pa.LargeListArray.from_arrays(parts.offsets, parts.codes).take(
            self.codes
        )
        offsets = expanded.offsets.to_numpy()[self.offsets]
        return Words(parts.vocabulary, expanded.flatten().to_numpy(), offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def extract_alphabetic_words(texts: pa.Array) -> Words:
    """Extract runs of letters as lowercase words."""
    words = split_words(texts)
    letters_only = pc.replace_substring_regex(words.vocabulary, _NOT_LETTERS, " ")
    return words.replaced_by(split_words(pc.utf8_lower(letters_only)))


def ends_sentence(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _SENTENCE_END).to_numpy(zero_copy_only=False)


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hash_fn = xxhash.xxh3_64_intdigest
    return np.fromiter((hash_fn(word, seed) for word in encoded), np.uint64, len(words))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    single_list = pa.LargeListArray.from_arrays(
        [0, len(values)], values.cast(pa.large_binary())
    )
    joined = pc.binary_join(single_list, pa.scalar(b"", pa.large_binary()))[0].as_py()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each run along the last axis with ``ufunc``. Empty runs produce zero."""
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty_runs], axis=-1)
    result = np.zeros((*values.shape[:-1], len(offsets) - 1), reduced.dtype)
    result[..., non_empty_runs] = reduced
    return result


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``slice_bytes`` plus one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    for bounds in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(*bounds)
        # Arrow's pool would otherwise retain the freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, all of them off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one bounded-size slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in text_slices(texts, slice_bytes)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)(text.cast("string"))
