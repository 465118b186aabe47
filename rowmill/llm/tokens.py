"""Executor-side helpers that compute token ids and sentence boundaries for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowmill.llm.words import (
    Words,
    to_byte_buffer,
    ends_sentence,
    lengths_to_offsets,
    split_words,
    word_hashes,
)

TOKEN_DTYPE = np.dtype("<u4")

# Per-worker memory budget for the word cache, enough for about a million words.
_MEMORY_BYTES = 48 * 2**20
# The tokenizer uses roughly 100 bytes per input byte, and a word can be as long as a paragraph.
_BYTES_PER_CALL = 2**13
# Latin-1 letters, which remain letters when lowercased, with an optional full stop or comma.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# Edge cases that reveal whether a tokenizer encodes words differently depending on context.
_PROBE_TEXT = " It's  a\tTest,\n\nof 12 34 ... WORDS: é, É. \u0301x 語 語 "


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ids of several texts, indexed by ``offsets`` and ``sentence_ends``."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class WordTokenCache:
    """A cache of token ids by word, backed by fixed-size arrays that are updated in place.

    Each word hashes to two candidate slots, and lookups compare the full word. If both slots are
    taken or the cache is full, the word is re-encoded each time; frequent words are cached by then.
    """

    def __init__(self) -> None:
        # Each entry uses two slots, two offsets, and about 32 bytes for the word and its token ids.
        capacity = _MEMORY_BYTES // 48
        self._slots = np.zeros(2 * capacity, np.int32)
        self._offsets = np.zeros(2 * capacity + 1, np.int32)
        self._data = np.empty(32 * capacity, np.uint8)
        # Words and their ids are interleaved. Free slots point to the first word, which is empty.
        self._values = 2

    def ids_of(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Return each word's token ids as bytes. ``words`` must be distinct."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._values, buffers)
        keys = words.cast(pa.binary())
        slots = word_hashes(words).view(np.uint32).reshape(-1, 2).T % len(self._slots)
        first = self._slots[slots[0]]
        second = self._slots[slots[1]]
        rows = np.where(pc.equal(cached.take(first), keys), first, second)
        is_miss = pc.not_equal(cached.take(rows), keys)
        new_ids = _encode_words(words.filter(is_miss), tokenizer)
        target_slots = np.where(first == 0, slots[0], slots[1])[np.flatnonzero(is_miss)]
        self._remember(keys.filter(is_miss), new_ids, target_slots)
        return pc.replace_with_mask(cached.take(rows + 1), is_miss, new_ids)

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        insert_indices = np.flatnonzero(self._slots[slots] == 0)
        interleaved = np.column_stack(
            [insert_indices, insert_indices + len(words)]
        ).ravel()
        data, offsets = to_byte_buffer(pa.concat_arrays([words, ids]).take(interleaved))
        row = self._values
        start = int(self._offsets[self._values])
        if row + len(offsets) <= len(self._offsets) and start + len(data) <= len(
            self._data
        ):
            self._data[start : start + len(data)] = data
            self._offsets[row : row + len(offsets)] = start + offsets
            self._slots[slots[insert_indices]] = row + 2 * np.arange(
                len(insert_indices)
            )
            self._values += len(interleaved)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, cache: WordTokenCache
) -> Tokens:
    """Encode whole texts without special tokens. Null text is treated as empty.

    A tokenizer that ignores whitespace and case encodes a word identically in any context. It then
    only has to encode words missing from ``cache``, which gives the same ids several times faster.
    """
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if (
        _encode_by_word(pa.array([_PROBE_TEXT]), tokenizer, cache).ids.tolist()
        == expected_ids
    ):
        return _encode_by_word(texts, tokenizer, cache)
    return _encode_whole_texts(texts, tokenizer)


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one value per run of ``ids`` between ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * TOKEN_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks, each no larger than ``limit`` plus one item."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def _encode_by_word(
    texts: pa.Array, tokenizer: Tokenizer, cache: WordTokenCache
) -> Tokens:
    words = split_words(texts)
    parts = _split_word_parts(words.vocabulary)
    ids_per_part = cache.ids_of(parts.vocabulary, tokenizer).take(parts.codes)
    separator = pa.scalar(b"", ids_per_part.type)
    ids_per_word = pc.binary_join(
        pa.LargeListArray.from_arrays(parts.offsets, ids_per_part), separator
    )
    data, offsets = to_byte_buffer(ids_per_word.take(words.codes))
    offsets //= TOKEN_DTYPE.itemsize
    sentence_ends = offsets[1:][ends_sentence(words.vocabulary)[words.codes]]
    return Tokens(data.view(TOKEN_DTYPE), offsets[words.offsets], sentence_ends)


def _split_word_parts(words: pa.Array) -> Words:
    """Split words into normalised parts for more cache hits: "Word." becomes "word" and "."."""
    normalised = pc.ascii_lower(words)
    for punctuation in ".,":
        normalised = pc.replace_substring(normalised, punctuation, f" {punctuation}")
    return split_words(
        pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalised, words)
    )


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    ids = [np.zeros(0, TOKEN_DTYPE)]
    lengths = np.zeros(len(words), np.int64)
    for start, end in chunk_by_size(
        pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
    ):
        chunk = words[start:end].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, TOKEN_DTYPE))
        np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
    return to_binary_array(np.concatenate(ids), lengths_to_offsets(lengths))


def _encode_whole_texts(texts: pa.Array, tokenizer: Tokenizer) -> Tokens:
    ids_per_text = [
        np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_DTYPE
        )
        for text in texts.to_pylist()
    ]
    ids = np.concatenate([np.zeros(0, TOKEN_DTYPE), *ids_per_text])
    unique_ids = np.unique(ids)
    decoded = pa.array(
        [tokenizer.decode([token_id]).strip() for token_id in unique_ids.tolist()],
        pa.string(),
    )
    sentence_ends = np.flatnonzero(np.isin(ids, unique_ids[ends_sentence(decoded)])) + 1
    return Tokens(
        ids,
        lengths_to_offsets(np.array([len(token_ids) for token_ids in ids_per_text])),
        sentence_ends,
    )
