"""Pack documents, in order, into fixed-length training sequences.

Splitting the token stream at fixed intervals needs no padding but breaks sentences, while splitting
only between documents needs a lot of padding. Dynamic programming finds the cuts that minimise
padding plus a penalty for each cut inside a document. A monotonic queue makes this linear in the
number of candidate cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.tokens import (
    Tokens,
    WordTokenCache,
    to_binary_array,
    chunk_by_size,
    encode_texts,
    load_tokenizer,
)
from rowmill.llm.words import concat_ranges, text_slices, configure_arrow_batch_size

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Per-piece overhead in bytes, excluding token ids.
_PIECE_BYTES = 52
# Limit the output batch size, since the JVM holds each batch off-heap.
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class PackingOptions:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A cut between documents is free, one between sentences costs ``sentence_penalty``, and one
    inside a sentence ``truncation_penalty``. A sentence can be cut every ``stride`` tokens. Cuts
    are planned for ``horizon`` sequences at a time, which bounds memory use per task.
    """

    length: int = 2048
    sentence_penalty: int = 8
    truncation_penalty: int = 64
    stride: int = 64
    horizon: int = 1024


@dataclass(frozen=True)
class _TokenBuffer:
    """Tokens not yet packed into a sequence. The first document may start at a negative offset."""

    doc_ids: pa.Array
    tokens: Tokens

    @staticmethod
    def joined(buffers: Sequence[_TokenBuffer]) -> _TokenBuffer:
        chunks = [buffer.tokens for buffer in buffers]
        with_offsets = list(
            zip(chunks, np.cumsum([0, *(len(t.ids) for t in chunks[:-1])]), strict=True)
        )
        tokens = Tokens(
            np.concatenate([t.ids for t in chunks]),
            np.concatenate(
                [
                    chunks[0].offsets[:1],
                    *(t.offsets[1:] + base for t, base in with_offsets),
                ]
            ),
            np.concatenate([t.sentence_ends + base for t, base in with_offsets]),
        )
        return _TokenBuffer(
            pa.concat_arrays([buffer.doc_ids for buffer in buffers]), tokens
        )

    def after(self, start: int) -> _TokenBuffer:
        ids = self.tokens.ids
        offsets = self.tokens.offsets
        ends = self.tokens.sentence_ends
        first_doc = np.searchsorted(offsets, start, "right") - 1
        # Copy the ids, since a view would keep the already packed tokens in memory.
        remaining = Tokens(
            ids[start:].copy(), offsets[first_doc:] - start, ends[ends > start] - start
        )
        return _TokenBuffer(self.doc_ids[first_doc:], remaining)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Return one row per document piece in a sequence. Every token is in exactly one piece.

    A document is encoded as its token ids plus ``end_id``, ``doc_tokens`` in total. A piece stores
    ``length`` tokens from ``start`` as little-endian 32-bit ``ids``, and is placed at ``offset`` in
    ``sequence_id``. Sequence ids increase in document order but are not consecutive.

    The corpus is range-partitioned by ``order_by``, and each partition is packed by one task. An
    empty ``order_by`` packs rows in input order without a shuffle; use this for stored tables,
    which a retried task reads in the same order. The tokenizer is read on the driver and broadcast.

    A null or empty text becomes the single token ``end_id``. A long text spans as many sequences as
    needed. All rows are packed, including duplicates and rows with null ids; ties in the sort order
    are broken by id and text. Empty input produces empty output.
    """
    configure_arrow_batch_size(documents.sparkSession)
    id_type = documents.select("doc_id").schema[0].dataType.simpleString()
    if order_by:
        sort_keys = [*order_by, "doc_id", F.xxhash64("text")]
        documents = documents.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
    # Workers reuse broadcast values across tasks, which also preserves the word token cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (load_tokenizer(tokenizer_path), {})
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, worker_state = broadcast_state.value
        cache = worker_state["words"] = worker_state.get("words") or WordTokenCache()
        buffers = (
            _TokenBuffer(
                rows["doc_id"],
                _append_end_tokens(
                    encode_texts(rows["text"], tokenizer, cache), end_id
                ),
            )
            for batch in batches
            for rows in (batch[row_slice] for row_slice in text_slices(batch["text"]))
        )
        return _pack_sequences(buffers, TaskContext.get().partitionId() << 32, options)

    texts = documents.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(pack_partition, f"doc_id {id_type}, {_PIECE_SCHEMA}")


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost cuts among ascending ``positions``, including the first and last.

    A sequence from ``positions[i]`` to ``positions[j]`` costs its padding plus ``penalties[j]``, so
    the best predecessor of ``j`` minimises ``cost[i] + positions[i]`` within ``length`` tokens.
    The queue holds the predecessors that can still be optimal, in ascending order of that sum.
    """
    sums = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for j in range(1, len(positions)):
        window_start = positions[j] - length
        while positions[queue[0]] < window_start:
            queue.popleft()
        best = predecessors[j] = queue[0]
        total = sums[j] = sums[best] + length + penalties[j]
        while sums[queue[-1]] >= total:
            queue.pop()
        queue.append(j)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _append_end_tokens(tokens: Tokens, end_id: int) -> Tokens:
    """Append ``end_id`` to each text as part of its last sentence."""
    ids = tokens.ids
    offsets = tokens.offsets
    ends = tokens.sentence_ends
    return Tokens(
        np.insert(ids, offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
        ends + np.searchsorted(offsets[1:], ends, "right"),
    )


def _pack_sequences(
    buffers: Iterable[_TokenBuffer], sequence_id: int, options: PackingOptions
) -> Iterator[pa.RecordBatch]:
    pending: list[_TokenBuffer] = []
    for buffer in buffers:
        pending.append(buffer)
        if sum(len(b.tokens.ids) for b in pending) > options.horizon * options.length:
            pending = [_TokenBuffer.joined(pending)]
            # Carry over the last sequence so that subsequent documents can fill it.
            cuts = _plan_cuts(pending[0].tokens, options)[:-1]
            yield from _split_into_pieces(pending[0], cuts, sequence_id)
            pending, sequence_id = [pending[0].after(cuts[-1])], sequence_id + len(
                cuts
            ) - 1
    if pending:
        pending = [_TokenBuffer.joined(pending)]
        yield from _split_into_pieces(
            pending[0], _plan_cuts(pending[0].tokens, options), sequence_id
        )


def _plan_cuts(tokens: Tokens, options: PackingOptions) -> np.ndarray:
    document_ends = tokens.offsets.clip(0)
    stride = min(options.stride, options.length)
    boundaries = np.union1d(tokens.sentence_ends, document_ends)
    counts = np.append((np.diff(boundaries) - 1) // stride, 0) + 1
    positions = (
        np.repeat(boundaries, counts)
        + concat_ranges(np.zeros_like(counts), counts) * stride
    )

    penalties = np.full(len(positions), options.truncation_penalty, np.int32)
    penalties[np.searchsorted(positions, tokens.sentence_ends)] = (
        options.sentence_penalty
    )
    penalties[np.searchsorted(positions, document_ends)] = 0
    return np.array(choose_cuts(positions.tolist(), penalties.tolist(), options.length))


def _split_into_pieces(
    buffer: _TokenBuffer, cuts: np.ndarray, first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    """Split the buffer at cuts and document boundaries, yielding pieces up to the last cut."""
    ids = buffer.tokens.ids
    offsets = buffer.tokens.offsets
    all_bounds = np.union1d(cuts, offsets.clip(0, cuts[-1]))
    for first, last in chunk_by_size(
        np.diff(all_bounds) * ids.itemsize + _PIECE_BYTES, _BATCH_BYTES
    ):
        bounds = all_bounds[first : last + 1]
        starts = bounds[:-1]
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        sequence_indices = np.searchsorted(cuts, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": buffer.doc_ids.take(doc_indices),
                "start": starts - offsets[doc_indices],
                "length": np.diff(bounds),
                "doc_tokens": offsets[doc_indices + 1] - offsets[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "ids": to_binary_array(
                    ids[bounds[0] : bounds[-1]].copy(), bounds - bounds[0]
                ),
            }
        )
