import os
import random
import tracemalloc
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowmill.llm.packing import (
    PackingOptions,
    _pack_sequences,
    _TokenBuffer,
    choose_cuts,
    pack_documents,
)
from rowmill.llm.queries import tokenizer_path
from rowmill.llm.tokens import (
    TOKEN_DTYPE,
    Tokens,
    WordTokenCache,
    encode_texts,
    load_tokenizer,
)
from tests.llm.support import create_corpus_df, generate_text
from tests.support.compare import collect_dicts, physical_plan

EOS_TOKEN_ID = 1
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "IT'S  İstanbul\u00a0ΟΔΟΣ e\u0301 \u0301x 12.50 語語 🙂\x1c\u2003x <|endoftext|>y",
    "J\u030c. Ǆa, ſ.'s a.. A,b İ. ÀB, ’Tis.",
    "x" * 3000,
    generate_text(1, 400_000),
]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("seed", range(30))
def test_cut_cost_matches_exhaustive_dynamic_programming(seed):
    rng, length = random.Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, length) for _ in range(40))]).tolist()
    penalties = [rng.choice([0, 3, 20]) for _ in positions]
    min_costs = [0]
    for j in range(1, len(positions)):
        reachable = [i for i in range(j) if positions[j] - positions[i] <= length]
        candidate_costs = [
            min_costs[i] + length - (positions[j] - positions[i]) for i in reachable
        ]
        min_costs.append(min(candidate_costs) + penalties[j])

    cuts = choose_cuts(positions, penalties, length)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= length
    assert (
        sum(
            length - end + start + penalties[positions.index(end)]
            for start, end in pairwise(cuts)
        )
        == min_costs[-1]
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_token_once_in_order(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 10 * seed) for seed in range(40))]
    rows = [(None, "no id."), *enumerate(texts), (99, "twice."), (99, "twice.")]
    options = PackingOptions(length=256, stride=16, horizon=8)
    segments = collect_dicts(
        pack_documents(
            create_corpus_df(spark, rows), path, EOS_TOKEN_ID, options=options
        )
    )

    sequence_lengths = defaultdict(int)
    reconstructed_docs = []
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
        if segment["start"] == 0:
            reconstructed_docs.append((segment["doc_id"], segment["doc_tokens"], []))
        assert (
            segment["start"] == len(reconstructed_docs[-1][2])
            and len(segment["ids"]) == 4 * segment["length"]
        )
        reconstructed_docs[-1][2].extend(np.frombuffer(segment["ids"], "<u4").tolist())

    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], False, False
    )
    assert reconstructed_docs == [
        (row[0], len(encoding) + 1, [*encoding.ids, EOS_TOKEN_ID])
        for row, encoding in zip(rows, encodings)
    ]
    assert max(sequence_lengths.values()) <= 256 and sum(
        sequence_lengths.values()
    ) > 0.9 * 256 * len(sequence_lengths)


@pytest.mark.parametrize("memory_bytes", [2**24, 2**14])
def test_cached_word_tokens_match_full_text_tokenization(monkeypatch, memory_bytes):
    monkeypatch.setattr("rowmill.llm.tokens._MEMORY_BYTES", memory_bytes)
    rng = random.Random(0)
    tokenizer = load_tokenizer(tokenizer_path())
    cache = WordTokenCache()
    characters = [*map(chr, range(0x500)), *"Aa.,' \n" * 200]
    texts = ["".join(rng.choices(characters, k=60)) for _ in range(2000)]
    texts += [f"{char}. A{char}, {char}B" for char in characters]
    for batch in (texts[:20], texts, texts[::-1]):
        expected = [
            i
            for encoding in tokenizer.encode_batch(batch, False, False)
            for i in encoding.ids
        ]
        assert encode_texts(pa.array(batch), tokenizer, cache).ids.tolist() == expected


def test_new_word_is_cached_without_copying_existing_entries():
    tokenizer = load_tokenizer(tokenizer_path())
    cache = WordTokenCache()
    cache.ids_of(pa.array([f"w{number}" for number in range(30_000)]), tokenizer)
    assert (
        measure_peak_memory(lambda: cache.ids_of(pa.array(["novel"]), tokenizer))
        < 2**16
    )

    tokenizer_spy = Mock(wraps=tokenizer)
    ids = cache.ids_of(pa.array(["novel"]), tokenizer_spy)[0].as_py()
    assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == tokenizer.encode("novel").ids
    tokenizer_spy.encode.assert_not_called()


def test_texts_without_spaces_are_tokenized_in_small_batches():
    # Generate synthetic texts from random CJK ideographs.
    rng = random.Random(0)
    ideographs = [*map(chr, range(0x4E00, 0x5000))]
    texts = ["".join(rng.choices(ideographs, k=300)) for _ in range(100)]
    tokenizer = load_tokenizer(tokenizer_path())
    tokenizer_spy = Mock(wraps=tokenizer)
    expected = [
        i
        for encoding in tokenizer.encode_batch(texts, False, False)
        for i in encoding.ids
    ]
    assert (
        encode_texts(pa.array(texts), tokenizer_spy, WordTokenCache()).ids.tolist()
        == expected
    )
    assert (
        max(
            len("".join(call.args[0]).encode())
            for call in tokenizer_spy.encode.mock_calls
        )
        < 2**14
    )


def test_task_yields_small_batches_and_releases_packed_tokens():
    options = PackingOptions()
    docs_per_buffer = 200
    tokens_per_doc = 1000
    num_buffers = 35
    batch_bytes, token_counts = [], []

    def create_buffer():
        ids = np.ones(docs_per_buffer * tokens_per_doc, TOKEN_DTYPE)
        offsets = np.arange(docs_per_buffer + 1) * tokens_per_doc
        return _TokenBuffer(
            pa.array(np.arange(docs_per_buffer)),
            Tokens(ids, offsets, offsets[1:] - 300),
        )

    def pack_buffers():
        for batch in _pack_sequences(
            (create_buffer() for _ in range(num_buffers)), 0, options
        ):
            batch_bytes.append(batch.nbytes)
            token_counts.append(batch["length"].to_numpy().sum())

    # Warm up first so that lazy imports do not count towards peak memory.
    list(_pack_sequences([create_buffer()], 0, options))
    assert (
        measure_peak_memory(pack_buffers)
        < 2.5 * options.horizon * options.length * TOKEN_DTYPE.itemsize
    )
    assert (
        max(batch_bytes) < 2**20
        and sum(token_counts) == num_buffers * docs_per_buffer * tokens_per_doc
    )


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark):
    rows = [(1, "a b c d e."), (2, "a b. c d."), (3, "a b c d e f g. a b c d e f g.")]
    docs_df = create_corpus_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    segments_df = pack_documents(
        docs_df, tokenizer_path(), EOS_TOKEN_ID, (), PackingOptions(length=10)
    )
    actual = [
        (segment["doc_id"], segment["length"], segment["sequence_id"])
        for segment in collect_dicts(segments_df)
    ]
    assert actual == [(1, 7, 0), (2, 7, 1), (3, 8, 2), (3, 9, 3)]


def test_stored_table_is_packed_without_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert "Exchange" not in physical_plan(
        pack_documents(docs_df, tokenizer_path(), EOS_TOKEN_ID, ())
    )
