"""Language identification with support for multilingual documents.

Each language is a distribution over byte n-grams, which gives every word a likelihood. A document
is a mixture of languages. Expectation-maximisation estimates their proportions, and a penalised
likelihood selects the number of languages present (based on Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.words import (
    SLICE_BYTES,
    to_byte_buffer,
    extract_alphabetic_words,
    lengths_to_offsets,
    offsets_to_run_ids,
    map_texts,
    concat_ranges,
    reduce_runs,
    text_slices,
    configure_arrow_batch_size,
)
from rowmill.plans.reuse import collect_bounded

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.01
_EM_STEPS = 12
# Limits how much one word can count against a language, so a single name cannot decide the result.
_LIKELIHOOD_FLOOR = 1e-3
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, shares: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, with one row per language and a final uniform row.

    The final row is a background model for unknown languages. It absorbs words that fit no other.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame, max_languages: int = 512) -> LanguageModel:
    """Fit a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null ``lang`` or no letters are ignored; duplicate rows are each counted. Tasks
    pre-aggregate their counts, so a dominant language causes no skew. The model takes 0.5 MiB per
    language regardless of corpus size. Exceeding ``max_languages`` raises ``LimitExceededError``.
    """
    configure_arrow_batch_size(documents.sparkSession)
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), max_languages, "languages"
    )
    languages = sorted(row.lang for row in language_rows)

    cell_counts = (
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, languages), "cell long, n long"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    uniform = np.full((1, _NUM_BUCKETS), 1 / _NUM_BUCKETS, np.float32)
    smoothed = np.vstack(
        [(1 - _SMOOTHING) * frequencies + _SMOOTHING * uniform, uniform]
    )
    return LanguageModel(tuple(languages[i] for i in observed), np.log(smoothed))


def predict_language(
    text: Column, model: LanguageModel, penalty: float = 3.0
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``shares`` for a full text of any length.

    ``shares`` maps each detected language to its proportion of the words. An additional language is
    included only if it raises the log-likelihood by ``penalty * log(1 + words)``. ``lang_pred`` is
    the known language with the largest share, with ties broken by name. ``score`` is that share,
    or 0 for an unseen script. Null texts and texts without letters get ``und`` and 0, as do all
    texts if the model has no languages.
    """
    slice_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // len(model.log_probabilities))
    return map_texts(
        lambda texts: _predict(texts, model, penalty),
        _PREDICTION_SCHEMA,
        text,
        slice_bytes,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for each row, without a shuffle."""
    predictions = documents.select(
        "doc_id", predict_language(F.col("text"), model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows with at least ``min_share`` of their words in a single known language.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    return documents.filter(
        predict_language(F.col("text"), model)["score"] >= min_share
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pad words with spaces and yield hash buckets and per-word offsets for each n-gram length."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    packed = np.zeros(len(data), np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        packed = packed << 8 | np.roll(data, 1 - n)
        buckets = packed[bytes_left >= n] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
        yield buckets, lengths_to_offsets(np.maximum(np.diff(offsets) - n + 1, 0))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts, keyed by flat index into the language-bucket matrix."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            bucket_counts = counts.setdefault(language.as_py(), np.zeros(_NUM_BUCKETS))
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in text_slices(texts):
                words = extract_alphabetic_words(texts[text_slice])
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for buckets, offsets in _hash_ngrams(words.vocabulary):
                    bucket_counts += np.bincount(
                        buckets, word_counts[offsets_to_run_ids(offsets)], _NUM_BUCKETS
                    )
    for language, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts)
        cells = languages.index(language) * _NUM_BUCKETS + used_buckets
        yield pa.record_batch(
            {"cell": cells, "n": bucket_counts[used_buckets].astype(np.int64)}
        )


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    bags, counts = extract_alphabetic_words(texts).bags()
    # Every byte appears in n-grams of each length, so average over lengths to avoid overcounting.
    log_likelihoods = sum(
        reduce_runs(np.add, model.log_probabilities.take(buckets, axis=1), offsets)
        for buckets, offsets in _hash_ngrams(bags.vocabulary)
    ) / np.float32(_MAX_NGRAM_LENGTH)
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + np.float32(
        _LIKELIHOOD_FLOOR
    )
    shares = select_mixtures(
        likelihoods.take(bags.codes, axis=1), counts, bags.offsets, penalty
    )

    shares[-1] = 0
    labels = pa.array([*model.languages, UNDETERMINED])
    best_indices = np.where(
        bags.lengths > 0, shares.argmax(axis=0), len(model.languages)
    )
    doc_indices, lang_indices = np.nonzero(shares.T)
    share_maps = pa.MapArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(shares, axis=0)).astype(np.int32),
        labels.take(lang_indices),
        shares[lang_indices, doc_indices],
    )
    return pa.StructArray.from_arrays(
        [labels.take(best_indices), shares.max(axis=0), share_maps],
        ["lang_pred", "score", "shares"],
    )


def select_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return proportions by language and document, zero outside each document's best language set.

    ``likelihoods`` has a row per language and a column per distinct word of each document. The
    candidate sets are the top k languages of the unrestricted mixture, for increasing k. That
    mixture's log-likelihood is an upper bound, so the search stops early for most documents.
    """
    lengths = np.diff(offsets)
    counts = counts.astype(np.float32)
    best_shares = np.zeros((len(likelihoods), len(lengths)))
    unrestricted_shares, upper_bound = _fit_mixtures(
        likelihoods, counts, offsets, np.ones(best_shares.shape, bool)
    )
    rank = np.argsort(np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0)
    language_penalty = penalty * np.log1p(reduce_runs(np.add, counts, offsets))

    best_scores = np.full(len(lengths), -np.inf)
    active_docs = np.flatnonzero(lengths)
    for k in range(1, len(likelihoods) + 1):
        if not len(active_docs):
            break
        word_indices = concat_ranges(offsets[active_docs], lengths[active_docs])
        shares, log_likelihoods = _fit_mixtures(
            likelihoods.take(word_indices, axis=1),
            counts[word_indices],
            lengths_to_offsets(lengths[active_docs]),
            rank[:, active_docs] < k,
        )
        penalised_scores = log_likelihoods - k * language_penalty[active_docs]
        improved = penalised_scores > best_scores[active_docs]
        best_scores[active_docs[improved]] = penalised_scores[improved]
        best_shares[:, active_docs[improved]] = shares[:, improved]
        active_docs = active_docs[
            (upper_bound - (k + 1) * language_penalty > best_scores)[active_docs]
        ]
    return best_shares / np.where(lengths > 0, best_shares.sum(axis=0), 1)


def _fit_mixtures(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the allowed languages and return the proportions and log-likelihoods."""
    lengths = np.diff(offsets)
    num_languages = allowed.sum(axis=0)
    num_words = np.maximum(reduce_runs(np.add, counts, offsets), 1)
    shares = (allowed / num_languages).astype(np.float32)
    joint = np.repeat(shares, lengths, axis=1) * likelihoods
    for _ in range(_EM_STEPS if (num_languages > 1).any() else 0):
        joint *= counts / joint.sum(axis=0)
        shares = reduce_runs(np.add, joint, offsets) / num_words
        np.multiply(np.repeat(shares, lengths, axis=1), likelihoods, out=joint)
    return shares, reduce_runs(
        np.add, counts * np.log(joint.sum(axis=0), dtype=float), offsets
    )
