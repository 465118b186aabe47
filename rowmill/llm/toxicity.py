"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms some toxic documents and leaves the rest unlabelled. Given the class prior, the
loss on clean documents can still be estimated as the loss on unlabelled text minus the
contribution of its toxic documents. Clamping that estimate at zero prevents the model from
overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.corpus import bounded_sample
from rowmill.llm.joins import join_lookup
from rowmill.llm.words import (
    Words,
    to_byte_buffer,
    extract_alphabetic_words,
    lengths_to_offsets,
    offsets_to_run_ids,
    map_texts,
    reduce_runs,
    text_slices,
    configure_arrow_batch_size,
    word_hashes,
)
from rowmill.plans.reuse import materialise

_BUCKET_BITS = 22
# Prefixes of 4 to 8 bytes are features alongside whole words, so inflected forms share evidence.
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
# Feature selection thresholds: the minimum estimated precision, and the minimum log-likelihood
# ratio against the null hypothesis that the feature's documents are confirmed at the base rate.
_LEAST_PRECISION, _LEAST_EVIDENCE = 0.7, 6.0
# A feature's grade is the number of these thresholds met by a conservative precision estimate.
_GRADE_THRESHOLDS = (0.3, 0.5, 0.7)
# Bounds the negative-class loss, so that clearly toxic texts stop contributing to its gradient.
_CONFIDENCE_LEVEL = 0.998
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 300, 0.1, 0.1


@dataclass(frozen=True)
class ToxicityFeatures:
    """Sorted hash buckets of the selected features, and their precision grades.

    The model inputs are the selected features present in a text and the grades they reach. Grades
    let a text with one strong feature benefit from what is learned about all the others.
    """

    buckets: np.ndarray
    grades: np.ndarray

    @property
    def width(self) -> int:
        return len(self.buckets) + len(_GRADE_THRESHOLDS)

    def inputs(self, texts: pa.Array) -> pa.Array:
        """Return the indices of the active model inputs for each text."""
        words = extract_alphabetic_words(texts)
        buckets, is_valid = _hash_features(words.vocabulary)
        text_buckets = _distinct_buckets_per_text(
            words, buckets, is_valid & np.isin(buckets, self.buckets, kind="table")
        )
        feature_indices = np.searchsorted(self.buckets, text_buckets.codes)
        max_grades = reduce_runs(
            np.maximum, self.grades[feature_indices], text_buckets.offsets
        )
        text_indices, grade_indices = np.nonzero(
            max_grades[:, None] > np.arange(len(_GRADE_THRESHOLDS))
        )
        inputs = np.insert(
            feature_indices,
            text_buckets.offsets[text_indices + 1],
            len(self.buckets) + grade_indices,
        )
        offsets = lengths_to_offsets(text_buckets.lengths + max_grades)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), inputs.astype(np.int32)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over the features defined by ``cues``."""

    cues: ToxicityFeatures
    weights: np.ndarray
    bias: float


def estimate_toxicity_prior(documents: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of toxic texts from ``labels``, or return 0 if no text is labelled.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Duplicate texts count once, with the mean of
    their labels, as ``fit_toxicity_model`` requires.
    """
    labelled = _with_text_digest(documents).join(
        labels.select("doc_id", "toxic"), "doc_id"
    )
    mean_labels = labelled.groupBy("digest").agg(F.avg("toxic").alias("toxic"))
    return mean_labels.agg(F.avg("toxic")).first()[0] or 0.0


def fit_toxicity_model(
    documents: DataFrame, confirmed: DataFrame, prior: float, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit with each ``doc_id`` in ``confirmed`` as positive and all ``documents`` as unlabelled.

    ``prior`` is the fraction of distinct texts that are toxic. A full corpus scan selects the
    features: all words and stems whose texts are confirmed significantly more often than others.
    The weights are fitted on at most ``max_examples`` confirmed and as many unlabelled texts.

    Exact duplicates count as one text, which is confirmed if any of them is. Otherwise every
    harmless word in a heavily duplicated toxic text would be selected. Null and unknown ids in
    ``confirmed`` are ignored, and duplicate ids count once. If no document is confirmed, the model
    predicts ``prior`` for every text.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = _with_text_digest(documents)
    confirmed_ids = (
        confirmed.select("doc_id").distinct().withColumn("mark", F.lit(True))
    )
    digest_groups = materialise(
        texts.join(confirmed_ids, "doc_id", "left")
        .groupBy("digest")
        .agg(
            (F.count("*") > 1).alias("copied"), (F.count("mark") > 0).alias("confirmed")
        ),
        "copies",
    )
    n_texts, n_confirmed = digest_groups.agg(
        F.count("*"), F.count_if("confirmed")
    ).first()
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    if not n_confirmed:
        empty_features = ToxicityFeatures(np.zeros(0, int), np.zeros(0, int))
        return ToxicityModel(
            empty_features, np.zeros(empty_features.width), _logit(prior)
        )

    features = _select_features(
        _deduplicate_texts(texts, digest_groups), n_confirmed / n_texts, prior
    )

    def sample_examples(candidates: DataFrame, n_candidates: int) -> pa.Array:
        sampled_digests = bounded_sample(
            candidates.select("digest"), max_examples, "digest", n_candidates
        )
        inputs = map_texts(features.inputs, "array<int>", F.col("text")).alias("inputs")
        inputs_df = texts.join(F.broadcast(sampled_digests), "digest").select(
            "digest", inputs
        )
        sample = inputs_df.dropDuplicates(["digest"]).toArrow().sort_by("digest")
        return sample["inputs"].combine_chunks()

    positive = sample_examples(digest_groups.filter("confirmed"), n_confirmed)
    unlabelled = sample_examples(digest_groups, n_texts)
    return ToxicityModel(
        features, *minimise_risk(positive, unlabelled, features.width, prior)
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, scoring it in full regardless of length.

    Null or empty text has no active features and gets the model's lowest score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _predict_probabilities(model.cues.inputs(texts), model.weights, model.bias)
        )

    return map_texts(score_batch, "double", text)


def minimise_risk(
    positive: pa.Array, unlabelled: pa.Array, n_features: int, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights and bias.

    Each example is a list of active input indices. The risk is
    ``prior * toxic(P) + max(0, clean(U) - prior * clean(P))``, where each term is the mean logistic
    loss of classifying the positive or unlabelled examples as toxic or clean. Weights are
    constrained to be non-negative, and a text with no active inputs scores at most ``prior``.
    """
    examples = pa.concat_arrays([positive, unlabelled])
    inputs = examples.values.to_numpy()
    row_ids = offsets_to_run_ids(examples.offsets.to_numpy())
    is_positive = np.arange(len(examples)) < len(positive)
    positive_weight = prior / max(len(positive), 1)
    toxic_loss_weights = np.where(is_positive, positive_weight, 0)
    clean_loss_weights = np.where(
        is_positive, -positive_weight, 1 / max(len(unlabelled), 1)
    )

    parameters = np.append(np.zeros(n_features), _logit(prior))
    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    upper_bounds = np.append(np.full(n_features, np.inf), _logit(prior))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, _STEPS + 1):
        scores = _predict_probabilities(examples, parameters[:-1], parameters[-1])
        logit_grads = -toxic_loss_weights * (1 - scores)
        if clean_loss_weights @ -np.log1p(-_CONFIDENCE_LEVEL * scores) >= 0:
            logit_grads += (
                clean_loss_weights
                * _CONFIDENCE_LEVEL
                * scores
                * (1 - scores)
                / (1 - _CONFIDENCE_LEVEL * scores)
            )
        decay = _WEIGHT_DECAY * positive_weight * parameters[:-1]
        gradient = np.append(
            np.bincount(inputs, logit_grads[row_ids], n_features) + decay,
            logit_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters = np.clip(
            parameters - _STEP_SIZE * update, lower_bounds, upper_bounds
        )
    return parameters[:-1], float(parameters[-1])


def _with_text_digest(documents: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", F.col("text").cast("string"))
    return texts.withColumn("digest", F.xxhash64("text"))


def _deduplicate_texts(texts: DataFrame, digest_groups: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``confirmed`` flag. Only duplicates are regrouped."""
    flagged_groups = digest_groups.filter("copied OR confirmed")
    joined = join_lookup(texts, flagged_groups, ["digest"], "left", spread_by="doc_id")
    joined = joined.fillna(False, ["copied", "confirmed"])
    return joined.filter("NOT copied").unionByName(
        joined.filter("copied").dropDuplicates(["digest"])
    )


def _select_features(
    texts: DataFrame, base_rate: float, prior: float
) -> ToxicityFeatures:
    """Select and grade features, assuming precision is proportional to the confirmation rate."""
    counts = (
        texts.select("text", "confirmed")
        .mapInArrow(_count_features, "bucket long, n int, k int")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )
    n, k = F.col("n"), F.col("k")
    log_likelihood_ratio = k * F.log(k / n / base_rate) + F.coalesce(
        (n - k) * F.log(F.try_divide(1 - k / n, F.lit(1 - base_rate))), F.lit(0.0)
    )
    precision = k / n * prior / base_rate
    # Safe to collect: there is at most one row per bucket, regardless of corpus size.
    selected = (
        counts.filter(
            (precision >= _LEAST_PRECISION) & (log_likelihood_ratio >= _LEAST_EVIDENCE)
        )
        .toArrow()
        .sort_by("bucket")
    )
    buckets, doc_counts, confirmed_counts = (
        column.to_numpy() for column in selected.columns
    )
    # The square root of a count has a standard deviation of about 0.5.
    precision_lower_bound = (
        (np.sqrt(confirmed_counts) - 1) ** 2 / doc_counts * prior / base_rate
    )
    return ToxicityFeatures(
        buckets, np.searchsorted(_GRADE_THRESHOLDS, precision_lower_bound, "right")
    )


def _hash_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its stems, one row per word, and a validity mask."""
    data, offsets = to_byte_buffer(vocabulary)
    hashes = [word_hashes(vocabulary)]
    is_valid = [np.ones(len(vocabulary), bool)]
    stem = np.zeros(len(vocabulary), np.uint64)
    for length in range(1, _LONGEST_STEM + 1):
        stem = stem << 8 | data.take(offsets[:-1] + length - 1, mode="clip")
        if length >= _SHORTEST_STEM:
            hashes.append(stem)
            is_valid.append(np.diff(offsets) >= length)
    mixed_hashes = np.column_stack(hashes) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed_hashes >> (64 - _BUCKET_BITS)).astype(np.int32), np.column_stack(
        is_valid
    )


def _distinct_buckets_per_text(
    words: Words, buckets: np.ndarray, mask: np.ndarray
) -> Words:
    """Return each text's distinct buckets, restricted to those selected by ``mask``."""
    word_buckets = Words(
        pa.nulls(2**_BUCKET_BITS), buckets[mask], lengths_to_offsets(mask.sum(axis=1))
    )
    return words.replaced_by(word_buckets).bags()[0]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the total and confirmed documents containing each feature in one partition."""
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            words = extract_alphabetic_words(batch["text"][text_slice])
            text_buckets = _distinct_buckets_per_text(
                words, *_hash_features(words.vocabulary)
            )
            is_confirmed = np.repeat(
                np.asarray(batch["confirmed"][text_slice]), text_buckets.lengths
            )
            np.add.at(counts[0], text_buckets.codes, np.int32(1))
            np.add.at(counts[1], text_buckets.codes[is_confirmed], np.int32(1))
    seen_buckets = np.flatnonzero(counts[0])
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "n": counts[0, seen_buckets],
            "k": counts[1, seen_buckets],
        }
    )


def _predict_probabilities(
    examples: pa.Array, weights: np.ndarray, bias: float
) -> np.ndarray:
    weight_sums = reduce_runs(
        np.add, weights[examples.values.to_numpy()], examples.offsets.to_numpy()
    )
    return np.exp(-np.logaddexp(0, -weight_sums - bias))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
