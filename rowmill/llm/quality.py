"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Good and bad documents are each modelled as a Gaussian over transformed statistics. Bad text varies
widely across the feature space while good text is tightly clustered, which per-class covariances
capture and a linear decision boundary cannot. The shrinkage follows Friedman (1989).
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
    to_byte_buffer,
    ends_sentence,
    map_texts,
    reduce_runs,
    split_words,
)
from rowmill.plans.reuse import materialise

# To stabilise variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_FEATURES = ("words", "word_length", "words_per_line")
RATIO_FEATURES = (
    "digits",
    "symbols",
    "upper_case_words",
    "letterless_words",
    "short_words",
    "sentence_ends",
    "doubled_words",
    "repeated_words",
    "commonest_word",
)
_NUM_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)

_DIGITS = b"0123456789"
# ASCII punctuation that is rare in prose.
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: log prior, mean, and Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by both classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = np.square(whitened).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.05,
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being good, for each document row.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad) for a subset of documents, all of which
    are used for training. Null labels and null ids are ignored, and label rows are deduplicated.
    Each text is read once, without truncation; only its features are stored and shuffled. Null text
    is scored as an empty string. Duplicate rows get the same score. If either class has no
    examples, every score is the smoothed fraction of good labels (0.5 if there are no labels).
    """
    features = extract_text_features(F.col("text")).alias("statistics")
    features_df = materialise(documents.select("doc_id", features), "statistics")
    examples = features_df.join(labels.select("doc_id", "label").distinct(), "doc_id")
    model = fit_quality_model(examples, pooling, shrinkage)
    return features_df.select(
        "doc_id", predict_quality(F.col("statistics"), model).alias("score")
    )


def extract_text_features(text: Column) -> Column:
    """Return the transformed ``SIZE_FEATURES`` and ``RATIO_FEATURES`` of a text as an array."""
    return map_texts(_compute_features, "array<float>", text)


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.3, shrinkage: float = 0.05
) -> QualityModel:
    """Fit both classes to ``statistics`` and ``label`` rows by aggregating per-partition moments.

    Each covariance is shrunk by ``pooling`` towards the pooled covariance, and then by
    ``shrinkage`` towards the diagonal of overall variances, which keeps it positive definite.
    """
    labelled = examples.select("statistics", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    moment_sums = (
        labelled.mapInArrow(_sum_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for cell, value in moment_sums.collect():
        moments.flat[cell] = value

    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel(
            *(
                Gaussian(p, np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
                for p in log_priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled = np.average(covariances, axis=0, weights=class_counts)
    # The epsilon keeps the variance positive for features that are constant across all examples.
    diagonal = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4)
    blended = (1 - pooling) * np.array(covariances) + pooling * pooled
    cholesky_factors = np.linalg.cholesky(
        (1 - shrinkage) * blended + shrinkage * diagonal
    )
    return QualityModel(*map(Gaussian, log_priors, means, cholesky_factors))


def predict_quality(features: Column, model: QualityModel) -> Column:
    """Return the posterior probability of the good class, from the difference in log-densities."""

    def compute_posterior(batch: pa.Array) -> pa.Array:
        feature_matrix = _as_matrix(batch)
        log_odds = model.good.log_density(feature_matrix) - model.bad.log_density(
            feature_matrix
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return F.arrow_udf(compute_posterior, "double")(features)


def _compute_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary, (bags, term_counts) = words.vocabulary, words.bags()
    data, offsets = to_byte_buffer(vocabulary)

    def sum_per_text(per_word: np.ndarray | pa.Array) -> np.ndarray:
        return reduce_runs(
            np.add, np.asarray(per_word)[bags.codes] * term_counts, bags.offsets
        )

    def count_characters(charset: bytes) -> np.ndarray:
        return sum_per_text(
            reduce_runs(np.add, np.isin(np.arange(256), list(charset))[data], offsets)
        )

    repeats_previous = words.codes == np.roll(words.codes, 1)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    n_words = np.maximum(words.lengths, 1)
    n_characters = np.maximum(sum_per_text(word_lengths), 1)
    n_lines = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    raw_features = {
        "words": words.lengths,
        "word_length": n_characters / n_words,
        "words_per_line": n_words / n_lines,
        "digits": count_characters(_DIGITS) / n_characters,
        "symbols": count_characters(_SYMBOLS) / n_characters,
        "upper_case_words": sum_per_text(pc.utf8_is_upper(vocabulary)) / n_words,
        "letterless_words": sum_per_text(
            pc.match_substring_regex(vocabulary, r"^\PL*$")
        )
        / n_words,
        "short_words": sum_per_text(word_lengths <= 3) / n_words,
        "sentence_ends": sum_per_text(ends_sentence(vocabulary)) / n_words,
        "doubled_words": reduce_runs(np.add, repeats_previous, words.offsets) / n_words,
        "repeated_words": (words.lengths - bags.lengths) / n_words,
        "commonest_word": reduce_runs(np.maximum, term_counts - 1, bags.offsets)
        / n_words,
    }
    sizes = [np.log1p(raw_features[name]) for name in SIZE_FEATURES]
    ratios = [np.arcsin(np.sqrt(raw_features[name])) for name in RATIO_FEATURES]
    values = np.column_stack(sizes + ratios).astype(np.float32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, _NUM_FEATURES, np.int32), values
    )


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _NUM_FEATURES).astype(float)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's count, feature sums and cross-product sums for one partition."""
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.insert(_as_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
