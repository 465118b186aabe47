"""Tests for held-out accuracy and edge cases. All texts, including the insults, are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowmill.errors import LimitExceededError
from rowmill.llm import joins
from rowmill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from rowmill.llm.quality import Gaussian, score_quality
from rowmill.llm.queries import toxicity_scores
from rowmill.llm.toxicity import fit_toxicity_model, minimise_risk, predict_toxicity
from tests.llm.support import (
    SYLLABLES,
    create_corpus_df,
    passes_extras_through,
    generate_text,
)
from tests.support.compare import collect_dicts, collect_tuples

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    edge_cases = [
        (None, None, "north"),
        (50, "123", "mute"),
        (51, generate_text(0, 50), None),
        rows[0],
    ]
    return fit_language_model(
        create_corpus_df(spark, rows + edge_cases, LABELLED_DOCS_SCHEMA)
    )


def test_identifies_language_of_held_out_monolingual_texts(spark, languages):
    labels = list(SYLLABLES) * 20
    held_out_df = create_corpus_df(
        spark,
        [(i, generate_text(100 + i, 5 + i, lang)) for i, lang in enumerate(labels)],
    )
    assert languages.languages == ("east", "north", "south")
    for row in collect_dicts(identify_languages(held_out_df, languages)):
        assert (
            row["shares"]
            == {labels[row["doc_id"]]: 1.0}
            == {row["lang_pred"]: row["score"]}
        )


def test_language_shares_cover_full_text_and_ignore_single_foreign_word(
    spark, languages
):
    mixed_text = (
        f"{generate_text(1, 30_000, 'east')} {generate_text(2, 70_000, 'south')}"
    )
    docs_df = create_corpus_df(
        spark, [(1, mixed_text), (2, generate_text(3, 300) + " queción")]
    )
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(identify_languages(docs_df, languages))
    }
    assert predictions[1]["shares"] == pytest.approx(
        {"east": 0.3, "south": 0.7}, abs=0.01
    )
    assert predictions[1]["lang_pred"] == "south" and predictions[2]["shares"] == {
        "north": 1.0
    }


def test_filters_out_texts_without_dominant_known_language(spark, languages):
    valid_text = generate_text(9, 20)
    texts = [None, "", "12 ... \u0301 🙂", "语言识别 模型训练"]
    texts.append(" ".join(generate_text(0, 50, lang) for lang in SYLLABLES))
    docs_df = create_corpus_df(
        spark, [*enumerate(texts), (None, valid_text), (7, valid_text), (7, valid_text)]
    )
    predictions = {
        row[0]: row[1:3]
        for row in collect_tuples(identify_languages(docs_df, languages))
    }
    assert [predictions[i] for i in range(4)] == [("und", 0.0)] * 3 + [("east", 0.0)]
    filtered_rows = collect_dicts(filter_known_languages(docs_df, languages))
    assert [row["text"] for row in filtered_rows] == [valid_text] * 3 and all(
        map(passes_extras_through, filtered_rows)
    )


def test_language_model_handles_missing_labels_ties_and_language_limit(spark):
    docs_df = create_corpus_df(
        spark, [(1, "text", None), (1, "7", None)], LABELLED_DOCS_SCHEMA
    )
    model = fit_language_model(docs_df)
    assert (
        collect_tuples(identify_languages(docs_df, model)) == [(1, "und", 0.0, {})] * 2
    )
    assert collect_tuples(filter_known_languages(docs_df, model).select("text")) == [
        ("text",)
    ]
    tied_df = create_corpus_df(
        spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_DOCS_SCHEMA
    )
    assert {
        row[1]
        for row in collect_tuples(
            identify_languages(tied_df, fit_language_model(tied_df))
        )
    } == {"a"}
    with pytest.raises(LimitExceededError):
        fit_language_model(tied_df, max_languages=1)


def generate_low_quality_text(seed):
    words = generate_text(seed, 20 + seed).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return variants[seed % 3]


def test_quality_is_predicted_for_held_out_documents(spark):
    rows = [
        (i, generate_text(i, 20 + i) if i % 4 else generate_low_quality_text(i))
        for i in range(300)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(150)] + [
        (1, 1),
        (None, 0),
        (150, None),
        (999, 1),
    ]
    trailing_noise_text = generate_text(0, 300) + " ###" * 300_000
    edge_cases = [
        (400, None),
        (401, ""),
        (402, trailing_noise_text),
        (None, rows[1][1]),
        rows[1],
    ]
    predictions = collect_tuples(
        score_quality(
            create_corpus_df(spark, rows + edge_cases),
            create_corpus_df(spark, labels, LABELS_SCHEMA),
        )
    )

    scores = dict(predictions)
    assert len(predictions) == 305 and all(0 <= score <= 1 for _, score in predictions)
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(150, 300)]) >= 0.97
    assert scores[400] == scores[401] and scores[402] < 0.5
    assert scores[None] == pytest.approx(scores[1])


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], 0.5)]
)
def test_quality_with_too_few_labels(spark, labels, score):
    scored_df = score_quality(
        create_corpus_df(spark, [(1, "a"), (2, "a")]),
        create_corpus_df(spark, labels, LABELS_SCHEMA),
    )
    assert [row[1] for row in collect_tuples(scored_df)] == pytest.approx([score] * 2)


def test_cholesky_log_density_matches_gaussian_formula():
    covariance = np.array([[2.0, 0.6], [0.6, 1.0]])
    point = np.array([1.0, -2.0])
    log_density = Gaussian(
        0.0, np.zeros(2), np.linalg.cholesky(covariance)
    ).log_density(point[None])
    squared_mahalanobis = point @ np.linalg.inv(covariance) @ point
    assert log_density == pytest.approx(
        -(squared_mahalanobis + np.log(np.linalg.det(covariance))) / 2
    )


def score_toxicity(docs_df, model):
    return collect_tuples(
        docs_df.select("doc_id", predict_toxicity(F.col("text"), model))
    )


def test_detects_unlabelled_toxic_documents_without_flagging_clean_ones(spark):
    insults = ["Blorg!", "snarfwit", "SNARFWITS,"]
    rows = [
        (i, generate_text(i, 40) + f" {insults[i % 3]}" * (i % 7 == 0))
        for i in range(1400)
    ]
    edge_cases = [
        (2000, None),
        (2001, ""),
        (2002, "ka ki " * 400_000 + "blorg"),
        (None, "blorg"),
        rows[1],
    ]
    docs_df = create_corpus_df(spark, rows + edge_cases)
    positive_ids_df = create_corpus_df(
        spark, [[i] for i in [*range(0, 700, 7), 7, None, 9999]], "doc_id bigint"
    )
    predictions = score_toxicity(
        docs_df,
        fit_toxicity_model(docs_df, positive_ids_df, prior=1 / 7, max_examples=1000),
    )

    scores = dict(predictions)
    assert len(predictions) == 1405
    assert (
        np.mean([(scores[i] >= 0.7) == (i % 7 == 0) for i in range(700, 1400)]) >= 0.99
    )
    assert scores[2000] == scores[2001] == min(scores.values())
    assert scores[2002] >= 0.7 and scores[None] >= 0.7


RARE_WORDS = ["".join(letters) for letters in product("bcdfghjmp", repeat=4)]


def test_weak_feature_is_retained_among_thousands_of_stronger_features(spark):
    rows = [(i, generate_text(i, 40) + " blorg" * (i < 20)) for i in range(400)]
    rows += [(400 + i, " ".join([generate_text(i, 5), *RARE_WORDS])) for i in range(20)]
    docs_df = create_corpus_df(spark, rows)
    positive_ids_df = create_corpus_df(
        spark, [[i] for i in [*range(15), *range(400, 420)]], "doc_id bigint"
    )
    model = fit_toxicity_model(docs_df, positive_ids_df, prior=40 / 420)

    scores = dict(score_toxicity(docs_df, model))
    assert [i for i in range(400) if scores[i] >= 0.7] == list(range(20))
    assert len(model.cues.buckets) > len(RARE_WORDS)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_duplicates_of_long_toxic_text_do_not_change_scores(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"{generate_text(i, 40)} {RARE_WORDS[i]}" + " blorg" * (i % 7 == 0)
        for i in range(700)
    ]
    rows = [(i, text, int(i % 7 == 0)) for i, text in enumerate(texts)]
    long_text = " ".join([*RARE_WORDS, "blorg"])

    def score_with_copies(name, doc_ids):
        copies = [(i, long_text, 1) for i in doc_ids]
        docs_df = create_corpus_df(
            spark, rows + copies, "doc_id bigint, text string, toxic int"
        )
        docs_df.drop("toxic").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs_df.select("doc_id", "toxic").write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        predictions = collect_dicts(toxicity_scores(spark, f"{tmp_path}/{name}"))
        return {row["doc_id"]: row["score"] for row in predictions}

    baseline_scores = score_with_copies("once", [1000])
    scores_with_duplicates = score_with_copies(
        "copied", [*range(1000, 1300), *[1000, None] * 9]
    )
    assert [i for i in range(700) if scores_with_duplicates[i] >= 0.7] == list(
        range(0, 700, 7)
    )
    assert {i: scores_with_duplicates[i] for i in baseline_scores} == pytest.approx(
        baseline_scores
    )


@pytest.mark.parametrize("confirmed", [[], [[1], [2]]])
def test_toxicity_score_falls_back_to_prior_without_features(spark, confirmed):
    docs_df = create_corpus_df(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity_model(
        docs_df, create_corpus_df(spark, confirmed, "doc_id bigint"), prior=0.1
    )
    assert [score for _, score in score_toxicity(docs_df, model)] == pytest.approx(
        [0.1] * 2, abs=0.01
    )


def test_prior_corrects_for_unlabelled_toxic_documents():
    def score_with_feature(prior):
        positive = pa.array([[0]] * 100, pa.list_(pa.int32()))
        unlabelled = pa.array([[0]] * 200 + [[]] * 800, positive.type)
        weights, bias = minimise_risk(positive, unlabelled, 1, prior)
        return 1 / (1 + np.exp(-weights[0] - bias))

    assert score_with_feature(prior=0.1) == pytest.approx(0.5, abs=0.05)
    assert score_with_feature(prior=0.2) > 0.95
