"""Queries that run the corpus operators with production settings on a data directory.

Each query takes a session and the directory containing ``documents``, ``labels`` and
``embeddings``, and reports on every row. The classifiers exclude a fixed holdout fold from
training, so that their accuracy can be evaluated on it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm.corpus import read_documents
from rowmill.llm.language import fit_language_model, identify_languages
from rowmill.llm.line_dedup import drop_duplicate_lines
from rowmill.llm.max_score import quantise, top_inner_products
from rowmill.llm.mixing import cyclic_weights, plan_mix
from rowmill.llm.multi_index import build_multi_index, calibrate, search_multi_index
from rowmill.llm.near_duplicates import find_near_duplicate_clusters
from rowmill.llm.packing import pack_documents
from rowmill.llm.pii import ENTITY_RECOGNISERS, TERM, sanitise
from rowmill.llm.quality import score_quality
from rowmill.llm.toxicity import (
    fit_toxicity_model,
    estimate_toxicity_prior,
    predict_toxicity,
)
from rowmill.sources.tables import read_table

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_TOTAL = 1.5
MAX_COPIES = 2

# Equivalent DuckDB queries, for the operators that can be expressed in SQL.
TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS terms
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.terms, c.terms)::BIGINT AS score
    FROM whole q JOIN whole c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, by id, into sequences of up to 2,048 tokens, with one row per chunk."""
    documents = read_table(spark, data_dir, "documents")
    return describe_pieces(pack_documents(documents, tokenizer_path(), END_ID)).drop(
        "ids"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th vector, with the measured search recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    index = build_multi_index(vectors)
    calibration = calibrate(index, queries, k=10)
    neighbours = search_multi_index(
        index, queries, k=10, candidates=calibration.candidates
    )
    return neighbours.withColumn("measured_recall", F.lit(calibration.recall))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, holding out a third of the labels."""
    labels = _read_training_labels(spark, data_dir).select(
        "doc_id", F.col("quality").alias("label")
    )
    return _format_predictions(
        score_quality(read_documents(spark, data_dir), labels), threshold=0.5
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, quantised in steps of 1/64."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a third of the labels.

    The remaining labels provide the positive examples and the class prior. No document is used as
    a labelled negative.
    """
    documents = read_documents(spark, data_dir)
    labels = _read_training_labels(spark, data_dir)
    prior = estimate_toxicity_prior(documents, labels)
    model = fit_toxicity_model(documents, labels.filter(F.col("toxic") == 1), prior)
    scored = documents.select(
        "doc_id", predict_toxicity(F.col("text"), model).alias("score")
    )
    return _format_predictions(scored, threshold=0.7)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, its proportion, and the number of languages.

    A fifth of the documents is held out from training.
    """
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    n_languages = F.size("shares").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduplicated = drop_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and the spans of entities and sensitive terms."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    entities = F.filter("spans", lambda span: span["kind"] != TERM)
    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(count_spans(recogniser.name) for recogniser in ENTITY_RECOGNISERS),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links, at Jaccard similarity 0.8 over 5-word shingles."""
    return find_near_duplicate_clusters(read_documents(spark, data_dir)).drop("copy_of")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_TOTAL, MAX_COPIES
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer file path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def describe_pieces(chunks: DataFrame) -> DataFrame:
    """Return the packed chunks with a checksum of their token ids, so readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)


def _format_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", predicted
    )
