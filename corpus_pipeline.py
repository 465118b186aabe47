"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage. All stages except
the last preserve their input columns, and all accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.llm import queries
from rowmill.llm.corpus import read_documents
from rowmill.llm.language import fit_language_model, filter_known_languages
from rowmill.llm.line_dedup import drop_duplicate_lines
from rowmill.llm.mixing import cyclic_weights, mix_documents
from rowmill.llm.near_duplicates import drop_near_duplicates
from rowmill.llm.packing import pack_documents
from rowmill.plans.reuse import materialise
from rowmill.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on ``lang`` and keep texts that are at least half in a known language.

    Drops texts that are null, empty or have no letters. Rows with a null ``lang`` are still scored.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents. Keeps all rows, even those left empty."""
    cleaned_df = drop_duplicate_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Null counts as a source."""
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(docs, weights, queries.MIX_TOTAL, queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows in their stored order, which keeps copies of the same document apart."""
    pieces = pack_documents(docs, queries.tokenizer_path(), queries.END_ID, order_by=())
    return queries.describe_pieces(pieces)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Returns a row per sequence piece."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
