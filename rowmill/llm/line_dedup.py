"""Boilerplate removal by deduplicating lines across documents. Uses only built-in functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.corpus import row_key, unwrap_documents, join_results
from rowmill.llm.joins import with_group_aggregates
from rowmill.plans.reuse import materialise


def drop_duplicate_lines(
    documents: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines duplicated across documents. ``with_counts`` adds ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A
    line of at least ``min_length`` code points that occurs under at least ``min_documents``
    distinct ids is kept only in the document with the largest id. Lines are shuffled only as
    128-bit hashes and positions, with salting, so a line found in every document causes no skew.

    A null or empty text counts as one line and is unchanged; long texts take linear time. Rows that
    share an id count as one document, but duplicate lines are removed from each row separately.
    Rows with a null id are not counted and keep no duplicate lines. Other columns pass through,
    except those overwritten by the two counts. Empty input returns an empty DataFrame.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    line_hashes = (
        documents.select(row_key(), lines.alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .filter(F.length("line") >= min_length)
        .select("key", "position", _digest(_ascii_lower(F.col("line"))).alias("digest"))
    )
    duplicate_lines = with_group_aggregates(
        materialise(line_hashes, "lines"),
        ["digest"],
        {"holders": F.count_distinct("key.doc_id"), "keeper": F.max("key.doc_id")},
        spread_by="key",
        having=F.col("holders") >= min_documents,
    )
    dropped_positions = (
        duplicate_lines.filter(~F.col("key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("position").alias("dropped"))
    )

    joined = join_results(documents, materialise(dropped_positions, "dropped-lines"))
    joined = joined.withColumn(
        "lines", F.split(F.coalesce("document.text", F.lit("")), "\n")
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    deduped_text = F.array_join(
        F.transform(positions, lambda position: F.get("lines", position)), "\n"
    )
    count_cols = {
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    text_cols = {"text": F.coalesce(deduped_text, "document.text")}
    return unwrap_documents(
        joined, text_cols | count_cols if with_counts else text_cols
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the line is pure ASCII."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )


def _digest(line: Column) -> Column:
    return F.unhex(F.substring(F.sha2(line, 256), 1, 32))
