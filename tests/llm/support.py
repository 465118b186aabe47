"""Helpers for building small corpus and vector DataFrames. All texts are synthetic."""

import random

from rowmill.plans.reuse import create_report_df

# Column names that collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "score",
    "size",
    "line",
    "lines",
    "rows",
    "start",
    "document",
    "_salt",
    "a.b",
)

SYLLABLES = {
    "north": ["ka", "ki", "ku", "tä", "ssi", "nen", "yö", "lla"],
    "south": ["mo", "ro", "ción", "ez", "ga", "do", "que", "ña"],
    "east": ["по", "ст", "ов", "ра", "ни", "ть", "же", "ды"],
}


def generate_text(seed, num_words, language="north"):
    """Generate sentences of random words built from the given language's syllables."""
    rng = random.Random(seed)
    sampled_words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(
        "".join(word) + rng.choice(["."] + [""] * 9) for word in sampled_words
    )


def create_corpus_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame from ``rows``, with ``COLLIDING_COLUMNS`` appended."""
    extra_schema = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
    extended_rows = [(*row, *COLLIDING_COLUMNS) for row in rows]
    return create_report_df(
        spark, extended_rows, f"{schema}, {extra_schema}"
    ).repartition(3)


def create_vector_df(spark, rows, element_type="double"):
    return create_corpus_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def passes_extras_through(row):
    return all(row[name] == name for name in COLLIDING_COLUMNS)
