"""Prefix keys and explode documents of arbitrary structure and depth, without schema inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.batches import Document, map_documents
from rowmill.functions.documents import (
    MAX_TYPED_DEPTH,
    VariantPath,
    allow_duplicate_keys,
    is_too_deep,
    parse_document,
)
from rowmill.functions.sql import bind, column, named_struct
from rowmill.functions.trees import (
    as_json,
    branch_counts,
    expand_branches,
    collect_keys,
    prefix_nested_keys,
)
from rowmill.operators.framing import DEFAULT_LINE_FORMAT, LineFormat, framed_lines
from rowmill.plans.reuse import with_column_evaluated_once


def to_prefixed_json(
    lines_df: DataFrame,
    keep: Sequence[str] = (),
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Serialise each record to strict JSON ``doc``, with header fields and parent-prefixed keys.

    ``doc_keys`` holds the record's sorted distinct keys at any depth. Values are unchanged.
    """

    def prefix_document(document: Document) -> list[tuple]:
        prefixed = prefix_nested_keys(document)
        return [(as_json(prefixed), sorted(collect_keys(prefixed)))]

    return_type = "array<struct<doc: string, doc_keys: array<string>>>"
    documents = map_documents(prefix_document, return_type, line_format.header)
    return framed_lines(lines_df, line_format).select(
        *map(column, keep), F.inline(documents)
    )


def explode_branches_to_json(
    lines_df: DataFrame,
    keep: Sequence[str] = (),
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> DataFrame:
    """Explode each prefixed record to one ``row_json`` per branch, with ``row_keys`` and ``depth``.

    Unlike typed columns, the JSON output distinguishes explicit nulls from missing keys. ``depth``
    is the number of arrays enclosing the row.
    """

    def to_rows(document: Document) -> list[tuple]:
        return [
            (as_json(row), sorted(row), depth)
            for depth, row in expand_branches(prefix_nested_keys(document))
        ]

    return_type = "array<struct<row_json: string, row_keys: array<string>, depth: int>>"
    branches = map_documents(to_rows, return_type, line_format.header)
    return framed_lines(lines_df, line_format).select(
        *map(column, keep), F.inline(branches)
    )


def with_branch_counts(framed_df: DataFrame) -> DataFrame:
    """Add each payload's ``branch_rows``, ``empty_arrays`` and ``bad_elements``; NULL if malformed.

    Branching arrays are the root's arrays and, recursively, those of their object elements. They
    are traversed level by level in Spark SQL; only payloads too deep for that fall back to Python.
    """
    allow_duplicate_keys(framed_df.sparkSession)
    return_type = (
        "struct<branch_rows: bigint, empty_arrays: bigint, bad_elements: bigint>"
    )
    udf_counts = map_documents(branch_counts, return_type, where=is_too_deep())
    sql_counts = F.expr(
        bind(
            "doc",
            parse_document(),
            f"IF(doc IS NULL, NULL, {_branch_counts_sql('doc')})",
        )
    )
    counts_df = with_column_evaluated_once(
        framed_df, "_counts", F.coalesce(udf_counts, sql_counts)
    )
    return counts_df.selectExpr("* EXCEPT (_counts)", "_counts.*")


def _branch_counts_sql(root: str) -> str:
    """Build SQL that computes branch counts by traversing a VARIANT's arrays breadth-first."""
    arrays_sql = f"transform(map_values({VariantPath('object').members}), value -> {VariantPath('value').elements})"
    level_counts = {
        "branch_rows": "size(filter(held, arrays -> size(arrays) = 0))",
        "empty_arrays": "size(filter(flatten(held), elements -> size(elements) = 0))",
        "bad_elements": "size(flatten(flatten(held))) - size(objects)",
    }
    totals = named_struct(
        (name, f"above.totals.{name} + {sql}") for name, sql in level_counts.items()
    )
    step_sql = bind(
        "held",
        f"transform(above.objects, object -> array_compact({arrays_sql}))",
        bind(
            "objects",
            f"filter(flatten(flatten(held)), element -> {VariantPath('element').is_object})",
            named_struct([("objects", "objects"), ("totals", totals)]),
        ),
    )
    initial_totals = named_struct((name, "0L") for name in level_counts)
    return (
        f"aggregate(sequence(0, {MAX_TYPED_DEPTH // 2}), "
        f"{named_struct([('objects', f'array({root})'), ('totals', initial_totals)])}, "
        f"(above, level) -> IF(size(above.objects) = 0, above, {step_sql}), last -> last.totals)"
    )


def rows_as_json(df: DataFrame) -> DataFrame:
    """Serialise each row of a typed DataFrame to the JSON object ``row_json``, including NULLs."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    )
