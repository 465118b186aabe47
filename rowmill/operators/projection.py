"""Projecting flattened rows onto a caller-supplied field list."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowmill.errors import InvalidFieldListError
from rowmill.functions.sql import quoted
from rowmill.operators.names import with_positional_names, select_by_position
from rowmill.plans.types import to_struct_type, convert_fields_sql

# Either a SQL select list as a string, or a sequence of plain column names.
FieldList = str | Sequence[str]

# Matches a wildcard ``*``. One followed by an operand is a multiplication and does not match.
_SELECT_STAR_PATTERN = re.compile(r"\*(?!\s*+(?!except\b)[\w(])", re.IGNORECASE)


def select_fields(df: DataFrame, fields: FieldList, table_name: str) -> DataFrame:
    """Select a field list from ``df``, which the SQL can reference as ``table_name``.

    A string is a full SQL select list, with expressions, aliases and backtick-quoted identifiers.
    Name matching is case-insensitive. A list that cannot be resolved raises
    ``InvalidFieldListError`` immediately, before any row is read.
    """
    if not isinstance(fields, str):
        return select_by_position(df, _get_column_positions(fields, df.columns))
    # A CTE scopes the name to this statement, so concurrent loads of a table do not conflict.
    cte_name, select_list = (
        x.replace("{", "{{").replace("}", "}}") for x in (quoted(table_name), fields)
    )
    statement = f"WITH {cte_name} AS (SELECT * FROM {{rows}})\nSELECT {select_list}\nFROM {cte_name}"
    try:
        return df.sparkSession.sql(statement, rows=df)
    except AnalysisException as error:
        raise InvalidFieldListError(str(error).strip().splitlines()[0]) from error


def build_column_name_filter(fields: FieldList) -> Callable[[str], bool]:
    """Build a predicate for whether ``fields`` may use a column whose name contains a given string.

    The check is conservative and can return false positives.
    """

    def normalise_text(text: str) -> str:
        return text.lower().replace("`", "").replace(".", "_")

    select_list = fields if isinstance(fields, str) else ",".join(fields)
    has_wildcard = bool(_SELECT_STAR_PATTERN.search(select_list))
    normalised_list = normalise_text(select_list)
    return lambda name: has_wildcard or normalise_text(name) in normalised_list


def split_field_names(field_list: str | None) -> list[str]:
    """Split a comma-separated list into trimmed names, dropping empty entries and duplicates."""
    names: dict[str, str] = {}
    for entry in (field_list or "").split(","):
        if name := entry.strip(" "):
            names.setdefault(name.lower(), name)
    return list(names.values())


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Conform ``df`` to ``schema``: match by name, convert types and set missing fields to NULL."""
    target_schema = to_struct_type(schema)
    source_fields = {f"c{position}": field for position, field in enumerate(df.schema)}
    return (
        with_positional_names(df)
        .selectExpr(*convert_fields_sql(source_fields, target_schema))
        .toDF(*target_schema.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimiser recognises as empty."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def _get_column_positions(names: Sequence[str], columns: Sequence[str]) -> list[int]:
    if not names:
        raise InvalidFieldListError("the field list is empty")
    positions = []
    for name in names:
        matches = [column for column in columns if column.lower() == name.lower()]
        if not matches:
            raise InvalidFieldListError(f"no row carries the column {name}")
        if len(matches) > 1:
            raise InvalidFieldListError(
                f"{name} is ambiguous: it matches {' and '.join(matches)}"
            )
        positions.append(columns.index(matches[0]))
    return positions
