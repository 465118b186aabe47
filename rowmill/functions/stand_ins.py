"""Rewrite payloads that Spark's type system cannot represent as compatible surrogate payloads.

Only records that need it are rewritten. Their surrogates then go through schema inference, parsing,
expansion and writing together with all other records.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from rowmill.functions.batches import Document
from rowmill.functions.documents import MAX_TYPED_DEPTH
from rowmill.functions.sql import SENTINEL
from rowmill.functions.trees import (
    as_json,
    branch_counts,
    branch_objects,
    expand_branches,
)

# Root keys for a surrogate payload's hoisted arrays and pre-expanded rows, respectively.
FOLDED = f"{SENTINEL * 3}folded"
ROWS = f"{SENTINEL * 3}rows"
# Prefix for keys in a pre-expanded row, followed by the column name.
COLUMN_MARKER = f"{SENTINEL * 3}column"
# Prefix for keys that encode several nesting levels, followed by the key path from the parent
# onwards, joined by SENTINEL.
DEEP_MARKER = f"{SENTINEL * 3}deep"

# Spark's parser limits keys to 50,000 characters, so long paths continue in a nested object.
_MAX_PATH_LENGTH = 20_000


def folded(document: Document) -> str:
    """Hoist all branching arrays to one level, giving a shallow payload with the same columns."""
    hoisted_arrays = []
    for _, node in branch_objects(document):
        for key, value in list(node.items()):
            if type(value) is dict:
                node[key] = _flatten_beyond_depth(value, key)
            elif type(value) is list:
                node[key] = [
                    [] if type(element) is list else element for element in value
                ]
                if node is not document:
                    hoisted_arrays.append({key: node.pop(key)})
    return as_json({**document, FOLDED: hoisted_arrays})


def to_row_list(
    document: Document,
    prefix: bool,
    columns: Collection[str],
    root_columns: Collection[str],
    deep_columns: Collection[str],
) -> str:
    """Expand a document into a JSON row list, appending a null if a branch has non-object elements.

    Rows contain only ``columns``. ``root_columns`` are read from the root only, and
    ``deep_columns`` are flattened beyond the depth limit as in ``folded``.
    """

    def get_column_name(parent: str, key: str) -> str:
        return f"{parent}_{key}" if prefix and parent else key

    for parent, node in branch_objects(document):
        for key in [key for key, value in node.items() if type(value) is not list]:
            column, value = get_column_name(parent, key), node.pop(key)
            if column in columns and (node is document or column not in root_columns):
                node[COLUMN_MARKER + column] = (
                    _flatten_beyond_depth(value, key)
                    if column in deep_columns
                    else value
                )
    rows = [row for _, row in expand_branches(document, nulls_hide=prefix)]
    _, _, invalid_count = branch_counts(document)
    return as_json({ROWS: [*rows, None] if invalid_count else rows})


def prune_unused_keys(
    value: Any, is_selected: Callable[[str], bool], parent_selected: bool = True
) -> Any:
    """Recursively drop keys that neither lead to a selected column nor contain an array."""
    if type(value) is list:
        return [prune_unused_keys(element, is_selected) for element in value]
    if type(value) is not dict:
        return value
    pruned = {}
    for key, child in value.items():
        selected = parent_selected and is_selected(key)
        pruned_child = prune_unused_keys(child, is_selected, selected)
        if (
            selected
            or type(pruned_child) is list
            or type(pruned_child) is dict
            and pruned_child
        ):
            pruned[key] = pruned_child
    return pruned


def _flatten_beyond_depth(
    value: Any, key: str, max_depth: int = MAX_TYPED_DEPTH
) -> Any:
    """Replace each subtree nested beyond ``max_depth`` with an array of its flattened rows."""
    if type(value) not in (dict, list):
        return value
    if not max_depth:
        return {DEEP_MARKER: _expand_to_rows(value, DEEP_MARKER + key)}
    if type(value) is list:
        return [_flatten_beyond_depth(element, key, max_depth - 1) for element in value]
    return {
        name: _flatten_beyond_depth(child, name, max_depth - 1)
        for name, child in value.items()
    }


def _expand_to_rows(value: Any, path: str) -> list[Document]:
    if type(value) is list:
        return [
            row for element in value or [None] for row in _expand_to_rows(element, path)
        ]
    if type(value) is not dict:
        return [{path: value}]
    is_too_long = len(path) > _MAX_PATH_LENGTH
    prefix = (
        DEEP_MARKER + path.removeprefix(DEEP_MARKER).rpartition(SENTINEL)[2]
        if is_too_long
        else path
    )
    rows: list[Document] = [{}]
    for key, child in value.items():
        child_rows = _expand_to_rows(child, f"{prefix}{SENTINEL}{key}")
        rows = [row | child_row for row in rows for child_row in child_rows]
    return [{path: row} for row in rows] if is_too_long else rows
