"""Traversals of documents with unknown schema and depth, which SQL cannot express.

``map_documents`` wraps these functions as UDFs, leaving Spark to explode, group and write the
results. Regular records in a load bypass this module.
"""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal
from json.encoder import encode_basestring
from types import NoneType
from typing import Any

from rowmill.functions.batches import Document, Number

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
    NoneType: "null",
}


def values(document: Document) -> list[tuple[str, Any]]:
    """Return all (path, value) pairs below the root. Paths use / between keys and [] for arrays."""
    nodes = list(document.items())
    for path, value in nodes:
        if type(value) is dict:
            nodes += [(f"{path}/{key}", child) for key, child in value.items()]
        elif type(value) is list:
            element_path = f"{path}[]"
            nodes += [(element_path, element) for element in value]
    return nodes


def typed_places(document: Document) -> list[tuple[str, str]]:
    """Return the distinct (JSON-encoded path segments, VARIANT type) pairs, including the root."""
    nodes: list[tuple[tuple, Any]] = [((), document)]
    for path, value in nodes:
        if type(value) is dict:
            nodes += [((*path, key), child) for key, child in value.items()]
        elif type(value) is list:
            nodes += [((*path, None), element) for element in value]
    path_types = {(path, _variant_type(value)) for path, value in nodes}
    return [(json.dumps(path), type_name) for path, type_name in path_types]


def _variant_type(value: Any) -> str:
    if type(value) is not Number:
        return "VOID" if value is None else _JSON_TYPE_NAMES[type(value)].upper()
    digits = value.removeprefix("-")
    if not digits.isdigit() or len(digits) > 38:
        return "DOUBLE"
    return "BIGINT" if -(2**63) <= int(value) < 2**63 else "DECIMAL(38,0)"


def path_set(document: Document) -> list[str]:
    """Return the document's distinct paths in sorted order."""
    return sorted({path for path, _ in values(document)})


def kind_counts(document: Document) -> list[tuple[str, str, int]]:
    """Count the document's values by path and JSON type."""
    counts = Counter(
        [(path, _JSON_TYPE_NAMES[type(value)]) for path, value in values(document)]
    )
    return [(path, json_type, count) for (path, json_type), count in counts.items()]


def scalars(document: Document) -> list[tuple[str, str, str]]:
    """Return (path, JSON type, text) for each string, number and boolean."""
    return [
        (path, json_type, _as_text(value))
        for path, value in values(document)
        if (json_type := _JSON_TYPE_NAMES[type(value)])
        not in ("object", "array", "null")
    ]


def cells(document: Document) -> list[tuple[str, str, str, str, str | None]]:
    """Return (path, array indices, flat column name, JSON type, text) for each scalar and null.

    Column names are built from the prefixed keys below the nearest object at which a load branches.
    """
    leaves = []
    queue = [(key, "", key, key, 1, value) for key, value in document.items()]
    for path, indices, name, parent, name_depth, value in queue:
        if type(value) is dict:
            prefix = (f"{name}_" if name_depth else "") + (
                f"{parent}_" if parent else ""
            )
            queue += [
                (f"{path}/{key}", indices, prefix + key, key, name_depth + 1, child)
                for key, child in value.items()
            ]
        elif type(value) is list:
            index_prefix, child_name_depth = indices and f"{indices},", (
                0 if name_depth == 1 else name_depth
            )
            queue += [
                (
                    f"{path}[]",
                    f"{index_prefix}{index}",
                    name,
                    parent,
                    child_name_depth,
                    element,
                )
                for index, element in enumerate(value)
            ]
        else:
            json_type = _JSON_TYPE_NAMES[type(value)]
            leaves.append(
                (path, indices, name.replace(".", "_"), json_type, _as_text(value))
            )
    return leaves


def named_paths(document: Document) -> list[tuple[str, str]]:
    """Return (path, flat column name) for each distinct path with a non-null scalar."""
    names = {
        path: name
        for path, _, name, json_type, _ in cells(document)
        if json_type != "null"
    }
    return list(names.items())


def _as_text(value: Any) -> str | None:
    """Format a scalar as text. Numbers use exact decimal notation without redundant zeros."""
    if value is None or type(value) is str:
        return value
    if type(value) is bool or value.isdigit():
        return str(value).lower()
    integer_part, _, fraction = f"{Decimal(value):f}".partition(".")
    formatted = f"{integer_part}.{fraction.rstrip('0')}".removesuffix(".")
    return "0" if formatted == "-0" else formatted


def prefix_nested_keys(value: Any, parent: str = "") -> Any:
    """Prefix each nested key with its parent key. Array elements inherit the array's key."""
    if type(value) is dict:
        prefix = f"{parent}_" if parent else ""
        return {
            prefix + key: prefix_nested_keys(child, key) for key, child in value.items()
        }
    if type(value) is list:
        return [prefix_nested_keys(element, parent) for element in value]
    return value


def collect_keys(value: Any) -> set[str]:
    """Return all object keys in the value, at any depth."""
    keys, queue = set(), [value]
    for node in queue:
        if type(node) is dict:
            keys.update(node)
            queue += node.values()
        elif type(node) is list:
            queue += node
    return keys


def as_json(value: Any) -> str:
    """Serialise to strict, compact JSON, preserving the original text of numbers."""
    if type(value) is str:
        return encode_basestring(value)
    if type(value) is dict:
        members = [
            f"{encode_basestring(key)}:{as_json(child)}" for key, child in value.items()
        ]
        return "{" + ",".join(members) + "}"
    if type(value) is list:
        return "[" + ",".join([as_json(element) for element in value]) + "]"
    if type(value) is Number:
        return value
    return "null" if value is None else str(value).lower()


def expand_branches(
    document: Document, nulls_hide: bool = True
) -> list[tuple[int, Document]]:
    """Return (array depth, row) for each branch, merging all non-array values from root to leaf.

    Duplicate keys take the deepest value, or the deepest non-null value if ``nulls_hide`` is false.
    """
    rows, queue = [], [(0, {}, document)]
    for depth, parent_row, node in queue:
        row, arrays = dict(parent_row), []
        for key, value in node.items():
            if type(value) is list:
                arrays.append(value)
            elif nulls_hide or value is not None or key not in row:
                row[key] = value
        for array in arrays:
            queue += [
                (depth + 1, row, element) for element in array if type(element) is dict
            ]
        if not arrays:
            rows.append((depth, row))
    return rows


def branch_objects(document: Document) -> list[tuple[str, Document]]:
    """Return (array key, object) for the root and, recursively, each object in its arrays."""
    objects = [("", document)]
    for _, node in objects:
        for key, value in node.items():
            if type(value) is list:
                objects += [
                    (key, element) for element in value if type(element) is dict
                ]
    return objects


def branch_counts(document: Document) -> tuple[int, int, int]:
    """Count the output rows, empty arrays and non-object elements in a branch expansion."""
    objects = branch_objects(document)
    lengths_by_node = [
        [len(value) for value in node.values() if type(value) is list]
        for _, node in objects
    ]
    lengths = [length for node_lengths in lengths_by_node for length in node_lengths]
    return (
        lengths_by_node.count([]),
        lengths.count(0),
        sum(lengths) - (len(objects) - 1),
    )
