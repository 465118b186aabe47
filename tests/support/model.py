"""Unoptimized, record-at-a-time reference implementation of the load rules in plain Python."""

import json
import re
import sys
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support.compare import SEPARATOR

# The reference model is recursive, and some test records are nested over 1,000 levels deep.
sys.setrecursionlimit(20_000)

_LENIENT_JSON_TOKEN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)'|([\w$]+)(?=\s*:)"""
)


class FloatLiteral(Decimal):
    """A JSON number with a fraction or exponent that preserves its source text."""

    def __init__(self, text):
        self.text = text


def parse(payload):
    """Parse a payload into a dict, or return None if it is not a single JSON object."""

    def normalize_token(match):
        if match[1] is not None:
            replacements = {"\\'": "'", '"': '\\"'}
            return (
                '"'
                + re.sub(r'\\.|"', lambda m: replacements.get(m[0], m[0]), match[1])
                + '"'
            )
        return f'"{match[2]}"' if match[2] else match[0]

    try:
        document = json.loads(
            _LENIENT_JSON_TOKEN.sub(normalize_token, payload),
            parse_float=FloatLiteral,
            parse_constant=int,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def split_fields(line):
    fields = line.split(SEPARATOR)
    while fields and not fields[-1]:
        fields.pop()
    return fields


@cache
def table(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


@cache
def log(data_dir, name):
    """Return log lines with their fields, ``doc`` (payload) and ``root`` (payload plus header)."""
    lines = table(data_dir, name)
    for row in lines:
        row.fields = split_fields(row.line)
        row.framed = len(row.fields) == 3
        row.serial, row.code, row.payload = (
            row.fields if row.framed else (None, None, None)
        )
        row.doc = parse(row.payload) if row.framed else None
        row.root = {**(row.doc or {}), "serialNumber": row.serial, "bizCode": row.code}
        row.daily = bool(
            re.fullmatch(rf"{name.upper()}{row.folder}.*\.log", row.file_name)
        )
    return lines


def records(data_dir, name):
    return [row for row in log(data_dir, name) if row.doc is not None]


def deduplicate_rows(rows):
    return [
        group[0] for group in group_by(rows, lambda row: tuple(row.fields)).values()
    ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_folder(rows):
    return dict(sorted(group_by(rows, lambda row: row.folder).items()))


def kind(value):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return json_types.get(type(value), "number")


def is_scalar(value):
    return kind(value) in ("string", "number", "boolean")


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_object_elements(value):
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, FloatLiteral):
        return value.text
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def double(value):
    return float(value) if kind(value) == "number" else None


def cast_row(row, schema):
    """Cast a flat row to a tuple using a DDL schema such as ``"sku bigint, name string"``."""
    converters = {"string": text, "bigint": integer, "double": double}
    fields = (column.split() for column in schema.split(","))
    return tuple(converters[type_name](row.get(name)) for name, type_name in fields)


def prefix_nested_keys(value, parent=""):
    if isinstance(value, dict):
        prefix = parent + "_" if parent else ""
        return {
            prefix + key: prefix_nested_keys(item, key) for key, item in value.items()
        }
    return (
        [prefix_nested_keys(item, parent) for item in value]
        if isinstance(value, list)
        else value
    )


def object_chains(document):
    """Return each chain of objects from ``document`` through arrays to an object with no arrays."""
    arrays = [value for value in document.values() if isinstance(value, list)]
    if not arrays:
        return [[document]]
    return [
        [document, *chain]
        for array in arrays
        for child in get_object_elements(array)
        for chain in object_chains(child)
    ]


def merged(chain, nulls_hide=True):
    pairs = [(k, v) for obj in chain for k, v in obj.items() if not isinstance(v, list)]
    return dict(
        pairs if nulls_hide else sorted(pairs, key=lambda pair: pair[1] is not None)
    )


def branch_rows(document, prefix=True):
    root = prefix_nested_keys(document) if prefix else document
    return [merged(chain, nulls_hide=prefix) for chain in object_chains(root)]


def flatten_value(value, name=None):
    """Flatten a value into rows by cross joining object fields and unioning array elements."""
    if isinstance(value, list):
        return [row for item in value or [None] for row in flatten_value(item, name)]
    if not isinstance(value, dict):
        return [{name.replace(".", "_"): value}]
    field_rows = [
        flatten_value(v, k if name is None else f"{name}_{k}") for k, v in value.items()
    ]
    return [
        {k: v for row in combination for k, v in row.items()}
        for combination in product(*field_rows)
    ]


def flat_rows(document, prefix=True):
    return [
        row for branch in branch_rows(document, prefix) for row in flatten_value(branch)
    ]


def branching_arrays(document):
    for value in document.values():
        if isinstance(value, list):
            yield value
            for element in get_object_elements(value):
                yield from branching_arrays(element)


def bad_elements(document):
    return sum(
        len(array) - len(get_object_elements(array))
        for array in branching_arrays(document)
    )


def blocks_strict_load(row):
    return row.framed and (row.doc is None or bad_elements(row.root) > 0)


def values(document):
    """Yield every value below the root with its path, array positions and flattened name."""
    queue = [((key,), value) for key, value in document.items()]
    for segments, value in queue:
        if isinstance(value, (dict, list)):
            children = value.items() if isinstance(value, dict) else enumerate(value)
            queue += [((*segments, segment), child) for segment, child in children]
        yield SimpleNamespace(
            value=value,
            path="".join(
                "[]" if isinstance(segment, int) else f"/{segment}"
                for segment in segments
            )[1:],
            positions=",".join(
                str(segment) for segment in segments if isinstance(segment, int)
            ),
            flat_name=_flat_name(segments),
        )


def _flat_name(segments):
    key_indices = [
        index for index, segment in enumerate(segments) if isinstance(segment, str)
    ]
    keys = [segments[index] for index in key_indices]
    names = [
        f"{parent}_{key}" if parent else key for parent, key in zip(["", *keys], keys)
    ]
    for index in key_indices[:-1]:
        if not isinstance(segments[index + 1], int):
            break
        names.pop(0)
    return "_".join(names).replace(".", "_")


def parse_integer(value):
    is_valid = (
        re.fullmatch(r"[+-]?[0-9]+", value or "") and -(2**31) <= int(value) < 2**31
    )
    return int(value) if is_valid else None


def sum_and_count_invalid(raw_values):
    numbers = [parse_integer(value) for value in raw_values]
    return sum(filter(None, numbers)), numbers.count(None)


def tokens(value):
    return [token for token in ("null" if value is None else value).split(",") if token]


def token_counts(raw_values):
    return dict(Counter(token for value in raw_values for token in tokens(value)))
