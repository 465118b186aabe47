"""All log lines in this module, including the malformed ones, are synthetic test data."""

from itertools import product

import pytest

from rowmill.functions.batches import map_documents
from rowmill.functions.trees import path_set
from rowmill.operators.framing import (
    LineFormat,
    framed_lines,
    reframe_extra_fields,
    get_rejected_lines,
)
from rowmill.operators.records import (
    classify_lines,
    deduplicate_records,
    parse_fields,
    read_records,
)
from tests.support.compare import (
    SEPARATOR,
    assert_rows,
    line,
    create_payload_lines_df,
    create_raw_lines_df,
)
from tests.support.model import split_fields

VALID_PAYLOADS = [
    "{}",
    ' \t{ "a" : 1 } ',
    "{a:1}",
    "{'a':'it\\'s'}",
    "{$a_1:[],区域:{},e\u0301:0}",
    '{"a":1,"a":[2]}',
    '{"a":"}"}',
    '{"a":"\\ud83d"}',
    '{"a":1e400,"b":-0}',
]
INVALID_PAYLOADS = [
    " ",
    "null",
    "7",
    '"{}"',
    "[{}]",
    "{",
    "{}}",
    "{} {}",
    "{},{}",
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":{"b":1}',
    '{"a":"}',
    "{a:\"it\\'s'}",
    '{"a":1,}',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":word}',
    '{"a":"\\q"}',
    '{"a":"\t"}',
]


def test_framing_matches_reference_split_for_all_short_lines(spark):
    fragments = ["é", SEPARATOR, "|#", " "]
    texts = [
        "".join(parts)
        for length in range(8)
        for parts in product(fragments, repeat=length)
    ]
    lines_df = create_raw_lines_df(spark, *texts)
    split_lines = [split_fields(text) for text in texts]
    header_and_payload = ["serialNumber", "bizCode", "payload"]

    assert_rows(
        framed_lines(lines_df).select(header_and_payload),
        *(f for f in split_lines if len(f) == 3),
    )
    expected_rejected = [
        [SEPARATOR.join(fields)] for fields in split_lines if len(fields) != 3
    ]
    assert_rows(get_rejected_lines(lines_df).select("line"), *expected_rejected)
    expected_reframed = [
        [*fields[:2], SEPARATOR.join(fields[2:])]
        for fields in split_lines
        if len(fields) > 3
    ]
    assert_rows(
        reframe_extra_fields(lines_df).select(header_and_payload), *expected_reframed
    )


def test_separator_and_header_are_configurable(spark):
    lines_df = create_raw_lines_df(spark, "web.{}", "web.{}..", "web.1.{}", "web")
    framed_df = framed_lines(lines_df, LineFormat(".", ("source",)))
    assert_rows(
        framed_df.select("line_id", "source", "payload"),
        (1, "web", "{}"),
        (2, "web", "{}"),
    )
    with pytest.raises(ValueError, match="separator"):
        LineFormat("")


def test_typed_and_schemaless_readers_agree_on_payload_validity(spark):
    framed_df = framed_lines(
        create_payload_lines_df(spark, *VALID_PAYLOADS, *INVALID_PAYLOADS)
    )
    parsed_without_schema = map_documents(path_set, "array<string>").isNotNull()
    assert_rows(
        parse_fields(framed_df, "other string").select(
            "payload", "parsed", parsed_without_schema
        ),
        *((payload, True, True) for payload in VALID_PAYLOADS),
        *((payload, False, False) for payload in INVALID_PAYLOADS),
    )


def test_assigns_one_class_per_line(spark):
    classified_df = classify_lines(
        create_raw_lines_df(spark, line({}), line("{"), "text")
    )
    assert_rows(
        classified_df.select("line_id", "line_class"),
        (1, "record"),
        (2, "malformed"),
        (3, "unframed"),
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    lines_df = create_payload_lines_df(
        spark,
        {"n": "7", "t": {"k": [1]}, "b": True},
        {"n": 1.5, "t": 2, "b": "true"},
        '{"n":1,"n":2,"N":3,"T":"case matters"}',
    )
    assert_rows(
        read_records(lines_df, "n bigint, t string, b boolean").select("n", "t", "b"),
        (None, '{"k":[1]}', True),
        (None, "2", None),
        (2, None, None),
    )


def test_header_fields_override_payload_schema_fields(spark):
    records_df = read_records(
        create_payload_lines_df(spark, {"bizCode": "stale"}), "bizCode string"
    )
    assert_rows(records_df.select("bizCode"), ["B1"])


def test_deduplicates_only_records_with_identical_raw_fields(spark):
    original_line = line('{"n":1}')
    lines_df = create_raw_lines_df(
        spark,
        original_line,
        original_line + SEPARATOR,
        line('{"n": 1}'),
        line('{"n":1}', "S2"),
    )
    assert deduplicate_records(read_records(lines_df, "n bigint"), "n").count() == 3
