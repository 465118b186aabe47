"""Check that the typed, VARIANT and Python readers agree. All payloads are synthetic test data."""

import pytest
from pyspark.errors import PySparkException

from rowmill.functions.batches import map_documents
from rowmill.operators.framing import framed_lines
from rowmill.operators.paths import flatten_to_cells
from rowmill.operators.records import parse_fields
from rowmill.operators.shapes import explode_by_shape
from rowmill.plans.inference import profile_payloads
from tests.support.compare import assert_rows, create_payload_lines_df

NUMBERS = [
    "12",
    "12.0",
    "1.50",
    "1e3",
    "-0",
    "0",
    "1E400",
    "0.00000001",
    "12345678.5",
    "7" * 4400,
]
DEEPLY_NESTED_JSON = '{"a":' * 1100 + "1" + "}" * 1100
# Maps each payload to its expected ``note`` string, or False if the payload is malformed.
EXPECTED_NOTE_BY_PAYLOAD = {
    **{f'{{"note":{number}}}': number for number in NUMBERS},
    '{"note":"1.50"}': "1.50",
    "{a€:1,note:'x'}": "x",
    "{é_$-1:1,note:'[x]'}": "[x]",
    f'{{"other":{DEEPLY_NESTED_JSON},"note":"x"}}': "x",
    f'{{"other":{"7" * 1100}.5,"note":"x"}}': "x",
    "{a²:1}": False,
    "{a🙂:1}": False,
    "{a.b:1}": False,
    '{"note":01}': False,
    '{"note":1.}': False,
    f'{{"other":{DEEPLY_NESTED_JSON[:-1]}}}': False,
}


@pytest.mark.parametrize(
    "variation",
    [str, "{} ".format, lambda payload: f'{{"ts":"wrong",{payload[1:]}'],
    ids=["plain", "trailing space", "wrongly typed sibling"],
)
def test_readers_agree_on_validity_and_string_value(spark, variation):
    framed_df = framed_lines(
        create_payload_lines_df(spark, *map(variation, EXPECTED_NOTE_BY_PAYLOAD))
    )
    expected = [
        (n, bool(note), note or None)
        for n, note in enumerate(EXPECTED_NOTE_BY_PAYLOAD.values(), 1)
    ]
    typed_df = parse_fields(framed_df, "ts bigint, note string")
    assert_rows(typed_df.select("line_id", "parsed", "note"), *expected)

    note_col = map_documents(lambda document: str(document["note"]), "string")
    assert_rows(framed_df.select("line_id", note_col.isNotNull(), note_col), *expected)
    assert profile_payloads(framed_df).records == sum(
        parsed for _, parsed, _ in expected
    )


def test_nested_values_parse_independently_of_sibling_fields(spark):
    members = (
        '"note":{"b":[1.50,"1.0"],"a":-0},"xs":[{"s":2.0,"d":2.50,"n":-0},{"n":1e3}]'
    )
    lines_df = create_payload_lines_df(
        spark, f"{{{members}}}", f'{{"ts":[],{members}}}'
    )
    schema = "ts bigint, note string, xs array<struct<s: string, d: double, n: bigint>>"
    expected = '{"a":-0,"b":[1.50,"1.0"]}', [
        {"s": "2.0", "d": 2.5, "n": 0},
        dict.fromkeys("sdn"),
    ]
    assert_rows(
        parse_fields(framed_lines(lines_df), schema).select("note", "xs"),
        expected,
        expected,
    )


def test_excessive_nesting_raises_depth_error_only_when_field_is_read(spark):
    deep_array = "[" * 30_000 + "]" * 30_000
    framed_df = framed_lines(
        create_payload_lines_df(spark, f'{{"n":1,"other":{deep_array}}}')
    )
    assert_rows(parse_fields(framed_df, "n bigint").select("n"), [1])
    with pytest.raises(PySparkException, match=r'too deep .* \{"n":1'):
        parse_fields(framed_df, "other string").collect()


def test_skips_deeply_nested_values_in_unread_or_numeric_fields(spark):
    deep_json = '{"a":' * 1900 + "1" + "}" * 1900
    payloads = [
        f'{{"n":1,"ts":"wrong","other":{deep_json}}}',
        f'{{"n":1,"ts":{deep_json}}}',
    ] * 100
    parsed_df = parse_fields(
        framed_lines(create_payload_lines_df(spark, *payloads)), "n bigint, ts bigint"
    )
    assert_rows(parsed_df.groupBy("n", "ts").count(), (1, None, 200))


def test_numbers_preserve_precision_in_cells_and_notation_as_scalars(spark):
    framed_df = framed_lines(
        create_payload_lines_df(
            spark, '{"r":1e10000}', '{"r":-0}', f'{{"r":{"7" * 4400}}}'
        )
    )
    assert_rows(
        flatten_to_cells(framed_df).select("cell_value"),
        ["1" + "0" * 10_000],
        ["0"],
        ["7" * 4400],
    )
    scalars_df = explode_by_shape(framed_df, "r", "code bigint").select("r")
    assert_rows(scalars_df, ["1e10000"], ["-0"], ["7" * 4400])
