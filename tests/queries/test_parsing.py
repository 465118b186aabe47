import json
from decimal import Decimal

from rowmill.queries import parsing
from tests.support import model
from tests.support.compare import (
    SEPARATOR,
    assert_rows,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.support.model import get_nested, text, cast_row


def as_written(value):
    """Recursively convert scalars to (type, text) pairs so 1.50 differs from 1.5, and 2.0 from 2."""
    if isinstance(value, dict):
        return {key: as_written(child) for key, child in value.items()}
    if isinstance(value, list):
        return list(map(as_written, value))
    return model.kind(value), text(value)


def with_parsed_json(df):
    return [
        (
            line_id,
            as_written(json.loads(document, parse_float=model.FloatLiteral)),
            keys,
        )
        for line_id, document, keys in collect_tuples(df)
    ]


def test_reject_line_recovery(spark, data_dir):
    expected = []
    for row in model.log(data_dir, "action_log"):
        if len(row.fields) > 3:
            payload = SEPARATOR.join(row.fields[2:])
            doc = model.parse(payload)
            user = text(get_nested(doc, "userId"))
            expected.append(
                (row.line_id, *row.fields[:2], payload, doc is not None, user)
            )
    assert_rows(parsing.reject_line_recovery(spark, data_dir), *expected)


def test_lenient_payload_fields(spark, data_dir):
    schema = "serialNumber string, bizCode string, orderNo string, status string, ts bigint, note string"
    expected = [
        (
            row.line_id,
            row.doc is not None,
            *cast_row(row.root, schema),
            text(get_nested(row.doc, "client", "geo", "region")),
        )
        for row in model.log(data_dir, "order_log")
        if row.framed
    ]
    assert_rows(parsing.lenient_payload_fields(spark, data_dir), *expected)


def test_prefix_rename_json(spark, data_dir):
    expected = []
    for call in model.records(data_dir, "gateway_log"):
        doc = model.prefix_nested_keys(call.root)
        objects = model.get_object_elements(
            [doc, *(node.value for node in model.values(doc))]
        )
        expected.append((call.line_id, as_written(doc), sorted(set().union(*objects))))
    assert_same_rows(
        with_parsed_json(parsing.prefix_rename_json(spark, data_dir)), expected
    )


def test_branch_rows_json(spark, data_dir):
    expected = [
        (call.line_id, as_written(row), sorted(row))
        for call in model.records(data_dir, "gateway_log")
        for row in model.branch_rows(call.root)
    ]
    assert_same_rows(
        with_parsed_json(parsing.branch_rows_json(spark, data_dir)), expected
    )


def test_flat_cells_long(spark, data_dir):
    def format_cell(value):
        if model.kind(value) != "number":
            return text(value)
        digits = format(Decimal(value or 0), "f")
        return digits.rstrip("0").rstrip(".") if "." in digits else digits

    expected = [
        (
            call.line_id,
            v.path,
            v.positions,
            v.flat_name,
            model.kind(v.value),
            format_cell(v.value),
        )
        for call in model.records(data_dir, "gateway_log")
        for v in model.values(call.doc)
        if model.kind(v.value) not in ("object", "array")
    ]
    assert_rows(parsing.flat_cells_long(spark, data_dir), *expected)


def test_mixed_shape_explode(spark, data_dir):
    expected, nulls = [], (None, None)
    for call in model.records(data_dir, "gateway_log"):
        result = call.doc.get("result")
        if isinstance(result, list):
            outcomes = [
                cast_row(obj, "code bigint, msg string")
                for obj in model.get_object_elements(result)
            ]
            rows = [("array", None, *outcome, *nulls) for outcome in outcomes]
        elif isinstance(result, dict):
            rows = [
                ("object", None, *nulls, *cast_row(result, "code bigint, msg string"))
            ]
        else:
            rows = [
                ("none" if result is None else "scalar", text(result), *nulls, *nulls)
            ]
        expected += [(call.line_id, *row) for row in rows]
    assert_rows(parsing.mixed_shape_explode(spark, data_dir), *expected)


def test_shared_column_widening(spark, data_dir):
    expected = []
    for call in model.records(data_dir, "gateway_log"):
        arrays = {
            k: call.doc[k]
            for k in ("offers", "bundles")
            if type(call.doc.get(k)) is list
        }
        rows = model.branch_rows(arrays) if arrays else []
        schema = "bundles_name string, offers_id string, offers_fee double"
        expected += [(call.line_id, *cast_row(row, schema)) for row in rows]
    assert_rows(parsing.shared_column_widening(spark, data_dir), *expected)


def test_odd_key_columns(spark, data_dir):
    paths = [
        ["from"],
        ["geo.zone"],
        *(["ext", k] for k in ("nick name", "select", "区域")),
    ]
    expected = [
        (
            call.line_id,
            *(
                text(get_nested(call.doc, *keys))
                for keys in [*paths, ["ext", "", "hint"]]
            ),
        )
        for call in model.records(data_dir, "gateway_log")
    ]
    assert_rows(parsing.odd_key_columns(spark, data_dir), *expected)


def test_menu_tree_leaves(spark, data_dir):
    schema = "nodes_id bigint, nodes_title string, nodes_badge string"
    expected = [
        (
            m.line_id,
            text(m.doc.get("menuId")),
            len(chain) - 1,
            *cast_row(model.merged(chain), schema),
        )
        for m in model.records(data_dir, "menu_log")
        for chain in model.object_chains(model.prefix_nested_keys(m.doc))
    ]
    assert_rows(parsing.menu_tree_leaves(spark, data_dir), *expected)


def test_flat_rows_json(spark, data_dir):
    schema = (
        "serialNumber string, bizCode string, userId string, ts bigint, action string, "
        "campaign string, stayMs string, topics string, device_device_os string, "
        "device_device_version string, slots_pos bigint, slots_offer string"
    )
    names = [column.split()[0] for column in schema.split(",")]
    # The export uses a declared schema, so arrays under undeclared keys are not exploded.
    declared_keys = [*names, "device", "slots"]
    expected = [
        {"line_id": action.line_id, **dict(zip(names, model.cast_row(row, schema)))}
        for action in model.records(data_dir, "action_log")
        for row in model.flat_rows(
            {k: v for k, v in action.root.items() if k in declared_keys}
        )
    ]
    exported = collect_dicts(parsing.flat_rows_json(spark, data_dir))
    assert_same_rows([json.loads(row["row_json"]) for row in exported], expected)
