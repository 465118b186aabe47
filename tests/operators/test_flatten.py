"""All payloads in this module, including the malformed ones, are synthetic test data."""

import pytest
from pyspark.errors import PySparkException

from rowmill.errors import InvalidFieldListError, InvalidInputError, LimitExceededError
from rowmill.operators.flatten import (
    STRICT,
    TOLERANT,
    FlattenOptions,
    flatten_dated,
    flatten_lines,
    plan_rows,
)
from rowmill.operators.framing import framed_lines
from rowmill.operators.projection import build_column_name_filter, split_field_names
from rowmill.plans.inference import MAX_PATHS_CONF_KEY, profile_payloads
from rowmill.session import temporary_settings
from tests.support.compare import (
    assert_non_null_values,
    assert_rows,
    count_jobs,
    line,
    create_payload_lines_df,
    physical_plan,
    create_raw_lines_df,
)

EXAMPLES = {
    "no arrays give one row": ({"id": 1, "note": "x"}, [{"id": 1, "note": "x"}]),
    "sibling arrays add up": (
        {
            "tags": [{"t": "a"}],
            "items": [{"sku": 1, "lots": [{"q": 1}, {"q": 2}]}, {"sku": 2}],
        },
        [
            {"tags_t": "a"},
            {"items_sku": 1, "lots_q": 1},
            {"items_sku": 1, "lots_q": 2},
            {"items_sku": 2},
        ],
    ),
    "empty arrays give no row": ({"id": 1, "tags": [], "items": []}, []),
    "an element with an empty array vanishes": (
        {"items": [{"sku": 9, "lots": []}, {"sku": 8}]},
        [{"items_sku": 8}],
    ),
    "a null is no array": ({"id": 1, "items": None}, [{"id": 1}]),
    "an empty element is a row": ({"id": 1, "items": [{}, {}]}, [{"id": 1}, {"id": 1}]),
    "the prefix is the immediate parent": ({"a": {"b": {"c": 7}}}, [{"a_a_b_b_c": 7}]),
    "arrays in objects multiply": (
        {"w": {"xs": [1, 2], "ys": [{"z": "p"}, {"z": "q"}], "none": []}},
        [{"w_w_xs": x, "w_w_ys_ys_z": z} for x in (1, 2) for z in "pq"],
    ),
    "branches share a widened column": (
        {"x": [{"items": [{"sku": 1}]}], "items": [{"sku": "two"}]},
        [{"items_sku": "1"}, {"items_sku": "two"}],
    ),
    "the deepest key wins, and only on its own branch": (
        {"a": [{"k": 1, "a": [{"k": 2}, {"k": None}, {"z": 3}]}]},
        [{"a_k": 2}, {}, {"a_k": 1, "a_z": 3}],
    ),
}


@pytest.mark.parametrize("payload, rows", EXAMPLES.values(), ids=EXAMPLES)
def test_flattens_example_payload(spark, payload, rows):
    assert_non_null_values(
        flatten_lines(create_payload_lines_df(spark, payload), "*", TOLERANT), *rows
    )


def test_flattens_each_record_by_its_own_shape(spark):
    lines_df = create_payload_lines_df(
        spark, {"r": [{"c": 1}, {"c": 2}]}, {"r": {"c": 3}}, {"r": "text"}
    )
    assert_non_null_values(
        flatten_lines(lines_df), {"r_c": 1}, {"r_c": 2}, {"r_r_c": 3}, {"r": "text"}
    )
    nested_df = flatten_lines(lines_df, "r.r_c, r._value", STRICT.but(normalise=False))
    assert_rows(nested_df, (None, None), (None, None), (3, None), (None, "text"))


@pytest.mark.parametrize("levels", [10, 300, 3000, 12_000])
def test_flattens_trees_of_any_depth(spark, levels):
    opening = '"nodes":[{"id":1,' * levels
    closing = "}]" * levels
    tree = '{"m":"[[",' + opening + '"id":2,"leaf":{"x":3}' + closing + "}"
    assert_non_null_values(
        flatten_lines(create_payload_lines_df(spark, tree, {"nodes": [{"id": 4}]})),
        {"m": "[[", "nodes_id": 2, "nodes_leaf_leaf_x": 3},
        {"nodes_id": 4},
    )
    with pytest.raises(InvalidInputError, match="malformed"):
        flatten_lines(create_payload_lines_df(spark, tree[:-1]))


@pytest.mark.parametrize("levels", [39, 41, 130, 1100, 12_000])
def test_flattens_objects_of_any_depth(spark, levels):
    deep_json = (
        '{"n":1,"a":' + '{"a":' * (levels - 1) + '{"xs":[1,2],"y":0.5}' + "}" * levels
    )
    lines_df = create_payload_lines_df(spark, deep_json, {"n": 2, "a": {"z": "near"}})
    prefix = "a_" * 2 * levels
    deep_rows = [{"n": 1, f"{prefix}xs": x, f"{prefix}y": 0.5} for x in (1, 2)]
    assert_non_null_values(
        flatten_lines(lines_df), *deep_rows, {"n": 2, "a_a_z": "near"}
    )
    assert_rows(flatten_lines(lines_df, "n"), [1], [1], [2])


def test_deep_object_with_value_at_every_level_compiles(spark):
    flat_df = flatten_lines(
        create_payload_lines_df(spark, '{"v":1,"a":' * 130 + "{}" + "}" * 130)
    )
    assert_non_null_values(flat_df, {"a_" * 2 * level + "v": 1 for level in range(130)})


def test_only_irregular_records_fall_back_to_python(spark):
    tree = {"a": [{"k": 1, "a": [{"k": 2}]}]}
    deep_json = '{"d":' * 50 + "1" + "}" * 50
    regular_payloads = [{"a": [{"k": 3}]}, {"items": [{"lots": [{"q": "[["}] * 50}]}]
    framed_df = framed_lines(
        create_payload_lines_df(spark, tree, deep_json, *regular_payloads)
    )
    is_irregular = plan_rows(profile_payloads(framed_df), STRICT).is_irregular()
    assert_rows(framed_df.filter(is_irregular).select("line_id"), [1], [2])


def test_dynamic_keys_exceed_path_limit_only_when_selected(spark):
    users_by_id = {f"user{n}": {"n": n} for n in range(30)}
    lines_df = create_payload_lines_df(
        spark,
        {
            "n": 1,
            "seen": users_by_id,
            "xs": [{"by": users_by_id}, {}],
            "w": {"ys": [1, 2]},
        },
    )
    with temporary_settings(spark, {MAX_PATHS_CONF_KEY: "20"}):
        assert_rows(flatten_lines(lines_df, "n"), *[[1]] * 4)
        with pytest.raises(LimitExceededError, match=MAX_PATHS_CONF_KEY):
            flatten_lines(lines_df, "*")


@pytest.mark.parametrize("levels", [1, 9])
def test_unprefixed_elements_do_not_override_header_or_root_keys(spark, levels):
    item = {"serialNumber": "own", "orderNo": "own", "status": "own"}
    for _ in range(levels):
        item = {"items": [item]}
    lines_df = create_payload_lines_df(
        spark, {"orderNo": "root", "status": "root", **item}, item
    )
    options = STRICT.but(prefix=False, root_keys=("orderNo",))
    flat_df = flatten_lines(lines_df, "serialNumber, orderNo, status", options)
    assert_rows(flat_df, ("S1", "root", "own"), ("S1", None, "own"))


def test_header_fields_override_payload_keys(spark):
    flat_df = flatten_lines(
        create_payload_lines_df(spark, {"serialNumber": "stale", "bizCode": [{}, {}]})
    )
    assert_rows(flat_df, ("S1", "B1"))


def test_overridden_key_does_not_fail_strict_load(spark):
    flat_df = flatten_lines(
        create_payload_lines_df(
            spark, {"serialNumber": [1], "bizCode": [None], "id": 1}
        )
    )
    assert_rows(flat_df, ("S1", "B1", 1))


def test_unprefixed_null_does_not_override_ancestor_value(spark):
    lines_df = create_payload_lines_df(
        spark, {"s": "root", "items": [{"s": "own"}, {"s": None}]}
    )
    assert_non_null_values(
        flatten_lines(lines_df, "*", STRICT.but(prefix=False)),
        {"s": "own"},
        {"s": "root"},
    )


def test_preserves_structs_when_normalise_is_disabled(spark):
    lines_df = create_payload_lines_df(spark, {"w": {"xs": [1, None]}})
    nested_df = flatten_lines(lines_df, "w", STRICT.but(normalise=False))
    assert_rows(nested_df, [{"w_xs": [1, None]}])


@pytest.mark.parametrize(
    "payload", ['{"a":', {"a": [1]}, {"a": [None]}, {"a": [{}, [{}]]}]
)
def test_strict_load_rejects_invalid_input(spark, payload):
    lines_df = create_payload_lines_df(spark, {"a": [{"b": 1}]}, payload)
    with pytest.raises(InvalidInputError):
        flatten_lines(lines_df)
    explicit_schema_df = flatten_lines(
        lines_df, "*", STRICT.but(schema="a array<struct<b: bigint>>")
    )
    with pytest.raises(PySparkException, match="malformed payload|no object"):
        explicit_schema_df.collect()


def test_strict_load_accepts_nulls_in_non_branching_arrays(spark):
    lines_df = create_payload_lines_df(
        spark, {"w": {"xs": [None, {"k": 1}]}, "text": "[null]"}
    )
    assert_rows(flatten_lines(lines_df, "w_w_xs_xs_k"), [None], [1])


def test_strict_load_runs_no_extra_jobs_for_allowed_nulls(spark):
    allowed_nulls = line({"xs": [{"k": 1, "w": {"ys": [None]}}], "text": "[null]"})
    overridden_null = line('{"xs":[null],"xs":[{"k":2}]}')
    lines_df = create_raw_lines_df(
        spark,
        allowed_nulls,
        allowed_nulls,
        overridden_null,
        line({"xs": [{"k": 3}]}),
        "",
        None,
    )
    inference_job_count = count_jobs(
        spark, lambda: profile_payloads(framed_lines(lines_df), strict=True)
    )
    assert (
        count_jobs(spark, lambda: flatten_lines(lines_df, "xs_k"))
        == inference_job_count
    )
    assert_rows(flatten_lines(lines_df, "xs_k"), [1], [1], [2], [3])


@pytest.mark.parametrize("levels", [1, 2, 7, 20, 21])
def test_rejects_null_in_branching_array_at_any_depth(spark, levels):
    tree = '{"xs":[' * levels + "null" + "]}" * levels
    with pytest.raises(InvalidInputError, match="no object"):
        flatten_lines(create_payload_lines_df(spark, {"w": {"ys": [None]}}, tree))


def test_field_list_supports_sql_expressions_and_table_alias(spark):
    lines_df = create_payload_lines_df(
        spark, {"items": [{"price": 2.5, "qty": 2}], "nick name": "n"}
    )
    fields = (
        "concat(SERIALNUMBER, ',{x}') AS s, shop.items_price * items_qty, `nick name`"
    )
    assert_rows(flatten_lines(lines_df, fields, table="shop"), ("S1,{x}", 5.0, "n"))


@pytest.mark.parametrize(
    "fields", ["absent", "lost", "traceid", "id,,", [], ["traceid"]]
)
def test_rejects_invalid_field_lists(spark, fields):
    lines_df = create_payload_lines_df(
        spark, {"id": 1, "traceId": "a", "traceID": "b"}, {"lost": 1, "items": []}
    )
    with pytest.raises(InvalidFieldListError):
        flatten_lines(lines_df, fields)


def test_selects_keys_with_special_characters_by_name(spark):
    lines_df = create_payload_lines_df(
        spark, {"${env:HOME}": 1, "*": 2, "it`s": {"_value": 3}}
    )
    flat_df = flatten_lines(
        lines_df, ["${env:HOME}", "*", "it`s__value"], STRICT.but(prefix=False)
    )
    assert_rows(flat_df, (1, 2, 3))


def test_adds_date_column_once_regardless_of_field_list_and_payload(spark):
    assert_rows(
        flatten_dated(create_payload_lines_df(spark, {"dt": "own", "n": 1}), "n"),
        (1, "20240101"),
    )
    assert_rows(
        flatten_dated(create_payload_lines_df(spark, {}), "7, *"),
        (7, "S1", "B1", "20240101"),
    )


def test_tolerant_load_suffixes_colliding_column_names(spark):
    flat_df = flatten_lines(
        create_payload_lines_df(spark, {"a.b": 1, "a_b": 2, "dt": 3}), "*", TOLERANT
    )
    assert_non_null_values(flat_df, {"a_b": 1, "a_b_2": 2, "dt_2": 3})


def test_plan_has_no_shuffle_or_python_udf_and_prunes_unused_keys(spark):
    lines_df = create_payload_lines_df(
        spark, {"unused": "x", "items": [{"a": 1, "b": 2}], "w": {"xs": [1]}}
    )
    plan = physical_plan(flatten_lines(lines_df, "items_a * items_b"))
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "unused"))


@pytest.mark.parametrize(
    "fields", ["*", "t.*", "struct(*)", "* EXCEPT (a)", "1, *", "NOTE_x"]
)
def test_column_filter_keeps_potentially_referenced_columns(fields):
    assert build_column_name_filter(fields)("note")


def test_field_names_are_trimmed_and_deduplicated():
    assert split_field_names(" a, B ,,b,A") == ["a", "B"]
    assert split_field_names(None) == []


@pytest.mark.parametrize(
    "switches", [{"on_clash": "x"}, {"schema": "a int", "hints": "a int"}]
)
def test_rejects_invalid_options(switches):
    with pytest.raises(ValueError):
        FlattenOptions(**switches)
