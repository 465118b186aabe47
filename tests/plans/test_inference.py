import pytest
from pyspark.sql.types import DataType

from rowmill.errors import LimitExceededError
from rowmill.operators.framing import framed_lines
from rowmill.operators.paths import iter_schema_paths
from rowmill.plans.inference import (
    MAX_PATHS_CONF_KEY,
    infer_schema,
    profile_payloads,
    profile_payloads_by,
)
from rowmill.plans.reuse import collect_bounded
from rowmill.plans.types import widen
from rowmill.session import temporary_settings
from tests.support.compare import create_payload_lines_df

# Maps each key to its values in two records and the expected merged type.
TYPE_MERGE_CASES = {
    "whole": (1, -(2**63), "bigint"),
    "big": (1, 2**63, "decimal"),
    "huge": (1, 10**38, "double"),
    "round": (1, 2.0, "double"),
    "flag": (True, None, "boolean"),
    "void": (None, None, "string"),
    "date": ("2024-01-01", "2024-01-02", "string"),
    "conflict": (1, True, "string"),
    "shapes": ({"a": 1}, [1], "string"),
    "it's `odd`: <x>, y": (1, 2, "bigint"),
}


def infer_path_types(lines_df):
    return dict(iter_schema_paths(infer_schema(framed_lines(lines_df))))


@pytest.mark.parametrize("second_date", ["20240101", "20240102"])
def test_types_widen_within_and_across_dates(spark, second_date):
    first, second, expected_types = (
        dict(zip(TYPE_MERGE_CASES, values))
        for values in zip(*TYPE_MERGE_CASES.values())
    )
    lines_df = create_payload_lines_df(spark, first).union(
        create_payload_lines_df(spark, second, folder=second_date)
    )
    assert infer_path_types(lines_df) == expected_types


def test_inferred_keys_are_case_sensitive(spark):
    lines_df = create_payload_lines_df(
        spark, {"id": 1}, {"ID": 1}, {"xs": [{"k": 1}, {"K": 1}]}
    )
    assert set(infer_path_types(lines_df)) == {
        "id",
        "ID",
        "xs",
        "xs[]",
        "xs[]/k",
        "xs[]/K",
    }
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_omits_empty_objects_and_keys(spark):
    lines_df = create_payload_lines_df(
        spark, {"": 1, "hollow": {"in": {}}, "shells": [{}], "none": []}
    )
    assert infer_path_types(lines_df) == {"none": "array", "none[]": "string"}


def test_profiles_each_group_separately(spark):
    # The truncated payload is synthetic test data.
    lines_df = create_payload_lines_df(spark, {"a": 1}, "{").union(
        create_payload_lines_df(spark, {"a": 1}, {"a": ""}, folder="2")
    )
    actual = {
        folder: (
            profile.records,
            profile.malformed,
            profile.layout.to_schema().simpleString(),
        )
        for folder, profile in profile_payloads_by(
            framed_lines(lines_df), "folder"
        ).items()
    }
    assert actual == {
        "20240101": (1, 1, "struct<a:bigint>"),
        "2": (2, 0, "struct<a:string>"),
    }


def test_large_number_with_zero_fraction_is_inferred_as_double(spark):
    lines_df = create_payload_lines_df(
        spark, '{"a":12345678901234567890.0,"b":[12345678901234567890]}'
    )
    assert infer_path_types(lines_df) == {"a": "double", "b": "array", "b[]": "decimal"}


def test_profiles_all_paths_and_schema_falls_back_to_string_at_depth_limit(spark):
    lines_df = create_payload_lines_df(
        spark, '{"a":' * 1100 + "[1,2.5]" + "}" * 1100, {"a": {"b": True}}
    )
    layout = profile_payloads(framed_lines(lines_df), fold=False).layout
    paths = ["/".join("a" * depth) for depth in range(1, 1101)]
    leaf_types = {paths[-1]: "array", f"{paths[-1]}[]": "double", "a/b": "boolean"}
    assert dict(layout.described_paths()) == dict.fromkeys(paths, "struct") | leaf_types
    assert dict(iter_schema_paths(layout.to_schema()))[paths[39]] == "string"


@pytest.mark.parametrize("keys", ["abcd", ["long" * 100]])
def test_rejects_planning_data_exceeding_limit(spark, keys):
    with temporary_settings(spark, {MAX_PATHS_CONF_KEY: "3"}), pytest.raises(
        LimitExceededError
    ):
        infer_path_types(create_payload_lines_df(spark, dict.fromkeys(keys, 1)))
    with pytest.raises(LimitExceededError):
        collect_bounded(spark.range(4), 3, "rows")
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3


@pytest.mark.parametrize(
    "types",
    [
        ("int", "bigint", "bigint"),
        ("bigint", "decimal(20,0)", "decimal(38,0)"),
        ("array<bigint>", "array<double>", "array<double>"),
        ("struct<a:int>", "struct<A:string,b:int>", "struct<a:string,b:int>"),
        ("array<int>", "int", "string"),
    ],
)
def test_widen(spark, types):
    first, second, expected = map(DataType.fromDDL, types)
    assert widen(first, second) == expected
