import math
import os
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from rowmill.queries import discovery
from tests.support import model
from tests.support.compare import assert_rows, collect_dicts, collect_tuples


@pytest.fixture
def larger_dir():
    """Return the path to a dataset large enough to evaluate sampling and ML queries."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_log_values(data_dir, log_name):
    """Return a (record, node) pair for every JSON value in a log."""
    records = model.records(data_dir, log_name)
    return [(row, node) for row in records for node in model.values(row.doc)]


def read_path_sets(data_dir):
    calls = model.records(data_dir, "gateway_log")
    return {
        c.line_id: frozenset(node.path for node in model.values(c.doc)) for c in calls
    }


def test_payload_schema_report(spark, data_dir):
    def infer_types(path, values):
        values = [value for value in values if value is not None]
        json_types = set(map(model.kind, values))
        if json_types == {"object"}:
            children = infer_field_types(f"{path}/", values)
            return children and [(path, "struct"), *children]
        if json_types == {"array"}:
            children = infer_types(
                f"{path}[]", [element for value in values for element in value]
            )
            return children and [(path, "array"), *children]
        if json_types != {"number"}:
            return [(path, "boolean" if json_types == {"boolean"} else "string")]
        if all(model.integer(value) is not None for value in values):
            return [(path, "bigint")]
        fits_decimal = all(
            type(value) is int and abs(value) < 10**38 for value in values
        )
        return [(path, "decimal" if fits_decimal else "double")]

    def infer_field_types(prefix, objects):
        keys = set().union(*objects) - {""}
        return [
            row
            for k in keys
            for row in infer_types(prefix + k, [obj.get(k) for obj in objects])
        ]

    expected = infer_field_types(
        "", [call.doc for call in model.records(data_dir, "gateway_log")]
    )
    assert_rows(discovery.payload_schema_report(spark, data_dir), *expected)


def test_field_list_check(spark, data_dir):
    available_fields = {
        (call.folder, node.path, node.flat_name.lower())
        for call in model.records(data_dir, "gateway_log")
        for document in (call.doc, {"serialNumber": "", "bizCode": ""})
        for node in model.values(document)
        if model.is_scalar(node.value)
    }
    counts = Counter((folder, name) for folder, _, name in available_fields)
    expected = [
        (
            entry.list_name,
            name,
            folder,
            count,
            ["missing", "ok", "shared"][min(count, 2)],
        )
        for entry in model.table(data_dir, "field_lists")
        if entry.log_name == "gateway_log"
        for name in {field.strip(" ") for field in (entry.field_list or "").split(",")}
        - {""}
        for folder in model.group_by_folder(model.log(data_dir, "gateway_log"))
        for count in [counts[folder, name.lower()]]
    ]
    assert_rows(discovery.field_list_check(spark, data_dir), *expected)


def test_flat_name_clashes(spark, data_dir):
    values = read_log_values(data_dir, "gateway_log")
    scalars = [pair for pair in values if model.is_scalar(pair[1].value)]
    paths = model.group_by(scalars, lambda pair: (pair[1].path, pair[1].flat_name))
    name_counts = Counter(name.lower() for _, name in paths)
    expected = [
        (
            path,
            name,
            name.lower(),
            len({call.line_id for call, _ in occurrences}),
            min(call.folder for call, _ in occurrences),
        )
        for (path, name), occurrences in paths.items()
        if name_counts[name.lower()] > 1
    ]
    assert_rows(discovery.flat_name_clashes(spark, data_dir), *expected)


def test_schema_drift_by_day(spark, data_dir):
    groups = model.group_by(
        read_log_values(data_dir, "gateway_log"), lambda p: (p[0].folder, p[1].path)
    )

    def format_types(folder, path):
        json_types = {
            model.kind(node.value) for _, node in groups.get((folder, path), [])
        }
        return ",".join(sorted(json_types - {"null"}))

    expected = []
    for previous, folder in pairwise(
        model.group_by_folder(model.records(data_dir, "gateway_log"))
    ):
        for path in {path for _, path in groups}:
            before = format_types(previous, path)
            after = format_types(folder, path)
            drift = "added" if not before else "retyped" if after else "removed"
            if before != after:
                expected.append((folder, path, previous, drift, before, after))
    assert_rows(discovery.schema_drift_by_day(spark, data_dir), *expected)


def test_mixed_type_keys(spark, data_dir):
    expected = []
    for name in ("gateway_log", "order_log"):
        non_null = [
            pair
            for pair in read_log_values(data_dir, name)
            if pair[1].value is not None
        ]
        groups = model.group_by(
            non_null, lambda pair: (pair[1].path, model.kind(pair[1].value))
        )
        type_counts = Counter(path for path, _ in groups)
        for (path, json_type), occurrences in groups.items():
            ids = {row.line_id for row, _ in occurrences}
            if type_counts[path] > 1:
                expected.append(
                    (name, path, json_type, len(occurrences), len(ids), min(ids))
                )
    assert_rows(discovery.mixed_type_keys(spark, data_dir), *expected)


def test_flat_column_profile(spark, data_dir):
    rows = [
        row
        for o in model.records(data_dir, "order_log")
        for row in model.flat_rows(o.root)
    ]
    cells = [cell for row in rows for cell in row.items() if cell[1] is not None]
    expected = []
    for name, column_cells in model.group_by(cells, lambda cell: cell[0]).items():
        values = [value for _, value in column_cells]
        # Mixed-type columns are stored as strings.
        stored = (
            values
            if len(set(map(model.kind, values))) == 1
            else map(model.text, values)
        )
        expected.append((name, len(values), len(set(stored)), len(values) / len(rows)))
    assert_rows(discovery.flat_column_profile(spark, data_dir), *expected)


def test_sampled_schema_discovery(spark, larger_dir):
    true_counts = Counter(
        path for paths in read_path_sets(larger_dir).values() for path in paths
    )
    estimates = dict(
        collect_tuples(discovery.sampled_schema_discovery(spark, larger_dir))
    )
    assert {
        path for path, count in true_counts.items() if count >= 150
    } <= estimates.keys()
    for path, estimate in estimates.items():
        assert estimate > 0
        assert abs(estimate - true_counts[path]) <= 20 * math.sqrt(true_counts[path])


def test_approx_distinct_per_path(spark, data_dir):
    scalars = [
        v
        for _, v in read_log_values(data_dir, "action_log")
        if model.is_scalar(v.value)
    ]
    paths = model.group_by(scalars, lambda node: node.path)
    result = collect_tuples(discovery.approx_distinct_per_path(spark, data_dir))
    assert {path: count for path, count, _ in result} == {
        p: len(v) for p, v in paths.items()
    }
    for path, _, estimate in result:
        distinct_count = len(
            {(model.kind(node.value), node.value) for node in paths[path]}
        )
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_every_record_is_clustered_by_path_set(spark, data_dir):
    shapes = read_path_sets(data_dir)
    result = collect_tuples(discovery.payload_shape_clusters(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (i, len(s)) for i, s in shapes.items()
    )
    assert all(0 <= cluster < 12 for _, _, cluster in result)
    assert len({(shapes[i], cluster) for i, _, cluster in result}) == len(
        set(shapes.values())
    )


def test_shape_clusters_are_compact(spark, larger_dir):
    shapes = read_path_sets(larger_dir)
    result = collect_tuples(discovery.payload_shape_clusters(spark, larger_dir))
    paths = sorted(set().union(*shapes.values()))
    points = np.array(
        [[path in shapes[row[0]] for path in paths] for row in result], dtype=float
    )
    _, labels = np.unique([row[2] for row in result], return_inverse=True)
    centroids = [
        points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)
    ]
    distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    ).T
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= 0.75 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_predicts_known_label_for_every_non_training_record(spark, data_dir):
    calls = model.records(data_dir, "gateway_log")
    labels = {call.line_id: call.code.strip(" ").upper() or None for call in calls}
    training = {i: label for i, label in labels.items() if label and i % 5}
    result = collect_dicts(discovery.missing_biz_code_prediction(spark, data_dir))
    assert {
        (row["line_id"], row["label"]) for row in result
    } == labels.items() - training.items()
    assert {row["predicted"] for row in result} <= set(training.values())
    assert all(0 <= row["confidence"] <= 1 for row in result)


def test_held_out_accuracy_meets_threshold(spark, larger_dir):
    result = collect_dicts(discovery.missing_biz_code_prediction(spark, larger_dir))
    held_out = sorted(
        (row for row in result if row["label"]), key=lambda row: row["confidence"]
    )
    correct = [row["predicted"] == row["label"] for row in held_out]
    assert np.mean(correct) >= 0.65
    assert np.mean(correct[len(correct) // 2 :]) > np.mean(correct[: len(correct) // 2])


def test_undeclared_key_report(spark, data_dir):
    declared_pattern = re.compile(
        r"(orderNo|channel|refundNo|tags\[]/name)([/[].*)?|ts|tags(\[])?|promo(/codes(\[])?)?"
        r"|items(\[](/sku|/lots(\[](/qty)?)?)?)?"
    )
    undeclared = {
        (order.line_id, order.folder, node.path, node.flat_name)
        for order in model.records(data_dir, "order_log")
        for node in model.values(order.doc)
        if model.is_scalar(node.value) and not declared_pattern.fullmatch(node.path)
    }
    expected = [
        (*key, len(rows))
        for key, rows in model.group_by(undeclared, lambda row: row[1:]).items()
    ]
    assert_rows(discovery.undeclared_key_report(spark, data_dir), *expected)
