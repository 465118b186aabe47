"""Compare operators with the reference model on random documents whose keys may hold any type."""

import json
import random

import pytest

from rowmill.operators.documents import explode_branches_to_json, with_branch_counts
from rowmill.operators.fanout import with_fanout
from rowmill.operators.flatten import (
    ONLY_ARRAYS,
    TOLERANT,
    flatten_lines,
    parse_by_plan,
    plan_rows,
)
from rowmill.operators.framing import framed_lines
from rowmill.operators.paths import flatten_to_cells
from rowmill.plans.inference import profile_payloads
from tests.support import model
from tests.support.compare import (
    assert_non_null_values,
    assert_rows,
    assert_same_rows,
    create_payload_lines_df,
    collect_tuples,
)

# Each seed generates a complete log. The last seed generates only empty objects.
parametrize_seeds = pytest.mark.parametrize("seed", [0, 1, 5, 6, 13577487054699452])


def random_document(rng, recurring, depth=0):
    """Generate a random document with string scalars. If ``recurring``, all levels use the same keys."""

    def random_value():
        kind = rng.choice(
            ["null", "text", *(["object", "array", "array"] if depth < 2 else [])]
        )
        if kind == "object":
            return random_document(rng, recurring, depth + 1)
        if kind == "array":
            size = rng.randrange(3)
            elements = [random_document(rng, recurring, depth + 1) for _ in range(size)]
            return elements + rng.choice([[], [], [], [None], ["x"]])
        return rng.choice("xyz") if kind == "text" else None

    keys = "ab" if recurring else ["ab", "cd", "ef"][depth]
    return {key: random_value() for key in keys if rng.random() < 0.7}


@pytest.mark.parametrize("recurring", [False, True])
@pytest.mark.parametrize("prefix", [True, False])
@parametrize_seeds
def test_flat_rows_and_predicted_fanout_match_reference_model(
    spark, prefix, recurring, seed
):
    rng = random.Random(seed)
    documents = [random_document(rng, recurring) for _ in range(rng.choice([2, 5, 60]))]
    lines_df = create_payload_lines_df(spark, *documents)
    options = TOLERANT.but(prefix=prefix)
    expected = [model.flat_rows(document, prefix) for document in documents]

    expected_non_null = [
        {k: v for k, v in row.items() if v is not None}
        for rows in expected
        for row in rows
    ]
    assert_non_null_values(flatten_lines(lines_df, "*", options), *expected_non_null)
    framed_df = framed_lines(lines_df)
    parsed_df = parse_by_plan(
        framed_df, plan_rows(profile_payloads(framed_df), options), options, ONLY_ARRAYS
    )
    fanout_df = with_fanout(parsed_df).select("line_id", "flat_rows")
    assert_rows(fanout_df, *enumerate(map(len, expected), 1))


@parametrize_seeds
def test_schemaless_branches_and_cells_match_reference_model(spark, seed):
    rng = random.Random(seed)
    documents = [random_document(rng, recurring=True) for _ in range(100)]
    lines_df = create_payload_lines_df(spark, *documents)
    header = {"serialNumber": "S1", "bizCode": "B1"}

    exported = [
        json.loads(row[0]) for row in collect_tuples(explode_branches_to_json(lines_df))
    ]
    assert_same_rows(
        exported, [row for d in documents for row in model.branch_rows(d | header)]
    )
    assert_rows(
        with_branch_counts(framed_lines(lines_df)).select(
            "branch_rows", "bad_elements"
        ),
        *((len(model.branch_rows(d)), model.bad_elements(d)) for d in documents),
    )
    nodes = [node for document in documents for node in model.values(document)]
    assert_rows(
        flatten_to_cells(framed_lines(lines_df)).drop("value_kind"),
        *(
            (node.path, node.positions, node.flat_name, node.value)
            for node in nodes
            if not isinstance(node.value, (dict, list))
        ),
    )
