import random
from collections import Counter

import pytest

from rowmill.llm import joins
from rowmill.llm.mixing import cyclic_weights, mix_documents, plan_mix
from rowmill.plans.reuse import create_report_df
from tests.llm.support import create_corpus_df, passes_extras_through
from tests.support.compare import assert_rows, assert_same_rows, collect_dicts

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "\uffff", "🙂", None]
    docs_df = create_corpus_df(
        spark, [(1, "", source) for source in sources * 2], DOCS_SCHEMA
    )
    assert_rows(cyclic_weights(docs_df, (5, 2, 1)), *zip(sources, [5.0, 2.0, 1.0] * 3))


def test_targets_are_capped_redistributed_and_met_deterministically(spark, monkeypatch):
    sizes_by_source = {
        "tiny": [10] * 10,
        "small": [5, 15] * 45,
        "hot": [1, 19] * 700,
        None: [8, 12] * 100,
    }
    rows = [
        (i, "w\t" * n, source)
        for source, sizes in sizes_by_source.items()
        for i, n in enumerate(sizes)
    ]
    rows += [
        (1, None, "blank"),
        (2, " ", "blank"),
        (3, "w\u00a0w " * 50_000, "unweighed"),
    ]
    rows += [(None, "a b", "hot"), (None, "c d", "hot"), *[(-1, "a b c", "hot")] * 2]
    docs_df = create_corpus_df(spark, rows, DOCS_SCHEMA)
    weight_rows = [
        ("tiny", 5.0),
        ("small", 1.0),
        ("hot", 3.0),
        (None, 1.0),
        ("blank", 9.0),
    ]
    weights_df = create_report_df(spark, weight_rows, "source string, weight double")
    plan = collect_dicts(plan_mix(docs_df, weights_df, total=0.25, fan_in=8))

    remaining_budget = 0.25 * 67_010 - 200 - 1800
    targets = {
        "tiny": 200,
        "small": 1800,
        "hot": 0.75 * remaining_budget,
        None: 0.25 * remaining_budget,
    }
    assert len(plan) == len(rows) and all(0 <= row["copies"] <= 2 for row in plan)
    for source in [*targets, "blank", "unweighed"]:
        source_rows, target = [
            row for row in plan if row["source"] == source
        ], targets.get(source, 0)
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert source_rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= 19 / 2
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    mixed_rows = collect_dicts(
        mix_documents(docs_df.repartition(5, "text"), weights_df, total=0.25, fan_in=8)
    )
    assert all(map(passes_extras_through, mixed_rows))
    assert_same_rows(
        [(row["doc_id"], row["source"]) for row in mixed_rows],
        [(row["doc_id"], row["source"]) for row in plan for _ in range(row["copies"])],
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    sizes = random.Random(0).choices([1, 10, 100], k=6000)
    docs_df = create_corpus_df(
        spark, [(i, "w " * size, "only") for i, size in enumerate(sizes)], DOCS_SCHEMA
    )
    plan = collect_dicts(plan_mix(docs_df, cyclic_weights(docs_df, [1]), total=0.3))
    sampled_counts = Counter(row["size"] for row in plan if row["copies"])
    for size, count in Counter(sizes).items():
        assert sampled_counts[size] / count == pytest.approx(0.3, abs=0.03)
