import pytest
from pyspark.errors import PySparkException

from rowmill.operators.aggregates import int_sum, token_counts, top_tokens
from rowmill.operators.sketches import find_frequent_tokens
from rowmill.plans.reuse import create_report_df
from tests.support.compare import assert_rows, physical_plan, collect_tuples


def texts(spark, *values):
    return create_report_df(spark, [[value] for value in values], "text string")


def test_sum_of_signed_and_padded_integers(spark):
    assert_rows(texts(spark, "1", "+2", "-004").agg(int_sum("text")), [-1])
    assert_rows(texts(spark).agg(int_sum("text")), [0])


@pytest.mark.parametrize("bad", [None, "", " 5 ", "1.5", "2147483648"])
def test_invalid_value_policies(spark, bad):
    df = texts(spark, "3", bad)
    assert_rows(
        df.agg(int_sum("text", on_bad="skip"), int_sum("text", on_bad="null")),
        (3, None),
    )
    with pytest.raises(PySparkException, match="not a 32-bit integer"):
        df.agg(int_sum("text")).collect()


def test_overflow_policies(spark):
    df = texts(spark, "2147483647", "1")
    sums_df = df.agg(
        int_sum("text", overflow="wrap"), int_sum("text", overflow="widen")
    )
    assert_rows(sums_df, (-(2**31), 2**31))
    with pytest.raises(PySparkException, match="passes 32 bits"):
        df.agg(int_sum("text")).collect()


@pytest.mark.parametrize(
    "values, counts",
    [
        (["a,b", "a", None, "null, a"], {"a": 2, "b": 1, "null": 2, " a": 1}),
        ([",,"], {}),
        ([], {}),
    ],
)
def test_token_counts(spark, values, counts):
    assert_rows(token_counts(texts(spark, *values), "text"), [counts])


def test_tokens_are_partially_aggregated_and_ranked_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "string(id) AS text", "id")
    assert "partial_count" in physical_plan(token_counts(df, "text", ["key"]))
    ranking_plan = physical_plan(top_tokens(df, "text", "key", "id")).splitlines()
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in ranking_plan
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    token_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(300_000).selectExpr(f"{token_expr} AS text")
    estimates = {
        token: estimate
        for token, estimate, _ in collect_tuples(find_frequent_tokens(df, "text"))
    }
    assert estimates == pytest.approx({"hot": 100_000, "warm": 1_000}, abs=300)
