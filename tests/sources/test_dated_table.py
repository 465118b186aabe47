import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rowmill.errors import DuplicateColumnError
from rowmill.sources.dated_table import DatedTable, to_table_name
from tests.support.compare import (
    assert_non_null_values,
    assert_rows,
    data_files,
    physical_plan,
)
from tests.support.tree import DAY_1, DAY_2


def test_failed_overwrite_preserves_existing_files(spark, tree):
    tree.table.replace(DAY_1, spark.range(3))
    before = data_files(tree.table.folder(DAY_1))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('broken')) AS id"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        tree.table.replace(DAY_1, failing_df)
    assert data_files(tree.table.folder(DAY_1)) == before


def test_empty_overwrite_clears_only_target_partition(spark, tree):
    for date in (DAY_1, DAY_2):
        tree.table.replace(date, spark.range(2))
    tree.table.replace(DAY_1, spark.range(2).filter("id > 5"))
    assert_rows(tree.table.row_counts(), (DAY_2, 2))
    assert tree.table.count(DAY_1) == 0


def test_partition_count_uses_aggregate_pushdown(spark, tree, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_count = dataframe_cls.count

    def capture_plan_and_count(df):
        plans.append(physical_plan(df.groupBy().count()))
        return original_count(df)

    tree.table.append(DAY_1, spark.range(5), files=2)
    tree.table.append(DAY_1, spark.range(0))
    tree.table.append(
        DAY_1, spark.range(2).selectExpr("NULL AS id", "array(struct(1 AS a)) AS s")
    )
    monkeypatch.setattr(dataframe_cls, "count", capture_plan_and_count)
    assert tree.table.count(DAY_1) == 7
    assert "PushedAggregation: [COUNT(*)]" in plans[0]


def test_registered_table_merges_partition_schemas(spark, tree):
    tree.table.replace(
        DAY_1, spark.sql("SELECT 1L AS code, struct(1 AS a) AS s, NULL AS void")
    )
    tree.table.replace(
        DAY_2, spark.sql("SELECT 'x' AS CODE, struct(2 AS b) AS s, true AS new")
    )
    tree.table.register()
    assert_non_null_values(
        spark.table("shop"),
        {"dt": DAY_1, "code": "1", "s": {"a": 1, "b": None}},
        {"dt": DAY_2, "code": "x", "s": {"a": None, "b": 2}, "new": True},
    )


def test_read_with_schema_returns_null_for_incompatible_values(spark, tree):
    for flag, sdk in [
        ("5", "true"),
        ("'yes'", "1.5D"),
        ("'true'", "'7'"),
        ("false", "2D"),
    ]:
        tree.table.append(DAY_1, spark.sql(f"SELECT {flag} AS flag, {sdk} AS sdk"))
    stored_df = tree.table.read("flag boolean, sdk bigint")
    assert_rows(stored_df, (None, None), (None, None), (True, 7), (False, 2))


def test_empty_column_name_is_stored_as_unnamed(spark, tree):
    tree.table.replace(DAY_1, spark.sql("SELECT 1 AS ``, named_struct('', 2) AS s"))
    assert_non_null_values(
        tree.table.read(), {"dt": DAY_1, "_unnamed": 1, "s": {"_unnamed": 2}}
    )


@pytest.mark.parametrize(
    "columns", ["1 AS a, 2 AS A", "1 AS DT", "struct(1 AS a, 2 AS A) AS s"]
)
def test_rejects_case_insensitive_duplicate_columns(spark, tree, columns):
    with pytest.raises(DuplicateColumnError):
        tree.table.replace(DAY_1, spark.sql(f"SELECT {columns}"))
    assert tree.table.dates() == []


@pytest.mark.parametrize("name", ["", "..", "a/b", "*", "_hidden"])
def test_rejects_unsafe_table_and_partition_names(spark, tree, name):
    with pytest.raises(ValueError):
        DatedTable(spark, tree.output, name)
    with pytest.raises(ValueError):
        tree.table.replace(name, spark.range(1))
    assert DatedTable(spark, tree.output, to_table_name(name)).dates() == []


def test_sanitized_table_names_do_not_collide():
    assert (
        len({to_table_name(text).lower() for text in ("a_b", "A_b", "a b", "a/b")}) == 4
    )
