"""Check that Catalyst's column pruning preserves rows when a subset of columns is selected."""

import random

import pytest

from rowmill import TOLERANT, branch_explode, cross_explode, flatten_lines
from rowmill.operators.normalise import MAX_CHAINED_EXPLODES, flatten_structs, normalise
from rowmill.operators.rename import prefix_rename
from rowmill.queries.payloads import ORDER_SCHEMA
from rowmill.sources.tables import read_log, read_table
from tests.support.compare import assert_rows, collect_dicts


def load(spark, folder):
    return flatten_lines(
        read_log(spark, folder, "order_log"), "*", TOLERANT.but(schema=ORDER_SCHEMA)
    )


def normalised(spark, folder):
    return normalise(read_table(spark, folder, "device_reports"))


def crossed(spark, folder):
    return flatten_structs(cross_explode(read_table(spark, folder, "device_reports")))


def branched(spark, folder):
    reports_df = prefix_rename(read_table(spark, folder, "device_reports"))
    return flatten_structs(branch_explode(reports_df, "skip"))


@pytest.mark.parametrize("expand", [load, normalised, crossed, branched])
@pytest.mark.parametrize("chained", [MAX_CHAINED_EXPLODES, 1])
def test_column_pruning_preserves_all_rows(
    spark, awkward_dir, monkeypatch, chained, expand
):
    monkeypatch.setattr("rowmill.operators.normalise.MAX_CHAINED_EXPLODES", chained)
    flat_df = expand(spark, awkward_dir)
    rng = random.Random(0)
    rows = collect_dicts(flat_df)
    for num_columns in range(1, len(flat_df.columns), 2):
        columns = rng.sample(flat_df.columns, num_columns)
        assert_rows(
            flat_df.select(columns),
            *([row[column] for column in columns] for row in rows)
        )
