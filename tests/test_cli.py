"""CLI tests. All log lines, including the corrupted ones, are synthetic."""

import json

from rowmill.cli import main
from tests.support.compare import assert_rows
from tests.support.tree import DAY_1, DAY_2


def test_load_append_and_compact(tree, capsys):
    path = tree.write(DAY_1, {"xs": [{"n": 1}]})
    assert main(["load", tree.input, tree.output, DAY_1, "shop", "xs_n AS n"]) == 0
    assert main(["append", path, tree.output, DAY_1, "shop", "n", "--no-prefix"]) == 0
    assert main(["compact", tree.output, "shop"]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "dt": DAY_1,
        "files_before": 2,
        "files_after": 1,
    }
    assert_rows(tree.table.read(), (DAY_1, 1), (DAY_1, 1))


def test_salvage_recovers_valid_rows_after_failed_load(tree, capsys):
    tree.write(DAY_1, {"n": 1}, "{cut", raw=["stack trace"])
    args = [tree.input, tree.output, DAY_1, "shop"]
    assert main(["load", *args, "n"]) == 1
    assert "bad_input: malformed payloads: 1" in capsys.readouterr().err
    assert main(["rejects", *args]) == 0
    assert_rows(tree.table.read_rejects(), (DAY_1, "stack trace"))
    assert main(["salvage", *args]) == 0
    assert json.loads(capsys.readouterr().out)["row_count"] == 1


def test_stream_uses_saved_schema(spark, tree):
    schema_path = f"{tree.root}/schema.json"
    assert main(["infer", tree.write(DAY_1, {"xs": [{"n": 1}]}), schema_path]) == 0
    tree.write(DAY_2, {"xs": [{"n": 2}], "unknown": []})
    assert (
        main(
            ["stream", tree.input, tree.output, "shop", "xs_n", "--schema", schema_path]
        )
        == 0
    )
    assert_rows(tree.table.read(), (DAY_1, 1), (DAY_2, 2))


def test_intake_ingests_each_file_once(tree):
    tree.write(DAY_1, {"n": 1}, "{cut")
    for _ in range(2):
        assert main(["intake", tree.input, tree.output, "shop", "n", "--tolerant"]) == 0
    assert_rows(tree.table.read(), (DAY_1, 1))
