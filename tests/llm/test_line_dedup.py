import pytest

from rowmill.llm import joins
from rowmill.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import create_corpus_df, passes_extras_through
from tests.support.compare import assert_same_rows, collect_dicts, physical_plan

FOOTER = "All rights reserved by É."
LINE_IN_TWO_DOCS = "a line that only two documents hold"
SHORT_LINE = "é" * 19


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_duplicate_lines_are_kept_only_in_document_with_largest_id(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Each case is (doc_id, input text, expected text, input line count, dropped line count).
    cases = [
        (
            1,
            f"a\n \tALL RIGHTS RESERVED BY É.\r\n\n{SHORT_LINE}\n",
            f"a\n\n{SHORT_LINE}\n",
            5,
            1,
        ),
        (2, f"{FOOTER}\n{FOOTER}", "", 2, 2),
        (3, f"{FOOTER.lower()}\n{SHORT_LINE}", f"{FOOTER.lower()}\n{SHORT_LINE}", 2, 0),
        (
            4,
            f"{LINE_IN_TWO_DOCS}\n{FOOTER}\n{SHORT_LINE}",
            f"{LINE_IN_TWO_DOCS}\n{SHORT_LINE}",
            3,
            1,
        ),
        (
            4,
            f"{LINE_IN_TWO_DOCS}\n{FOOTER}\n{SHORT_LINE}",
            f"{LINE_IN_TWO_DOCS}\n{SHORT_LINE}",
            3,
            1,
        ),
        (4, f"{FOOTER}\nsame id, other text", "same id, other text", 2, 1),
        (
            5,
            f"{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}",
            f"{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}",
            2,
            0,
        ),
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
        (8, f"{FOOTER}\nx\n" * 50_000, "x\n" * 50_000, 100_001, 50_000),
        (9, f"{FOOTER}\n {FOOTER}", f"{FOOTER}\n {FOOTER}", 2, 0),
        (None, f"{FOOTER}\n{LINE_IN_TWO_DOCS}", LINE_IN_TWO_DOCS, 2, 1),
    ]
    deduplicated_df = drop_duplicate_lines(
        create_corpus_df(spark, [case[:2] for case in cases])
    )
    actual = collect_dicts(deduplicated_df)
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
            for row in actual
        ],
        [(case[0], *case[2:]) for case in cases],
    )
    assert all(map(passes_extras_through, actual)) and "Python" not in physical_plan(
        deduplicated_df
    )


def test_existing_count_column_is_overwritten_only_when_counts_are_enabled(spark):
    docs_df = create_corpus_df(
        spark, [(1, "a", "own")], "doc_id bigint, text string, n_lines string"
    )
    assert drop_duplicate_lines(docs_df).first().n_lines == 1
    assert (
        drop_duplicate_lines(docs_df, with_counts=False).collect() == docs_df.collect()
    )
