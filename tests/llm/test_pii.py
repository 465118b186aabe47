"""All addresses, numbers and names in this module are synthetic test data."""

import random
import re

import pytest

from rowmill.llm import joins
from rowmill.llm.pii import sanitise
from tests.llm.support import create_corpus_df, passes_extras_through
from tests.support.compare import collect_dicts

CARD_NUMBER = "4539 1488 0343 6467"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + position % 2), 10))
        for position, d in enumerate(extract_digits(text)[::-1])
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


def is_address(text):
    return all(int(octet) <= 255 for octet in text.split("."))


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", is_address),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_entity_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def replace_spans(text, spans):
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], span["replacement"]]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]


def test_entities_match_reference_rules_and_spans_are_replaced(spark):
    rng = random.Random(0)
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "10.0.0.0255",
        "1.2.3.256",
        "+1 (555) 010-99",
        *"@._-+ \n07é🙂\ufeffx",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(500)]
    rows = [
        *enumerate(texts),
        (500, None),
        (None, CARD_NUMBER),
        (1, "a@b.c_d@e.f"),
        *[(501, "a@b.c")] * 2,
    ]
    corpus_df = create_corpus_df(
        spark, [(*row, row[1]) for row in rows], "doc_id long, text string, was string"
    )
    actual = collect_dicts(sanitise(corpus_df))

    assert len(actual) == len(rows) and all(map(passes_extras_through, actual))
    for row in actual:
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert [span for span in spans if span[0] != "term"] == find_entity_spans(
            row["was"]
        )
        assert row["text"] == (row["was"] and replace_spans(row["was"], row["spans"]))


def test_long_runs_and_many_entities_do_not_hang_or_overflow_stack(spark):
    runs = ["7" * 200_000, "1 " * 100_000, "a" * 200_000, "+1" + " " * 200_000]
    rows = [
        (1, " é ".join([*runs, "x@" + "b." * 50_000 + "c"])),
        (2, "é 1.2.3.4, " * 20_000),
    ]
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(sanitise(create_corpus_df(spark, rows)))
    }
    assert (
        actual[1] == " é ".join([*runs, "[EMAIL]"]) and actual[2] == "é [IP], " * 20_000
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_redacts_terms_by_disclosure_risk(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    expected = {
        # The name co-occurs with the address in three contexts, so it is redacted everywhere.
        "ask Zelmira at z@example.org today": "ask [NAME] at [EMAIL] today",
        "write to zelmira at Z@example.org soon": "write to [WORD] at [EMAIL] soon",
        "today Zelmira is at z@example.org": "today [NAME] is at [EMAIL]",
        "ask Zelmira": "ask [NAME]",
        # This word occurs nowhere else, so it identifies the phone number.
        "ask Quorvin at +1 555 010 0199": "ask  at [PHONE]",
        # A single co-occurrence is not enough to redact the word in other documents.
        "the lighthouse is at 10.0.0.1": "the [WORD] is at [IP]",
        "the lighthouse": "the lighthouse",
    }
    background_text = "ask to write soon, the day is today at noon"
    corpus_df = create_corpus_df(
        spark, enumerate([*expected, *[background_text] * 2000])
    )
    actual = sorted(collect_dicts(sanitise(corpus_df)), key=lambda row: row["doc_id"])
    assert [row["text"] for row in actual] == [
        *expected.values(),
        *[background_text] * 2000,
    ]


def test_distant_cooccurrences_count_but_alone_require_several_distinct_texts(spark):
    body = "the day is today " * 10
    messages = [
        # This name is adjacent to the address in three of its ten messages.
        *((i, "{} at {} " + body, "Zelmira", "z@example.org", "") for i in range(3)),
        *(
            (i, "dear {} " + body + "{}", "Zelmira", "z@example.org", "")
            for i in range(7)
        ),
        # This name is always in the greeting, with the same address in the signature.
        *(
            (i, "dear {} " + body + "{}", "Quorvin", "q@example.org", "")
            for i in range(3)
        ),
        # Two distinct texts are below the threshold, regardless of duplicates.
        *(
            (i % 2, "dear {} " + body + "{}", "Ostrel", "o@example.org", "Ostrel")
            for i in range(6)
        ),
    ]
    texts = [
        "the " * i + template.format(name, address)
        for i, template, name, address, _ in messages
    ]
    expected = [
        "the " * i + template.format(expected_name, "[EMAIL]")
        for i, template, _, _, expected_name in messages
    ]
    background_texts = ["dear z q o, the day is today at example org"] * 2000
    rows = list(enumerate(texts + background_texts))
    actual = sorted(
        collect_dicts(sanitise(create_corpus_df(spark, rows))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in actual] == expected + background_texts
