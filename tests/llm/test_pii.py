"""All addresses and numbers in this module are synthetic or published test values."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmill.llm.pii import find_pii_spans, detect_pii, redact_pii
from tests.llm.corpus import VERY_LONG_TEXT, documents


def extract_digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def is_card(span: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(extract_digits(span)[::-1])
    )
    return (
        14 <= len(extract_digits(span)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ ()a0_é\n😀٣",
    "1.2",
    "256",
    "007",
    "b.c",
    "4111 1111 1111 1111",
    "555010",
]


def found(text: str, **kwargs) -> list[tuple[str, str]]:
    return [
        (pii_type, text[start:end])
        for pii_type, start, end, _ in find_pii_spans(text, **kwargs)
    ]


@settings(max_examples=3_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    expected = [
        (pii_type, *match.span())
        for pii_type, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if validator(match[0])
    ]
    spans = [span[:3] for span in find_pii_spans(text) if span[0] in REFERENCE_RULES]
    assert spans == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay 4111-1111-1111-1111.", [("card", "4111-1111-1111-1111")]),
        ("pay 4111-1111-1111-1112.", []),
        (
            "to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 ASAP", [("iban", "BE68 5390 0754 7034")]),
        ("DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        ("DE88370400440532013000", []),
        ("at 192.0.2.255, not 192.0.2.256", [("ip", "192.0.2.255")]),
        ("2001:db8::8a2e:7334 at 12:30:45, a::b", [("ipv6", "2001:db8::8a2e:7334")]),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120")]),
        ("SSN: 666-05-1120", []),
        ("part 078-05-1120", []),
        ("call (212) 555-0142", [("local_phone", "(212) 555-0142")]),
        ("call +1 (212) 555-0142", [("phone", "+1 (212) 555-0142")]),
        ("lot 212-555-0142", []),
    ],
)
def test_filters_matches_by_validators_and_context(text, expected):
    assert found(text) == expected


def test_context_words_raise_or_lower_score():
    scores = [
        find_pii_spans(f"{word} 10.2.3.4")[0][3]
        for word in ("version", "see", "Server")
    ]
    assert scores == [0.5, 0.6, 0.9]
    assert found("version 10.2.3.4", min_score=0.6) == []


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a@", "+1 ", "@a.a ", "A1", "f:", "0 "]
)
def test_adversarial_texts_take_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 3


def test_span_offsets_use_code_points_in_long_text(spark):
    text = f"😀 {VERY_LONG_TEXT} jo@example.org"
    (row,) = (
        documents(spark, [(1, text)])
        .select(detect_pii("text").alias("spans"))
        .collect()
    )
    assert [tuple(span)[:3] for span in row.spans] == [
        ("email", len(text) - 14, len(text))
    ]


def test_redacts_overlapping_spans_once(spark):
    rows = [
        (1, "é 4111111111111111@example.org or +44 20 7946 0958!"),
        (2, None),
        (3, ""),
    ]
    texts = [
        row[0] for row in documents(spark, rows).select(redact_pii("text")).collect()
    ]
    assert texts == ["é <EMAIL> or <PHONE>!", None, ""]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [row[0] for row in odd_docs.select(detect_pii("text")).collect()] == [
        []
    ] * 12
    assert no_docs.select(detect_pii("text")).collect() == []
