"""PII detection and redaction: match candidate spans, validate them and score them by context.

Every pattern runs in linear time on any input.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deedmill.llm.texts import to_valid_utf8

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.1

# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release build order invoice serial isbn sku tracking".split()
)
_WORD_RE = re.compile(r"[^\W\d_]+")
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII."""

    kind: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    """Base score before context adjustments. Below ``MIN_SCORE``, a span needs a context word."""
    context: frozenset[str]


def _regex_finder(pattern: str) -> SpanFinder:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by expanding left from each ``@``; a forward search would be quadratic."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        at_index, end = domain.span()
        start = search_start + len(
            text[search_start:at_index].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < at_index:
            yield start, end
        search_start = end if start < at_index else at_index


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming trailing groups that belong to the following text."""
    for match in _IBAN_RE.finditer(text):
        groups = match[0].split(" ")
        while len(groups) > 1 and not passes_mod97("".join(groups)):
            groups.pop()
        yield match.start(), match.start() + len(" ".join(groups))


def _find_ipv6_addresses(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _IPV6_RE.finditer(text if _IPV6_PREFILTER_RE.search(text) else "")
    )


def _extract_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def passes_luhn(span: str) -> bool:
    """Return whether the digits in a span pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(span))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(span: str) -> bool:
    """Return whether a span has a valid IBAN length and ISO 7064 check digits."""
    compact = span.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def _is_valid_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Patterns start with a character class followed by a lookbehind, which Python scans for fastest.
_IBAN_RE = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
    r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
)
_IPV6_PREFILTER_RE = re.compile(r":[0-9A-Fa-f]{0,4}:")
_IPV6_RE = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_PHONE_CONTEXT_WORDS = _word_set(
    "phone telephone tel call mobile cell fax telefon téléphone teléfono"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        bool,
        0.8,
        _word_set("email mail contact courriel correo"),
    ),
    Recognizer(
        "ip",
        _regex_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _word_set("ip host server client address login"),
    ),
    Recognizer(
        "card",
        _regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        lambda span: 14 <= len(_extract_digits(span)) <= 19 and passes_luhn(span),
        0.7,
        _word_set("card credit debit visa mastercard amex karte carte tarjeta"),
    ),
    Recognizer(
        "phone",
        _regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda span: 10 <= len(_extract_digits(span)) <= 15,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod97,
        0.8,
        _word_set("iban bank account konto compte"),
    ),
    Recognizer(
        "ipv6",
        _find_ipv6_addresses,
        _is_ipv6,
        0.6,
        _word_set("ip ipv host server address"),
    ),
    Recognizer(
        "ssn",
        _regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_valid_ssn,
        0.4,
        _word_set("ssn social security taxpayer"),
    ),
    Recognizer(
        "local_phone",
        _regex_finder(
            r"[(2-9](?<![\w+(.-].)(?<![0-9] .)"
            r"(?:(?<=\()[2-9][0-9]{2}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        lambda span: _extract_digits(span)[3] not in "01",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(text: str | Column, min_score: float = MIN_SCORE) -> Column:
    """Return a text's PII spans as an array of ``kind``, ``start``, ``end``, ``score`` structs.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start,
    then by ``RECOGNIZERS`` order. Spans of the same kind never overlap; spans of different kinds
    may. A candidate that fails validation is dropped, and its substrings are not retried. Null and
    empty texts have no spans.

    Within ``CONTEXT_CHARACTERS`` of a span, a word such as "card" raises its score by
    ``CONTEXT_BOOST`` and one such as "invoice" lowers it by ``CONTEXT_PENALTY``. At the default
    ``min_score``, context changes the outcome only for social security and local phone numbers,
    whose format alone is too ambiguous.
    """

    def find(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(value.as_py(), min_score) for value in texts], _SPANS_TYPE
        )

    return_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return F.arrow_udf(find, return_type)(to_valid_utf8(text))


def redact_pii(text: str | Column, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``; overlapping spans share one."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(value.as_py(), min_score) for value in texts], pa.string()
        )

    return F.when(F.isnotnull(text), F.arrow_udf(redact, "string")(to_valid_utf8(text)))


def find_pii_spans(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int, float]]:
    """Return the PII spans in a single string. See ``detect_pii`` for details."""
    spans = [
        (recognizer.kind, start, end, _score_span(recognizer, text, start, end))
        for recognizer in RECOGNIZERS
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    ]
    return sorted(
        (span for span in spans if span[3] >= min_score), key=lambda span: span[1]
    )


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
    context_words = set(
        _WORD_RE.findall(
            f"{left_context} {text[end : end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    adjustment = CONTEXT_BOOST * bool(
        context_words & recognizer.context
    ) - CONTEXT_PENALTY * bool(context_words & _NEGATIVE_CONTEXT_WORDS)
    return round(min(1.0, recognizer.score + adjustment), 2)


def _redact_text(text: str, min_score: float) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in find_pii_spans(text, min_score):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
