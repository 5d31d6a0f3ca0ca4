"""Detect and redact personal data (PII) by anchor expansion.

One Aho-Corasick pass over a text finds every anchor: at-signs, plus signs, digits, URL schemes and
keywords. At each anchor, the parsers registered for it expand to the value's boundaries and
validate it. Text without anchors is never parsed.

Matches of the same kind are leftmost-first and non-overlapping. A candidate that fails validation
still consumes its text. Spans of different kinds may overlap.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from upkeep.llm.scanning import select_corpus_texts, apply_text_udf, scan_texts

Span = tuple[str, int, int]

# Takes the text, the anchor's start and end offsets, and the earliest offset a match may start at.
Expander = Callable[[str, int, int, int], tuple[int, int] | None]

_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_KEYWORD_SUFFIX = (
    r"(?i:\.? ?(?:number|no\.?|nr\.?|id)?(?: is)?)[ \t]{0,3}[:=#]?[ \t]{0,3}"
)
_STREET_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Z]?(?: (?:[A-Z][a-z]+|[0-9]+[a-z]{2})){1,3}\Z"
)
_MAX_STREET_LENGTH = 80


@dataclass(frozen=True)
class Parser:
    """Detection rule for one kind of PII. ``anchors`` are lowercase and match in any case."""

    kind: str
    anchors: Sequence[str]
    expand: Expander
    is_valid: Callable[[str], bool] = bool


def _make_prefix_expander(pattern: str) -> Expander:
    """Build an expander for values that start with the anchor."""
    regex = re.compile(pattern)

    def expand(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
        match = regex.match(text, start)
        return match and match.span()

    return expand


def _make_keyword_expander(pattern: str) -> Expander:
    """Build an expander that captures group 1 of ``pattern`` after a standalone keyword anchor."""
    regex = re.compile(pattern)

    def expand(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
        match = None if text[start - 1 : start].isalnum() else regex.match(text, end)
        return match and match.span(1)

    return expand


def _make_infix_expander(prefix_chars: str, pattern: str, least: int = 1) -> Expander:
    """Build an expander for ``least`` or more ``prefix_chars``, the anchor, then ``pattern``."""
    regex = re.compile(pattern)

    def expand(text: str, start: int, end: int, floor: int) -> tuple[int, int] | None:
        if not (match := regex.match(text, end)):
            return None
        span_start = start
        while span_start > floor and text[span_start - 1] in prefix_chars:
            span_start -= 1
        return (span_start, match.end()) if start - span_start >= least else None

    return expand


def _expand_street_address(
    text: str, start: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Expand a capitalised suffix such as Road to include the house number and street name."""
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    match = _STREET_PREFIX.search(text, max(floor, start - _MAX_STREET_LENGTH), start)
    return match and (match.start(), end)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


PARSERS = (
    Parser(
        "email",
        ["@"],
        _make_infix_expander(
            _EMAIL_LOCAL_CHARS, r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    Parser(
        "ip",
        string.digits,
        _make_prefix_expander(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    Parser(
        "card", string.digits, _make_prefix_expander(r"[0-9](?:[ -]?[0-9])+"), _is_card
    ),
    Parser(
        "phone", ["+"], _make_prefix_expander(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone
    ),
    # The greedy card and phone patterns above fail validation when other digits are adjacent, so
    # these stricter patterns stop at the end of the number.
    Parser(
        "adjoining_card",
        string.digits,
        _make_prefix_expander(
            r"(?<![\w.])(?:[0-9]{13,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})\b"
        ),
        _is_card,
    ),
    Parser(
        "adjoining_phone",
        ["+"],
        _make_prefix_expander(
            r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}\b"
        ),
        _is_phone,
    ),
    Parser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_expander(_KEYWORD_SUFFIX + r"(\(?[0-9][ ().0-9-]{7,20}[0-9])"),
        _is_phone,
    ),
    Parser(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) "],
        _make_infix_expander(
            _EMAIL_LOCAL_CHARS,
            r"(?i)[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+",
        ),
    ),
    Parser(
        "ipv6",
        [":"],
        _make_infix_expander(string.hexdigits, r"[0-9A-Fa-f:]++", least=0),
        _is_ipv6,
    ),
    Parser(
        "street_address",
        [
            " street",
            " st",
            " avenue",
            " ave",
            " road",
            " rd",
            " boulevard",
            " lane",
            " drive",
        ],
        _expand_street_address,
    ),
    Parser(
        "url_login",
        [
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "postgresql://",
            "mysql://",
        ],
        _make_keyword_expander(r"([^\s/:@]++:[^\s/@]++)@"),
    ),
    Parser(
        "iban",
        ["iban", "account"],
        _make_keyword_expander(
            _KEYWORD_SUFFIX
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        _is_iban,
    ),
    Parser(
        "account",
        ["account", "acct"],
        _make_keyword_expander(_KEYWORD_SUFFIX + r"([0-9](?:-?[0-9]){5,19})\b"),
    ),
    Parser(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_expander(
            _KEYWORD_SUFFIX
            + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?[0-9]{4})\b"
        ),
    ),
    Parser(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
        _make_keyword_expander(
            r"""["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"',;]{6,}+)"""
        ),
        lambda value: not value.rstrip(".!?)").isalpha() and not value.startswith("["),
    ),
    Parser("access_key", ["akia"], _make_prefix_expander(r"\bAKIA[A-Z0-9]{16}\b")),
)

KINDS = tuple(parser.kind for parser in PARSERS)

# Kinds recognised by format alone. Identical spans from other kinds are dropped as duplicates.
BASE_KINDS = KINDS[:4]


def find_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, ordered by parser and then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Null and empty
    texts have no spans, and long texts are never truncated. Duplicate rows and null ids each
    produce a row, other columns are ignored, and empty input gives an empty result.
    """
    return scan_texts(
        select_corpus_texts(docs),
        lambda texts: {"spans": [spans for _, spans in _scan(texts, parsers)]},
        "spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest span (the longest on a
    tie). Null texts, texts without PII and all other columns are unchanged. No rows are dropped or
    merged, and there is no shuffle.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact_spans(text, spans) if spans else None
            for text, spans in _scan(texts, parsers)
        ]

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
    )


def _scan(
    texts: pa.Array, parsers: Sequence[Parser]
) -> Iterator[tuple[str, list[Span]]]:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for parser in parsers for anchor in parser.anchors}:
        anchor_parsers = [
            (i, parser)
            for i, parser in enumerate(parsers)
            if anchor in list(parser.anchors)
        ]
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()

    for text, lowered in zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist()):
        min_starts, matches = [0] * len(parsers), []
        for last_index, (anchor_length, anchor_parsers) in automaton.iter(lowered):
            start = last_index + 1 - anchor_length
            for parser_index, parser in anchor_parsers:
                if start < min_starts[parser_index]:
                    continue
                if bounds := parser.expand(
                    text, start, last_index + 1, min_starts[parser_index]
                ):
                    min_starts[parser_index] = bounds[1]
                    if parser.is_valid(text[slice(*bounds)]):
                        matches.append((parser_index, bounds))
        yield text, _deduplicate_spans(sorted(matches), parsers)


def _deduplicate_spans(matches: list, parsers: Sequence[Parser]) -> list[Span]:
    spans, seen = [], set()
    for parser_index, bounds in matches:
        if parsers[parser_index].kind in BASE_KINDS or bounds not in seen:
            spans.append((parsers[parser_index].kind, *bounds))
        seen.add(bounds)
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
