"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

from tests.llm.support import (
    column,
    make_corpus,
    collect_sorted,
    make_edge_case_corpus,
    get_executed_plan,
)
from upkeep.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)

CARD = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_spans_by_regex(text: str) -> list[dict]:
    """Find spans of the base PII kinds, using one full-text regex scan per kind."""

    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_terms = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "card":
            return (
                13 <= len(digits) <= 19
                and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
            )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_anchor_expansion_matches_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..+- ()aZ_%é٣🔧İ\n0179",
        "256",
        "0255",
        "1.2.",
        "b.c",
        "555-",
        "+44 20",
        CARD,
        "tel",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    expected = [find_spans_by_regex(text) for text in texts]
    assert {span["kind"] for spans in expected for span in spans} == set(BASE_KINDS)
    actual = column(find_personal_data(make_corpus(spark, texts)), "spans")
    assert [
        [span for span in spans if span["kind"] in BASE_KINDS] for spans in actual
    ] == expected


def test_redacts_exact_span_for_each_pii_kind(spark):
    cases = {
        "é jo.b+x@mail.example.com.": "é [EMAIL].",
        "from 192.0.2.17, not 192.0.2.256": "from [IP], not 192.0.2.256",
        "paid 4111-1111-1111-1111.": "paid [CARD].",
        "call +1 (202) 555-0143!": "call [PHONE]!",
        f"192.0.2.17 {CARD}": "[IP] [ADJOINING_CARD]",
        f"+1 (202) 555-0143 {CARD}": "[ADJOINING_PHONE] [ADJOINING_CARD]",
        "Tel.: (020) 7946 0018 or": "Tel.: [LOCAL_PHONE] or",
        "write jo [at] example [dot] com now": "write [SPELLED_EMAIL] now",
        "host 2001:db8::8a2e:370 is up": "host [IPV6] is up",
        "at 221B Invented Baker Street, then": "at [STREET_ADDRESS], then",
        "ftp://jo:hush@localhost/x": "ftp://[URL_LOGIN]@localhost/x",
        "https://jo:hush@example.com/x": "https://[URL_LOGIN]/x",
        "IBAN: GB82 WEST 1234 5698 7654 32 and": "IBAN: [IBAN] and",
        "Account no. 12-345678.": "Account no. [ACCOUNT].",
        "my SSN is 123-45-6789": "my SSN is [SSN]",
        'db_password=made-up-1 TOKEN = "00ff00ff"': 'db_password=[SECRET] TOKEN = "[SECRET]"',
        f"key AKIA{'X' * 16} here": "key [ACCESS_KEY] here",
    }
    redacted = redact_personal_data(make_corpus(spark, cases))
    assert column(redacted, "text") == list(cases.values())
    assert column(redact_personal_data(redacted), "text") == list(cases.values())


def test_no_false_positives_on_text_resembling_pii(spark):
    texts = [
        "@handle, a@b and 3 + 4 at 12:30:45, std::vector, version 1.2.3",
        "4111111111111112 and IBAN GB00 WEST 1234 5698 7654 32",
        "the secret: patience. On account of 12 main roads, hotel 020 7946 0018",
        "https://example.com:8080/a",
    ]
    assert column(find_personal_data(make_corpus(spark, texts)), "spans") == [[]] * 4


def test_scans_repeated_anchors_in_linear_time(spark):
    texts = [
        anchor * 50_000
        for anchor in ("1", "1 ", "a@", "@a.", "+1", ":", "f:", "token=", "http://")
    ]
    assert len(column(find_personal_data(make_corpus(spark, texts)), "spans")) == len(
        texts
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark, "jo@example.com")
    assert list(map(len, column(find_personal_data(docs), "spans"))) == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    expected = [
        {
            **row,
            "text": row["text"] and row["text"].replace("jo@example.com", "[EMAIL]"),
        }
        for row in collect_sorted(docs)
    ]
    assert collect_sorted(redact_personal_data(docs)) == expected
    assert "Exchange" not in get_executed_plan(redact_personal_data(docs))
    assert find_personal_data(docs.limit(0)).count() == 0
