"""Tests for license detection. The altered notices and the custom license are synthetic."""

import random
import textwrap

from tests.llm.support import (
    column,
    make_corpus,
    collect_sorted,
    make_edge_case_corpus,
    get_executed_plan,
    generate_prose,
)
from upkeep.llm.license_templates import TEMPLATES
from upkeep.llm.licenses import scan_licenses

MIT = "Released under the MIT License"
FILLER = generate_prose(random.Random(1), 300)


def test_uniquely_identifies_each_template_in_wrapped_comment(spark):
    comments = (
        "\n# ".join(textwrap.wrap(notice.upper(), 40)) for _, notice in TEMPLATES
    )
    docs = make_corpus(
        spark, [f"{FILLER}\n# {comment}\n{FILLER}" for comment in comments]
    )
    for (name, _), findings in zip(
        TEMPLATES, column(scan_licenses(docs), "findings"), strict=True
    ):
        assert [(finding["license"], finding["verdict"]) for finding in findings] == [
            (name, "exact")
        ]
        assert findings[0]["bytes_saved"] > 0


def test_detects_notice_regardless_of_surrounding_text_length(spark):
    fillers = [
        generate_prose(random.Random(size), size) for size in (0, 2, 5, 9, 20, 40)
    ]
    docs = make_corpus(
        spark,
        [f"{text} {notice} {text}" for text in fillers for _, notice in TEMPLATES],
    )
    expected = [[name] for name, _ in TEMPLATES] * len(fillers)
    assert column(scan_licenses(docs), "licenses") == expected


def test_reports_offsets_of_every_notice_in_long_list(spark):
    notices = [MIT, "All rights reserved", "Licensed under CC BY-NC 4.0"] * 40
    text = "🔧 " + ". ".join(notices)
    (row,) = collect_sorted(scan_licenses(make_corpus(spark, [text])))
    assert [
        text[finding["start"] : finding["end"]] for finding in row["findings"]
    ] == notices
    assert row["licenses"] == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]


def test_word_diff_distinguishes_reworded_from_altered_notices(spark):
    grant = dict(reversed(TEMPLATES))["MIT"]
    cases = {
        grant.replace("any person", "anyone"): (
            ["MIT"],
            "reworded",
            ["any", "person"],
            ["anyone"],
        ),
        grant.replace("hereby", "hereby not"): ([], "altered", [], ["not"]),
        "Licensed under the Apache License, Version 1.0": ([], "altered", ["2"], ["1"]),
        "SPDX-License-Identifier: EPL-2.0": ([], "altered", ["apache"], ["epl"]),
        "This is not released under the MIT License": ([], "altered", [], ["not"]),
    }
    for row, expected in zip(
        collect_sorted(scan_licenses(make_corpus(spark, cases))), cases.values()
    ):
        (finding,) = row["findings"]
        assert (
            row["licenses"],
            finding["verdict"],
            finding["missing"],
            finding["added"],
        ) == expected


def test_incidental_mentions_do_not_confirm_a_license(spark):
    texts = [
        "Her driving license was released under the counter.",
        "All human rights matter, and these seats are reserved.",
        "Released under the Frobnitz License.",
        "We have read the GNU Lesser General Public License, version 2.1.",
    ]
    assert column(scan_licenses(make_corpus(spark, texts)), "licenses") == [[]] * 4


def test_custom_template_matches_without_legal_keywords(spark):
    templates = [("House", "Staff may photocopy this on Tuesdays only.")]
    docs = make_corpus(
        spark, [f"{FILLER} staff may photocopy this on Tuesdays only", MIT]
    )
    assert column(scan_licenses(docs, templates), "licenses") == [["House"], []]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark, MIT)
    assert column(scan_licenses(docs), "licenses") == [[]] * 3 + [["MIT"]] * 4
    assert "Exchange" not in get_executed_plan(scan_licenses(docs))
    assert scan_licenses(docs.limit(0)).count() == 0
