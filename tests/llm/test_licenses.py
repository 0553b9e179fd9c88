"""Test license detection on notices embedded in synthetic text, both verbatim and with fictional edits."""

import random
import re
import textwrap

import pytest

from tests.llm.corpus import documents, prose
from tests.support import to_multiset, final_plan
from tillhouse.llm import licenses
from tillhouse.llm.alignment import edit_distances_by_end
from tillhouse.llm.license_notices import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORD_PATTERN,
    STANDARD_NOTICES,
    Notice,
)
from tillhouse.llm.licenses import LicenseScanner, license_report

FULL_LICENSE_TEXTS = {
    notice.license: notice.wording
    for notice in sorted(STANDARD_NOTICES, key=lambda notice: len(notice.wording))
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def scan_findings(scanner, text):
    return [
        (finding.license, finding.status, finding.missing, finding.added)
        for finding in scanner.scan(text)
    ]


def test_edit_distances_match_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(200):
        pattern = rng.choices("abc", k=rng.randint(1, 80))
        tokens = rng.choices("abcd", k=rng.randint(0, 60))
        row = [0] * (len(tokens) + 1)
        for pattern_token in pattern:
            prev_row, row = row, [row[0] + 1]
            for i, token in enumerate(tokens):
                row.append(
                    min(
                        row[-1] + 1,
                        prev_row[i + 1] + 1,
                        prev_row[i] + (token != pattern_token),
                    )
                )
        assert edit_distances_by_end(pattern, tokens) == row


def test_detects_each_notice_at_correct_offsets(scanner):
    for i, notice in enumerate(
        notice for notice in STANDARD_NOTICES if notice.kind != "opening"
    ):
        prefix = prose(i % 90, i) + " 😀 "
        notice_text = re.sub(r"\W+$", "", notice.wording)
        (finding,) = scanner.scan(prefix + notice_text + ".\n" + prose(i % 70, -i))
        assert finding[:5] == (
            notice.license,
            notice.kind,
            "exact",
            len(prefix),
            len(prefix + notice_text),
        )


def test_keyword_and_compression_prefilters_match_exhaustive_alignment(scanner):
    def perturb_non_keyword(match):
        return match[0] if match[1] or rng.random() > 0.03 else "other"

    rng = random.Random(2)
    for i, notice in enumerate(STANDARD_NOTICES[::3]):
        perturbed_text = re.sub(
            rf"(?i)({LICENSE_KEYWORD_PATTERN})\w*|\w+",
            perturb_non_keyword,
            notice.wording,
        )
        text = f"{prose(30, i)} {perturbed_text}.\n{prose(30, -i)}"
        word_matches, tokens = list(licenses._WORD.finditer(text)), licenses._tokenize(
            text
        )
        candidates = [
            finding
            for template in scanner.templates
            for finding in template.confirm(word_matches, tokens, 0)
        ]
        assert [
            finding._replace(saved_bytes=0) for finding in scanner.scan(text)
        ] == scanner.settle(text, candidates)


@pytest.mark.parametrize(
    "name", ["MIT", "BSD-3-Clause", "LGPL-2.0", "LGPL-2.1", "GPL-2.0"]
)
def test_embedded_license_has_highest_compression_savings(scanner, name):
    tokens = licenses._tokenize(prose(40, 1) + " " + FULL_LICENSE_TEXTS[name])
    candidates = [
        candidate
        for template_group in scanner.shelves
        for candidate in template_group.winners(tokens)[:1]
    ]
    assert max(candidates, key=lambda candidate: candidate[0])[1].notice.license == name


def test_ignores_comment_markers_case_and_line_breaks(scanner):
    header = textwrap.indent(
        textwrap.fill(" ".join(FULL_LICENSE_TEXTS["ISC"].upper().split()), 30),
        "    // ",
    )
    assert scan_findings(scanner, header) == [("ISC", "exact", "", "")]


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause"])
def test_allows_custom_copyright_holders_and_numbering(scanner, name):
    filled_text = re.sub(
        "<[^>]*>", "Norva Ltd", re.sub(r"<\d.>", "*", FULL_LICENSE_TEXTS[name])
    )
    (finding,) = scanner.scan(
        f"Copyright 2020 Norva Ltd.\nAll rights reserved.\n\n{filled_text}"
    )
    assert (finding.license, finding.status) == (name, "filled")


def test_flags_altered_text_and_reports_differences(scanner):
    diffs_by_replacement = {
        ("any person", "any party"): ("person", "party"),
        ("and/or", "but not"): ("and or", "but not"),
        ("shall be included", "shall never be included"): ("", "never"),
        ("AUTHORS OR", "NOT EVEN"): ("authors or", "not even"),
    }
    for replacement, expected_diff in diffs_by_replacement.items():
        assert scan_findings(
            scanner, FULL_LICENSE_TEXTS["MIT"].replace(*replacement)
        ) == [("MIT", "altered", *expected_diff)]
    altered_gpl = FULL_LICENSE_TEXTS["GPL-3.0"].replace("30 days", "3 days")
    assert scan_findings(scanner, altered_gpl) == [("GPL-3.0", "altered", "30", "3")]
    assert scan_findings(scanner, "under the Apache License, Version 1.1") == [
        ("Apache-2.0", "altered", "2.0", "1.1")
    ]
    assert [
        finding[:3] for finding in scanner.scan(FULL_LICENSE_TEXTS["MIT"][:300])
    ] == [("MIT", "opening", "altered")]
    assert (
        scan_findings(scanner, "Her driving license permits software under the table.")
        == []
    )


def test_detects_negations_and_restrictions_in_surrounding_text(scanner):
    restriction = "It may not be used for commercial purposes"
    additions_by_text = {
        "This is not licensed under the MIT License": "this is not",
        "This isn't licensed under the MIT License": "this isn t",
        "Licensed under the MIT License for non-commercial use only.": "for non commercial use only",
        f"{FULL_LICENSE_TEXTS['MIT']}\n\n{restriction}.": restriction.lower(),
    }
    for text, added_words in additions_by_text.items():
        assert scan_findings(scanner, text) == [("MIT", "altered", "", added_words)]
    for text in (
        "Is it secret? No.\nReleased under the MIT Licence. No es así.",
        "no\nLicensed under the MIT License",
    ):
        assert scan_findings(scanner, text) == [("MIT", "exact", "", "")]


def test_parses_license_tags_as_full_expressions(scanner):
    expected = {
        "// SPDX-License-Identifier: (MIT AND GPL-3.0-only)\nif not x": [
            ("MIT", "exact"),
            ("GPL-3.0", "exact"),
        ],
        "SPDX-License-Identifier: GPL-2.0+ WITH Own-note": [
            ("GPL-2.0", "exact"),
            ("Own-note", "altered"),
        ],
        'License: MIT\n{"license": "isc", "private": true}': [
            ("MIT", "exact"),
            ("ISC", "exact"),
        ],
        "License: MIT, for research only": [("MIT", "altered")],
        "Driving license: none": [],
    }
    assert {
        text: [finding[:2] for finding in scan_findings(scanner, text)]
        for text in expected
    } == expected


def test_detects_adjacent_and_repeated_notices(scanner):
    findings = scanner.scan(
        "Licensed under CC BY-NC-SA 4.0. Released under CC BY 4.0. All rights reserved. "
        * 40
    )
    assert [finding.license for finding in findings] == [
        "CC-BY-NC-SA-4.0",
        "CC-BY-4.0",
        ALL_RIGHTS_RESERVED,
    ] * 40


def test_rejects_notice_without_license_keyword():
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner([Notice("own", "do whatever you like")])


def test_handles_edge_case_rows(spark):
    dual_license = "Under the MIT License or under the ISC License."
    long_text = prose(200_000, 1) + " All rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (None, dual_license),
        (None, dual_license),
        (3, long_text),
        (4, "not released under the MIT License"),
    ]
    report_df = license_report(documents(spark, rows, clashing=["findings"]))
    assert "Exchange" not in final_plan(report_df)
    expected = [
        (1, "", False),
        (2, "", False),
        *[(None, "ISC,MIT", False)] * 2,
        (3, ALL_RIGHTS_RESERVED, False),
    ]
    assert to_multiset(report_df.drop("findings")) == to_multiset(
        [*expected, (4, "", True)]
    )
    assert license_report(documents(spark, [])).collect() == []
