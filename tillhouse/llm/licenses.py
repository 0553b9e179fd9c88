"""Detect licenses using conditional compression.

Text around license keywords forms a candidate block. Each block is compressed once without a dictionary and
once per notice (full license, header or title), using the notice as a raw zstandard dictionary. A notice that
appears in the block, even reworded, improves compression. Notices are ranked by bytes saved, and candidates are
verified by word-level alignment, which gives the exact differences. Only differences within placeholders are
accepted. Any other difference, or a nearby negation or restriction, flags the finding for review.

Rows are scanned independently with no shuffle, so duplicate rows and IDs are safe. Texts are scanned in full
regardless of length, null and empty texts have no findings, and an empty input returns no rows.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.alignment import find_fuzzy_matches
from tillhouse.llm.license_notices import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORD_PATTERN,
    STANDARD_NOTICES,
    Notice,
)

# A candidate notice must save at least this fraction of its estimated compressed size in the block.
MIN_COMPRESSION_SAVING = 0.2

# Fuzzy matching allows one edit per this many words of a notice.
WORDS_PER_EDIT = 5

# Maximum words in a placeholder value, and characters on each side of a notice to check for qualifiers.
VARIABLE_WORDS = 12
CONTEXT_CHARS = 400

# Words that qualify a notice in the same sentence, and phrases that restrict it in the following sentences.
QUALIFIERS = re.compile(
    r"n['’]t\b|\b(?:not?|non|never|nor|cannot|without|except|unless|but|only|solely|formerly|previously|provided"
    r"|commercial|noncommercial|personal|private|research|academic|educational|evaluation|exception|additional)\b",
    re.IGNORECASE,
)
ADDITIONAL_RESTRICTIONS = re.compile(
    r"\b(?:(?:may|must|shall|can|do)\W*not|not\W+(?:be|for)|(?:non)?commercial\w*|prohibit\w*|forbid\w*|shall\W+be"
    r"|only\W+(?:for|if)|use\W+only|(?:additional|further)\W+(?:term|condition|restriction)s?|exception|clause)\b",
    re.IGNORECASE,
)

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_VARIABLE_PART = re.compile(r"(<[^<>]*>|\[[^\[\]]*\])")
_SENTENCE_END = re.compile(r"[.!?](?!\w)|\n\W*\n|\n(?=\W*[A-Z])|\*/|-->")
_IDENTIFIER = r"[A-Za-z0-9](?:[\w.-]*\w)?\+?"
_TAG = re.compile(
    rf"""(?:(SPDX-License-Identifier)|\blicen[cs]e)["']? *[:=][ ("']*"""
    rf"({_IDENTIFIER}(?:[ )]+(?:AND|OR|WITH)[ (]+{_IDENTIFIER})*)",
    re.IGNORECASE,
)
_FINDINGS_SCHEMA = """array<struct<
    license: string, kind: string, status: string, start: bigint, end: bigint, saved_bytes: bigint,
    missing: string, added: string
>>"""


class Finding(NamedTuple):
    """A notice matched at code point offsets [`start`, `end`), with its `missing` and `added` words.

    `status` is 'exact', 'filled' if only placeholders differ, or 'altered' if the meaning may have changed.
    """

    license: str
    kind: str
    status: str
    start: int
    end: int
    saved_bytes: int
    missing: str
    added: str


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _tokenize(text: str) -> list[str]:
    return list(map(_normalize_word, _WORD.findall(text)))


class Template:
    """A tokenized notice with a mask marking its placeholder words."""

    def __init__(self, notice: Notice):
        self.notice = notice
        parts = [_tokenize(part) for part in _VARIABLE_PART.split(notice.wording)]
        self.words = [word for part in parts for word in part]
        self.variable = [
            index % 2 == 1 for index, part in enumerate(parts) for _ in part
        ]
        self.text = " ".join(self.words)

    def confirm(
        self, block: Sequence[re.Match], words: Sequence[str], saved_bytes: int
    ) -> Iterator[tuple[int, Finding]]:
        """Yield (cost, finding) for each match in the block, where cost is edits minus matching words."""
        for start, end in find_fuzzy_matches(
            self.words, words, len(self.words) // WORDS_PER_EDIT
        ):
            matched = words[start:end]
            missing = []
            added = []
            is_unaltered = self.notice.kind != "opening"
            opcodes = (
                []
                if matched == self.words
                else SequenceMatcher(None, self.words, matched, False).get_opcodes()
            )
            for op, template_start, template_end, *match_bounds in opcodes:
                if op != "equal":
                    missing += self.words[template_start:template_end]
                    added += matched[slice(*match_bounds)]
                    is_unaltered = is_unaltered and self._fills_variable(
                        template_start, template_end, matched[slice(*match_bounds)]
                    )
            status = "altered" if not is_unaltered else "filled" if opcodes else "exact"
            span = (block[start].start(), block[end - 1].end())
            differences = map(" ".join, (missing, added))
            cost = (
                0 if is_unaltered else max(len(missing), len(added)) + len(missing)
            ) - len(self.words)
            yield cost, Finding(
                self.notice.license,
                self.notice.kind,
                status,
                *span,
                saved_bytes,
                *differences,
            )

    def _fills_variable(self, start: int, end: int, words: Sequence[str]) -> bool:
        in_placeholder = (
            all(self.variable[start:end])
            if start < end
            else any(self.variable[max(start - 1, 0) : end + 1])
        )
        value = " ".join(words)
        restriction = QUALIFIERS.search(value) or ADDITIONAL_RESTRICTIONS.search(value)
        return in_placeholder and len(words) <= VARIABLE_WORDS and not restriction


class _TemplateBucket:
    """Templates of similar length that are matched against the same candidate blocks."""

    def __init__(self, templates: Iterable[Template], keyword_pattern: re.Pattern):
        self.templates = list(templates)
        texts = [template.text for template in self.templates]
        self.table_log = max(max(map(len, texts)).bit_length(), 10)
        self.plain, self.primed = self._compressor(None), [
            self._compressor(f" {text} ".encode()) for text in texts
        ]
        # Double the margin a notice needs, to allow for comment markers, indentation and inserted words.
        self.margin = 2 * max(
            len(segment) for text in texts for segment in keyword_pattern.split(text)
        )
        self.step = 2 * max(len(template.words) for template in self.templates)
        self.least_cues = min(len(keyword_pattern.findall(text)) for text in texts) / 2

    def _compressor(self, dictionary: bytes | None) -> zstandard.ZstdCompressor:
        # Size the tables to the notices for speed. Only optimal parsing guarantees that a match saves bytes.
        params = zstandard.ZstdCompressionParameters(
            window_log=self.table_log + 7,
            hash_log=self.table_log,
            chain_log=self.table_log,
            search_log=4,
            min_match=4,
            target_length=32,
            strategy=zstandard.STRATEGY_BTULTRA,
        )
        dict_data = dictionary and zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)

    def blocks(
        self, text: str, keyword_matches: Sequence[re.Match]
    ) -> Iterator[list[re.Match]]:
        """Yield the words of regions with enough keywords. Long regions use overlapping blocks to run in linear time."""
        regions = []
        for match in keyword_matches:
            start = max(match.start() - self.margin, 0)
            count = 0
            if regions and start <= regions[-1][1]:
                start, _, count = regions.pop()
            regions.append((start, match.end() + self.margin, count + 1))
        for start, end, count in regions:
            if count >= self.least_cues:
                words = list(_WORD.finditer(text, start, end))
                for offset in range(0, max(len(words) - self.step, 1), self.step):
                    yield words[offset : offset + 2 * self.step]

    def winners(self, words: Sequence[str]) -> list[tuple[int, Template]]:
        """Return (bytes saved, template) for templates that meet the savings threshold, largest saving first."""
        block = " ".join(words).encode()
        baseline_size = len(self.plain.compress(block))
        min_saving_per_char = MIN_COMPRESSION_SAVING * min(
            baseline_size / max(len(block), 1), 1
        )
        savings = [
            baseline_size - len(compressor.compress(block))
            for compressor in self.primed
        ]
        candidates = [
            (saved, template)
            for saved, template in zip(savings, self.templates)
            if saved >= min_saving_per_char * len(template.text)
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])


class LicenseScanner:
    """Scans individual texts for the given notices, each of which must contain a match for `keyword_pattern`."""

    def __init__(
        self,
        notices: Sequence[Notice] = STANDARD_NOTICES,
        keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    ):
        self.cues = re.compile(keyword_pattern, re.IGNORECASE)
        self.templates = sorted(
            map(Template, notices), key=lambda template: len(template.words)
        )
        if not notices or not all(
            self.cues.search(template.text) for template in self.templates
        ):
            raise ValueError("there must be notices, and each must hold a cue")
        by_length = groupby(
            self.templates,
            lambda template: (len(template.words) // 8).bit_length() // 3,
        )
        self.shelves = [
            _TemplateBucket(templates, self.cues) for _, templates in by_length
        ]
        self.identifiers = {
            notice.license.lower(): notice.license for notice in notices
        }

    def scan(self, text: str) -> list[Finding]:
        """Return findings in text order. Longer notices are matched first, and unaltered terms are not rescanned."""
        keyword_matches, scored_findings, resolved = (
            list(self.cues.finditer(text)),
            [],
            np.zeros(len(text), bool),
        )
        for bucket in reversed(self.shelves):
            for block in bucket.blocks(text, keyword_matches):
                words = [_normalize_word(word[0]) for word in block]
                for saved_bytes, template in bucket.winners(words):
                    for cost, finding in list(
                        template.confirm(block, words, saved_bytes)
                    ):
                        scored_findings.append((cost, finding))
                        if finding.kind == "terms" and finding.status != "altered":
                            span = range(finding.start, finding.end)
                            words = [
                                "" if match.start() in span else word
                                for match, word in zip(block, words)
                            ]
                            resolved[finding.start : finding.end] = True
            keyword_matches = [
                match for match in keyword_matches if not resolved[match.start()]
            ]
        return self.settle(text, scored_findings)

    def settle(
        self, text: str, scored_findings: Iterable[tuple[int, Finding]]
    ) -> list[Finding]:
        """Keep the best of any overlapping findings and tags, then check each one's context for qualifiers."""
        selected, covered = [], np.zeros(len(text), bool)
        for finding in [
            *(finding for _, finding in sorted(scored_findings)),
            *self._tags(text),
        ]:
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                selected.append(finding)
        selected.sort(key=lambda finding: finding.start)
        results = []
        for previous, finding, following in zip(
            [None, *selected], selected, [*selected[1:], None]
        ):
            context_start = max(
                finding.start - CONTEXT_CHARS, previous.end if previous else 0
            )
            context_end = min(
                finding.end + CONTEXT_CHARS, following.start if following else len(text)
            )
            precedes_terms = (
                following
                and following.kind == "terms"
                and not _WORD.search(text, finding.end, context_end)
            )
            # Directly before license terms, "All rights reserved" is just the end of the copyright line.
            if not (precedes_terms and finding.license == ALL_RIGHTS_RESERVED):
                results.append(
                    _apply_context_qualifiers(
                        finding,
                        text[context_start : finding.start + 1],
                        text[finding.end : context_end],
                    )
                )
        return results

    def _tags(self, text: str) -> Iterator[Finding]:
        """Yield a finding per identifier in each SPDX expression. After a plain "License:", the first must be known."""
        for tag in _TAG.finditer(text):
            for index, match in enumerate(
                list(re.compile(_IDENTIFIER).finditer(text, *tag.span(2)))[::2]
            ):
                known_id = self.identifiers.get(
                    re.sub(r"(-only|-or-later|\+)$", "", match[0].lower())
                )
                if not (known_id or index or tag[1]):
                    break
                yield Finding(
                    known_id or match[0],
                    "tag",
                    "exact" if known_id else "altered",
                    *match.span(),
                    0,
                    "",
                    "",
                )


def _apply_context_qualifiers(finding: Finding, before: str, after: str) -> Finding:
    """Mark the finding as altered if its context qualifies it. `before` includes the finding's first character."""
    prefix, (suffix, *next_sentences) = _SENTENCE_END.split(before)[-1][
        :-1
    ], _SENTENCE_END.split(after)
    if finding.kind == "tag":
        prefix = ""
        suffix = re.split("[\n\"']", suffix)[0]
    qualifiers = [
        *filter(QUALIFIERS.search, [prefix, suffix]),
        *filter(ADDITIONAL_RESTRICTIONS.search, [suffix, *next_sentences]),
    ]
    if (
        not qualifiers
        or finding.license == ALL_RIGHTS_RESERVED
        and not QUALIFIERS.search(prefix)
    ):
        return finding
    added = _tokenize(" ".join([finding.added, *dict.fromkeys(qualifiers)]))
    return finding._replace(status="altered", added=" ".join(added))


def license_findings(
    text: Column,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> Column:
    """Return an array column with every `Finding` in the full text."""
    return_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def scan_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(notices, keyword_pattern)
        for texts in batches:
            keyword_mask = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            ).to_pylist()
            yield pa.array(
                [
                    scanner.scan(text.as_py()) if has_keyword else []
                    for text, has_keyword in zip(texts, keyword_mask)
                ],
                arrow_type,
            )

    return scan_licenses(text)


def license_report(
    documents: DataFrame,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return each document's confirmed `licenses`, a `needs_review` flag for altered notices, and its `findings`."""
    confirmed_sql = "filter(findings, finding -> finding.status != 'altered').license"
    return documents.select(
        "doc_id",
        license_findings(F.col("text"), notices, keyword_pattern).alias("findings"),
    ).selectExpr(
        "doc_id",
        f"array_join(sort_array(array_distinct({confirmed_sql})), ',') AS licenses",
        "array_contains(findings.status, 'altered') AS needs_review",
        "findings",
    )
