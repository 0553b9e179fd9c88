"""Document-level statistics that distinguish prose from low-quality text in any language with delimited words."""

import unicodedata
from collections import Counter
from itertools import pairwise
from math import log1p
from operator import eq
from typing import NamedTuple

import numpy as np
import zstandard

SENTENCE_PUNCTUATION = ".,;:'"
SENTENCE_TERMINATORS = (".", "!", "?", '"')


class TextStatistics(NamedTuple):
    """Text quality features. Counts are log-scaled and the rest are ratios, so no single text dominates a scale."""

    words: float
    word_length: float
    words_per_line: float
    small_letters: float
    capitals: float
    digits: float
    sentence_marks: float
    symbols: float
    short_words: float
    vocabulary: float
    commonest_word: float
    stutters: float
    repeated_pairs: float
    repeated_lines: float
    finished_lines: float
    compressed: float


def _count_character_categories(text: str) -> Counter:
    """Count characters by category: 'Lu' for uppercase, '.' for sentence punctuation, else the major Unicode category."""
    category_counts = Counter()
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True
    )
    for character, count in zip(map(chr, code_points.tolist()), counts.tolist()):
        category = (
            "."
            if character in SENTENCE_PUNCTUATION
            else unicodedata.category(character)
        )
        category_counts[category if category == "Lu" else category[0]] += count
    return category_counts


def compute_text_statistics(text: str) -> TextStatistics:
    """Compute the statistics of a text in linear time. All values are 0 for an empty text."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    category_counts = _count_character_categories(text)
    encoded = text.encode()
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_characters, n_words, n_lines = (
        max(len(items), 1) for items in (text, words, lines)
    )
    return TextStatistics(
        words=log1p(len(words)),
        word_length=log1p(word_lengths.sum() / n_words),
        words_per_line=log1p(len(words) / n_lines),
        small_letters=category_counts["L"] / n_characters,
        capitals=category_counts["Lu"] / n_characters,
        digits=category_counts["N"] / n_characters,
        sentence_marks=category_counts["."] / n_characters,
        symbols=(category_counts["P"] + category_counts["S"]) / n_characters,
        short_words=np.count_nonzero(word_lengths <= 3) / n_words,
        vocabulary=log1p(len(word_counts)) / log1p(n_words),
        commonest_word=(max(word_counts.values(), default=1) - 1) / n_words,
        stutters=sum(map(eq, words, words[1:])) / n_words,
        repeated_pairs=(n_words - 1 - len(set(pairwise(words)))) / n_words,
        repeated_lines=(len(lines) - len(set(lines))) / n_lines,
        finished_lines=sum(line.endswith(SENTENCE_TERMINATORS) for line in lines)
        / n_lines,
        compressed=min(len(zstandard.compress(encoded, 1)), len(encoded))
        / max(len(encoded), 1),
    )
