"""Test spaced-seed matching against a brute-force comparison of all window pairs."""

from itertools import combinations

import pytest

from tests.llm.corpus import documents, words
from tests.support import to_multiset, table
from tillhouse.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination_report,
    decontaminate,
)

BENCHMARK_SCHEMA = "item_id bigint; text string"
ITEM_WORDS = [f"w{i}é" for i in range(50)]


def replace_words(passage, positions):
    return ["other" if pos in positions else word for pos, word in enumerate(passage)]


def has_overlap_brute_force(doc_words, item_words):
    return any(
        sum(
            0 <= pos + offset < len(doc_words) and doc_words[pos + offset] == word
            for pos, word in window
        )
        >= 11
        for offset in range(-len(item_words), len(doc_words))
        for window in (
            list(enumerate(item_words))[start : start + 13]
            for start in range(len(item_words))
        )
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK_SCHEMA, [(1, " ".join(ITEM_WORDS))])


def test_matches_brute_force_for_all_substitution_patterns(spark, benchmark):
    patterns = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        words(i % 4, i)
        + replace_words(ITEM_WORDS[i % 38 :][:13], positions)
        + words(i % 3, -i)
        for i, positions in enumerate(patterns)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    matched_ids = {
        row.doc_id for row in find_benchmark_overlaps(corpus_df, benchmark).collect()
    }
    assert matched_ids == {
        doc_id
        for doc_id, text in enumerate(texts)
        if has_overlap_brute_force(text, ITEM_WORDS)
    }
    assert len(matched_ids) == 1 + 13 + 78


def test_searches_large_benchmark_in_batches(spark, as_on_large_data):
    passages = [(i, " ".join(words(20, i))) for i in range(12)]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, passages),
        table(spark, BENCHMARK_SCHEMA, passages),
        broadcast_seeds=200,
    )
    assert to_multiset(overlaps_df) == to_multiset(
        [(i, i, 0, 0, 20, 20, True) for i in range(12)]
    )


def test_locates_overlap_at_end_of_long_text(spark, benchmark, only_native):
    text = (
        " ".join(words(100_000, 1))
        + "\n"
        + ", ".join(replace_words(ITEM_WORDS[3:], {5, 12, 19})).upper()
        + "!"
    )
    assert to_multiset(
        find_benchmark_overlaps(documents(spark, [(7, text)]), benchmark)
    ) == to_multiset([(7, 1, 100_000, 3, 47, 44, True)])


def test_substitution_tolerance_scales_with_item_length(spark):
    items = {
        length: [f"w{length}x{pos}" for pos in range(length)] for length in range(1, 14)
    }
    cases = [
        (length, positions)
        for length in items
        for n in range(3)
        for positions in combinations(range(length), n)
    ]
    texts = [
        " ".join(["filler"] * 9 + replace_words(items[length], positions))
        for length, positions in cases
    ]
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(length, " ".join(item)) for length, item in items.items()],
    )
    within_tolerance = [
        len(positions) <= (length >= 7) + (length == 13) for length, positions in cases
    ]
    expected = [
        (doc_id, length, length >= 6)
        for doc_id, (length, _) in enumerate(cases)
        if within_tolerance[doc_id]
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert to_multiset(overlaps_df, "doc_id", "item_id", "telling") == to_multiset(
        expected
    )


def test_flags_questions_and_cjk_items_but_only_counts_embedded_phrases(spark):
    question = "Who wrote the novel Pride and Prejudice"
    chinese_text = "小明有五个苹果，他给了小红两个，请问他现在还剩下几个苹果？"
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            (None, question),
            (None, question),
            (1, chinese_text),
            (2, "yes no"),
            (3, None),
            (4, ""),
        ],
    )
    texts = [
        f"{question}?",
        "题目" + chinese_text[3:].replace("两", "三"),
        "Yes, no!",
        "a yes no question to ask",
        None,
        "",
    ]
    matched_rows = [
        (0, True, 1, 7, 0),
        (1, True, 1, 22, 0),
        (2, True, 1, 2, 0),
        (3, False, 0, 2, 1),
    ]
    unmatched_rows = [(4, False, 0, 0, 0), (5, False, 0, 0, 0)]
    assert to_multiset(
        contamination_report(documents(spark, enumerate(texts)), benchmark_df)
    ) == to_multiset(matched_rows + unmatched_rows)


def test_overlap_count_is_bounded_for_repeated_word(spark):
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [(1, "0 " * 20_000)]),
        table(spark, BENCHMARK_SCHEMA, [(1, "0 " * 200)]),
    )
    assert 0 < overlaps_df.count() < 100


def test_handles_nulls_and_duplicates_and_preserves_columns(spark, benchmark):
    leaked_text = " ".join(ITEM_WORDS)
    clean_rows = [(2, None, None), (3, "clean", "s"), (3, "clean", "s")]
    corpus_df = documents(
        spark,
        [(1, leaked_text), (1, leaked_text), (None, leaked_text), *clean_rows],
        clashing=["words", "item_id"],
    )
    assert to_multiset(decontaminate(corpus_df, benchmark)) == to_multiset(
        [(*row, "mine", "mine") for row in clean_rows]
    )


def test_empty_tables(spark, benchmark):
    assert decontaminate(documents(spark, []), benchmark).collect() == []
    assert (
        decontaminate(
            documents(spark, [(1, " ".join(ITEM_WORDS))]),
            table(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))
