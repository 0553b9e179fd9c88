"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at the 1-bits of a fixed mask and ignores those at its 0-bits, so it still
matches when a substitution falls on a 0-bit (Ma, Tromp and Li, 2002). Matching seeds align a benchmark
item with a document, and the spans around these hits are then verified word by word.

Words are lowercased alphanumeric runs, so matching ignores punctuation, case and line breaks. In scripts
written without spaces, each character is a word. Texts and items are never truncated; null and empty ones
never match, and an empty table yields no overlaps. Duplicate rows count once, and rows with the same
`doc_id`, including null, share their overlaps.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import row_hash
from tillhouse.llm.words import text_or_empty
from tillhouse.operators.joins import join_on
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# The benchmark is broadcast in batches sized to this fraction of the smallest heap, with one pass per batch.
BROADCAST_HEAP_FRACTION = 0.125
_BYTES_PER_SEED = 64

# Seed hits within a segment of this many consecutive item words are verified together.
_SEGMENT_WORDS = 32

# Unicode ranges for Thai and Lao, Burmese, Khmer, kana, and CJK ideographs.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD = rf"[[a-z][{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_LETTER}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words that match an item with at most `substitutions` mismatches.

    A shorter item must match in full, with proportionally fewer substitutions, and falls back to the first of the
    `short_masks` guaranteed to detect it. An item with fewer than `telling_words` words may be a common phrase: it
    is reported, but only marks a document as contaminated if the document is at most twice its length. Masks that
    allow false negatives raise a ValueError.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "111010011")
    short_masks: tuple[str, ...] = ("11011", "111", "11", "1")
    telling_words: int = 6

    def __post_init__(self):
        for length in range(1, self.window + 1):
            self.masks_for(length)

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks that guarantee a hit in `length` words (at most `window`) under any allowed substitutions."""
        mismatch_sets = list(
            combinations(range(length), length * self.substitutions // self.window)
        )
        for masks in [
            self.masks,
            *((mask,) for mask in self.short_masks if length < self.window),
        ]:
            placements = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in masks
                for start in range(length - len(mask) + 1)
            ]
            if all(
                any(placement.isdisjoint(mismatches) for placement in placements)
                for mismatches in mismatch_sets
            ):
                return masks
        raise ValueError(f"no mask survives all substitutions in {length} words")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _compute_seed_hashes(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Hash each mask at each position (`place`) in `words`. The hash is null if the mask extends past the end."""
    hash_exprs = [
        f"if(place + {len(mask)} <= size(words), "
        f"xxhash64({int(mask, 2)}, {', '.join(f'words[place + {offset}]' for offset in _mask_offsets(mask))}), NULL)"
        for mask in masks
    ]
    positions = texts.selectExpr("*", "explode(sequence(0, size(words))) AS place")
    return positions.selectExpr("*", f"explode(array({', '.join(hash_exprs)})) AS seed")


def _item_seeds(
    items: DataFrame, masks_by_length: Mapping[int, Sequence[str]], window: int
) -> DataFrame:
    """Compute seeds for the first occurrence of each distinct window in an item, so repetitive items yield few."""
    windows = (
        items.selectExpr(
            "item",
            "words",
            f"explode(sequence(0, greatest(size(words) - {window}, 0))) AS opens",
        )
        .groupBy("item", F.expr(f"slice(words, opens + 1, {window}) AS words"))
        .agg(F.expr("min(opens) AS opens"))
    )
    seeds = union_by_name(
        _compute_seed_hashes(windows.filter(F.size("words") == length), masks)
        for length, masks in masks_by_length.items()
    )
    return seeds.selectExpr("item", "opens + place AS item_place", "seed").distinct()


def _find_candidate_spans(
    documents: DataFrame, items: DataFrame, lengths: Sequence[int], rule: OverlapRule
) -> DataFrame:
    """Return the document spans around seed hits, each aligned by `shift` to the item's words from `start`."""
    masks_by_length = {
        length: rule.masks_for(length) for length in lengths or [rule.window]
    }
    start_expr = f"item_place - item_place % {_SEGMENT_WORDS} - {rule.window}"
    return (
        _compute_seed_hashes(
            documents.select("doc_id", _word_hashes()),
            sorted(set().union(*masks_by_length.values())),
        )
        .join(F.broadcast(_item_seeds(items, masks_by_length, rule.window)), "seed")
        .withColumn("shift", F.expr("place - item_place"))
        .withColumn("start", F.expr(f"greatest({start_expr}, -shift, 0)"))
        .withColumn(
            "stretch",
            F.expr(
                f"slice(words, start + shift + 1, {_SEGMENT_WORDS + 2 * rule.window})"
            ),
        )
        .groupBy(
            "doc_id", F.size("words").alias("doc_words"), "item", "start", "stretch"
        )
        .agg(F.expr("min(shift) AS shift"))
    )


def _verify_alignments(
    candidate_spans: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Keep the alignments that have enough matching words within a single window."""
    match_positions = "array_compact(transform(stretch, (word, i) -> if(word = get(words, start + i), start + i, NULL)))"
    window_size = f"least({rule.window}, size(words))"
    min_matches = f"{window_size} - int({window_size} * {rule.substitutions} div {rule.window}) AS needed"
    is_significant = f"size(words) >= {rule.telling_words} OR doc_words <= 2 * size(words) AS telling"
    return (
        candidate_spans.join(F.broadcast(items), "item")
        .selectExpr(
            "doc_id",
            "item",
            "item_id",
            "shift",
            f"{match_positions} AS equal",
            min_matches,
            is_significant,
        )
        .selectExpr("*", "posexplode(equal) AS (rank, opens)")
        .withColumn("closes", F.expr("get(equal, rank + needed - 1)"))
        .filter(f"closes - opens < {rule.window}")
        .groupBy("doc_id", "item", "item_id", "shift")
        .agg(
            F.expr("min(opens) + shift AS first_word"),
            F.expr("min(opens) AS item_first_word"),
            F.expr("max(closes) - min(opens) + 1 AS n_words"),
            F.expr(
                "size(array_distinct(flatten(collect_list(slice(equal, rank + 1, needed))))) AS n_equal"
            ),
            F.expr("bool_or(telling) AS telling"),
        )
        .drop("item", "shift")
    )


def _max_broadcast_seeds(spark: SparkSession) -> int:
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    executor_heap = spark.sparkContext._jsc.sc().executorMemory() << 20
    return int(
        min(driver_heap, executor_heap) * BROADCAST_HEAP_FRACTION / _BYTES_PER_SEED
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_seeds: int | None = None,
) -> DataFrame:
    """Return one row per alignment between a document and a benchmark item (`item_id`, `text`).

    An overlap starts at the zero-based offsets `first_word` in the document and `item_first_word` in the item,
    and spans `n_words` words, of which `n_equal` match. It is flagged as significant (`telling`) unless it may be
    a common phrase. Seeds are computed and probed map-side, so only the words around hits are shuffled.
    Duplicate spans within a document are verified once and reported at their first occurrence.
    """
    tokenized = benchmark.select(
        row_hash(["item_id", "text"]).alias("item"), "item_id", _word_hashes()
    ).distinct()
    items, metrics = materialize_with_metrics(
        tokenized.filter("size(words) > 0"),
        words=F.expr("coalesce(sum(size(words)), 0)"),
        lengths=F.expr(f"collect_set(least(size(words), {rule.window}))"),
    )
    broadcast_seeds = broadcast_seeds or _max_broadcast_seeds(items.sparkSession)
    n_batches = max(ceil(metrics["words"] * len(rule.masks) / broadcast_seeds), 1)
    batches = (
        items.filter(F.pmod("item", F.lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    )
    lengths = sorted(metrics["lengths"])
    return union_by_name(
        materialize(
            _verify_alignments(
                _find_candidate_spans(documents, batch, lengths, rule), batch, rule
            )
        )
        for batch in batches
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a `contaminated` flag and overlap statistics for every document.

    `n_items` counts the contaminating items, and `n_equal` is the highest number of matching words in any overlap.
    `n_phrases` counts the other matched items, which are too short to be significant.
    """
    overlap_stats = (
        find_benchmark_overlaps(documents, benchmark, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.expr("bool_or(telling) AS telling"), F.expr("max(n_equal) AS n_equal"))
        .groupBy("doc_id")
        .agg(
            F.expr("count_if(telling) AS n_items"),
            F.expr("max(n_equal) AS n_equal"),
            F.expr("count_if(NOT telling) AS n_phrases"),
        )
    )
    return (
        join_on(
            documents.select("doc_id"),
            overlap_stats,
            ["doc_id"],
            "left",
            nulls_match=True,
        )
        .fillna(0, ["n_items", "n_equal", "n_phrases"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "n_equal", "n_phrases"
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that have a significant overlap with the benchmark, preserving all columns."""
    contaminated = (
        find_benchmark_overlaps(documents, benchmark, rule)
        .filter("telling")
        .select("doc_id")
    )
    return documents.join(
        contaminated, documents["doc_id"].eqNullSafe(contaminated["doc_id"]), "anti"
    )
