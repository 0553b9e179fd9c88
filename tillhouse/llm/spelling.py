"""Group the spelling variants in a corpus under their canonical forms.

Two words are neighbours if they differ by one insertion, deletion or substitution (edit distance 1). These
pairs are found by composing the vocabulary's minimal acceptor with a one-edit transducer and with itself.
Paths from the initial state of that composition are partitioned by prefix (`opening`): the first letters
that the transducer copies. A prefix of d letters involves only the words that start with it after one of
their first d + 1 letters is deleted, so each task minimises and composes just those. Prefixes with too
many words are extended until they fit. Neither a task nor the driver holds the whole vocabulary, every
pair belongs to exactly one partition, and no partition is truncated.

Null and empty texts have no words, and texts and words are never truncated. Duplicate rows are counted
each time. Empty input gives an empty result. Letters are code points, and words sort in code point order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.finite_state import Acceptor, find_one_edit_pairs
from tillhouse.llm.storage import freeing_shuffles
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize, materialize_with_metrics

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Shorter words have too many neighbours that are valid words themselves.
MIN_WORD_LENGTH = 7

# Maximum number of words in the acceptor built by one task.
WORDS_PER_PARTITION = 8192

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"


def _ascii_lower(word: Column) -> Column:
    # `lower` is much faster, but would also lowercase accented letters.
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, _UPPER_CASE, _UPPER_CASE.lower())
    )


def extract_word_occurrences(
    documents: DataFrame,
    letter_pattern: str = LATIN_LETTER,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` letters, lowercasing only A to Z."""
    words = F.regexp_extract_all("text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0)
    return documents.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", _ascii_lower(F.col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_WORD_LENGTH, min_count: int = 2
) -> DataFrame:
    """Build the vocabulary: each `word` and its count `n`, filtered by `min_length` and `min_count`."""
    # A length filter would be pushed down below the expression that produces the words, evaluating it twice.
    word_counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return word_counts.filter(F.col("n") >= max(min_count, 1))


def _partition_by_prefix(vocabulary: DataFrame, partition_words: int) -> DataFrame:
    """Emit each word once for every prefix (`opening`) whose partition needs it."""
    partitions = []
    pending = vocabulary.selectExpr("word", "n", "'' AS opening")
    prefix_length = 0
    while True:
        prefix_length += max(2, prefix_length // 2)
        deletions_expr = f"transform(sequence(0, {prefix_length}), i -> left(word, i) || substring(word, i + 2, {prefix_length} - i))"
        prefixes_expr = f"explode(filter(array_distinct({deletions_expr}), longer -> startswith(longer, opening))) AS opening"
        entries = materialize(pending.selectExpr("word", "n", prefixes_expr))
        # If all words have the same extra letter within the prefix, no path copies that prefix, so it can be pruned.
        head_expr = f"left(word, {prefix_length + 1})"
        has_paths = f"bool_or(startswith(word, opening)) OR min(xxhash64({head_expr})) != max(xxhash64({head_expr}))"
        oversized, metrics = materialize_with_metrics(
            entries.filter(F.length("opening") == prefix_length)
            .groupBy("opening")
            .agg(F.expr("count(*) AS words"), F.expr(f"{has_paths} AS has_paths"))
            .filter(F.col("words") > partition_words),
            to_split=F.count_if("has_paths"),
        )
        partitions.append(lookup(entries, oversized, ["opening"], "anti"))
        if not metrics["to_split"]:
            return union_by_name(partitions)
        pending = lookup(entries, oversized.filter("has_paths"), ["opening"], "semi")


def _find_pairs_in_partition(partition: pa.Table) -> pa.Table:
    words = partition.select(["word", "n"]).sort_by("word")
    index_pairs = find_one_edit_pairs(
        Acceptor(words["word"].to_pylist()), partition["opening"][0].as_py()
    )
    input_words, output_words = (
        words.take(indices)
        for indices in np.array(index_pairs, np.int64).reshape(-1, 2).T
    )
    return pa.table(
        [*input_words.columns, *output_words.columns], ["word", "n", "other", "other_n"]
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, partition_words: int = WORDS_PER_PARTITION
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as `word`, `n`, `other`, `other_n`.

    `word` is the longer of the two or, for equal lengths, the one that sorts first.
    """
    return (
        _partition_by_prefix(vocabulary, partition_words)
        .groupBy("opening")
        .applyInArrow(_find_pairs_in_partition, _PAIR_SCHEMA)
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each `word` that has a form to the `root` at the end of its chain of forms, using pointer doubling."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = lookup(roots, roots.toDF("root", "further"), ["root"])
        roots, metrics = materialize_with_metrics(joined, moved=F.count("further"))
        roots = roots.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["moved"]:
            return roots


def group_variants(
    vocabulary: DataFrame,
    min_frequency_ratio: int = 10,
    partition_words: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Return every vocabulary `word` with its `form`, `root`, `n`, neighbour count `n_near`, and `form_n`.

    A word's form is its most frequent neighbour (ties go to the first in sort order) if that is at least
    `min_frequency_ratio` times as frequent, and null otherwise. Its root ends the chain of forms and identifies
    its group. Counts for the same word are summed, and rows without a word or a positive `n` are ignored.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    with freeing_shuffles(vocabulary.sparkSession):
        valid_words = vocabulary.filter("word IS NOT NULL AND n > 0")
        word_counts = materialize(
            valid_words.groupBy("word").agg(F.expr("bigint(sum(n)) AS n"))
        )
        symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        candidate_expr = f"if(other_n >= {min_frequency_ratio} * n, struct(-other_n AS rank, other), NULL)"
        forms = materialize(
            union_by_name(
                [
                    word_counts,
                    find_similar_word_pairs(word_counts, partition_words).selectExpr(
                        symmetric_pairs_expr
                    ),
                ]
            )
            .groupBy("word", "n")
            .agg(
                F.expr("count(other) AS n_near"),
                F.expr(f"min({candidate_expr}) AS best"),
            )
            .selectExpr(
                "word", "n", "n_near", "best.other AS form", "-best.rank AS form_n"
            )
        )
        with_roots = join_on(forms, _resolve_roots(forms), ["word"], "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
