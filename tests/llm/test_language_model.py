"""Test the n-gram automaton against a reference model that applies the smoothing formula to raw counts."""

import random
import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, prose
from tests.support import to_multiset, final_plan
from tillhouse.llm.language_model import score_documents
from tillhouse.llm.ngram_counts import chunk_documents, count_corpus_ngrams


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), "<the end>"]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.histories = Counter()
        for ngram in (
            ngram[start:]
            for text in texts
            for ngram in self.windows(text)
            for start in range(order)
        ):
            self.ngrams[ngram] += 1
            self.histories[ngram[:-1]] += 1
        self.types = sum(len(ngram) == 1 for ngram in self.ngrams)

    def windows(self, text):
        padded = ["<the start>"] * (self.order - 1) + reference_tokenize(text)
        return list(zip(*(padded[start:] for start in range(self.order))))

    def chance(self, ngram):
        count = self.ngrams[ngram]
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.5) / (history_count + 0.5 * (self.types + 1))
        prior_weight = 4 * max(history_count, 1) ** 0.8
        return (count + prior_weight * self.chance(ngram[1:])) / (
            history_count + prior_weight
        )

    def figures(self, text):
        ngrams = self.windows(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.ngrams[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": self.histories[()],
            "base_score": sum(log10(self.chance(ngram[-1:])) for ngram in ngrams),
            "score": sum(log10(self.chance(ngram)) for ngram in ngrams),
        }


@pytest.mark.parametrize(
    ("order", "chunk_tokens"), [(1, 10**6), (2, 300), (3, 10**6), (4, 300)]
)
def test_scores_match_reference_model(spark, order, chunk_tokens):
    rng = random.Random(order)
    fragments = ["the ", "The ", "a\t", "É ", "é ", "b\n", "c\x0b", "d\xa0", "<s> "]
    texts = [
        None,
        "",
        " ",
        *(
            "".join(rng.choices(fragments, k=rng.randrange(40))) + f"own{i % 50}"
            for i in range(80)
        ),
    ]
    texts.append("".join(rng.choices(fragments, k=20_000)))
    rows = [
        (i, text, rng.choice(["learn", "learn", "test", None]))
        for i, text in enumerate(texts)
    ]
    rows += [(None, "a b", "learn"), (None, "a b", "learn")]
    corpus_df = documents(spark, rows, clashing=["training", "chunk"])
    scored_rows = score_documents(
        corpus_df, F.col("source") == "learn", order, chunk_tokens=chunk_tokens
    ).collect()
    assert to_multiset([row[:2] for row in scored_rows]) == to_multiset(
        [(doc_id, split == "learn") for doc_id, _, split in rows]
    )

    model = ReferenceNgramModel(
        [text for _, text, split in rows if split == "learn"], order
    )
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    for row in scored_rows:
        expected = model.figures(text_by_id[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-10
        )


def test_others_score_matches_leave_one_out_model(spark):
    texts = [
        *(prose(60, i % 25) for i in range(30)),
        None,
        "",
        "only only here " * 6000,
        prose(60, "held out"),
    ]
    corpus_df = documents(spark, enumerate(texts), clashing=["others_score"]).coalesce(
        2
    )
    scored_rows = sorted(score_documents(corpus_df, F.col("doc_id") < 33).collect())
    expected = [
        ReferenceNgramModel(texts[:i] + texts[i + 1 : 33], 3).figures(text)["score"]
        for i, text in enumerate(texts)
    ]
    assert [row.others_score for row in scored_rows] == pytest.approx(
        expected, rel=1e-10
    )

    per_token_scores = [row.others_score / row.n_tokens for row in scored_rows]
    assert (
        min(per_token_scores[:5] + per_token_scores[25:30])
        > max(per_token_scores[5:25]) + 1
    )


def test_scores_one_chunk_per_partition(spark):
    corpus_df = documents(spark, [(i, prose(50, i)) for i in range(64)])
    partition_ids_df = score_documents(
        corpus_df, F.lit(True), order=1, chunk_tokens=50
    ).select(F.spark_partition_id())
    assert final_plan(partition_ids_df).count("Exchange") == 2
    assert max(to_multiset(partition_ids_df).values()) == 1


def test_aggregates_one_bucket_per_partition(spark):
    corpus_df = documents(spark, [(0, prose(500, 0))]).withColumn(
        "training", F.lit(True)
    )
    counts_df = count_corpus_ngrams(
        chunk_documents(corpus_df, 50).withColumn("chunk", F.col("place")),
        length=2,
        buckets=20,
    )
    partition_ids_df = counts_df.select(F.spark_partition_id())
    assert (
        final_plan(partition_ids_df).count("Exchange") == 1
        and len(to_multiset(partition_ids_df)) == 20
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a c", "b a", ""], 3)
    for history in [
        ("<the start>", "<the start>"),
        ("b", "a"),
        ("c", "a"),
        ("new", "new"),
    ]:
        total = sum(
            model.chance((*history, token))
            for token in ("a", "b", "c", "<the end>", "unknown")
        )
        assert total == pytest.approx(1)


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
    scored_df = score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    assert to_multiset(scored_df) == to_multiset([(1, False, 3, 0, 0.0, 0.0, 0.0, 0)])
