"""Score documents with an n-gram language model trained on the same corpus.

The model covers every n-gram in the training documents and is never collected on one machine. Each
chunk of documents receives the counts it needs, builds the reachable part of the backoff automaton and
scores its texts with it. Texts are never split, so a task holds one chunk or one text, whichever is larger.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.backoff_automaton import BackoffAutomaton, Smoothing, TrainingTotals
from tillhouse.llm.ngram_counts import Chunk, chunk_documents, count_corpus_ngrams
from tillhouse.llm.storage import freeing_shuffles
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize_with_metrics

DEFAULT_CHUNK_TOKENS = 1 << 20

# Chunks are partitioned by ID, and IDs are not contiguous. Extra partitions reduce collisions.
_PARTITIONS_PER_CHUNK = 2

# Per-document counts are computed in batches of this many tokens so the arrays fit in the CPU cache.
_BATCH_TOKENS = 1 << 13

_SCORES_SCHEMA = """
    doc_id bigint, training boolean, n_tokens bigint, n_known bigint,
    base_score double, score double, others_score double
"""


def _leave_one_out_probabilities(
    chunk: Chunk,
    ngrams: list[np.ndarray],
    counts: list[np.ndarray],
    totals: TrainingTotals,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return each token's probability with its own document excluded from training.

    This implies a different model per document, so smoothing is applied directly to the adjusted counts.
    """
    doc_counts = chunk.own_counts(chunk.tokens)
    loo_counts = counts[0][chunk.tokens] - doc_counts
    # Count the word types exclusive to each document: the occurrences of each such word sum to 1.
    exclusive_types = np.add.reduceat(
        np.divide(
            loo_counts == 0,
            doc_counts,
            out=np.zeros(len(doc_counts)),
            where=doc_counts > 0,
        ),
        chunk.starts,
    ).round()
    remaining = (
        totals.documents - chunk.training,
        totals.tokens - chunk.sizes * chunk.training,
        totals.types - exclusive_types,
    )
    loo_totals = TrainingTotals(*(np.repeat(total, chunk.sizes) for total in remaining))
    probs = smoothing.unigrams(loo_counts, loo_totals)
    for ngram_ids, ngram_counts in zip(ngrams[1:], counts[1:]):
        context_counts = np.roll(loo_counts, 1)
        context_counts[chunk.starts] = loo_totals.documents[chunk.starts]
        loo_counts = ngram_counts[ngram_ids] - chunk.own_counts(ngram_ids)
        prior = smoothing.prior(context_counts)
        probs = (loo_counts + prior * probs) / (context_counts + prior)
    return probs


def _score_chunk(
    chunk: Chunk,
    count_table: pa.Table,
    order: int,
    totals: TrainingTotals,
    smoothing: Smoothing,
) -> pa.Table:
    counts = [
        pc.list_flatten(
            count_table.filter(pc.equal(count_table["length"], length)).sort_by(
                "bucket"
            )["counts"]
        ).to_numpy()
        for length in range(1, order + 1)
    ]
    ngrams = [chunk.ngrams(length)[1] for length in range(1, order + 1)]
    per_token = {
        "n_known": (counts[0] > 0).astype(np.int64)[chunk.tokens],
        "base_score": np.log10(smoothing.unigrams(counts[0], totals))[chunk.tokens],
        "score": BackoffAutomaton.for_chunk(
            chunk, ngrams, counts, totals, smoothing
        ).walk(chunk.tokens),
        "others_score": np.empty(len(chunk.tokens)),
    }
    for batch, span in chunk.slabs(_BATCH_TOKENS):
        probs = _leave_one_out_probabilities(
            batch, [ids[span] for ids in ngrams], counts, totals, smoothing
        )
        per_token["others_score"][span] = np.log10(probs)
    per_document = {
        name: np.add.reduceat(values, chunk.starts)
        for name, values in per_token.items()
    }
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "training": chunk.training,
            "n_tokens": chunk.sizes,
            **per_document,
        }
    )


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    chunk_tokens: int = DEFAULT_CHUNK_TOKENS,
) -> DataFrame:
    """Score all documents with an `order`-gram model trained on the rows where `is_training` is true.

    Texts are tokenized into words, with A-Z lowercased, plus an end token. Returns one row per input row:
    `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the text's
    log10 probability under the unigram model (`base_score`) and the full model (`score`).
    Training texts have inflated scores because the model has seen them. `others_score` is a leave-one-out
    score that makes training and held-out texts comparable, so texts with duplicates stand out.

    A null or empty text has only the end token, a null `is_training` is treated as false, and duplicate rows
    count once per occurrence. IDs are only passed through. With no training texts, every score is 0.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        is_training.eqNullSafe(True).alias("training"),
        "text",
    )
    sum_sql = "coalesce(sum(aggregate(zip_with(sizes, training, (size, trains) -> {}), 0L, (a, b) -> a + b)), 0)"
    with freeing_shuffles(spark):
        chunks, metrics = materialize_with_metrics(
            chunk_documents(rows, chunk_tokens),
            tokens=F.expr(sum_sql.format("size")),
            training_tokens=F.expr(sum_sql.format("if(trains, size, 0)")),
            training_documents=F.expr(sum_sql.format("if(trains, 1, 0)")),
            places=F.expr("coalesce(max(place), 0) + 1"),
        )
        chunks = chunks.selectExpr(
            "* EXCEPT (task, place)", f"task * {metrics['places']} + place AS chunk"
        )
        num_buckets = max(
            ceil(metrics["tokens"] / chunk_tokens),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        counts_by_order = [
            materialize_with_metrics(
                count_corpus_ngrams(chunks, length, num_buckets),
                types=F.expr("coalesce(sum(types), 0)"),
            )
            for length in range(1, order + 1)
        ]
    totals = TrainingTotals(
        metrics["training_documents"],
        metrics["training_tokens"],
        counts_by_order[0][1]["types"],
    )

    def score_group(chunk_table: pa.Table, count_table: pa.Table) -> pa.Table:
        return _score_chunk(
            Chunk.from_row(chunk_table, 0), count_table, order, totals, smoothing
        )

    ngram_counts = union_by_name(counts.drop("types") for counts, _ in counts_by_order)
    # Derive the partition count from the corpus size, not the session config, to bound each task's input.
    num_partitions = _PARTITIONS_PER_CHUNK * max(metrics["rows"], 1)
    chunks, ngram_counts = (
        df.repartitionById(num_partitions, "chunk").groupBy("chunk")
        for df in (chunks, ngram_counts)
    )
    scored = chunks.cogroup(ngram_counts).applyInArrow(score_group, _SCORES_SCHEMA)
    return scored.withColumn("train_tokens", F.lit(totals.tokens).cast("bigint"))
