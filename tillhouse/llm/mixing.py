"""Sample and mix data sources according to target weights.

Each source is treated as a stream of words: its documents in seeded order, repeated per epoch. The stream
is split into blocks up to the source's target, and recursive splitting allocates an exact block count to
each shard. Blocks are mapped to shards by a permutation, and documents are shuffled within each shard.
Documents are never split: each belongs to the block containing its midpoint, so a source deviates from
its target by at most half a document. Planning uses only ids and sizes; text is joined back when needed.

Null is a valid source. Documents with no words, and sources without a positive, finite weight, are never
sampled. Rows with the same `doc_id` and `source` (null-safe) are sampled together as one document. The
result is deterministic for a given input and seed, regardless of partitioning. Text is counted and
sampled without truncation, and an empty input produces an empty mixture.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, frexp, ldexp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hypergeometric import split_quotas
from tillhouse.llm.words import text_or_empty, word_count
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.keys import with_sequential_ids
from tillhouse.sources.scratch import materialize, materialize_with_metrics

BLOCK_WORDS = 2048

# Target shard size (about 100 MB of text). The shard count scales so that each shard fits in one task.
SHARD_WORDS = 1 << 24

_DOCUMENT_KEY = ["doc_id", "source"]

# Each source's running total is computed in 2^10 buckets, so that no source is processed by a single task.
_LANE_BITS = 10

# A prime greater than any quota, so that multiplying by it permutes a source's blocks.
_PRIME = (1 << 61) - 1


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    `sizes` holds each document's `size` in words, and `targets` holds each source's `source_size` and `target`.
    `draws` has one row per sampled occurrence of a document, with its `epoch`, `shard` and sort key (`place`).
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each document with its source's size and target, words sampled (`taken`) and assigned `shards`."""
        sampled = self.draws.groupBy(*_DOCUMENT_KEY).agg(
            F.expr("sum(size) AS taken"),
            F.expr("array_join(sort_array(collect_list(shard)), ',') AS shards"),
        )
        with_targets = lookup(self.sizes, self.targets, ["source"], nulls_match=True)
        return (
            join_on(with_targets, sampled, _DOCUMENT_KEY, "left", nulls_match=True)
            .fillna({"taken": 0, "shards": ""})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "shards"
            )
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, one partition per shard, shuffled within each shard."""
        packed = documents.select(*_DOCUMENT_KEY, F.struct("*").alias("document"))
        return (
            join_on(packed, self.draws, _DOCUMENT_KEY, "inner", nulls_match=True)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("place")
            .select("document.*")
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code-point order with nulls last."""
    weights = F.lit([float(weight) for weight in cycle])
    sources = _number_sources(documents.select("source").distinct())
    return sources.select(
        "source", weights[(F.col("source_no") % len(cycle)).cast("int")].alias("weight")
    )


def _number_sources(sources: DataFrame) -> DataFrame:
    return with_sequential_ids(sources, ["source"], "source_no", after=-1)


def _solve_words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Solve for the words per unit of `weight` that allocate `word_budget` with no source exceeding its `cap`.

    Each iteration redistributes the budget left by capped sources among the rest. This is Newton's method, so
    it converges in a few iterations regardless of source count, and each is a single distributed aggregation.
    """
    rate = 0.0
    while True:
        is_capped = F.col("cap") <= rate * F.col("weight").cast("double")
        aggregates = F.sum(F.when(is_capped, F.col("cap"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*aggregates).first()
        next_rate = (
            (word_budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, capping each source at `max_epochs` times its size."""
    valid_weights = weights.filter(
        "double(weight) > 0 AND double(weight) < double('infinity')"
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.expr("max(double(weight)) AS weight")
    )
    totals = sizes.groupBy("source").agg(F.expr("sum(size) AS source_size"))
    sources = _number_sources(
        join_on(totals, source_weights, ["source"], "left", nulls_match=True).fillna(
            0, ["weight"]
        )
    )
    total_words, max_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(max(weight), 0)"
    ).first()
    # Decimal sums are order-independent, and scaling by a power of two adds no rounding error.
    scaled_weight = (F.col("weight") / ldexp(0.5, frexp(max_weight)[1])).cast(
        "decimal(28, 27)"
    )
    sources = sources.withColumns(
        {"weight": scaled_weight, "cap": F.col("source_size") * max_epochs}
    )
    uncapped_target = _solve_words_per_weight(sources, total_words * share) * F.col(
        "weight"
    ).cast("double")
    return sources.select(
        "source",
        "source_no",
        "source_size",
        F.least("cap", uncapped_target).alias("target"),
    )


def _stream_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Return each non-empty document with its starting word `offset` within one epoch of its source."""
    ranked = sizes.filter("size > 0").withColumn(
        "rank", F.xxhash64(F.lit(seed), "doc_id")
    )
    bucketed = ranked.withColumn("lane", F.shiftright("rank", 64 - _LANE_BITS))
    bucket_offsets = (
        bucketed.groupBy("source", "lane")
        .agg(F.expr("sum(size) AS words"))
        .selectExpr(
            "source",
            "lane",
            "sum(words) OVER (PARTITION BY source ORDER BY lane) - words AS lane_offset",
        )
    )
    offset_in_bucket = (
        "sum(size) OVER (PARTITION BY source, lane ORDER BY rank, doc_id) - size"
    )
    return join_on(
        bucketed, bucket_offsets, ["source", "lane"], "inner", nulls_match=True
    ).selectExpr(*_DOCUMENT_KEY, "size", f"lane_offset + {offset_in_bucket} AS offset")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    min_shards: int = 64,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `share` times the input word count, sampling each `source` according to its `weight`."""
    sizes = materialize(
        documents.groupBy(*_DOCUMENT_KEY).agg(
            F.sum(word_count(text_or_empty())).alias("size")
        )
    )
    targets, metrics = materialize_with_metrics(
        compute_source_targets(sizes, weights, share, max_epochs).withColumn(
            "quota", F.ceil(F.col("target") / block_words)
        ),
        words=F.expr("coalesce(sum(target), 0)"),
    )
    num_shards = max(min_shards, ceil(metrics["words"] / SHARD_WORDS))
    explode_expr = (
        "explode(sequence(first_ticket, first_ticket + blocks - 1)) AS ticket"
    )
    # Force a sort-merge join: this is generated from a single row, so Spark would underestimate and broadcast it.
    block_assignments = (
        split_quotas(targets, num_shards, seed)
        .selectExpr("source_no", explode_expr, "shard")
        .hint("merge")
    )
    block_index = f"CAST(middle div {block_words} AS decimal(18))"
    draws = (
        lookup(
            materialize(_stream_offsets(sizes, seed)),
            targets,
            ["source"],
            nulls_match=True,
        )
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .withColumn("middle", F.expr("epoch * source_size + offset + size div 2"))
        .filter("middle < target")
        .withColumn(
            "ticket",
            F.expr(
                f"bigint(pmod({block_index} * {_PRIME} + xxhash64({seed}, source), quota))"
            ),
        )
        .join(block_assignments, ["source_no", "ticket"])
        .select(
            *_DOCUMENT_KEY,
            "size",
            "epoch",
            "shard",
            F.xxhash64(F.lit(seed), "epoch", *_DOCUMENT_KEY).alias("place"),
        )
    )
    return Mixture(sizes, targets, draws, num_shards)
