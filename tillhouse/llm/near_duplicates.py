"""Near-duplicate detection and clustering using a Jaccard similarity self-join on word n-grams.

1. Exact duplicates are collapsed into one text, so they cost no more than a single document.
2. Texts are shuffled by MinHash band hash; those in the same LSH bucket are candidates. Candidates that share
   too few n-grams with all other candidates combined are pruned, such as pages with only boilerplate in common.
3. Each candidate is assigned to the group (`family`) of its largest bucket. Groups are split into bounded blocks.
4. In a multi-block group, each text is compared with the group's centres (at most one block of them).
   Texts close to a centre form the group's core and are guaranteed to be in the same cluster without
   pairwise comparison, so the cost of a core is linear in its size.
5. Every other pair of blocks whose texts share a bucket forms a tile. Each pair of texts falls in only one
   tile, however many bands match. One task compares a tile's full n-gram sets and returns link counts and a
   spanning forest instead of the pairs. Bucket size is not capped: large buckets just produce more tiles.
6. Clusters are the connected components of the cores and spanning forests.

Null text is treated as empty, and texts with no words are duplicates of each other. Rows with a null `doc_id`
are excluded from matching. Rows with the same `doc_id` count as one document, with one of their texts chosen
deterministically. Text is never truncated, and an empty input produces an empty result.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fingerprint
from tillhouse.llm.minhash import (
    Banding,
    consensus_set,
    minhash_signature,
    ngram_hashes,
    ngram_set,
    pairwise_jaccard,
)
from tillhouse.llm.storage import freeing_shuffles
from tillhouse.llm.words import iter_texts, text_or_empty
from tillhouse.operators.identity import connected_components
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.sources.scratch import materialize

# An oversized bucket is grouped with a larger one that contains at least this fraction of its texts.
_FOLLOWED_SHARE = 0.125


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join settings. Texts are linked if their `n`-gram sets have Jaccard similarity >= `threshold`.

    LSH bands and rows are chosen, within `max_hashes`, to achieve `recall` at the threshold; recall is higher
    for more similar pairs. A block holds about `block_texts` texts or `block_ngrams` n-grams.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_ngrams: int = 1 << 19

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _fingerprint_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    valid_docs = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty(), *extra_cols
    ).filter("doc_id IS NOT NULL")
    return valid_docs.withColumn("fingerprint", fingerprint(["text"]))


def _signature(join: JaccardJoin) -> Column:
    banding, n = join.banding, join.n

    @F.arrow_udf("ngrams bigint, buckets array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        multipliers = banding.multipliers()
        sizes = np.empty(len(texts), np.int64)
        signatures = np.empty((len(texts), len(multipliers)), np.uint32)
        for i, text in enumerate(iter_texts(texts)):
            ngrams = ngram_hashes(text, n)
            sizes[i], signatures[i] = len(ngrams), minhash_signature(
                ngrams, multipliers
            )
        buckets = pa.FixedSizeListArray.from_arrays(
            banding.band_hashes(signatures).ravel(), banding.bands
        )
        return pa.StructArray.from_arrays(
            [sizes, buckets.cast(pa.list_(pa.int64()))], ["ngrams", "buckets"]
        )

    return compute_signatures("text")


def _find_bucket_collisions(texts: DataFrame) -> DataFrame:
    """Return one row per text and shared bucket, with the bucket's size (`members`) and minimum text id (`least`)."""
    entries = texts.selectExpr("text_id", "explode(buckets) AS bucket")
    bucket_stats = entries.groupBy("bucket").agg(
        F.expr("count(*) AS members"), F.expr("min(text_id) AS least")
    )
    return lookup(entries, bucket_stats.filter("members > 1"), ["bucket"], "inner")


def _assign_candidate_groups(collisions: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each candidate a group (`family`). A large cluster fills one bucket per band; these form one group."""
    largest_bucket = F.expr("min(struct(-members AS rank, least, bucket)) AS largest")
    oversized = collisions.filter(F.col("members") > join.block_texts)
    bucket_leaders = (
        oversized.join(oversized.groupBy("text_id").agg(largest_bucket), "text_id")
        .groupBy("bucket", "members", "largest")
        .count()
        .filter(F.col("count") >= F.col("members") * _FOLLOWED_SHARE)
        .groupBy("bucket")
        .agg(F.expr("min(largest).least AS leader"))
    )
    assigned = (
        collisions.groupBy("text_id").agg(largest_bucket).select("text_id", "largest.*")
    )
    return lookup(assigned, materialize(bucket_leaders), ["bucket"]).selectExpr(
        "text_id", "coalesce(leader, least) AS family"
    )


def _with_text(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    join_keys = ["text_id", "fingerprint"]
    texts = _fingerprint_texts(documents).withColumnRenamed("doc_id", "text_id")
    # The candidate set grows with the corpus, so always use a sort-merge join instead of a broadcast.
    return (
        texts.join(candidates.hint("merge"), join_keys)
        .dropDuplicates(join_keys)
        .drop("fingerprint")
    )


def _prune_unmatchable_candidates(
    candidates: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Drop candidates that have too many unshared n-grams to reach the similarity threshold."""

    @F.arrow_udf("array<bigint>")
    def compute_ngram_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ngram_set(text, join.n).view(np.int64) for text in iter_texts(texts)],
            pa.list_(pa.int64()),
        )

    # Use explode_outer: with explode, Spark would evaluate the UDF a second time to filter out empty arrays.
    unmatchable = (
        candidates.select("text_id", compute_ngram_sets("text").alias("members"))
        .selectExpr(
            "text_id", "size(members) AS size", "explode_outer(members) AS ngram"
        )
        .groupBy("ngram")
        .agg(
            F.expr("count(*) AS texts"),
            F.expr("first(text_id) AS text_id"),
            F.expr("first(size) AS size"),
        )
        .filter("texts = 1")
        .groupBy("text_id", "size")
        .count()
        .filter((F.col("size") - F.col("count")) / F.col("size") < join.threshold)
    )
    return materialize(
        candidates.join(unmatchable.select("text_id").hint("merge"), "text_id", "anti")
    )


def _assign_blocks(
    candidates: DataFrame, group_cols: list[str], join: JaccardJoin
) -> DataFrame:
    """Split each group into blocks, adding the block count (`parts`) and each candidate's block index (`part`)."""
    weight = f"CAST(greatest(ngrams / {join.block_ngrams}, 1 / {join.block_texts}) AS decimal(20, 9))"
    block_counts = candidates.groupBy(*group_cols).agg(
        F.expr(f"bigint(ceil(sum({weight}))) AS parts")
    )
    with_counts = lookup(
        candidates, materialize(block_counts.filter("parts > 1")), group_cols
    ).fillna(1, ["parts"])
    return with_counts.withColumn("part", F.expr("pmod(xxhash64(text_id), parts)"))


def _ngram_sets(rows: pa.Table, join: JaccardJoin) -> list[np.ndarray]:
    return [ngram_set(text, join.n) for text in iter_texts(rows["text"])]


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each of the `ids` with the minimum id in its connected component, given a symmetric adjacency matrix."""
    while ((min_ids := np.where(adjacency, ids, ids[:, None]).min(axis=1)) < ids).any():
        ids = min_ids
    return ids


def _find_group_cores(
    candidates: DataFrame, join: JaccardJoin, all_links: bool
) -> DataFrame:
    """Return `text_id`, `family` and `copies` for texts close to a centre of a multi-block group.

    With `all_links`, every pair in a core must be linked. By the triangle inequality, this holds for texts within
    half the maximum Jaccard distance of any one set, here the consensus of the group's first block. Otherwise
    the core only needs to be connected. The centres are then the connected component, within that block, of the
    text nearest the consensus. A link to any centre is enough: a heavily duplicated variant is likely among them.
    """

    def find_centres(block: pa.Table) -> pa.Table:
        sets = _ngram_sets(block.sort_by("text_id"), join)
        centres = [consensus_set(sets)]
        if not all_links:
            roots = _min_component_ids(
                pairwise_jaccard(sets, sets) >= join.threshold, np.arange(len(sets))
            )
            centres = compress(
                sets, roots == roots[pairwise_jaccard(sets, centres).argmax()]
            )
        serialized = pa.array([centre.tobytes() for centre in centres])
        return (
            block.select(["family", "parts"])
            .slice(0, len(serialized))
            .append_column("centre", serialized)
        )

    def filter_core_members(block: pa.Table, centres: pa.Table) -> pa.Table:
        is_core = np.zeros(len(block), bool)
        if len(block) and len(centres):
            centre_sets = [
                np.frombuffer(centre, np.uint64)
                for centre in centres["centre"].to_pylist()
            ]
            max_similarity = pairwise_jaccard(
                _ngram_sets(block, join), centre_sets
            ).max(axis=1)
            is_core = (
                max_similarity > (1 + join.threshold) / 2
                if all_links
                else max_similarity >= join.threshold
            )
        return block.select(["text_id", "family", "copies"]).filter(is_core)

    blocks = _assign_blocks(candidates, ["family"], join).filter("parts > 1")
    first_blocks = blocks.filter("part = 0").groupBy("family")
    centres = materialize(
        first_blocks.applyInArrow(
            find_centres, "family bigint, parts bigint, centre binary"
        )
    )
    centres_per_block = centres.selectExpr(
        "family", "explode(sequence(0, parts - 1)) AS part", "centre"
    )
    cogrouped = blocks.groupBy("family", "part").cogroup(
        centres_per_block.groupBy("family", "part")
    )
    return cogrouped.applyInArrow(
        filter_core_members, "text_id bigint, family bigint, copies bigint"
    )


def _link_core_members(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("family").agg(
        F.expr("sum(copies) AS documents"), F.expr("min(text_id) AS root")
    )
    return lookup(cores, totals, ["family"]).selectExpr(
        "text_id", "documents - copies AS links", "root"
    )


def _plan_comparisons(
    candidates: DataFrame, cores: DataFrame, collisions: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return each text left to compare, with its `block` and the subgroups it shares a bucket with (`meets`).

    Each group is split into core and non-core subgroups. Only non-core subgroups are compared with themselves.
    """
    flagged = candidates.drop("text").join(
        cores.selectExpr("text_id", "true AS core"), "text_id", "left"
    )
    blocks = materialize(
        _assign_blocks(
            materialize(flagged.fillna(False, ["core"])), ["family", "core"], join
        ).selectExpr(
            "text_id",
            "struct(family, core, parts) AS own",
            "xxhash64(family, core, part) AS block",
        )
    )
    bucket_subgroups = (
        collisions.join(blocks, "text_id")
        .groupBy("bucket")
        .agg(F.expr("collect_set(own) AS here"))
    )
    return (
        lookup(collisions, bucket_subgroups, ["bucket"])
        .groupBy("text_id")
        .agg(F.expr("array_distinct(flatten(collect_list(here))) AS meets"))
        .join(blocks, "text_id")
        .selectExpr(
            "text_id", "block", "if(own.core, array_remove(meets, own), meets) AS meets"
        )
        .filter("size(meets) > 0")
    )


def _verify_tile(tile: pa.Table, join: JaccardJoin) -> pa.Table:
    """Return each matched text's linked document count (`links`) and minimum connected id (`root`) within the tile."""
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("text_id", "copies", "block")
    )
    left_idx, right_idx = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = np.zeros((len(ids), len(ids)), bool)
    if len(left_idx) and len(right_idx):
        sets = _ngram_sets(tile, join)
        left = [sets[i] for i in left_idx]
        right = left if left_idx[0] == right_idx[0] else [sets[i] for i in right_idx]
        adjacency[np.ix_(left_idx, right_idx)] = (
            pairwise_jaccard(left, right) >= join.threshold
        )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    roots = _min_component_ids(adjacency, ids)
    return pa.table(
        {"text_id": ids, "links": adjacency @ copies, "root": roots}
    ).filter(adjacency.any(axis=1))


def _tile_forests(
    candidates: DataFrame, meetings: DataFrame, join: JaccardJoin
) -> DataFrame:
    return (
        candidates.join(meetings.hint("merge"), "text_id")
        .selectExpr("text_id", "text", "copies", "block", "inline(meets)")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr(
            "text_id",
            "text",
            "copies",
            "block",
            "xxhash64(family, core, part) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, join),
            "text_id bigint, links bigint, root bigint",
        )
    )


def _cluster_documents(
    documents: DataFrame, join: JaccardJoin, all_links: bool
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `class_id`, plus `n_links` if `all_links` is set."""
    with freeing_shuffles(documents.sparkSession):
        signatures = _fingerprint_texts(documents).select(
            "doc_id", "fingerprint", _signature(join).alias("signature")
        )
        signatures = materialize(
            deduplicate_by_max(signatures, ["doc_id"], ["fingerprint"])
        )
        texts = materialize(
            signatures.groupBy("fingerprint")
            .agg(
                F.expr("min(doc_id) AS text_id"),
                F.expr("count(*) AS copies"),
                F.expr("first(signature) AS shared"),
            )
            .selectExpr("* EXCEPT (shared)", "shared.*")
        )
        collisions = materialize(_find_bucket_collisions(texts))
        candidates = materialize(
            _with_text(
                _assign_candidate_groups(collisions, join).join(
                    texts.drop("buckets"), "text_id"
                ),
                documents,
            )
        )
        candidates = _prune_unmatchable_candidates(candidates, join)
        cores = materialize(_find_group_cores(candidates, join, all_links))
        tile_edges = _tile_forests(
            candidates, _plan_comparisons(candidates, cores, collisions, join), join
        )
        forests = materialize(tile_edges.union(_link_core_members(cores)))
        components = connected_components(
            forests.selectExpr("text_id AS a", "root AS b")
        )
    labels = components.groupBy("component").agg(F.expr("min(node) AS class_id"))
    clusters = lookup(components, labels, ["component"]).selectExpr(
        "node AS text_id", "class_id"
    )
    link_counts = forests.groupBy("text_id").agg(F.expr("sum(links) AS links"))
    text_clusters = texts.join(
        link_counts.join(clusters, "text_id"), "text_id", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(class_id, text_id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    doc_clusters = lookup(
        signatures.select("doc_id", "fingerprint"), text_clusters, ["fingerprint"]
    )
    return doc_clusters if all_links else doc_clusters.drop("n_links")


def cluster_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicates, returning one row per document with `doc_id`, `class_id` and `n_links`.

    Each cluster is a connected component of the similarity graph, and its `class_id` is its minimum `doc_id`.
    `n_links` counts the other documents that are directly linked, including exact duplicates.
    """
    return _cluster_documents(documents, join, all_links=True).drop("fingerprint")


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row per cluster (the minimum `doc_id`) with all its columns. Rows with a null `doc_id` pass through."""
    join_keys = ["doc_id", "fingerprint"]
    canonical = (
        _cluster_documents(documents, join, all_links=False)
        .filter("doc_id = class_id")
        .select(*join_keys)
    )
    deduplicated = join_on(
        _fingerprint_texts(documents, F.struct("*").alias("document")),
        canonical,
        join_keys,
        "semi",
    ).dropDuplicates(join_keys)
    return deduplicated.select("document.*").union(documents.filter("doc_id IS NULL"))
