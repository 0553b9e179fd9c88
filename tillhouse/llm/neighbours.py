"""Approximate nearest neighbours by Euclidean distance, with balanced posting lists (Chen et al., SPANN, 2021).

Centroids of balanced clusters are fitted on a bounded sample. Every vector is assigned to the posting list
of its nearest centroid and, if it lies near a boundary, replicated to further lists. A query finds its nearest
centroids by graph search and scans the lists of those within a ratio of the minimum distance. Both the
number of lists and the ratio are tuned: the index computes ground-truth neighbours for a sample of probe vectors
by brute force and picks the smallest values that reach the target recall. The better the data is clustered,
the fewer lists are scanned. Oversized lists are split into further levels, which a query
traverses in the same way; see `list_splitting`.

Only vectors of the same dimension are compared. Vectors outside the most common dimension form one list per
dimension, which is scanned in full; an exact search treats all vectors this way. Vectors that are null, are zero,
have no id, or contain a null or non-finite component are dropped. Duplicate ids keep the lexicographically
smallest vector. An empty table returns no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.centroid_graph import (
    GRAPH_DEGREE,
    CentroidGraph,
    as_matrix,
    fit_balanced_centroids,
    pairwise_distances,
    distance_ratios,
    ranking_distances,
    iter_batches,
)
from tillhouse.llm.list_splitting import SplitLevel, explode_postings, split_lists
from tillhouse.llm.sampling import bounded_sample
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, materialize_with_metrics

_NEIGHBOURS_SCHEMA = (
    "query_id bigint, found array<struct<score: double, vec_id: bigint>>"
)

# Generous bound on the rounding error of a squared distance from a matrix product, relative to the two squared norms.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building an index.

    The index has one list per `list_size` vectors. The graph holds up to `graph_size` centroids, fitted on at most
    `max_sample` vectors; these two bound the data collected to the driver and held by each task. A vector is assigned
    to up to `replicas` lists within `boundary_ratio` of its nearest. A list of over `max_list_size` postings is split
    recursively into at most `fanout` parts, so the number of lists is unbounded. Recall is measured on `probes`
    vectors. One task compares about `page_size` postings with about `batch_size` queries at a time.
    """

    list_size: int = 64
    max_list_size: int = 512
    fanout: int = 256
    graph_size: int = 4096
    max_sample: int = 65_536
    replicas: int = 3
    boundary_ratio: float = 1.05
    beam: int = 24
    probes: int = 200
    page_size: int = 4096
    batch_size: int = 1024


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with an id and a finite, non-zero vector, deduplicated by id."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    valid = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _select_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, k: int, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query, point) indices, sorted by query, of points that may be in a query's top `k` and within its bound."""
    approx_distances = ranking_distances(queries, points)
    kth = min(k, len(points)) - 1
    query_sq_norms = np.vecdot(queries, queries)
    margin = _ROUNDING_TOLERANCE * np.vecdot(points, points)
    upper_bounds = approx_distances + margin
    upper_bounds.partition(kth, axis=1)
    thresholds = (
        np.fmin(upper_bounds[:, kth], bounds**2 - query_sq_norms)
        + 2 * _ROUNDING_TOLERANCE * query_sq_norms
    )
    approx_distances -= margin
    return np.divmod(
        np.flatnonzero(approx_distances <= thresholds[:, None]), len(points)
    )


def _find_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest candidates, excluding itself and breaking ties by smaller id.

    Candidates beyond a query's optional `bound` are skipped. The matrix product is only used to
    shortlist candidates, with a margin for rounding error. Final scores are computed directly.
    """
    bounds = (
        queries["bound"].to_numpy()
        if "bound" in queries.column_names
        else np.full(len(queries), np.inf)
    )
    point_ids = candidates["vec_id"].to_numpy()
    points = as_matrix(candidates["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = as_matrix(queries["embedding"])
    counts = [[0]]
    scores = [np.zeros(0)]
    neighbour_ids = [point_ids[:0]]
    for rows in iter_batches(np.arange(len(query_ids) if len(point_ids) else 0)):
        query_idx, point_idx = _select_candidate_pairs(
            query_vectors[rows], points, k + 1, bounds[rows]
        )
        not_self = query_ids[rows[query_idx]] != point_ids[point_idx]
        query_idx = query_idx[not_self]
        point_idx = point_idx[not_self]
        distances = np.zeros(len(point_idx))
        for pairs in iter_batches(np.arange(len(point_idx))):
            diffs = points[point_idx[pairs]] - query_vectors[rows[query_idx[pairs]]]
            distances[pairs] = np.sqrt(np.cumsum(diffs**2, axis=1)[:, -1])
        top_k = np.lexsort((point_ids[point_idx], distances, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        counts.append(np.bincount(query_idx[top_k], minlength=len(rows)))
        scores.append(distances[top_k])
        neighbour_ids.append(point_ids[point_idx[top_k]])
    neighbours = pa.StructArray.from_arrays(
        [np.concatenate(scores), np.concatenate(neighbour_ids)], ["score", "vec_id"]
    )
    neighbours = pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)), neighbours)
    return pa.table(
        {"query_id": query_ids[: len(neighbours)], "found": neighbours}
    ).filter(np.diff(neighbours.offsets) > 0)


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge possibly overlapping partial results into each query's top `k`. Each task shuffles only its local top `k`."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    ranked = partial_results.selectExpr("query_id", "inline(found)").selectExpr(
        "query_id", rank_expr, "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k).distinct()


def _route_by_dimension(
    vectors: pa.Array, graph: CentroidGraph, route: Callable[[np.ndarray], list]
) -> pa.Array:
    """Assign lists with `route` to vectors of the centroids' dimension. Vectors of any other dimension n go to list -n."""
    dims = np.asarray(pc.list_value_length(vectors))
    has_index_dim = dims == graph.centroids.shape[1]
    routed = iter(route(as_matrix(vectors.filter(has_index_dim))))
    lists = [
        next(routed).tolist() if matches else [-dim]
        for matches, dim in zip(has_index_dim, dims.tolist())
    ]
    return pa.array(lists, pa.list_(pa.int64()))


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Brute-force a few collected queries in one pass over `filter_valid_vectors` output of the same dimension."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k(queries, pa.table(batch), k).to_batches()

    return _merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_partition, _NEIGHBOURS_SCHEMA
        ),
        k,
    )


@dataclass(frozen=True)
class Router:
    """Selects the lists to search for `k` neighbours: the `width` nearest, pruned to those within `ratio` of the nearest.

    Node i of the `graph` is the centroid of list `list_ids[i]`. Each list is the primary list of at least one vector
    and the nearest k + 1 are never pruned, so a query finds k other vectors if the index has that many.
    """

    graph: CentroidGraph
    list_ids: np.ndarray
    k: int
    width: int = 0
    ratio: float = 1.0

    def lists_for(self, vectors: np.ndarray) -> list[np.ndarray]:
        width, lists = max(self.width, self.k + 1), []
        for batch in iter_batches(vectors):
            nearest, distances = (
                result[:, :width]
                for result in self.graph.nearest(batch, width + GRAPH_DEGREE)
            )
            selected = (distance_ratios(distances) <= self.ratio) | (
                np.arange(nearest.shape[1]) <= self.k
            )
            lists += [
                self.list_ids[nodes[mask]] for nodes, mask in zip(nearest, selected)
            ]
        return lists

    def route(self, queries: DataFrame) -> DataFrame:
        """Add a `lists` column with the posting lists to search for each query."""

        @F.arrow_udf("array<bigint>")
        def select_lists(vectors: pa.Array) -> pa.Array:
            return _route_by_dimension(vectors, self.graph, self.lists_for)

        return materialize(queries.withColumn("lists", select_lists("embedding")))


@dataclass(frozen=True)
class PostingIndex:
    """A nearest-neighbour index. `postings` holds every vector with its `lists`; `recall` is measured on held-out probes."""

    postings: DataFrame
    router: Router
    levels: list[SplitLevel]
    settings: IndexSettings
    recall: float

    def search(self, queries: DataFrame, exact: bool = False) -> DataFrame:
        """Return the neighbours of each query (`vec_id`, `embedding`) as `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the exact distance. A query never matches its own id, and ties go to the smaller id.
        With `exact`, no list is pruned: every page of vectors is compared with every batch of queries.

        A query's nearest few lists are searched first. The k-th distance found there is an upper bound on
        the result, so the remaining lists return only candidates within it, rather than k candidates each.
        """
        routed = filter_valid_vectors(queries)
        postings = self.postings
        k = self.router.k
        if exact:
            full_scan_list = F.array(-F.size("embedding"))
            routed = materialize(routed.withColumn("lists", full_scan_list))
            postings = postings.withColumn("lists", full_scan_list)
            return _merge_top_k(self._scan(routed, postings), k)
        for level in (self.router, *self.levels):
            routed = level.route(routed)
        first_pass = materialize(
            _merge_top_k(
                self._scan(
                    routed.withColumn("lists", F.slice("lists", 1, k + 1)), postings
                ),
                k,
            )
        )
        bounds = first_pass.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bound"
        )
        bounded = routed.withColumn(
            "lists", F.slice("lists", k + 2, F.size("lists"))
        ).join(bounds, "vec_id", "left")
        second_pass = self._scan(materialize(bounded), postings)
        return _merge_top_k(
            second_pass.union(
                first_pass.selectExpr("query_id", "array(struct(score, vec_id))")
            ),
            k,
        )

    def _scan(self, routed: DataFrame, postings: DataFrame) -> DataFrame:
        """Return each query's top k candidates (`found`) in each page of its `lists`."""
        k, settings = self.router.k, self.settings

        def scan_tile(tile: pa.Table) -> pa.Table:
            return _find_top_k(
                tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), k
            )

        queries = routed.withColumn("asks", F.lit(True))
        candidates = postings.withColumn("asks", F.lit(False))
        entries = explode_postings(
            queries.unionByName(candidates, allowMissingColumns=True)
        )
        # Split each list into pages and its queries into batches; each (page, batch) pair is scanned once.
        tile_counts = entries.groupBy("list").agg(
            F.expr(f"ceil(count_if(NOT asks) / {settings.page_size}) AS pages"),
            F.expr(f"ceil(count_if(asks) / {settings.batch_size}) AS batches"),
        )
        bucket_expr = "pmod(xxhash64(vec_id), if(asks, batches, pages))"
        tiles = (
            lookup(
                entries,
                materialize(tile_counts.filter("batches > 0 AND pages > 0")),
                ["list"],
                "inner",
            )
            .selectExpr(
                "*", "explode(sequence(0, if(asks, pages, batches) - 1)) AS other"
            )
            .selectExpr(
                *entries.columns,
                f"if(asks, other, {bucket_expr}) AS page",
                f"if(asks, {bucket_expr}, other) AS batch",
            )
        )
        return tiles.groupBy("list", "page", "batch").applyInArrow(
            scan_tile, _NEIGHBOURS_SCHEMA
        )


def _assign_posting_lists(graph: CentroidGraph, settings: IndexSettings) -> Column:
    def find_nearest_lists(vectors: np.ndarray) -> list[np.ndarray]:
        lists = []
        for batch in iter_batches(vectors):
            nearest, distances = (
                result[:, : settings.replicas]
                for result in graph.nearest(batch, settings.beam)
            )
            lists += [
                nodes[mask]
                for nodes, mask in zip(
                    nearest, distance_ratios(distances) <= settings.boundary_ratio
                )
            ]
        return lists

    @F.arrow_udf("array<bigint>")
    def assign_lists(vectors: pa.Array) -> pa.Array:
        return _route_by_dimension(vectors, graph, find_nearest_lists)

    return assign_lists("embedding")


def _min_search_limits(
    requirements: list[tuple[int, float]], miss_rate: float
) -> dict[str, float]:
    """Return the smallest `width` and `ratio` within `miss_rate` of the requirements. The ratio gets a quarter of that budget."""
    ranks, ratios = zip(*requirements)
    return {
        "width": int(np.quantile(ranks, 1 - miss_rate * 3 / 4, method="higher")),
        "ratio": float(np.quantile(ratios, 1 - miss_rate / 4, method="higher")) + 1e-9,
    }


def _tune_router(
    router: Router, probes: pa.Table, neighbour_lists: DataFrame, miss_rate: float
) -> Router:
    """Return the narrowest router that misses at most `miss_rate` of the probes' true neighbours."""
    row_by_id = {vec_id: row for row, vec_id in enumerate(probes["vec_id"].to_pylist())}
    ratios = distance_ratios(
        pairwise_distances(as_matrix(probes["embedding"]), router.graph.centroids)
    )
    ranks = ratios.argsort(axis=1, kind="stable").argsort(axis=1) + 1
    ratios[ranks <= router.k + 1] = 1
    indexers = [
        (row_by_id[pair.vec_id], np.isin(router.list_ids, pair.lists))
        for pair in neighbour_lists.collect()
    ]
    return replace(
        router,
        **_min_search_limits(
            [(ranks[idx].min(), ratios[idx].min()) for idx in indexers], miss_rate
        ),
    )


def _tune_level(
    level: SplitLevel, probes: DataFrame, neighbour_lists: DataFrame, miss_rate: float
) -> SplitLevel:
    """Return the narrowest `level` that misses at most `miss_rate` of the neighbours in split lists the probes reach.

    The width grows geometrically, so the probes rank only a few times as many parts as a search will.
    If there are no such neighbours, the level is returned unchanged.
    """
    target_parts = level.centroids.join(
        F.broadcast(
            explode_postings(neighbour_lists).withColumnRenamed("list", "part")
        ),
        "part",
    )
    target_parts = materialize(
        target_parts.join(explode_postings(probes), ["vec_id", "list"], "semi").drop(
            "centroid", "list"
        )
    )
    while not target_parts.isEmpty():
        ranked = target_parts.join(
            level.ranked_parts(probes), ["vec_id", "part"], "left"
        )
        best = (
            ranked.groupBy("vec_id", "neighbour")
            .agg(F.min("rank"), F.min("ratio"))
            .collect()
        )
        limits = _min_search_limits(
            [
                (rank, ratio) if rank else (level.width + 1, 1)
                for *_, rank, ratio in best
            ],
            miss_rate,
        )
        if limits["width"] <= level.width:
            return replace(
                level, width=max(limits["width"], level.least), ratio=limits["ratio"]
            )
        level = replace(level, width=4 * level.width)
    return level


def _calibrate_routing(
    postings: DataFrame,
    router: Router,
    splits: list[tuple[SplitLevel, DataFrame]],
    settings: IndexSettings,
    recall: float,
) -> tuple[Router, list[SplitLevel], float]:
    """Tune the router and levels to reach `recall` on half of the probes, and measure their recall on the other half."""
    sample = materialize(
        bounded_sample(postings, "vec_id", 2 * settings.probes, "probes")
    )
    probes = sample.toArrow()
    if len(probes) < 2:
        return router, [], 1.0
    is_tuning_probe = F.col("vec_id").isin(probes["vec_id"].to_pylist()[::2])
    ground_truth = materialize(
        find_exact_neighbours(postings, probes, router.k).selectExpr(
            "query_id vec_id", "vec_id neighbour"
        )
    )

    def get_neighbour_lists(level_postings: DataFrame) -> DataFrame:
        """Return each true `neighbour` of a probe (`vec_id`) with the `lists` that contain it."""
        return level_postings.selectExpr("vec_id AS neighbour", "lists").join(
            F.broadcast(ground_truth), "neighbour"
        )

    # Divide the miss budget by the average number of levels a posting passes through.
    num_reassigned = sum(level.postings for level, _ in splits)
    miss_rate = (1 - recall) / (1 + num_reassigned / explode_postings(postings).count())
    router = _tune_router(
        router, probes, get_neighbour_lists(postings).filter(is_tuning_probe), miss_rate
    )
    # Several parts may hold only replicas of one vector, so this many parts are needed to guarantee k neighbours.
    min_parts = (router.k + 1) * settings.replicas
    routed, levels = router.route(sample), []
    for level, postings in splits:
        initial_level = replace(
            level, width=max(settings.fanout, min_parts), least=min_parts
        )
        levels.append(
            _tune_level(
                initial_level,
                routed.filter(is_tuning_probe),
                get_neighbour_lists(postings),
                miss_rate,
            )
        )
        routed = levels[-1].route(routed)
    held_out = get_neighbour_lists(postings).join(
        routed.filter(~is_tuning_probe).selectExpr("vec_id", "lists AS searched"),
        "vec_id",
    )
    return (
        router,
        levels,
        held_out.selectExpr("avg(int(arrays_overlap(lists, searched)))").first()[0],
    )


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> PostingIndex:
    """Index every valid row (`vec_id`, `embedding`) for top-`k` search at approximately the target `recall`."""
    vectors, metrics = materialize_with_metrics(filter_valid_vectors(embeddings))
    index_dim = vectors.select(F.mode(F.size("embedding"), deterministic=True)).first()[
        0
    ]
    has_index_dim = F.size("embedding") == F.lit(index_dim)
    sample = bounded_sample(
        vectors.filter(has_index_dim), "vec_id", settings.max_sample, "centroids"
    )
    sample_matrix = as_matrix(sample.toArrow()["embedding"])
    num_centroids = min(
        ceil(metrics["rows"] / settings.list_size),
        settings.graph_size,
        len(sample_matrix),
    )
    centroids = (
        fit_balanced_centroids(sample_matrix, num_centroids)
        if num_centroids
        else np.zeros((1, 0))
    )

    postings, metrics = materialize_with_metrics(
        vectors.withColumn(
            "lists", _assign_posting_lists(CentroidGraph.of(centroids), settings)
        ),
        homes=F.expr("collect_set(if(lists[0] < 0, NULL, lists[0]))"),
    )
    list_ids = np.array(sorted(metrics["homes"]) or [0], np.int32)
    router = Router(CentroidGraph.of(centroids[list_ids]), list_ids, k)
    splits = split_lists(
        postings,
        settings.list_size,
        settings.max_list_size,
        settings.fanout,
        settings.page_size,
    )
    router, levels, measured_recall = _calibrate_routing(
        postings.filter(has_index_dim), router, splits, settings, recall
    )
    return PostingIndex(
        splits[-1][1] if splits else postings, router, levels, settings, measured_recall
    )
