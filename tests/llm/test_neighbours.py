"""Tests for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import to_multiset
from tillhouse.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    pairwise_distances,
)
from tillhouse.llm.list_splitting import explode_postings, list_sizes
from tillhouse.llm.neighbours import IndexSettings, build_index, find_exact_neighbours


def make_embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.selectExpr("*", "'mine' AS lists", "'mine' AS score")


def clustered(draw):
    return (draw.standard_normal((30, 16)) * 3)[
        draw.integers(30, size=4000)
    ] + draw.standard_normal((4000, 16))


def even(draw):
    return draw.standard_normal((4000, 32))


def one_third_equal(draw):
    return np.where(np.arange(4000)[:, None] % 3 == 0, 0.3, clustered(draw))


def brute_force_neighbours(points, query_ids):
    pairs = set()
    for query in query_ids:
        order = np.argsort(
            np.linalg.norm(points - points[query], axis=1), kind="stable"
        )
        pairs |= {(query, vec_id) for vec_id in order[order != query][:10]}
    return pairs


@pytest.mark.parametrize(
    ("shape", "most_lists"), [(clustered, 0.2), (even, 0.7), (one_third_equal, 0.3)]
)
def test_recall_against_brute_force(spark, shape, most_lists):
    points = shape(np.random.default_rng(1)).astype(np.float32).astype(np.float64)
    vectors = make_embeddings(spark, enumerate(points.tolist()))
    index = build_index(
        vectors,
        settings=IndexSettings(
            list_size=32, max_sample=2000, page_size=200, batch_size=8
        ),
    )
    assert index.postings.count() == 4000 and index.recall >= 0.95
    assert (
        np.mean([len(lists) for lists in index.router.lists_for(points[::50])])
        < most_lists * 125
    )

    results = sorted(index.search(vectors.filter("vec_id % 50 = 0")).collect())
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, 4000, 50) for rank in range(1, 11)
    ]
    assert results == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    expected = brute_force_neighbours(points, range(0, 4000, 50))
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.93 * len(expected)
    exact_distances = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_distances, abs=1e-12)


@pytest.mark.parametrize(
    ("shape", "fanout", "long_lists"), [(clustered, 8, 0), (one_third_equal, 256, 3)]
)
def test_splits_posting_lists_when_vectors_exceed_graph_capacity(
    spark, shape, fanout, long_lists
):
    points = shape(np.random.default_rng(1)).astype(np.float32).astype(np.float64)
    vectors = make_embeddings(spark, enumerate(points.tolist()))
    settings = IndexSettings(
        list_size=16, max_list_size=96, fanout=fanout, graph_size=4, page_size=300
    )
    index = build_index(vectors, settings=settings)
    sizes = list_sizes(index.postings)
    assert (
        len(index.levels) >= 2
        and index.postings.filter("size(lists) BETWEEN 1 AND 3").count() == 4000
    )
    assert sizes.filter("size > 96").count() <= long_lists and index.recall >= 0.95

    queries = routed = vectors.filter("vec_id % 50 = 0")
    results = index.search(queries).collect()
    expected = brute_force_neighbours(points, range(0, 4000, 50))
    assert len(results) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.93 * len(expected)
    for level in (index.router, *index.levels):
        routed = level.route(routed)
    assert (
        explode_postings(routed).join(sizes, "list").count()
        < 0.25 * queries.count() * sizes.count()
    )


def test_distance_bound_pruning_matches_full_scan_of_probed_lists(spark):
    points = np.random.default_rng(6).integers(1, 4, size=(1000, 20)).astype(float)
    vectors = make_embeddings(spark, enumerate(points.tolist()))
    index = build_index(vectors, settings=IndexSettings(list_size=8, probes=40))
    assigned_lists = dict(index.postings.select("vec_id", "lists").collect())
    expected = []
    probed_lists = dict(
        zip(range(0, 1000, 20), map(set, index.router.lists_for(points[::20])))
    )
    for query, lists in probed_lists.items():
        candidates = [
            vec_id
            for vec_id in range(1000)
            if vec_id != query and lists.intersection(assigned_lists[vec_id])
        ]
        candidates.sort(
            key=lambda vec_id: ((points[vec_id] - points[query]) ** 2).sum()
        )
        expected += [
            (query, rank, vec_id) for rank, vec_id in enumerate(candidates[:10], 1)
        ]
    assert np.median([len(lists) for lists in probed_lists.values()]) > 20
    assert to_multiset(
        index.search(vectors.filter("vec_id % 20 = 0")).drop("score")
    ) == to_multiset(expected)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(0, [1, 1]), (2, [4, 5]), (1, [5, 4]), (1, [5, 4]), (3, [1, 1])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    vectors = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    )
    result_df = build_index(vectors).search(
        vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 3, 0.0), (0, 2, 1, 5.0), (0, 3, 2, 5.0)]
    )


def test_supports_mixed_dimensions_and_exact_search_has_full_recall(spark):
    rng = np.random.default_rng(3)
    points = [
        rng.integers(1, 9, size=dim).astype(float)
        for dim in [12] * 500 + [5] * 60 + [2] * 3
    ]
    vectors = make_embeddings(spark, enumerate(point.tolist() for point in points))
    index = build_index(
        vectors,
        recall=0.5,
        settings=IndexSettings(list_size=8, page_size=40, batch_size=8),
    )

    def find_nearest(query):
        candidates = [
            n
            for n, point in enumerate(points)
            if n != query and len(point) == len(points[query])
        ]
        ranked = sorted(
            candidates, key=lambda vec_id: ((points[vec_id] - points[query]) ** 2).sum()
        )
        return [(query, rank, vec_id) for rank, vec_id in enumerate(ranked[:10], 1)]

    expected = [row for query in range(0, 563, 20) for row in find_nearest(query)]
    queries = vectors.filter("vec_id % 20 = 0")
    assert to_multiset(index.search(queries, exact=True).drop("score")) == to_multiset(
        expected
    )
    assert to_multiset(
        index.search(queries).filter("query_id >= 500").drop("score")
    ) == to_multiset(expected[250:])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_embeddings(spark, rows)
    assert build_index(vectors).search(vectors).collect() == []


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = clustered(np.random.default_rng(2))
    centroids = fit_balanced_centroids(points, 250)
    assignments = pairwise_distances(points, centroids).argmin(axis=1)
    assert np.bincount(assignments).max() <= 3 * 16
    assert (
        CentroidGraph.of(centroids).nearest(points[:500], 24)[0][:, 0]
        == assignments[:500]
    ).mean() > 0.98


@pytest.mark.parametrize("count", [1, 2, 25, 64, 300])
def test_full_width_beam_search_ranks_all_centroids(count):
    points = even(np.random.default_rng(4))
    indices, distances = CentroidGraph.of(points[:count]).nearest(points[-40:], 300)
    expected = np.linalg.norm(points[-40:, None] - points[:count], axis=2)
    assert (indices == expected.argsort(axis=1)).all() and distances == pytest.approx(
        np.sort(expected, axis=1), rel=1e-10
    )


def test_exact_search_is_numerically_stable_for_large_coordinates(spark):
    points = 1e9 + np.random.default_rng(5).integers(0, 4, size=(700, 6))
    arrow_table = pa.table({"vec_id": np.arange(700), "embedding": points.tolist()})
    result_df = find_exact_neighbours(
        spark.createDataFrame(arrow_table), arrow_table, 10
    )
    assert to_multiset(result_df, "query_id", "vec_id") == to_multiset(
        list(brute_force_neighbours(points, range(700)))
    )
