"""Split oversized posting lists to keep list sizes bounded as the index grows.

Sublist centroids are fitted within a task on a sample of the parent list and stored in a DataFrame.
Vectors and queries are cogrouped with them by list and page, so no single machine has to hold all
centroids of a level or all vectors of a list.

Vector rows have `vec_id`, `embedding` and `lists` (posting list IDs). Each sublist (`part`) becomes a
list at the next level. Lists with negative IDs are never split.
"""

from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.centroid_graph import (
    as_matrix,
    fit_balanced_centroids,
    pairwise_distances,
)
from tillhouse.llm.sampling import uniform_from_seeds
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# A sublist with more than this fraction of its parent list consists of near-duplicate vectors that further
# splitting would not separate. Leaving it unsplit also keeps the number of levels logarithmic.
_UNSPLITTABLE_FRACTION = 0.95

_SAMPLE_PER_PART = 16


def explode_postings(vectors: DataFrame) -> DataFrame:
    """Return one row per vector and `list` it belongs to."""
    return vectors.selectExpr("* EXCEPT (lists)", "explode(lists) AS list")


def list_sizes(vectors: DataFrame) -> DataFrame:
    """Return the `size` of each non-empty `list`."""
    return explode_postings(vectors).groupBy("list").agg(F.count("*").alias("size"))


@dataclass(frozen=True)
class SplitLevel:
    """One level of splits: the sublists' `centroids` (`list`, `part`, `centroid`) and their number of `postings`.

    A query is routed to the `width` nearest sublists across all its lists. The nearest `least` are always
    kept; the rest are pruned if their distance exceeds `ratio` times the smallest distance.
    """

    centroids: DataFrame
    page_size: int
    postings: int = 0
    width: int = 1
    least: int = 1
    ratio: float = inf

    def nearest_in_each_list(self, vectors: DataFrame) -> DataFrame:
        """Return each vector's `width` nearest sublists per split list: `vec_id`, `list`, `part`, `apart` (distance)."""
        width = self.width

        def find_nearest(page: pa.Table, sublists: pa.Table) -> pa.Table:
            sublists = sublists.sort_by("part")
            centroids = as_matrix(sublists["centroid"])
            distances = pairwise_distances(
                as_matrix(page["embedding"]).reshape(len(page), centroids.shape[1]),
                centroids,
            )
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :width]
            row_idx = np.repeat(np.arange(len(page)), nearest.shape[1])
            sublist_idx = nearest.ravel()
            matches = (
                page.select(["vec_id", "list"])
                .take(row_idx)
                .append_column("part", sublists["part"].take(sublist_idx))
            )
            return matches.append_column(
                "apart", pa.array(distances[row_idx, sublist_idx])
            )

        split_sizes = list_sizes(vectors).join(self.centroids, "list", "semi")
        page_counts = materialize(
            split_sizes.selectExpr("list", f"ceil(size / {self.page_size}) AS pages")
        )
        entries = lookup(explode_postings(vectors), page_counts, ["list"], "inner")
        entries = entries.selectExpr(
            "* EXCEPT (pages)", "pmod(xxhash64(vec_id), pages) AS page"
        )
        sublists = self.centroids.join(page_counts, "list")
        sublists = sublists.selectExpr(
            "* EXCEPT (pages)", "explode(sequence(0, pages - 1)) AS page"
        )
        cogrouped = entries.groupBy("list", "page").cogroup(
            sublists.groupBy("list", "page")
        )
        return cogrouped.applyInArrow(
            find_nearest, "vec_id bigint, list bigint, part bigint, apart double"
        )

    def ranked_parts(self, queries: DataFrame) -> DataFrame:
        """Return each query's `width` nearest sublists, with their `rank` and the minimum `ratio` that keeps them."""
        window_sql = "OVER (PARTITION BY vec_id ORDER BY apart, part)"
        ranked = self.nearest_in_each_list(queries).selectExpr(
            "*", f"row_number() {window_sql} AS rank"
        )
        ratio_sql = (
            f"coalesce(try_divide(apart, min(apart) {window_sql}), double('infinity'))"
        )
        return ranked.filter(F.col("rank") <= self.width).selectExpr(
            "*", f"if(rank <= {self.least}, 1, {ratio_sql}) ratio"
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Replace each query's split lists with the sublists to probe."""
        return _reassign_vectors(
            queries, self.ranked_parts(queries).filter(F.col("ratio") <= self.ratio)
        )


def _reassign_vectors(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    sublists_by_distance = F.expr(
        "array_distinct(sort_array(collect_list(struct(apart, part))).part) AS parts"
    )
    updates = assignments.groupBy("vec_id").agg(
        F.collect_set("list").alias("split"), sublists_by_distance
    )
    lists_sql = "coalesce(concat(array_except(lists, split), parts), lists) AS lists"
    return materialize(
        vectors.join(updates, "vec_id", "left").selectExpr(
            "vec_id", "embedding", lists_sql
        )
    )


def _fit_part_centroids(
    postings: DataFrame, oversized: DataFrame, target_size: int, fanout: int
) -> DataFrame:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = np.unique(as_matrix(sample["embedding"]), axis=0)
        num_centroids = min(
            ceil(sample["size"][0].as_py() / target_size), fanout, len(points)
        )
        centroids = fit_balanced_centroids(points, num_centroids).tolist()
        return pa.table(
            {
                "list": sample["list"][:num_centroids],
                "number": np.arange(num_centroids),
                "centroid": centroids,
            }
        )

    entries = lookup(explode_postings(postings), oversized, ["list"], "inner")
    sampled = entries.filter(
        uniform_from_seeds("list", "vec_id") * F.col("size") < _SAMPLE_PER_PART * fanout
    )
    fitted = sampled.groupBy("list").applyInArrow(
        fit_centroids, "list bigint, number bigint, centroid array<double>"
    )
    return materialize(
        fitted.selectExpr(
            "list", "shiftrightunsigned(xxhash64(list, number), 1) AS part", "centroid"
        )
    )


def split_lists(
    postings: DataFrame,
    target_size: int,
    max_list_size: int,
    fanout: int,
    page_size: int,
) -> list[tuple[SplitLevel, DataFrame]]:
    """Repeatedly split lists larger than `max_list_size` into at most `fanout` sublists of about `target_size`.

    Returns each level with its resulting postings. Each posting is reassigned to the nearest sublist of its list,
    which preserves each vector's replica count. Only lists of near-duplicate vectors remain oversized.
    """
    levels = []
    sizes = list_sizes(postings).filter("list >= 0")
    while not (
        oversized := materialize(sizes.filter(F.col("size") > max_list_size))
    ).isEmpty():
        centroids = _fit_part_centroids(postings, oversized, target_size, fanout)
        assignments, metrics = materialize_with_metrics(
            SplitLevel(centroids, page_size).nearest_in_each_list(postings)
        )
        sublist_sizes = materialize(
            assignments.groupBy("list", "part").agg(F.count("*").alias("held"))
        )
        postings = _reassign_vectors(postings, assignments)
        used_centroids = materialize(
            centroids.join(sublist_sizes, ["list", "part"], "semi")
        )
        levels.append(
            (SplitLevel(used_centroids, page_size, metrics["rows"]), postings)
        )
        splittable = sublist_sizes.join(oversized, "list").filter(
            F.col("held") <= _UNSPLITTABLE_FRACTION * F.col("size")
        )
        sizes = splittable.selectExpr("part AS list", "held AS size")
    return levels
