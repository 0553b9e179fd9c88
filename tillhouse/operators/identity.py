"""Identity resolution: keys linked by shared values, directly or transitively, belong to the same entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.joins import (
    Lookup,
    join_on,
    lookup,
    lookup_all,
    filter_by_keys,
)
from tillhouse.operators.merge import find_new_rows
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize, materialize_with_metrics


def find_key_components(
    rows: DataFrame, key: str, match_columns: Sequence[str]
) -> DataFrame:
    """Return the `component` of every key that shares its `match_columns` values with another key.

    Rows with a null in any of those columns are ignored. Each key is linked only to the minimum key for
    a value, so a value shared by n keys produces n - 1 edges rather than all pairs.
    """
    links = rows.select(key, *match_columns).dropna()
    hubs = (
        links.groupBy(*match_columns)
        .agg(F.min(key).alias("_hub"), F.max(key).alias("_last"))
        .filter("_hub != _last")
        .drop("_last")
    )
    edges = lookup(links, hubs, match_columns, "inner").selectExpr(
        f"{quoted(key)} AS a", "_hub AS b"
    )
    return connected_components(edges).withColumnRenamed("node", key)


def compute_link_changes(
    stored: DataFrame | None, rows: DataFrame, key: str, match_columns: Sequence[str]
) -> DataFrame:
    """Compute the upserts from `rows` for a link table of keys, their `match_columns` values and their `component`.

    New links have `action` 'I', and stored links whose component changes have 'U'. Each stored component
    is contracted to a single node and included only if a new link touches it, so the graph size is
    proportional to the new data. When components merge, the largest keeps its label, so a stored link is
    rewritten only when its component at least doubles in size.
    """
    link_columns = [key, *match_columns]
    incoming = materialize(rows.select(*link_columns).dropna().distinct())
    if stored is None:
        labelled = lookup(
            incoming, find_key_components(incoming, key, match_columns), [key]
        )
        return labelled.withColumns(
            {"component": F.coalesce("component", key), "action": F.lit("I")}
        )

    stored_links = stored.withColumnRenamed("component", "node")
    key_matches = materialize(
        filter_by_keys(stored_links, [quoted(key)], incoming.select(key))
    )
    new_links = lookup(
        find_new_rows(incoming, key_matches, link_columns),
        key_matches.select(key, "node").distinct(),
        [key],
    )
    new_links = materialize(new_links.withColumn("node", F.coalesce("node", key)))
    value_matches = filter_by_keys(
        stored_links, list(map(quoted, match_columns)), new_links.select(*match_columns)
    )
    merged = find_key_components(
        materialize(
            union_by_name([new_links, value_matches])
            .select("node", *match_columns)
            .distinct()
        ),
        "node",
        match_columns,
    )

    sizes = (
        filter_by_keys(stored_links, ["node"], merged.select("node"))
        .groupBy("node")
        .agg(F.expr("count(*) AS links"))
    )
    largest_node = F.expr("max(struct(links, node)).node AS heir")
    surviving_labels = (
        join_on(merged, sizes, ["node"], "left").groupBy("component").agg(largest_node)
    )
    label_mapping = materialize(
        lookup(merged, surviving_labels, ["component"])
        .filter("node != heir")
        .select("node", "heir")
    )
    inserts = lookup(new_links, label_mapping, ["node"]).withColumn(
        "action", F.lit("I")
    )
    updates = lookup(stored_links, label_mapping, ["node"], "inner").withColumn(
        "action", F.lit("U")
    )
    return union_by_name([inserts, updates]).select(
        *link_columns, F.coalesce("heir", "node").alias("component"), "action"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (a, b) to another node with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): every node is mapped to the
    neighbour with the smallest hash until no edges remain. Each iteration shrinks the graph by a constant
    factor regardless of its shape, so a chain of n nodes takes O(log n) iterations. High-degree nodes are
    reduced by partial aggregation and split in the joins. Every iteration is materialized to shared storage,
    so losing an executor costs one task.
    """
    mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .filter("a != b")
            .distinct()
        )
        if not metrics["rows"]:
            break
        mappings.append(_find_min_neighbours(edges, salt=len(mappings)))
        endpoint_lookups = [
            Lookup(mappings[-1].toDF(endpoint, f"moved_{endpoint}"), [endpoint])
            for endpoint in ("a", "b")
        ]
        edges = lookup_all(edges, endpoint_lookups).selectExpr(
            "moved_a AS a", "moved_b AS b"
        )
    return (
        materialize(_compose_node_mappings(mappings)).toDF("node", "component")
        if mappings
        else edges.toDF("node", "component")
    )


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    def build_rank_expr(node: str) -> str:
        return f"named_struct('rank', xxhash64({salt}, {node}), 'node', {node})"

    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({build_rank_expr('a')}, {build_rank_expr('b')}) AS best",
        )
        .groupBy("node")
        .agg(F.expr("min(best).node AS target"))
    )


def _compose_node_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into each node's final target. The later, smaller ones are joined first."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup(mapping, composed.toDF("target", "last"), ["target"])
        composed = joined.selectExpr("node", "coalesce(last, target) AS target")
    return composed
