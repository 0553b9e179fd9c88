"""Select conversations from reply trees.

A message is keyed by `tree_id` and `message_id` and replies to the message `parent_id` in the same tree.
Each root-to-leaf path is a branch. Paths are traversed by pointer doubling: every self-join doubles
the distance to the known ancestor, so depth d takes log2(d) joins, using only ids and scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import row_hash
from tillhouse.llm.storage import freeing_shuffles
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.rows import deduplicate_by_max, union_by_name
from tillhouse.sources.scratch import materialize, materialize_with_metrics

MESSAGE_KEY = ["tree_id", "message_id"]


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to trees where each row replies to the previous.

    All rows are kept, including duplicates. Rows within a turn are ordered by role and text, and null
    turns sort last. Message ids are derived from the turn, so only texts that share a turn are shuffled.
    """
    turn_key = ["conv_id", "turn"]
    messages = turns.select(*turn_key, "role", "text")
    duplicate_keys = materialize(
        messages.groupBy(*turn_key).count().filter("count > 1").select(*turn_key)
    )
    unique_turns, tied_turns = (
        lookup(messages, duplicate_keys, turn_key, how, nulls_match=True)
        for how in ("anti", "semi")
    )
    rank_in_turn = F.row_number().over(
        Window.partitionBy(*turn_key).orderBy("role", "text")
    )
    conversation_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "place"
    )
    return (
        union_by_name(
            [
                unique_turns.withColumn("place", F.lit(1)),
                tied_turns.withColumn("place", rank_in_turn),
            ]
        )
        .withColumn("message_id", row_hash(["turn", "place"]))
        .withColumn("parent_id", F.lag("message_id").over(conversation_window))
        .selectExpr(
            "conv_id AS tree_id",
            "message_id",
            "parent_id",
            "0D AS score",
            "role",
            "text",
        )
    )


def _build_ancestor_tables(links: DataFrame) -> list[DataFrame]:
    """Build one ancestor table per pointer-doubling iteration.

    Table k holds the messages still unresolved before iteration k, each with its `ancestor` 2^k levels
    up and the `depth` and `total` score of the path so far. `ancestor` is null once past the root.
    """
    next_level = links.selectExpr(
        *MESSAGE_KEY, "parent_id AS ancestor", "1L AS depth", "score AS total"
    )
    tables, unresolved_count = [], None
    while unresolved_count != 0:
        table, metrics = materialize_with_metrics(
            next_level, climbing=F.count("ancestor")
        )
        if metrics["climbing"] == unresolved_count:
            break  # In a tree every iteration resolves at least one message, so only cycles remain.
        unresolved_count = metrics["climbing"]
        known_paths = union_by_name(
            [*(previous.filter("ancestor IS NULL") for previous in tables), table]
        )
        ancestor_paths = known_paths.toDF(
            "tree_id", "ancestor", "further", "depth_above", "total_above"
        )
        tables.append(table)
        if unresolved_count:
            next_level = lookup(
                table.filter("ancestor IS NOT NULL"),
                ancestor_paths,
                ["tree_id", "ancestor"],
            ).selectExpr(
                *MESSAGE_KEY,
                "further AS ancestor",
                "depth + coalesce(depth_above, 0) AS depth",
                "total + coalesce(total_above, 0) AS total",
            )
    return tables


def _select_top_leaves(
    ancestor_tables: Sequence[DataFrame], per_tree: int
) -> DataFrame:
    resolved = union_by_name(
        table.filter("ancestor IS NULL") for table in ancestor_tables
    )
    parent_keys = (
        ancestor_tables[0].selectExpr("tree_id", "ancestor AS message_id").distinct()
    )
    # Spark applies the rank limit within each task before the shuffle, so no task sorts all leaves of a tree.
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc("depth"), "message_id"
    )
    return (
        join_on(resolved, parent_keys, MESSAGE_KEY, "anti")
        .withColumn("branch_score", F.expr("total / depth"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= per_tree)
        .selectExpr(
            "tree_id", "branch", "branch_score", "message_id", "depth - 1 AS position"
        )
    )


def select_top_branches(links: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages of each tree's top branches: `tree_id`, `branch`, `branch_score`, `message_id`, `position`.

    Branches are ranked from 1 by mean message `score`, with ties broken by the longest branch and then
    the smallest leaf id. A root has position 0. Every branch is scored but only the selected ones are
    expanded, so the cost does not grow with the total length of all paths.

    Null scores count as 0. A message whose parent is null or missing is a root. Messages with null ids,
    and those in or descended from a cycle, are excluded. Rows with the same ids are deduplicated,
    keeping the highest score.
    """
    scored = links.selectExpr(
        *MESSAGE_KEY, "parent_id", "coalesce(nanvl(double(score), 0), 0) AS score"
    )
    with freeing_shuffles(links.sparkSession):
        ancestor_tables = _build_ancestor_tables(
            deduplicate_by_max(
                scored.dropna(subset=MESSAGE_KEY), MESSAGE_KEY, ["score"]
            )
        )
    paths = _select_top_leaves(ancestor_tables, per_tree)
    # Expand the paths from the longest jump to the shortest: each message adds its ancestor 2^level levels up.
    for level, table in reversed(list(enumerate(ancestor_tables[:-1]))):
        ancestors = table.filter("ancestor IS NOT NULL").select(
            *MESSAGE_KEY, "ancestor"
        )
        stack_expr = f"stack(2, message_id, position, ancestor, position - {1 << level}L) AS (message_id, position)"
        paths = (
            join_on(paths, ancestors, MESSAGE_KEY, "left")
            .selectExpr("tree_id", "branch", "branch_score", stack_expr)
            .filter("position >= 0")
        )
    return paths
