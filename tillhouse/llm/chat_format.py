"""Serialize conversations to ChatML with a loss mask, and parse them back.

A turn consists of `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Text is escaped by
inserting a backslash between every `<` and `|` separated by zero or more backslashes. This neutralizes
control tokens and prevents turn injection. Removing one backslash restores the original.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.reply_trees import MESSAGE_KEY
from tillhouse.llm.storage import freeing_shuffles
from tillhouse.llm.words import text_or_empty
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E"


def escape(text: Column) -> Column:
    """Escape ChatML control tokens in the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _join_messages(branches: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each message's `role` and `text` to the branches, partitioned by tree to avoid a downstream shuffle."""
    contents = messages.select(
        *MESSAGE_KEY, F.struct("role", text_or_empty()).alias("content")
    ).dropna()
    with freeing_shuffles(messages.sparkSession):
        branches = materialize(branches)
        unmatched_keys = materialize(
            join_on(
                contents.select(*MESSAGE_KEY).distinct(), branches, MESSAGE_KEY, "anti"
            )
        )
    # A join would repartition by message key. The window matches the same rows while staying partitioned by tree.
    return (
        union_by_name([branches, lookup(contents, unmatched_keys, MESSAGE_KEY, "anti")])
        .repartition("tree_id")
        .withColumn("content", F.max("content").over(Window.partitionBy(*MESSAGE_KEY)))
        .filter("branch IS NOT NULL AND content IS NOT NULL")
        .select(*branches.columns, "content.*")
    )


def format_branches(
    branches: DataFrame, messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Format each branch from `select_top_branches` as a ChatML conversation.

    Returns one row per branch with `tree_id`, `branch`, `branch_score`, `text` and `loss_spans`. The spans cover
    the texts of `trained_role`, as UTF-8 byte offsets from `start` (inclusive) to `end` (exclusive).

    `messages` provides each message's `role` and `text`. Nulls are treated as empty, and duplicate keys resolve to
    the maximum (role, text). Messages outside the branches are dropped before partitioning by tree, so a task holds
    only what it outputs, one conversation at a time. Texts are never truncated, and empty `branches` yields no rows.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")
    )
    turns = _join_messages(branches, messages).withColumn("text", escape(F.col("text")))
    formatted_turns = turns.select(
        "tree_id",
        "branch",
        "branch_score",
        "position",
        F.concat(header, "text", F.lit(TURN_END)).alias("turn"),
        F.when(F.col("role") == trained_role, F.octet_length("text")).alias(
            "trained_bytes"
        ),
    )
    end_offset = F.sum(F.octet_length("turn")).over(
        Window.partitionBy("tree_id", "branch").orderBy("position")
    )
    span_expr = "if(trained_bytes IS NULL, NULL, named_struct('start', text_end - trained_bytes, 'end', text_end))"
    return (
        formatted_turns.withColumn("text_end", end_offset - len(TURN_END))
        .groupBy("tree_id", "branch", "branch_score")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(position, turn))).turn, '') AS text"
            ),
            F.expr(f"sort_array(collect_list({span_expr})) AS loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with their original `role` and `text`."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span in a formatted conversation."""

    def extract_spans(encoded: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start = (span["start"] + 1).cast("int")
            length = (span["end"] - span["start"]).cast("int")
            return unescape(F.substring(encoded, start, length).cast("string"))

        return F.transform(loss_spans, decode_span)

    # Wrap the bytes in a single-element array so the text is encoded once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
