"""Merkle manifest for a dataset: a single root hash covering all rows, plus an inclusion proof per row.

Each row is a leaf. The leaves of each source are sorted by id and form a tree in which every group of `arity`
siblings (the last may be smaller) is hashed into a parent. The per-source subroots, sorted by source in byte
order with nulls first, form a top-level tree in the same way. All digests are hex-encoded SHA-256.

Each level is self-joined once per sibling on the sibling's computed position, and the first node of each group
emits the parent. All source trees are built together and each join key is bounded by one sibling group, so
large sources cause no skew. Text is hashed map-side and never shuffled.

Null hashes differently from every value, including the empty string, and text is never truncated. Null ids
sort first within a source, ties on id are broken by hash, and duplicate rows each get their own leaf.
Columns outside the hashed fields are ignored. An empty table has no root.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.llm.storage import freeing_shuffles
from tillhouse.operators.joins import Lookup, lookup, lookup_all
from tillhouse.operators.keys import with_sequential_ids
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.files import Folder
from tillhouse.sources.parquet import write_with_metrics
from tillhouse.sources.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# `place` is the node's index in a level of `width` nodes; `before` and `after` are its left and right sibling digests.
# At the leaf level, `member` identifies what the leaf represents: a document id or a source's tree id.
_NODES_SCHEMA = "tree bigint, place bigint, width bigint, member bigint, hash string, before string, after string"
_SUMMARY_FILENAME = "manifest.json"


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as `<byte length>:<value>`, or as `-` if null."""
    values = [F.col(quoted(name)).cast("string") for name in fields]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered leaf to root and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the `before` and `after` sibling digests. Sibling k is at offset k, wrapping around within the group."""
    slot = f"place % {arity}"
    offsets = range(1, arity)
    joined = nodes
    for offset in offsets:
        target_position = (
            "place ^ 1"
            if arity == 2
            else f"place - {slot} + pmod({slot} - {offset}, {arity})"
        )
        siblings = nodes.selectExpr(
            "tree", f"{target_position} AS place", f"hash AS sibling_{offset}"
        )
        joined = joined.join(siblings.hint("merge"), ["tree", "place"], "left")

    def concat_siblings(comparison: str) -> str:
        exprs = [
            f"if({slot} + {offset} {comparison} {arity}, sibling_{offset}, NULL)"
            for offset in offsets
        ]
        return f"concat_ws('', {', '.join(exprs)})"

    return joined.selectExpr(
        *nodes.columns,
        f"{concat_siblings('>=')} AS before",
        f"{concat_siblings('<')} AS after",
    )


def _write_levels(leaves: DataFrame, arity: int, folder: Folder) -> DataFrame:
    """Write the trees level by level and return the root node of each."""
    nodes, roots = leaves, []
    for height in count():
        path = (folder / f"{height:02d}").path
        level, metrics = write_with_metrics(
            _with_siblings(nodes, arity), path, widest=F.max("width")
        )
        nodes = level.filter(f"place % {arity} = 0 AND width > 1").selectExpr(
            "tree",
            f"place div {arity} AS place",
            f"(width + {arity - 1}) div {arity} AS width",
            "sha2(hash || after, 256) AS hash",
        )
        roots.append(level.filter("width = 1"))
        if (metrics["widest"] or 0) <= arity:
            return union_by_name([*roots, nodes]).select("tree", "hash")


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest with `rows` leaves. Given a trusted `root`, any row can be verified from its proof alone."""

    folder: Folder
    root: str | None
    rows: int
    arity: int
    fields: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        folder = Folder(spark, path)
        return cls(folder, **folder.read_record(_SUMMARY_FILENAME))

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` (the sibling digests per level) for every leaf."""
        leaves, *upper_levels = self._levels("documents")
        return self._proven(leaves.withColumnRenamed("member", "doc_id"), upper_levels)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify rows against the manifest. Duplicate rows are reported once, with their count in `copies`.

        Each row is matched to a leaf by hash, falling back to the first leaf with the same id, and gets the
        columns of `proofs`. `folded_root` is recomputed from the row's own hash and that proof, and the row is
        `verified` if it equals the root. Rows with an unknown id have no proof and fail verification.
        """
        leaves, *upper_levels = self._levels("documents")
        first_leaf = F.expr("min(struct(tree, place, width, hash, before, after))")
        by_hash = leaves.groupBy(F.col("hash").alias("claim")).agg(
            first_leaf.alias("equal")
        )
        by_id = leaves.groupBy(F.col("member").alias("doc_id")).agg(
            first_leaf.alias("namesake")
        )
        hashed = documents.groupBy("doc_id", leaf_hash(self.fields).alias("claim")).agg(
            F.count("*").alias("copies")
        )
        matched = lookup_all(
            hashed,
            [Lookup(by_hash, ["claim"]), Lookup(by_id, ["doc_id"], nulls_match=True)],
        )
        resolved = matched.withColumn("node", F.coalesce("equal", "namesake")).select(
            *hashed.columns, "node.*"
        )
        return (
            self._proven(resolved, upper_levels, "claim", "copies")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("claim"), F.col("proof"))
            )
            .selectExpr(
                "* EXCEPT (claim)", "coalesce(folded_root = root, false) AS verified"
            )
        )

    def _levels(self, subfolder: str) -> list[DataFrame]:
        folder = self.folder / subfolder
        return [
            folder.spark.read.schema(_NODES_SCHEMA).parquet((folder / height).path)
            for height in folder.names()
        ]

    def _with_steps(
        self, leaves: DataFrame, upper_levels: Sequence[DataFrame]
    ) -> DataFrame:
        """Add each leaf's proof `steps` up to its tree's root. Joins top-down to avoid shuffling the longest arrays."""
        step_expr = "if(width = 1, array(), array(struct(before, after)))"
        nodes = None
        for level in reversed([leaves, *upper_levels]):
            if nodes is None:
                nodes = level.selectExpr("*", f"{step_expr} AS steps")
                continue
            parents = nodes.selectExpr(
                "tree", "place AS parent", "steps AS above"
            ).hint("merge")
            children = level.selectExpr("*", f"place div {self.arity} AS parent")
            joined = children.join(parents, ["tree", "parent"], "left")
            nodes = joined.selectExpr(
                *level.columns,
                f"concat({step_expr}, coalesce(above, array())) AS steps",
            )
        return nodes

    def _proven(
        self,
        leaves: DataFrame,
        upper_levels: Sequence[DataFrame],
        *passthrough_cols: str,
    ) -> DataFrame:
        subroots, *source_levels = self._levels("sources")
        sources = self._with_steps(subroots, source_levels).selectExpr(
            "member AS tree", "hash AS subroot", "steps AS onward"
        )
        return lookup(
            self._with_steps(leaves, upper_levels), materialize(sources), ["tree"]
        ).select(
            "doc_id",
            F.col("hash").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            F.concat("steps", "onward").alias("proof"),
            *passthrough_cols,
        )


def _assign_leaf_positions(
    documents: DataFrame, fields: Sequence[str], folder: Folder
) -> tuple[DataFrame, dict]:
    """Assign each leaf a `place` in its source's `tree`. Also return the counts of `leaves` and trees (`rows`)."""
    hashed = documents.select(
        "source",
        F.col("doc_id").cast("bigint").alias("member"),
        leaf_hash(fields).alias("hash"),
    )
    # `serial` is only a tiebreaker that lets the sort split duplicate rows; their order does not affect the result.
    leaves = materialize(hashed.withColumn("serial", F.monotonically_increasing_id()))
    sort_keys = [
        F.isnotnull("source"),
        "source",
        F.isnotnull("member"),
        "member",
        "hash",
        "serial",
    ]
    numbered = with_sequential_ids(leaves, sort_keys, "number")
    source_ranges = numbered.groupBy("source").agg(
        F.expr("min(number) AS tree"), F.expr("count(*) AS width")
    )
    trees, counts = write_with_metrics(
        source_ranges, (folder / "trees").path, leaves=F.expr("coalesce(sum(width), 0)")
    )
    joined = lookup(numbered, trees, ["source"], nulls_match=True)
    return (
        joined.selectExpr("tree", "number - tree AS place", "width", "member", "hash"),
        counts,
    )


def build_manifest(
    documents: DataFrame, path: str, arity: int = 3, fields: Sequence[str] = LEAF_FIELDS
) -> Manifest:
    """Write a manifest of the documents' `fields` to a new path. It cannot be opened until the write completes."""
    if arity < 2:
        raise ValueError("a parent needs room for at least two children")
    folder = Folder(documents.sparkSession, path)
    with freeing_shuffles(folder.spark):
        leaves, counts = _assign_leaf_positions(documents, fields, folder)
        subroots = with_sequential_ids(
            _write_levels(leaves, arity, folder / "documents"), ["tree"], "number"
        ).selectExpr(
            "0L AS tree",
            "number - 1 AS place",
            f"{counts['rows']}L AS width",
            "tree AS member",
            "hash",
        )
        root_row = _write_levels(subroots, arity, folder / "sources").first()
    summary = {
        "root": root_row and root_row.hash,
        "rows": counts["leaves"],
        "arity": arity,
        "fields": list(fields),
    }
    folder.write_record(_SUMMARY_FILENAME, summary)
    return Manifest(folder, **summary)
