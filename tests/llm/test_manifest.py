"""Test manifests against in-memory reference Merkle trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, table
from tillhouse.llm.manifest import (
    Manifest,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint; source string; lang string; n_chars bigint; text string"
)


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def expected_leaf_hash(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def expected_merkle_tree(leaves, arity):
    """Return the Merkle root and each leaf's proof (its sibling hashes in bottom-up order)."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof += groups[group_index][:offset] + groups[group_index][offset + 1 :]
        nodes, leaves_per_node = list(map(digest, groups)), leaves_per_node * arity
    return nodes[0], proofs


def expected_manifest(rows, arity=3):
    """Return the expected (doc_id, leaf, subroot, root, proof digest) for each row."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    source_leaves = [
        sorted(
            (r[0] is not None, r[0], expected_leaf_hash(r))
            for r in rows
            if r[1] == source
        )
        for source in sources
    ]
    subtrees = [
        expected_merkle_tree([leaf for *_, leaf in leaves], arity)
        for leaves in source_leaves
    ]
    root, subroot_proofs = expected_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, leaf, subroot, root, digest(leaf_proof + subroot_proof))
        for leaves, (subroot, leaf_proofs), subroot_proof in zip(
            source_leaves, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(leaves, leaf_proofs)
    ]


def collect_proofs(proofs_df):
    return to_multiset(
        proofs_df, "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))
    )


def make_corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (i * 37 % 101 - 9, source, "en", i, f"text {i} é")
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_proofs_match_reference_merkle_tree(spark, tmp_path, arity):
    rows = make_corpus({"big": 28, None: 3, "": 1, "😀": 2, "ｚ": 4, "Z": 9, "a": 10})
    build_manifest(
        table(spark, DOCUMENTS_SCHEMA, rows).repartition(3), str(tmp_path), arity
    )
    manifest = Manifest.open(spark, str(tmp_path))
    proofs_df = manifest.proofs().withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    assert collect_proofs(proofs_df.filter("folded = root")) == to_multiset(
        expected_manifest(rows, arity)
    ) and manifest.rows == len(rows)


def test_tampered_rows_fail_verification(spark, tmp_path):
    rows = [
        (1, "s", "en", 2, "ab"),
        (2, "s", None, 0, ""),
        (3, "t", "de", 1, "c"),
        (3, "t", "de", 1, "d"),
    ]
    manifest = build_manifest(table(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path))
    # Tampering cases: changed text, shifted field boundary, null instead of empty, changed source, and changed ID.
    tampered_rows = [
        (1, "s", "en", 2, "aB"),
        (1, "se", "n", 2, "ab"),
        (2, "s", None, 0, None),
        (3, "s", "de", 1, "c"),
    ]
    result_df = manifest.verify(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, rows[0], *tampered_rows, (9, "s", "en", 2, "ab")],
        )
    )
    expected_valid = [
        (1, True, 2, True),
        (2, True, 1, True),
        (3, True, 1, True),
        (3, True, 1, True),
    ]
    expected_invalid = [(row[0], False, 1, True) for row in tampered_rows] + [
        (9, False, 1, False)
    ]
    assert to_multiset(
        result_df, "doc_id", "verified", "copies", F.isnotnull("folded_root")
    ) == to_multiset(expected_valid + expected_invalid)


def test_handles_edge_case_rows(spark, tmp_path, as_on_large_data):
    rows = [
        (None,) * 5,
        (None, None, "", 0, ""),
        (1, None, "en", 1, "long " * 200_000),
        *[(1, "s", "-", 1, "-")] * 4,
    ]
    clashing_cols = [
        f"'mine' AS {name}"
        for name in ("hash", "place", "tree", "number", "claim", "copies")
    ]
    corpus_df = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", *clashing_cols)
    manifest = build_manifest(corpus_df, str(tmp_path))
    assert collect_proofs(manifest.proofs()) == to_multiset(expected_manifest(rows))
    assert to_multiset(manifest.verify(corpus_df), "verified", "copies") == {
        (True, 1): 3,
        (True, 4): 1,
    }


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    row = (1, "s", "en", 1, "x")
    single_row_df = table(spark, DOCUMENTS_SCHEMA, [row])
    assert collect_proofs(
        build_manifest(single_row_df, str(tmp_path / "one")).proofs()
    ) == to_multiset([(1, *[expected_leaf_hash(row)] * 3, digest([]))])
    empty_manifest = build_manifest(
        table(spark, DOCUMENTS_SCHEMA, []), str(tmp_path / "none")
    )
    assert (
        empty_manifest.root,
        empty_manifest.rows,
        empty_manifest.proofs().collect(),
    ) == (None, 0, [])
    assert to_multiset(empty_manifest.verify(single_row_df), "verified") == {
        (False,): 1
    }
