"""Tests for the predefined corpus queries on the stored tables."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.test_fingerprints import get_shingles
from tests.llm.test_language_model import ReferenceNgramModel
from tests.llm.test_manifest import expected_manifest
from tests.support import to_multiset
from tillhouse.llm import queries
from tillhouse.llm.license_notices import ALL_RIGHTS_RESERVED


@pytest.fixture(scope="module")
def texts(duck):
    return dict(duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall())


def get_fold(doc_id):
    return crc32(str(doc_id).encode()) % 5


def test_flags_documents_containing_benchmark_text_as_contaminated(
    spark, data_dir, duck, texts
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark_texts = [
        normalize(text) for (text,) in duck.sql("SELECT text FROM benchmark").fetchall()
    ]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, benchmark_texts))
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_shards_are_complete_and_balanced(spark, data_dir, texts):
    rows = queries.document_shards(spark, data_dir).collect()
    digests = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(digests)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() < max(
        row.size for row in rows
    )


def test_quality_predictions_are_accurate_on_held_out_fold(spark, data_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (get_fold(row.doc_id) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_detected_licenses_match_notices_in_text(spark, data_dir, texts):
    notices = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = {
        n: ",".join(name for name in notices if notices[name] in text.lower())
        for n, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, data_dir).collect()
    } == expected


def test_nearest_neighbours_reach_target_recall(spark, data_dir, duck):
    expected = duck.sql(
        """SELECT q.vec_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.embedding, c.embedding)) <= 10"""
    ).fetchall()
    actual = [
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, data_dir).collect()
    ]
    assert Counter(query for query, _ in actual) == Counter(
        query for query, _ in expected
    )
    assert len(set(actual) & set(expected)) >= 0.9 * len(expected)


def test_language_model_beats_unigram_baseline_on_held_out_fold(spark, data_dir, texts):
    model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if get_fold(doc_id) != 1], 3
    )
    held_out = [
        row
        for row in queries.language_model_scores(spark, data_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in texts if get_fold(doc_id) == 1
    }
    for row in held_out:
        expected = model.figures(texts[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-10
        )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_fingerprints_distinguish_texts_and_estimate_shingle_counts(
    spark, data_dir, texts
):
    rows = queries.document_fingerprints(spark, data_dir).collect()
    assert len({(texts[row.doc_id], row.fingerprint) for row in rows}) == len(
        set(texts.values())
    )
    assert len({row.fingerprint for row in rows}) > 0.98 * len(set(texts.values()))
    assert all(
        row.n_shingles == pytest.approx(len(get_shingles(texts[row.doc_id])), rel=0.4)
        for row in rows
    )


def test_documents_validate_against_their_own_manifest(spark, data_dir, duck):
    expected = expected_manifest(
        duck.sql("SELECT doc_id, source, lang, n_chars, text FROM documents").fetchall()
    )
    assert to_multiset(queries.manifest_check(spark, data_dir)) == to_multiset(
        [(*row, row[3], True) for row in expected]
    )
