"""Tests for the quality classifier on held-out texts. Low-quality examples are corrupted synthetic prose."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, prose, words
from tests.support import to_multiset, final_plan, table
from tillhouse.llm import quality
from tillhouse.llm.quality import FourierFeatures, fit_quality_model, fit_isotonic_curve
from tillhouse.llm.text_statistics import compute_text_statistics

LABELS_SCHEMA = "doc_id bigint; quality int"


def junk(count, seed):
    tokens = words(count, seed)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:2] * (count // 2)),
    ][seed % 3]


def make_labelled_texts(count):
    sizes = random.Random(2).choices(range(30, 300), k=count)
    return [
        (n, (prose if n % 4 else junk)(size, n), int(n % 4 > 0))
        for n, size in enumerate(sizes)
    ]


def collect_scores(model, corpus):
    return dict(corpus.select("doc_id", model.score(F.col("text"))).collect())


def test_classifies_held_out_texts_despite_label_noise(spark):
    rows = make_labelled_texts(1200)
    rng = random.Random(4)
    corpus = documents(spark, [row[:2] for row in rows])
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label ^ (rng.random() < 0.1)) for doc_id, _, label in rows[:1000]],
    )
    scores = collect_scores(fit_quality_model(corpus, labels, max_examples=800), corpus)
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in rows[1000:]])
        > 0.97
    )
    for target_label, expected_mean in ((0, 0.1), (1, 0.9)):
        mean_score = np.mean(
            [
                scores[doc_id]
                for doc_id, _, label in rows[1000:]
                if label == target_label
            ]
        )
        assert mean_score == pytest.approx(expected_mean, abs=0.06)


def test_edge_case_rows_are_scored_on_full_text_only(spark):
    rows = make_labelled_texts(200)
    long_text = prose(20_000, 1)
    corrupted_text = prose(300, 1) + junk(20_000, 1)
    edge_cases = [
        (300, None),
        (301, ""),
        (302, long_text),
        (302, long_text),
        (None, long_text),
        (303, corrupted_text),
    ]
    corpus = documents(
        spark, [row[:2] for row in rows] + edge_cases, clashing=["label", "statistics"]
    )
    edge_case_labels = [(1, 1), (2, None), (None, 0), (300, 0)]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels,
    )
    accepted_df = fit_quality_model(corpus, labels).accepted(corpus)
    assert (
        "Exchange" not in final_plan(accepted_df)
        and accepted_df.columns == corpus.columns
    )
    assert to_multiset(accepted_df, "doc_id") == to_multiset(
        [(doc_id,) for doc_id, _, label in rows if label] + [(302,), (302,), (None,)]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0)], ids=["no labels", "one label"]
)
def test_too_few_labels_produce_constant_score(spark, labels, score):
    corpus = documents(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(corpus, table(spark, LABELS_SCHEMA, labels))
    assert collect_scores(model, corpus) == {1: score, 2: score}
    assert model.accepted(documents(spark, [])).collect() == []


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 4))
    features = FourierFeatures(
        np.zeros(4), np.ones(4), rng.standard_normal((4, 4000)) / 2
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    knots, levels = fit_isotonic_curve([(0, 1, 0), (1, 1, 1), (2, 3, 0), (3, 2, 2)])
    assert (knots.tolist(), levels.tolist()) == ([0, 1, 2, 3], [0, 0.25, 0.25, 1])


def test_compute_text_statistics():
    assert not any(compute_text_statistics(""))
    stats = compute_text_statistics("Go go go.\nGo go go.\n#1")
    assert (
        stats.capitals,
        stats.symbols,
        stats.repeated_lines,
        stats.repeated_pairs,
    ) == (2 / 22, 1 / 22, 1 / 3, 2 / 7)


def test_fit_matches_local_ridge_regression_with_leave_one_out_calibration(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 20)
    rows = [
        (doc_id, text, label ^ (doc_id % 7 == 0))
        for doc_id, text, label in make_labelled_texts(70)
    ]
    labels = table(spark, LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in rows])
    model = fit_quality_model(
        documents(spark, [row[:2] for row in rows]), labels, frequencies=16
    )
    design = model.features(
        np.array([compute_text_statistics(text) for _, text, _ in rows])
    )
    y_true = np.array([label for *_, label in rows])

    def fit_ridge(train):
        return np.linalg.solve(
            design[train].T @ design[train] + 0.1 * np.eye(33),
            design[train].T @ y_true[train],
        )

    assert model.weights == pytest.approx(fit_ridge(slice(None)), abs=1e-9)
    loo_scores = (
        np.round(
            [256 * design[row] @ fit_ridge(np.arange(70) != row) for row in range(70)]
        )
        / 256
    )
    points = [
        (score, (loo_scores == score).sum(), y_true[loo_scores == score].sum())
        for score in np.unique(loo_scores)
    ]
    assert np.array([model.knots, model.levels]) == pytest.approx(
        np.array(fit_isotonic_curve(points))
    )
