"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition computes
partial sums of the normal equations, and their total gives the ridge weights. Isotonic regression then
turns ridge scores into probabilities. It is fitted on leave-one-out scores, which have a closed form
for ridge regression, so no example is calibrated by a model trained on it.

A score depends only on the text, and null is scored as an empty string. Scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.text_statistics import TextStatistics, compute_text_statistics
from tillhouse.llm.words import iter_texts
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Documents that score below this are rejected. It is below 0.5 because dropping good text costs more than keeping bad text.
QUALITY_THRESHOLD = 0.3

_NUM_STATISTICS = len(TextStatistics._fields)
_EXAMPLES_PER_TASK = 8192

# Standardised statistics are clipped to this many standard deviations, so outliers score like the nearest extreme.
_MAX_Z_SCORE = 5.0

# Bin width for ridge scores. Binning bounds the number of rows that calibration collects to the driver.
_SCORE_STEP = 1 / 256


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot products approximate a Gaussian kernel, plus an intercept term."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        features = np.hstack([np.cos(angles), np.sin(angles)]) / sqrt(angles.shape[1])
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression `weights` and the isotonic curve through (`knots`, `levels`) that calibrates their scores."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text would be labelled 1."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            ridge_scores = self.features(_compute_statistics(texts)) @ self.weights
            # Round because the last bits of a matrix product depend on how rows are batched.
            return pa.array(np.interp(ridge_scores, self.knots, self.levels).round(8))

        return quality_score(text)

    def accepted(
        self, documents: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose text scores at least `min_score`, keeping all columns."""
        return documents.filter(self.score(F.col("text")) >= min_score)


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression (pool adjacent violators) to (x, weight, sum of y) points, which must be sorted by x."""
    pools = []
    for x, weight, total in points:
        x_min = x
        while pools and pools[-1][3] * weight >= total * pools[-1][2]:
            x_min, _, pooled_weight, pooled_total = pools.pop()
            weight, total = weight + pooled_weight, total + pooled_total
        pools.append((x_min, x, weight, total))
    curve = {
        x: total / weight
        for x_min, x_max, weight, total in pools
        for x in (x_min, x_max)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    return np.array(
        [compute_text_statistics(text) for text in iter_texts(texts)]
    ).reshape(-1, _NUM_STATISTICS)


def _to_statistics_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def extract_statistics(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            _compute_statistics(texts).ravel(), _NUM_STATISTICS
        ).cast(pa.list_(pa.float64()))

    valid_labels = labels.filter("doc_id IS NOT NULL AND quality BETWEEN 0 AND 1")
    mean_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.expr("double(avg(quality)) AS label"))
    )
    sample = F.broadcast(
        bounded_sample(mean_labels, "doc_id", max_examples, "quality examples")
    )
    labelled = documents.select("doc_id", "text").join(sample, "doc_id")
    return labelled.select(extract_statistics("text").alias("statistics"), "label")


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, num_partitions: int
) -> np.ndarray:
    """Compute the matrix Z'[Z y] for features Z and labels y, summed over `num_partitions` partitions."""
    num_features = 2 * features.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design = features(_to_statistics_matrix(batch["statistics"]))
            sums += design.T @ np.column_stack([design, batch["label"].to_numpy()])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        examples.repartition(num_partitions)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum(
        np.frombuffer(row.sums).reshape(num_features, num_features + 1)
        for row in partial_sums
    )


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(_to_statistics_matrix(statistics))
        leverage = ((design @ gram_inverse) * design).sum(axis=1)
        scores = (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(np.round(np.clip(scores, -1, 2) / _SCORE_STEP) * _SCORE_STEP)

    bins = examples.groupBy(
        leave_one_out_score("statistics", "label").alias("score")
    ).agg(F.count("*"), F.sum("label"))
    return fit_isotonic_curve(sorted(bins.collect()) or [(0.0, 1, 0.5)])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    frequencies: int = 192,
    bandwidth: float = 1.5,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the documents that appear in `labels` (`doc_id`, `quality` from 0 to 1).

    At most `max_examples` labels are sampled uniformly, which bounds the broadcast size and the number of
    matrices collected. The kernel width is `bandwidth` standard deviations in every statistic. Null labels are
    ignored, multiple labels for one document are averaged, and duplicate documents count once per occurrence.
    With no training examples, every text scores 0.5.
    """
    moments = [
        F.struct(F.mean(value).alias("mean"), F.stddev_pop(value).alias("deviation"))
        for value in (F.col("statistics")[index] for index in range(_NUM_STATISTICS))
    ]
    examples, metrics = materialize_with_metrics(
        _build_training_examples(documents, labels, max_examples)
    )
    mean, stddev = np.nan_to_num(np.array(examples.select(*moments).first(), float)).T
    draws = np.random.default_rng(seed).standard_normal((_NUM_STATISTICS, frequencies))
    features = FourierFeatures(
        mean,
        np.where(stddev > 1e-9, stddev, 1),
        draws / (bandwidth * sqrt(_NUM_STATISTICS)),
    )

    sums = _normal_equations(
        examples, features, max(ceil(metrics["rows"] / _EXAMPLES_PER_TASK), 1)
    )
    gram_inverse = np.linalg.inv(sums[:, :-1] + ridge * np.eye(len(sums)))
    weights = gram_inverse @ sums[:, -1]
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, gram_inverse, weights)
    )
