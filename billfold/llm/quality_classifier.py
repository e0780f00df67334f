"""A kernel classifier for document quality, trained from per-partition aggregates.

Each text is summarised by a few statistics. Random Fourier features of these approximate a Gaussian
kernel (Rahimi and Recht, 2007), reducing kernel ridge regression to one small linear system whose
terms are summed across tasks. Isotonic regression then calibrates ridge scores to probabilities.

Training uses every labelled document. The amount of data collected to the driver depends only on
the number of features.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.batches import (
    Ragged,
    to_byte_arrays,
    chunk_slices,
    shingles,
    split_words,
)
from billfold.llm.documents import clean_quality_labels
from billfold.storage.scratch import materialize, scratch_scope

# Dropping a good document is assumed to cost more than keeping a bad one.
KEEP_THRESHOLD = 0.3

# Each byte class yields one statistic, based on its fraction of the text.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "symbols": string.punctuation.encode().translate(None, b".,;:"),
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "words",
    "word_length",
    "repeated_words",
    "repeated_triples",
    *_BYTE_CLASSES,
)

_ROWS_PER_PRODUCT = 2048
_SCORE_STEPS = 200


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, count: int, seed: int) -> "FourierFeatures":
        """Sample ``count`` random features for a kernel with per-statistic ``bandwidths``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(bandwidths), count)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge regression model over Fourier features, with an isotonic calibration curve.

    The weights predict a label's deviation from ``base_rate``, the fraction of good examples. A
    text unlike any training example therefore gets a ridge score near the base rate.
    """

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                self.features(stats) @ self.weights
                for stats in _iter_chunk_statistics(texts)
            ]
            scores = np.concatenate([[], *scores]) + self.base_rate
            return pa.array(
                np.interp(scores, self.curve_scores, self.curve_probabilities)
            )

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, 0/1 ``quality``) from document text alone.

    ``bandwidth`` is the kernel width in standard deviations, and ``ridge`` the positive L2 penalty.
    Null and conflicting labels are ignored, and duplicate documents count once per occurrence.
    Calibration uses leave-one-out scores to avoid label leakage. If all labels belong to one class,
    every text is assigned that class; with no labels, every text scores 0.5.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [[], *(stats.ravel() for stats in _iter_chunk_statistics(texts))]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values
        )

    doc_stats = docs.select("doc_id", compute_statistics("text").alias("statistics"))
    with scratch_scope(docs.sparkSession):
        examples = doc_stats.join(clean_quality_labels(labels), "doc_id").drop("doc_id")
        examples = materialize(examples, "examples")
        stddevs = [F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))]
        base_rate, *stddevs = examples.agg(F.avg("quality"), *stddevs).first()
        base_rate = 0.5 if base_rate is None else base_rate
        stddevs = np.array([stddev or 1.0 for stddev in stddevs])
        features = FourierFeatures.draw(stddevs * bandwidth, feature_count, seed)

        gram, moments = _build_normal_equations(examples, features, base_rate)
        inverse = _invert_matrix(gram + ridge * np.eye(feature_count))
        weights = inverse @ moments
        score_leave_one_out = partial(
            _leave_one_out_scores,
            features=features,
            base=base_rate,
            weights=weights,
            inverse=inverse,
        )
        score_bins = (
            examples.mapInArrow(score_leave_one_out, "score double, quality int")
            .groupBy("score")
            .agg(F.sum("quality"), F.count("*"))
            .collect()
        )
    curve = fit_isotonic_curve(sorted(score_bins) or [(base_rate, base_rate, 1)])
    return QualityModel(features, base_rate, weights, *curve)


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter to rows whose text scores at least ``threshold``, without a shuffle."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def compute_text_statistics(texts: Ragged) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, applying log1p to counts and sqrt to ratios."""
    words = split_words(texts).hashes
    trigrams = shingles(words, 3)
    content = texts.values.tobytes()

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.sqrt(numerator / np.maximum(denominator, 1))

    columns = [
        np.log1p(words.lengths),
        np.log1p(texts.lengths / np.maximum(words.lengths, 1)),
        sqrt_ratio(words.lengths - words.distinct().lengths, words.lengths),
        sqrt_ratio(trigrams.lengths - trigrams.distinct().lengths, trigrams.lengths),
    ]
    for byte_class in _BYTE_CLASSES.values():
        mask = np.frombuffer(
            content.translate(bytes(b in byte_class for b in range(256))), bool
        )
        columns.append(sqrt_ratio(texts.totals(mask), texts.lengths))
    return np.column_stack(columns)


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to ascending (score, positives, total) bins and return its knots.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools = []
    for score, positives, total in score_bins:
        min_score = score
        while pools and pools[-1][2] * total >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_total = pools.pop()
            positives = positives + prev_positives
            total = total + prev_total
        pools.append((min_score, score, positives, total))
    table = np.array(pools, float)
    return table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)


def _iter_chunk_statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        compute_text_statistics(to_byte_arrays(texts[rows]))
        for rows in chunk_slices(texts)
    )


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature matrix and labels in blocks of at most ``_ROWS_PER_PRODUCT`` rows."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_PRODUCT):
            block = batch.slice(offset, _ROWS_PER_PRODUCT)
            statistics = (
                block["statistics"].flatten().to_numpy().reshape(block.num_rows, -1)
            )
            yield features(statistics), block["quality"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and right-hand side, merging per-partition sums by matrix row."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for x, y in _iter_feature_blocks(batches, features):
            total += x.T @ np.column_stack([x, y - base_rate])
        yield pa.record_batch({"row": np.arange(n_features), "terms": list(total)})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_features + 1)
        for batch in batches:
            total += (
                batch["terms"]
                .flatten()
                .to_numpy()
                .reshape(-1, n_features + 1)
                .sum(axis=0)
            )
        yield pa.record_batch({"row": batch["row"][:1], "terms": [total]})

    schema = "row bigint, terms array<double>"
    sums = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
    )
    system = np.zeros((n_features, n_features + 1))
    for row, terms in sums.collect():
        system[row] = terms
    return system[:, :-1], system[:, -1]


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    ``numpy.linalg.inv`` can deadlock in a process that has forked, which happens on Spark startup.
    """
    inverse = matrix.copy()
    for pivot in range(len(inverse)):
        column = inverse[:, pivot].copy()
        inverse[:, pivot] = np.arange(len(inverse)) == pivot
        row = inverse[pivot] / column[pivot]
        inverse -= np.outer(column, row)
        inverse[pivot] = row
    return inverse


def _leave_one_out_scores(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    base: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each example's leave-one-out ridge score, quantized to a fixed grid, and its label."""
    for x, y in _iter_feature_blocks(batches, features):
        leverage = ((x @ inverse) * x).sum(axis=1)
        scores = base + (x @ weights - leverage * (y - base)) / (1 - leverage)
        quantized_scores = np.rint(scores.clip(-1, 2) * _SCORE_STEPS) / _SCORE_STEPS
        yield pa.record_batch({"score": quantized_scores, "quality": y})
