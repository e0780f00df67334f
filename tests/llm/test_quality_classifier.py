"""Tests for the quality classifier's components and its accuracy on unseen documents."""

import numpy as np
import pyarrow as pa
import pytest

from billfold.llm.batches import to_byte_arrays
from billfold.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    keep_good_documents,
    compute_text_statistics,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    junk,
    prose,
    table,
)
from tests.support.frames import assert_rows

QUALITY_LABELS = [int(i % 4 > 0) for i in range(240)]
TEXTS = [
    (prose if is_good else junk)(i, 20 + i) for i, is_good in enumerate(QUALITY_LABELS)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 0), (240, None), (241, 0), (241, 1), (999, 1)]
    labels = table(
        spark, LABELS_SCHEMA, [*enumerate(QUALITY_LABELS), (1, 1), *invalid_labels]
    )
    return fit_quality_model(
        documents(spark, [*TEXTS, "unlabelled", "disputed"]), labels
    )


def score_texts(spark, model, texts: list) -> list[float]:
    docs = documents(spark, texts)
    return [
        score
        for _, score in sorted(docs.select("doc_id", model.score(docs.text)).collect())
    ]


def test_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, probabilities = fit_isotonic_curve(
        [(0, 0, 2), (1, 3, 3), (2, 0, 1), (3, 2, 4), (4, 5, 5)]
    )
    assert np.interp([0, 1, 3, 4], knots, probabilities).tolist() == [
        0,
        5 / 8,
        5 / 8,
        1,
    ]


def test_distributed_fit_solves_ridge_regression_on_valid_labels(model):
    features = model.features(compute_text_statistics(to_byte_arrays(pa.array(TEXTS))))
    residuals = np.array(QUALITY_LABELS) - 0.75 - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.05 * model.weights, abs=1e-8)


def test_filters_unseen_documents_by_quality_and_preserves_schema(spark, model):
    good_rows = [(None if i % 2 else 1, prose(-i, 30 + i)) for i in range(1, 60)] * 2
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*good_rows, *((1, junk(1000 + i, 30 + i)) for i in range(60))],
    )
    filtered = keep_good_documents(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_rows(filtered, good_rows, "doc_id", "text")


def test_scores_are_probabilities_based_on_full_text(spark, model):
    prefix = prose(0, 30)
    texts = [None, "", prefix, f"{prefix} {junk(0, 200)}", "😀", prose(1, 300_000)]
    scores = score_texts(spark, model, texts)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] > 0.9 and scores[3] < 0.3


def test_score_is_constant_with_single_class_or_no_labels(spark):
    labels = table(spark, LABELS_SCHEMA, [(0, 1)])
    assert score_texts(
        spark, fit_quality_model(documents(spark, [None]), labels), TEXTS[:2]
    ) == [1, 1]
    assert score_texts(
        spark, fit_quality_model(documents(spark, []), labels), TEXTS[:2]
    ) == [0.5, 0.5]
