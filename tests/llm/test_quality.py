"""Tests for the factorisation machine quality classifier. The junk text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    column,
    make_corpus,
    make_labels,
    make_edge_case_corpus,
    get_executed_plan,
    generate_prose,
)
from upkeep.llm.quality import (
    QualitySettings,
    fit_quality,
    compute_gradient,
    compute_margins,
    score_quality,
)
from upkeep.llm.quality_features import NUM_FEATURES, extract_document_features

FAST_SETTINGS = {"passes": 2, "steps": 60, "rank": 4}
JUNK_GENERATORS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
)


@pytest.fixture
def example():
    texts = pa.array(["One two, two.", "", "THREE | 4"])
    rows = extract_document_features(texts, pa.array([[7], [8], [7]]))
    return np.random.default_rng(0).normal(0, 0.1, (4, NUM_FEATURES)), rows


def test_linear_time_margin_matches_pairwise_sum(example):
    weights, rows = example
    for row, margin in enumerate(compute_margins(weights, rows)):
        row_slice = slice(*rows.offsets[row : row + 2])
        terms = list(
            weights[:, rows.features[row_slice]].T * rows.amounts[row_slice, None]
        )
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert margin == pytest.approx(
            sum(term[0] for term in terms) + pairwise_sum, abs=1e-6
        )


def test_gradient_matches_finite_difference(example):
    (active_features, rows), labels = example[1].compacted(), np.array([1, 0, 0])
    weights = example[0][:, active_features]
    step = np.random.default_rng(1).normal(0, 1e-6, weights.shape)

    def compute_loss(params: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * compute_margins(params, rows)).mean()

    loss_delta = (compute_loss(weights + step) - compute_loss(weights - step)) / 2
    assert (compute_gradient(weights, rows, labels) * step).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_classifies_held_out_junk_and_prose(spark):
    rng = random.Random(1)
    labels = [int(i % 4 > 0) for i in range(400)]
    texts = [generate_prose(rng, rng.randint(10, 200)) for _ in labels]
    texts = [
        text if is_prose else rng.choice(JUNK_GENERATORS)(text.split())
        for text, is_prose in zip(texts, labels)
    ]
    docs = make_corpus(spark, texts)
    model = fit_quality(
        docs,
        make_labels(spark, labels[:300]),
        QualitySettings(max_labels=200, **FAST_SETTINGS),
    )
    scores = column(score_quality(docs, model), "score")
    assert [int(score >= 0.5) for score in scores[300:]] == labels[300:]


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    docs = make_corpus(spark, ["ka ka", "ri ri"] * 100).selectExpr(
        "*", "doc_id % 4 > 1 AS site"
    )
    xor_labels = [0, 1, 1, 0] * 50
    model = fit_quality(
        docs, make_labels(spark, xor_labels), QualitySettings(["site"], **FAST_SETTINGS)
    )
    assert [
        round(score) for score in column(score_quality(docs, model), "score")
    ] == xor_labels


def test_model_handles_edge_cases_and_is_independent_of_partitioning(spark):
    docs = make_edge_case_corpus(spark, "ka | ri | to")
    labels_df = make_labels(spark, [0, None, 0, 1, 0])
    settings = QualitySettings(["n_chars", "score"], passes=1, steps=10)
    model, repartitioned_model = (
        fit_quality(df, labels_df, settings) for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    null_score, empty_score, _, long_score, *junk_scores = column(
        score_quality(docs, model), "score"
    )
    assert 0 <= null_score == empty_score < 0.5 < long_score <= 1
    assert len(junk_scores) == 3 and len(set(junk_scores)) == 1
    assert "Exchange" not in get_executed_plan(score_quality(docs, model))


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality(make_corpus(spark, []), make_labels(spark, []))
    assert score_quality(make_corpus(spark, []), model).count() == 0
    assert column(score_quality(make_corpus(spark, ["ka"]), model), "score") == [0.5]
