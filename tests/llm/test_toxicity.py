"""Tests for passage- and document-level toxicity detection. The insults are synthetic."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    column,
    make_corpus,
    collect_sorted,
    make_labels,
    make_edge_case_corpus,
    get_executed_plan,
    generate_prose,
    add_insults,
)
from upkeep.llm.segments import ChanceSegments, find_maximal_segments
from upkeep.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

RARE_WORDS = "quasar nebula pulsar zenith"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 400 texts plus 150 near-duplicates of a toxic text with rare, benign words."""
    rng = random.Random(1)
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [
        add_insults(rng, generate_prose(rng, 80), 3 * is_toxic) for is_toxic in labels
    ]
    duplicated_text = f"{RARE_WORDS} {add_insults(rng, generate_prose(rng, 200))}"
    texts += [f"{duplicated_text} {generate_prose(rng, 2)}" for _ in range(150)]
    return fit_toxicity(
        make_corpus(spark, texts), make_labels(spark, labels + [1] * 150)
    )


def reference_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[i] for i in positions], 2
    ) == reference_maximal_segments(scores)


def test_extreme_value_distribution_matches_empirical_tail_probability():
    rng = random.Random(2)
    peaks_by_doc = [
        [3 + rng.expovariate(0.5) for _ in range(100) if rng.random() < 0.02]
        for _ in range(3_000)
    ]
    null_model = ChanceSegments.fit(
        sum(map(len, peaks_by_doc)),
        sum(map(sum, peaks_by_doc)),
        100 * len(peaks_by_doc),
        3,
    )
    for score in (4, 7, 10):
        observed = sum(max(peaks, default=0) >= score for peaks in peaks_by_doc) / len(
            peaks_by_doc
        )
        assert math.exp(-null_model.surprise(score, 100)) == pytest.approx(
            observed, abs=0.02
        )
    assert (
        0 <= null_model.surprise(3, 10**9) < null_model.surprise(10**6, 100) < math.inf
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(3)
    texts = [
        add_insults(rng, generate_prose(rng, 5 + 9 * i), 2 * (i % 2))
        for i in range(100)
    ]
    scores = column(score_toxicity(make_corpus(spark, texts), model), "score")
    assert [score >= 0.5 for score in scores] == [False, True] * 50


def test_reports_character_offsets_of_toxic_passages(spark, model):
    filler = generate_prose(random.Random(4), 2_000)
    text = f"🔧 {filler} BLORF, you snarg! {filler} gribble wretchum {filler}"
    (passages,) = column(score_toxicity(make_corpus(spark, [text]), model), "passages")
    excerpts = [text[passage["start"] : passage["end"]] for passage in passages]
    assert excerpts == ["BLORF, you snarg", "gribble wretchum"]
    assert all(passage["p_value"] <= 0.01 for passage in passages)


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark, model):
    common_score, rare_score = column(
        score_toxicity(make_corpus(spark, ["ka ri", RARE_WORDS]), model), "score"
    )
    assert common_score == rare_score < 0.1


def test_stemming_detects_unseen_inflections_without_prefix_false_positives(spark):
    rng = random.Random(5)

    def generate_inflections(suffix_chars: str) -> str:
        return " ".join(
            "zlumb" + "".join(rng.choices(suffix_chars, k=3)) for _ in range(4)
        )

    labels = [int(i % 5 == 0) for i in range(300)]
    texts = [
        generate_prose(rng, 80)
        + f" wretchum {generate_inflections('bcdfghjk')}" * label
        for label in labels
    ]
    training_data = make_corpus(spark, texts), make_labels(spark, labels)
    benign_texts = [
        "wretched wretches wretchedly wretchedness",
        "zlumber " * 40,
        "zlumber",
    ]
    test_docs = make_corpus(spark, [generate_inflections("pqrs"), *benign_texts])
    stem_model = fit_toxicity(*training_data)
    scored = collect_sorted(score_toxicity(test_docs, stem_model))
    assert scored[0]["score"] > 0.5 > scored[1]["score"]
    assert scored[2]["score"] <= scored[3]["score"]
    whole_word_model = fit_toxicity(*training_data, ToxicitySettings(stem_lengths=()))
    assert drop_toxic(test_docs, whole_word_model).count() == 4


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    docs = make_edge_case_corpus(spark, "blorf snarg blorf gribble")
    scored = collect_sorted(score_toxicity(docs, model))
    assert [len(row["passages"]) for row in scored] == [0, 0, 0, 1, 1, 1, 1]
    assert all(0 <= row["score"] < 0.1 for row in scored[:3])
    assert all(0.5 < row["score"] <= 1 for row in scored[3:])
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(docs)[:3]
    assert "Exchange" not in get_executed_plan(drop_toxic(docs, model))
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "given_labels", [[], [0] * 5, [1] * 5], ids=["none", "clean", "toxic"]
)
def test_drops_nothing_unless_trained_on_both_classes(spark, given_labels):
    docs = make_edge_case_corpus(spark, "blorf snarg")
    assert (
        drop_toxic(docs, fit_toxicity(docs, make_labels(spark, given_labels))).count()
        == 7
    )
