"""Tests for language identification, using three synthetic languages."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    column,
    make_corpus,
    collect_sorted,
    make_edge_case_corpus,
    get_executed_plan,
    generate_prose,
)
from upkeep.functions.frames import create_literal_df
from upkeep.llm.language import fit_languages, identify_languages, viterbi_spans


def make_examples(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_prose(rng, 100, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return fit_languages(
        make_examples(spark, [*rows, (None, "ka"), ("mute", None), ("mute", "12")])
    )


def reference_viterbi_score(scores: np.ndarray, penalty: float) -> float:
    """Compute the best path score by applying the Viterbi recurrence one word at a time."""
    best_scores = np.zeros(len(scores))
    for word_scores in scores.T:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores
    return best_scores.max()


@pytest.mark.parametrize("words", [1, 2, 9, 1_024, 1_025, 1_026, 3_000])
@pytest.mark.parametrize("penalty", [1, 6, 40])
def test_viterbi_path_score_matches_reference(words, penalty):
    scores = np.random.default_rng(words).integers(-6, 0, (3, words))
    spans = viterbi_spans(scores, penalty)
    assert [0, *(stop for _, _, stop in spans)] == [
        *(start for _, start, _ in spans),
        words,
    ]
    emission_score = sum(
        scores[state, start:stop].sum() for state, start, stop in spans
    )
    assert emission_score - penalty * (len(spans) - 1) == reference_viterbi_score(
        scores, penalty
    )


def test_tie_selects_first_language_without_switching():
    assert viterbi_spans(np.zeros((3, 5)), 1) == [(0, 0, 5)]


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 30
    docs = make_corpus(
        spark,
        [generate_prose(rng, 3 + n, language) for n, language in enumerate(languages)],
    )
    predictions = collect_sorted(identify_languages(docs, model))
    assert [row["language"] for row in predictions] == languages
    assert all(0.9 < row["score"] <= 1 for row in predictions)


def test_splits_mixed_text_into_spans_ignoring_isolated_word(spark, model):
    rng = random.Random(3)
    word_counts = {"south": 20, "north": 90, "east": 1}
    segments = {
        language: generate_prose(rng, count, language).rstrip(",.")
        for language, count in word_counts.items()
    }
    segments["north"] += " que kari tonu"
    text = ". 🔧 ".join(segments.values())
    (prediction,) = collect_sorted(
        identify_languages(make_corpus(spark, [text]), model)
    )
    spans = [
        (span["language"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ]
    assert spans == list(segments.items())
    assert prediction["language"] == "north" and 0.6 < prediction["score"] < 0.9


def test_falls_back_to_script_for_unknown_trigrams(spark, model):
    cyrillic, greek = collect_sorted(
        identify_languages(make_corpus(spark, ["щэю фы", "αβγ δε"]), model)
    )
    assert (cyrillic["language"], cyrillic["score"]) == ("east", 1)
    assert greek["language"] in SYLLABLES and greek["score"] < 0.5


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_corpus(spark, "malo queza")
    predictions = identify_languages(docs, model)
    assert column(predictions, "language") == ["und"] * 3 + ["north"] + ["south"] * 3
    assert "Exchange" not in get_executed_plan(predictions)
    assert identify_languages(docs.limit(0), model).count() == 0
    non_alphabetic_rows = collect_sorted(
        identify_languages(make_corpus(spark, ["12 🔧!", "́"]), model)
    )
    assert [
        (row["language"], row["score"], row["spans"]) for row in non_alphabetic_rows
    ] == [("und", 0, [])] * 2


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_languages(make_examples(spark, []))
    assert (
        column(identify_languages(make_corpus(spark, ["ka", ""]), model), "language")
        == ["und"] * 2
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(
            make_examples(spark, [(language, "ka") for language in "abc"]),
            max_languages=2,
        )
