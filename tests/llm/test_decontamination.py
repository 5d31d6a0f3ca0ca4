"""Tests for detecting and removing benchmark contamination."""

import random
import re

import pytest

from tests.llm.support import (
    column,
    make_corpus,
    collect_sorted,
    make_edge_case_corpus,
    get_executed_plan,
    generate_prose,
)
from tests.support import values
from upkeep.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)

QUESTION = "Which of the nine moons of the made-up planet rises first?"


def make_benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    docs: list[str], items: list[str], threshold: float
) -> list[tuple]:
    def get_shingles(text: str, width: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    matches = []
    for doc_id, text in enumerate(docs):
        doc_shingles = {width: get_shingles(text, width) for width in range(1, 6)}
        for item_id, item in enumerate(items):
            width = min(len(item.split()), 5)
            item_shingles = get_shingles(item, width)
            if (shared_count := len(item_shingles & doc_shingles[width])) / len(
                item_shingles
            ) >= threshold:
                matches.append((doc_id, item_id, shared_count, len(item_shingles)))
    return matches


@pytest.mark.parametrize(
    "rule",
    [
        *(ContainmentRule(threshold=threshold) for threshold in (0.8, 0.5, 1)),
        ContainmentRule(index_bytes=3_000),
    ],
    ids=["usual", "half", "whole", "in blocks"],
)
def test_search_matches_brute_force(spark, rule):
    rng = random.Random(1)
    items = [generate_prose(rng, size) for size in [2, 4, 5, 6, 300, *range(9, 70, 3)]]

    def generate_contaminated_text() -> str:
        words = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = generate_prose(
                rng, rng.choice([0, 1, 300]), "south"
            )
        return f"{generate_prose(rng, 50)} {' | '.join(words).upper()} {generate_prose(rng, 50)}"

    texts = [generate_contaminated_text() for _ in range(300)]
    docs = make_corpus(spark, texts)
    benchmark = make_benchmark(spark, items)
    expected = brute_force_contamination(texts, items, rule.threshold)
    matches = find_contamination(docs, benchmark, rule)
    assert (
        values(matches, "doc_id", "item_id", "shared_shingles", "item_shingles")
        == expected
    )
    clean_ids = sorted(set(range(300)) - {match[0] for match in expected})
    assert 20 < len(clean_ids) < 280
    assert column(drop_contaminated(docs, benchmark, rule), "doc_id") == clean_ids


def test_containment_threshold_is_inclusive(spark):
    words = list("abcdefghijklmn")
    docs = make_corpus(spark, [" ".join(words[:12]), " ".join(words[:11])])
    matches = find_contamination(docs, make_benchmark(spark, [" ".join(words)]))
    assert values(matches, "doc_id", "containment") == [(0, 0.8)]
    assert "Exchange" not in get_executed_plan(matches)


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(index_bytes=60)], ids=["one", "many"]
)
def test_handles_edge_case_rows(spark, rule):
    docs = make_edge_case_corpus(spark, QUESTION)
    benchmark = make_benchmark(spark, [None, "", "?!", QUESTION, QUESTION])
    matches = values(find_contamination(docs, benchmark, rule), "doc_id", "item_id")
    assert matches == [
        (3, 3),
        (3, 4),
        (4, 3),
        (4, 3),
        (4, 4),
        (4, 4),
        (None, 3),
        (None, 4),
    ]
    assert (
        collect_sorted(drop_contaminated(docs, benchmark, rule))
        == collect_sorted(docs)[:3]
    )


def test_handles_empty_tables(spark):
    docs = make_corpus(spark, [QUESTION])
    benchmark = make_benchmark(spark, [QUESTION])
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
