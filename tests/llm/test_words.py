"""Tests for the shared text scanning, word splitting and sampling utilities."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_corpus, make_labels
from tests.support import values
from upkeep.llm.sampling import bounded_sample, labelled_sample
from upkeep.llm.scanning import iter_chunks, sanitize_text
from upkeep.llm.words import HashIndex, split_words

TEXTS = st.lists(st.text("abÄä1 ,\n\0🔧—点", max_size=30), max_size=5)


@given(TEXTS)
def test_words_and_spans_match_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        expected = list(re.finditer("点|[abä1]+", text.lower()))
        assert words.spelled(row) == [match[0] for match in expected]
        for pos, match in enumerate(expected):
            assert words.span(row, pos, pos + 1) == match.span()


@given(TEXTS, TEXTS)
def test_shingles_and_hashes_map_one_to_one_across_chunks(first_chunk, second_chunk):
    seen = set()
    for texts in (first_chunk, second_chunk):
        words = split_words(pa.array(texts, pa.string()))
        tokens_by_row = map(words.spelled, range(len(texts)))
        bigrams = [
            bigram for tokens in tokens_by_row for bigram in zip(tokens, tokens[1:])
        ]
        seen.update(zip(bigrams, words.shingles(2)[1].tolist(), strict=True))
    assert (
        len(seen)
        == len({bigram for bigram, _ in seen})
        == len({hash_value for _, hash_value in seen})
    )


@given(TEXTS)
def test_proper_prefixes_and_stem_hashes_map_one_to_one(texts):
    words = split_words(pa.array(texts, pa.string()))
    tokens = [word for row in range(len(texts)) for word in words.spelled(row)]
    expected = [
        (pos, word[:n])
        for n in (1, 3)
        for pos, word in enumerate(tokens)
        if len(word) > n
    ]
    positions, hashes = words.stems([1, 3])
    assert positions.tolist() == [pos for pos, _ in expected]
    seen = {
        (stem, hash_value) for (_, stem), hash_value in zip(expected, hashes.tolist())
    }
    assert (
        len(seen)
        == len({stem for stem, _ in seen})
        == len({hash_value for _, hash_value in seen})
    )
    assert words.beginnings(positions, 3).tolist() == [
        tokens[pos][:3] for pos in positions
    ]


@given(st.sets(st.integers(0, 2000)), st.lists(st.integers(0, 2000)))
def test_hash_index_finds_only_indexed_keys(keys, lookup_keys):
    index = HashIndex(np.array(sorted(keys), np.uint64))
    positions, entries = index.find(np.array(lookup_keys, np.uint64))
    assert positions.tolist() == [
        pos for pos, key in enumerate(lookup_keys) if key in keys
    ]
    assert index.keys[entries].tolist() == [key for key in lookup_keys if key in keys]


def test_chunks_cover_input_and_are_size_bounded_except_for_last_text():
    texts = pa.array(["", "x" * 2_000_000, *["y" * 100_000] * 12, ""])
    chunks = [texts[chunk].to_pylist() for chunk in iter_chunks(texts)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[:-1])) < 600_000 for chunk in chunks)
    assert list(iter_chunks(texts[:0])) == []


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert values(invalid_df.select(sanitize_text()), "text") == ["a�b"]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    baseline_df, partitioned_df = (
        bounded_sample(spark.range(0, 5_000, 1, partitions), "id", 40)
        for partitions in (1, 7)
    )
    assert len(values(baseline_df, "id")) == 40
    assert values(baseline_df, "id") == values(partitioned_df, "id")


def test_labelled_sample_deduplicates_ids_and_drops_invalid_labels(spark):
    labels_df = make_labels(spark, [0, None, 7, 0, 1]).union(make_labels(spark, [1]))
    sample = labelled_sample(
        make_corpus(spark, "abcd").union(make_corpus(spark, "zbcd")), labels_df, 10
    )
    assert values(sample, "text", "label") == [("a", 1), ("d", 0)]
