"""Tests for tokenization, document splitting and sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import records, values
from upkeep.llm.packing import (
    best_two_fit,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from upkeep.llm.tokenizing import TextEncoder, tokenizer_path

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]


def assert_contiguous(pieces: list[dict], capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity


@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "'s", "\x1c", "\x85", "<|endoftext|>"])
    )
)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, parts):
    assert encoder.encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_encoder_matches_reference_for_code_points_below_cjk_ideographs(
    encoder, ids_of
):
    for block_start in range(0, 0x3100, 0x100):
        text = "".join(
            f"{char}'s{char} \n{char}"
            for char in map(chr, range(block_start, block_start + 0x100))
        )
        assert encoder.encode(text).tolist() == ids_of(text)


def test_encodes_very_long_run_of_spaces(encoder, ids_of):
    assert encoder.encode(" " * 1_100_000 + "x").tolist() == [220] * 1_099_999 + ids_of(
        " x"
    )


def test_encoder_supports_word_bpe_tokenizer():
    path = tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two Words", add_special_tokens=False).ids
    )
    assert TextEncoder(path).encode("Two Words").tolist() == expected


def test_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone needs three sequences: 5 + 4, 3 + 3 + 3, and 2.
    assert pack_lengths([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_assigns_each_piece_once_with_no_mergeable_sequences(lengths):
    sequences = pack_lengths(lengths, 30)
    sequence_lengths = sorted(map(sum, sequences))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(length <= 30 for length in sequence_lengths)
    assert len(sequence_lengths) < 2 or sequence_lengths[0] + sequence_lengths[1] > 30


def test_plan_for_a_trillion_pieces_has_few_patterns_and_high_utilization():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**12 // length) + 1 for length in range(1, 1025)
    }
    plan = best_two_fit(histogram, 1024)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 5_000
    assert sum(repeats for _, repeats in plan) < 1.001 * total_tokens / 1024


def test_documents_round_trip_through_packed_sequences(spark, encoder, ids_of):
    rng = random.Random(2)
    texts = [generate_prose(rng, rng.randrange(40)) for _ in range(150)] + [
        " a" * 31,
        " a" * 63,
    ]
    packed = pack_pieces(
        tokenize_and_split(make_corpus(spark, texts), encoder, 32, EOS_TOKEN_ID), 32
    )
    pieces = sorted(records(packed), key=lambda piece: piece["piece"])
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed))
    }

    reconstructed = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["length"] == 32 or piece["piece"] == 0
        token_ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")
        reconstructed[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert reconstructed == {
        doc_id: [*ids_of(text), EOS_TOKEN_ID] for doc_id, text in enumerate(texts)
    }
    assert_contiguous(pieces, 32)
    assert len(sequences) < 1.03 * sum(map(len, reconstructed.values())) / 32


def test_handles_edge_case_rows(spark, encoder, ids_of):
    docs = make_edge_case_corpus(spark, "ka ri")
    pieces = records(
        pack_pieces(tokenize_and_split(docs, encoder, 1024, EOS_TOKEN_ID), 1024)
    )
    token_counts, expected = Counter(), Counter()
    for piece in pieces:
        token_counts[piece["doc_id"]] += piece["length"]
    for doc_id, text in make_edge_case_rows("ka ri"):
        expected[doc_id] += len(ids_of(text)) + 1
    assert token_counts == expected
    assert_contiguous(pieces, 1024)
    assert (
        pack_pieces(
            tokenize_and_split(docs.limit(0), encoder, 8, EOS_TOKEN_ID), 8
        ).count()
        == 0
    )


def test_packs_equal_length_pieces_and_preserves_extra_columns(spark):
    conflicting_columns = [
        f"'own' AS {name}" for name in ("rank", "lane", "row", "sequence_id")
    ]
    pieces = spark.range(3_000).selectExpr(
        "id AS doc_id", "0 AS piece", "3 AS length", *conflicting_columns
    )
    packed = pack_pieces(pieces, 10)
    assert_contiguous(records(packed), 10)
    assert values(packed.select("sequence_id").distinct(), "sequence_id") == list(
        range(1_000)
    )
    assert set(values(packed, "rank", "lane", "row")) == {("own",) * 3}


def test_rejects_invalid_piece_lengths(spark):
    pieces = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, explode(array(NULL, 0, 5, 11)) AS length"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, 10)
