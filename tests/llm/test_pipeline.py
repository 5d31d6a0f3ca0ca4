"""Tests for the five pipeline stages, end to end and in isolation. Insults and emails are synthetic."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    column,
    make_corpus,
    make_labels,
    make_edge_case_corpus,
    generate_prose,
    add_insults,
)
from tests.support import values
from upkeep.llm.tokenizing import tokenizer_path

QUESTION = "Which of the nine moons of the made-up planet rises first?"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts():
    """Return 200 texts (every fifth is toxic), plus a duplicate, a benchmark leak and an email."""
    rng = random.Random(1)
    base_texts = [
        add_insults(rng, generate_prose(rng, 60), 3 * (i % 5 == 0)) for i in range(200)
    ]
    return [
        *base_texts,
        base_texts[1].upper(),
        f"{generate_prose(rng, 90)} {QUESTION}",
        "ask jo@example.com",
    ]


@pytest.fixture(scope="module")
def dataset(spark, texts, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("corpus")
    labels = [int(i % 5 == 0) for i in range(200)]
    tables = {
        "documents": make_corpus(spark, texts).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": make_labels(spark, labels).withColumnRenamed("label", "toxic"),
        "benchmark": make_corpus(spark, [QUESTION]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(dataset_dir / f"{name}.parquet"))
    return str(dataset_dir)


@pytest.fixture(scope="module")
def surviving_ids(texts) -> dict[int, bytes]:
    """Return the serialized token IDs of each document expected in the output."""
    expected_texts = {i: texts[i] for i in range(200) if i % 5} | {202: "ask [EMAIL]"}
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return {
        i: np.array([*tokenizer.encode(text).ids, 2], "<u4").tobytes()
        for i, text in expected_texts.items()
    }


def test_packed_output_reflects_all_stages(spark, dataset, surviving_ids):
    expected = [
        (doc_id, zlib.crc32(token_ids)) for doc_id, token_ids in surviving_ids.items()
    ]
    assert (
        values(corpus_pipeline.run(spark, dataset), "doc_id", "ids_crc32") == expected
    )


def test_written_sequences_contain_retained_documents(
    spark, dataset, surviving_ids, tmp_path
):
    corpus_pipeline.write_sequences(spark, dataset, str(tmp_path / "sequences"))
    sequences = values(
        spark.read.parquet(str(tmp_path / "sequences")), "doc_ids", "ids"
    )
    assert sorted(doc_id for doc_ids, _ in sequences for doc_id in doc_ids) == list(
        surviving_ids
    )
    assert all(
        token_ids == b"".join(map(surviving_ids.get, doc_ids))
        for doc_ids, token_ids in sequences
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [0, 1, 2]),
        ("near_duplicates", [0, 3, 4]),
        ("decontamination", [0, 1, 2]),
        ("personal_data", [0, 1, 2, 3, 4, 4, None]),
    ],
)
def test_cleaning_stage_handles_edge_cases_and_preserves_schema(
    spark, dataset, name, kept
):
    docs = make_edge_case_corpus(
        spark, f"blorf snarg gribble blorf wretchum! {QUESTION}"
    )
    result = STAGES[name](spark, docs, dataset)
    assert result.dtypes == docs.dtypes
    assert column(result, "doc_id") == kept


def test_redaction_updates_character_count(spark, dataset):
    docs = make_edge_case_corpus(spark, "é jo@example.com").filter("doc_id != 3")
    assert column(STAGES["personal_data"](spark, docs, dataset), "n_chars") == [
        None,
        0,
        3,
        9,
        9,
    ]


def test_packing_handles_edge_cases(spark, dataset):
    packed_df = STAGES["packing"](spark, make_edge_case_corpus(spark, "ka"), dataset)
    assert column(packed_df.filter("piece = 0"), "doc_id") == [0, 1, 2, 3, 4, 4, None]


@pytest.mark.parametrize("name", STAGES)
def test_empty_corpus_returns_no_rows(spark, dataset, name):
    assert STAGES[name](spark, make_corpus(spark, []), dataset).collect() == []
