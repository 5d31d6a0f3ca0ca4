"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory containing
the labelled documents and the benchmark. All stages except the last preserve their input columns,
including any extra ones. Every stage processes the full text, accepts nulls in any column, and
returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from upkeep.llm.decontamination import drop_contaminated
from upkeep.llm.packing import assemble_sequences, pack_pieces
from upkeep.llm.personal_data import redact_personal_data
from upkeep.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_table,
    build_sequence_layout,
    tokenize_corpus,
    train_toxicity_model,
)
from upkeep.llm.simhash import drop_near_duplicates
from upkeep.llm.toxicity import drop_toxic
from upkeep.session import start_session
from upkeep.sources.scratch import Materializer, materialize, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Rows with null or blank text form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with their duplicates.

    Rows with null text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags and recompute ``n_chars``.

    ``n_chars`` is null when the text is null. No rows are dropped.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row a position in a sequence, treating null text as empty."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to a dataset's documents and return the final stage's output.

    Each stage's output is materialized as Parquet in the cluster's shared directory, so losing an
    executor does not trigger recomputation of earlier stages. Intermediate outputs are deleted at
    the end of the run.
    """
    with scratch_space(spark) as materializer:
        _, final_stage = STAGES[-1]
        return materialize(
            final_stage(
                spark, _run_cleaning_stages(spark, sf_dir, materializer), sf_dir
            )
        )


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the packed sequences with their token ids to a new directory."""
    with scratch_space(spark) as materializer:
        chunks = tokenize_corpus(_run_cleaning_stages(spark, sf_dir, materializer))
        assemble_sequences(
            pack_pieces(chunks, SEQUENCE_TOKENS, materializer)
        ).write.parquet(output_dir)


def _run_cleaning_stages(
    spark: SparkSession, sf_dir: str, materializer: Materializer
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materializer(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="the new folder for the sequences")
    given = parser.parse_args()
    write_sequences(start_session(), given.dataset, given.target)
