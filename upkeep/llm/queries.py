"""Queries that run each operator on a dataset's full tables with production settings.

A dataset is a directory with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
tables, each stored as ``<table>.parquet``. Models are trained on a fixed split of the documents;
the rest are flagged ``held_out`` so that results can be evaluated against their labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from upkeep.llm.decontamination import find_contamination
from upkeep.llm.extraction import extract_main_text
from upkeep.llm.language import fit_languages, identify_languages
from upkeep.llm.licenses import scan_licenses
from upkeep.llm.neighbours import nearest_neighbours
from upkeep.llm.packing import tokenize_and_split, pack_pieces
from upkeep.llm.personal_data import BASE_KINDS, find_personal_data
from upkeep.llm.quality import QualitySettings, fit_quality, score_quality
from upkeep.llm.simhash import find_duplicate_groups
from upkeep.llm.tokenizing import TextEncoder, tokenizer_path
from upkeep.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from upkeep.sources.files import literal_path
from upkeep.sources.tables import dataset_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read the named Parquet table from a dataset."""
    return spark.read.parquet(literal_path(dataset_path(dataset, name)))


def load_training_labels(spark: SparkSession, dataset: str, column: str) -> DataFrame:
    """Load one column of ``labels`` as ``label``, excluding held-out documents."""
    labels = read_table(spark, dataset, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(column).alias("label"))


def train_toxicity_model(spark: SparkSession, dataset: str) -> ToxicityModel:
    """Train a toxicity model on the labels from `load_training_labels`."""
    docs = read_table(spark, dataset, "documents")
    return fit_toxicity(docs, load_training_labels(spark, dataset, "toxic"))


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that each fit in one sequence."""
    encoder = TextEncoder(tokenizer_path(TOKENIZER))
    return tokenize_and_split(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack the pieces from `tokenize_corpus` into sequences, replacing token ids with a CRC-32."""
    pieces = tokenize_corpus(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_table(spark, dataset, "documents")
    model = train_toxicity_model(spark, dataset)
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "passages"
    )


def quality_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's probability of good quality from its text and declared length."""
    docs = read_table(spark, dataset, "documents")
    settings = QualitySettings(metadata=["n_chars"])
    model = fit_quality(docs, load_training_labels(spark, dataset, "quality"), settings)
    return score_quality(docs, model).select(*_prediction_columns(QUALITY_THRESHOLD))


def packed_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Run `build_sequence_layout` on all documents."""
    return build_sequence_layout(read_table(spark, dataset, "documents"))


def document_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Identify each document's primary language and the language of each of its spans."""
    docs = read_table(spark, dataset, "documents")
    held_out = _doc_id_checksum() % 3 == 1
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "spans",
    )


def benchmark_overlaps(spark: SparkSession, dataset: str) -> DataFrame:
    """Return one row for each document and benchmark item it contains."""
    docs, items = (
        read_table(spark, dataset, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def near_duplicate_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_duplicate_groups(read_table(spark, dataset, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract the main text of each web page, along with its length."""
    pages = read_table(spark, dataset, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def embedding_neighbours(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding; ``score`` is the distance."""
    vectors = read_table(spark, dataset, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(vectors, queries).withColumnRenamed("distance", "score")


def document_licenses(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the licenses declared in each document and the matching notices."""
    return scan_licenses(read_table(spark, dataset, "documents"))


def personal_data_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report PII per document: counts by base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(read_table(spark, dataset, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _doc_id_checksum() -> Column:
    return crc32(col("doc_id").cast("string"))


def _is_held_out() -> Column:
    return _doc_id_checksum() % 5 == 0


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
