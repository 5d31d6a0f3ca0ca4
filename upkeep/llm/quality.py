"""Score document quality with a factorisation machine (Rendle, 2010).

A document is a sparse vector x of hashed words, text statistics and metadata. Each feature has a
linear weight and a latent vector v, and each pairwise interaction is weighted by the dot product of
the two latent vectors. All interactions can be computed in linear time, because

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.

Training uses iterative parameter mixing: Adagrad runs on shards of the sample in parallel, and the
weights are averaged between epochs. Only the fixed-size weights are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, log2, pmod, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from upkeep.llm.logistic import sigmoid
from upkeep.llm.quality_features import (
    NUM_FEATURES,
    SparseRows,
    extract_document_features,
)
from upkeep.llm.sampling import labelled_sample
from upkeep.llm.scanning import scan_texts, sanitize_text
from upkeep.sources.scratch import scratch_space

_INPUTS = ("text", "metadata")
_SHARD_ROWS = 2_500
_BATCH_ROWS = 32
_INIT_SCALE = 0.02
_INITIAL_ACCUMULATOR = 0.01


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Attributes:
        metadata: Feature columns to use in addition to the text. Numeric values are bucketed on a
            log scale; all other values, including null, are treated as categorical.
        max_labels: Maximum number of labelled documents to train on.
        rank: Dimension of each feature's latent vector.
        passes, steps: Number of weight-averaging epochs, and Adagrad steps per shard in each.
    """

    metadata: Sequence[str] = ()
    max_labels: int = 20_000
    rank: int = 8
    passes: int = 3
    steps: int = 120
    learning_rate: float = 0.1
    ridge: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model trained by `fit_quality`.

    ``weights`` has one column per feature: its linear weight followed by its latent vector.
    """

    weights: np.ndarray
    metadata: Sequence[str] = ()


def compute_margins(weights: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Compute the factorisation machine's log-odds for each row."""
    linear, *factors = (rows.dot(row) for row in weights)
    self_interactions = rows.squared().dot(np.square(weights[1:]).sum(axis=0))
    return (
        linear + (sum(np.square(factor) for factor in factors) - self_interactions) / 2
    )


def compute_gradient(
    weights: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss for rows from `SparseRows.compacted`."""
    errors = (sigmoid(compute_margins(weights, rows)) - labels) / len(labels)
    weighted_squares = rows.squared().weighted_sum(errors)
    factor_gradients = (
        rows.weighted_sum(errors * rows.dot(row)) - row * weighted_squares
        for row in weights[1:]
    )
    return np.array([rows.weighted_sum(errors), *factor_gradients], weights.dtype)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on a `labelled_sample` of the corpus, where ``label`` is 1 for good and 0 for poor.

    With no labels, the model scores every document 0.5.
    """

    def featurize(texts: pa.Array, metadata: pa.Array) -> dict:
        return extract_document_features(texts, metadata).to_columns()

    sample_df = labelled_sample(
        _select_inputs(docs, settings.metadata), labels, settings.max_labels
    )
    weights = np.zeros((1 + settings.rank, NUM_FEATURES), np.float32)
    with scratch_space(docs.sparkSession) as materializer:
        train_df = materializer(
            scan_texts(sample_df, featurize, SparseRows.COLUMNS, _INPUTS)
        )
        if num_shards := math.ceil(train_df.count() / _SHARD_ROWS):
            rng = np.random.default_rng(settings.seed)
            weights[1:] = rng.normal(0, _INIT_SCALE, weights[1:].shape)
            sharded_df = train_df.withColumn(
                "shard", pmod(F.hash("doc_id"), lit(num_shards))
            )
            for epoch in range(settings.passes):
                weights = _train_averaged_epoch(sharded_df, weights, epoch, settings)
    return QualityModel(weights, settings.metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 (poor) to 1 (good).

    Null text is scored as empty text, based on its metadata and lack of structure. Long texts are
    never truncated, and scoring is deterministic. Duplicate rows and null ids each produce a row,
    extra columns other than the model's metadata are ignored, and empty input gives an empty result.
    """
    weights = model.weights

    def score_batch(texts: pa.Array, metadata: pa.Array) -> dict:
        return {
            "score": sigmoid(
                compute_margins(weights, extract_document_features(texts, metadata))
            )
        }

    return scan_texts(
        _select_inputs(docs, model.metadata), score_batch, "score double", _INPUTS
    )


def _select_inputs(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    def hash_column(name: str) -> Column:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(1 + F.abs(value.cast("double"))))
        return xxhash64(lit(name), value.cast("string"))

    hashes = array(*map(hash_column, metadata_cols)).cast("array<bigint>")
    return docs.select("doc_id", sanitize_text(), hashes.alias("metadata"))


def _train_averaged_epoch(
    train_df: DataFrame,
    initial_weights: np.ndarray,
    epoch: int,
    settings: QualitySettings,
) -> np.ndarray:
    """Run Adagrad on each shard and average the weights. The learning rate decays by epoch."""
    learning_rate = settings.learning_rate / math.sqrt(1 + epoch)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        rng = np.random.default_rng([settings.seed, epoch])
        weights = initial_weights.copy()
        accumulator = np.full_like(initial_weights, _INITIAL_ACCUMULATOR)
        for batch_indices in np.resize(
            rng.permutation(len(shard)), (settings.steps, _BATCH_ROWS)
        ):
            batch = shard.take(batch_indices)
            feature_ids, rows = SparseRows.from_columns(batch).compacted()
            batch_weights = weights.take(feature_ids, axis=1)
            gradient = (
                compute_gradient(batch_weights, rows, batch["label"].to_numpy())
                + settings.ridge * batch_weights
            )
            accumulator[:, feature_ids] = sum_squares = accumulator.take(
                feature_ids, axis=1
            ) + np.square(gradient)
            weights[:, feature_ids] = (
                batch_weights - learning_rate * gradient / np.sqrt(sum_squares)
            )
        return pa.table({"shard": shard["shard"][:1], "weights": [weights.tobytes()]})

    results = (
        train_df.groupBy("shard")
        .applyInArrow(train_shard, "shard int, weights binary")
        .collect()
    )
    shard_weights = [
        np.frombuffer(weights, initial_weights.dtype) for _, weights in sorted(results)
    ]
    return np.mean(shard_weights, axis=0).reshape(initial_weights.shape)
