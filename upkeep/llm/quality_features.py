"""Sparse document features: hashed words, text statistics and hashed metadata."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from upkeep.llm.words import KINDS, TokenizedTexts, group_indices, split_words

_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
_NUM_STATISTICS = len(KINDS) + 7
_NUM_KNOTS = 9

# Feature layout: word buckets, metadata buckets, each statistic's knots, then a bias term.
_KNOT_OFFSET = _WORD_BUCKETS + _METADATA_BUCKETS
NUM_FEATURES = _KNOT_OFFSET + _NUM_STATISTICS * _NUM_KNOTS + 1


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) format. Rows must be non-empty."""

    COLUMNS = "features array<int>, amounts array<float>"

    offsets: np.ndarray
    features: np.ndarray
    amounts: np.ndarray

    @classmethod
    def from_columns(cls, table: pa.Table) -> "SparseRows":
        """Build sparse rows from the columns produced by `to_columns`."""
        features, values = (
            table[name].combine_chunks() for name in ("features", "amounts")
        )
        offsets = np.cumsum([0, *features.value_lengths().to_numpy()])
        indices = features.flatten().to_numpy().astype(np.intp)
        return cls(offsets, indices, values.flatten().to_numpy())

    def to_columns(self) -> dict[str, pa.Array]:
        """Convert the rows to two Arrow list columns matching the `COLUMNS` schema."""
        offsets = pa.array(self.offsets, pa.int32())
        return {
            "features": pa.ListArray.from_arrays(
                offsets, pa.array(self.features, pa.int32())
            ),
            "amounts": pa.ListArray.from_arrays(
                offsets, pa.array(self.amounts, pa.float32())
            ),
        }

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a vector of feature weights."""
        return np.add.reduceat(weights[self.features] * self.amounts, self.offsets[:-1])

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, given one weight per row."""
        entry_weights = np.repeat(weights, np.diff(self.offsets))
        return np.bincount(self.features, entry_weights * self.amounts)

    def compacted(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the ids of the features present, and the rows reindexed to those features."""
        feature_ids, indices = np.unique(self.features, return_inverse=True)
        return feature_ids, replace(self, features=indices)

    def squared(self) -> "SparseRows":
        """Return the rows with every value squared."""
        return replace(self, amounts=np.square(self.amounts))


def extract_document_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build one feature row per text. ``metadata`` must hold the same number of hashes for each.

    Word features are the square root of the relative term frequency, so their L2 norm does not
    depend on text length. Each statistic is linearly interpolated between its two nearest knots,
    which lets the model learn a nonlinear response.
    """
    num_texts, words = len(texts), split_words(texts)
    hashes = words.hashes()
    buckets = hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    flat_indices, term_counts = np.unique(
        words.rows() * _WORD_BUCKETS + buckets, return_counts=True
    )
    rows, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    term_freqs = term_counts / words.counts()[rows]

    knot_positions = _compute_text_statistics(words, hashes, rows, term_freqs).clip(
        0, 1 - 1e-9
    ) * (_NUM_KNOTS - 1)
    knots = (
        _KNOT_OFFSET
        + np.arange(_NUM_STATISTICS) * _NUM_KNOTS
        + knot_positions.astype(np.int64)
    )
    categories = (
        metadata.flatten().to_numpy().reshape(num_texts, -1) % _METADATA_BUCKETS
    )
    indicators = np.hstack(
        [_WORD_BUCKETS + categories, np.full((num_texts, 1), NUM_FEATURES - 1)]
    )
    extra_features = np.hstack([knots, knots + 1, indicators])
    extra_values = np.hstack(
        [1 - knot_positions % 1, knot_positions % 1, np.ones(indicators.shape)]
    )

    row_offsets = rows.searchsorted(np.arange(num_texts + 1))
    num_extra = extra_features.shape[1]
    insert_indices = np.repeat(row_offsets[:-1], num_extra)
    return SparseRows(
        row_offsets + num_extra * np.arange(num_texts + 1),
        np.insert(buckets, insert_indices, extra_features.ravel()),
        np.insert(np.sqrt(term_freqs), insert_indices, extra_values.ravel()).astype(
            np.float32
        ),
    )


def _compute_text_statistics(
    words: TokenizedTexts,
    hashes: np.ndarray,
    term_rows: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Compute character, length, word and repetition statistics per text, scaled to about [0, 1]."""
    char_counts = np.diff(words.first_char)
    word_counts = words.counts()
    rows = words.rows()
    num_texts = len(char_counts)
    word_lengths = words.ends - words.starts

    def average_per_word(
        row_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, values, num_texts) / np.maximum(word_counts, 1)

    kind_counts = np.bincount(
        group_indices(char_counts) * len(KINDS) + words.kinds,
        minlength=num_texts * len(KINDS),
    )
    is_same_text = rows[1:] == rows[:-1]
    bigram_hashes = ((hashes[1:] * np.uint64(3) + hashes[:-1]) >> np.uint64(32)).view(
        np.int64
    )
    bigram_keys = np.sort((rows[1:] << 32 | bigram_hashes)[is_same_text])
    return np.column_stack(
        [
            np.sqrt(kind_counts.reshape(num_texts, -1) / char_counts[:, None]),
            np.log1p(word_counts) / 12,
            average_per_word(rows, word_lengths) / 16,
            average_per_word(rows[word_lengths <= 3]),
            average_per_word(term_rows),
            np.sqrt(np.bincount(term_rows, np.square(term_freqs), num_texts)),
            average_per_word(rows[1:][is_same_text & (hashes[1:] == hashes[:-1])]),
            average_per_word(
                bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 32
            ),
        ]
    )
