"""Detect toxic passages and documents using maximum-scoring segment search.

1. Each token is scored by its log-odds in toxic versus clean documents under an informative
   Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A word's tokens are the word itself and its
   stems, so inflected forms share evidence, and the word takes the highest token score. All words
   without a significant token get the same small negative score.
2. A linear scan finds all maximal scoring segments of a text.
3. An extreme-value distribution, fitted to clean documents, gives each segment's surprisal for the
   text's length. Long texts therefore neither dilute toxic passages nor inflate false positives.
4. The surprisals are summed, and a logistic curve converts the sum to a probability.

Steps 3 and 4 are fitted out of fold: each document is scored with a lexicon trained without it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    desc,
    expr,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from upkeep.llm.logistic import fit_logistic, sigmoid
from upkeep.llm.sampling import labelled_sample
from upkeep.llm.scanning import (
    SOURCE_ROW,
    select_corpus_texts,
    apply_text_udf,
    scan_texts,
)
from upkeep.llm.segments import ChanceSegments, Segment, find_maximal_segments
from upkeep.llm.words import HashIndex, TokenizedTexts, mix_hashes, split_words
from upkeep.sources.scratch import scratch_space

_CLASSES = ("clean", "toxic")
_FOLDS = 5
_CLASS_FOLD_COLUMNS = tuple(
    f"{label}_{fold}" for label in _CLASSES for fold in range(_FOLDS)
)
_DEDUP_BANDS = 4
_DEDUP_SHINGLE_WORDS = 5

# Caps the baseline score of texts without evidence, however many toxic examples the lexicon misses.
_MAX_BASELINE = 0.25


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a toxicity model.

    Attributes:
        max_labels: Maximum number of labelled documents to train on.
        max_lexicon: Maximum number of tokens in the model; the most significant are kept.
        stem_lengths: Lengths, in characters, of the word prefixes used as stems.
        prior_strength: Weight of the Dirichlet prior, as a fraction of each class's total count.
        min_log_odds, min_z: Minimum log-odds and z-score for a token to enter the lexicon.
        gap_cost: Penalty to a segment's score for each non-scoring word.
        significance: Maximum p-value, relative to clean text, to report a segment as a passage.
    """

    max_labels: int = 50_000
    max_lexicon: int = 100_000
    stem_lengths: Sequence[int] = range(3, 9)
    prior_strength: float = 0.01
    min_log_odds: float = 3.0
    min_z: float = 4.0
    gap_cost: float = 0.05
    significance: float = 0.01


class Lexicon:
    """Log-odds of the tokens that indicate toxicity, indexed by token hash."""

    def __init__(
        self, tokens: np.ndarray, log_odds: np.ndarray, settings: ToxicitySettings
    ):
        order = np.argsort(tokens)
        self._index = HashIndex(tokens[order])
        self._log_odds = log_odds[order]
        self._stem_lengths = settings.stem_lengths
        self._gap_cost = settings.gap_cost

    def segments(self, words: TokenizedTexts) -> Iterator[tuple[int, list[Segment]]]:
        """Yield ``(row, segments)`` for each text with at least one maximal scoring segment."""
        word_scores = self._word_scores(words)
        hits = np.flatnonzero(word_scores)
        scores = word_scores[hits]
        hit_offsets = hits.searchsorted(words.first_word)
        for row in np.flatnonzero(np.diff(hit_offsets)).tolist():
            row_slice = slice(hit_offsets[row], hit_offsets[row + 1])
            positions = (hits[row_slice] - words.first_word[row]).tolist()
            yield row, find_maximal_segments(
                positions, scores[row_slice].tolist(), self._gap_cost
            )

    def _word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's maximum log-odds, or 0 if it has no match.

        As in training, a word's stems count only once per text.
        """
        scores = np.zeros(len(words.starts))
        hashes = words.hashes()
        positions, stems = words.stems(self._stem_lengths)
        matches, entries = self._index.find(stems)
        np.maximum.at(scores, positions[matches], self._log_odds[entries])

        stem_hits = np.flatnonzero(scores)
        word_row_keys = hashes[stem_hits] + words.rows()[stem_hits].astype(np.uint64)
        scores[np.delete(stem_hits, np.unique(word_row_keys, return_index=True)[1])] = 0

        matches, entries = self._index.find(hashes)
        scores[matches] = np.maximum(scores[matches], self._log_odds[entries])
        return scores


@dataclass(frozen=True)
class Calibration:
    """Maps a text's total surprisal to a toxicity probability of at least ``baseline``."""

    baseline: float
    intercept: float
    slope: float

    @classmethod
    def fit(cls, evidence: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        """Fit the baseline and the logistic curve.

        Toxic texts without evidence only set the baseline, so they cannot flatten the curve.
        """
        is_missed = is_toxic & (evidence == 0)
        baseline = min(is_missed.sum() / (1 + (evidence == 0).sum()), _MAX_BASELINE)
        # Add a synthetic clean example with no evidence to stabilize the fit if real ones are rare.
        log_evidence = np.append(np.log1p(evidence[~is_missed]), 0)
        intercept, slope = fit_logistic(
            log_evidence, np.append(is_toxic[~is_missed], 0)
        )
        return cls(float(baseline), intercept, max(slope, 0))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Return the toxicity probability for each total surprisal."""
        logistic_prob = sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return 1 - (1 - self.baseline) * (1 - logistic_prob)


@dataclass(frozen=True)
class ToxicityModel:
    """The model fitted by `fit_toxicity`. Its size is bounded by ``max_lexicon``."""

    lexicon: Lexicon
    chance: ChanceSegments
    calibration: Calibration
    significance: float

    def assess(self, texts: pa.Array) -> dict:
        """Return the toxicity ``score`` and the significant ``passages`` of each text."""
        words = split_words(texts)
        lengths = words.counts()
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for row, segments in self.lexicon.segments(words):
            for first, stop, score in segments:
                surprisal = self.chance.surprise(score, lengths[row])
                evidence[row] += surprisal
                if (p_value := np.exp(-surprisal)) <= self.significance:
                    passages[row].append(
                        (*words.span(row, first, stop), score, p_value)
                    )
        return {"score": self.calibration.probability(evidence), "passages": passages}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a `labelled_sample` of the corpus; ``label`` is 1 for toxic and 0 for clean.

    Unless both classes are present, no token is significant and the model flags nothing as toxic.
    """
    with scratch_space(docs.sparkSession) as store:
        sample = store(
            labelled_sample(select_corpus_texts(docs), labels, settings.max_labels)
        )
        deduplicated_ids = broadcast(store(_deduplicated_doc_ids(sample)))
        fold = pmod(F.hash("doc_id"), lit(_FOLDS)).alias("fold")
        examples = sample.join(deduplicated_ids, "doc_id").select("text", "label", fold)
        counts = store(_count_words(examples, max(settings.stem_lengths, default=0)))
        *fold_lexicons, full_lexicon = _build_lexicons(counts, settings)
        oof_rows = _score_out_of_fold_segments(examples, fold_lexicons).collect()

    clean_scores = sorted(
        score for label, _, scores in oof_rows if not label for score in scores
    )
    n_clean_words = sum(n_words for label, n_words, _ in oof_rows if not label)
    null_model = ChanceSegments.fit(
        len(clean_scores), sum(clean_scores), n_clean_words, settings.min_log_odds
    )
    calibration = Calibration.fit(
        np.array(
            [
                sum(null_model.surprise(s, n_words) for s in scores)
                for _, n_words, scores in oof_rows
            ]
        ),
        np.array([label for label, _, _ in oof_rows], bool),
    )
    return ToxicityModel(full_lexicon, null_model, calibration, settings.significance)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, a ``score`` from 0 to 1 and its significant ``passages``.

    A passage has ``start`` and exclusive ``end`` offsets in code points, ``log_odds`` and
    ``p_value``. Null and empty texts get the minimum score and no passages. Texts are never
    truncated, and two segments are not merged if the combined score would only tie. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    passage_type = (
        "struct<start: bigint, end: bigint, log_odds: double, p_value: double>"
    )
    return scan_texts(
        select_corpus_texts(docs),
        model.assess,
        f"score double, passages array<{passage_type}>",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below ``threshold``, preserving all columns.

    Rows exactly at the threshold are dropped. Null and empty texts are kept at the default
    threshold. No shuffle is required.
    """
    return docs.filter(
        apply_text_udf(
            lambda texts: model.assess(texts)["score"] < threshold, "boolean"
        )
    )


def _deduplicated_doc_ids(sample: DataFrame) -> DataFrame:
    """Return the document ids that are the minimum of their bucket in every MinHash band.

    Without deduplication, every word of a toxic text with many near duplicates would look toxic.
    """

    def compute_band_keys(texts: pa.Array) -> dict:
        words = split_words(texts)
        rows, hashes = words.shingles(_DEDUP_SHINGLE_WORDS)
        shingled_rows, row_offsets = np.unique(rows, return_index=True)
        signatures = np.zeros((2 * _DEDUP_BANDS, len(texts)), np.uint64)
        for min_hashes in signatures:
            hashes = mix_hashes(hashes)
            min_hashes[shingled_rows] = np.minimum.reduceat(hashes, row_offsets)
        return {
            "keys": list(
                (signatures[::2] + mix_hashes(signatures[1::2])).view(np.int64).T
            )
        }

    # Texts too short for a shingle have key 0 and fall back to exact deduplication.
    return (
        scan_texts(
            sample.withColumn("digest", xxhash64("text")),
            compute_band_keys,
            "keys array<bigint>",
        )
        .select("doc_id", "label", "digest", posexplode("keys").alias("band", "key"))
        .groupBy("label", "band", expr("if(key = 0, digest, key)"))
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") >= _DEDUP_BANDS)
        .select("doc_id")
    )


def _count_words(examples: DataFrame, max_stem_length: int) -> DataFrame:
    """Count each word's document frequency by class and fold.

    Words are keyed by their hash (``token``) and prefix (``beginning``).
    """

    def count_chunk(texts: pa.Array, labels: pa.Array, folds: pa.Array) -> dict:
        words = split_words(texts)
        vocab, first_positions, word_ids = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        pair_keys = np.sort(word_ids * len(texts) + words.rows())
        word_ids, row_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
        )
        column_ids = (labels.to_numpy() * _FOLDS + folds.to_numpy()).astype(np.int64)[
            row_ids
        ]
        counts = np.bincount(
            column_ids * len(vocab) + word_ids,
            minlength=len(_CLASS_FOLD_COLUMNS) * len(vocab),
        )
        return {
            "token": vocab.view(np.int64),
            "beginning": words.beginnings(first_positions, max_stem_length + 1),
            **dict(
                zip(_CLASS_FOLD_COLUMNS, np.split(counts, len(_CLASS_FOLD_COLUMNS)))
            ),
        }

    schema = ", ".join(
        [
            "token bigint",
            "beginning string",
            *(f"{col} int" for col in _CLASS_FOLD_COLUMNS),
        ]
    )
    chunk_counts = scan_texts(
        examples, count_chunk, schema, inputs=("text", "label", "fold")
    )
    return chunk_counts.groupBy("token", "beginning").agg(
        *(F.sum(col).alias(col) for col in _CLASS_FOLD_COLUMNS)
    )


def _count_stems(word_counts: DataFrame, stem_lengths: Sequence[int]) -> DataFrame:
    """Sum word counts by stem ``token``, excluding the largest toxic count in each fold.

    The exclusion stops a single toxic word from making every word with the same prefix look toxic.
    """

    def explode_stems(prefixes: pa.Array) -> dict:
        words = split_words(prefixes)
        positions, hashes = words.stems(stem_lengths)
        return {SOURCE_ROW: words.rows()[positions], "token": hashes.view(np.int64)}

    clean_aggs = (F.sum(col).alias(col) for col in _CLASS_FOLD_COLUMNS[:_FOLDS])
    toxic_aggs = (
        (F.sum(col) - F.max(col)).alias(col) for col in _CLASS_FOLD_COLUMNS[_FOLDS:]
    )
    stems = scan_texts(
        word_counts.drop("token"), explode_stems, "token bigint", inputs=["beginning"]
    )
    return stems.groupBy("token").agg(*clean_aggs, *toxic_aggs)


def _build_lexicons(
    word_counts: DataFrame, settings: ToxicitySettings
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    totals = word_counts.select(
        [F.sum(col).alias(col) for col in _CLASS_FOLD_COLUMNS]
    ).first()
    counts = word_counts.drop("beginning").union(
        _count_stems(word_counts, settings.stem_lengths)
    )

    def sum_training_folds(held_out_fold: int) -> Column:
        fields = [lit(held_out_fold).alias("left_out")]
        for label in _CLASSES:
            cols = [
                f"{label}_{fold}" for fold in range(_FOLDS) if fold != held_out_fold
            ]
            total = float(sum(totals[col] or 0 for col in cols))
            fields += [
                expr(" + ".join(cols)).alias(label),
                lit(total).alias(f"all_{label}"),
            ]
        return struct(*fields)

    # The prior mean is the token's rate pooled over both classes. z is the square root of the
    # deviance, which, unlike the Wald statistic, remains reliable when a count is 0.
    pooled_rate = expr("(toxic + clean) / (all_toxic + all_clean + 1)")
    log_odds, deviance = {}, lit(0.0)
    for label in _CLASSES:
        count, total = F.col(label), F.col(f"all_{label}")
        prior = settings.prior_strength * total
        log_odds[label] = log(count + prior * pooled_rate) - log(
            total - count + prior * (1 - pooled_rate)
        )
        deviance += 2 * coalesce(
            count * (log(count) - log(total * pooled_rate)), lit(0.0)
        )

    rank_window = Window.partitionBy("left_out").orderBy(desc("deviance"), "token")
    top_tokens = (
        counts.filter(" + ".join(_CLASS_FOLD_COLUMNS[_FOLDS:]) + " > 0")
        .select("token", inline(array(*map(sum_training_folds, range(_FOLDS + 1)))))
        .withColumns(
            {"log_odds": log_odds["toxic"] - log_odds["clean"], "deviance": deviance}
        )
        .filter(F.col("log_odds") >= settings.min_log_odds)
        .filter(F.col("deviance") >= settings.min_z**2)
        .withColumn("rank", row_number().over(rank_window))
        .filter(F.col("rank") <= settings.max_lexicon)
        .select("left_out", "token", "log_odds")
        .toArrow()
    )
    held_out_folds, tokens, scores = (
        column.to_numpy() for column in top_tokens.columns
    )
    return [
        Lexicon(
            tokens[held_out_folds == n].view(np.uint64),
            scores[held_out_folds == n],
            settings,
        )
        for n in range(_FOLDS + 1)
    ]


def _score_out_of_fold_segments(
    examples: DataFrame, lexicons: Sequence[Lexicon]
) -> DataFrame:
    """Return each example's ``label``, length in ``words`` and out-of-fold segment ``scores``."""

    def score_chunk(texts: pa.Array, folds: pa.Array) -> dict:
        lengths = np.zeros(len(texts), np.int64)
        scores = [[] for _ in range(len(texts))]
        for fold, lexicon in enumerate(lexicons):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            words = split_words(texts.take(rows))
            lengths[rows] = words.counts()
            for row, segments in lexicon.segments(words):
                scores[rows[row]] = [segment.score for segment in segments]
        return {"words": lengths, "scores": scores}

    return scan_texts(
        examples, score_chunk, "words bigint, scores array<double>", ("text", "fold")
    )
