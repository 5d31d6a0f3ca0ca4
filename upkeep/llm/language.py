"""Language identification for texts that may mix languages.

A word's script limits its candidates to the languages seen in that script during training. Each
candidate scores the word by its character trigrams. The Viterbi algorithm then finds the label
sequence with the highest total score for the text, applying a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from upkeep.llm.scanning import (
    iter_chunks,
    select_corpus_texts,
    scan_texts,
    sanitize_text,
)
from upkeep.llm.words import LOWER, MARK, TokenizedTexts, split_words

UNDETERMINED = "und"

# Maps the first code point of each range of Unicode blocks to its script.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "other",
    0x20000: "Han",
}

_SCRIPTS, _SCRIPT_OF_RANGE = np.unique(
    list(SCRIPT_RANGES.values()), return_inverse=True
)
_RANGE_STARTS = np.array(list(SCRIPT_RANGES))

# Feature vector layout per language: trigram buckets, one non-letter bucket, then scripts.
_BUCKET_BITS = 17
_NON_LETTER_BUCKET = 1 << _BUCKET_BITS
_NUM_FEATURES = _NON_LETTER_BUCKET + 1 + len(_SCRIPTS)

_UNSEEN_PROBABILITY_MASS = 0.01
_MIN_SCRIPT_FRACTION = 0.02
_IMPOSSIBLE_SCORE = -1e6
_VITERBI_BLOCK = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Model trained by `fit_languages`. Takes 0.5 MB per language, regardless of corpus size.

    Attributes:
        languages: Language names, by descending training letter count. Earlier entries win ties.
        log_chances: Scaled log probability of each trigram bucket, per language.
        candidates: Boolean (language, script) matrix of the languages allowed for each script.
    """

    languages: list[str]
    log_chances: np.ndarray
    candidates: np.ndarray


def fit_languages(examples: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model by counting trigrams and scripts in ``text`` for each non-null ``lang``.

    Raises:
        ValueError: If the language count exceeds ``max_languages``, which bounds the model size.
    """
    labelled = examples.select(col("lang").cast("string"), sanitize_text()).dropna()
    languages_df = labelled.select("lang").distinct().limit(max_languages + 1)
    languages = sorted(name for (name,) in languages_df.collect())
    if len(languages) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")

    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, cell int, uses bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts[lang_indices.to_numpy(), totals["cell"].to_numpy()] = totals[
        "uses"
    ].to_numpy()

    letter_counts = counts[:, :_NON_LETTER_BUCKET].sum(axis=1)
    order = [i for i in np.argsort(-letter_counts, kind="stable") if letter_counts[i]]
    frequencies = counts[order, : _NON_LETTER_BUCKET + 1] / letter_counts[order, None]
    # Each letter appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
    log_probs = (
        np.log(
            (1 - _UNSEEN_PROBABILITY_MASS) * frequencies
            + _UNSEEN_PROBABILITY_MASS / _NON_LETTER_BUCKET
        )
        / 3
    )
    log_probs[:, _NON_LETTER_BUCKET] = 0
    script_counts = counts[order, _NON_LETTER_BUCKET + 1 :]
    candidates = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    candidates |= ~candidates.any(axis=0)
    return LanguageModel(
        [languages[i] for i in order], log_probs.astype(np.float32), candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return each document's ``doc_id``, primary ``language``, ``score`` and language ``spans``.

    A span has a ``language``, a ``start`` and an exclusive ``end`` in code points. The primary
    language is the one whose spans cover the most letters. The score, from 0 to 1, is the fraction
    of letters in those spans multiplied by the model's confidence in them.

    Null texts and texts without letters are `UNDETERMINED` with score 0, as is every text if the
    model is empty. All languages are candidates for a script not seen in training. Long texts are
    not truncated, and ties go to the language with more training data. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    if switch_penalty <= 0:
        raise ValueError("switch_penalty must be positive")

    def predict_batch(texts: pa.Array) -> dict:
        predictions = _label_texts(
            split_words(texts, digits=False), model, switch_penalty
        )
        return dict(zip(("language", "score", "spans"), zip(*predictions)))

    spans_type = "array<struct<language: string, start: bigint, end: bigint>>"
    return scan_texts(
        select_corpus_texts(docs),
        predict_batch,
        f"language string, score double, spans {spans_type}",
    )


def viterbi_spans(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Return the best path through a (state, word) score matrix as (state, start, stop) spans.

    The best path score at each cell is stored as the state's cumulative score plus a ``gain`` from
    switching, which never decreases along the text. This turns the Viterbi recurrence into a
    cumulative maximum, which is iterated to a fixed point one block of words at a time.
    """
    cum_scores = np.cumsum(scores, axis=1, dtype=np.float64)
    gain = np.zeros_like(cum_scores)
    num_words = scores.shape[1]
    for start in range(0, num_words - 1, _VITERBI_BLOCK):
        stop = min(start + _VITERBI_BLOCK, num_words - 1)
        prev_scores = cum_scores[:, start:stop]
        best = None
        while not np.array_equal(
            best, best := (prev_scores + gain[:, start:stop]).max(axis=0)
        ):
            switch_gain = np.maximum(best - penalty - prev_scores, gain[:, start, None])
            np.maximum.accumulate(
                switch_gain, axis=1, out=gain[:, start + 1 : stop + 1]
            )

    spans, stop = [], num_words
    while stop:
        state = int((cum_scores[:, stop - 1] + gain[:, stop - 1]).argmax())
        span_start = int(gain[state].searchsorted(gain[state, stop - 1]))
        spans.append((state, span_start, stop))
        stop = span_start
    return spans[::-1]


def _label_texts(
    words: TokenizedTexts, model: LanguageModel, penalty: float
) -> Iterator[tuple]:
    is_candidate = model.candidates[:, _detect_scripts(words)]
    candidate_indices = np.flatnonzero(is_candidate.any(axis=1))
    languages = [model.languages[i] for i in candidate_indices]
    buckets = _hash_trigrams(words)
    scores = np.empty((len(candidate_indices), len(words.starts)), np.float32)
    for row, lang_index in enumerate(candidate_indices):
        word_scores = np.add.reduceat(
            model.log_chances[lang_index][buckets], words.starts
        )
        scores[row] = np.where(
            is_candidate[lang_index], word_scores, word_scores + _IMPOSSIBLE_SCORE
        )

    has_letter = np.logical_or.reduceat(words.kinds >= LOWER, words.first_char[:-1])
    letter_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    for row, word_offset in enumerate(words.first_word[:-1].tolist()):
        if not (has_letter[row] and languages):
            yield UNDETERMINED, 0.0, []
            continue
        word_scores = scores[:, word_offset : words.first_word[row + 1]]
        word_spans, letter_counts = viterbi_spans(word_scores, penalty), np.zeros(
            len(languages)
        )
        for state, start, stop in word_spans:
            letter_counts[state] += (
                letter_offsets[word_offset + stop] - letter_offsets[word_offset + start]
            )
        primary = int(letter_counts.argmax())
        primary_scores = np.hstack(
            [
                word_scores[:, start:stop]
                for state, start, stop in word_spans
                if state == primary
            ]
        )
        log_likelihoods = primary_scores.sum(axis=1, dtype=np.float64)
        confidence = np.exp(
            log_likelihoods[primary] - np.logaddexp.reduce(log_likelihoods)
        )
        spans = [
            (languages[state], *words.span(row, start, stop))
            for state, start, stop in word_spans
        ]
        yield languages[primary], float(
            confidence * letter_counts[primary] / letter_counts.sum()
        ), spans


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate feature counts per task, so the shuffle scales with tasks, not corpus size."""
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                words = split_words(texts[chunk], digits=False)
                for feature_ids in (
                    _hash_trigrams(words),
                    _NON_LETTER_BUCKET + 1 + _detect_scripts(words),
                ):
                    counts_by_language[language.as_py()] += np.bincount(
                        feature_ids, minlength=_NUM_FEATURES
                    )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            counts[feature_ids],
        ]
        yield pa.record_batch(columns, names=["lang", "cell", "uses"])


def _detect_scripts(words: TokenizedTexts) -> np.ndarray:
    """Return the script index of each word's first letter."""
    return _SCRIPT_OF_RANGE[
        _RANGE_STARTS.searchsorted(words.chars[words.starts], "right") - 1
    ]


def _hash_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Hash the trigram centred on each character to a bucket, zero-padding at word boundaries."""
    prev_chars = np.roll(words.chars, 1)
    next_chars = np.roll(words.chars, -1)
    prev_chars[words.starts], next_chars[words.ends - 1] = 0, 0
    multiplier = np.uint32(0x9E3779B1)
    hashes = (
        (prev_chars * multiplier + words.chars) * multiplier + next_chars
    ) * multiplier
    buckets = np.where(
        words.kinds >= MARK, hashes >> np.uint32(32 - _BUCKET_BITS), _NON_LETTER_BUCKET
    )
    return buckets.astype(np.intp)
