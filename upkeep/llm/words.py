"""Vectorized tokenization of a batch of texts into flat arrays of characters, words and shingles.

A word is a lowercased sequence of letters, digits and combining marks. Han and kana are written
without spaces, so each such character is treated as a word.
"""

import unicodedata
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Character classes. Order matters: values >= DIGIT are word characters, and >= LOWER are letters.
SPACE, LINE_END, PUNCTUATION, SYMBOL, DIGIT, MARK, LOWER, UPPER, UNSPACED = KINDS = (
    range(9)
)

_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”–—。、"
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, concatenated with a newline after each.

    Attributes:
        chars, kinds: The lowercase code point and character class of every character.
        starts, ends: The start and end character offsets of each word.
        first_char, first_word: The start offset of each text, plus a final end offset.
    """

    chars: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_char: np.ndarray
    first_word: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first_word)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return group_indices(self.counts())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word, using prefix sums over all characters."""
        size = len(self.chars)
        powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.chars * powers[:-1], out=prefix_sums[1:])
        inverse_powers = powers[size - self.starts] * np.uint64(
            pow(_HASH_BASE, -size, 1 << 64)
        )
        return mix_hashes(
            (prefix_sums[self.ends] - prefix_sums[self.starts]) * inverse_powers
        )

    def stems(self, lengths: Collection[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every proper prefix with one of the given lengths."""
        indices = np.arange(len(self.starts))
        hashes = np.zeros(len(self.starts), np.uint64)
        word_lengths = self.ends - self.starts
        results = [(indices[:0], hashes[:0])]
        for offset in range(max(lengths, default=0)):
            is_longer = word_lengths[indices] > offset + 1
            indices = indices[is_longer]
            hashes = (
                hashes[is_longer] * np.uint64(_HASH_BASE)
                + self.chars[self.starts[indices] + offset]
            )
            if offset + 1 in lengths:
                results.append((indices, mix_hashes(hashes)))
        return tuple(map(np.concatenate, zip(*results)))

    def beginnings(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Return the selected words as strings, truncated to ``length`` characters."""
        offsets = self.starts[word_indices, None] + np.arange(length)
        padded = self.chars.take(offsets, mode="clip") * (
            offsets < self.ends[word_indices, None]
        )
        return padded.view(f"<U{length}").ravel()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``width`` words, in order."""
        word_hashes, rows = self.hashes(), self.rows()
        count = max(len(word_hashes) - width + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * np.uint64(_HASH_BASE) + word_hashes[offset : offset + count]
            )
        within_text = rows[:count] == rows[width - 1 :]
        return rows[:count][within_text], mix_hashes(hashes[within_text])

    def spelled(self, row: int) -> list[str]:
        """Return the words of one text as strings."""
        offset = self.first_char[row]
        words = slice(*self.first_word[row : row + 2])
        text = (
            self.chars[offset : self.first_char[row + 1]].tobytes().decode("utf-32-le")
        )
        bounds = zip(
            (self.starts[words] - offset).tolist(), (self.ends[words] - offset).tolist()
        )
        return [text[start:end] for start, end in bounds]

    def span(self, row: int, start: int, stop: int) -> tuple[int, int]:
        """Return the code point offsets of the word range ``[start, stop)`` within one text."""
        offset = self.first_char[row]
        word = self.first_word[row]
        return int(self.starts[word + start] - offset), int(
            self.ends[word + stop - 1] - offset
        )


def split_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Tokenize non-null texts into words. If ``digits`` is false, digits act as separators."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    code_counts = np.bincount(codes)
    kind_of = np.zeros(len(code_counts), np.uint8)
    lower_of = np.zeros(len(code_counts), "<u4")
    for code in np.flatnonzero(code_counts).tolist():
        kind_of[code], lower_of[code] = _classify_char(chr(code)), ord(
            _lower(chr(code))
        )

    kinds = kind_of[codes]
    in_word = kinds >= (DIGIT if digits else MARK)
    is_joinable = in_word & (kinds != UNSPACED)
    continues_word = np.zeros(len(codes) + 1, bool)
    continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    first_char = np.cumsum([0, *(len(text) + 1 for text in strings)])
    return TokenizedTexts(
        lower_of[codes],
        kinds,
        starts,
        ends,
        first_char,
        starts.searchsorted(first_char),
    )


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class HashIndex:
    """Sorted 64-bit hashes with a bitmap prefilter that skips the binary search for most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (1 << (16 * len(keys)).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and the first index of each in ``keys``."""
        candidates = np.flatnonzero(self._occupied[hashes.view(np.int64) & self._mask])
        key_indices = self.keys.searchsorted(hashes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def _classify_char(char: str) -> int:
    if char.isalpha():
        if unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS):
            return UNSPACED
        return UPPER if char.isupper() else LOWER
    if char.isspace():
        return LINE_END if char == "\n" else SPACE
    if char in _PROSE_PUNCTUATION:
        return PUNCTUATION
    return {"N": DIGIT, "M": MARK}.get(unicodedata.category(char)[0], SYMBOL)


def _lower(char: str) -> str:
    """Case-fold to exactly one character, so that text offsets stay valid."""
    folded = char.casefold()
    return folded if len(folded) == 1 else char.lower()[0]
