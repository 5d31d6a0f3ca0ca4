"""License notice detection using conditional compression.

Candidate blocks are taken from the text around license keywords. Each block is compressed once as a
baseline and once with each template as a raw Zstandard dictionary: the more it overlaps a template,
the more bytes are saved. The top templates are then diffed against the block word by word, because
compression cannot tell that a different version number or an added "not" changes the meaning.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, sort_array

from upkeep.llm.license_templates import TEMPLATES
from upkeep.llm.scanning import select_corpus_texts, scan_texts
from upkeep.llm.words import split_words

EXACT = "exact"
REWORDED = "reworded"
ALTERED = "altered"

# Word prefixes that mark a passage as a candidate license notice.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "released",
    "warrant",
)

# Adding or removing any of these words changes the license terms, as with numbers and license ids.
_SIGNIFICANT_TERMS = frozenset(
    """no not never neither nor except only without later commercial noncommercial noderivatives
    sharealike under affero lesser library gnu mozilla""".split()
)

_FINDING_SCHEMA = (
    "struct<license: string, verdict: string, start: bigint, end: bigint, bytes_saved: int, "
    "similarity: double, missing: array<string>, added: array<string>>"
)
_WINNERS = 6
_MAX_INSERTION_LENGTH = 8


class _Match(NamedTuple):
    """A template match, with its word offsets in a block and its word-level differences."""

    license: str
    verdict: str
    first: int
    stop: int
    bytes_saved: int
    similarity: float
    missing: list[str]
    added: list[str]

    def merit(self) -> int:
        """Return the match score: matching words minus added and missing words."""
        return self.stop - self.first - 2 * len(self.added) - len(self.missing)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, sorted confirmed ``licenses``, and all ``findings``.

    A finding has the ``license``, its ``start`` and exclusive ``end`` in code points, the
    ``bytes_saved``, the ``similarity`` to the template, and the ``missing`` and ``added`` words.
    Its ``verdict`` is `EXACT`, `REWORDED`, or `ALTERED` if a number, name or negation differs.
    Altered findings do not confirm a license. Matching ignores case, punctuation and line breaks.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows and null
    ids are preserved. Ties go to the earlier template. Other columns are ignored, and empty input
    returns an empty result.

    Args:
        templates: (license id, template text) pairs. A license may have several templates.
    """
    findings_df = scan_texts(
        select_corpus_texts(docs),
        _Scanner(templates, min_similarity).scan,
        f"findings array<{_FINDING_SCHEMA}>",
    )
    confirmed = F.filter("findings", lambda finding: finding["verdict"] != ALTERED)[
        "license"
    ]
    licenses = sort_array(array_distinct(confirmed))
    return findings_df.select("doc_id", licenses.alias("licenses"), "findings")


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        words = split_words(pa.array([text for _, text in templates], pa.string()))
        self._names = [license_id for license_id, _ in templates]
        self._wordings = [words.spelled(row) for row in range(len(templates))]
        if not templates or not all(self._wordings):
            raise ValueError("There must be templates, and each must have words")
        self._min_similarity = min_similarity
        self._decisive = _SIGNIFICANT_TERMS.union(
            split_words(pa.array([" ".join(self._names)])).spelled(0)
        )
        without_keywords = (
            w
            for w in self._wordings
            if not any(word.startswith(_LICENSE_KEYWORDS) for word in w)
        )
        self._cues = (
            *_LICENSE_KEYWORDS,
            *(max(template, key=len) for template in without_keywords),
        )
        self._longest = max(map(len, self._wordings)) + 2 * _MAX_INSERTION_LENGTH
        self._reach = _MAX_INSERTION_LENGTH + max(
            map(self._furthest_from_cue, self._wordings)
        )
        self._compressors = None

    def scan(self, texts: pa.Array) -> dict:
        """Return the license findings for each text."""
        pattern = "|".join(map(re.escape, self._cues))
        has_keyword = pc.match_substring_regex(texts, pattern, ignore_case=True)
        words = split_words(texts.filter(has_keyword))
        findings = [[] for _ in range(len(texts))]
        for filtered_row, row in enumerate(pc.indices_nonzero(has_keyword).to_pylist()):
            for match in self._matches(words.spelled(filtered_row)):
                start, end = words.span(filtered_row, match.first, match.stop)
                findings[row].append(tuple(match._replace(first=start, stop=end)))
        return {"findings": findings}

    def _matches(self, words: list[str]) -> list[_Match]:
        """Find each block's best match, repeat on either side of it, then resolve overlaps."""
        candidates, blocks = [], list(self._blocks(words))
        while blocks:
            start, stop = blocks.pop()
            block = words[start:stop]
            if self._cue_places(block) and (match := self._best_match(block)):
                candidates.append(
                    match._replace(first=start + match.first, stop=start + match.stop)
                )
                blocks += [(start, candidates[-1].first), (candidates[-1].stop, stop)]

        selected = []
        is_covered = np.zeros(len(words), bool)
        for match in sorted(candidates, key=_Match.merit, reverse=True):
            if not is_covered[match.first : match.stop].any():
                is_covered[match.first : match.stop] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def _blocks(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield word ranges near keywords, splitting long ones with overlap so any notice fits."""
        near_keyword = np.zeros(len(words) + 2, np.int8)
        for pos in self._cue_places(words):
            near_keyword[1:-1][max(pos - self._reach, 0) : pos + self._reach + 1] = 1
        for start, stop in (
            np.flatnonzero(np.diff(near_keyword)).reshape(-1, 2).tolist()
        ):
            for block_start in range(
                start, max(stop - self._longest, start + 1), self._longest
            ):
                yield block_start, min(block_start + 2 * self._longest, stop)

    def _best_match(self, block: list[str]) -> _Match | None:
        """Shortlist templates by absolute and relative bytes saved, and return the best match."""
        if self._compressors is None:
            self._compressors = [
                _make_compressor(template) for template in [[], *self._wordings]
            ]
            self._most_saved = np.array(
                [self._savings(w)[i] for i, w in enumerate(self._wordings)]
            )
        bytes_saved = self._savings(block)
        metrics = (bytes_saved, bytes_saved / self._most_saved.clip(min=1))
        shortlist = {
            i
            for metric in metrics
            for i in np.argsort(-metric, kind="stable")[:_WINNERS].tolist()
        }
        matches = (
            self._compare(i, block, int(bytes_saved[i])) for i in sorted(shortlist)
        )
        return max(filter(None, matches), key=_Match.merit, default=None)

    def _savings(self, words: list[str]) -> np.ndarray:
        text = _to_padded_bytes(words)
        baseline_size, *sizes = (
            len(compressor.compress(text)) for compressor in self._compressors
        )
        return baseline_size - np.array(sizes)

    def _compare(
        self, template_index: int, block: list[str], bytes_saved: int
    ) -> _Match | None:
        """Align a template to the block on their longest common run, and diff the words."""
        template = self._wordings[template_index]
        anchor = SequenceMatcher(
            None, template, block, autojunk=False
        ).find_longest_match()
        suffix_length = len(template) - anchor.a - anchor.size
        start = max(anchor.b - anchor.a - min(2 * anchor.a, _MAX_INSERTION_LENGTH), 0)
        window = block[
            start : anchor.b
            + anchor.size
            + suffix_length
            + min(2 * suffix_length, _MAX_INSERTION_LENGTH)
        ]
        *runs, _ = SequenceMatcher(
            None, template, window, autojunk=False
        ).get_matching_blocks()
        if not runs:
            return None
        matched_in_template = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        matched_in_block = {
            start + run.b + offset for run in runs for offset in range(run.size)
        }
        start, stop = min(matched_in_block), max(matched_in_block) + 1
        missing = [
            word for pos, word in enumerate(template) if pos not in matched_in_template
        ]
        added = [
            block[pos] for pos in range(start, stop) if pos not in matched_in_block
        ]
        similarity = len(matched_in_template) / max(len(template), stop - start)
        if similarity < self._min_similarity:
            return None
        if start and block[start - 1] in ("not", "never"):
            start, added = start - 1, [block[start - 1], *added]
        changes = missing + added
        is_altered = any(
            word in self._decisive or not word.isalpha() for word in changes
        )
        verdict = ALTERED if is_altered else REWORDED if changes else EXACT
        license_id = self._names[template_index]
        return _Match(
            license_id, verdict, start, stop, bytes_saved, similarity, missing, added
        )

    def _cue_places(self, words: list[str]) -> list[int]:
        return [pos for pos, word in enumerate(words) if word.startswith(self._cues)]

    def _furthest_from_cue(self, words: list[str]) -> int:
        distances = np.abs(np.arange(len(words))[:, None] - self._cue_places(words))
        return int(distances.min(axis=1).max())


def _make_compressor(dictionary: list[str]) -> zstandard.ZstdCompressor:
    """Build a compressor that leaves literals uncompressed, so savings come only from matches.

    The standard levels entropy-code literals only from 64 bytes up, which can mask the savings for
    a short notice.
    """
    raw_dict = zstandard.ZstdCompressionDict(
        _to_padded_bytes(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, hash_log=14
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _to_padded_bytes(words: list[str]) -> bytes:
    """Encode and pad words, as Zstandard won't match trailing bytes or compress tiny inputs."""
    return f" {' '.join(words)} ".encode() + bytes(32)
