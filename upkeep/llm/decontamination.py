"""Benchmark decontamination using size-partitioned MinHash containment search.

A document contains an item if it has at least ``threshold`` of the item's distinct word shingles,
in any position. Jaccard similarity is unsuitable: it is near zero for a short item in a long
document.

Items are partitioned by shingle count, in powers of two. An item's signature is its bottom-k
MinHash. A document's signature for a partition is all its hashes up to the largest hash in that
partition's signatures, so the two are comparable regardless of document length. Each partition
derives k from its upper size bound: if m shingles may be missing, an item keeps m + 2 hashes, and a
document containing it must share at least 2. The search therefore has no false negatives, and
candidates are verified against the actual words.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from upkeep.functions.frames import union_all
from upkeep.llm.scanning import (
    SOURCE_ROW,
    iter_chunks,
    select_corpus_texts,
    apply_text_udf,
    scan_texts,
    sanitize_text,
)
from upkeep.llm.words import HashIndex, TokenizedTexts, split_words
from upkeep.sources.scratch import materialize, scratch_space

_EXTRA_HASHES = 2


@dataclass(frozen=True)
class ContainmentRule:
    """Settings that determine whether a document contains a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle. A shorter item must occur as a whole phrase.
        threshold: Minimum fraction of the item's distinct shingles that must be in the document.
        index_bytes: Approximate limit on the benchmark text indexed and sent to tasks at once.
            A larger benchmark is split into blocks, each requiring one scan of the corpus.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index_bytes: int = 32 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    def may_lack(self, num_shingles: int) -> int:
        """Return how many of an item's shingles may be missing from a matching document."""
        return num_shingles - max(math.ceil(round(self.threshold * num_shingles, 9)), 1)


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their
    ratio, ``containment``. Matching ignores case, punctuation and whitespace, and the threshold is
    inclusive. Null texts and texts without words never match, and long texts are not truncated.
    Neither input is deduplicated, null ids are preserved, and other columns are ignored. The result
    is empty if either input is empty.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, shared_shingles bigint, item_shingles bigint"

    def search_block(block: DataFrame) -> DataFrame:
        return scan_texts(
            select_corpus_texts(docs), _ItemIndex(block.toArrow(), rule).matches, schema
        )

    *earlier_blocks, last_block = _blocks(items, rule)
    matches = union_all(
        [
            *(materialize(search_block(block)) for block in earlier_blocks),
            search_block(last_block),
        ]
    )
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents that `find_contamination` would match, preserving all columns.

    Null and empty texts are kept, and nothing is dropped if there are no items. If the benchmark
    fits in one block, this is a plain filter with no shuffle.
    """
    blocks = _blocks(items, rule)
    if len(blocks) == 1:
        return docs.filter(
            apply_text_udf(_ItemIndex(blocks[0].toArrow(), rule).is_clean, "boolean")
        )

    digest = unhex(sha2(concat_ws(":", xxhash64("doc_id"), sanitize_text()), 256))
    with scratch_space(docs.sparkSession) as checkpoint:
        keyed_docs = docs.select(digest.alias("digest"), "text")
        block_matches = []
        for block in blocks:
            is_clean = apply_text_udf(
                _ItemIndex(block.toArrow(), rule).is_clean, "boolean"
            )
            block_matches.append(
                checkpoint(keyed_docs.filter(~is_clean).select("digest"))
            )
        contaminated = materialize(union_all(block_matches).distinct())
    keyed_rows = docs.select(digest.alias("digest"), struct("*").alias("row"))
    return keyed_rows.join(contaminated, "digest", "anti").select("row.*")


def _blocks(items: DataFrame, rule: ContainmentRule) -> list[DataFrame]:
    """Split the items by hash into one or more blocks that are small enough to index."""
    texts = items.select("item_id", sanitize_text()).filter("text != ''")
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / rule.index_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [texts.filter(block_id == i) for i in range(num_blocks)]


class _SizePartition:
    """MinHash signature index for items with at most ``max_shingles`` distinct shingles."""

    def __init__(
        self,
        max_shingles: int,
        hashes_by_item: dict[int, np.ndarray],
        rule: ContainmentRule,
    ):
        k = rule.may_lack(max_shingles) + _EXTRA_HASHES
        signatures = [hashes[:k] for hashes in hashes_by_item.values()]
        lengths = np.array([len(signature) for signature in signatures])
        keys = np.concatenate(signatures)
        order = np.argsort(keys)
        self._index = HashIndex(keys[order])
        self._member_of = np.repeat(np.arange(len(signatures)), lengths)[order]
        self._items = np.array(list(hashes_by_item))
        self._needed = lengths - [
            rule.may_lack(len(hashes)) for hashes in hashes_by_item.values()
        ]

    def candidates(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield (row, candidate items) for texts that share enough of an item's signature."""
        keys = self._index.keys
        in_signature = np.flatnonzero(hashes <= keys[-1])
        matched, key_offsets = self._index.find(hashes[in_signature])
        matched_rows, row_offsets = np.unique(
            rows[in_signature[matched]], return_index=True
        )
        for row, row_key_offsets in zip(
            matched_rows.tolist(), np.split(key_offsets, row_offsets[1:])
        ):
            starts = np.unique(row_key_offsets)
            stops = keys.searchsorted(keys[starts], "right")
            postings = np.concatenate(
                [self._member_of[a:b] for a, b in zip(starts, stops)]
            )
            members, shared_counts = np.unique(postings, return_counts=True)
            if len(candidates := members[shared_counts >= self._needed[members]]):
                yield row, self._items[candidates].tolist()


class _ItemIndex:
    """Search index for one block of items, partitioned by shingle width and shingle count."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._texts = []
        hashes_by_partition = defaultdict(dict)
        texts = items["text"].combine_chunks()
        for chunk in iter_chunks(texts):
            words = split_words(texts[chunk])
            widths = np.minimum(words.counts(), rule.shingle_words)
            self._texts += [" ".join(words.spelled(row)) for row in range(len(widths))]
            for width in np.unique(widths[widths > 0]).tolist():
                rows, hashes = words.shingles(width)
                offsets = rows.searchsorted(np.arange(len(widths) + 1))
                for row in np.flatnonzero(widths == width).tolist():
                    item_hashes = np.unique(hashes[offsets[row] : offsets[row + 1]])
                    hashes_by_partition[
                        width, 1 << (len(item_hashes) - 1).bit_length()
                    ][chunk.start + row] = item_hashes
        self._partitions = defaultdict(list)
        for (width, max_shingles), hashes_by_item in hashes_by_partition.items():
            self._partitions[width].append(
                _SizePartition(max_shingles, hashes_by_item, rule)
            )

    def matches(self, texts: pa.Array) -> dict:
        """Return the match columns of `find_contamination` for a chunk of texts."""
        words = split_words(texts)
        columns = (SOURCE_ROW, "item_id", "shared_shingles", "item_shingles")
        matches = [
            (row, *match)
            for row, items in self._candidates(words).items()
            for match in self._verified(words.spelled(row), items)
        ]
        return {name: [match[i] for match in matches] for i, name in enumerate(columns)}

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain no benchmark item."""
        words = split_words(texts)
        clean_mask = np.ones(len(texts), bool)
        for row, items in self._candidates(words).items():
            clean_mask[row] = not any(self._verified(words.spelled(row), items))
        return clean_mask

    def _candidates(self, words: TokenizedTexts) -> dict[int, list[int]]:
        candidates = defaultdict(list)
        for width, partitions in self._partitions.items():
            rows, hashes = words.shingles(width)
            for partition in partitions:
                for row, items in partition.candidates(rows, hashes):
                    candidates[row] += items
        return candidates

    def _verified(self, doc_words: list[str], items: Sequence[int]) -> Iterator[tuple]:
        doc_shingles = {}
        for item in items:
            item_words = self._texts[item].split(" ")
            width = min(len(item_words), self._rule.shingle_words)
            if width not in doc_shingles:
                doc_shingles[width] = _shingle_set(doc_words, width)
            item_shingles = _shingle_set(item_words, width)
            num_shared = len(item_shingles & doc_shingles[width])
            if len(item_shingles) - num_shared <= self._rule.may_lack(
                len(item_shingles)
            ):
                yield self._ids[item], num_shared, len(item_shingles)


def _shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))
