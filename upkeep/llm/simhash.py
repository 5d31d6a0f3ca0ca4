"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees.

Text is split into words on ASCII whitespace, with only A-Z lowercased. Each shingle of
``shingle_words`` words (or the whole text, if shorter) is joined with spaces and hashed with XXH64.
A fingerprint bit is set if it is set in more than half of the shingle hashes.

Only distinct fingerprints are searched, so a million exact duplicates add one row to the search.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, isnull, struct, xxhash64

from upkeep.llm.components import find_connected_components
from upkeep.llm.lanes import salt_column
from upkeep.llm.scanning import select_corpus_texts, scan_texts, sanitize_text
from upkeep.llm.vantage import find_spanning_edges
from upkeep.operators.relational import first_per_key
from upkeep.sources.scratch import Materializer, materialize, scratch_space

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer, or 0 if it has no words."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the minimum id
    in each connected component. Null and blank texts have fingerprint 0, so they are grouped
    together. Duplicate rows are preserved. Null ids are ignored when choosing ``component_id``,
    which is null only if every id in the group is null. An empty corpus returns no rows.
    """
    with scratch_space(docs.sparkSession) as store:
        with_roots = store(
            _assign_component_roots(
                select_corpus_texts(docs), shingle_words, max_distance, store
            )
        )
        min_doc_id = (
            F.min(F.min("doc_id"))
            .over(Window.partitionBy("root"))
            .alias("component_id")
        )
        components = with_roots.join(
            with_roots.groupBy("root", "lane").agg(min_doc_id), ["root", "lane"]
        )
        return materialize(components.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_duplicate_groups`.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by row content, so
    the result is deterministic and only one copy of a repeated row is kept.
    """
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text"))
    with scratch_space(docs.sparkSession) as store:
        texts = docs.select("doc_id", row_key.alias("identity"), sanitize_text())
        groups = _assign_component_roots(
            texts, shingle_words, max_distance, store
        ).groupBy("root")
        canonical_keys = materialize(
            groups.agg(F.min("identity").cast("string").alias("key")).drop("root")
        )

    # Cast the key to a string so that the window and the join can share a single shuffle.
    keyed_docs = docs.select(
        row_key.cast("string").alias("key"),
        struct("*").dropFields("text").cast("string").alias("others"),
        struct("*").alias("row"),
    )
    return (
        first_per_key(keyed_docs, "key", [asc("others")])
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )


def _assign_component_roots(
    texts: DataFrame, shingle_words: int, max_distance: int, store: Materializer
) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, ``root`` and the salt column ``lane``.

    ``root`` is the minimum fingerprint in the row's connected component.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(chunk: pa.Array) -> dict:
        encoded = chunk.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [compute_simhash(text, shingle_words) for text in encoded]
        }

    fingerprints = store(scan_texts(texts, compute_fingerprints, "fingerprint bigint"))
    edges = find_spanning_edges(
        store(fingerprints.select("fingerprint").distinct()), max_distance
    )
    roots = find_connected_components(edges, store).withColumnRenamed(
        "node", "fingerprint"
    )

    salted = fingerprints.withColumn("lane", salt_column(texts.sparkSession, "doc_id"))
    salted_roots = (
        salted.select("fingerprint", "lane").distinct().join(roots, "fingerprint")
    )
    with_roots = salted.join(salted_roots, ["fingerprint", "lane"], "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))
