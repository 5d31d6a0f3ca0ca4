"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, lit, pmod, xxhash64

from upkeep.operators.relational import first_per_key

_HASH_RANGE = 1 << 53


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total: int | None = None
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes, regardless of partitioning.

    The ``total`` input rows are pre-filtered to about twice the limit to keep the final sort small.
    """
    total = df.count() if total is None else total
    if total <= max_rows:
        return df
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE)) / _HASH_RANGE
    return (
        df.filter(key_hash < (2 * max_rows + 50) / total)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample up to ``max_labels`` labelled documents, returning one row each with its ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1. Rows are deduplicated by id, keeping the ``text`` that sorts
    first. The limit makes the labels safe to broadcast, so only the sampled texts are shuffled.
    """
    int_labels = labels.select("doc_id", col("label").try_cast("int").alias("label"))
    valid_labels = int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sampled = bounded_sample(valid_labels, "doc_id", max_labels)
    deduplicated = sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    return first_per_key(
        docs.join(broadcast(deduplicated), "doc_id"), "doc_id", [asc("text")]
    )
