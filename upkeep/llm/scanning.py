"""Apply vectorized functions to a text column in bounded chunks, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Optional result key that maps each output row to the index of its input row in the chunk.
SOURCE_ROW = "source_row"

_CHUNK_BYTES = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    valid_text = make_valid_utf8(col(column).cast("string"))
    return coalesce(valid_text, lit("")).alias(column)


def select_corpus_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id`` and its text, cleaned by `sanitize_text`."""
    return docs.select("doc_id", sanitize_text())


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, each covering about 512 KiB plus at most one long text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // _CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def scan_texts(
    df: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    columns: str,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace the ``inputs`` columns with the columns that ``func`` computes from them.

    Args:
        func: Takes a chunk of each input column and returns a mapping of new column names to
            values. Output rows map one-to-one to input rows unless it also returns `SOURCE_ROW`.
        columns: DDL schema of the new columns.
        inputs: Columns to pass to ``func``. The first must be non-null text.
    """
    passthrough_fields = [field for field in df.schema if field.name not in inputs]
    new_schema = StructType.fromDDL(columns)
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(new_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[inputs[0]]):
                result = func(*(batch[name][chunk] for name in inputs))
                passthrough = [batch[name][chunk] for name in passthrough_names]
                if SOURCE_ROW in result:
                    passthrough = [
                        values.take(pa.array(result[SOURCE_ROW], pa.int64()))
                        for values in passthrough
                    ]
                computed = [
                    pa.array(result[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(
                    passthrough + computed, names=passthrough_names + arrow_schema.names
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + new_schema.fields)
    )


def apply_text_udf(
    func: Callable[[pa.Array], Any], return_type: str, column: str = "text"
) -> Column:
    """Build an Arrow UDF expression that applies ``func`` to the output of `sanitize_text`.

    The other columns stay in the JVM, which suits filters and text transformations.
    """
    (arrow_type,) = to_arrow_schema(StructType.fromDDL(f"value {return_type}")).types

    def evaluate(texts: pa.Array) -> pa.Array:
        values = [
            pa.array(func(texts[chunk]), arrow_type) for chunk in iter_chunks(texts)
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return arrow_udf(evaluate, return_type)(sanitize_text(column))
