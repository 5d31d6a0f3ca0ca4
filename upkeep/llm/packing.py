"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Run `tokenize_and_split`, `pack_pieces` and `assemble_sequences` in that order.

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths, whose
size depends only on the capacity. The plan matches a single global pass over all pieces, so
sharding costs no packing efficiency. Each piece is then assigned a slot by its rank among pieces
of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
    when,
)

from upkeep.functions.frames import create_literal_df
from upkeep.llm.lanes import salt_column
from upkeep.llm.scanning import SOURCE_ROW, select_corpus_texts, scan_texts
from upkeep.llm.tokenizing import TextEncoder
from upkeep.sources.scratch import Materializer, materialize

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, stop_rank bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's first piece can be
    shorter than ``capacity``. Null or empty text yields just ``end_id``, and text length is
    unlimited. Duplicate rows and null ids are processed normally, other columns are ignored, and
    empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def split_batch(texts: pa.Array) -> dict:
        pieces = []
        end_token = np.array([end_id], np.uint32)
        for row, text in enumerate(texts.to_pylist()):
            ids = np.concatenate([encoder.encode(text), end_token], dtype="<u4")
            stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece_index, stop in enumerate(stops):
                start = max(stop - capacity, 0)
                pieces.append(
                    (row, piece_index, start, stop - start, ids[start:stop].tobytes())
                )
        return dict(zip((SOURCE_ROW, "piece", "start", "length", "ids"), zip(*pieces)))

    schema = "piece int, start bigint, length bigint, ids binary"
    return scan_texts(select_corpus_texts(docs), split_batch, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, materializer: Materializer = materialize
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, is assigned once, and each sequence is filled from offset 0
    without gaps. Existing ``sequence_id`` and ``offset`` columns are replaced. All other columns go
    through one ``materializer`` write and one shuffle, so drop ``ids`` first if only the layout is
    needed. Pieces of equal length are assigned in an order determined by ``doc_id`` and ``piece``.
    Empty input gives an empty result.

    Raises:
        ValueError: If a length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    salted_df = materializer(pieces.drop("sequence_id", "offset")).select(
        struct("*").alias("row"),
        "length",
        salt_column(spark, "doc_id", "piece").alias("lane"),
    )
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(salted_df.groupBy(length_or_zero).count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    slots_df = create_literal_df(
        spark, list(_assign_slots(histogram, capacity)), _SLOT_SCHEMA
    )

    return (
        _rank_within_length(salted_df)
        .join(broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return packing patterns as (piece counts by length, number of sequences) pairs.

    Each sequence greedily takes the longest piece that fits until none does. If it then holds
    several pieces, the shortest is replaced by the best-fitting pair of unpacked pieces, provided
    this leaves less unused space. The published algorithm requires each of the two to be at least
    a sixth of the capacity. That conserves short pieces when they are scarce but wastes space
    otherwise, so plans are built with and without it and the one with fewer sequences is returned.
    """
    plans = (
        list(_generate_packing_patterns(histogram, capacity, min_length))
        for min_length in (-(-capacity // 6), 1)
    )
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int, min_swap_length: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern once, with how often it repeats before one of its lengths runs short."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        unpacked = remaining.copy()
        greedy = Counter()
        gap = capacity
        while len(fitting_lengths := np.flatnonzero(unpacked[: gap + 1])):
            length = int(fitting_lengths[-1])
            greedy[length] = min(int(unpacked[length]), gap // length)
            unpacked[length] -= greedy[length]
            gap -= length * greedy[length]

        pattern, shortest = greedy, min(greedy)
        unpacked[:min_swap_length] = 0
        if greedy.total() > 1 and (
            pair := _find_best_fit_pair(unpacked, shortest, shortest + gap)
        ):
            pattern = greedy - Counter([shortest]) + Counter(pair)

        required = greedy | pattern
        repeats = 1 + min(
            int(remaining[n] - required[n]) // pattern[n] for n in pattern
        )
        for length, num_pieces in pattern.items():
            remaining[length] -= num_pieces * repeats
        yield pattern, repeats


def _find_best_fit_pair(
    unpacked: np.ndarray, lower_bound: int, upper_bound: int
) -> tuple[int, int] | None:
    """Find the two lengths with the largest sum in (lower_bound, upper_bound], if any.

    Ties go to the most balanced pair, to conserve short pieces.
    """
    lengths = np.flatnonzero(unpacked[:upper_bound])
    for total in range(upper_bound, lower_bound, -1):
        shorter = lengths[2 * lengths <= total]
        paired = shorter[unpacked[total - shorter] > (2 * shorter == total)]
        if len(paired):
            return total - int(paired[-1]), int(paired[-1])
    return None


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_SCHEMA` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, num_pieces in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += num_pieces * repeats
            yield length, first_rank, next_rank[length], num_pieces, sequence_id, offset
            offset += length * num_pieces
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting by ``lane`` to avoid partition skew."""
    cumulative_window = Window.partitionBy("length").orderBy("lane")
    salt_counts_df = pieces.groupBy("length", "lane").count()
    salt_counts_df = salt_counts_df.withColumn(
        "before", F.sum("count").over(cumulative_window) - col("count")
    )
    salted_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(salted_window) - 1
    return pieces.join(salt_counts_df, ["length", "lane"]).withColumn("rank", rank)
