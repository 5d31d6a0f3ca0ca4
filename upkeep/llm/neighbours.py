"""Approximate nearest neighbours by collision counting (Gan et al., 2012; Huang et al., 2015).

An index keeps its vectors sorted along each of many random projections. A vector collides with a
query in a projection if it falls in a window centred on the query. Virtual rehashing widens all
windows with the search radius, without rebuilding the index. Vectors that reach the collision
threshold are verified by exact distance, and the search ends once k of them lie within the radius.

The threshold is set so that a vector within the radius reaches it with probability ``recall``,
regardless of the data. Vectors are hash-partitioned into shards and queries into blocks, both of
bounded size, and each task searches one shard for one block. Nothing is broadcast or collected.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

# Window half-width as a multiple of the radius. Collisions best indicate distance near this value.
_BUCKET_HALF_WIDTH = 1.5
_PROBES = 32
_QUERY_BATCH_SIZE = 128
_MIN_SHARD_SIZE = 2_000
_NEIGHBOUR_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for nearest neighbour search.

    Attributes:
        projections: Number of random projections. More projections increase the counting cost but
            leave fewer candidates to verify.
        recall: Minimum probability of finding each true neighbour. At 1, the search is exact.
        growth: Maximum factor by which the radius grows per iteration.
        shard_rows, block_rows: Approximate maximum number of vectors and queries per task.
    """

    projections: int = 128
    recall: float = 0.98
    growth: float = 1.3
    shard_rows: int = 50_000
    block_rows: int = 20_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.recall <= 1 < self.growth and 0 < self.projections <= 1000):
            raise ValueError(
                "Need 0 < recall <= 1 < growth, and 1 to 1,000 projections"
            )

    def collision_threshold(self) -> int:
        """Return the highest count a vector at the radius reaches with probability ``recall``."""
        trials = self.projections
        p = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
        pmf = (
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials)
        )
        return sum(cdf < 1 - self.recall for cdf in accumulate(pmf))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the ``k`` nearest vectors for each query.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``distance``. Distances are
    Euclidean, in double precision, with ties broken by the smaller id. A query never matches its
    own id or a vector of another dimension, and returns all candidates if there are fewer than k.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Rows with the same id and dimension are deduplicated, keeping the
    lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_vectors = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(num_vectors / settings.shard_rows),
        min(parallelism, num_vectors // _MIN_SHARD_SIZE),
        1,
    )
    num_blocks = max(math.ceil(queries.count() / settings.block_rows), 1)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        return (
            _filter_valid_vectors(df)
            .withColumn("dimensions", size("embedding"))
            .withColumn(
                partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .groupBy("dimensions", "shard", "block")
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if len(shard) and len(block):
            index, (ids, points) = CollisionIndex(
                *_to_ids_and_matrix(shard), settings
            ), _to_ids_and_matrix(block)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                for query_id, nearest in zip(
                    ids[batch], index.search(ids[batch], points[batch], k)
                ):
                    rows += [(query_id, *neighbour) for neighbour in zip(*nearest)]
        return pa.Table.from_struct_array(pa.array(rows, _NEIGHBOUR_TYPE))

    cogrouped = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, distance double"
        )
        .select(
            "query_id",
            row_number().over(rank_window).alias("rank"),
            "vec_id",
            "distance",
        )
        .filter(col("rank") <= k)
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> float | None:
    """Return recall@k against brute-force search, or None if there are no true neighbours."""
    approx_df = nearest_neighbours(vectors, queries, k, settings).withColumn(
        "is_found", lit(1)
    )
    exact_df = nearest_neighbours(vectors, queries, k, replace(settings, recall=1))
    joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
    return joined_df.select(avg(zeroifnull("is_found"))).first()[0]


class CollisionIndex:
    """LSH index over one shard's vectors, which must be sorted by ascending id.

    ``verified`` counts the candidates checked by exact distance.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._points = points
        self._growth = settings.growth
        self._threshold = settings.collision_threshold()
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.standard_normal((settings.projections, points.shape[1]))
        projected = self._directions @ points.T
        order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._members = order.astype(np.min_scalar_type(len(ids))).ravel()
        self.verified = 0

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """Return the ids and distances of the nearest vectors found for each query."""
        centres = self._directions @ queries.T
        radius = np.array([self._first_radius(query) for query in queries])
        low = self._places(centres, "left")
        high = low.copy()
        collisions = np.zeros((len(ids), len(self._ids)), np.int16)
        unverified = ids[:, None] != self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

        active = np.arange(len(ids))
        while len(active):
            half_width = _BUCKET_HALF_WIDTH * radius[active]
            next_active = []
            lower_bounds = self._places(centres[:, active] - half_width, "left")
            upper_bounds = self._places(centres[:, active] + half_width, "right")
            for i, new_low, new_high in zip(active, lower_bounds, upper_bounds):
                collisions[i] += self._count((new_low, high[i]), (low[i], new_high))
                low[i], high[i] = new_low, new_high
                candidates = np.flatnonzero(
                    unverified[i] & (collisions[i] >= self._threshold)
                )
                unverified[i, candidates] = False
                top_k[i] = self._verify(queries[i], candidates, top_k[i], k)
                kth_distance = top_k[i][1][-1] if len(top_k[i][1]) == k else np.inf
                if kth_distance > radius[i] and unverified[i].any():
                    radius[i] = min(radius[i] * self._growth, kth_distance)
                    next_active.append(i)
            active = np.array(next_active, np.intp)
        return top_k

    def _first_radius(self, query: np.ndarray) -> float:
        """Return the initial radius: half the smallest nonzero distance to a sample of vectors."""
        distances = _euclidean_distances(
            self._points[:: -(-len(self._points) // _PROBES)], query
        )
        return distances[distances > 0].min(initial=np.inf) / 2

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return insertion indices into the flattened sorted arrays, per query and projection."""
        local_indices = [
            row.searchsorted(targets, side)
            for row, targets in zip(self._sorted, values)
        ]
        return np.transpose(local_indices) + len(self._ids) * np.arange(
            len(self._sorted)
        )

    def _count(self, starts: tuple, stops: tuple) -> np.ndarray:
        """Count each vector's collisions in the ranges newly covered by the widened windows."""
        ranges = zip(np.concatenate(starts).tolist(), np.concatenate(stops).tolist())
        colliding_rows = np.concatenate(
            [self._members[start:stop] for start, stop in ranges]
        )
        return np.bincount(colliding_rows, minlength=len(self._ids))

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple:
        self.verified += len(candidates)
        ids = np.concatenate([top_k[0], self._ids[candidates]])
        distances = np.concatenate(
            [top_k[1], _euclidean_distances(self._points[candidates], query)]
        )
        nearest = np.lexsort((ids, distances))[:k]
        return ids[nearest], distances[nearest]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding")
    return typed_df.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    values = table["embedding"].combine_chunks().flatten()
    points = values.cast(pa.float64()).to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids)
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*points.T[::-1], ids))
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, points[order[first_indices]]


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - query).sum(axis=1))
