"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node partitions its fingerprints by distance to a vantage point. By the triangle inequality,
two fingerprints within r of each other differ by at most r in that distance. Extending the inner
branch r past the boundary therefore keeps every close pair together in one branch, so branches
never need to be compared. The top levels of a tree partition fingerprints into overlapping shards,
and each shard's task builds the remaining levels.

Distances between unrelated fingerprints concentrate around 32, so an overlap of 3 would replicate
29% of them at every level, and the work would grow as n^1.59. However, a pair within 3 bits is
within 1 bit on one half of the fingerprint. One tree per half replicates 14% per level, which gives
n^1.23.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from upkeep.llm.components import DisjointSets
from upkeep.llm.sampling import bounded_sample

# Target number of fingerprints per task, and the maximum sample size for choosing shard boundaries.
# Both affect only load balancing, never which pairs are found.
SHARD_ROWS = 2_000_000
MAX_SAMPLE = 1_000_000

_SAMPLE_PER_SHARD = 64
_SHARDS_PER_BATCH = 1_024
_LEAF_ROWS = 256
_NUM_VANTAGE_CANDIDATES = 3
_MAX_REMAINING_PAIR_RATIO = 0.9

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Metric:
    """Hamming distance over the bits in ``mask``, with the search ``radius`` for those bits."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


@dataclass(frozen=True)
class _Split:
    metric: _Metric
    vantage: np.uint64
    boundary: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dists = self.metric.distances(points, self.vantage)
        return (
            points[dists <= self.boundary + self.metric.radius],
            points[dists > self.boundary],
        )


# Either a leaf holding a shard id, or a split with its two subtrees.
_Tree = int | tuple[_Split, list["_Tree"]]


def find_near_pairs(
    df: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return all distinct pairs within ``max_distance`` bits as ``low``, ``high`` and ``distance``.

    ``df`` must have one row per non-null bigint ``fingerprint``. It is scanned three times.
    """
    pairs = _search_shards(
        df, max_distance, shard_rows, lambda _, found: found
    ).distinct()
    return pairs.withColumn("distance", expr("bit_count(low ^ high)"))


def find_spanning_edges(
    df: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges that form the same connected components as `find_near_pairs`.

    Each shard emits at most one edge per fingerprint.
    """
    return _search_shards(df, max_distance, shard_rows, _reduce_to_spanning_edges)


def _search_shards(
    df: DataFrame,
    max_distance: int,
    shard_rows: int,
    reduce_pairs: Callable[[np.ndarray, Pairs], Pairs],
) -> DataFrame:
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    df = df.select("fingerprint")
    tree_metrics = _build_tree_metrics(max_distance)
    trees = _build_shard_trees(df, tree_metrics, shard_rows)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch_fingerprints(batches, shard_rows):
            for tree_id, tree in enumerate(trees):
                routed = _route(tree, points)
                while shard_batch := list(islice(routed, _SHARDS_PER_BATCH)):
                    shard_ids, members = zip(*shard_batch)
                    shard_column = np.repeat(
                        np.array(shard_ids, np.int32), list(map(len, members))
                    )
                    keys = {
                        "tree": np.full_like(shard_column, tree_id),
                        "shard": shard_column,
                    }
                    fingerprints = np.concatenate(members).view(np.int64)
                    yield pa.record_batch({**keys, "fingerprint": fingerprints})

    def search_shard(shard: pa.Table) -> pa.Table:
        points = _points(shard)
        metrics = tree_metrics[shard["tree"][0].as_py()]
        pairs = reduce_pairs(points, _find_close_pairs(points, metrics, max_distance))
        endpoints = np.hstack(
            [np.empty((2, 0), np.uint64), *map(np.stack, pairs)]
        ).view(np.int64)
        return pa.table({"low": endpoints.min(axis=0), "high": endpoints.max(axis=0)})

    sharded = df.mapInArrow(assign_shards, "tree int, shard int, fingerprint bigint")
    return sharded.groupBy("tree", "shard").applyInArrow(
        search_shard, "low bigint, high bigint"
    )


def _build_tree_metrics(max_distance: int) -> list[tuple[_Metric, _Metric]]:
    """Return each tree's bit-range metric and a 64-bit fallback for points it cannot separate."""
    n_trees = max_distance // 2 + 1
    bit_ranges = pairwise(64 * i // n_trees for i in range(n_trees + 1))
    full_metric = _Metric((1 << 64) - 1, max_distance)
    radius = max_distance // n_trees
    return [
        (_Metric((1 << high) - (1 << low), radius), full_metric)
        for low, high in bit_ranges
    ]


def _build_shard_trees(
    df: DataFrame, tree_metrics: Sequence[Sequence[_Metric]], shard_rows: int
) -> list[_Tree]:
    """Build the top levels of each tree from a sample, splitting until each leaf fits one task."""
    total = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(-(-total // shard_rows), min(parallelism, total // _LEAF_ROWS))
    if n_shards <= 1:
        return [0] * len(tree_metrics)
    sample_size = min(n_shards * _SAMPLE_PER_SHARD, MAX_SAMPLE)
    sample = _points(bounded_sample(df, "fingerprint", sample_size, total).toArrow())
    return [
        _build_tree(sample, metrics, max(sample_size // n_shards, 2), count())
        for metrics in tree_metrics
    ]


def _choose_split(points: np.ndarray, metrics: Sequence[_Metric]) -> _Split | None:
    """Return the candidate split that leaves the fewest comparisons, or None if none saves enough.

    In a dense cluster most points fall in the overlap, so further splits would only replicate them.
    """
    for metric in metrics:
        best_split = None
        best_cost = _MAX_REMAINING_PAIR_RATIO * len(points) ** 2
        for vantage in points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)]:
            cum_counts = np.bincount(
                metric.distances(points, vantage), minlength=128
            ).cumsum()
            costs = (
                cum_counts[metric.radius :][:64] ** 2
                + (len(points) - cum_counts[:64]) ** 2
            )
            if costs.min() < best_cost:
                best_split = _Split(metric, vantage, int(costs.argmin()))
                best_cost = costs.min()
        if best_split:
            return best_split
    return None


def _build_tree(
    points: np.ndarray,
    metrics: Sequence[_Metric],
    leaf_rows: int,
    shard_ids: Iterator[int],
) -> _Tree:
    split = _choose_split(points, metrics) if len(points) > leaf_rows else None
    if split is None:
        return next(shard_ids)
    return split, [
        _build_tree(branch, metrics, leaf_rows, shard_ids)
        for branch in split.branches(points)
    ]


def _route(tree: _Tree, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, points
        return
    split, subtrees = tree
    for subtree, branch in zip(subtrees, split.branches(points)):
        if len(branch):
            yield from _route(subtree, branch)


def _find_close_pairs(
    points: np.ndarray, metrics: Sequence[_Metric], max_distance: int
) -> Pairs:
    """Yield the close pairs among sorted points. Pairs in an overlap are yielded more than once."""
    split = _choose_split(points, metrics) if len(points) > _LEAF_ROWS else None
    if split:
        for branch in split.branches(points):
            yield from _find_close_pairs(branch, metrics, max_distance)
        return
    for start in range(0, len(points), _LEAF_ROWS):
        tail = points[start:]
        left, right = np.nonzero(
            np.bitwise_count(tail[:_LEAF_ROWS, None] ^ tail) <= max_distance
        )
        yield tail[left[left < right]], tail[right[left < right]]


def _reduce_to_spanning_edges(points: np.ndarray, found: Pairs) -> Pairs:
    union_find = DisjointSets(len(points))
    for left, right in found:
        union_find.unite(points.searchsorted(left), points.searchsorted(right))
    roots = points[union_find.roots(np.arange(len(points)))]
    yield points[points != roots], roots[points != roots]


def _rebatch_fingerprints(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield fingerprints in batches of about ``batch_size`` to amortize each tree traversal."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= batch_size:
            yield _points(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffer:
        yield _points(pa.Table.from_batches(buffer))


def _points(table: pa.Table) -> np.ndarray:
    return np.sort(table["fingerprint"].to_numpy().view(np.uint64))
