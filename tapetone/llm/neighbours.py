"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Vectors are hash-partitioned into shards, and every block of queries is run against every shard.
Each shard is indexed as one sorted array per random projection. A search centres a window on the
query in every array and widens all windows together, which emulates rehashing at a larger radius.
Vectors that collide in enough windows are verified by exact cosine similarity, and the search stops
once the radius covers the ``k`` nearest verified vectors. The per-shard top-k are then merged.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.llm.runtime import add_package_to_worker_path
from tapetone.operators.ranking import get_top_n_per_group

# Window half-width as a multiple of the radius; this value best separates near and far vectors.
_HALF_WIDTH = 1.16
_INITIAL_RADIUS = 0.01
_LEAST_GROWTH, _MOST_GROWTH = 1.15, 8.0


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``recall`` is the minimum probability of finding a true neighbour on any data.

    More ``projections`` mean fewer false positives to verify. Each task processes about
    ``shard_rows`` vectors and ``block_rows`` queries.
    """

    projections: int = 128
    recall: float = 0.95
    shard_rows: int = 16_384
    block_rows: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate ``k`` nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding``. Every row is indexed. Ranks start at 1, ties are
    broken by the smaller id, and ``score`` is the exact cosine similarity in double precision.

    A query never matches its own id or a vector of a different dimension. If fewer than ``k``
    vectors are eligible, all are returned. Rows with a null id are dropped, as are vectors that are
    null, empty, all zero or contain a null or non-finite element. Duplicate rows count once. Extra
    columns are ignored, and empty input produces empty output.
    """
    index_df = _filter_valid_vectors(vectors)
    query_df = _filter_valid_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    index_df = index_df.select(
        "*",
        _hash_shard_id(n_shards).alias("shard"),
        _explode_shard_ids(n_blocks).alias("block"),
    )
    query_df = query_df.select(
        "*",
        _explode_shard_ids(n_shards).alias("shard"),
        _hash_shard_id(n_blocks).alias("block"),
    )
    combined_df = index_df.withColumn("asks", F.lit(False)).union(
        query_df.withColumn("asks", F.lit(True))
    )

    add_package_to_worker_path(vectors.sparkSession)
    tiles = combined_df.distinct().groupBy("shard", "block", F.size("embedding"))
    candidates = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k, settings),
        "query_id long, vec_id long, score double",
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class CollisionIndex:
    """An index of sorted random projections over one shard of vectors."""

    def __init__(self, vectors: np.ndarray, settings: SearchSettings):
        self._vectors = _rescale_vectors(vectors)
        self._norms = np.sqrt(np.square(self._vectors).sum(axis=1))
        n_projections = settings.projections
        self._directions = _directions(n_projections, vectors.shape[1], settings.seed)
        projected = self._directions @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        self._rows = order.ravel()

        # Offset the projections into disjoint ranges so one searchsorted call covers them all.
        self._reach = 2.1 * np.linalg.norm(self._directions, axis=1).max()
        self._shifts = 4 * self._reach * np.arange(n_projections)
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()

        # Per-window collision probability for a vector at exactly the search radius.
        p_collision = math.erf(_HALF_WIDTH / math.sqrt(2))
        collision_dist = NormalDist(
            n_projections * p_collision,
            math.sqrt(n_projections * p_collision * (1 - p_collision)),
        )
        self._threshold = max(
            1, math.floor(collision_dist.inv_cdf(1 - settings.recall))
        )

    def search(
        self, query: np.ndarray, k: int, barred: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the verified row indices and their cosine similarities, excluding rows flagged in ``barred``."""
        query = _rescale_vectors(query)
        norm = np.sqrt(np.square(query).sum())
        centres = self._directions @ (query / norm) + self._shifts
        low = high = np.searchsorted(self._values, centres)
        collisions = np.zeros(len(barred), np.int64)
        unverified = ~barred
        rows, scores = np.empty(0, np.int64), np.empty(0)

        radius = _INITIAL_RADIUS
        while unverified.any():
            half_width = min(_HALF_WIDTH * radius, self._reach)
            new_low = np.searchsorted(self._values, centres - half_width)
            new_high = np.searchsorted(self._values, centres + half_width, side="right")
            new_spans = map(
                slice, np.r_[new_low, high].tolist(), np.r_[low, new_high].tolist()
            )
            colliding_rows = np.concatenate([self._rows[span] for span in new_spans])
            collisions += np.bincount(colliding_rows, minlength=len(barred))
            low, high = new_low, new_high

            candidates = np.flatnonzero((collisions >= self._threshold) & unverified)
            unverified[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            rows = np.r_[rows, candidates]
            scores = np.r_[scores, cosines]
            kth_distance = _kth_distance(scores, k)
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the radius, so this only skips rounds with no candidates.
            growth = self._threshold / collisions[unverified].max(initial=1)
            radius = min(
                radius * min(max(growth, _LEAST_GROWTH), _MOST_GROWTH), kth_distance
            )
        return rows, scores


def _kth_distance(cosines: np.ndarray, k: int) -> float:
    """Return the ``k``-th smallest Euclidean distance between unit vectors, or infinity if there are fewer."""
    if len(cosines) < k:
        return math.inf
    return math.sqrt(max(2 - 2 * np.partition(cosines, -k)[-k], 0.0))


def _directions(n_projections: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample Gaussian directions, orthogonalised in blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng(seed)
    block_size = min(n_projections, dimensions)
    blocks = [
        np.linalg.qr(rng.standard_normal((dimensions, block_size))).Q.T
        for _ in range(0, n_projections, block_size)
    ]
    return np.vstack(blocks)[:n_projections] * np.sqrt(
        rng.chisquare(dimensions, (n_projections, 1))
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _search_tile(tile: pa.Table, k: int, settings: SearchSettings) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    vectors = (
        pc.list_flatten(tile["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    index = CollisionIndex(vectors[~is_query], settings)
    indexed_ids = ids[~is_query]
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_id, query in zip(ids[is_query], vectors[is_query], strict=True):
        rows, scores = index.search(query, k, barred=indexed_ids == query_id)
        top_k = np.lexsort((indexed_ids[rows], -scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), indexed_ids[rows[top_k]], scores[top_k])
        )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _hash_shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_shards)).cast("int")


def _explode_shard_ids(n_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
