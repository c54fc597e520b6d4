"""Approximate nearest neighbours by collision counting, based on Huang et al., "Query-Aware LSH" (2015).

Each block of vectors is indexed as one sorted array per random projection. A query centres a window on its
own projection in every array and counts the windows that contain each vector. Vectors that reach a collision
threshold become candidates and are scored exactly. Widening the windows replaces rehashing with wider buckets
(virtual rehashing). The search stops once the top k candidates are within the corresponding search radius.

Spark partitions the vectors and queries into blocks of bounded size and searches every pair of query block
and index block. Index blocks are processed in waves of increasing size. A query's current k-th score bounds its
radius in the next wave, so windows narrow as the table grows and only potential top-k results are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.batches import get_offsets, ship_library_to_workers
from plantflow.operators.joins import lookup_join, get_shuffle_partitions
from plantflow.storage.scratch import materialize

# Window half-width, in standard deviations of the projected distance of a vector at the search radius.
# At this width, collision counts best separate near vectors from slightly farther ones.
_WINDOW_HALF_WIDTH = 1.5
_RADIUS_GROWTH = 1.125
_MIN_RADIUS = 1 / 16
_NUM_PILOTS = 15
_THRESHOLD_TRIALS = 4096
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class CollisionSearchConfig:
    """LSH search parameters. `miss_rate` approximately bounds the probability of missing a true neighbour.

    More `projections` leave fewer candidates to score. A task holds about `block_rows` vectors and as many queries.
    """

    projections: int = 64
    miss_rate: float = 0.05
    block_rows: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each query.

    Both inputs require `vec_id` and `embedding`; other columns are ignored. The output has `query_id`, `rank`,
    `vec_id` and `score`. Scores are exact, in double precision. Ranks start at 1, with ties broken by ascending
    `vec_id`. A query never matches its own ID, and matches all other vectors if there are at most `k`.

    Rows with a null ID are dropped, as are vectors that are null, all zero, or contain a null or non-finite
    component. Identical rows are deduplicated. Distinct vectors with the same ID are separate candidates,
    but share one ranking when used as queries. Shorter vectors are zero-padded. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library_to_workers(vectors.sparkSession)
    index_df, query_df = materialize(_filter_valid_vectors(vectors)), materialize(
        _filter_valid_vectors(queries)
    )
    num_index_blocks, num_query_blocks = (
        max(1, math.ceil(df.count() / config.block_rows)) for df in (index_df, query_df)
    )
    index_df = index_df.withColumn("index_block", _hash_block_id(num_index_blocks))
    query_df = query_df.withColumn("query_block", _hash_block_id(num_query_blocks))

    def search_block(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(index_block, query_block, k, config)

    def search_wave(wave: range, wave_queries: DataFrame) -> DataFrame:
        wave_vectors = index_df.filter(F.col("index_block").between(wave[0], wave[-1]))
        wave_vectors = wave_vectors.withColumn(
            "query_block", _explode_block_ids(range(num_query_blocks))
        )
        wave_queries = wave_queries.withColumn("index_block", _explode_block_ids(wave))
        # Block pairs are small but compute-heavy, so assign them to tasks round-robin and never coalesce by size.
        num_tasks = min(
            len(wave) * num_query_blocks, get_shuffle_partitions(vectors.sparkSession)
        )
        task_id = (
            (
                F.col("index_block").cast("long") * num_query_blocks
                + F.col("query_block")
            )
            % num_tasks
        ).cast("int")
        partitioned = (
            df.withColumn("task", task_id).repartitionById(num_tasks, "task")
            for df in (wave_vectors, wave_queries)
        )
        left, right = (
            df.groupBy("task", "index_block", "query_block") for df in partitioned
        )
        return left.cogroup(right).applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )

    first_wave, *later_waves = _iter_block_waves(num_index_blocks)
    top_k = _top_k_per_query(
        search_wave(
            first_wave, query_df.withColumn("floor", F.lit(None).cast("double"))
        ),
        k,
    )
    for wave in later_waves:
        top_k = materialize(top_k)
        min_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        top_k = _top_k_per_query(
            top_k.drop("rank").union(
                search_wave(wave, lookup_join(query_df, min_scores, ["vec_id"], "left"))
            ),
            k,
        )
    return top_k


class SortedProjections:
    """A block's row indices sorted by each projection, concatenated into one flat array."""

    def __init__(self, projected: np.ndarray):
        self.count, self.length = projected.shape
        order = np.argsort(projected, axis=1)
        self._rows = order.ravel().astype(np.min_scalar_type(self.length))
        # Offset each projection into a disjoint key range so that one binary search covers them all.
        self._reach = np.abs(projected).max() + 1
        self._shifts = 2 * self._reach * np.arange(self.count)
        self._keys = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self.starts = self.length * np.arange(self.count)
        self.ends = self.starts + self.length

    def places(self, values: np.ndarray) -> np.ndarray:
        """Return insertion indices into the flat array, given one value per projection."""
        return self._keys.searchsorted(
            values.clip(-self._reach, self._reach) + self._shifts
        )

    def tally(self, *ranges: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Count each row's occurrences in the given `(starts, ends)` index ranges."""
        starts, ends = np.concatenate(ranges, axis=1).tolist()
        row_indices = np.concatenate(
            [self._rows[start:end] for start, end in zip(starts, ends)]
        )
        return np.bincount(row_indices, minlength=self.length)


class QueryWindows:
    """One query-centred window per projection. `collisions` counts the windows that contain each row."""

    def __init__(self, projections: SortedProjections, centres: np.ndarray):
        self._arrays, self._centres = projections, centres
        self._starts = self._ends = projections.places(centres)
        self.collisions = np.zeros(projections.length, np.int64)

    def widen(self, half_width: float) -> None:
        """Widen the windows and update `collisions` from the newly covered or still uncovered entries, whichever are fewer."""
        projections = self._arrays
        starts = projections.places(self._centres - half_width)
        ends = projections.places(self._centres + half_width)
        num_covered = (ends - starts).sum()
        if (
            num_covered - (self._ends - self._starts).sum()
            <= projections.count * projections.length - num_covered
        ):
            self.collisions += projections.tally(
                (starts, self._starts), (self._ends, ends)
            )
        else:
            self.collisions = projections.count - projections.tally(
                (projections.starts, starts), (ends, projections.ends)
            )
        self._starts, self._ends = starts, ends


class CollisionIndex:
    """A collision-counting LSH index over one block of vectors.

    An extra coordinate maps all vectors onto the unit sphere, where the distance to a normalized query decreases
    as the inner product increases. This reduces maximum inner product search to nearest neighbour search.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, config: CollisionSearchConfig
    ):
        self._ids, self._vectors = ids, vectors
        norms = _norms(vectors)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        rng = np.random.default_rng(config.seed)
        self._directions = _directions(unit_vectors.shape[1], config.projections, rng)
        self._threshold = _collision_threshold(self._directions, config.miss_rate, rng)
        self._arrays = SortedProjections(self._directions @ unit_vectors.T)

        # Estimate the initial radius as the median nearest neighbour distance of a small sample of the block.
        sample_indices = np.argsort(ids)[:_NUM_PILOTS]
        cosines = (
            vectors[sample_indices] / norms[sample_indices, None]
        ) @ unit_vectors[:, :-1].T
        cosines[np.arange(len(sample_indices)), sample_indices] = -1
        self._first_radius = max(
            _cosine_to_distance(np.median(cosines.max(axis=1))), _MIN_RADIUS
        )

    def candidates(
        self, query_id: int, query: np.ndarray, k: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the top `k` scoring at least `floor`, and return the IDs and exact scores of all evaluated candidates."""
        query_norm = _norms(query[None])[0]
        windows = QueryWindows(
            self._arrays, self._directions[:, :-1] @ (query / query_norm)
        )
        is_pending = self._ids != query_id
        row_indices = np.empty(0, np.int64)
        scores = np.empty(0)
        required_radius = _cosine_to_distance(floor / query_norm / self._scale)
        # Start directly at the radius implied by `floor` if it is at most one growth step away.
        radius = max(
            (
                required_radius
                if required_radius <= self._first_radius * _RADIUS_GROWTH
                else self._first_radius
            ),
            _MIN_RADIUS,
        )
        while is_pending.any():
            windows.widen(_WINDOW_HALF_WIDTH * radius)
            new_candidates = np.flatnonzero(
                is_pending & (windows.collisions >= self._threshold)
            )
            is_pending[new_candidates] = False
            row_indices = np.concatenate([row_indices, new_candidates])
            scores = np.concatenate(
                [
                    scores,
                    np.einsum(
                        "ij,j->i", self._vectors.take(new_candidates, axis=0), query
                    ),
                ]
            )
            if len(scores) >= k:
                required_radius = min(
                    required_radius,
                    _cosine_to_distance(
                        np.partition(scores, -k)[-k] / query_norm / self._scale
                    ),
                )
            if required_radius <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, required_radius)
        return self._ids[row_indices], scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    ).distinct()


def _iter_block_waves(num_blocks: int) -> Iterator[range]:
    start, end = 0, 1
    while start < num_blocks:
        yield range(start, min(end, num_blocks))
        start, end = end, end * _WAVE_GROWTH


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(block_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(block_ids[0]), F.lit(block_ids[-1])))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_block(
    index_block: pa.Table, query_block: pa.Table, k: int, config: CollisionSearchConfig
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(index_block) and len(query_block):
        matrix = _to_matrix(
            pa.concat_arrays(
                [_to_float64_lists(index_block), _to_float64_lists(query_block)]
            )
        )
        index = CollisionIndex(
            index_block["vec_id"].to_numpy(), matrix[: len(index_block)], config
        )
        query_ids = query_block["vec_id"].to_numpy()
        min_scores = query_block["floor"].fill_null(-math.inf).to_numpy()
        for query_id, query, min_score in zip(
            query_ids, matrix[len(index_block) :], min_scores
        ):
            ids, scores = index.candidates(query_id, query, k, min_score)
            top_k_with_ties = np.flatnonzero(
                scores >= max(min_score, np.sort(scores)[-k:].min(initial=math.inf))
            )
            top_k = top_k_with_ties[
                np.lexsort((ids[top_k_with_ties], -scores[top_k_with_ties]))[:k]
            ]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_float64_lists(table: pa.Table) -> pa.Array:
    return table["vector"].combine_chunks().cast(pa.large_list(pa.float64()))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(get_offsets(vectors))
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow or underflow when squaring extreme components."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(max(0.0, 2 - 2 * cosine))


def _directions(
    dimensions: int, num_projections: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate random directions on which unit vectors have unit variance. Orthogonality reduces collision count noise."""
    basis_size = min(dimensions, num_projections)
    bases = [
        np.linalg.qr(rng.normal(size=(dimensions, basis_size))).Q.T
        for _ in range(0, num_projections, basis_size)
    ]
    return np.concatenate(bases)[:num_projections] * math.sqrt(dimensions)


def _collision_threshold(
    directions: np.ndarray, miss_rate: float, rng: np.random.Generator
) -> int:
    """Estimate by Monte Carlo the `miss_rate` quantile of the collision count for a vector at the search radius."""
    random_offsets = rng.normal(size=(directions.shape[1], _THRESHOLD_TRIALS))
    collisions = (
        np.abs(directions @ random_offsets)
        <= _WINDOW_HALF_WIDTH * np.linalg.norm(random_offsets, axis=0)
    ).sum(axis=0)
    return int(np.quantile(collisions, miss_rate, method="lower"))
