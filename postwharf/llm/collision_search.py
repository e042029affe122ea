"""Maximum inner product search by collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

Vectors are hash-partitioned into blocks, each indexed as one sorted array per random projection. A vector *collides*
with a query in a projection if it falls within a window around the projected query. Vectors with enough collisions
are scored exactly. If the nearest neighbours are still unresolved, the radius grows and the windows widen (virtual
rehashing). An extra coordinate reduces inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from postwharf.llm.vectors import (
    to_matrix,
    validate_vectors,
    get_most_common_length,
    normalize_rows,
)

_PROBES = 32


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the collision search.

    The index uses ``projections`` random projections. Windows extend ``window`` radii to each side of the query, and
    the radius grows by at most a factor of ``growth`` per iteration. The collision threshold is ``caution`` standard
    deviations below the expected count for a vector exactly at the search radius. Each task handles about
    ``block_size`` vectors and at most about ``query_block_size`` queries.
    """

    projections: int = 128
    window: float = 1.2
    growth: float = 1.2
    caution: float = 1.0
    block_size: int = 16_384
    query_block_size: int = 8192

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to be scored exactly."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(self.projections * collision_prob - self.caution * stddev)


class CollisionIndex:
    """An index of sorted random projections for one block of vectors."""

    def __init__(self, vectors: np.ndarray, settings: SearchSettings) -> None:
        self._vectors, self._settings = vectors, settings
        scaled = vectors / np.abs(vectors).max()
        self._inside = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.square(self._inside).sum(axis=1), 0)
        )
        self._directions = _directions(settings.projections, vectors.shape[1] + 1)
        projected = (
            self._directions @ np.column_stack([self._inside, extra_coordinate]).T
        ).astype(np.float32)
        order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, order, 1)
        self._positions = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._positions, order, np.arange(len(vectors)), 1)

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` row indices and inner products, skipping its excluded row (-1 for none)."""
        unit_queries = normalize_rows(queries)
        centres = self._directions[:, :-1] @ unit_queries.T
        radii = np.full(len(queries), self._first_radius(k))
        results = [None] * len(queries)
        pending = np.arange(len(queries))
        while len(pending):
            starts, widths = self._windows(centres[:, pending], radii[pending])
            required_radii = np.zeros(len(pending))
            for i, q in enumerate(pending):
                candidates = self._colliding(starts[:, i, None], widths[:, i, None])
                rows, _ = results[q] = self._verify(
                    candidates[candidates != excluded_rows[q]], queries[q], k
                )
                if len(candidates) < len(self._vectors):
                    required_radii[i] = (
                        _unit_sphere_distance(self._inside[rows[-1]] @ unit_queries[q])
                        if len(rows) == k
                        else np.inf
                    )
            unresolved = required_radii > radii[pending]
            pending = pending[unresolved]
            radii[pending] = np.minimum(
                required_radii[unresolved], self._settings.growth * radii[pending]
            )
        return results

    def _first_radius(self, k: int) -> float:
        """Estimate an initial radius slightly below the median required by a sample of the block's own vectors."""
        probes = normalize_rows(
            self._vectors[:: math.ceil(len(self._vectors) / _PROBES)]
        )
        kth_best = np.sort(probes @ self._inside.T, axis=1)[
            :, -min(k + 1, len(self._vectors))
        ]
        return max(0.85 * np.median(_unit_sphere_distance(kth_best)), 0.01)

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's start position and length for each projection and query."""
        half_widths = self._settings.window * radii
        edges = np.stack([centres - half_widths, centres + half_widths], axis=1).astype(
            np.float32
        )
        positions = np.array(
            [
                projection.searchsorted(bounds)
                for projection, bounds in zip(self._sorted, edges)
            ]
        )
        starts, ends = positions.astype(self._positions.dtype).transpose(1, 0, 2)
        return starts, ends - starts

    def _colliding(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        # Positions are unsigned, so those before the window start wrap around and fail the width check.
        in_window = (self._positions - starts < widths).view(np.uint8)
        collisions = in_window.sum(axis=0, dtype=np.min_scalar_type(len(in_window)))
        return np.flatnonzero(collisions >= self._settings.threshold)

    def _verify(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate top ``k`` embeddings by inner product for each query.

    Returns ``query_id``, a 1-based ``rank``, the id and the exact double-precision ``score``; ties go to the lower
    id. The vector with the query's own id is excluded, and if at most ``k`` others exist, all are returned.
    Rows in either input are dropped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or differs from the most common embedding dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, the result is empty.
    """
    vectors, queries = (
        validate_vectors(df, id_column, vector_column) for df in (embeddings, queries)
    )
    dimension, n_vectors = get_most_common_length(vectors)
    vectors, queries = (
        df.filter(size("vector") == dimension) for df in (vectors, queries)
    )
    n_blocks = max(math.ceil(n_vectors / settings.block_size), 1)
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = math.ceil(
        max(queries.count() / settings.query_block_size, parallelism / n_blocks)
    )

    def search_block(block: pa.Table, query_block: pa.Table) -> pa.Table:
        block, results = block.sort_by("id"), []
        if len(block) and len(query_block):
            excluded_rows = (
                pc.index_in(query_block["id"], block["id"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            index = CollisionIndex(to_matrix(block["vector"], dimension), settings)
            results = index.search(
                to_matrix(query_block["vector"], dimension), excluded_rows, k
            )
        rows, scores = map(
            np.concatenate, zip(*results, (np.zeros(0, np.int64), np.zeros(0)))
        )
        query_rows = np.repeat(
            np.arange(len(results)), [len(top_rows) for top_rows, _ in results]
        )
        return pa.table(
            {
                "query_id": query_block["id"].take(query_rows),
                "id": block["id"].take(rows),
                "score": scores,
            }
        )

    id_types = (df.schema["id"].dataType.simpleString() for df in (queries, vectors))
    vector_groups = _replicate_across_blocks(
        vectors, "block", n_blocks, "query_block", n_query_blocks
    ).groupBy("block", "query_block")
    query_groups = _replicate_across_blocks(
        queries, "query_block", n_query_blocks, "block", n_blocks
    ).groupBy("block", "query_block")
    scored_df = vector_groups.cogroup(query_groups).applyInArrow(
        search_block, "query_id {}, id {}, score double".format(*id_types)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return scored_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    ).filter(col("rank") <= k)


def _replicate_across_blocks(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Deduplicate by id, hash each vector to a block, and replicate it for every block of the other input."""
    deduplicated_df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    bucketed_df = deduplicated_df.withColumn(
        block_col, pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )
    return bucketed_df.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def _directions(count: int, dim: int) -> np.ndarray:
    """Sample Gaussian directions in orthogonal sets, which gives lower collision variance than independent draws."""
    rng = np.random.default_rng(0)
    per_set = min(count, dim)
    sets = [
        np.linalg.qr(rng.normal(size=(dim, per_set)))[0].T
        for _ in range(math.ceil(count / per_set))
    ]
    return np.vstack(sets)[:count] * np.sqrt(rng.chisquare(dim, (count, 1)))


def _unit_sphere_distance(inner_product: np.ndarray) -> np.ndarray:
    """Convert the inner product of two unit vectors to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * inner_product, 0))
