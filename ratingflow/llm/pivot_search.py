"""Exact top-k inner product search that prunes candidates using precomputed distances to pivots.

By the triangle inequality, the difference between two vectors' distances to any pivot is a lower bound on their
distance (Mico, Oncina and Vidal, 1994). Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, the largest such difference
gives an upper bound on the score. Each query scores candidates in descending order of that bound, and stops once
the bound falls below its k-th best score. Lower intrinsic dimensionality improves pruning; results are always exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from ratingflow.kernels.arrays import to_list_array, to_matrix
from ratingflow.llm.kernels.batches import spread
from ratingflow.llm.staging import stage

# Number of candidates sampled for pivot selection. The choice of pivots only affects speed.
_PIVOT_SAMPLE_SIZE = 2048

_CANDIDATES_PER_QUERY = 32
_TASKS_PER_CORE = 4
_INITIAL_BATCH_SIZE = 32

# Distances are stored as float32. Bounds are relaxed by this relative tolerance, which exceeds the rounding error.
_ROUNDING_TOLERANCE = 1e-6


def quantize(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Return ``(id, vector)`` with each component ``x`` quantized to the integer ``floor(scale * x)``.

    Rows are dropped if the id is null, or if the vector is null, has a null or non-finite component, or has a
    norm large enough for a score to overflow 64 bits.
    """
    scaled = transform(column, lambda x: scale * x.cast("double"))
    scaled_df = embeddings.select(
        col(id_column).cast("bigint").alias("id"), scaled.alias("vector")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(col("id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.withColumn("vector", transform("vector", lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs must come from ``quantize``. A query never matches its own id, and ties go to the lower id. Shorter
    vectors are zero-padded. Duplicate rows count as separate queries or candidates, and empty input gives empty output.
    Each task searches one block of about ``block_rows`` candidates for a block of queries of at most that size.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive.")
    (dim,) = (
        queries.select("vector")
        .union(candidates.select("vector"))
        .agg(F.max(array_size("vector")))
        .first()
    )
    sample = (
        candidates.orderBy(xxhash64("id", "vector")).limit(_PIVOT_SAMPLE_SIZE).toArrow()
    )
    pivot_vectors = choose_pivots(_pad_vectors(sample["vector"], dim or 0), pivots)
    queries, candidates = (
        stage(_with_distances(df, pivot_vectors)) for df in (queries, candidates)
    )

    cores = queries.sparkSession.sparkContext.defaultParallelism
    lanes, blocks = block_counts(queries.count(), candidates.count(), block_rows, cores)

    def to_grid(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        grid_keys = {
            bucket_col: pmod(F.hash("row"), lit(num_buckets)),
            replica_col: replica_id,
        }
        return df.withColumns(grid_keys).groupBy("lane", "block")

    cogrouped = to_grid(queries, "lane", lanes, "block", blocks).cogroup(
        to_grid(candidates, "block", blocks, "lane", lanes)
    )

    def search_block(query_block: pa.Table, block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(block):
            return pa.table({})
        index = PivotTable(
            block["id"].to_numpy(),
            _pad_vectors(block["vector"], dim),
            to_matrix(block["distances"]),
        )
        vectors = _pad_vectors(query_block["vector"], dim)
        distances = to_matrix(query_block["distances"])
        query_arrays = query_block["id"].to_numpy(), vectors, distances
        ids, scores, _ = zip(*(index.search(*query, k) for query in zip(*query_arrays)))
        query_keys = query_block.select(["row", "id"]).take(
            np.repeat(np.arange(len(ids)), list(map(len, ids)))
        )
        return query_keys.append_column("vec_id", [np.concatenate(ids)]).append_column(
            "score", [np.concatenate(scores)]
        )

    matches = cogrouped.applyInArrow(
        search_block, "row bigint, id bigint, vec_id bigint, score bigint"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches.select(col("id").alias("query_id"), rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def block_counts(
    num_queries: int, num_candidates: int, block_rows: int, cores: int
) -> tuple[int, int]:
    """Return the number of query blocks (lanes) and candidate blocks.

    All candidates are replicated to every query block, so query blocks are only made smaller to use idle cores.
    """
    candidate_blocks = max(1, math.ceil(num_candidates / block_rows))
    parallel_blocks = min(
        num_queries * _CANDIDATES_PER_QUERY / block_rows,
        cores * _TASKS_PER_CORE / candidate_blocks,
    )
    return (
        math.ceil(max(1, num_queries / block_rows, parallel_blocks)),
        candidate_blocks,
    )


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the origin."""
    points = np.vstack([np.zeros((1, sample.shape[1]), np.int64), sample])
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    for _ in range(num_pivots):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(points, points[pivot_indices[-1:]])[:, 0]
        )
    return points[pivot_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


class PivotTable:
    """Search index over one block of candidates and their distances to the pivots."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._distances = distances.T.astype(np.float32, order="C")
        self._farthest = distances.max()
        self._squared_lengths = np.square(vectors, dtype=np.float64).sum(axis=1)

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` candidates, and the number of candidates scored."""
        diffs = self._distances - distances.astype(np.float32)[:, None]
        margin = _ROUNDING_TOLERANCE * (self._farthest + distances.max())
        min_distances = np.maximum(np.abs(diffs, out=diffs).max(axis=0) - margin, 0)
        norm_terms = (
            self._squared_lengths + np.square(query, dtype=np.float64).sum()
        ) * (1 + _ROUNDING_TOLERANCE)
        upper_bounds = (norm_terms - np.square(min_distances, dtype=np.float64)) / 2
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]

        ids = scores = np.zeros(0, np.int64)
        num_scored, cutoff = 0, np.iinfo(np.int64).min
        while (
            len(batch := order[num_scored : 2 * num_scored + _INITIAL_BATCH_SIZE])
            and upper_bounds[batch[0]] >= cutoff
        ):
            batch = batch[upper_bounds[batch] >= cutoff]
            num_scored += len(batch)
            new_scores = self._vectors.take(batch, axis=0) @ query
            ids = np.append(ids, self._ids[batch[new_scores >= cutoff]])
            scores = np.append(scores, new_scores[new_scores >= cutoff])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            cutoff = scores[-1] if len(top_k) == k else cutoff
        return ids, scores, num_scored


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    schema = "id bigint, vector array<bigint>, distances array<float>"
    distances_df = df.select("id", "vector").mapInArrow(
        partial(_append_pivot_distances, pivots), schema
    )
    return distances_df.withColumn("row", monotonically_increasing_id())


def _append_pivot_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = pivot_distances(
            _pad_vectors(batch["vector"], pivots.shape[1]), pivots
        )
        yield batch.append_column(
            "distances", to_list_array(distances.astype(np.float32))
        )


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[spread(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
