"""Exact k-nearest-neighbour search using a block matrix join over int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks by id, so identical vectors cause no skew,
and each pair of blocks forms one group. Within a group, dot products of int8 codes approximate each
distance with a guaranteed error bound. Only pairs that the bounds cannot prune are recomputed from
the original vectors, and a heap per query keeps the top k. Pruning never drops a true neighbour.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ledgermart.llm.arrays import chunk_slices, concat_ranges

# Target number of vector components per block.
BLOCK_COMPONENTS = 1 << 21

_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096
_EXACT_COMPONENTS = 1 << 20
_QUANTIZATION_LEVELS = 127

# Each vector counts as at least this many components, to also bound the rows and heaps per block.
_MIN_COMPONENTS = 64

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` nearest candidates per query.

    Both inputs have (vec_id, embedding). `score` is the Euclidean distance in double precision, and
    ties go to the smaller vec_id. A query never matches its own id or a vector of another dimension.

    Rows are dropped if their id is null or their vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    vectors_by_axis = {
        "row": _filter_valid_vectors(queries),
        "column": _filter_valid_vectors(candidates),
    }
    num_blocks = {
        axis: _count_blocks(vectors, block_components)
        for axis, vectors in vectors_by_axis.items()
    }

    def group_by_block_pair(axis: str, other_axis: str) -> GroupedData:
        return (
            vectors_by_axis[axis]
            .groupBy(col("vec_id").alias("id"))
            .agg(F.min("embedding").alias("embedding"))
            .withColumn("dimensions", F.size("embedding"))
            .withColumn(axis, pmod(xxhash64("id"), lit(num_blocks[axis])).cast("int"))
            .withColumn(
                other_axis, explode(sequence(lit(0), lit(num_blocks[other_axis] - 1)))
            )
            .groupBy("dimensions", "row", "column")
        )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k)

    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        group_by_block_pair("row", "column")
        .cogroup(group_by_block_pair("column", "row"))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as scale * int8 codes.

    `squares` holds the squared norm of each dequantised vector, and `errors` bounds its distance
    from the original.
    """

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise nonzero vectors using a per-vector scale."""
        vectors = vectors.astype(np.float64)
        max_abs = np.abs(vectors).max(axis=1)
        codes = np.rint(vectors / max_abs[:, None] * _QUANTIZATION_LEVELS).astype(
            np.int8
        )
        dequantised = codes * (max_abs / _QUANTIZATION_LEVELS)[:, None]
        squared_norms = np.einsum("ij,ij->i", dequantised, dequantised)
        rounding_margin = 1e-6 * np.sqrt(squared_norms)
        errors = np.linalg.norm(vectors - dequantised, axis=1) + rounding_margin
        return cls(codes, max_abs / _QUANTIZATION_LEVELS, squared_norms, errors)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on true pairwise distances, by the triangle inequality."""
        # Float matrix multiplication is much faster, and represents these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 1 << 24
            else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = dot_products * (-2 * self.scales[:, None]) * other.scales
        squared_distances += self.squares[:, None] + other.squares
        distances = np.sqrt(np.maximum(squared_distances, 0))
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _count_blocks(vectors: DataFrame, block_components: int) -> int:
    (total_components,) = vectors.agg(
        F.sum(greatest(F.size("embedding"), lit(_MIN_COMPONENTS)))
    ).first()
    return math.ceil((total_components or 1) / block_components)


def _tiles(
    block: pa.Table, size: int
) -> list[tuple[np.ndarray, np.ndarray, Quantised]]:
    """Split a block into (ids, vectors, quantised vectors) tiles of up to `size` rows."""
    if not len(block):
        return []
    ids = block["id"].to_numpy()
    vectors = (
        block["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    return [
        (ids[chunk], vectors[chunk], Quantised.of(vectors[chunk]))
        for chunk in chunk_slices(len(ids), size)
    ]


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    """Return the `k` nearest neighbours in `candidate_block` for each query in `query_block`."""
    results = {name: [] for name in _NEIGHBOUR_SCHEMA.names}
    candidate_tiles = _tiles(candidate_block, _TILE_CANDIDATES)
    for query_ids, queries, query_codes in _tiles(query_block, _TILE_QUERIES):
        # Negate entries to get a max-heap, with the farthest neighbour on top.
        heaps = [[] for _ in query_ids]
        for candidate_ids, candidates, candidate_codes in candidate_tiles:
            lower, upper = query_codes.distance_bounds(candidate_codes)
            is_self_match = query_ids[:, None] == candidate_ids
            upper[is_self_match] = np.inf
            thresholds = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
            )
            if len(candidate_ids) >= k:
                thresholds = np.fmin(
                    thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1]
                )
            rows, columns = np.nonzero(~((lower > thresholds[:, None]) | is_self_match))
            distances = _compute_distances(queries, rows, candidates, columns)
            order = np.lexsort((candidate_ids[columns], distances, rows))
            top_k = order[concat_ranges(0, np.bincount(rows)) < k]
            top_k_values = (
                values[top_k].tolist()
                for values in (rows, distances, candidate_ids[columns])
            )
            for row, distance, vec_id in zip(*top_k_values, strict=True):
                push = heapq.heappushpop if len(heaps[row]) == k else heapq.heappush
                push(heaps[row], (-distance, -vec_id))
        for query_id, heap in zip(query_ids.tolist(), heaps, strict=True):
            results["query_id"] += [query_id] * len(heap)
            results["vec_id"] += [-vec_id for _, vec_id in heap]
            results["score"] += [-distance for distance, _ in heap]
    return pa.table(results, schema=_NEIGHBOUR_SCHEMA)


def _compute_distances(
    queries: np.ndarray,
    query_indices: np.ndarray,
    candidates: np.ndarray,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_indices))
    for chunk in chunk_slices(
        len(query_indices), _EXACT_COMPONENTS // candidates.shape[1]
    ):
        differences = (
            queries[query_indices[chunk]].astype(np.float64)
            - candidates[candidate_indices[chunk]]
        )
        distances[chunk] = np.sqrt(np.square(differences).sum(axis=1))
    return distances
