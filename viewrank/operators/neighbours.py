"""Approximate cosine nearest-neighbour search on unit vectors, using an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest centroid, and a query probes only its nearest
cells. The probe count is calibrated against an exact search on a few trial queries. Input
DataFrames have `id` and `vector` columns.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.operators.joins import join_lookup
from viewrank.operators.ranks import top_n
from viewrank.sources.scratch import materialize

# Approximate number of queries, and of indexed vectors, that a task compares at a time.
VECTORS_PER_BLOCK = 1024
TRIAL_QUERIES = 512

_CLUSTERING_STEPS = 8
_MIN_SAMPLES_PER_CELL = 8


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_top_k_indices(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to `k` nearest points for each query, unsorted."""
    k = min(k, len(points))
    blocks = np.split(
        queries, range(VECTORS_PER_BLOCK, len(queries), VECTORS_PER_BLOCK)
    )
    partitioned = (np.argpartition(-block @ points.T, k - 1) for block in blocks)
    return np.vstack([indices[:, :k].copy() for indices in partitioned])


def _find_top_k_pairs(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `k` matches per query as query indices, point indices and cosines."""
    point_idx = _find_top_k_indices(queries, points, k)
    query_idx = np.repeat(np.arange(len(queries)), point_idx.shape[1])
    point_idx = point_idx.ravel()
    return (
        query_idx,
        point_idx,
        np.einsum("ij,ij->i", queries[query_idx], points[point_idx]),
    )


def _fit_spherical_kmeans(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit spherical k-means, initialized from sampled points so dense regions get more cells."""
    centroids = sample[:num_cells].copy()
    for _ in range(_CLUSTERING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_top_k_indices(sample, centroids, 1).ravel(), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _find_exact_neighbours(
    points: DataFrame, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run brute-force k-NN for a few queries and return aligned query and neighbour vectors."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, point_idx, cosines = _find_top_k_pairs(
                queries, _to_matrix(batch["vector"]), k
            )
            vectors = batch["vector"].take(point_idx)
            yield pa.record_batch(
                {"query": query_idx, "vector": vectors, "cosine": cosines}
            )

    pairs = points.mapInArrow(
        search_batches, "query long, vector array<double>, cosine double"
    )
    top_pairs = top_n(pairs, ["query"], [F.desc("cosine"), "vector"], k).collect()
    return queries[[row.query for row in top_pairs]], np.array(
        [row.vector for row in top_pairs]
    )


@dataclass(frozen=True)
class CellIndex:
    """An IVF index with unit-length `centroids` as rows and `probes` cells searched per query."""

    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, points: DataFrame, k: int, recall: float, sample_size: int
    ) -> "CellIndex":
        """Fit about sqrt(n) cells and calibrate the probe count to the target `recall` at `k`."""
        sample_df = (
            points.orderBy(F.xxhash64("id"), "id").limit(sample_size).select("vector")
        )
        sample = np.array([vector for (vector,) in sample_df.collect()])
        num_cells = min(
            math.isqrt(points.count()), len(sample) // _MIN_SAMPLES_PER_CELL + 1
        )
        centroids = _fit_spherical_kmeans(sample, num_cells)
        queries, neighbours = _find_exact_neighbours(points, sample[-TRIAL_QUERIES:], k)
        cosines = queries @ centroids.T
        neighbour_cell_cosines = np.take_along_axis(
            cosines, _find_top_k_indices(neighbours, centroids, 1), axis=1
        )
        required_probes = (cosines >= neighbour_cell_cosines).sum(axis=1)
        return cls(
            centroids, int(np.quantile(required_probes, recall, method="higher"))
        )

    def cells(self, num_cells: int) -> Column:
        """Explode each row into the `num_cells` cells nearest its `vector`. Use in `withColumn`."""
        centroids = self.centroids

        @F.arrow_udf("array<long>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            cell_ids = _find_top_k_indices(_to_matrix(vectors), centroids, num_cells)
            offsets = np.arange(0, cell_ids.size + 1, cell_ids.shape[1], np.int32)
            return pa.ListArray.from_arrays(offsets, cell_ids.ravel())

        return F.explode(find_nearest_cells("vector"))


def _replicate_blocks(
    rows: DataFrame, block_counts: DataFrame, block_col: str, other: str
) -> DataFrame:
    """Hash each cell's rows into blocks and replicate them to every block of the other side."""
    return (
        join_lookup(rows, block_counts, ["cell"], spread_by=["id"])
        .withColumn(block_col, F.pmod(F.xxhash64("id"), F.col(block_col)))
        .withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        )
    )


def _count_blocks_per_cell(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.groupBy("cell").agg(
        F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias(output_col)
    )


def _search_within_cells(
    query_cells: DataFrame, point_cells: DataFrame, limit: int
) -> DataFrame:
    """Return each query's top `limit` neighbours in its probed cells, excluding self-matches."""

    def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not (len(queries) and len(points)):
            return pa.schema(
                {"id": "int64", "other_id": "int64", "cosine": "double"}
            ).empty_table()
        matrices = (
            _to_matrix(table["vector"].combine_chunks()) for table in (queries, points)
        )
        query_idx, point_idx, cosines = _find_top_k_pairs(*matrices, limit + 1)
        ids = {
            "id": queries["id"].take(query_idx),
            "other_id": points["id"].take(point_idx),
        }
        return pa.table({**ids, "cosine": cosines})

    block_cols = ("query_block", "point_block")
    block_counts = _count_blocks_per_cell(query_cells, block_cols[0]).join(
        _count_blocks_per_cell(point_cells, block_cols[1]), "cell"
    )
    block_counts = materialize(block_counts)
    pairs = (
        _replicate_blocks(query_cells, block_counts, *block_cols)
        .groupBy("cell", *block_cols)
        .cogroup(
            _replicate_blocks(point_cells, block_counts, *reversed(block_cols)).groupBy(
                "cell", *block_cols
            )
        )
        .applyInArrow(search_block, "id long, other_id long, cosine double")
        .filter(F.col("id") != F.col("other_id"))
    )
    return top_n(pairs, ["id"], [F.desc("cosine"), "other_id"], limit)


def find_approximate_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    limit: int = 10,
    recall: float = 0.98,
    sample_size: int = 50_000,
) -> DataFrame:
    """Return `limit` neighbours per query `id`, with `other_id`, exact `cosine` and `rank`.

    `recall` is the approximate fraction of true neighbours found. A query gets fewer than `limit`
    results only if there are too few vectors. Centroids are fitted on at most `sample_size`
    vectors, but all vectors are indexed. Duplicate vectors are capped at the `limit + 1` lowest
    ids, since the rest could only tie with them.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    points = materialize(
        top_n(vectors, ["vector"], ["id"], limit + 1).select("id", "vector")
    )
    if points.isEmpty():
        return points.selectExpr("id", "id AS other_id", "0D AS cosine", "0 AS rank")
    index = CellIndex.fit(points, limit + 1, recall, sample_size)
    point_cells = materialize(points.withColumn("cell", index.cells(1)))

    # Probe enough cells to return `limit` neighbours even if a query hits the smallest ones.
    cell_sizes = dict(point_cells.groupBy("cell").count().collect())
    sorted_sizes = sorted(
        cell_sizes.get(cell, 0) for cell in range(len(index.centroids))
    )
    probes = max(
        index.probes, int(np.searchsorted(np.cumsum(sorted_sizes), limit + 1)) + 1
    )
    query_cells = queries.select("id", "vector").withColumn("cell", index.cells(probes))
    return _search_within_cells(query_cells, point_cells, limit)
