"""Validation and linear algebra helpers shared by the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is nonzero and has no null or non-finite components."""
    all_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def most_common_dimension(df: DataFrame, vector_col: str) -> tuple[int, int]:
    """Return the most common vector dimension and its row count. Ties go to the smaller one."""
    dimension_counts = df.groupBy(F.size(vector_col).alias("length")).count()
    return tuple(dimension_counts.orderBy(F.desc("count"), "length").first() or (0, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - 0.5 * np.square(centroids).sum(axis=1)).argmax(
        axis=1
    )


def k_means(
    points: np.ndarray, k: int, rng: np.random.Generator, iterations: int = 10
) -> np.ndarray:
    """Fit up to `k` centroids, seeded by uniform sampling so dense regions get more of them."""
    seeds = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    return refine_centroids(points, seeds, iterations)


def k_means_plus_plus_init(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to `k` seeds, weighted by squared distance to the nearest earlier seed (k-means++),
    so that a heavily duplicated point cannot supply all of them."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.inf
    while len(seeds) < k:
        distances = np.minimum(
            distances, [float(np.square(p - seeds[-1]).sum()) for p in points]
        )
        if not distances.any():
            break
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    return np.stack(seeds)


def refine_centroids(
    points: np.ndarray, centroids: np.ndarray, iterations: int = 10
) -> np.ndarray:
    """Refine centroids with Lloyd's algorithm, dropping empty clusters."""
    for _ in range(iterations):
        labels = nearest_centroid(points, centroids)
        membership = (labels == np.unique(labels)[:, None]).astype(points.dtype)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids
