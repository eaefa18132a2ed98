"""K-means clustering of courses by their mix of student categories."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.layout import STUDENT_CATEGORIES
from rollbook.session import run_concurrently
from rollbook.sources.folders import materialize

SHARE_COLUMNS = tuple(f"{category.lower()}_share" for category in STUDENT_CATEGORIES)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def cluster_courses_by_mix(silver: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each course id's shares of the six student categories and its nearest cluster."""
    total_students = sum(map(F.col, STUDENT_CATEGORIES))
    shares = materialize(
        silver.groupBy("Course_ID")
        .agg(
            *(
                F.sum(F.greatest(name, F.lit(0))).alias(name)
                for name in STUDENT_CATEGORIES
            )
        )
        .filter(total_students > 0)
        .select(
            "Course_ID", *(F.col(name) / total_students for name in STUDENT_CATEGORIES)
        )
        .toDF("Course_ID", *SHARE_COLUMNS)
    )
    distances = F.array(
        *(
            sum(
                (F.col(share) - value) ** 2
                for share, value in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in _fit_centroids(shares, num_clusters)
        )
    ).cast("array<double>")
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return shares.withColumn("cluster", nearest_cluster.cast("int"))


def _fit_centroids(shares: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return the centroids, sorted by descending undergraduate share.

    Courses with identical shares are aggregated into one weighted point. If there are no more
    distinct points than clusters, each point is a centroid, which is the exact optimum.
    """
    points = materialize(
        shares.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("courses"))
    )
    if (
        len(first_points := points.select(*SHARE_COLUMNS).take(num_clusters + 1))
        <= num_clusters
    ):
        return sorted(map(list, first_points), reverse=True)
    vectors = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(points)

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        # K-means fails if initialization finds too few centroids, so use one init step per cluster.
        k_means = KMeans(
            k=num_clusters, initSteps=num_clusters, weightCol="courses", seed=seed
        )
        model = k_means.fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    _, centroids = min(
        run_concurrently(
            shares.sparkSession, *(partial(fit_with_seed, seed) for seed in _SEEDS)
        )
    )
    return sorted(centroids, reverse=True)
