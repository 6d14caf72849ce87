"""Cluster books into reading levels using k-means on sentence length and word length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from shelfgrade.functions.scores import readability_ratios
from shelfgrade.workspace import materialize

_MIN_TASKS = 8
_POINTS_PER_TASK = 200_000
_MAX_ITERATIONS = 100
_SEEDS = range(20)
# Floating-point sums depend on task completion order. Rounding keeps feature scaling reproducible.
_DECIMALS = 9


def cluster_levels(books: DataFrame, count: int = 5) -> DataFrame:
    """Assign each book to one of ``count`` levels, numbered from 1 in ascending order of mean grade.

    Fewer levels are returned only if there are fewer than ``count`` distinct feature vectors.
    """
    feature_cols = list(readability_ratios())
    point = array(*feature_cols)
    points = _order_deterministically(
        books.withColumns(readability_ratios()).select(
            "book_id", *feature_cols, "grade_level"
        )
    )
    distinct_points = [
        row.point
        for row in points.select(point.alias("point")).distinct().take(count + 1)
    ]
    if len(distinct_points) > count:
        clustered = _k_means(_standardize(points, feature_cols), count)
    else:
        cluster = array_position(
            lit(distinct_points).cast("array<array<double>>"), point
        )
        clustered = points.withColumn("cluster", cluster.cast("int"))
    cluster_stats = (
        clustered.groupBy("cluster").agg(avg("grade_level"), F.min("book_id")).collect()
    )
    sorted_clusters = [
        row.cluster for row in sorted(cluster_stats, key=lambda row: row[1:])
    ]
    level = array_position(lit(sorted_clusters).cast("array<int>"), col("cluster"))
    return clustered.select("book_id", *feature_cols, level.cast("int").alias("level"))


def _order_deterministically(points: DataFrame) -> DataFrame:
    """Repartition and sort by ``book_id``, since k-means samples its initial centroids by row position."""
    points = materialize(points)
    num_partitions = _MIN_TASKS + points.count() // _POINTS_PER_TASK
    return materialize(
        points.repartition(num_partitions, "book_id").sortWithinPartitions("book_id")
    )


def _standardize(points: DataFrame, feature_cols: list[str]) -> DataFrame:
    stats = points.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in feature_cols)
    ).first()
    scaled_cols = []
    for name in feature_cols:
        mean, stddev = (round(value, _DECIMALS) for value in stats[name])
        scaled_cols.append((col(name) - mean) / stddev if stddev else lit(0.0))
    return points.withColumn("features", array_to_vector(array(*scaled_cols)))


def _k_means(points: DataFrame, count: int) -> DataFrame:
    """Run k-means, retrying with a new seed if any cluster is empty. Retries are rarely needed."""
    for seed in _SEEDS:
        model = KMeans(
            k=count,
            seed=seed,
            initSteps=2 + seed,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == count:
            return model.transform(points)
    raise RuntimeError(f"k-means found no {count} clusters that all have books")
