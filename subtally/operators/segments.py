"""RFM (recency, frequency, monetary) segmentation of paying accounts."""

import itertools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
    xxhash64,
)

from subtally.functions.calendar import utc_date
from subtally.schemas import ACCOUNT_KEY
from subtally.storage.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "payments", "revenue_eur")

POINTS_PER_TASK = 200_000
MIN_TASKS = 8
# Iteration limit and convergence tolerance (in standard deviations) for the first k-means attempt.
FIRST_ITERATIONS = 100
INITIAL_TOLERANCE = 0.01
# Minimum fraction of accounts that must be closest to their own segment's centroid.
SETTLED_SHARE = 0.95


def _standardize_features(accounts: DataFrame) -> tuple[Column, int]:
    """Return the z-scores of the log-transformed ``RFM_COLUMNS`` and the account count."""
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
        for col in log_features
    ]
    account_count, *stats = accounts.agg(F.count("*"), *stat_exprs).first()

    def round_stat(value: float) -> float:
        # The last digits of a floating-point sum depend on the order in which tasks finish.
        return float(f"{value:.8g}")

    scaled_features = [
        (col - round_stat(mean)) / round_stat(stddev) if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return array(*scaled_features), account_count


def _converged_fraction(predictions: DataFrame) -> float:
    """Return the fraction of accounts closest to their own segment's centroid, including ties."""
    point = F.col("point")
    count = F.col("count")
    dims = range(len(RFM_COLUMNS))
    mean = array(*[F.sum(point[dim] * count) / F.sum(count) for dim in dims])
    centroids = [
        mean for _, mean in sorted(predictions.groupBy("segment").agg(mean).collect())
    ]
    distances = array(
        *[sum((point[dim] - mean[dim]) ** 2 for dim in dims) for mean in centroids]
    )
    is_nearest = distances[F.col("segment")] <= array_min(distances)
    return predictions.agg(
        F.sum(when(is_nearest, count).otherwise(0)) / F.sum(count)
    ).first()[0]


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit weighted k-means, retrying until it converges with no empty clusters.

    Each retry uses a new seed, more iterations and a tighter tolerance.
    """
    vectors = points.withColumn("features", array_to_vector("point"))
    for attempt in itertools.count():
        # Each initialization step picks at least one new point, however close the points are.
        model = KMeans(
            k=num_segments,
            seed=attempt,
            initSteps=num_segments,
            maxIter=FIRST_ITERATIONS * (attempt + 1) ** 2,
            tol=INITIAL_TOLERANCE / (attempt + 1) ** 2,
            weightCol="count",
            predictionCol="segment",
        ).fit(vectors)
        no_empty_clusters = all(model.summary.clusterSizes)
        if (
            no_empty_clusters
            and _converged_fraction(model.transform(vectors)) >= SETTLED_SHARE
        ):
            return model


def _assign_segments(
    accounts: DataFrame, points: DataFrame, num_segments: int
) -> DataFrame:
    sample_points = [point for point, _ in points.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        segment_index = array_position(lit(sorted(sample_points)), F.col("point")) - 1
        return accounts.withColumn("segment", segment_index.cast("int"))
    vectors = accounts.withColumn("features", array_to_vector("point"))
    return _fit_kmeans(points, num_segments).transform(vectors).drop("features")


def customer_segments(
    revenue: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a k-means ``segment`` to each ``customer_revenue`` account with a payment timestamp."""
    paying = revenue.where(F.col("last_paid_at").isNotNull()).select(
        *ACCOUNT_KEY,
        utc_date("last_paid_at").alias("last_paid_on"),
        "payments",
        "revenue_eur",
    )
    paying = materialize(paying, "accounts")
    latest_day = paying.agg(F.max(unix_date("last_paid_on"))).first()[0]
    recency_days = lit(latest_day).cast("int") - unix_date("last_paid_on")
    accounts = paying.withColumn("recency_days", recency_days).select(
        *ACCOUNT_KEY, *RFM_COLUMNS
    )
    features, account_count = _standardize_features(accounts)
    if not account_count:
        return accounts.withColumn("segment", lit(0))

    accounts = accounts.withColumn("point", features)
    # K-means initialization depends on partitioning and row order, so pin both for reproducibility.
    points = (
        accounts.groupBy("point")
        .count()
        .repartition(
            max(account_count // POINTS_PER_TASK, MIN_TASKS), xxhash64("point")
        )
        .sortWithinPartitions("point")
        .persist()
    )
    try:
        return _assign_segments(accounts, points, num_segments).drop("point")
    finally:
        points.unpersist()
