"""Customer segmentation using k-means on each card's purchase frequency, amount and merchant variety."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.session import run_concurrently
from finmart.storage.scratch import Scratch

FEATURES = ("log_count", "mean_log_amount", "merchant_variety")

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def spending_profiles(staged: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each card with purchases, excluding refunds and zero amounts."""
    purchases = staged.filter("card_number IS NOT NULL AND transaction_amount > 0")
    return purchases.groupBy("card_number").agg(
        F.expr("ln(count(*)) AS log_count"),
        F.expr("avg(ln(transaction_amount)) AS mean_log_amount"),
        F.expr("count(DISTINCT merchant_name) / count(*) AS merchant_variety"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, attempts: int = 3
) -> DataFrame:
    """Assign a ``cluster_id`` using k-means on the standardized features. Scans ``profiles`` multiple times.

    K-means converges to a local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    moments = profiles.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not standardized:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.array(*standardized)))
    fit_tasks = {
        str(seed): partial(
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=40,
                tol=0.01,
                predictionCol="cluster_id",
            ).fit,
            vectors,
        )
        for seed in range(attempts)
    }
    models = run_concurrently(profiles.sparkSession, fit_tasks).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def segment_cards(staged: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``FEATURES`` and a ``cluster_id`` for each card with purchases, backed by files in ``scratch``."""
    return cluster_profiles(scratch.store(spending_profiles(staged)))
