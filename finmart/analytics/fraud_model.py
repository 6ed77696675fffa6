"""A supervised fraud model: logistic regression on amount, distance from home, time of day and category.

All features are row-level, so scoring needs no shuffle and also works on streaming DataFrames.
Features are binned, and training and evaluation run on aggregated rows weighted by transaction count.
Only one pass therefore scales with the input size, regardless of the number of training iterations.
"""

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.analytics.features import with_behaviour_features
from finmart.functions.dates import timestamp_ntz_literal
from finmart.storage.scratch import Scratch, temporary

log = logging.getLogger(__name__)

DEFAULT_SCORE = 0.5

# Each bin spans about 28% in amount, 65% in distance, or one hour.
_BIN_WIDTHS = {"log_amount": 0.25, "log_distance": 0.5, "clock": math.tau / 24}

# The quadratic term lets both very small and large amounts score as high risk, and two time-of-day
# harmonics let the model learn a high-risk period at any hour.
_FEATURES = {
    "amount": "log_amount",
    "amount_squared": "log_amount * log_amount",
    "amount_unknown": "if(log_amount IS NULL, 1, 0)",
    "distance": "log_distance",
    "distance_squared": "log_distance * log_distance",
    "distance_unknown": "if(log_distance IS NULL, 1, 0)",
    "clock_sin": "sin(clock)",
    "clock_cos": "cos(clock)",
    "clock_sin2": "sin(2 * clock)",
    "clock_cos2": "cos(2 * clock)",
}
_LABELLED = "is_fraud IN (0, 1)"


def features(
    staged: DataFrame,
    keep_cols: Sequence[str] = ("trans_num", "transaction_at", "is_fraud"),
) -> DataFrame:
    """Return ``keep_cols`` and the model features for each transaction."""
    feature_exprs = (
        f"CAST(coalesce({expression}, 0) AS double) AS {name}"
        for name, expression in _FEATURES.items()
    )
    bin_exprs = {
        name: F.rint(F.col(name) / width) * width for name, width in _BIN_WIDTHS.items()
    }
    binned = with_behaviour_features(staged).withColumns(bin_exprs)
    return binned.selectExpr(*dict.fromkeys([*keep_cols, "category"]), *feature_exprs)


def train(examples: DataFrame, path: str) -> PipelineModel | None:
    """Fit a model on the ``features`` rows labelled 0 or 1, save it to ``path`` and reload it.

    ``path`` must not already exist. Return ``None`` if the training data does not contain both classes.
    """
    stages = [
        FeatureHasher(inputCols=["category"], outputCol="categories", numFeatures=64),
        VectorAssembler(inputCols=[*_FEATURES, "categories"], outputCol="features"),
        LogisticRegression(
            labelCol="is_fraud",
            weightCol="count",
            regParam=0.0005,
            maxIter=25,
            tol=1e-4,
        ),
    ]
    with temporary(examples.sparkSession, "cells") as scratch:
        bin_counts = scratch.store(
            examples.filter(_LABELLED)
            .groupBy("is_fraud", "category", *_FEATURES)
            .count()
        )
        if bin_counts.select("is_fraud").distinct().count() < 2:
            log.warning(
                "the training data does not hold both classes; all scores will be equal"
            )
            return None
        Pipeline(stages=stages).fit(bin_counts).save(path)
    return PipelineModel.load(path)


def score(
    model: PipelineModel | None,
    examples: DataFrame,
    keep_cols: Sequence[str] = ("trans_num", "is_fraud"),
) -> DataFrame:
    """Return ``keep_cols`` and a ``fraud_score`` between 0 and 1 for each ``features`` row."""
    if model is None:
        return examples.select(*keep_cols, F.lit(DEFAULT_SCORE).alias("fraud_score"))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        *keep_cols, probability.alias("fraud_score")
    )


def train_and_score(
    staged: DataFrame, training_end: datetime, path: str, scratch: Scratch
) -> DataFrame:
    """Train on transactions before ``training_end``, score those at or after it, and log the ROC AUC."""
    examples = scratch.store(features(staged))
    is_training = F.col("transaction_at") < timestamp_ntz_literal(training_end)
    model = train(examples.filter(is_training), path)
    scores = score(model, examples.filter(~is_training))
    if model:
        log.info(
            "area under the ROC curve on the scored rows: %.4f", area_under_roc(scores)
        )
    return scores


def area_under_roc(scores: DataFrame) -> float:
    """Compute the area under the ROC curve for scored rows labelled 0 or 1."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol="is_fraud", weightCol="count"
    )
    return evaluator.evaluate(
        scores.filter(_LABELLED).groupBy("is_fraud", "fraud_score").count()
    )
