"""Entry points for running the graph algorithms, sketches and machine learning models on a data export."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from finmart.analytics import (
    anomalies,
    forecast,
    fraud_model,
    households,
    merchant_risk,
    segments,
    sketches,
)
from finmart.models.star import StarSchema
from finmart.storage.scratch import Scratch

TRAINING_END = datetime(2025, 6, 1)
FORECAST_START = date(2025, 11, 1)


def household_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into households, linking them transitively by shared cardholders and addresses."""
    return households.link_households(
        StarSchema(spark, data_dir).dim_customers, Scratch(spark, "households")
    )


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant by its graph proximity to cards with fraudulent transactions."""
    return merchant_risk.propagate_risk(
        StarSchema(spark, data_dir).stg_transactions, Scratch(spark, "risk")
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active cards per day and over a trailing 30-day window."""
    return sketches.active_cards(
        StarSchema(spark, data_dir).transactions("card_number", "transaction_date")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles by category and fraud status."""
    return sketches.amount_quantiles(StarSchema(spark, data_dir).stg_transactions)


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Train a fraud model on transactions before ``training_end`` and score those at or after it."""
    scratch = Scratch(spark, "fraud-model")
    staged = StarSchema(spark, data_dir).stg_transactions
    return fraud_model.train_and_score(
        staged, training_end, model_path or f"{scratch.path}/model", scratch
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by purchase frequency, amount and merchant variety."""
    staged = StarSchema(spark, data_dir).transactions(
        "card_number", "transaction_amount", "merchant_name"
    )
    return segments.segment_cards(staged, Scratch(spark, "profiles"))


def volume_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily counts per category, alongside actuals and a seasonal naive baseline."""
    counts = forecast.daily_counts(
        StarSchema(spark, data_dir).transactions("category", "transaction_date")
    )
    return forecast.backtest(Scratch(spark, "counts").store(counts), start)


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction's deviation from its card's baseline to help detect unreported fraud."""
    return anomalies.score_anomalies(
        StarSchema(spark, data_dir).stg_transactions, Scratch(spark, "anomalies")
    )
