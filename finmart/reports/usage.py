"""Reports on warehouse compute usage and cost."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal

# Price per credit and total budget, in USD.
CREDIT_PRICE = Decimal("3.00")
BUDGET = Decimal("400.00")

# Inclusive idle timeout thresholds, in seconds, for the "Good" and "Consider lowering" statuses.
GOOD_TIMEOUT = 60
TOLERABLE_TIMEOUT = 300

USD_TYPE = "decimal(30,6)"


def budget_status(
    metering: DataFrame, credit_price: Decimal = CREDIT_PRICE, budget: Decimal = BUDGET
) -> DataFrame:
    """Return a single row with the total credits used, their cost and the remaining budget."""
    cost = _cost(credit_price)
    return metering.agg(
        F.sum("credits_used").alias("total_credits_used"),
        cost.alias("estimated_cost_usd"),
        (F.lit(budget) - cost).cast(USD_TYPE).alias("estimated_remaining_usd"),
    )


def cost_by_pool(
    metering: DataFrame, credit_price: Decimal = CREDIT_PRICE
) -> DataFrame:
    """Return credit usage, cost and the metering interval count per pool, most expensive first."""
    per_pool = metering.groupBy("warehouse_name").agg(
        F.sum("credits_used").alias("credits_used"),
        _cost(credit_price).alias("estimated_cost_usd"),
        F.expr("count(*) AS num_intervals"),
    )
    return per_pool.orderBy(F.desc_nulls_last("credits_used"))


def daily_credits(metering: DataFrame) -> DataFrame:
    """Return credit usage per day and pool, sorted by date descending."""
    usage_date = F.expr("CAST(CAST(start_time AS date) AS timestamp_ntz) AS usage_date")
    daily_usage = metering.groupBy(usage_date, "warehouse_name").agg(
        F.sum("credits_used").alias("credits_used")
    )
    return daily_usage.orderBy(F.desc("usage_date"))


def find_usage_spikes(metering: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Find days on which an active pool's credit usage exceeded its total for the preceding ``lookback_days``."""
    epoch_day = F.expr("unix_date(CAST(usage_date AS date))")
    lookback_window = (
        Window.partitionBy("warehouse_name")
        .orderBy(epoch_day)
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_credits(metering)
        .withColumn(
            "prior_credits",
            F.sum("credits_used").over(lookback_window).cast("decimal(28,6)"),
        )
        .filter("prior_credits > 0 AND credits_used > prior_credits")
    )


def audit_idle_timeouts(
    pools: DataFrame,
    good_timeout: int = GOOD_TIMEOUT,
    max_timeout: int = TOLERABLE_TIMEOUT,
) -> DataFrame:
    """Classify each non-deleted pool by its auto-suspend timeout. A null timeout is classified as too high."""
    timeout = F.col("auto_suspend")
    status = (
        F.when(timeout <= good_timeout, "Good")
        .when(timeout <= max_timeout, "Consider lowering")
        .otherwise("Too high")
    )
    return pools.filter("deleted_on IS NULL").select(
        F.col("name").alias("warehouse_name"),
        F.col("size").alias("warehouse_size"),
        timeout.alias("auto_suspend_seconds"),
        "auto_resume",
        status.alias("suspend_status"),
    )


def slowest_queries(
    query_history: DataFrame, as_of: datetime, lookback_days: int = 7, top: int = 20
) -> DataFrame:
    """Return the ``top`` longest-running statements started no more than ``lookback_days`` before ``as_of``."""
    recent = query_history.filter(
        F.col("start_time")
        >= timestamp_ntz_literal(as_of - timedelta(days=lookback_days))
    )
    slowest = recent.orderBy(F.desc_nulls_last("total_elapsed_time"), "query_id").limit(
        top
    )
    return slowest.selectExpr(
        "query_id",
        "query_text",
        "warehouse_name",
        "execution_status",
        "total_elapsed_time / 1000 AS elapsed_seconds",
        "credits_used_cloud_services",
        "start_time",
    )


def statement_health(query_history: DataFrame) -> DataFrame:
    """Return statement and failure counts, run times and credits spent on failures per day and pool."""
    is_failed = "execution_status <> 'SUCCESS'"
    return query_history.groupBy(
        F.expr("CAST(start_time AS date) AS usage_date"), "warehouse_name"
    ).agg(
        F.expr("count(*) AS statement_count"),
        F.expr(f"count_if({is_failed}) AS failed_count"),
        F.expr("avg(total_elapsed_time) / 1000 AS mean_seconds"),
        F.expr("max(total_elapsed_time) / 1000 AS max_seconds"),
        F.expr(
            f"coalesce(sum(credits_used_cloud_services) FILTER (WHERE {is_failed}), 0) AS failed_credits"
        ),
    )


def _cost(credit_price: Decimal) -> Column:
    return (F.sum("credits_used") * F.lit(credit_price)).cast(USD_TYPE)
