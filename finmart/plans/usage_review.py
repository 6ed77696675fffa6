"""Periodic compute cost review: writes usage reports and maintains a metrics history table."""

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import timestamp_ntz_literal
from finmart.operators.frames import union_by_name
from finmart.reports import usage
from finmart.session import run_concurrently
from finmart.warehouse import Warehouse

RECENT_DAYS = 7


def review_usage(
    warehouse: Warehouse,
    read_table: Callable[[str], DataFrame],
    as_of: datetime | None = None,
    credit_price: Decimal = usage.CREDIT_PRICE,
    budget: Decimal = usage.BUDGET,
) -> DataFrame:
    """Review the usage logs up to ``as_of`` (default: current UTC time) and return the history of all reviews.

    ``read_table`` loads ``pool_metering``, ``query_history`` and ``compute_pools`` by name. The five reports are
    written to ``usage_reviews/<as_of>`` in the warehouse. Rerunning a review overwrites its reports and history rows.
    """
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    as_of_filter = F.col("start_time") <= timestamp_ntz_literal(as_of)
    metering_df = read_table("pool_metering").filter(as_of_filter)
    queries_df = read_table("query_history").filter(as_of_filter)
    reports = {
        "usage_budget": usage.budget_status(metering_df, credit_price, budget),
        "usage_by_pool": usage.cost_by_pool(metering_df, credit_price),
        "usage_daily": usage.daily_credits(metering_df),
        "usage_slowest_queries": usage.slowest_queries(queries_df, as_of, RECENT_DAYS),
        "usage_idle_audit": usage.audit_idle_timeouts(read_table("compute_pools")),
    }
    report_dir = f"usage_reviews/{as_of.isoformat().replace(':', '')}"
    write_jobs = {
        name: partial(warehouse.output(report_dir, name).overwrite, df)
        for name, df in reports.items()
    }
    run_concurrently(warehouse.spark, write_jobs)

    history_table = warehouse.output("usage_reviews", "history")
    metrics_df = compute_pool_metrics(
        metering_df, queries_df, as_of, credit_price, budget
    )
    if history_table.recover():
        metrics_df = metrics_df.unionByName(
            history_table.read().filter(F.col("as_of") != timestamp_ntz_literal(as_of))
        )
    history_table.overwrite(metrics_df)
    return history_table.read()


def compute_pool_metrics(
    metering_df: DataFrame,
    queries_df: DataFrame,
    as_of: datetime,
    credit_price: Decimal,
    budget: Decimal,
) -> DataFrame:
    """Return credits, cost, overall remaining budget, and recent query count and slowest query per pool in either log."""
    is_recent = F.col("start_time") >= timestamp_ntz_literal(
        as_of - timedelta(days=RECENT_DAYS)
    )
    slowest_first_key = F.expr(
        "struct(total_elapsed_time IS NULL AS untimed, ~total_elapsed_time AS rank, query_id)"
    )
    events_df = union_by_name(
        [
            metering_df.select("warehouse_name", "credits_used"),
            queries_df.select(
                "warehouse_name",
                F.when(is_recent, slowest_first_key).alias("statement"),
            ),
        ]
    )
    total_credits = F.expr("coalesce(sum(credits_used), 0)")
    remaining_budget = metering_df.agg(
        (F.lit(budget) - total_credits * F.lit(credit_price)).cast(usage.USD_TYPE)
    ).scalar()
    pools_df = events_df.groupBy("warehouse_name").agg(
        total_credits.alias("credits_used"),
        F.expr("count(statement) AS recent_statements"),
        F.expr("min(statement).query_id AS slowest_query_id"),
    )
    return pools_df.select(
        timestamp_ntz_literal(as_of).alias("as_of"),
        "warehouse_name",
        "credits_used",
        (F.col("credits_used") * F.lit(credit_price))
        .cast(usage.USD_TYPE)
        .alias("estimated_cost_usd"),
        remaining_budget.alias("estimated_remaining_usd"),
        "recent_statements",
        "slowest_query_id",
    )
