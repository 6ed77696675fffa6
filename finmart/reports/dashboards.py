"""Registry of the reports, audits and ML models that can be computed from a stored warehouse."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from finmart.analytics import anomalies, households, merchant_risk, segments, sketches
from finmart.models import customers
from finmart.models.calendar import Calendar
from finmart.operators.frames import union_by_name
from finmart.reports import (
    corrections,
    cross_domain,
    currency,
    customer_base,
    fraud_signals,
    markets,
    performance,
    spending,
)
from finmart.session import run_concurrently
from finmart.sources import audits, backfill
from finmart.storage.scratch import Scratch
from finmart.warehouse import Warehouse

_SALES = "fact_transactions"
_PRICES = "fact_daily_prices"
_RATES = "fact_exchange_rates"
# Non-table inputs: the calendar derived from the stored date dimension, and the report timestamp.
_CALENDAR, _AS_OF = "calendar", "as_of"


def _with_scratch(
    job: Callable[[DataFrame, Scratch], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a job so that each call gets a new scratch directory for its intermediate results."""
    return lambda df: job(df, Scratch(df.sparkSession, job.__name__))


# Maps each report name to its function and input names.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    # Spending and customers
    "transaction_volume": (spending.transaction_volume, (_SALES, _CALENDAR)),
    "top_categories": (spending.top_categories, (_SALES, "dim_merchants")),
    "geo_activity": (spending.geo_activity, (_SALES, "dim_customers")),
    "customer_segments": (spending.customer_segments, (_SALES, "dim_customers")),
    "transaction_cube": (spending.transaction_cube, (_SALES, "dim_customers")),
    "mask_card": (spending.masked_extract, (_SALES, "dim_customers", "dim_merchants")),
    "point_in_time_lookup": (
        customers.point_in_time_lookup,
        (_SALES, "snap_customers"),
    ),
    "card_retention": (customer_base.card_retention, (_SALES,)),
    "customer_flows": (customer_base.customer_flows, ("snap_customers",)),
    "approx_active_cards": (sketches.active_cards, (_SALES,)),
    "approx_amount_quantiles": (sketches.amount_quantiles, (_SALES,)),
    "customer_clusters": (_with_scratch(segments.segment_cards), ("stg_transactions",)),
    "household_linking": (
        _with_scratch(households.link_households),
        ("dim_customers",),
    ),
    # Fraud
    "fraud_rate_trend": (spending.fraud_rate_trend, (_SALES, _CALENDAR)),
    "fraud_by_historic_state": (
        spending.fraud_by_historic_state,
        (_SALES, "snap_customers", "dim_customers"),
    ),
    "fraud_by_distance": (spending.fraud_by_distance, ("stg_transactions",)),
    "card_velocity": (spending.card_velocity, (_SALES,)),
    "fraud_episodes": (fraud_signals.fraud_episodes, (_SALES,)),
    "impossible_travel": (fraud_signals.impossible_travel, ("stg_transactions",)),
    "merchant_risk_propagation": (
        _with_scratch(merchant_risk.propagate_risk),
        ("stg_transactions",),
    ),
    "transaction_anomalies": (
        _with_scratch(anomalies.score_anomalies),
        ("stg_transactions",),
    ),
    # Markets
    "price_trend": (markets.price_trend, (_PRICES,)),
    "return_volatility": (markets.return_volatility, (_PRICES,)),
    "ewma_volatility": (markets.ewma_volatility, (_PRICES,)),
    "sector_comparison": (markets.sector_comparison, (_PRICES, "dim_securities")),
    "volume_analysis": (markets.volume_analysis, (_PRICES,)),
    "calendar_alignment": (
        markets.calendar_alignment,
        (_PRICES, "market_holidays", _CALENDAR),
    ),
    "ticker_beta": (markets.ticker_beta, (_PRICES,)),
    "market_index": (performance.market_index, (_PRICES,)),
    "price_drawdown": (performance.price_drawdown, (_PRICES,)),
    "stock_splits": (performance.stock_splits, (_PRICES,)),
    # Currencies and cross-domain reports
    "prices_in_eur": (currency.prices_in_eur, (_PRICES, _RATES)),
    "portfolio_value_eur": (performance.portfolio_value_eur, (_PRICES, _RATES)),
    "currency_convert": (currency.transactions_in_eur, (_SALES, _RATES)),
    "monthly_revenue_eur": (currency.monthly_revenue_eur, (_SALES, _RATES)),
    "currency_exposure": (
        currency.currency_exposure,
        (_SALES, "dim_currencies", _RATES, _CALENDAR),
    ),
    "drill_across": (cross_domain.drill_across, ("dim_dates", _SALES, _PRICES, _RATES)),
    "volume_vs_market": (cross_domain.volume_vs_market, (_SALES, _PRICES, _CALENDAR)),
    "volatility_vs_fraud": (
        cross_domain.volatility_vs_fraud,
        (_SALES, _PRICES, _CALENDAR),
    ),
    # Source feeds
    "late_arrival_audit": (audits.audit_arrivals, ("raw_transactions",)),
    "transaction_corrections": (
        corrections.transaction_corrections,
        ("raw_transactions",),
    ),
    "revenue_restatements": (
        corrections.revenue_restatements,
        ("raw_transactions", _AS_OF),
    ),
    "feed_gaps": (backfill.feed_gaps, ("stg_market_prices", "stg_exchange_rates")),
}

# The reports that each dashboard shows.
DASHBOARDS = {
    "transactions": (
        "transaction_volume",
        "fraud_rate_trend",
        "top_categories",
        "geo_activity",
        "customer_segments",
    ),
    "markets": (
        "price_trend",
        "return_volatility",
        "sector_comparison",
        "volume_analysis",
        "calendar_alignment",
    ),
    "cross_domain": (
        "volume_vs_market",
        "currency_exposure",
        "monthly_revenue_eur",
        "volatility_vs_fraud",
    ),
}


def report(warehouse: Warehouse, name: str, as_of: datetime) -> DataFrame:
    """Build the named report from ``REPORTS`` using the warehouse's published tables and calendar."""

    def resolve_input(source: str) -> DataFrame | Calendar | datetime:
        if source == _CALENDAR:
            return Calendar.of(warehouse.read("dim_dates"))
        return as_of if source == _AS_OF else warehouse.read(source)

    build_report, inputs = REPORTS[name]
    return build_report(*map(resolve_input, inputs))


def refresh(
    warehouse: Warehouse, as_of: datetime, dashboards: Sequence[str] = tuple(DASHBOARDS)
) -> DataFrame:
    """Overwrite each dashboard's report tables at ``dashboards/<dashboard>/<report>`` in the warehouse.

    Returns one summary row per report, read back from its table: the row count, plus the transaction count
    and total amount if the report has those columns.
    """

    def publish(dashboard: str, name: str) -> DataFrame:
        table = warehouse.output(f"dashboards/{dashboard}", name)
        table.overwrite(report(warehouse, name, as_of))
        totals = (
            f"CAST({f'sum({column})' if column in table.columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in (
                ("transaction_count", "bigint"),
                ("total_amount", "decimal(30,2)"),
            )
        )
        labels = f"'{dashboard}' AS dashboard", f"'{name}' AS report_name"
        return table.read().selectExpr(*labels, "count(*) AS row_count", *totals)

    jobs = {
        name: partial(publish, dashboard, name)
        for dashboard in dashboards
        for name in DASHBOARDS[dashboard]
    }
    return union_by_name(run_concurrently(warehouse.spark, jobs).values())
