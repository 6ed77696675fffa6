"""Edge-case tests for the reports. Results on full exports are checked against their SQL definitions."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from finmart.models.calendar import dim_dates
from finmart.models.staging import TRANSACTIONS
from finmart.reports import (
    corrections,
    cross_domain,
    currency,
    fraud_signals,
    markets,
    performance,
    queries,
)
from tests.support import to_multiset, make_df, raw_transactions

FRIDAY = date(2025, 1, 3)
SUNDAY = date(2025, 1, 5)
AMOUNTS_SCHEMA = "transaction_date date, transaction_amount decimal(10,2)"
RATES_SCHEMA = "base_currency string, target_currency string, rate_date date, exchange_rate decimal(12,6)"
RETURNS_SCHEMA = "ticker_symbol string, price_date date, daily_return double"


def test_weekend_conversion_uses_latest_valid_rate(spark):
    rates = [
        ("EUR", "USD", FRIDAY, Decimal("1.1")),
        ("EUR", "USD", SUNDAY, Decimal(0)),
        ("XTS", "USD", SUNDAY, Decimal(9)),
        ("EUR", "GBP", SUNDAY, Decimal(9)),
    ]
    amounts_df = make_df(
        spark, AMOUNTS_SCHEMA, [(SUNDAY, Decimal(110)), (date(2025, 1, 2), Decimal(1))]
    )
    converted_df = currency.transactions_in_eur(
        amounts_df, make_df(spark, RATES_SCHEMA, rates)
    )
    assert to_multiset(converted_df.select("rate_date", "amount_eur")) == to_multiset(
        [(FRIDAY, Decimal(100)), (None, None)]
    )


def test_monthly_revenue_keeps_unconverted_transactions_when_rates_are_missing(spark):
    revenue_df = currency.monthly_revenue_eur(
        make_df(spark, AMOUNTS_SCHEMA, [(SUNDAY, Decimal(7))]),
        make_df(spark, RATES_SCHEMA, []),
    )
    assert to_multiset(revenue_df) == to_multiset(
        [(date(2025, 1, 1), 1, 1, Decimal(7), None)]
    )


def test_drill_across_does_not_fan_out_transactions(spark):
    monthly_df = cross_domain.drill_across(
        dim_dates(spark),
        make_df(spark, AMOUNTS_SCHEMA, [(FRIDAY, Decimal(10))]),
        make_df(
            spark,
            "price_date date, close_price decimal(12,4)",
            [(FRIDAY, Decimal(n)) for n in range(8)],
        ),
        make_df(spark, RATES_SCHEMA, [("EUR", "USD", FRIDAY, Decimal(2))] * 6),
    )
    assert to_multiset(monthly_df.dropna()) == to_multiset(
        [(2025, 1, Decimal(10), 3.5, 2.0)]
    )


@pytest.mark.parametrize(("decay", "length"), [(0.94, 25_000), (0.01, 500)])
def test_ewma_volatility_matches_recursive_formula_on_long_series(spark, decay, length):
    rng = random.Random(3)
    returns = [
        None,
        *(rng.choice([None, 0.0, *[rng.gauss(0, 0.02)] * 8]) for _ in range(length)),
    ]
    expected, variance = [], None
    for value in returns:
        if value is not None:
            variance = (
                value**2
                if variance is None
                else decay * variance + (1 - decay) * value**2
            )
        expected.append(math.nan if variance is None else math.sqrt(variance))

    rows = [
        ("T", date(1950, 1, 1) + timedelta(days=n), value)
        for n, value in enumerate(returns)
    ]
    actual_pdf = (
        markets.ewma_volatility(make_df(spark, RETURNS_SCHEMA, rows), decay)
        .orderBy("price_date")
        .toPandas()
    )
    assert list(actual_pdf.volatility) == pytest.approx(
        expected, rel=1e-10, nan_ok=True
    )


def test_beta_is_null_when_market_variance_is_zero(spark):
    days = [FRIDAY + timedelta(days=n) for n in range(25)]
    daily_returns = [
        (day, round(0.01 * n, 6), round(0.3 - 0.01 * n, 6))
        for n, day in enumerate(days)
    ]
    rows = [
        row
        for day, up, down in daily_returns
        for row in (("UP", day, up), ("DOWN", day, down))
    ]
    betas_df = markets.ticker_beta(make_df(spark, RETURNS_SCHEMA, rows))
    assert to_multiset(betas_df) == to_multiset(
        [("UP", 25, None, None), ("DOWN", 25, None, None)]
    )


def create_price_bars(spark, closes, adjusted_closes):
    """Create price bars for one ticker on consecutive days starting at ``FRIDAY``."""
    rows = [
        ("T", FRIDAY + timedelta(days=n), None, *pair)
        for n, pair in enumerate(zip(closes, adjusted_closes))
    ]
    return make_df(
        spark,
        f"{RETURNS_SCHEMA}, close_price decimal(12,4), adjusted_close_price decimal(12,4)",
        rows,
    )


def test_stock_split_is_detected_and_does_not_affect_drawdown_or_index(spark):
    prices_df = create_price_bars(
        spark, closes=[100, None, 50, 55], adjusted_closes=[50, 0, 50, 55]
    )
    assert to_multiset(
        performance.stock_splits(prices_df).select("price_date", "split_ratio")
    ) == to_multiset([(SUNDAY, 2.0)])
    assert performance.price_drawdown(prices_df).isEmpty()
    index_rows = performance.market_index(prices_df).orderBy("price_date").collect()
    assert [row.index_level for row in index_rows] == pytest.approx([100, 110])


def test_price_drawdown_returns_earliest_on_tie(spark):
    closes = [10, 10, 8, 9, 10, 20, 16]
    drawdown_df = performance.price_drawdown(create_price_bars(spark, closes, closes))
    assert to_multiset(drawdown_df) == to_multiset(
        [("T", -0.2, date(2025, 1, 4), SUNDAY, date(2025, 1, 7))]
    )


def test_correction_after_month_close_restates_both_months(spark):
    march_close = datetime(2025, 4, 5)
    april = datetime(2025, 4, 1)
    raw_df = raw_transactions(
        spark,
        {},
        {"_loaded_at": datetime(2025, 3, 9)},
        {"_loaded_at": march_close, "trans_date_trans_time": april, "amt": 12.0},
    )

    def get_restatements(as_of):
        restatements_df = corrections.revenue_restatements(raw_df, as_of)
        return to_multiset(
            restatements_df.select(
                "month_start", "is_closed", "reported_amount", "restated_by"
            )
        )

    march = date(2025, 3, 1)
    assert get_restatements(datetime(2025, 5, 5)) == to_multiset(
        [(march, True, 10, -10), (april.date(), True, 12, 0)]
    )
    assert get_restatements(march_close) == to_multiset(
        [(march, True, 10, -10), (april.date(), False, None, None)]
    )
    assert get_restatements(april) == to_multiset([(march, False, None, None)])
    changes_df = corrections.transaction_corrections(raw_df).select(
        "corrected_at", "changed_columns", "amount_change"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(march_close, "transaction_at,transaction_amount", 2)]
    )


def test_impossible_travel_requires_both_distance_and_speed_thresholds(spark):
    def make_transaction(trans_num, hour, latitude):
        return {
            "trans_num": trans_num,
            "trans_date_trans_time": datetime(2025, 3, 1, hour),
            "merch_lat": latitude,
        }

    transactions = [
        make_transaction("home", 0, 40.0),
        make_transaction("nearby", 0, 41.0),
        make_transaction("flight", 5, 60.0),
        make_transaction("nowhere", 6, math.nan),
    ]
    staged_df = TRANSACTIONS.stage(
        raw_transactions(spark, *transactions, make_transaction("copy", 7, 40.0))
    )
    flagged_df = fraud_signals.impossible_travel(staged_df).select(
        "previous_trans_num", "trans_num", "seconds_apart"
    )
    assert to_multiset(flagged_df) == to_multiset([("flight", "copy", 7200)])


def test_usage_reports_are_sorted_descending(spark, rough_export):
    credits = [
        row.credits_used for row in queries.usage_by_pool(spark, rough_export).collect()
    ]
    assert credits == sorted(
        credits, key=lambda value: (value is not None, value), reverse=True
    )
    days = [
        row.usage_date for row in queries.usage_daily(spark, rough_export).collect()
    ]
    assert days == sorted(days, reverse=True)


def test_masked_extract_contains_no_card_numbers(spark, rough_export, tmp_path):
    queries.mask_card(spark, rough_export, str(tmp_path / "extract"))
    extract_text = str(spark.read.parquet(str(tmp_path / "extract")).collect())
    cards_df = (
        spark.read.parquet(f"{rough_export}/raw_transactions.parquet")
        .where("cc_num > 9999")
        .select("cc_num")
    )
    assert not [
        card for (card,) in cards_df.distinct().collect() if str(card) in extract_text
    ]
