"""Test null, tie and boundary handling in reports, using small synthetic inputs and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from finmart.models.calendar import Calendar
from finmart.quality.raw_tables import profile_columns
from finmart.reports import currency, customer_base, markets, spending, usage
from tests.support import to_multiset, make_df, make_input_table

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
MEASURES_SCHEMA = "transaction_amount decimal(10,2), is_fraud int"


def january_date(day):
    return date(2025, 1, day)


def test_top_categories_groups_by_merchant_category_and_sorts_nulls_last(spark):
    amounts = [
        ("m1", 2),
        ("m2", 3),
        ("m2", None),
        ("m3", 5),
        ("m4", 5),
        ("m5", None),
        ("-1", -1),
    ]
    transactions = make_df(
        spark,
        f"merchant_key string, category string, {MEASURES_SCHEMA}",
        [(m, "own", a, 0) for m, a in amounts],
    )
    categories = {
        "m1": "b",
        "m2": "b",
        "m3": "Z",
        "m4": None,
        "m5": "a",
        "-1": "unknown",
    }
    merchants = make_df(
        spark, "merchant_key string, category string", list(categories.items())
    )
    expected = [
        (1, "Z", 1, 1, 5),
        (2, "b", 3, 2, 5),
        (3, None, 1, 1, 5),
        (4, "unknown", 1, 1, -1),
        (5, "a", 1, 1, None),
    ]
    assert to_multiset(spending.top_categories(transactions, merchants)) == to_multiset(
        expected
    )
    assert to_multiset(
        spending.top_categories(transactions, merchants, top=2)
    ) == to_multiset(expected[:2])


def test_customer_segments_counts_distinct_cards_and_only_label_one_as_fraud(spark):
    rows = [
        ("c1", 10, 1),
        ("c1", -4, 2),
        ("c2", None, None),
        ("c2", 1, -1),
        ("c3", None, 1),
        ("-1", 7, 0),
    ]
    customer_rows = [
        ("c1", 1, "65+", "F"),
        ("c2", 2, "65+", "F"),
        ("c3", 3, "65+", None),
        ("-1", None, "Unknown", "U"),
    ]
    customers = make_df(
        spark,
        "customer_key string, card_number int, age_group string, gender string",
        customer_rows,
    )
    segments = spending.customer_segments(
        make_df(spark, f"customer_key string, {MEASURES_SCHEMA}", rows), customers
    )
    assert to_multiset(segments) == to_multiset(
        [
            ("65+", "F", 2, 4, 7, 1, 0.25),
            ("65+", None, 1, 1, None, 1, 1),
            ("Unknown", "U", 0, 1, 7, 0, 0),
        ]
    )


def test_transaction_cube_distinguishes_nulls_from_totals_and_counts_distinct_cards(
    spark,
):
    rows = [
        ("c1", january_date(31), "food", 1, 1),
        ("c1", FEBRUARY, None, 2, 0),
        ("-1", None, None, None, 0),
    ]
    transactions = make_df(
        spark,
        f"customer_key string, transaction_date date, category string, {MEASURES_SCHEMA}",
        rows,
    )
    customers = make_df(
        spark,
        "customer_key string, card_number int, state string",
        [("c1", 1, "AA"), ("-1", None, None)],
    )
    cube = spending.transaction_cube(transactions, customers).collect()
    assert to_multiset([row[:1] for row in cube]) == {
        (level,): count for level, count in enumerate([3, 3, 3, 3, 3, 2, 2, 1])
    }
    assert to_multiset(
        [row for row in cube if row.rollup_level in (3, 5, 7)]
    ) == to_multiset(
        [
            (3, JANUARY, None, None, 1, 1, 1, 1),
            (3, FEBRUARY, None, None, 1, 2, 0, 1),
            (3, None, None, None, 1, None, 0, 0),
            (5, None, "food", None, 1, 1, 1, 1),
            (5, None, None, None, 2, 2, 0, 1),
            (7, None, None, None, 3, 3, 1, 1),
        ]
    )


def test_fraud_by_historic_state_uses_half_open_validity_intervals(spark):
    created_at, moved_at, closed_at = (datetime(2025, month, 1) for month in (1, 2, 3))
    versions = [(1, created_at, moved_at, "AA"), (1, moved_at, closed_at, None)]
    history = make_df(
        spark,
        "card_number int, valid_from timestamp_ntz, valid_to timestamp_ntz, state string",
        versions,
    )
    before_creation = datetime(2024, 12, 31)
    rows = [
        ("t0", 1, before_creation, 1, 1),
        ("t1", 1, created_at, 2, 1),
        ("t2", 1, moved_at, 4, 0),
        ("t3", 1, closed_at, 8, 1),
    ]
    transactions = make_df(
        spark,
        f"trans_num string, card_number int, transaction_at timestamp_ntz, {MEASURES_SCHEMA}",
        rows,
    )
    result = spending.fraud_by_historic_state(
        transactions,
        history,
        make_df(spark, "card_number int, state string", [(1, None)]),
    )
    assert to_multiset(result) == to_multiset(
        [(2025, "AA", 1, 2, 1, 1, 1), (2025, None, 1, 4, 0, 0, 0)]
    )


def test_calendar_alignment_skips_holidays_and_forward_fills_from_any_earlier_close(
    spark,
):
    bars = [
        ("X.L", january_date(day), close)
        for day, close in ((2, None), (5, 0), (8, 9), (10, 9))
    ]
    prices = make_df(
        spark, "ticker_symbol string, price_date date, close_price decimal(12,4)", bars
    )
    holiday_rows = [
        ("LSE", january_date(7)),
        ("LSE", january_date(7)),
        ("SIX", january_date(6)),
    ]
    holidays = make_df(spark, "exchange string, holiday_date date", holiday_rows)
    aligned = markets.calendar_alignment(
        prices, holidays, Calendar(JANUARY, january_date(9))
    )
    assert to_multiset(aligned.drop("ticker_symbol")) == to_multiset(
        [
            (january_date(2), True, None, None),
            (january_date(3), True, None, None),
            (january_date(6), True, 0, january_date(5)),
            (january_date(8), False, 9, january_date(8)),
        ]
    )


def test_sector_comparison_pools_returns_and_requires_two_values_for_stddev(spark):
    bars = [
        ("A", january_date(2), 0.0),
        ("A", january_date(3), 0.5),
        ("B", january_date(31), 1.0),
        ("A", FEBRUARY, 0.25),
    ]
    prices = make_df(
        spark,
        "ticker_symbol string, price_date date, daily_return double",
        [*bars, ("B", MARCH, None)],
    )
    security_rows = [("k1", "A", "Tech"), ("k2", "B", "Tech"), ("-1", "A", "Unknown")]
    securities = make_df(
        spark, "security_key string, ticker_symbol string, sector string", security_rows
    )
    assert to_multiset(
        markets.sector_comparison(prices, securities).drop("sector")
    ) == to_multiset(
        [
            (JANUARY, 2, 3, 0.5, 0.5),
            (FEBRUARY, 1, 1, 0.25, None),
            (MARCH, 1, 0, None, None),
        ]
    )


def test_volume_analysis_includes_zeros_and_breaks_peak_ties_by_earliest_date(spark):
    volumes = [
        (january_date(2), 0),
        (january_date(3), 6),
        (january_date(6), 6),
        (january_date(7), None),
        (FEBRUARY, None),
    ]
    prices = make_df(
        spark,
        "ticker_symbol string, price_date date, volume bigint",
        [("A", *bar) for bar in volumes],
    )
    assert to_multiset(markets.volume_analysis(prices)) == to_multiset(
        [
            ("A", JANUARY, 4, 12, 4, 6, january_date(3)),
            ("A", FEBRUARY, 1, None, None, None, None),
        ]
    )


def test_currency_exposure_keeps_months_without_rates_and_excludes_unknown_dates(spark):
    rows = [
        ("usd", day, 5, 0) for day in (JANUARY, january_date(31), FEBRUARY, MARCH, None)
    ]
    transactions = make_df(
        spark, f"currency_key string, transaction_date date, {MEASURES_SCHEMA}", rows
    )
    quotes = [("EUR", 0, None), ("EUR", 3, 3), ("EUR", None, None), ("XTS", 9, 9)]
    rates = make_df(
        spark,
        "base_currency string, exchange_rate decimal(12,6), rate_change decimal(13,6)",
        quotes,
    )
    rates = rates.selectExpr(
        "*", "'USD' AS target_currency", f"DATE '{JANUARY}' AS rate_date"
    )
    currencies = make_df(
        spark, "currency_key string, currency_code string", [("usd", "USD")]
    )
    result = currency.currency_exposure(
        transactions, currencies, rates, Calendar(JANUARY, MARCH)
    )
    assert to_multiset(result) == to_multiset(
        [(JANUARY, "USD", 10, 1.5, 3), (FEBRUARY, "USD", 5, None, None)]
    )


def test_usage_spike_must_exceed_nonzero_prior_week_baseline(spark):
    daily_usage = [
        (None, 1, 1),
        (None, 8, 2),
        ("idle", 1, 1),
        ("idle", 9, 5),
        ("zero", 1, 0),
        ("zero", 2, 5),
    ]
    daily_usage += [("even", 1, 2), ("even", 2, 2), ("even", 3, None)]
    rows = [
        (pool, datetime(2025, 1, day, 12), credits_used)
        for pool, day, credits_used in daily_usage
    ]
    assert to_multiset(
        usage.find_usage_spikes(make_input_table(spark, "pool_metering", rows))
    ) == to_multiset([(datetime(2025, 1, 8), None, 2, 1)])


def test_statement_health_counts_non_null_statuses_except_success_as_failed(spark):
    rows = [
        ("SUCCESS", 1000, 1),
        ("FAIL", None, 2),
        ("INCIDENT", 2000, None),
        (None, None, 4),
    ]
    schema = "execution_status string, total_elapsed_time bigint, credits_used_cloud_services decimal(18,6)"
    history = make_df(spark, schema, rows).selectExpr(
        "*", "'etl' AS warehouse_name", f"DATE '{JANUARY}' AS start_time"
    )
    assert to_multiset(usage.statement_health(history)) == to_multiset(
        [(JANUARY, "etl", 4, 2, 1.5, 2, Decimal(2))]
    )


def test_card_retention_counts_distinct_cards_per_month_and_allows_reactivation(spark):
    rows = [
        (1, JANUARY),
        (1, january_date(31)),
        (1, MARCH),
        (2, january_date(9)),
        (3, MARCH),
        (None, JANUARY),
        (4, None),
    ]
    result = customer_base.card_retention(
        make_df(spark, "card_number int, transaction_date date", rows)
    )
    assert to_multiset(result) == to_multiset(
        [(JANUARY, 0, 2, 2, 1), (JANUARY, 2, 1, 2, 0.5), (MARCH, 0, 1, 1, 1)]
    )


def test_customer_flows_distinguishes_moves_from_other_updates_and_history_gaps(spark):
    versions = [
        (1, "AA", 1, 2),
        (1, "AA", 2, 3),
        (1, None, 3, None),
        (2, "AA", 1, 2),
        (2, "AA", 3, None),
    ]
    history = make_df(
        spark, "card_number int, state string, valid_from int, valid_to int", versions
    )
    assert to_multiset(customer_base.customer_flows(history)) == to_multiset(
        [
            (1, "AA", 2, 0, 0, 0, 2),
            (2, "AA", 0, 0, 0, 1, 1),
            (3, "AA", 1, 0, 1, 0, 1),
            (3, None, 0, 1, 0, 0, 1),
        ]
    )


@pytest.mark.parametrize(
    "values, expected", [(["a", "a", "", None], (4, 1, 2, 0.5)), ([None], (1, 1, 0, 0))]
)
def test_profile_columns_excludes_nulls_from_distinct_count(spark, values, expected):
    result = profile_columns(
        {"t": make_df(spark, "c string", [(value,) for value in values])}
    )
    assert to_multiset(result) == to_multiset([("t", "c", *expected)])
